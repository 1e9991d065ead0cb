"""Jobs without an exact reference answer, checked against brute force or by their laws."""

import json

import numpy as np
from pyspark.sql import functions as F

from compare import duck
from strata.plans import bronze, monitoring, publish, trades
from strata.streaming import jobs as streams


def test_approx_key_cardinality_within_five_percent(spark, sf):
    got = {(r["topic"], r["day"]): r["keys"] for r in monitoring.approx_key_cardinality(spark, sf).collect()}
    msgs = spark.read.parquet(f"{sf}/market_messages.parquet")
    exact = msgs.groupBy("topic", F.to_date("produced_ts").alias("day")).agg(F.countDistinct("msg_key").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r["topic"], r["day"])] - r["n"]) <= 0.05 * r["n"]


def test_approx_percentiles_rank_within_one_percent(spark, sf):
    got = {r["topic"]: (r["p50_ms"], r["p99_ms"]) for r in monitoring.approx_latency_percentiles(spark, sf).collect()}
    d = monitoring.deliveries(spark, sf).where("delivered").select("topic", "latency_ms").toPandas()
    for topic, grp in d.groupby("topic"):
        vals = np.sort(grp["latency_ms"].to_numpy())
        n = len(vals)
        for p, v in zip((0.5, 0.99), got[topic]):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert v in vals
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_merge_stats_count_inserts_and_updates(spark, tiny):
    got = trades.merge_stats(spark, tiny).first()
    want = duck(tiny).sql(trades.UPSERT_COUNTS_SQL).fetchall()[0]
    assert (got["rows_inserted"], got["rows_updated"], got["rows_deleted"]) == tuple(want)
    assert got["files_written"] >= 1 and got["write_duration_ms"] >= 0


def test_published_messages_follow_the_rules(spark, tiny):
    pub = {r["record_id"]: r for r in publish.publish_records(spark, tiny).collect()}
    encoded = {r["record_id"]: r["value"] for r in publish.payload_encode(spark, tiny).collect()}
    parts = {r["record_id"]: r["partition"] for r in publish.message_partition(spark, tiny).collect()}
    keys = {r["record_id"]: r for r in publish.message_key_headers(spark, tiny).collect()}
    assert set(pub) == set(encoded)
    for rid, m in pub.items():
        assert json.loads(bytes(m["value"]).decode("utf-8")) == json.loads(encoded[rid])
        assert m["partition"] == parts[rid]
        assert m["key"] == keys[rid]["key"] and m["headers"] == keys[rid]["headers"]


def test_dead_letters_carry_the_original_record(spark, tiny):
    dead = {r["record_id"]: r for r in publish.dlq_envelope(spark, tiny).collect()}
    valid = {r["record_id"]: r["valid"] for r in publish.payload_validate(spark, tiny).collect()}
    recs = {r["record_id"]: r for r in spark.read.parquet(f"{tiny}/outbound_records.parquet").collect()}
    assert set(dead) == {rid for rid, ok in valid.items() if not ok}
    stamps = {r["timestamp_ms"] for r in dead.values()}
    assert len(stamps) == 1
    for rid, d in dead.items():
        assert d["original_topic"] == recs[rid]["topic"] and d["payload"] == recs[rid]["value"]
        assert d["original_key"] == recs[rid]["record_key"] and d["error"]


def test_batch_publish_partitions_by_key_or_value(spark, tiny):
    from strata.functions.messages import hash_partition, partition_text

    recs = spark.read.parquet(f"{tiny}/outbound_records.parquet")
    want = {r[0]: r[1] for r in recs.select("record_id", hash_partition(partition_text(F.col("record_key"), F.col("value")))).collect()}
    for m in publish.publish_batch(spark, tiny).collect():
        assert m["partition"] == want[m["record_id"]]


def test_streamed_bronze_holds_every_message_once(spark, tiny):
    out = streams.stream_bronze_ingest(spark, tiny)
    src = spark.read.parquet(f"{tiny}/market_messages.parquet")
    body = out.drop("_ingest_timestamp", "_ingest_date")
    assert body.count() == src.count()
    assert body.exceptAll(src).count() == 0 and src.exceptAll(body).count() == 0
    assert out.where(F.col("_ingest_date") != F.to_date("_ingest_timestamp")).count() == 0


def test_ingest_lineage_names_the_source_file(spark, tiny):
    files = {r[0] for r in bronze.ingest_lineage(spark, tiny).select("_source_file").distinct().collect()}
    assert len(files) == 1 and next(iter(files)).startswith("file:")
