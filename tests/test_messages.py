"""Payload validation, message keys and partitions, dead letters: small made-up records."""

import hashlib
import json

from pyspark.sql import functions as F

from strata.functions import messages as M
from strata.functions.payload import add_validation, parse_payload, parse_record_schema
from strata.plans import publish

# A made-up trade schema in the registry's record format.
TRADE_SCHEMA = json.dumps({
    "type": "record", "name": "Trade", "fields": [
        {"name": "trade_id", "type": "string"},
        {"name": "event_date", "type": {"type": "int", "logicalType": "date"}},
        {"name": "side", "type": {"type": "enum", "name": "Side", "symbols": ["BUY", "SELL"]}},
        {"name": "quantity", "type": "long"},
        {"name": "price", "type": "double"},
        {"name": "exec_ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "venue", "type": ["null", "string"], "default": None},
    ],
})
GOOD = {"trade_id": "T1", "event_date": "2025-03-03", "side": "BUY", "quantity": 5, "price": 1.5,
        "exec_ts": "2025-03-03T10:00:00.123456Z"}


def check(spark, values):
    schemas = {"t-value": parse_record_schema("t-value", 1, TRADE_SCHEMA)}
    df = spark.createDataFrame([(i, "t", v) for i, v in enumerate(values)], "id int, topic string, value string")
    out = add_validation(df.withColumn("_payload", parse_payload(F.col("value"))), schemas)
    return [r["error"] for r in out.orderBy("id").collect()]


def variant(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_valid_record_and_optional_fields(spark):
    errors = check(spark, [json.dumps(GOOD), variant(venue=None), variant(venue="X", extra=1)])
    assert errors == [None, None, None]


def test_invalid_records(spark):
    bad = [
        variant(trade_id=KeyError),          # required field missing
        variant(price=None),                 # required field null
        variant(quantity="5"),               # number sent as a string
        variant(quantity=5.5),               # not an integer
        variant(side="HOLD"),                # not an enum symbol
        variant(event_date="2025-02-30"),    # not a real date
        variant(event_date="2025-3-3"),      # not YYYY-MM-DD
        variant(exec_ts="2025-03-03 10:00:00"),  # not ISO-8601 UTC
        variant(venue=7),                    # optional but wrongly typed
        '{"trade_id": "T1"',                 # truncated JSON
        "[1, 2]",                            # not an object
        None,                                # null value counts as {}
    ]
    assert all(e is not None for e in check(spark, bad))


def test_unknown_subject_is_invalid(spark):
    schemas = {"t-value": parse_record_schema("t-value", 1, TRADE_SCHEMA)}
    df = spark.createDataFrame([("T", json.dumps(GOOD)), (" t", json.dumps(GOOD))], "topic string, value string")
    out = add_validation(df.withColumn("_payload", parse_payload(F.col("value"))), schemas).collect()
    assert all(r["error"] is not None for r in out)


def test_key_and_headers(spark):
    df = spark.createDataFrame(
        [(None, None), ("", [("a", "1")]), (" k ", [("a", "1"), ("a", "2")])],
        "record_key string, headers array<struct<key:string,value:string>>",
    )
    out = df.select(M.message_key(F.col("record_key")).alias("k"), M.message_headers(F.col("headers")).alias("h")).collect()
    assert out[0]["k"] is None and out[0]["h"] == []
    assert out[1]["k"] is None and [tuple(h) for h in out[1]["h"]] == [("a", b"1")]
    assert bytes(out[2]["k"]) == b" k " and [h["value"] for h in out[2]["h"]] == [b"1", b"2"]


def expected_partition(text):
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) % 12


def test_partition_assignment(spark):
    rows = [(0, "key", "{}"), (None, "key", "{}"), (None, "", '{"a":1}'), (None, None, None), (None, " ", "{}")]
    df = spark.createDataFrame(rows, "hint int, record_key string, value string")
    got = [r[0] for r in df.select(M.message_partition(F.col("hint"), F.col("record_key"), F.col("value"))).collect()]
    assert got == [0, expected_partition("key"), expected_partition('{"a":1}'), expected_partition("{}"), expected_partition(" ")]


def test_dead_letter_of_empty_key_is_keyed_unknown(spark, tiny):
    dead = publish.dlq_envelope(spark, tiny)
    empty = dead.where(F.col("original_key") == "").collect()
    assert all(r["dlq_key"] == "unknown" for r in empty)
    nulls = dead.where(F.col("original_key").isNull()).collect()
    assert all(r["dlq_key"] == "unknown" for r in nulls)


def test_published_plus_dead_letters_is_the_input(spark, tiny):
    records = spark.read.parquet(f"{tiny}/outbound_records.parquet")
    pub = publish.publish_records(spark, tiny)
    dead = publish.dlq_envelope(spark, tiny)
    ids = [r[0] for r in pub.select("record_id").union(dead.select("record_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in records.select("record_id").collect())


def test_encoded_value_has_schema_fields_in_order(spark, tiny):
    schemas = publish.compiled_schemas(spark, tiny)
    for r in publish.payload_encode(spark, tiny).collect():
        doc = json.loads(r["value"])
        assert list(doc) == schemas[r["subject"]].field_names


def test_batch_publish_ignores_headers_and_hints(spark, tiny):
    out = publish.publish_batch(spark, tiny).collect()
    assert out and all(r["headers"] == [] for r in out)


def test_schema_compatibility(spark, tiny):
    from strata.plans.registry import schema_compatibility

    got = {(r["subject"], r["version"]): (r["backward_compatible"], list(r["violations"])) for r in schema_compatibility(spark, tiny).collect()}
    assert got[("ops.audit-value", 2)] == (False, ["ref", "reason"])
    assert got[("market.trades-value", 2)] == (True, [])
    assert got[("risk.positions-value", 2)] == (True, [])


def test_dead_letter_reasons_add_up(spark, tiny):
    reasons = publish.dead_letter_reasons(spark, tiny).groupBy("topic").sum("dead_letters").collect()
    summary = {r["topic"]: r["dead_letters"] for r in publish.dlq_topic_summary(spark, tiny).collect()}
    assert {r[0]: r[1] for r in reasons} == {t: n for t, n in summary.items() if n > 0}


def test_send_counts_add_up(spark, tiny):
    schemas = publish.compiled_schemas(spark, tiny)
    from strata.session import new_path

    outbox = new_path(spark, "test/outbox")
    n = publish.publish(spark.read.parquet(f"{tiny}/outbound_records.parquet"), schemas, outbox)
    counts = {r["topic"]: (r["sent"], r["failed"]) for r in publish.send_counts(spark, outbox).collect()}
    assert sum(counts[None]) == n
    assert sum(s for t, (s, _) in counts.items() if t is not None) == counts[None][0]
