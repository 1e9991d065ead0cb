"""Loads that decide, count or repeat: the quality gate, silver loads, dead-letter replays, strict JSON, profiles."""

import pytest
from pyspark.sql import functions as F

from strata.functions.payload import parse_json
from strata.operators import layers
from strata.plans import market_messages, publish, quality, trades
from strata.session import new_path


@pytest.mark.parametrize("bad_rows, loaded", [(1, True), (5, False)])
def test_gate_loads_everything_or_nothing(spark, bad_rows, loaded):
    rows = spark.range(200).select(
        F.col("id").alias("position_id"),
        F.when(F.col("id") >= bad_rows, F.lit("T1")).alias("trade_id"),
        F.lit(1.0).alias("position_value"),
        F.lit("USD").alias("currency"),
    )
    gate = new_path(spark, "test/gate")
    result = quality.gated_load(rows, quality.row_rules(), 0.99, gate)
    assert result.count() == 200
    assert layers.table_exists(spark, f"{gate}/silver") == loaded
    assert not loaded or spark.read.parquet(f"{gate}/silver").count() == 200 - bad_rows
    quarantined = spark.read.parquet(f"{gate}/quarantine").collect()
    assert [r["failed_rules"] for r in quarantined] == [["trade_id_not_null"]] * bad_rows
    assert spark.read.parquet(f"{gate}/loads").first()["loaded"] == loaded


def test_silver_loads_create_merge_and_log(spark):
    table = new_path(spark, "test/silver")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (2, "b")], "id int, v string")
    assert layers.write_silver(first, table, ["id"], "one").rows_inserted == 4
    second = spark.createDataFrame([(1, "x"), (3, "c")], "id int, v string")
    for _ in range(2):
        layers.write_silver(second, table, ["id"], "two", update_columns=[])
    rows = sorted(map(tuple, layers.read_silver(spark, table).collect()), key=repr)
    assert rows == sorted([(1, "x"), (2, "b"), (2, "b"), (3, "c"), (None, "n")], key=repr)
    log = layers.merge_log(spark, table).orderBy("version").collect()
    assert [(r.batch_id, r.rows_inserted, r.rows_updated) for r in log] == [("one", 4, 0), ("two", 1, 1), ("two", 0, 2)]
    with pytest.raises(ValueError, match="repeats key"):
        layers.write_silver(first, table, ["id"], "three")


def test_upsert_plan_reuses_the_shuffle_of_its_source(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        merged = trades.upsert_changes(trades.read_book(spark, tiny), trades.upsert_source(spark, tiny))
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") <= 5


def test_dead_letters_are_replayed_once(spark, tiny):
    schemas = publish.compiled_schemas(spark, tiny)
    outbox = new_path(spark, "test/outbox")
    publish.publish(spark.read.parquet(f"{tiny}/outbound_records.parquet"), schemas, outbox)
    first = publish.replay_dead_letters(spark, outbox, schemas).where("replayed")
    again = publish.replay_dead_letters(spark, outbox, schemas).where("replayed")
    assert first.count() > 0 and again.count() == 0


def test_json_with_anything_behind_it_is_invalid(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xyz', '{"a":1},{"b":2}', '{"a":1}]', "[1,2]", "", None, "{"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] is not None for r in df.select(F.to_json(parse_json(F.col("t")))).collect()]
    assert parsed == [True, True, False, False, False, True, False, False, False]


def test_fraction_is_no_whole_quantity(spark, tmp_path):
    # Made-up payloads: a number with a fraction, a whole number and a number sent as text.
    values = ['{"quantity": 700.0}', '{"quantity": 700}', '{"quantity": "700"}', '{"quantity": " 700"}', '{"quantity": 7} x']
    rows = [(n, "market.trades", value) for n, value in enumerate(values)]
    spark.createDataFrame(rows, "message_id long, topic string, value string").write.parquet(str(tmp_path / "market_messages.parquet"))
    found = {r.message_id: (r.quantity, r.failed_fields) for r in market_messages.silver_cast(spark, str(tmp_path)).collect()}
    assert found == {0: (None, ["quantity"]), 1: (700, []), 2: (700, []), 3: (None, ["quantity"])}


def test_profile_values(spark):
    rows = [(1, "b", 2.0), (1, None, float("nan")), (3, "a", None)]
    found = {r.column_name: tuple(r)[1:] for r in quality.profile(spark.createDataFrame(rows, "n int, s string, x double")).collect()}
    assert found == {"n": (0, 2, "1", "3"), "s": (1, 2, "a", "b"), "x": (1, 2, "2.0", "NaN")}
