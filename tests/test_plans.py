"""Physical plan shapes the jobs rely on for speed at scale."""

from pyspark.sql import functions as F

from strata.plans import history, market_messages, monitoring, trades


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_filter_parses_each_payload_once(spark, tiny):
    checked = market_messages.checked_topic_messages(spark, tiny, market_messages.TRADES_TOPIC)
    plan = physical(checked.where(F.col("error").isNull()).select("message_id"))
    assert plan.count("parseJson") == 1


def test_topic_filter_and_columns_reach_the_scan(spark, tiny):
    plan = physical(monitoring.sla_report(spark, tiny))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "landed_ts" in line)
    assert "In(topic" in scan
    assert "value" not in scan.split("PushedFilters")[0]


def test_version_filter_is_pushed_down(spark, tiny):
    plan = physical(history.read_as_of_version(spark, tiny))
    assert "LessThanOrEqual(_version,60)" in plan


def test_gold_aggregation_combines_before_the_shuffle(spark, tiny):
    plan = physical(trades.gold_aggregate(spark, tiny))
    assert "partial_count" in plan or "partial_sum" in plan
    assert "Not(EqualTo(status,CANCELLED))" in plan
