"""Data-quality jobs on risk positions: expectations, the market-risk suite, the load gate, profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dependencies import dependencies
from strata.operators.quality import (
    expect_between,
    expect_in_set,
    expect_max_fresh,
    expect_not_null,
    failed_rules,
    suite_results,
)
from strata.session import new_path
from strata.sources.tables import read_table

# Currencies positions may be booked in (exact text).
SUPPORTED_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD"]
# Plausible position values; anything outside is a feed error.
POSITION_VALUE_LOW = -1e12
POSITION_VALUE_HIGH = 1e12
# The position feed must have produced an event within this age at check time.
FRESHNESS_NOW = dt.datetime(2025, 3, 29, tzinfo=dt.timezone.utc)
FRESHNESS_MAX_AGE = dt.timedelta(minutes=5)
# Share of rows that must pass for a load to be accepted.
MIN_PASS_RATE = 0.99


def row_rules():
    """The row-level rules of the market-risk suite, in order."""
    return [
        expect_not_null("trade_id"),
        expect_not_null("position_value"),
        expect_in_set("currency", SUPPORTED_CURRENCIES, "currency_in_set"),
        expect_between("position_value", POSITION_VALUE_LOW, POSITION_VALUE_HIGH),
    ]


def freshness_rule(now: dt.datetime = FRESHNESS_NOW):
    return expect_max_fresh("event_timestamp", now, FRESHNESS_MAX_AGE)


def positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_positions")


def expect_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """trade_id and position_value are never null."""
    res = suite_results(positions(spark, root), row_rules()[:2])
    return res.select("rule", "failed_rows", "total_rows", "success")


def expect_in_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null currency is a supported one."""
    res = suite_results(positions(spark, root), [row_rules()[2]])
    return res.select("rule", "failed_rows", "total_rows", "success")


def expect_between_job(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null position value lies within +-1e12."""
    res = suite_results(positions(spark, root), [row_rules()[3]])
    return res.select("rule", "failed_rows", "total_rows", "success")


def expect_max_between_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest position event is at most five minutes old at the check time."""
    res = suite_results(positions(spark, root), [freshness_rule()])
    return res.select("rule", "max_value", "success")


def expectation_suite(spark: SparkSession, root: str) -> DataFrame:
    """All five market-risk expectations in one pass, with the suite pass rate."""
    res = suite_results(positions(spark, root), row_rules() + [freshness_rule()])
    return res.select("rule", "failed_rows", "success", "pass_rate")


def quality_gate(spark: SparkSession, root: str, min_pass_rate: float = MIN_PASS_RATE) -> DataFrame:
    """Check positions row by row before loading; quarantine failures; refuse a load below the pass rate.

    The pass rate is counted first. Failing rows then go to quarantine with
    their reasons either way; passing rows reach silver only if the rate is
    high enough, so a refused load leaves nothing there. The decision and its
    counts are kept in the gate's load log.
    """
    gate = new_path(spark, "gate/risk_positions")
    return gated_load(positions(spark, root), row_rules(), min_pass_rate, gate).select(
        "position_id", "failed_rules", "passed", "pass_rate"
    )


def gated_load(rows: DataFrame, rules: list, min_pass_rate: float, gate: str) -> DataFrame:
    """Load ``rows`` into ``<gate>/silver`` if enough pass; returns them with their verdicts."""
    spark = rows.sparkSession
    checked = rows.withColumn("failed_rules", failed_rules(rules)).withColumn("passed", F.size("failed_rules") == 0)
    total, passed = checked.agg(F.count(F.lit(1)), F.count_if("passed")).first()
    rate = passed / total if total else 0.0
    accepted = total > 0 and rate >= min_pass_rate
    checked.where(~F.col("passed")).drop("passed").write.parquet(f"{gate}/quarantine")
    if accepted:
        checked.where("passed").drop("passed", "failed_rules").write.parquet(f"{gate}/silver")
    spark.createDataFrame(
        [(total, passed, rate, accepted)], "rows bigint, passed bigint, pass_rate double, loaded boolean"
    ).write.parquet(f"{gate}/loads")
    return checked.withColumn("pass_rate", F.lit(rate).cast("double"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Per column: nulls (NaN is not null), exact distinct non-null values, min and max as text.

    Extremes and null counts come from one partial aggregation. Distinct
    counts unpivot every value to ``(column, text)`` pairs that are
    deduplicated map-side before one shuffle, instead of one distinct
    aggregation per column.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    extremes = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
            _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"), _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ])
    stats = extremes.select(F.explode(rows).alias("s")).select("s.*")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(F.col(f.name), f.dataType).alias("v")) for f in fields
    ])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    distinct = pairs.dropDuplicates(["column_name", "v"]).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return stats.join(distinct, "column_name", "left").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value",
    )


def data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of risk positions."""
    return profile(positions(spark, root))


PROFILED_TABLES = ("trade_book", "trade_versions", "risk_positions")


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Minimal keys of the trade and position tables, and columns that up to three others determine."""
    found = [
        (table, ",".join(columns), dependent)
        for table in PROFILED_TABLES
        for columns, dependent in dependencies(read_table(spark, root, table))
    ]
    return spark.createDataFrame(found, "table_name string, determinant string, dependent string")


# Reference SQL (DuckDB dialect).

NOT_NULL_SQL = """
SELECT 'trade_id_not_null' AS rule, count(*) FILTER (WHERE trade_id IS NULL) AS failed_rows, count(*) AS total_rows,
  count(*) FILTER (WHERE trade_id IS NULL) = 0 AS success FROM risk_positions
UNION ALL
SELECT 'position_value_not_null', count(*) FILTER (WHERE position_value IS NULL), count(*),
  count(*) FILTER (WHERE position_value IS NULL) = 0 FROM risk_positions
"""

IN_SET_SQL = """
SELECT 'currency_in_set' AS rule,
  count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD', 'AUD')) AS failed_rows,
  count(*) AS total_rows,
  count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD', 'AUD')) = 0 AS success
FROM risk_positions
"""

BETWEEN_SQL = """
SELECT 'position_value_between' AS rule,
  count(*) FILTER (WHERE position_value IS NOT NULL AND (isnan(position_value) OR CAST(position_value AS VARCHAR) ILIKE '%nan%' OR position_value < -1e12 OR position_value > 1e12)) AS failed_rows,
  count(*) AS total_rows,
  count(*) FILTER (WHERE position_value IS NOT NULL AND (isnan(position_value) OR CAST(position_value AS VARCHAR) ILIKE '%nan%' OR position_value < -1e12 OR position_value > 1e12)) = 0 AS success
FROM risk_positions
"""

FRESHNESS_SQL = """
SELECT 'event_timestamp_max_fresh' AS rule, max(event_timestamp) AS max_value,
  coalesce(max(event_timestamp) >= TIMESTAMPTZ '2025-03-28 23:55:00+00', false) AS success
FROM risk_positions
"""

SUITE_SQL = """
WITH r AS (
  SELECT 'trade_id_not_null' AS rule, count(*) FILTER (WHERE trade_id IS NULL) AS failed_rows FROM risk_positions
  UNION ALL SELECT 'position_value_not_null', count(*) FILTER (WHERE position_value IS NULL) FROM risk_positions
  UNION ALL SELECT 'currency_in_set', count(*) FILTER (WHERE currency IS NOT NULL
    AND currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD', 'AUD')) FROM risk_positions
  UNION ALL SELECT 'position_value_between', count(*) FILTER (WHERE position_value IS NOT NULL
    AND (isnan(position_value) OR CAST(position_value AS VARCHAR) ILIKE '%nan%' OR position_value < -1e12 OR position_value > 1e12)) FROM risk_positions
), s AS (
  SELECT rule, failed_rows, failed_rows = 0 AS success FROM r
  UNION ALL
  SELECT 'event_timestamp_max_fresh', NULL,
    coalesce(max(event_timestamp) >= TIMESTAMPTZ '2025-03-28 23:55:00+00', false) FROM risk_positions
)
SELECT rule, failed_rows, success, (SELECT count(*) FILTER (WHERE success) FROM s) / 5.0 AS pass_rate FROM s
"""

GATE_SQL = """
WITH c AS (
  SELECT position_id, list_filter([
    CASE WHEN trade_id IS NULL THEN 'trade_id_not_null' END,
    CASE WHEN position_value IS NULL THEN 'position_value_not_null' END,
    CASE WHEN currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD', 'AUD') THEN 'currency_in_set' END,
    CASE WHEN position_value IS NOT NULL AND (isnan(position_value) OR CAST(position_value AS VARCHAR) ILIKE '%nan%' OR position_value < -1e12 OR position_value > 1e12)
      THEN 'position_value_between' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM risk_positions
)
SELECT position_id, failed_rules, len(failed_rules) = 0 AS passed,
  (SELECT count(*) FILTER (WHERE len(failed_rules) = 0) FROM c) / (SELECT count(*) FROM c) AS pass_rate
FROM c
"""
