"""Market risk from history: what today's positions would have lost on each earlier day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import layers
from strata.plans.reporting import DAILY_CLOSES_SQL, daily_closes
from strata.session import new_path
from strata.sources.tables import read_table

ROW = ["book", "currency", "day"]
#: Share of the scenario results that lie below the value at risk.
TAIL = 0.05


def daily_returns(closes: DataFrame) -> DataFrame:
    """Relative change of each instrument's close from its previous close, where there is one other than zero."""
    close = F.col("close").cast("double")
    before = F.lag(close).over(Window.partitionBy("instrument").orderBy("day"))
    rate = F.when(before != 0, close / before - 1)
    return closes.select("instrument", F.col("day").alias("scenario"), rate.alias("rate")).where("rate IS NOT NULL")


def scenarios_so_far(days: DataFrame, returns: DataFrame) -> DataFrame:
    """For each position day, how many days up to then have a return. The window passes over one row per calendar day."""
    marks = days.select("day", F.lit(0).alias("_new")).union(returns.select("scenario", F.lit(1)))
    return marks.groupBy("day").agg(F.max("_new").alias("_new")).select(
        "day", F.sum("_new").over(Window.orderBy("day")).alias("scenarios")
    )


def value_at_risk(positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Exposure and one-day value at risk per book, currency and day, by historical simulation.

    Positions are added up per instrument before they meet its returns, and the
    results of a scenario are summed map-side, so neither a hot book nor a hot
    instrument gathers its rows in one task. Only returns up to a position's day
    apply to it. Positions reported again count once; those without a finite
    value, an instrument, a currency or a time take no part.
    """
    sound = "abs(position_value) < double('infinity') AND instrument IS NOT NULL AND currency IS NOT NULL AND event_timestamp IS NOT NULL"
    once = positions.where(sound).dropDuplicates(
        ["book", "trade_id", "instrument", "position_value", "currency", "event_timestamp"]
    )
    held = once.groupBy("book", "currency", F.to_date("event_timestamp").alias("day"), "instrument").agg(
        F.sum("position_value").alias("held")
    )
    past = returns.groupBy("instrument").agg(F.collect_list(F.struct("scenario", "rate")).alias("past"))
    # Beside the scenarios, each position counts once in full: that sum is the exposure.
    in_full = "array(named_struct('scenario', date(null), 'rate', 1D))"
    moves = F.expr(f"explode(concat({in_full}, filter(coalesce(past, array()), x -> x.scenario <= day)))")
    results = (
        held.join(past, "instrument", "left")
        .select(*ROW, "held", moves.alias("move"))
        .groupBy(*ROW, "move.scenario")
        .agg(F.sum(F.col("held") * F.col("move.rate")).alias("result"))
    )
    rows = results.groupBy(*ROW).agg(
        F.max(F.when(F.col("scenario").isNull(), F.col("result"))).alias("exposure"),
        F.collect_list(F.when(F.col("scenario").isNotNull(), F.col("result"))).alias("_moved"),
    )
    counted = rows.join(scenarios_so_far(once.select(F.to_date("event_timestamp").alias("day")), returns), "day")
    unmoved = F.array_repeat(F.lit(0.0), (F.col("scenarios") - F.size("_moved")).cast("int"))
    place = F.col("_place")
    low = F.get("_results", F.floor(place).cast("int"))
    high = F.get("_results", F.ceil(place).cast("int"))
    return (
        counted.withColumn("_results", F.sort_array(F.concat("_moved", unmoved)))
        .withColumn("_place", (F.col("scenarios") - 1) * F.lit(TAIL))
        .select(
            *ROW, "exposure", "scenarios",
            F.when(F.col("scenarios") > 0, F.lit(0.0) - (low + (high - low) * (place - F.floor(place)))).alias("value_at_risk"),
            F.get("_results", F.lit(0)).alias("worst_result"),
        )
    )


def gold_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Replace the gold risk table: exposure and value at risk per book, currency and day."""
    closes = new_path(spark, "staging/closes")
    daily_closes(read_table(spark, root, "market_messages")).write.parquet(closes)
    risk = value_at_risk(read_table(spark, root, "risk_positions"), daily_returns(spark.read.parquet(closes)))
    path = new_path(spark, "gold/value_at_risk")
    layers.write_gold(risk, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect).

VALUE_AT_RISK_SQL = f"""
WITH {DAILY_CLOSES_SQL}, r AS (
  SELECT instrument, day AS scenario,
    CAST(close AS DOUBLE) / nullif(CAST(lag(close) OVER (PARTITION BY instrument ORDER BY day) AS DOUBLE), 0) - 1 AS rate
  FROM c QUALIFY rate IS NOT NULL
), p AS (
  SELECT DISTINCT book, trade_id, instrument, position_value, currency, event_timestamp FROM risk_positions
  WHERE CAST(position_value AS VARCHAR) NOT ILIKE '%n%' AND instrument IS NOT NULL AND currency IS NOT NULL
    AND event_timestamp IS NOT NULL
), e AS (
  SELECT book, currency, CAST(event_timestamp AS DATE) AS day, sum(position_value) AS exposure FROM p GROUP BY ALL
), m AS (
  SELECT book, currency, CAST(event_timestamp AS DATE) AS day, scenario, sum(position_value * rate) AS result
  FROM p JOIN r ON r.instrument = p.instrument AND scenario <= CAST(event_timestamp AS DATE) GROUP BY ALL
), x AS (
  SELECT e.*, s.scenario, if(s.scenario IS NULL, NULL, coalesce(m.result, 0)) AS result
  FROM e LEFT JOIN (SELECT DISTINCT scenario FROM r) s ON s.scenario <= e.day
    LEFT JOIN m ON m.book = e.book AND m.currency = e.currency AND m.day = e.day AND m.scenario = s.scenario
)
SELECT book, currency, day, exposure, count(scenario) AS scenarios, -quantile_cont(result, 0.05) AS value_at_risk,
  min(result) AS worst_result
FROM x GROUP BY ALL
"""
