"""Jobs built on row history and closing quotes: refreshing gold incrementally, daily trade reports, profit and loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators import layers
from strata.operators.merge import latest_per_key
from strata.plans.history import CHANGES_40_TO_80_SQL, KEYS, VALUES, state_sql, versions
from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.jobs import QUOTES_TOPIC, number_field, text_field, with_payload

GROUP = ["desk", "instrument", "event_date"]
PRIOR_VERSION, NEW_VERSION = 40, 80


def live_totals(state: DataFrame) -> DataFrame:
    """Trades, quantity and exact notional per desk, instrument and date over trades not cancelled."""
    live = state.where("status IS DISTINCT FROM 'CANCELLED'")
    return live.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,4)").alias("notional"),
    )


def refresh_totals(prior: DataFrame, state: DataFrame, changes: DataFrame) -> DataFrame:
    """Totals after ``changes``: groups they touch are computed anew from ``state``, others kept from ``prior``."""
    touched = changes.select(*(F.col(name).alias(f"_{name}") for name in GROUP)).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in GROUP]
    kept = prior.join(touched, same, "left_anti").withColumn("refreshed", F.lit(False))
    renewed = live_totals(state.join(touched, same, "left_semi")).withColumn("refreshed", F.lit(True))
    return kept.unionByName(renewed)


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the gold totals of version 40 to version 80, recomputing only groups with row changes."""
    history = versions(spark, root)
    before, after = (H.state_as_of(history, KEYS, version) for version in (PRIOR_VERSION, NEW_VERSION))
    gold = new_path(spark, "gold/trade_totals")
    layers.write_gold(live_totals(before), gold)
    changes = H.change_feed(history, KEYS, VALUES, PRIOR_VERSION, NEW_VERSION)
    refreshed = refresh_totals(spark.read.parquet(gold), after, changes)
    path = new_path(spark, "gold/trade_totals")
    layers.write_gold(refreshed, path)
    return spark.read.parquet(path)


def regulatory_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """New, amended and cancelled trades of each UTC day, against the state reported the day before."""
    days = versions(spark, root).withColumn("report_day", F.to_date(H.COMMIT_TS))
    closing = latest_per_key(days, [*KEYS, "report_day"], [F.col(H.VERSION)])
    live = f"{H.CHANGE_TYPE} <> 'delete' AND status IS DISTINCT FROM 'CANCELLED'"
    state = F.struct(F.expr(live).alias("live"), *VALUES)
    seen = closing.withColumn("_now", state).withColumn("_before", F.lag("_now").over(Window.partitionBy(*KEYS).orderBy("report_day")))
    was_live = F.coalesce(F.col("_before.live"), F.lit(False))
    action = (
        F.when(F.col("_now.live") & ~was_live, "NEW")
        .when(~F.col("_now.live") & was_live, "CANCEL")
        .when(F.col("_now.live") & ~F.col("_now").eqNullSafe(F.col("_before")), "AMEND")
    )
    report = seen.select("report_day", *KEYS, action.alias("action"), *VALUES).where("action IS NOT NULL")
    path = new_path(spark, "reports/trades")
    layers.append(report, path, partition_by=["report_day"], rebalance=True)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def daily_closes(messages: DataFrame) -> DataFrame:
    """Mid price of each instrument's latest quote of a UTC day, rounded half-up to 4 places."""
    quotes = with_payload(messages.where(F.col("topic") == QUOTES_TOPIC)).select(
        text_field("instrument").alias("instrument"),
        F.to_date("produced_ts").alias("day"),
        *(F.when(number_field(name).isNotNull(), exact_field(name)).alias(name) for name in ("bid", "ask")),
        F.struct("produced_ts", "message_id").alias("_at"),
    ).where("instrument IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL")
    mid = F.round((F.col("bid") + F.col("ask")) * F.expr("0.5BD"), 4).cast("decimal(18,4)")
    return quotes.groupBy("instrument", "day").agg(F.max_by(mid, "_at").alias("close"))


def exact_field(name: str) -> Column:
    """A number of the payload as it was written."""
    return F.try_variant_get(F.col("_p"), f"$.{name}", "decimal(35,20)")


def daily_pnl(book: DataFrame, closes: DataFrame) -> DataFrame:
    """Position, close and profit per desk, instrument and day with a close, from the first trade on.

    Trades are summed per day first, so the running totals of a pair pass over
    one row per day however many trades it has.
    """
    signed = F.when(F.col("side") == "BUY", F.col("quantity")).when(F.col("side") == "SELL", -F.col("quantity"))
    live = book.where("status <> 'CANCELLED' AND event_date IS NOT NULL AND price IS NOT NULL").withColumn("_signed", signed)
    days = live.where("_signed IS NOT NULL").groupBy("desk", "instrument", F.col("event_date").alias("day")).agg(
        F.sum("_signed").alias("_quantity"), F.sum(F.col("_signed").cast("decimal(19,0)") * F.col("price")).alias("_paid")
    )
    pairs = days.groupBy("desk", "instrument").agg(F.min("day").alias("_first"))
    marked = pairs.join(closes, "instrument").where("day >= _first").select("desk", "instrument", "day", "close")
    both = days.unionByName(marked, allowMissingColumns=True).groupBy("desk", "instrument", "day").agg(
        F.sum("_quantity").alias("_quantity"), F.sum("_paid").alias("_paid"), F.max("close").alias("close")
    )
    pair = Window.partitionBy("desk", "instrument").orderBy("day")
    held = both.withColumns({
        "position": F.coalesce(F.sum("_quantity").over(pair), F.lit(0)).cast("bigint"),
        "_cost": F.coalesce(F.sum("_paid").over(pair), F.lit(0)).cast("decimal(38,4)"),
    }).where("close IS NOT NULL")
    value = (F.col("position").cast("decimal(19,0)") * F.col("close")).cast("decimal(38,4)") - F.col("_cost")
    return held.withColumn("_value", value.cast("decimal(38,4)")).select(
        "desk", "instrument", "day", "position", "close",
        (F.col("_value") - F.coalesce(F.lag("_value").over(pair), F.lit(0))).cast("decimal(38,4)").alias("pnl"),
    )


def gold_daily_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Daily profit and loss per desk and instrument at closing quotes, written clustered."""
    closes = daily_closes(read_table(spark, root, "market_messages"))
    path = new_path(spark, "gold/daily_pnl")
    pnl = daily_pnl(read_table(spark, root, "trade_book"), closes)
    layers.write_gold(pnl, path, z_order_cols=["desk", "instrument", "day"])
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect).

REFRESHED_TOTALS_SQL = f"""
WITH c AS ({CHANGES_40_TO_80_SQL})
SELECT desk, instrument, event_date, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(CAST(quantity AS DECIMAL(18,0)) * price) AS DECIMAL(38,4)) AS notional,
  (SELECT count(*) FROM c WHERE c.desk IS NOT DISTINCT FROM s.desk AND c.instrument IS NOT DISTINCT FROM s.instrument
    AND c.event_date = s.event_date) > 0 AS refreshed
FROM ({state_sql("_version <= 80")}) s WHERE status IS DISTINCT FROM 'CANCELLED' GROUP BY ALL
"""

TRADE_REPORT_SQL = """
WITH d AS (
  SELECT *, CAST(_commit_ts AS DATE) AS report_day, _change_type <> 'delete' AND status IS DISTINCT FROM 'CANCELLED' AS live
  FROM trade_versions
  QUALIFY row_number() OVER (PARTITION BY trade_id, event_date, CAST(_commit_ts AS DATE) ORDER BY _version DESC) = 1
), l AS (
  SELECT *, coalesce(lag(live) OVER w, false) AS was, lag((desk, instrument, quantity, price, status)) OVER w AS old
  FROM d WINDOW w AS (PARTITION BY trade_id, event_date ORDER BY report_day)
)
SELECT report_day, trade_id, event_date,
  CASE WHEN NOT was THEN 'NEW' WHEN NOT live THEN 'CANCEL' ELSE 'AMEND' END AS action, desk, instrument, quantity, price, status
FROM l WHERE live <> was OR (live AND (desk, instrument, quantity, price, status) IS DISTINCT FROM old)
"""

DAILY_CLOSES_SQL = """
q AS (
  SELECT message_id, produced_ts, CAST(value AS JSON) AS j FROM market_messages
  WHERE topic = 'market.quotes' AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
), c AS (
  SELECT json_extract_string(j, '$.instrument') AS instrument, CAST(produced_ts AS DATE) AS day,
    arg_max(CAST(round((CAST(json_extract_string(j, '$.bid') AS DECIMAL(36,20)) + CAST(json_extract_string(j, '$.ask') AS DECIMAL(36,20)))
      * CAST(0.5 AS DECIMAL(2,1)), 4) AS DECIMAL(18,4)), (produced_ts, message_id)) AS close
  FROM q WHERE json_type(j, '$.instrument') = 'VARCHAR' AND json_type(j, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.ask') IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY ALL
)
"""

DAILY_PNL_SQL = f"""
WITH {DAILY_CLOSES_SQL}, t AS (
  SELECT desk, instrument, event_date, if(side = 'BUY', quantity, -quantity) AS n, price FROM trade_book
  WHERE status <> 'CANCELLED' AND event_date IS NOT NULL AND price IS NOT NULL AND side IN ('BUY', 'SELL')
), v AS (
  SELECT t.desk, t.instrument, c.day, CAST(sum(n) AS BIGINT) AS position, c.close,
    sum(CAST(n AS DECIMAL(18,0)) * c.close) - sum(CAST(n AS DECIMAL(18,0)) * t.price) AS value
  FROM t JOIN c ON c.instrument = t.instrument AND t.event_date <= c.day GROUP BY ALL
)
SELECT desk, instrument, day, position, close,
  CAST(value - coalesce(lag(value) OVER (PARTITION BY desk, instrument ORDER BY day), 0) AS DECIMAL(38,4)) AS pnl
FROM v
"""
