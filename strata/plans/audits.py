"""Audits of positions and table copies: the trade behind each position at its time, and rows in which copies differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.trades import BOOK_COLUMNS, UPSERTED_BOOK_SQL, normalised_op, read_book, upsert_changes, upsert_source
from strata.sources.tables import read_table

TRADE_STATE = ["change_id", "event_date", "quantity", "price", "status"]


def validity(changes: DataFrame) -> DataFrame:
    """The state of each trade with the time from which it holds and, exclusively, until when (null: still).

    Where several changes of a trade share a time, only the deciding one has a
    time to hold, so at most one state is in force at any moment. A delete is a
    state of its own whose values are null.
    """
    state = F.when(F.col("op") != "delete", F.struct(*TRADE_STATE))
    decided = changes.groupBy("trade_id", "changed_ts").agg(F.max_by(F.struct(state.alias("state")), F.struct("seq", "change_id")).alias("_last"))
    later = F.lead("changed_ts").over(Window.partitionBy("trade_id").orderBy("changed_ts"))
    return decided.select("trade_id", F.col("changed_ts").alias("valid_from"), later.alias("valid_to"), F.col("_last.state").alias("state"))


def in_force(facts: DataFrame, key: str, at: str, states: DataFrame) -> DataFrame:
    """Facts with the ``state`` of their key that was in force at their time, null if there was none.

    A plain join on the key with a time range: ``states`` holds one row for each
    change of a key, and a fact meets those of its own key only. AQE splits keys
    with many facts.
    """
    held = states.select(F.col("trade_id").alias("_key"), "valid_from", "valid_to", "state")
    when = (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return facts.join(held, (F.col(key) == F.col("_key")) & when, "left")


def position_trade_state(spark: SparkSession, root: str) -> DataFrame:
    """Each risk position with its trade as it stood at the position's event time."""
    changes = read_table(spark, root, "trade_changes").withColumn("op", normalised_op())
    known = changes.where("op IN ('insert', 'update', 'delete') AND trade_id IS NOT NULL")
    positions = read_table(spark, root, "risk_positions").select("position_id", "trade_id", "event_timestamp", "position_value")
    found = in_force(positions, "trade_id", "event_timestamp", validity(known))
    return found.select(*positions.columns, *(F.col("state")[name].alias(name) for name in TRADE_STATE))


def copy_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Different rows that occur more often in one of two copies, with their number in each.

    Whole rows are compared, null equal to null. Both copies are counted within
    each task first, so repeated rows cost no more than one.
    """
    columns = left.columns
    marked = left.withColumn("_left", F.lit(1)).unionByName(right.withColumn("_left", F.lit(0)))
    counts = marked.groupBy(*columns).agg(F.sum("_left").alias("left_copies"), F.sum(1 - F.col("_left")).alias("right_copies"))
    return counts.where("left_copies <> right_copies")


def table_copy_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows in which the trade book and its copy after the latest corrections differ."""
    book = read_book(spark, root)
    corrected = upsert_changes(book, upsert_source(spark, root)).select(*BOOK_COLUMNS)
    return copy_differences(book, corrected)


# Reference SQL (DuckDB dialect).

POSITION_TRADE_STATE_SQL = """
WITH c AS (
  SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS kind FROM trade_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
), f AS (
  SELECT p.position_id, c.* FROM risk_positions p JOIN c ON c.trade_id = p.trade_id AND c.changed_ts <= p.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY p.position_id ORDER BY c.changed_ts DESC, c.seq DESC, c.change_id DESC) = 1
)
SELECT p.position_id, p.trade_id, p.event_timestamp, p.position_value, f.change_id, f.event_date, f.quantity, f.price, f.status
FROM risk_positions p LEFT JOIN f ON f.position_id = p.position_id AND f.kind <> 'delete'
"""

COPY_DIFFERENCES_SQL = f"""
WITH l AS (SELECT {', '.join(BOOK_COLUMNS)} FROM trade_book), r AS (SELECT {', '.join(BOOK_COLUMNS)} FROM ({UPSERTED_BOOK_SQL})),
b AS (SELECT *, 1 AS l, 0 AS r FROM l UNION ALL SELECT *, 0, 1 FROM r)
SELECT {', '.join(BOOK_COLUMNS)}, CAST(sum(l) AS BIGINT) AS left_copies, CAST(sum(r) AS BIGINT) AS right_copies
FROM b GROUP BY {', '.join(BOOK_COLUMNS)} HAVING sum(l) <> sum(r)
"""
