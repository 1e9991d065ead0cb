"""Bronze layer jobs: append-only landing of raw messages and positions.

Bronze keeps everything exactly as it arrived (nulls, duplicates, tombstones,
malformed payloads) plus ingest metadata, so any later layer can be rebuilt
from it. Writes are appends; row counts are observed during the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.ingest import stamp_ingest
from strata.operators import layers
from strata.session import new_path
from strata.sources.tables import read_table, with_lineage

MESSAGE_COLUMNS = [
    "message_id", "topic", "kafka_partition", "msg_offset", "msg_key", "value", "headers", "produced_ts", "landed_ts",
]
POSITION_COLUMNS = [
    "position_id", "book", "trade_id", "instrument", "position_value", "currency", "event_timestamp", "_ingest_ts",
]
INGEST_COLUMNS = ["_ingest_timestamp", "_ingest_date"]


def ingest_messages(spark: SparkSession, root: str, path: str, clock: dt.datetime | None = None) -> int:
    """Land every raw message in bronze with ingest stamps and its source file, partitioned by ingest date."""
    msgs = with_lineage(read_table(spark, root, "market_messages"))
    return layers.write_bronze(msgs, path, partition_by=["_ingest_date"], clock=clock)


def bronze_ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages landed once in an empty bronze path, read back."""
    path = new_path(spark, "bronze/market_messages")
    rows = ingest_messages(spark, root, path)
    spark.createDataFrame([(path, rows)], "path string, rows_written bigint").write.parquet(
        new_path(spark, "metrics/bronze_ingest")
    )
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS, *INGEST_COLUMNS, "_source_file")


def bronze_append(spark: SparkSession, root: str) -> DataFrame:
    """Risk positions appended twice to one bronze path: every row twice, one clock per run."""
    path = new_path(spark, "bronze/risk_positions")
    for _ in range(2):
        layers.write_bronze(read_table(spark, root, "risk_positions"), path)
    return spark.read.parquet(path).select(*POSITION_COLUMNS, *INGEST_COLUMNS)


def bronze_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Messages appended with one directory per UTC produced date; rows per partition read back."""
    path = new_path(spark, "bronze/messages_by_produced_date")
    msgs = read_table(spark, root, "market_messages").withColumn("produced_date", F.to_date("produced_ts"))
    layers.append(msgs, path, partition_by=["produced_date"])
    return spark.read.parquet(path).groupBy("produced_date").agg(F.count(F.lit(1)).alias("messages"))


def ingest_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each risk position with the run's ingest timestamp and its UTC date."""
    return stamp_ingest(read_table(spark, root, "risk_positions")).select("position_id", *INGEST_COLUMNS)


def ingest_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The source file URI of every message, captured on the scan."""
    return with_lineage(read_table(spark, root, "market_messages")).select("message_id", "_source_file")


def write_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows a bronze append wrote, counted by the write itself."""
    path = new_path(spark, "bronze/market_messages")
    rows = layers.append(read_table(spark, root, "market_messages"), path)
    return spark.createDataFrame([(rows,)], "rows_written bigint")


def same_day_counts(msgs: DataFrame) -> DataFrame:
    """Messages per UTC produced date and topic that landed on their produced date."""
    same_day = F.to_date("landed_ts") == F.to_date("produced_ts")
    return msgs.where(same_day).groupBy(F.to_date("produced_ts").alias("produced_date"), "topic").agg(
        F.count(F.lit(1)).alias("messages")
    )


def all_arrival_counts(msgs: DataFrame) -> DataFrame:
    """Messages per UTC produced date and topic, however late they landed."""
    return msgs.groupBy(F.to_date("produced_ts").alias("produced_date"), "topic").agg(F.count(F.lit(1)).alias("messages"))


def backfill(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        layers.rebalanced(df, [partition_col]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


BACKFILL_FIRST = "2025-03-10"
BACKFILL_LAST = "2025-03-16"


def backfill_partitions(spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    """Daily message counts, with a date range recomputed from all messages and other dates untouched.

    The daily table is first built from same-day arrivals only (what a daily
    job sees at midnight). The backfill recounts the range including late
    arrivals and replaces just those date partitions.
    """
    msgs = read_table(spark, root, "market_messages")
    path = new_path(spark, "gold/daily_message_counts")
    layers.append(same_day_counts(msgs), path, partition_by=["produced_date"], rebalance=True)
    in_range = F.to_date("produced_ts").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    backfill(all_arrival_counts(msgs.where(in_range)), path, "produced_date")
    return spark.read.parquet(path).select("produced_date", "topic", "messages")


COMPACT_MAX_ROWS = 100_000


def compact_files(spark: SparkSession, root: str, max_rows: int = COMPACT_MAX_ROWS) -> DataFrame:
    """The message table rewritten as files of at most 100,000 rows (over half of that each)."""
    path = new_path(spark, "bronze/market_messages_compacted")
    layers.compact_table(read_table(spark, root, "market_messages"), path, max_rows)
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


# Reference SQL (DuckDB dialect).

MESSAGES_SQL = "SELECT * FROM market_messages"

POSITIONS_TWICE_SQL = "SELECT * FROM risk_positions UNION ALL SELECT * FROM risk_positions"

MESSAGES_PER_PRODUCED_DATE_SQL = """
SELECT CAST(produced_ts AT TIME ZONE 'UTC' AS DATE) AS produced_date, count(*) AS messages FROM market_messages GROUP BY 1
"""

MESSAGE_COUNT_SQL = "SELECT count(*) AS rows_written FROM market_messages"

BACKFILLED_COUNTS_SQL = """
WITH m AS (
  SELECT CAST(produced_ts AT TIME ZONE 'UTC' AS DATE) AS produced_date, topic,
    CAST(landed_ts AT TIME ZONE 'UTC' AS DATE) = CAST(produced_ts AT TIME ZONE 'UTC' AS DATE) AS same_day
  FROM market_messages
)
SELECT produced_date, topic, count(*) AS messages FROM m
WHERE produced_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16' GROUP BY ALL
UNION ALL
SELECT produced_date, topic, count(*) FROM m
WHERE same_day AND produced_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-16' GROUP BY ALL
"""
