"""Streaming upsert of trade messages into the silver trade book, safe across replays and restarts.

Each micro-batch runs the batch rules (validate against the latest trade
schema, quarantine the invalid, keep the latest message per key, merge) on
its own rows against the table left by earlier batches. Two things make the
result independent of how the stream is split, stopped or replayed:

* Every book row remembers the message that last wrote it (``_msg_ts``,
  ``_msg_id``); a message only updates a row when it is newer, so a late
  message arriving in a later batch cannot overwrite a newer one.
* The silver table is partitioned by ``event_date`` (a key column), so a
  batch rewrites only the dates it touches: the current rows of those dates
  are read from their partitions alone, merged, staged in a fresh attempt
  folder of the batch id and published with a dynamic partition overwrite.
  The batch id and attempt are then added to a commit log, and a batch id
  already in the log is skipped. Publishing replaces dates one after another,
  so a crash can leave some of them missing. A retried batch that finds a
  complete staged copy therefore publishes that copy again, and merges anew
  only if none was finished, which means that the table is still untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payload import add_validation, parse_payload
from strata.operators.layers import table_exists
from strata.operators.merge import latest_per_key, merge_into
from strata.plans.market_messages import (
    MESSAGE_UPDATE_COLUMNS,
    QUARANTINE_ROUTE,
    TRADES_TOPIC,
    as_book_rows,
    stage_checked,
    trade_fields,
)
from strata.plans.publish import compiled_schemas
from strata.plans.trades import BOOK_COLUMNS, KEYS, read_book
from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.replay import LANDING_PERIOD, replay

TRACKING = ["_msg_ts", "_msg_id"]


def newer_message(target, source):
    """A source message wins when the row has no message yet or the message is newer."""
    t_ts, t_id, s_ts, s_id = target("_msg_ts"), target("_msg_id"), source("_msg_ts"), source("_msg_id")
    return t_ts.isNull() | (s_ts > t_ts) | ((s_ts == t_ts) & (s_id > t_id))


class SilverTradeSink:
    """A partitioned silver trade table fed by ``foreachBatch``."""

    def __init__(self, spark: SparkSession, path: str, schemas):
        self.spark = spark
        self.path = path
        self.rows = f"{path}/rows"
        self.commits = f"{path}/_commits"
        self.staging = f"{path}/_staging"
        self.schemas = schemas

    def create(self, book: DataFrame) -> None:
        """Version zero: the current book, with no message recorded on any row."""
        start = book.select(*BOOK_COLUMNS, F.lit(None).cast("timestamp").alias("_msg_ts"), F.lit(None).cast("bigint").alias("_msg_id"))
        start.write.partitionBy("event_date").parquet(self.rows)

    def committed(self, batch_id: int) -> bool:
        if not table_exists(self.spark, self.commits):
            return False
        return self.spark.read.parquet(self.commits).where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.rows)

    def touched_rows(self, dates: DataFrame) -> DataFrame:
        """Current rows of the dates a batch touches, read from those partitions only.

        Dates are bounded by the calendar, so they serve as a literal
        partition filter; a null date has a partition of its own.
        """
        found = [r[0] for r in dates.collect()]
        touched = F.col("event_date").isin([d for d in found if d is not None])
        if None in found:
            touched = F.col("event_date").isNull() | touched
        return self.table().where(touched).select(*BOOK_COLUMNS, *TRACKING)

    def complete_attempt(self, batch_id: int) -> str | None:
        """The attempt folder of a batch whose merged rows were staged in full, if any."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.staging}/batch_id={batch_id}/attempt=*/merged/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return found[0].getPath().getParent().getParent().toString() if found else None

    def stage(self, batch: DataFrame, batch_id: int) -> str:
        """Merge a batch with the dates it touches into a new attempt folder."""
        attempt = f"{self.staging}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        trades = batch.where(F.col("topic") == TRADES_TOPIC).withColumn("_payload", parse_payload(F.col("value")))
        checked = add_validation(trades, self.schemas)
        valid, _ = stage_checked(checked, trade_fields(), f"{attempt}/messages")
        msgs = as_book_rows(valid).withColumn("_msg_ts", F.col("produced_ts")).withColumn("_msg_id", F.col("message_id"))
        latest = latest_per_key(msgs, KEYS, [F.col("produced_ts"), F.col("message_id")]).select(*BOOK_COLUMNS, *TRACKING)
        current = self.touched_rows(latest.select("event_date").distinct())
        merged = merge_into(
            current, latest, KEYS, update_columns=MESSAGE_UPDATE_COLUMNS + TRACKING, update_if=newer_message
        ).drop("_merge_action")
        merged.write.partitionBy("event_date").parquet(f"{attempt}/merged")
        return attempt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        attempt = self.complete_attempt(batch_id) or self.stage(batch, batch_id)
        staged = self.spark.read.schema(self.table().schema).parquet(f"{attempt}/merged")
        (
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date").parquet(self.rows)
        )
        commit = self.spark.createDataFrame([(batch_id, attempt.rsplit("=", 1)[-1])], "batch_id bigint, attempt string")
        commit.write.mode("append").parquet(self.commits)

    def quarantined(self) -> DataFrame:
        """Invalid messages of committed batches, with their reasons."""
        messages = self.spark.read.parquet(f"{self.staging}/batch_id=*/attempt=*/messages")
        attempt = F.regexp_extract(F.col("_metadata.file_path"), "/attempt=([^/]+)/", 1)
        staged = messages.where(F.col("route") == QUARANTINE_ROUTE).withColumn("attempt", attempt)
        return staged.join(self.spark.read.parquet(self.commits), "attempt", "left_semi").drop("attempt")


def stream_silver_upsert(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Upsert streamed trade messages into the silver trade book, batch by batch."""
    schemas = compiled_schemas(spark, root, TRADES_TOPIC)
    sink = SilverTradeSink(spark, new_path(spark, "silver/trade_book_streamed"), schemas)
    sink.create(read_book(spark, root))

    def start(stream: DataFrame, checkpoint: str):
        return (
            stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )

    replay(spark, read_table(spark, root, "market_messages"), "landed_ts", start, period, "silver_trades")
    return sink.table().select(*BOOK_COLUMNS)
