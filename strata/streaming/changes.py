"""Applying a change feed as it streams in, in whatever order its rows arrive.

Every micro-batch is reduced to the last change of each key it holds, deletes
included, and kept in a ledger. The last change of a key over the whole ledger
decides, so neither the order of batches nor repeated rows can alter the table:
an old insert never brings back what a newer delete removed. The ledger is read
together with the book it started from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.layers import table_exists
from strata.operators.merge import latest_per_key
from strata.plans.trades import BOOK_COLUMNS, CHANGE_ORDER, KEYS, apply_to_book, checked_changes, read_book
from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.replay import LANDING_PERIOD, replay


class ChangeLedger:
    """Last changes per key and set-aside changes of every micro-batch; called by ``foreachBatch``.

    A batch writes folders named after its id and replaces what an interrupted
    run of the same batch left there.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes, bad = checked_changes(batch)
        last = latest_per_key(changes, KEYS, [F.col(name) for name in CHANGE_ORDER])
        last.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        bad.dropDuplicates(["change_id"]).write.mode("overwrite").parquet(f"{self.path}/quarantine/batch_id={batch_id}")

    def table(self, book: DataFrame) -> DataFrame:
        """The book after all changes received so far."""
        if not table_exists(self.spark, f"{self.path}/changes"):
            return book
        return apply_to_book(book, self.spark.read.parquet(f"{self.path}/changes").drop("batch_id"))

    def quarantined(self) -> DataFrame:
        """Changes with an unknown op or without a whole key, each once."""
        return self.spark.read.parquet(f"{self.path}/quarantine").drop("batch_id").dropDuplicates(["change_id"])


def stream_cdc_apply(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Apply the streamed trade changes to the silver trade book; returns the new table."""
    ledger = ChangeLedger(spark, new_path(spark, "silver/trade_change_ledger"))

    def start(stream: DataFrame, checkpoint: str):
        return (
            stream.writeStream.foreachBatch(ledger).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )

    replay(spark, read_table(spark, root, "trade_changes"), "changed_ts", start, period, "trade_changes")
    path = new_path(spark, "silver/trade_book")
    ledger.table(read_book(spark, root)).write.parquet(path)
    return spark.read.parquet(path).select(*BOOK_COLUMNS)
