"""Replaying a landed table as an arriving file stream, and running stream jobs over it.

A broker topic arrives in order of landing time. ``landing_slices`` cuts a
table into arrival slices of one landing period each (only the first and last
landing time reach the driver). ``replay`` then lands the slices one after
another into a landing folder and, after each, runs the stream job with
``availableNow`` from its checkpoint: every slice is a stop and a restart, so
jobs are exercised the way they run when a cluster restarts them. A slice is
read as one micro-batch whatever its number of files; the watermark moves only
between slices, so file order within one can never make an on-time row late.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.session import new_path

LANDING_PERIOD = dt.timedelta(days=7)


def landing_slices(df: DataFrame, order_col: str, period: dt.timedelta) -> list[Column]:
    """Filters cutting ``df`` into consecutive landing periods, the first starting with the first row.

    They compare the column itself with constants, so a scan skips the row
    groups of other periods.
    """
    column, kind = F.col(order_col), df.schema[order_col].dataType
    first, last = df.agg(*(F.unix_micros(edge(column).cast("timestamp")) for edge in (F.min, F.max))).first()
    if first is None:
        return [F.lit(True)]
    step = period // dt.timedelta(microseconds=1)

    def at(micros: int) -> Column:
        return F.timestamp_micros(F.lit(micros)).cast(kind)

    return [(column >= at(start)) & (column < at(start + step)) for start in range(first, last + 1, step)]


@dataclass
class ReplayRun:
    """What a replay left behind: the landing folder, checkpoint and each run's last progress."""

    landing: str
    checkpoint: str
    progress: list[dict] = field(default_factory=list)

    @property
    def last_watermark(self) -> dt.datetime | None:
        for p in reversed(self.progress):
            wm = (p or {}).get("eventTime", {}).get("watermark")
            if wm:
                return dt.datetime.fromisoformat(wm.replace("Z", "+00:00"))
        return None

    def observed(self, name: str) -> list[dict]:
        return [p["observedMetrics"][name] for p in self.progress if p and name in p.get("observedMetrics", {})]


def replay(
    spark: SparkSession,
    source: DataFrame,
    order_col: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    period: dt.timedelta = LANDING_PERIOD,
    name: str = "stream",
) -> ReplayRun:
    """Land ``source`` period by period and run ``start(stream, checkpoint)`` after each slice.

    ``start`` receives the streaming DataFrame over the landing folder and
    the checkpoint folder, and returns the started query (``availableNow``).
    """
    landing = new_path(spark, f"landing/{name}")
    run = ReplayRun(landing=landing, checkpoint=new_path(spark, f"checkpoints/{name}"))
    schema = source.schema
    for cond in landing_slices(source, order_col, period):
        source.where(cond).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        query = start(stream, run.checkpoint)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        run.progress.extend(_progress_dict(p) for p in query.recentProgress)
    return run


def _progress_dict(p) -> dict:
    text = getattr(p, "json", None)
    if isinstance(text, str):
        return json.loads(text)
    return dict(p)
