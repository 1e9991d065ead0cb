"""Ingest stamps added when rows land in bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clock_column(clock: dt.datetime | Column | None = None) -> Column:
    """The job clock as a timestamp column: one value for every row of a run.

    ``current_timestamp()`` is fixed once per query, so all rows of one write
    share it. A fixed ``datetime`` (UTC) can be injected for reproducible runs.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast("timestamp")


def stamp_ingest(df: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """Add (or replace) ``_ingest_timestamp`` and ``_ingest_date`` (its UTC date)."""
    ts = clock_column(clock)
    return df.withColumns({"_ingest_timestamp": ts, "_ingest_date": F.to_date(ts)})
