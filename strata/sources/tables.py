"""Reading the landed tables.

Tables are Parquet folders or files named ``<root>/<name>.parquet``. Reads are
lazy, so Catalyst pushes each job's filters and column choices into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def source_file() -> Column:
    """The URI of the data file a row was read from.

    Must be taken directly on a file scan: the hidden ``_metadata`` column does
    not survive aggregates or joins.
    """
    return F.col("_metadata.file_path")


def with_lineage(df: DataFrame, name: str = "_source_file") -> DataFrame:
    """Add the source file URI of each row, captured at read time."""
    return df.withColumn(name, source_file())


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))
