"""Merges that leave the target's rows where they are.

A bucketed table keeps all rows of a key in the files of one bucket. Joined on
that key, its buckets are read as they lie: only the new rows are shuffled, to
the bucket they belong to, however large the target is. The result comes out in
the same buckets, so the next merge finds it laid out again.

Bucketing is recorded in the session's catalog, so tables go by name; their files
are in a folder that the caller names. Choose buckets so that one fits a task
(128 to 512 MB), and at least as many as ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import ACTION, assert_unique_source, merge_into


def write_bucketed(df: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> None:
    """Create table ``name`` at ``path``, bucketed by ``keys``; rows move to their bucket's task first."""
    save_in_buckets(df.repartition(buckets, *keys), name, path, keys, buckets)


def save_in_buckets(df: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> None:
    df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)


def merge_bucketed(spark: SparkSession, name: str, source: DataFrame, merged: str, path: str, **options) -> None:
    """Merge ``source`` into bucketed table ``name`` and save the result as table ``merged`` at ``path``.

    Keys and buckets are those of the target, and ``options`` are those of
    ``merge_into``. The target stays as it was, so a merge that was interrupted
    can be run again under a new name. Null keys match nothing; a source that
    repeats a key is refused.
    """
    keys, buckets = bucketing(spark, name)
    assert_unique_source(source, keys)
    rows = merge_into(spark.table(name), source, keys, **options).where(F.col(ACTION) != "delete").drop(ACTION)
    save_in_buckets(rows, merged, path, keys, buckets)


def bucketing(spark: SparkSession, name: str) -> tuple[list[str], int]:
    """The columns that a table is bucketed by, in order, and its number of buckets."""
    about = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    if "Bucket Columns" not in about:
        raise ValueError(f"{name} is not bucketed")
    return [column.strip("` ") for column in about["Bucket Columns"].strip("[]").split(",")], int(about["Num Buckets"])
