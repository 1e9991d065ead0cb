"""Bronze, silver and gold writers.

* Bronze: append-only audit log. Rows are stamped with the ingest clock and
  appended; replaying a batch duplicates it by design.
* Silver: keyed table. Each load writes a complete new version into a new
  folder (plain Parquet has no atomic in-place replace, and a job must never
  overwrite the folder it reads), reporting inserted/updated/deleted rows. A
  version exists once the load log names its folder, so a load that stopped
  half-way leaves nothing behind that a later one could read or trip over.
* Gold: fully replaced on each run, schema included, optionally partitioned
  and clustered before the single write.

Row counts are taken with ``observe`` during the write itself, so no writer
evaluates its input twice.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ingest import stamp_ingest
from strata.operators.history import VersionNotAvailable
from strata.operators.layout import compaction_plan, zorder
from strata.operators.merge import ACTION, assert_unique_source, merge_into
from strata.session import new_path


@dataclass
class TableStats:
    """What a write did."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    files_written: int = 0
    write_duration_ms: float = 0.0


class SchemaMismatch(ValueError):
    """A batch whose columns or types differ from the table it is appended to."""


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a Parquet table (a listing, no data is read)."""
    return list(spark.read.parquet(path).inputFiles())


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    For outputs whose tasks each hold many partition values (aggregates
    partitioned by date), every task would otherwise write a file into every
    partition folder. The ``rebalance`` hint lets AQE hash rows by the
    partition columns while splitting a hot value over several tasks and
    merging small ones. It costs a shuffle, so raw landings already in
    arrival order do not use it.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    rebalance: bool = False,
) -> int:
    """Append ``df`` to a Parquet table; returns the rows written, counted during the write."""
    observed, obs = counted(rebalanced(df, partition_by) if rebalance else df)
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def write_bronze(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    clock: dt.datetime | Column | None = None,
) -> int:
    """Stamp ingest columns and append every row to the bronze table at ``path``."""
    return append(stamp_ingest(df, clock), path, partition_by)


def schema_signature(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def conform(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """``df`` in the table's column order if names and types are equal (order ignored).

    Refuses batches that add, drop or retype columns instead of silently
    dropping or casting them.
    """
    want = schema_signature(table_schema)
    got = schema_signature(df.schema)
    if want != got:
        added = sorted(set(got) - set(want))
        missing = sorted(set(want) - set(got))
        retyped = sorted(c for c in set(want) & set(got) if want[c] != got[c])
        raise SchemaMismatch(f"schema differs from table: added={added} missing={missing} retyped={retyped}")
    return df.select(*[F.col(f.name) for f in table_schema.fields])


def append_enforced(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Append only when the batch schema equals the table's; the table is untouched otherwise."""
    if table_exists(spark, path):
        df = conform(df, spark.read.parquet(path).schema)
    return append(df, path)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> TableStats:
    """Write a merge result (with ``_merge_action``) as a complete new table version."""
    spark = df.sparkSession
    obs = Observation("merge")
    action = F.col(ACTION)
    observed = df.observe(
        obs,
        F.count_if(action == "insert").alias("inserted"),
        F.count_if(action == "update").alias("updated"),
        F.count_if(action == "delete").alias("deleted"),
    )
    out = observed.where(action != "delete").drop(ACTION)
    start = time.perf_counter()
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    elapsed = (time.perf_counter() - start) * 1000.0
    m = obs.get
    return TableStats(
        rows_inserted=int(m.get("inserted", 0)),
        rows_updated=int(m.get("updated", 0)),
        rows_deleted=int(m.get("deleted", 0)),
        files_written=len(data_files(spark, path)),
        write_duration_ms=elapsed,
    )


#: Folders that this process wrote; no others are ever removed.
_OWN_FOLDERS: set[str] = set()


def own_folder(path: str) -> str:
    """A folder that this process is about to write, and may therefore remove."""
    _OWN_FOLDERS.add(path)
    return path


def remove_own(spark: SparkSession, paths: list[str]) -> list[str]:
    """Remove those of the folders that this process wrote; returns the others, which their owner may remove."""
    for path in _OWN_FOLDERS.intersection(paths):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _OWN_FOLDERS.discard(path)
    return [path for path in paths if table_exists(spark, path)]


def create_silver(df: DataFrame, path: str, partition_by: list[str] | None = None) -> TableStats:
    """First write of a silver table: every row is written as it is and counted as inserted."""
    spark = df.sparkSession
    start = time.perf_counter()
    rows = append(df, path, partition_by)
    elapsed = (time.perf_counter() - start) * 1000.0
    return TableStats(rows_inserted=rows, files_written=len(data_files(spark, path)), write_duration_ms=elapsed)


MERGE_LOG = (
    "version int, batch_id string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint,"
    " files_written bigint, write_duration_ms double, commit_ts timestamp, folder string"
)


def merge_log(spark: SparkSession, table: str) -> DataFrame:
    """What each load of a silver table did: its version, batch id, row counts, commit time and folder."""
    path = f"{table}/_loads"
    return spark.read.schema(MERGE_LOG).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], MERGE_LOG)


def oldest_readable(spark: SparkSession, table: str) -> int:
    """The first version that retention has left."""
    path = f"{table}/_retention"
    return (spark.read.parquet(path).agg(F.max("first_version")).first()[0] if table_exists(spark, path) else None) or 1


def read_silver(
    spark: SparkSession, table: str, version: int | None = None, timestamp: dt.datetime | None = None
) -> DataFrame | None:
    """A silver table as of a version, as of a time, or as it is now; None before its first load.

    A version wins over a time. Times without a zone are UTC. Versions that
    were never written, or that retention removed, fail.
    """
    versions = merge_log(spark, table)
    if version is not None:
        versions = versions.where(F.col("version") == version)
    elif timestamp is not None:
        at = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)
        versions = versions.where(F.col("commit_ts") <= F.lit(at))
    found = versions.orderBy(F.desc("version")).first()
    if found is None and version is None and timestamp is None:
        return None
    if found is None or found["version"] < oldest_readable(spark, table):
        raise VersionNotAvailable(f"{table}: no readable version {version if version is not None else timestamp or ''}")
    return spark.read.parquet(f"{table}/{found['folder']}")


def write_silver(
    source: DataFrame,
    table: str,
    keys: list[str],
    batch_id: str,
    target: DataFrame | None = None,
    partition_by: list[str] | None = None,
    **merge_options,
) -> TableStats:
    """Create a silver table from ``source``, or merge ``source`` into it; returns and logs the counts.

    The first load writes every row as it is, whatever the merge options,
    unless ``target`` gives the rows to start from. Later loads merge by
    ``keys`` with the options of ``merge_into`` and write a new version. All
    are laid out by ``partition_by``. A source that repeats a non-null key is
    refused. Applying a batch twice is allowed and logged under the same
    ``batch_id``. A load that failed can simply be run again.
    """
    spark = source.sparkSession
    version = (merge_log(spark, table).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"version={version}/attempt={uuid.uuid4().hex[:12]}"
    path = own_folder(f"{table}/{folder}")
    current = read_silver(spark, table) if version > 1 else target
    if current is None:
        stats = create_silver(source, path, partition_by)
    else:
        assert_unique_source(source, keys)
        stats = write_version(merge_into(current, source, keys, **merge_options), path, partition_by)
    entry = (
        version, batch_id, stats.rows_inserted, stats.rows_updated, stats.rows_deleted, stats.files_written,
        stats.write_duration_ms, dt.datetime.now(dt.timezone.utc), folder,
    )
    spark.createDataFrame([entry], MERGE_LOG).write.mode("append").parquet(f"{table}/_loads")
    return stats


def expire_silver(spark: SparkSession, table: str, before: dt.datetime) -> list[str]:
    """Give up versions that were replaced before a time; the one that was current then stays readable.

    Reads of the others fail from now on. Their folders are removed if this
    process wrote them; the rest are returned for their owner to remove.
    """
    log = merge_log(spark, table).orderBy("version").collect()
    cutoff = before if before.tzinfo else before.replace(tzinfo=dt.timezone.utc)
    current = [entry["version"] for entry in log if entry["commit_ts"].astimezone(dt.timezone.utc) <= cutoff]
    if not current:
        return []
    marker = spark.createDataFrame([(current[-1],)], "first_version int")
    marker.write.mode("append").parquet(f"{table}/_retention")
    return remove_own(spark, [f"{table}/{entry['folder']}" for entry in log if entry["version"] < current[-1]])


def write_gold(
    df: DataFrame,
    path: str,
    z_order_cols: list[str] | None = None,
    partition_by: list[str] | None = None,
    n_files: int | None = None,
    rebalance: bool = False,
) -> TableStats:
    """Fully replace the gold table at ``path``: rows, schema and partitions.

    Static partition overwrite: partitions absent from ``df`` disappear. With
    ``z_order_cols`` rows are clustered along the Z-curve before they replace
    the table, so it is never visible unclustered. Clustering looks at the rows
    several times; they are computed once and read from a stored copy.
    """
    spark = df.sparkSession
    staged = own_folder(new_path(spark, "staging/gold")) if z_order_cols else None
    if staged:
        df.write.parquet(staged)
        df = zorder(spark.read.schema(df.schema).parquet(staged), z_order_cols, n_files)
    elif rebalance:
        df = rebalanced(df, partition_by)
    observed, obs = counted(df)
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    start = time.perf_counter()
    writer.parquet(path)
    elapsed = (time.perf_counter() - start) * 1000.0
    if staged:
        remove_own(spark, [staged])
    return TableStats(
        rows_inserted=int(obs.get.get("rows", 0)),
        files_written=len(data_files(spark, path)),
        write_duration_ms=elapsed,
    )


def compact_table(df: DataFrame, path: str, max_rows: int = 100_000) -> TableStats:
    """Rewrite ``df`` into a new folder as files of at most ``max_rows`` rows (over half of it each)."""
    spark = df.sparkSession
    tasks, file_rows = compaction_plan(df.count(), max_rows)
    observed, obs = counted(df.repartition(tasks))
    start = time.perf_counter()
    observed.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(path)
    elapsed = (time.perf_counter() - start) * 1000.0
    return TableStats(
        rows_inserted=int(obs.get.get("rows", 0)),
        files_written=len(data_files(spark, path)),
        write_duration_ms=elapsed,
    )
