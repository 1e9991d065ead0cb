"""Keyed tables that keep every version as row history.

A load writes only the rows that it changes, each with its version, commit time
and kind of change. Any version can be read back from these rows, by number or
by time, a faulty load can be undone by a further version, and history that no
readable version needs can be dropped.

Rows and the log are plain Parquet. A load first writes its rows into a folder of
its own and then names the folder in the log. Readers go by the log, so a load
that stopped in between never happened and can be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import history as H
from strata.operators.layers import own_folder, rebalanced, remove_own, table_exists
from strata.operators.merge import latest_per_key

LOG_FIELDS = {
    "entry": "bigint", "kind": "string", H.VERSION: "bigint", "batch_id": "string", "commit_us": "bigint", "rows_inserted": "bigint",
    "rows_updated": "bigint", "rows_deleted": "bigint", "restored": "bigint", "folder": "string",
}
LOG = ", ".join(f"{name} {kind}" for name, kind in LOG_FIELDS.items())
LOAD, RESTORE, EXPIRE = "load", "restore", "expire"
HISTORY_FIELDS = [
    T.StructField(H.VERSION, T.LongType()), T.StructField(H.COMMIT_TS, T.TimestampType()), T.StructField(H.CHANGE_TYPE, T.StringType())
]


@dataclass
class VersionedTable:
    """A table at ``path`` with unique, non-null ``keys`` and the ``columns`` of ``schema``; one writer at a time."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: list[str]
    partition_by: list[str] | None = None

    def __post_init__(self):
        found = self.spark.read.schema(LOG).parquet(f"{self.path}/log") if table_exists(self.spark, f"{self.path}/log") else None
        self.log: list[dict] = [row.asDict() for row in found.orderBy("entry").collect()] if found else []

    @property
    def values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    @property
    def newest(self) -> int:
        """The current version; -1 before the first load."""
        return max((entry["_version"] for entry in self.log if entry["kind"] != EXPIRE), default=-1)

    @property
    def oldest(self) -> int:
        """The first version that can be read."""
        return max((entry["_version"] for entry in self.log if entry["kind"] == EXPIRE), default=0)

    def loaded(self) -> dict[str, int]:
        """Batches that count as loaded, with their versions; those that a restore went back behind do not."""
        found: dict[str, int] = {}
        for entry in self.log:
            if entry["kind"] == LOAD:
                found[entry["batch_id"]] = entry["_version"]
            elif entry["kind"] == RESTORE:
                found = {batch: version for batch, version in found.items() if version <= entry["restored"]}
        return found

    def history(self) -> DataFrame:
        """All row history still kept."""
        last_expiry = max((at for at, entry in enumerate(self.log) if entry["kind"] == EXPIRE), default=0)
        folders = [f"{self.path}/{entry['folder']}" for entry in self.log[last_expiry:]]
        schema = T.StructType([*self.schema, *HISTORY_FIELDS])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders).select(*schema.names)

    def read(self, version: int | None = None, timestamp: dt.datetime | None = None) -> DataFrame:
        """The table as of a version, as of a time, or as it is now. A version wins over a time."""
        if version is None and timestamp is not None:
            version = self._version_at(micros(timestamp))
        if version is not None and not self.oldest <= version <= self.newest:
            raise H.VersionNotAvailable(f"{self.path}: version {version} is not among {self.oldest} to {self.newest}")
        return H.state_as_of(self.history(), self.keys, version)

    def load(self, changes: DataFrame, batch_id: str, op: str = "op", commit_ts: dt.datetime | None = None) -> bool:
        """Create the table or merge a batch into it; False if the batch was loaded before.

        ``changes`` holds one row per key. Rows with the op ``delete`` remove
        their key, if it is there, and keep the values removed; all others set
        every value, nulls included.
        """
        if batch_id in self.loaded():
            return False
        touched = self.history().join(changes.select(*self.keys), self.keys, "left_semi")
        known = latest_per_key(touched, self.keys, [F.col(H.VERSION)]).where(F.col(H.CHANGE_TYPE) != "delete")
        old = known.select(*self.keys, F.struct(*self.values).alias("_old"))
        gone, present = F.col(op) == "delete", F.col("_old").isNotNull()
        kind = F.when(gone, "delete").when(present, "update_postimage").otherwise("insert")
        rows = changes.join(old, self.keys, "left").where(~gone | present).select(
            *self.keys,
            *(F.when(gone, F.col("_old")[name]).otherwise(F.col(name)).alias(name) for name in self.values),
            kind.alias(H.CHANGE_TYPE),
        )
        self._commit(rows, LOAD, batch_id, commit_ts)
        return True

    def restore(self, version: int, commit_ts: dt.datetime | None = None) -> None:
        """Write a new version that equals an earlier one. History stays; batches loaded since count as not loaded."""
        self.read(version)
        changes = H.change_feed(self.history(), self.keys, self.values, self.newest, version)
        self._commit(changes.where(F.col(H.CHANGE_TYPE) != "update_preimage"), RESTORE, None, commit_ts, version)

    def expire(self, before: dt.datetime) -> list[str]:
        """Drop the history that only versions replaced before a time need; the one current at that time stays readable.

        Returns superseded folders that another run wrote and their owner may remove.
        """
        cutoff = micros(before)
        kept_from = self._version_at(cutoff)
        if kept_from <= self.oldest:
            return []
        rows = H.retained(self.history(), self.keys, F.timestamp_micros(F.lit(cutoff)))
        superseded = [f"{self.path}/{entry['folder']}" for entry in self.log]
        folder = self._write(rows)
        self._append(EXPIRE, kept_from, None, cutoff, (0, 0, 0), None, folder)
        return remove_own(self.spark, superseded)

    def versions(self) -> DataFrame:
        """Every version: batch, commit time, row changes, rows in the table and whether it can still be read."""
        rows, total = [], 0
        for e in self.log:
            if e["kind"] != EXPIRE:
                total += e["rows_inserted"] - e["rows_deleted"]
                counts = e["rows_inserted"], e["rows_updated"], e["rows_deleted"]
                rows.append((e["_version"], e["batch_id"], e["commit_us"], *counts, total, e["_version"] >= self.oldest))
        return self.spark.createDataFrame(
            rows,
            "_version bigint, batch_id string, commit_us bigint, rows_inserted bigint, rows_updated bigint,"
            " rows_deleted bigint, total_rows bigint, readable boolean",
        ).withColumn("commit_us", F.timestamp_micros("commit_us")).withColumnRenamed("commit_us", H.COMMIT_TS)

    def _version_at(self, commit_us: int) -> int:
        """The version that was current at a time; -1 before the first."""
        return max((e["_version"] for e in self.log if e["kind"] != EXPIRE and e["commit_us"] <= commit_us), default=-1)

    def _commit(self, rows: DataFrame, kind: str, batch_id: str | None, commit_ts: dt.datetime | None, restored: int | None = None) -> None:
        """Write the changed rows of a new version and log it, later than the version before."""
        at = micros(commit_ts or dt.datetime.now(dt.timezone.utc))
        at = max([at, *(e["commit_us"] + 1 for e in self.log if e["kind"] != EXPIRE)])
        version, seen = self.newest + 1, Observation()
        kinds = ("insert", "update_postimage", "delete")
        counted = rows.observe(seen, *(F.count_if(F.col(H.CHANGE_TYPE) == name).alias(name) for name in kinds))
        folder = self._write(counted.withColumns({H.VERSION: F.lit(version).cast("long"), H.COMMIT_TS: F.timestamp_micros(F.lit(at))}))
        self._append(kind, version, batch_id, at, tuple(int(seen.get[name]) for name in kinds), restored, folder)

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows/part={uuid.uuid4().hex[:12]}"
        writer = rebalanced(rows, self.partition_by).write
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(own_folder(f"{self.path}/{folder}"))
        return folder

    def _append(self, kind: str, version: int, batch_id: str | None, at: int, counts: tuple, restored: int | None, folder: str) -> None:
        entry = dict(zip(LOG_FIELDS, (len(self.log), kind, version, batch_id, at, *counts, restored, folder), strict=True))
        row = self.spark.range(1).select(*(F.lit(value).cast(LOG_FIELDS[name]).alias(name) for name, value in entry.items()))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self.log.append(entry)


def micros(time: dt.datetime) -> int:
    """Microseconds since 1970; times without a zone are UTC."""
    known = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return (known - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
