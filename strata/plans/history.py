"""Time travel on the versioned silver trade table (``trade_versions``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators import layers
from strata.session import new_path
from strata.sources.tables import read_table

KEYS = ["trade_id", "event_date"]
VALUES = ["desk", "instrument", "quantity", "price", "status"]
STATE_COLUMNS = KEYS + VALUES
AS_OF_VERSION = 60
AS_OF_TIMESTAMP = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
FEED_FROM, FEED_TO = 40, 80
RETENTION_HOURS = 168


def versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_versions")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of the versioned trade table."""
    return H.state_as_of(versions(spark, root), KEYS).select(*STATE_COLUMNS)


def read_as_of_version(spark: SparkSession, root: str, version: int = AS_OF_VERSION) -> DataFrame:
    """The trade table as it stood at a version (60 by default)."""
    return H.state_as_of(versions(spark, root), KEYS, version).select(*STATE_COLUMNS)


def read_as_of_timestamp(spark: SparkSession, root: str, ts: dt.datetime = AS_OF_TIMESTAMP) -> DataFrame:
    """The trade table as it stood at an instant (2025-03-15T00:00:00Z by default)."""
    hist = versions(spark, root)
    return H.state_as_of(hist, KEYS, H.version_at(hist, ts)).select(*STATE_COLUMNS)


def change_feed(spark: SparkSession, root: str, start: int = FEED_FROM, end: int = FEED_TO) -> DataFrame:
    """Row changes of the trade table between two versions (40 and 80 by default)."""
    return H.change_feed(versions(spark, root), KEYS, VALUES, start, end)


def apply_retention(spark: SparkSession, history: DataFrame, path: str, hours: int = RETENTION_HOURS) -> dt.datetime:
    """Write the history needed from ``latest commit - hours`` on to ``path``; returns the cutoff.

    The cutoff and the first readable version are written beside the rows
    (``<path>/_retention``) so readers can refuse older versions.
    """
    latest = history.agg(F.max(H.COMMIT_TS)).first()[0]
    if latest is None:
        raise H.VersionNotAvailable("history is empty")
    cutoff = latest - dt.timedelta(hours=hours)
    kept = H.retained(history, KEYS, F.lit(cutoff).cast("timestamp"))
    layers.append(kept, f"{path}/rows")
    first = history.where(F.col(H.COMMIT_TS) >= F.lit(cutoff).cast("timestamp")).agg(F.min(H.VERSION)).first()[0]
    spark.createDataFrame([(cutoff, first)], "cutoff timestamp, first_readable_version bigint").write.parquet(
        f"{path}/_retention"
    )
    return cutoff


def read_retained(spark: SparkSession, path: str, version: int) -> DataFrame:
    """State at ``version`` from retained history; versions before the cutoff fail."""
    meta = spark.read.parquet(f"{path}/_retention").first()
    if meta["first_readable_version"] is None or version < meta["first_readable_version"]:
        raise H.VersionNotAvailable(f"version {version} was dropped by retention (cutoff {meta['cutoff']})")
    return H.state_as_of(spark.read.parquet(f"{path}/rows"), KEYS, version).select(*STATE_COLUMNS)


def history_retention(spark: SparkSession, root: str) -> DataFrame:
    """History older than 168 hours before the latest commit dropped; every later version still readable."""
    path = new_path(spark, "silver/trade_versions_retained")
    apply_retention(spark, versions(spark, root), path)
    return spark.read.parquet(f"{path}/rows").select(*versions(spark, root).columns)


# Reference SQL (DuckDB dialect).

def state_sql(version_filter: str) -> str:
    return f"""
SELECT trade_id, event_date, desk, instrument, quantity, price, status FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id, event_date ORDER BY _version DESC) AS rn
  FROM trade_versions WHERE {version_filter}
) WHERE rn = 1 AND _change_type <> 'delete'"""


CURRENT_STATE_SQL = state_sql("true")
STATE_AT_VERSION_60_SQL = state_sql("_version <= 60")
STATE_AT_MARCH_15_SQL = state_sql(
    "_version <= (SELECT max(_version) FROM trade_versions WHERE _commit_ts <= TIMESTAMPTZ '2025-03-15 00:00:00+00')"
)

CHANGES_40_TO_80_SQL = f"""
WITH b AS ({state_sql("_version <= 40")}), a AS ({state_sql("_version <= 80")}),
j AS (
  SELECT coalesce(a.trade_id, b.trade_id) AS trade_id, coalesce(a.event_date, b.event_date) AS event_date,
    b.trade_id IS NOT NULL AS in_b, a.trade_id IS NOT NULL AS in_a,
    b.desk AS b_desk, b.instrument AS b_instrument, b.quantity AS b_quantity, b.price AS b_price, b.status AS b_status,
    a.desk AS a_desk, a.instrument AS a_instrument, a.quantity AS a_quantity, a.price AS a_price, a.status AS a_status
  FROM b FULL OUTER JOIN a ON a.trade_id = b.trade_id AND a.event_date = b.event_date
), c AS (
  SELECT *, (b_desk IS DISTINCT FROM a_desk OR b_instrument IS DISTINCT FROM a_instrument
    OR b_quantity IS DISTINCT FROM a_quantity OR b_price IS DISTINCT FROM a_price OR b_status IS DISTINCT FROM a_status) AS changed
  FROM j
)
SELECT trade_id, event_date, a_desk AS desk, a_instrument AS instrument, a_quantity AS quantity, a_price AS price,
  a_status AS status, 'insert' AS _change_type FROM c WHERE in_a AND NOT in_b
UNION ALL
SELECT trade_id, event_date, b_desk, b_instrument, b_quantity, b_price, b_status, 'delete' FROM c WHERE in_b AND NOT in_a
UNION ALL
SELECT trade_id, event_date, b_desk, b_instrument, b_quantity, b_price, b_status, 'update_preimage' FROM c
WHERE in_a AND in_b AND changed
UNION ALL
SELECT trade_id, event_date, a_desk, a_instrument, a_quantity, a_price, a_status, 'update_postimage' FROM c
WHERE in_a AND in_b AND changed
"""

RETAINED_HISTORY_SQL = """
WITH c AS (SELECT max(_commit_ts) - INTERVAL 168 HOUR AS cutoff FROM trade_versions)
SELECT t.* FROM trade_versions t, c
WHERE NOT EXISTS (
    SELECT 1 FROM trade_versions t2 WHERE t2.trade_id = t.trade_id AND t2.event_date = t.event_date
      AND t2._version > t._version AND t2._commit_ts <= c.cutoff)
  AND NOT (t._change_type = 'delete' AND t._commit_ts <= c.cutoff)
"""
