"""Silver trades loaded batch by batch into a table that keeps every version.

Change batches arrive daily. Each load creates the table or merges into it
through the same call, reports its row changes and can be repeated without
effect. On top of that: undoing a faulty load, and dropping old history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import history as H
from strata.operators import layers
from strata.operators.merge import latest_per_key
from strata.operators.versioned import VersionedTable
from strata.plans.trades import KEYS, normalised_op
from strata.session import new_path
from strata.sources.tables import read_table

VALUES = ["desk", "instrument", "side", "quantity", "price", "currency", "status"]
GOOD_CHANGE = "coalesce(op IN ('insert', 'update', 'delete') AND trade_id IS NOT NULL AND event_date IS NOT NULL, false)"
FAULTY_BATCH = 15
FIRST_DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
RETENTION = dt.timedelta(hours=168)


class TradeLoads:
    """Change batches and the versioned trade table they build; the table is partitioned by event date."""

    def __init__(self, spark: SparkSession, changes: DataFrame, path: str):
        changes = changes.withColumn("op", normalised_op())
        self.good, self.bad = changes.where(GOOD_CHANGE), changes.where(f"NOT {GOOD_CHANGE}")
        self.batches = [row[0] for row in changes.select("batch_no").distinct().orderBy("batch_no").collect()]
        schema = T.StructType([changes.schema[name] for name in [*KEYS, *VALUES]])
        self.table = VersionedTable(spark, path, schema, KEYS, ["event_date"])

    def quarantine(self, path: str) -> None:
        """Set aside changes with an unknown op or without a whole key, each once."""
        layers.append(self.bad.dropDuplicates(["change_id"]), path)

    def load(self, batch_no: int, commit_ts: dt.datetime | None = None) -> bool:
        """Load one batch: its last change of each key decides. False if it was loaded before."""
        batch = self.good.where(F.col("batch_no") == batch_no).select(*KEYS, *VALUES, "op", "seq", "change_id")
        return self.table.load(latest_per_key(batch, KEYS, [F.col("seq"), F.col("change_id")]), str(batch_no), commit_ts=commit_ts)

    def undo(self, batch_no: int) -> None:
        """Restore the table to how it stood before a batch, and load the later batches again without it."""
        version = self.table.loaded().get(str(batch_no))
        if version is None:
            return
        if version == 0:
            raise ValueError(f"batch {batch_no} created the table; nothing stood before it")
        self.table.restore(version - 1)
        for later in self.batches:
            if later > batch_no:
                self.load(later)


def trade_loads(spark: SparkSession, root: str, name: str) -> TradeLoads:
    return TradeLoads(spark, read_table(spark, root, "trade_changes"), new_path(spark, f"silver/{name}"))


def silver_versioned_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all change batches in order; returns the row history of the table, one version per batch."""
    loads = trade_loads(spark, root, "trades_versioned")
    loads.quarantine(new_path(spark, "quarantine/trade_changes"))
    for batch_no in loads.batches:
        loads.load(batch_no)
    return loads.table.history()


def silver_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Load all change batches, find one of them faulty, and undo it; returns the table as it stands then."""
    loads = trade_loads(spark, root, "trades_rolled_back")
    for batch_no in loads.batches:
        loads.load(batch_no)
    loads.undo(FAULTY_BATCH)
    return loads.table.read()


def silver_version_log(spark: SparkSession, root: str) -> DataFrame:
    """Load all change batches, each committed a day after the other, and drop history older than a week.

    Returns every version with its row changes and whether it can still be read.
    """
    loads = trade_loads(spark, root, "trades_retained")
    for batch_no in loads.batches:
        loads.load(batch_no, FIRST_DAY + dt.timedelta(days=batch_no))
    if loads.batches:
        loads.table.expire(FIRST_DAY + dt.timedelta(days=loads.batches[-1]) - RETENTION)
    return loads.table.versions().select(
        H.VERSION, F.col("batch_id").cast("int").alias("batch_no"), H.COMMIT_TS,
        "rows_inserted", "rows_updated", "rows_deleted", "total_rows", "readable",
    )


# Reference SQL (DuckDB dialect).

VERSIONED_LOAD_SQL = """
WITH n AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) - 1 AS v FROM (SELECT DISTINCT batch_no FROM trade_changes)),
c AS (
  SELECT *, lower(trim(op)) AS o FROM trade_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete') AND trade_id IS NOT NULL AND event_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id, event_date, batch_no ORDER BY seq DESC, change_id DESC) = 1
), l AS (
  SELECT *, coalesce(lag(o) OVER w <> 'delete', false) AS present,
    lag(desk) OVER w AS d1, lag(instrument) OVER w AS d2, lag(side) OVER w AS d3, lag(quantity) OVER w AS d4,
    lag(price) OVER w AS d5, lag(currency) OVER w AS d6, lag(status) OVER w AS d7
  FROM c WINDOW w AS (PARTITION BY trade_id, event_date ORDER BY batch_no)
)
SELECT trade_id, event_date, if(o = 'delete', d1, desk) AS desk, if(o = 'delete', d2, instrument) AS instrument,
  if(o = 'delete', d3, side) AS side, if(o = 'delete', d4, quantity) AS quantity, if(o = 'delete', d5, price) AS price,
  if(o = 'delete', d6, currency) AS currency, if(o = 'delete', d7, status) AS status, v AS _version,
  CASE WHEN o = 'delete' THEN 'delete' WHEN present THEN 'update_postimage' ELSE 'insert' END AS _change_type
FROM l JOIN n USING (batch_no) WHERE o <> 'delete' OR present
"""

WITHOUT_BATCH_15_SQL = """
SELECT trade_id, event_date, desk, instrument, side, quantity, price, currency, status FROM (
  SELECT * FROM trade_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete') AND trade_id IS NOT NULL AND event_date IS NOT NULL AND batch_no <> 15
  QUALIFY row_number() OVER (PARTITION BY trade_id, event_date ORDER BY batch_no DESC, seq DESC, change_id DESC) = 1
) WHERE lower(trim(op)) <> 'delete'
"""

VERSION_LOG_SQL = f"""
WITH h AS ({VERSIONED_LOAD_SQL}), v AS (
  SELECT row_number() OVER (ORDER BY batch_no) - 1 AS _version, batch_no, TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_days(batch_no) AS _commit_ts
  FROM (SELECT DISTINCT batch_no FROM trade_changes)
), c AS (
  SELECT v.*, count(*) FILTER (WHERE _change_type = 'insert') AS rows_inserted,
    count(*) FILTER (WHERE _change_type = 'update_postimage') AS rows_updated, count(*) FILTER (WHERE _change_type = 'delete') AS rows_deleted
  FROM v LEFT JOIN h USING (_version) GROUP BY ALL
), k AS (
  SELECT coalesce(max(_version), 0) AS kept_from FROM v WHERE _commit_ts <= (SELECT max(_commit_ts) FROM v) - INTERVAL 168 HOUR
)
SELECT _version, batch_no, _commit_ts, rows_inserted, rows_updated, rows_deleted,
  CAST(sum(rows_inserted - rows_deleted) OVER (ORDER BY _version) AS BIGINT) AS total_rows, _version >= kept_from AS readable
FROM c, k
"""
