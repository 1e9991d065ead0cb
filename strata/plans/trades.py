"""Silver trade book jobs: change batches, keyed merges, CDC, enrichment, gold.

The silver trade book is keyed by ``(trade_id, event_date)``. Corrections
arrive as ``trade_changes``: ordered insert/update/delete rows per key, with
dirty ops (case, trailing spaces, unknown ``refresh``), null keys and replays.

Every job reads its inputs from ``root`` (a folder of Parquet tables) and
writes new table versions under the session's work root. Each returns the
table it produced, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import bucketed, layers
from strata.operators.layout import file_statistics, zorder
from strata.operators.merge import apply_changes, latest_per_key, merge_into
from strata.session import new_path
from strata.sources.tables import read_table

KEYS = ["trade_id", "event_date"]
BOOK_COLUMNS = [
    "trade_id", "event_date", "desk", "instrument", "side", "quantity",
    "price", "currency", "venue", "status", "updated_ts",
]
# Columns a matched book row takes from the latest change (venue is kept).
CHANGE_COLUMNS = ["desk", "instrument", "side", "quantity", "price", "currency", "status", "updated_ts"]
GOLD_KEYS = ["desk", "instrument", "event_date"]


def normalised_op() -> F.Column:
    return F.lower(F.trim(F.col("op")))


def latest_changes(changes: DataFrame, ops: list[str]) -> DataFrame:
    """Latest change per key among ``ops``: highest ``seq``, then highest ``change_id``.

    Replayed change rows are identical copies, so they never change the pick.
    """
    picked = changes.where(normalised_op().isin(ops))
    return latest_per_key(picked, KEYS, [F.col("seq"), F.col("change_id")])


def changes_as_book_rows(changes: DataFrame) -> DataFrame:
    """Change rows in the book's layout: ``updated_ts`` is the change time, venue unknown."""
    return changes.select(
        "trade_id", "event_date", "desk", "instrument", "side", "quantity", "price", "currency",
        F.lit(None).cast("string").alias("venue"), "status",
        F.col("changed_ts").alias("updated_ts"),
    )


def upsert_source(spark: SparkSession, root: str) -> DataFrame:
    return changes_as_book_rows(latest_changes(read_table(spark, root, "trade_changes"), ["insert", "update"]))


def read_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_book").select(*BOOK_COLUMNS)


def upsert_changes(book: DataFrame, source: DataFrame) -> DataFrame:
    """Matched rows take the change's values (nulls too) and time; new keys are inserted."""
    return merge_into(book, source, KEYS, update_columns=CHANGE_COLUMNS)


def _write_and_read(spark: SparkSession, merged: DataFrame, name: str) -> tuple[DataFrame, layers.TableStats]:
    path = new_path(spark, name)
    stats = layers.write_version(merged, path)
    return spark.read.parquet(path).select(*BOOK_COLUMNS), stats


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest insert/update per key into the trade book; returns the new version."""
    table = new_path(spark, "silver/trade_book")
    layers.write_silver(
        upsert_source(spark, root), table, KEYS, "corrections", target=read_book(spark, root), update_columns=CHANGE_COLUMNS
    )
    return layers.read_silver(spark, table).select(*BOOK_COLUMNS)


def merge_bucketed_book(spark: SparkSession, root: str) -> DataFrame:
    """The same upsert into a trade book kept in buckets, whose rows no merge shuffles again."""
    book, merged = (f"trade_book_{uuid.uuid4().hex}" for _ in range(2))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed.write_bucketed(read_book(spark, root), book, new_path(spark, "silver/bucketed_book"), KEYS, buckets)
    path = new_path(spark, "silver/bucketed_book")
    bucketed.merge_bucketed(spark, book, upsert_source(spark, root), merged, path, update_columns=CHANGE_COLUMNS)
    for name in (book, merged):  # only the catalog entries; the files stay
        spark.sql(f"DROP TABLE {name}")
    return spark.read.parquet(path).select(*BOOK_COLUMNS)


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and deleted by the trade upsert, files written and duration."""
    merged = upsert_changes(read_book(spark, root), upsert_source(spark, root))
    _, s = _write_and_read(spark, merged, "silver/trade_book")
    return spark.createDataFrame(
        [(s.rows_inserted, s.rows_updated, s.rows_deleted, s.files_written, float(s.write_duration_ms))],
        "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, files_written bigint, write_duration_ms double",
    )


def merge_update_columns(spark: SparkSession, root: str) -> DataFrame:
    """Upsert that changes only quantity, price and status of matched rows; inserts take every column."""
    merged = merge_into(read_book(spark, root), upsert_source(spark, root), KEYS, update_columns=["quantity", "price", "status"])
    table, _ = _write_and_read(spark, merged, "silver/trade_book")
    return table


def merge_update_only(spark: SparkSession, root: str) -> DataFrame:
    """Apply changes to existing rows only; changes of unknown keys are dropped."""
    merged = merge_into(
        read_book(spark, root), upsert_source(spark, root), KEYS,
        update_columns=CHANGE_COLUMNS, insert_if_not_matched=False,
    )
    table, _ = _write_and_read(spark, merged, "silver/trade_book")
    return table


def merge_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove every book row whose key a delete change names; nothing is inserted."""
    book = read_book(spark, root)
    deletes = (
        read_table(spark, root, "trade_changes")
        .where(normalised_op() == "delete")
        .select(*KEYS)
        .where(F.col("trade_id").isNotNull() & F.col("event_date").isNotNull())
        .dropDuplicates(KEYS)
    )
    keyed = deletes.select(
        *[F.col(c) if c in KEYS else F.lit(None).cast(book.schema[c].dataType).alias(c) for c in BOOK_COLUMNS]
    )
    merged = merge_into(book, keyed, KEYS, insert_if_not_matched=False, delete_when_matched=True)
    table, _ = _write_and_read(spark, merged, "silver/trade_book")
    return table


def merge_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply the same upsert batch twice, as after a failed run, and return the final table.

    Keys that matched the first time match again and are rewritten to the
    same values; source rows with a null key part can never match, so each
    replay inserts them once more.
    """
    source = upsert_source(spark, root)
    table = new_path(spark, "silver/trade_book")
    for _ in range(2):
        layers.write_silver(
            source, table, KEYS, "corrections", target=read_book(spark, root), update_columns=CHANGE_COLUMNS
        )
    return layers.read_silver(spark, table).select(*BOOK_COLUMNS)


def merge_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """For each upsert source row: does it match the book on both key parts, and how many rows."""
    changes = latest_changes(read_table(spark, root, "trade_changes"), ["insert", "update"])
    book_keys = (
        read_table(spark, root, "trade_book")
        .where(F.col("trade_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("target_rows"))
    )
    cond = (changes.trade_id == book_keys.trade_id) & (changes.event_date == book_keys.event_date)
    joined = changes.join(book_keys, cond, "left")
    rows = F.coalesce(book_keys.target_rows, F.lit(0)).cast("bigint")
    return joined.select(
        changes.trade_id, changes.event_date, changes.change_id,
        (rows > 0).alias("matched"), rows.alias("target_rows"),
    )


def checked_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes that can be applied, in the book's layout with ``op`` and their order; and the others with a reason."""
    op = normalised_op()
    good = op.isin("insert", "update", "delete") & F.col("trade_id").isNotNull() & F.col("event_date").isNotNull()
    applicable = changes.where(good).select(
        *[c for c in BOOK_COLUMNS if c not in ("venue", "updated_ts")],
        F.col("changed_ts").alias("updated_ts"), op.alias("op"), *CHANGE_ORDER,
    )
    reason = F.when(~op.isin("insert", "update", "delete"), F.lit("unknown op")).otherwise(F.lit("null key"))
    return applicable, changes.where(~good).withColumn("reason", reason)


CHANGE_ORDER = ["seq", "change_id"]


def apply_to_book(book: DataFrame, changes: DataFrame) -> DataFrame:
    """The book after checked changes; the last one of a key decides, and the key keeps the venue it had."""
    return apply_changes(
        book, changes, KEYS, [F.col(name) for name in CHANGE_ORDER], carry={"venue": F.min_by("venue", F.struct("updated_ts", "venue"))}
    )


def cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the ordered insert/update/delete feed; quarantine changes with a bad op or key.

    The last change of a key (by ``seq``, then ``change_id``) decides: a
    delete removes every book row of the key; an insert or update leaves one
    row with the change's values, its time, and the venue the book had.
    """
    changes, quarantine = checked_changes(read_table(spark, root, "trade_changes"))
    layers.append(quarantine, new_path(spark, "quarantine/trade_changes"))
    path = new_path(spark, "silver/trade_book")
    layers.append(apply_to_book(read_book(spark, root), changes), path)
    return spark.read.parquet(path).select(*BOOK_COLUMNS)


SILVER_CREATE_COLUMNS = [
    "change_id", "trade_id", "event_date", "desk", "instrument", "side", "quantity",
    "price", "currency", "status", "changed_ts",
]


def silver_create(spark: SparkSession, root: str) -> DataFrame:
    """First write of a silver table from the inserted trades: every row as it is."""
    inserts = read_table(spark, root, "trade_changes").where(normalised_op() == "insert").select(*SILVER_CREATE_COLUMNS)
    table = new_path(spark, "silver/trades_created")
    layers.write_silver(inserts, table, KEYS, "first load")
    return layers.read_silver(spark, table).select(*SILVER_CREATE_COLUMNS)


def silver_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Latest change per trade key (all ops), highest seq then highest change_id."""
    cols = ["change_id", "batch_no", "trade_id", "event_date", "op", "seq", "quantity", "price", "status", "changed_ts"]
    changes = read_table(spark, root, "trade_changes").select(*cols)
    return latest_per_key(changes, KEYS, [F.col("seq"), F.col("change_id")])


def silver_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows with their instrument's reference attributes; unmatched trades kept."""
    book = read_book(spark, root)
    dim = read_table(spark, root, "instruments").select(
        "instrument", "asset_class", F.col("currency").alias("ref_currency"), "lot_size", "active"
    )
    return book.join(dim, "instrument", "left").select(
        *BOOK_COLUMNS, "asset_class", "ref_currency", "lot_size", "active"
    )


def daily_trade_figures(book: DataFrame) -> DataFrame:
    """Daily figures by desk, instrument and date over rows not CANCELLED.

    ``net_quantity`` signs SELL negative; ``notional`` is the exact decimal
    sum of quantity x price over priced rows (null when none). Null desk or
    date form their own groups. A partial aggregation: hot instruments reduce
    inside each task before the shuffle.
    """
    live = book.where(F.col("status") != "CANCELLED")
    signed = F.when(F.col("side") == "SELL", -F.col("quantity")).otherwise(F.col("quantity"))
    notional = F.col("quantity").cast("decimal(20,0)") * F.col("price")
    return live.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(signed).cast("bigint").alias("net_quantity"),
        F.sum(notional).cast("decimal(38,4)").alias("notional"),
    )


GOLD_COLUMNS = ["desk", "instrument", "event_date", "trades", "net_quantity", "notional"]


def gold_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures of the trade book as it is."""
    return daily_trade_figures(read_book(spark, root))


def replace_gold(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a gold table (rows and schema) with ``df`` and read it back."""
    spark = df.sparkSession
    layers.write_gold(df, path)
    return spark.read.parquet(path).select(*df.columns)


def gold_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Fully replace a date-partitioned gold table; partitions absent from the new data disappear.

    The first run covers trade dates 2025-03-03..16, the second 2025-03-10..28.
    """
    book = read_book(spark, root)
    path = new_path(spark, "gold/daily_trades_by_date")
    first = daily_trade_figures(book.where(F.col("event_date").between(F.lit("2025-03-03").cast("date"), F.lit("2025-03-16").cast("date"))))
    layers.write_gold(first, path, partition_by=["event_date"], rebalance=True)
    second = daily_trade_figures(book.where(F.col("event_date").between(F.lit("2025-03-10").cast("date"), F.lit("2025-03-28").cast("date"))))
    layers.write_gold(second, path, partition_by=["event_date"], rebalance=True)
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


def gold_daily_trade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Upsert corrections into silver, then replace and cluster the gold daily summary."""
    silver = merge_upsert(spark, root)
    path = new_path(spark, "gold/daily_trade_summary")
    layers.write_gold(daily_trade_figures(silver), path, z_order_cols=GOLD_KEYS)
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


def zorder_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the trade book clustered on desk, instrument and event_date; write per-file stats."""
    book = read_book(spark, root)
    path = new_path(spark, "silver/trade_book_clustered")
    layers.append(zorder(book, GOLD_KEYS), path)
    stats_path = new_path(spark, "silver/trade_book_clustered_file_stats")
    file_statistics(spark.read.parquet(path), GOLD_KEYS).write.parquet(stats_path)
    return spark.read.parquet(path).select(*BOOK_COLUMNS)


def gold_bulk_export(spark: SparkSession, root: str, max_rows_per_file: int = 50_000) -> DataFrame:
    """Export the daily figures as header CSV files plus a row-count manifest."""
    path = new_path(spark, "export/daily_trades_csv")
    figures = daily_trade_figures(read_book(spark, root))
    manifest = export_csv(figures, path, max_rows_per_file)
    manifest_path = new_path(spark, "export/daily_trades_manifest")
    manifest.write.option("header", True).csv(manifest_path)
    return spark.read.option("header", True).schema("file string, rows bigint").csv(manifest_path)


# Quotes are doubled, outer spaces kept, and null is \N, which tells it from empty text.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, max_rows_per_file: int) -> DataFrame:
    """Write CSV files that read back equal; returns rows per file."""
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", max_rows_per_file).csv(path)
    back = read_csv_export(df.sparkSession, path, df.schema)
    return back.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of an export, equal to those written."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Rolling seven-day trade features per instrument and date, plus a latest-per-instrument lookup.

    Trades are first reduced to one row per (instrument, date), so the
    seven-day range window only ever sorts one row per day of an instrument,
    however hot the instrument is.
    """
    from pyspark.sql.window import Window

    book = read_table(spark, root, "trade_book").where(F.col("event_date").isNotNull())
    daily = book.groupBy("instrument", "event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("q"),
        F.count_if(F.col("status") == "CANCELLED").alias("c"),
        F.max("updated_ts").alias("u"),
    )
    w = Window.partitionBy("instrument").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    features = daily.select(
        "instrument", "event_date",
        F.sum("n").over(w).cast("bigint").alias("trades_7d"),
        F.sum("q").over(w).cast("bigint").alias("quantity_7d"),
        F.sum("c").over(w).cast("bigint").alias("cancelled_7d"),
        F.max("u").over(w).alias("last_update_ts"),
    )
    path = new_path(spark, "features/instrument_daily")
    layers.append(features, path)
    table = spark.read.parquet(path)
    latest = latest_per_key(table, ["instrument"], [F.col("event_date")])
    layers.append(latest, new_path(spark, "features/instrument_latest"))
    return table


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each job returns; the tests compare the jobs with it.

LATEST_UPSERT_CHANGES_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id, event_date ORDER BY seq DESC, change_id DESC) AS rn
    FROM trade_changes WHERE lower(trim(op)) IN ('insert', 'update')
  ) WHERE rn = 1
)"""

UPSERTED_BOOK_SQL = "WITH" + LATEST_UPSERT_CHANGES_SQL + """
SELECT b.trade_id, b.event_date,
  CASE WHEN s.trade_id IS NULL THEN b.desk ELSE s.desk END AS desk,
  CASE WHEN s.trade_id IS NULL THEN b.instrument ELSE s.instrument END AS instrument,
  CASE WHEN s.trade_id IS NULL THEN b.side ELSE s.side END AS side,
  CASE WHEN s.trade_id IS NULL THEN b.quantity ELSE s.quantity END AS quantity,
  CASE WHEN s.trade_id IS NULL THEN b.price ELSE s.price END AS price,
  CASE WHEN s.trade_id IS NULL THEN b.currency ELSE s.currency END AS currency,
  b.venue,
  CASE WHEN s.trade_id IS NULL THEN b.status ELSE s.status END AS status,
  CASE WHEN s.trade_id IS NULL THEN b.updated_ts ELSE s.changed_ts END AS updated_ts
FROM trade_book b LEFT JOIN latest s ON b.trade_id = s.trade_id AND b.event_date = s.event_date
UNION ALL
SELECT s.trade_id, s.event_date, s.desk, s.instrument, s.side, s.quantity, s.price, s.currency,
  NULL AS venue, s.status, s.changed_ts AS updated_ts
FROM latest s
WHERE NOT EXISTS (SELECT 1 FROM trade_book b WHERE b.trade_id = s.trade_id AND b.event_date = s.event_date)
"""

UPDATE_QTY_PRICE_STATUS_SQL = "WITH" + LATEST_UPSERT_CHANGES_SQL + """
SELECT b.trade_id, b.event_date, b.desk, b.instrument, b.side,
  CASE WHEN s.trade_id IS NULL THEN b.quantity ELSE s.quantity END AS quantity,
  CASE WHEN s.trade_id IS NULL THEN b.price ELSE s.price END AS price,
  b.currency, b.venue,
  CASE WHEN s.trade_id IS NULL THEN b.status ELSE s.status END AS status,
  b.updated_ts
FROM trade_book b LEFT JOIN latest s ON b.trade_id = s.trade_id AND b.event_date = s.event_date
UNION ALL
SELECT s.trade_id, s.event_date, s.desk, s.instrument, s.side, s.quantity, s.price, s.currency,
  NULL AS venue, s.status, s.changed_ts AS updated_ts
FROM latest s
WHERE NOT EXISTS (SELECT 1 FROM trade_book b WHERE b.trade_id = s.trade_id AND b.event_date = s.event_date)
"""

UPDATE_EXISTING_ONLY_SQL = "WITH" + LATEST_UPSERT_CHANGES_SQL + """
SELECT b.trade_id, b.event_date,
  CASE WHEN s.trade_id IS NULL THEN b.desk ELSE s.desk END AS desk,
  CASE WHEN s.trade_id IS NULL THEN b.instrument ELSE s.instrument END AS instrument,
  CASE WHEN s.trade_id IS NULL THEN b.side ELSE s.side END AS side,
  CASE WHEN s.trade_id IS NULL THEN b.quantity ELSE s.quantity END AS quantity,
  CASE WHEN s.trade_id IS NULL THEN b.price ELSE s.price END AS price,
  CASE WHEN s.trade_id IS NULL THEN b.currency ELSE s.currency END AS currency,
  b.venue,
  CASE WHEN s.trade_id IS NULL THEN b.status ELSE s.status END AS status,
  CASE WHEN s.trade_id IS NULL THEN b.updated_ts ELSE s.changed_ts END AS updated_ts
FROM trade_book b LEFT JOIN latest s ON b.trade_id = s.trade_id AND b.event_date = s.event_date
"""

DELETE_NAMED_KEYS_SQL = """
SELECT * FROM trade_book b
WHERE NOT EXISTS (
  SELECT 1 FROM trade_changes c
  WHERE lower(trim(c.op)) = 'delete' AND c.trade_id = b.trade_id AND c.event_date = b.event_date
)
"""

REPLAYED_UPSERT_SQL = UPSERTED_BOOK_SQL + """UNION ALL
SELECT s.trade_id, s.event_date, s.desk, s.instrument, s.side, s.quantity, s.price, s.currency,
  NULL AS venue, s.status, s.changed_ts AS updated_ts
FROM latest s WHERE s.trade_id IS NULL OR s.event_date IS NULL
"""

COMPOSITE_KEY_MATCH_SQL = "WITH" + LATEST_UPSERT_CHANGES_SQL + """
SELECT s.trade_id, s.event_date, s.change_id,
  count(b.trade_id) > 0 AS matched, count(b.trade_id) AS target_rows
FROM latest s LEFT JOIN trade_book b ON b.trade_id = s.trade_id AND b.event_date = s.event_date
GROUP BY s.trade_id, s.event_date, s.change_id
"""

UPSERT_COUNTS_SQL = "WITH" + LATEST_UPSERT_CHANGES_SQL + """
SELECT
  (SELECT count(*) FROM latest s WHERE NOT EXISTS (
     SELECT 1 FROM trade_book b WHERE b.trade_id = s.trade_id AND b.event_date = s.event_date)) AS rows_inserted,
  (SELECT count(*) FROM trade_book b JOIN latest s ON b.trade_id = s.trade_id AND b.event_date = s.event_date) AS rows_updated,
  0 AS rows_deleted
"""

CDC_APPLIED_SQL = """
WITH good AS (
  SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM trade_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete') AND trade_id IS NOT NULL AND event_date IS NOT NULL
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id, event_date ORDER BY seq DESC, change_id DESC) AS rn FROM good
  ) WHERE rn = 1
)
SELECT b.* FROM trade_book b
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.trade_id = b.trade_id AND l.event_date = b.event_date)
UNION ALL
SELECT l.trade_id, l.event_date, l.desk, l.instrument, l.side, l.quantity, l.price, l.currency,
  (SELECT arg_min(b.venue, (b.updated_ts, b.venue)) FROM trade_book b WHERE b.trade_id = l.trade_id AND b.event_date = l.event_date) AS venue,
  l.status, l.changed_ts AS updated_ts
FROM last l WHERE l.op <> 'delete'
"""

INSERTED_TRADES_SQL = """
SELECT change_id, trade_id, event_date, desk, instrument, side, quantity, price, currency, status, changed_ts
FROM trade_changes WHERE lower(trim(op)) = 'insert'
"""

LATEST_CHANGE_PER_KEY_SQL = """
SELECT change_id, batch_no, trade_id, event_date, op, seq, quantity, price, status, changed_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id, event_date ORDER BY seq DESC, change_id DESC) AS rn
  FROM trade_changes
) WHERE rn = 1
"""

ENRICHED_TRADES_SQL = """
SELECT b.*, i.asset_class, i.currency AS ref_currency, i.lot_size, i.active
FROM trade_book b LEFT JOIN instruments i ON b.instrument = i.instrument
"""

DAILY_TRADE_FIGURES_SQL = """
SELECT desk, instrument, event_date, count(*) AS trades,
  sum(CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END) AS net_quantity,
  sum(CAST(quantity AS DECIMAL(20,0)) * price) AS notional
FROM trade_book WHERE status <> 'CANCELLED'
GROUP BY desk, instrument, event_date
"""

DAILY_FIGURES_AFTER_UPSERT_SQL = """
WITH book AS (""" + UPSERTED_BOOK_SQL + """)
SELECT desk, instrument, event_date, count(*) AS trades,
  sum(CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END) AS net_quantity,
  sum(CAST(quantity AS DECIMAL(20,0)) * price) AS notional
FROM book WHERE status <> 'CANCELLED'
GROUP BY desk, instrument, event_date
"""

DAILY_FIGURES_SECOND_RANGE_SQL = """
SELECT desk, instrument, event_date, count(*) AS trades,
  sum(CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END) AS net_quantity,
  sum(CAST(quantity AS DECIMAL(20,0)) * price) AS notional
FROM trade_book WHERE status <> 'CANCELLED' AND event_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-28'
GROUP BY desk, instrument, event_date
"""

TRADE_BOOK_SQL = "SELECT * FROM trade_book"

ROLLING_FEATURES_SQL = """
WITH d AS (
  SELECT instrument, event_date, count(*) AS n, sum(quantity) AS q,
    count(*) FILTER (WHERE status = 'CANCELLED') AS c, max(updated_ts) AS u
  FROM trade_book WHERE event_date IS NOT NULL GROUP BY instrument, event_date
)
SELECT a.instrument, a.event_date, sum(b.n) AS trades_7d, sum(b.q) AS quantity_7d,
  sum(b.c) AS cancelled_7d, max(b.u) AS last_update_ts
FROM d a JOIN d b ON a.instrument = b.instrument AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
GROUP BY a.instrument, a.event_date
"""
