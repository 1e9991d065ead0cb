"""Jobs over raw broker messages: typing payloads into silver, schema drift and evolution.

Messages carry JSON payloads in ``value``. Parsing is done once per row into a
``VARIANT`` (``parse_json``); every field read afterwards is a JVM
expression on that value, so a job touches each message once and never calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payload import (
    DATE_PATTERN,
    INTEGER_VARIANT_TYPES,
    UTC_TIMESTAMP_PATTERN,
    add_validation,
    field_text,
    field_value,
    is_json_object,
    json_type_name,
    parse_json,
    parse_payload,
)
from strata.operators import layers
from strata.operators.merge import latest_per_key, merge_into
from strata.plans.publish import compiled_schemas, validity_ctes
from strata.plans.trades import BOOK_COLUMNS, KEYS, read_book
from strata.session import new_path
from strata.sources.tables import read_table

TRADES_TOPIC = "market.trades"
QUOTES_TOPIC = "market.quotes"
POSITIONS_TOPIC = "risk.positions"
# Trades produced from this instant on may carry the optional strategy field.
DRIFT_CUTOFF = "2025-03-17T00:00:00Z"


def topic_messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Messages of one topic (exact name), with the parsed payload in ``_payload``."""
    msgs = read_table(spark, root, "market_messages").where(F.col("topic") == topic)
    return msgs.withColumn("_payload", parse_json(F.col("value")))


def json_object_messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Messages of ``topic`` whose value parses as a JSON object."""
    return topic_messages(spark, root, topic).where(is_json_object(F.col("_payload")))


def is_whole_or_text(payload: Column, name: str) -> Column:
    """Whether a field is a JSON string or a number written without a fraction (``700.0`` has one)."""
    return F.schema_of_variant(field_value(payload, name)).isin("STRING", *INTEGER_VARIANT_TYPES)


def whole_number(text: Column) -> Column:
    """Text of a whole number as bigint; surrounding spaces or a fraction fail (null)."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def decimal_18_4(text: Column) -> Column:
    """Numeric text as decimal(18,4) rounded half-up; spaces or non-numbers fail (null)."""
    exact = F.when(text == F.trim(text), text.try_cast("decimal(38,18)"))
    return F.round(exact, 4).try_cast("decimal(18,4)")


def iso_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def iso_utc_timestamp(text: Column) -> Column:
    return F.when(text.rlike(UTC_TIMESTAMP_PATTERN), F.try_to_timestamp(text))


def silver_cast(spark: SparkSession, root: str) -> DataFrame:
    """Typed trade payload fields, listing the fields whose raw text did not cast."""
    msgs = json_object_messages(spark, root, TRADES_TOPIC)
    p = F.col("_payload")
    raw = {n: field_text(p, n) for n in ("quantity", "price", "event_date", "exec_ts")}
    typed = {
        "quantity": F.when(is_whole_or_text(p, "quantity"), whole_number(raw["quantity"])),
        "price": decimal_18_4(raw["price"]),
        "event_date": iso_date(raw["event_date"]),
        "exec_ts": iso_utc_timestamp(raw["exec_ts"]),
    }
    failed = F.array_compact(
        F.array(*[F.when(raw[n].isNotNull() & typed[n].isNull(), F.lit(n)) for n in typed])
    )
    return msgs.select(
        "message_id",
        typed["quantity"].alias("quantity"),
        typed["price"].alias("price"),
        typed["event_date"].alias("event_date"),
        typed["exec_ts"].alias("exec_ts"),
        failed.alias("failed_fields"),
    )


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Trade payload fields added, removed or retyped from 2025-03-17 on, against before.

    Each message's top-level fields are exploded and reduced to distinct
    (field, period, JSON type) triples with a partial aggregation, so the
    shuffle carries at most a few rows per field per task.
    """
    msgs = json_object_messages(spark, root, TRADES_TOPIC)
    current = F.col("produced_ts") >= F.lit(DRIFT_CUTOFF).cast("timestamp")
    fields = msgs.select(
        current.alias("current"),
        F.explode(F.variant_get(F.col("_payload"), "$", "map<string,variant>")).alias("field", "v"),
    ).select("current", "field", json_type_name(F.col("v")).alias("t"))
    seen = fields.groupBy("field").agg(
        F.max(~F.col("current")).alias("in_base"),
        F.max(F.col("current")).alias("in_cur"),
        F.array_sort(F.collect_set(F.when(~F.col("current") & (F.col("t") != "null"), F.col("t")))).alias("baseline_types"),
        F.array_sort(F.collect_set(F.when(F.col("current") & (F.col("t") != "null"), F.col("t")))).alias("current_types"),
    )
    status = (
        F.when(~F.col("in_base"), "added")
        .when(~F.col("in_cur"), "removed")
        .when(F.col("baseline_types") != F.col("current_types"), "retyped")
        .otherwise("same")
    )
    return seen.select("field", "baseline_types", "current_types", status.alias("status"))


def header_value(headers: Column, key: str) -> Column:
    """Value of the first header entry named ``key`` (null when absent)."""
    return F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(key)), F.lit(1))["value"]


def schema_evolve(spark: SparkSession, root: str) -> DataFrame:
    """Trade messages read under the latest trade schema: defaults filled, unreadable rows flagged."""
    schemas = compiled_schemas(spark, root, TRADES_TOPIC)
    latest = schemas.get(TRADES_TOPIC + "-value")
    msgs = json_object_messages(spark, root, TRADES_TOPIC)
    default = None
    if latest is not None:
        spec = {f.name: f for f in latest.fields}.get("strategy")
        default = spec.default if spec is not None and spec.has_default else None
    strategy = F.coalesce(field_text(F.col("_payload"), "strategy"), F.lit(default).cast("string"))
    checked = add_validation(msgs, schemas, payload="_payload")
    return checked.select(
        "message_id",
        header_value(F.col("headers"), "schema_version").try_cast("int").alias("schema_version"),
        strategy.alias("strategy"),
        F.col("error").isNull().alias("upgradable"),
    )


def checked_topic_messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Messages of ``topic`` with ``_payload`` and ``error`` (null when valid under the latest schema).

    A null value counts as ``{}`` (so tombstones of topics with required fields are invalid).
    """
    schemas = compiled_schemas(spark, root, topic)
    msgs = read_table(spark, root, "market_messages").where(F.col("topic") == topic)
    return add_validation(msgs.withColumn("_payload", parse_payload(F.col("value"))), schemas)


MESSAGE_COLUMNS = [
    "message_id", "topic", "kafka_partition", "msg_offset", "msg_key", "value", "headers", "produced_ts", "landed_ts",
]
VALID_ROUTE = "valid"
QUARANTINE_ROUTE = "quarantine"


def stage_checked(
    checked: DataFrame, typed: dict[str, Column], path: str, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write validated messages once; return (typed valid rows, quarantined messages with reason).

    ``checked`` carries ``_payload`` and ``error``. One write, partitioned by
    route, stores the ``typed`` columns (plus ``keep`` message columns) of
    valid messages and the raw message with its reason for invalid ones, so
    the JSON is parsed and validated once however many later steps read the
    result.
    """
    keep = ["message_id", "produced_ts"] + [c for c in (keep or []) if c not in ("message_id", "produced_ts")]
    valid = F.col("error").isNull()
    raw = [F.col(c) if c in keep else F.when(~valid, F.col(c)).alias(c) for c in MESSAGE_COLUMNS]
    rows = checked.select(
        *raw,
        F.col("error").alias("reason"),
        *[F.when(valid, e).alias(name) for name, e in typed.items()],
        F.when(valid, F.lit(VALID_ROUTE)).otherwise(F.lit(QUARANTINE_ROUTE)).alias("route"),
    )
    layers.append(rows, path, partition_by=["route"])
    staged = checked.sparkSession.read.schema(rows.schema).parquet(path)
    good = staged.where(F.col("route") == VALID_ROUTE).select(*keep, *typed)
    bad = staged.where(F.col("route") == QUARANTINE_ROUTE).select(*MESSAGE_COLUMNS, "reason")
    return good, bad


def trade_fields() -> dict[str, Column]:
    """Typed trade book columns from a valid trade payload (price rounded half-up to 4 places)."""
    p = F.col("_payload")
    return {
        "trade_id": field_text(p, "trade_id"),
        "event_date": F.to_date(field_text(p, "event_date")),
        "desk": field_text(p, "desk"),
        "instrument": field_text(p, "instrument"),
        "side": field_text(p, "side"),
        "quantity": F.variant_get(field_value(p, "quantity"), "$", "bigint"),
        "price": decimal_18_4(field_text(p, "price")),
        "currency": field_text(p, "currency"),
        "venue": field_text(p, "venue"),
    }


def as_book_rows(trades: DataFrame) -> DataFrame:
    """Typed trade messages in the book's layout: new rows are LIVE, updated at production time."""
    return trades.select(
        "message_id", "produced_ts", *trade_fields(),
        F.lit("LIVE").alias("status"), F.col("produced_ts").alias("updated_ts"),
    )


def trade_rows(valid: DataFrame) -> DataFrame:
    """Valid trade messages (with ``_payload``) as trade book rows."""
    return as_book_rows(valid.select("message_id", "produced_ts", *[e.alias(n) for n, e in trade_fields().items()]))


# Book columns a trade message overwrites (status is kept).
MESSAGE_UPDATE_COLUMNS = ["desk", "instrument", "side", "quantity", "price", "currency", "venue", "updated_ts"]


def upsert_trade_messages(book: DataFrame, trades: DataFrame) -> DataFrame:
    """Latest message per key (produced_ts, then message_id) merged into the book."""
    latest = latest_per_key(trades, KEYS, [F.col("produced_ts"), F.col("message_id")])
    return merge_into(book, latest.select(*BOOK_COLUMNS), KEYS, update_columns=MESSAGE_UPDATE_COLUMNS)


def silver_trades_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Validate trade messages, quarantine the invalid, deduplicate and upsert into the trade book."""
    checked = checked_topic_messages(spark, root, TRADES_TOPIC)
    valid, _ = stage_checked(checked, trade_fields(), new_path(spark, "staging/trade_messages"))
    merged = upsert_trade_messages(read_book(spark, root), as_book_rows(valid))
    path = new_path(spark, "silver/trade_book")
    stats = layers.write_version(merged, path)
    layers.append(
        spark.createDataFrame([(stats.rows_inserted, stats.rows_updated)], "rows_inserted bigint, rows_updated bigint"),
        new_path(spark, "metrics/trade_upsert"),
    )
    return spark.read.parquet(path).select(*BOOK_COLUMNS)


RETRY_IDENTITY = ["msg_key", "value", "produced_ts"]


def drop_retries(df: DataFrame, identity: list[str] = RETRY_IDENTITY) -> DataFrame:
    """One row per retry group (equal identity columns, nulls equal): the smallest ``message_id``."""
    return latest_per_key(df, identity, [-F.col("message_id")])


def position_fields() -> dict[str, Column]:
    """Typed position columns from a valid position payload; absent optional fields are null."""
    p = F.col("_payload")
    return {
        "book": field_text(p, "book"),
        "trade_id": field_text(p, "trade_id"),
        "instrument": field_text(p, "instrument"),
        "position_value": F.variant_get(field_value(p, "position_value"), "$", "double"),
        "currency": field_text(p, "currency"),
        "event_timestamp": F.try_to_timestamp(field_text(p, "event_timestamp")),
    }


def silver_positions_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid position messages typed into silver rows, producer retries dropped, the invalid quarantined."""
    checked = checked_topic_messages(spark, root, POSITIONS_TOPIC)
    valid, _ = stage_checked(checked, position_fields(), new_path(spark, "staging/position_messages"), keep=RETRY_IDENTITY)
    return drop_retries(valid).select("message_id", *position_fields())


MAIN_TOPICS = [TRADES_TOPIC, QUOTES_TOPIC, POSITIONS_TOPIC]


def feed_validity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC produced day and main topic: messages, valid and invalid under the latest schema, tombstones."""
    schemas = compiled_schemas(spark, root, *MAIN_TOPICS)
    msgs = read_table(spark, root, "market_messages").where(F.col("topic").isin(MAIN_TOPICS))
    checked = add_validation(msgs.withColumn("_payload", parse_payload(F.col("value"))), schemas)
    error = F.col("error")
    return checked.groupBy(F.to_date("produced_ts").alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(error.isNull()).alias("valid"),
        F.count_if(error.isNotNull()).alias("invalid"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )


# Reference SQL (DuckDB dialect).

_TRADE_MESSAGES = "(SELECT message_id AS record_id, topic, value FROM market_messages WHERE topic = 'market.trades')"
_POSITION_MESSAGES = "(SELECT message_id AS record_id, topic, value FROM market_messages WHERE topic = 'risk.positions')"

TYPED_TRADE_FIELDS_SQL = r"""
WITH m AS (
  SELECT message_id, CAST(value AS JSON) AS j FROM market_messages
  WHERE topic = 'market.trades' AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
), raw AS (
  SELECT message_id,
    CASE WHEN json_type(j, '$.quantity') = 'NULL' THEN NULL ELSE json_extract_string(j, '$.quantity') END AS q,
    CASE WHEN json_type(j, '$.price') = 'NULL' THEN NULL ELSE json_extract_string(j, '$.price') END AS p,
    CASE WHEN json_type(j, '$.event_date') = 'NULL' THEN NULL ELSE json_extract_string(j, '$.event_date') END AS d,
    CASE WHEN json_type(j, '$.exec_ts') = 'NULL' THEN NULL ELSE json_extract_string(j, '$.exec_ts') END AS t
  FROM m
), typed AS (
  SELECT message_id, q, p, d, t,
    CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS quantity,
    CASE WHEN p = trim(p) THEN TRY_CAST(round(TRY_CAST(p AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS event_date,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:?00)')
      THEN TRY_CAST(t AS TIMESTAMPTZ) END AS exec_ts
  FROM raw
)
SELECT message_id, quantity, price, event_date, exec_ts,
  list_filter([
    CASE WHEN q IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
    CASE WHEN p IS NOT NULL AND price IS NULL THEN 'price' END,
    CASE WHEN d IS NOT NULL AND event_date IS NULL THEN 'event_date' END,
    CASE WHEN t IS NOT NULL AND exec_ts IS NULL THEN 'exec_ts' END], lambda x: x IS NOT NULL) AS failed_fields
FROM typed
"""

TRADE_FIELD_DRIFT_SQL = """
WITH m AS (
  SELECT produced_ts >= TIMESTAMPTZ '2025-03-17 00:00:00+00' AS cur, CAST(value AS JSON) AS j FROM market_messages
  WHERE topic = 'market.trades' AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
), f AS (
  SELECT cur, k AS field,
    CASE json_type(j, '$."' || k || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
      WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t
  FROM m, unnest(json_keys(j)) AS u(k)
), g AS (
  SELECT field, bool_or(NOT cur) AS in_base, bool_or(cur) AS in_cur,
    list_sort(list_distinct(list(t) FILTER (WHERE NOT cur AND t <> 'null'))) AS b,
    list_sort(list_distinct(list(t) FILTER (WHERE cur AND t <> 'null'))) AS c
  FROM f GROUP BY field
)
SELECT field, coalesce(b, []) AS baseline_types, coalesce(c, []) AS current_types,
  CASE WHEN NOT in_base THEN 'added' WHEN NOT in_cur THEN 'removed'
    WHEN coalesce(b, []) <> coalesce(c, []) THEN 'retyped' ELSE 'same' END AS status
FROM g
"""

EVOLVED_TRADES_SQL = "WITH" + validity_ctes(_TRADE_MESSAGES) + """
SELECT m.message_id,
  TRY_CAST(list_filter(m.headers, lambda h: h.key = 'schema_version')[1].value AS INTEGER) AS schema_version,
  CASE WHEN json_type(CAST(m.value AS JSON), '$.strategy') = 'NULL' THEN NULL
    ELSE json_extract_string(CAST(m.value AS JSON), '$.strategy') END AS strategy,
  c.valid AS upgradable
FROM market_messages m JOIN checked c ON c.record_id = m.message_id
WHERE m.topic = 'market.trades' AND json_valid(m.value) AND json_type(CAST(m.value AS JSON)) = 'OBJECT'
"""

TRADES_FROM_MESSAGES_SQL = "WITH" + validity_ctes(_TRADE_MESSAGES) + """,
rows AS (
  SELECT m.message_id, m.produced_ts,
    json_extract_string(CAST(m.value AS JSON), '$.trade_id') AS trade_id,
    CAST(json_extract_string(CAST(m.value AS JSON), '$.event_date') AS DATE) AS event_date,
    json_extract_string(CAST(m.value AS JSON), '$.desk') AS desk,
    json_extract_string(CAST(m.value AS JSON), '$.instrument') AS instrument,
    json_extract_string(CAST(m.value AS JSON), '$.side') AS side,
    CAST(json_extract(CAST(m.value AS JSON), '$.quantity') AS BIGINT) AS quantity,
    CAST(round(CAST(json_extract_string(CAST(m.value AS JSON), '$.price') AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS price,
    json_extract_string(CAST(m.value AS JSON), '$.currency') AS currency,
    CASE WHEN json_type(CAST(m.value AS JSON), '$.venue') = 'NULL' THEN NULL
      ELSE json_extract_string(CAST(m.value AS JSON), '$.venue') END AS venue
  FROM market_messages m JOIN checked c ON c.record_id = m.message_id AND c.valid
), s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id, event_date ORDER BY produced_ts DESC, message_id DESC) AS rn FROM rows)
  WHERE rn = 1
)
SELECT b.trade_id, b.event_date,
  CASE WHEN s.trade_id IS NULL THEN b.desk ELSE s.desk END AS desk,
  CASE WHEN s.trade_id IS NULL THEN b.instrument ELSE s.instrument END AS instrument,
  CASE WHEN s.trade_id IS NULL THEN b.side ELSE s.side END AS side,
  CASE WHEN s.trade_id IS NULL THEN b.quantity ELSE s.quantity END AS quantity,
  CASE WHEN s.trade_id IS NULL THEN b.price ELSE s.price END AS price,
  CASE WHEN s.trade_id IS NULL THEN b.currency ELSE s.currency END AS currency,
  CASE WHEN s.trade_id IS NULL THEN b.venue ELSE s.venue END AS venue,
  b.status,
  CASE WHEN s.trade_id IS NULL THEN b.updated_ts ELSE s.produced_ts END AS updated_ts
FROM trade_book b LEFT JOIN s ON b.trade_id = s.trade_id AND b.event_date = s.event_date
UNION ALL
SELECT s.trade_id, s.event_date, s.desk, s.instrument, s.side, s.quantity, s.price, s.currency, s.venue,
  'LIVE' AS status, s.produced_ts AS updated_ts
FROM s WHERE NOT EXISTS (SELECT 1 FROM trade_book b WHERE b.trade_id = s.trade_id AND b.event_date = s.event_date)
"""

POSITIONS_FROM_MESSAGES_SQL = "WITH" + validity_ctes(_POSITION_MESSAGES) + """,
v AS (
  SELECT m.* FROM market_messages m JOIN checked c ON c.record_id = m.message_id AND c.valid
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_key, value, produced_ts ORDER BY message_id) AS rn FROM v
  ) WHERE rn = 1
)
SELECT message_id,
  json_extract_string(CAST(value AS JSON), '$.book') AS book,
  CASE WHEN json_type(CAST(value AS JSON), '$.trade_id') = 'NULL' THEN NULL ELSE json_extract_string(CAST(value AS JSON), '$.trade_id') END AS trade_id,
  CASE WHEN json_type(CAST(value AS JSON), '$.instrument') = 'NULL' THEN NULL ELSE json_extract_string(CAST(value AS JSON), '$.instrument') END AS instrument,
  CAST(json_extract(CAST(value AS JSON), '$.position_value') AS DOUBLE) AS position_value,
  json_extract_string(CAST(value AS JSON), '$.currency') AS currency,
  CAST(json_extract_string(CAST(value AS JSON), '$.event_timestamp') AS TIMESTAMPTZ) AS event_timestamp
FROM firsts
"""

FEED_VALIDITY_SQL = "WITH" + validity_ctes(
    "(SELECT message_id AS record_id, topic, value FROM market_messages "
    "WHERE topic IN ('market.trades', 'market.quotes', 'risk.positions'))"
) + """
SELECT CAST(m.produced_ts AT TIME ZONE 'UTC' AS DATE) AS day, m.topic, count(*) AS messages,
  count(*) FILTER (WHERE c.valid) AS valid, count(*) FILTER (WHERE NOT c.valid) AS invalid,
  count(*) FILTER (WHERE m.value IS NULL) AS tombstones
FROM market_messages m JOIN checked c ON c.record_id = m.message_id
GROUP BY ALL
"""
