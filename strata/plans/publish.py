"""Publishing outbound records: schema resolution, validation, encoding, dead letters.

A producer hands over ``outbound_records``. Each record is validated against
the latest registered schema of its topic's value subject; valid records are
encoded as broker messages (key, value, headers, partition) and invalid ones
are wrapped in a dead-letter envelope for ``events.dlq``.

The whole routing is one projection over the records: the schema registry is
resolved once per job (one row for each subject it needs) and compiled into
JVM column expressions, so validation needs no join and no Python per row.
Both outputs are written by a single job into one outbox table partitioned by
route, which is also the shape a Kafka sink takes (one write with a per-row
``topic`` column).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import messages as M
from strata.functions.ingest import clock_column
from strata.functions.payload import (
    RecordSchema,
    add_validation,
    fetch_schemas,
    latest_schemas,
    parse_payload,
    subject_of,
)
from strata.operators import layers
from strata.session import new_path
from strata.sources.tables import read_table

PUBLISHED = "published"
DEAD_LETTER = "dlq"


def resolved_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Latest schema of every registered subject."""
    return latest_schemas(read_table(spark, root, "payload_schemas"))


def repaired_topic(topic: Column) -> Column:
    """A misspelt topic name trimmed and lower-cased."""
    return F.lower(F.trim(topic))


def compiled_schemas(spark: SparkSession, root: str, *topics: str) -> dict[str, RecordSchema]:
    """Latest schemas of the given topics' subjects; without topics, of those that outbound records name.

    Misspelt topics count under their repaired name too, as replays need it.
    """
    latest = resolved_schemas(spark, root)
    if topics:
        return fetch_schemas(latest.where(F.col("subject").isin([f"{topic}-value" for topic in topics])))
    topics = read_table(spark, root, "outbound_records").select("topic").distinct()
    spellings = F.array("topic", repaired_topic(F.col("topic")))
    named = topics.select(F.explode(F.transform(spellings, subject_of)).alias("subject"))
    return fetch_schemas(latest.join(named, "subject", "left_semi"))


def with_validation(
    records: DataFrame, schemas: dict[str, RecordSchema], topic: str = "topic", value: str = "value", encoded: str | None = None
) -> DataFrame:
    """Add ``_payload`` (parsed VARIANT) and ``error`` (null exactly when the record is valid).

    With ``encoded``, also the record re-encoded under its schema.
    """
    parsed = records.withColumn("_payload", parse_payload(F.col(value)))
    return add_validation(parsed, schemas, topic=topic, payload="_payload", error="error", encoded=encoded)


def validated_records(spark: SparkSession, root: str) -> DataFrame:
    return with_validation(read_table(spark, root, "outbound_records"), compiled_schemas(spark, root))


def payload_validate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each outbound record fits the latest schema of its topic, with the reason when not."""
    return validated_records(spark, root).select(
        "record_id", "topic", F.col("error").isNull().alias("valid"), "error"
    )


def schema_version_of(topic: Column, schemas: dict[str, RecordSchema]) -> Column:
    subject = subject_of(topic)
    expr = None
    for name in sorted(schemas):
        v = F.lit(schemas[name].version)
        expr = F.when(subject == name, v) if expr is None else expr.when(subject == name, v)
    return F.lit(None).cast("int") if expr is None else expr.cast("int")


def payload_encode(spark: SparkSession, root: str) -> DataFrame:
    """Valid records re-encoded with exactly their schema's fields, in schema order."""
    schemas = compiled_schemas(spark, root)
    recs = with_validation(read_table(spark, root, "outbound_records"), schemas, encoded="_encoded")
    return recs.where(F.col("error").isNull()).select(
        "record_id",
        subject_of(F.col("topic")).alias("subject"),
        schema_version_of(F.col("topic"), schemas).alias("version"),
        F.col("_encoded").alias("value"),
    )


def schema_resolve_latest(spark: SparkSession, root: str) -> DataFrame:
    """For every topic records name: its value subject and that subject's latest schema, or nulls."""
    topics = read_table(spark, root, "outbound_records").select("topic").distinct()
    latest = resolved_schemas(spark, root)
    joined = topics.join(latest, subject_of(topics.topic) == latest.subject, "left")
    return joined.select(
        topics.topic, subject_of(topics.topic).alias("subject"), latest.version.cast("int").alias("version"), latest.schema_json
    )


def message_key_headers(spark: SparkSession, root: str) -> DataFrame:
    """Message key and headers of every record as they are sent."""
    recs = read_table(spark, root, "outbound_records")
    return recs.select("record_id", M.message_key(F.col("record_key")).alias("key"), M.message_headers(F.col("headers")).alias("headers"))


def message_partition(spark: SparkSession, root: str) -> DataFrame:
    """Partition each record is sent to: the explicit hint, else a hash of the key, else of the value."""
    recs = read_table(spark, root, "outbound_records")
    return recs.select(
        "record_id",
        M.message_partition(F.col("partition_hint"), F.col("record_key"), F.col("value")).alias("partition"),
    )


def routed(records: DataFrame, schemas: dict[str, RecordSchema], clock: Column, batch: bool = False) -> DataFrame:
    """Every record once, as the message it becomes: published to its topic or dead-lettered.

    Columns: ``route``, ``record_id``, ``topic`` (destination), ``key``,
    ``value`` (bytes), ``headers``, ``partition``, plus the dead-letter
    fields (original topic/key/payload, error, timestamp) and the original
    record needed to replay it. ``batch`` sends without headers or partition
    hints, as a batch send does.
    """
    checked = with_validation(records, schemas, encoded="_encoded")
    valid = F.col("error").isNull()
    headers = M.empty_headers() if batch else M.message_headers(F.col("headers"))
    hint = None if batch else F.col("partition_hint")
    ts_ms = M.epoch_millis(clock)
    envelope = M.dlq_envelope_json(F.col("topic"), F.col("record_key"), F.col("value"), F.col("error"), ts_ms)
    encoded = F.col("_encoded")
    return checked.select(
        F.when(valid, F.lit(PUBLISHED)).otherwise(F.lit(DEAD_LETTER)).alias("route"),
        "record_id",
        F.when(valid, F.col("topic")).otherwise(F.lit(M.DLQ_TOPIC)).alias("destination"),
        F.when(valid, M.message_key(F.col("record_key"))).otherwise(F.encode(M.dlq_key(F.col("record_key")), "UTF-8")).alias("key"),
        F.encode(F.when(valid, encoded).otherwise(envelope), "UTF-8").alias("value"),
        F.when(valid, headers).otherwise(M.empty_headers()).alias("headers"),
        F.when(valid, M.message_partition(hint, F.col("record_key"), F.col("value"))).alias("partition"),
        F.col("topic").alias("original_topic"),
        F.col("record_key").alias("original_key"),
        F.col("value").alias("payload"),
        "error",
        ts_ms.alias("timestamp_ms"),
        F.col("headers").alias("original_headers"),
        "partition_hint",
    )


def publish(records: DataFrame, schemas: dict[str, RecordSchema], outbox: str, clock: Column | None = None, batch: bool = False) -> int:
    """Route every record and write both routes in one job; returns records written."""
    return layers.append(routed(records, schemas, clock_column(clock), batch), outbox, partition_by=["route"])


def published_messages(spark: SparkSession, outbox: str) -> DataFrame:
    return as_messages(spark.read.parquet(outbox))


def as_messages(outbox: DataFrame) -> DataFrame:
    """The published rows of an outbox as the messages that were sent."""
    out = outbox.where(F.col("route") == PUBLISHED)
    return out.select("record_id", F.col("destination").alias("topic"), "key", "value", "headers", "partition")


def dead_letters(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox).where(F.col("route") == DEAD_LETTER)


def send_counts(spark: SparkSession, outbox: str) -> DataFrame:
    return count_sends(spark.read.parquet(outbox))


def count_sends(outbox: DataFrame) -> DataFrame:
    """Records sent and failed per original topic, plus a total row with topic null."""
    out = outbox.select(F.col("original_topic").alias("topic"), "route")
    per_topic = out.groupBy("topic").agg(
        F.count_if(F.col("route") == PUBLISHED).alias("sent"),
        F.count_if(F.col("route") == DEAD_LETTER).alias("failed"),
    )
    total = per_topic.agg(
        F.lit(None).cast("string").alias("topic"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed"),
    )
    return per_topic.unionByName(total)


def _publish_job(spark: SparkSession, root: str, batch: bool, clock: dt.datetime | None = None) -> DataFrame:
    schemas = compiled_schemas(spark, root)
    outbox = new_path(spark, "outbox/batch" if batch else "outbox/records")
    publish(read_table(spark, root, "outbound_records"), schemas, outbox, clock_column(clock), batch)
    layers.append(send_counts(spark, outbox), new_path(spark, "metrics/send_counts"))
    return published_messages(spark, outbox)


def publish_records(spark: SparkSession, root: str) -> DataFrame:
    """Validate, encode and publish outbound records; invalid ones go to the dead-letter topic."""
    return _publish_job(spark, root, batch=False)


def publish_batch(spark: SparkSession, root: str) -> DataFrame:
    """Publish records as one batch: no headers, no partition hints, each record alone."""
    return _publish_job(spark, root, batch=True)


def dlq_route(spark: SparkSession, root: str) -> DataFrame:
    """Destination of every record: its own topic when valid, else the dead-letter topic."""
    recs = validated_records(spark, root)
    return recs.select(
        "record_id",
        F.when(F.col("error").isNull(), F.col("topic")).otherwise(F.lit(M.DLQ_TOPIC)).alias("destination"),
        "error",
    )


def dlq_envelope(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """The dead-letter message of each invalid record."""
    recs = validated_records(spark, root).where(F.col("error").isNotNull())
    return recs.select(
        "record_id",
        M.dlq_key(F.col("record_key")).alias("dlq_key"),
        F.col("topic").alias("original_topic"),
        F.col("record_key").alias("original_key"),
        F.col("value").alias("payload"),
        "error",
        M.epoch_millis(clock_column(clock)).alias("timestamp_ms"),
    )


def dlq_topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records and dead letters per outbound topic, with the dead-letter rate."""
    recs = validated_records(spark, root)
    agg = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error").isNotNull()).alias("dead_letters"),
    )
    return agg.withColumn("dlq_rate", (F.col("dead_letters") / F.col("records")).cast("double"))


def repair(dead: DataFrame) -> DataFrame:
    """A dead letter as an outbound record again, with topic trimmed and lower-cased and key trimmed."""
    return dead.select(
        "record_id",
        repaired_topic(F.col("original_topic")).alias("topic"),
        F.trim(F.col("original_key")).alias("record_key"),
        F.col("payload").alias("value"),
        F.col("original_headers").alias("headers"),
        "partition_hint",
    )


def replay_dead_letters(spark: SparkSession, outbox: str, schemas: dict[str, RecordSchema]) -> DataFrame:
    """Repair and revalidate dead letters; re-publish those that now pass.

    Replays are appended to ``<outbox>-replays``, which is also the record of
    what was replayed: publishing and remembering are one write, so a record
    is never published twice, whenever a run stops. Returns ``record_id,
    topic, replayed`` for the dead letters this run considered.
    """
    replays = f"{outbox}-replays"
    dead = dead_letters(spark, outbox)
    if layers.table_exists(spark, replays):
        done = spark.read.schema("record_id bigint, route string").parquet(replays).where(F.col("route") == PUBLISHED)
        dead = dead.join(done, "record_id", "left_anti")
    run = f"{replays}/run={uuid.uuid4().hex[:12]}"
    publish(repair(dead), schemas, run)
    return spark.read.schema(REPLAY_COLUMNS).parquet(run).select(
        "record_id", F.col("original_topic").alias("topic"), (F.col("route") == PUBLISHED).alias("replayed")
    )


REPLAY_COLUMNS = "record_id bigint, original_topic string, route string"


def dlq_replay(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters of a publish run, repaired and revalidated; those that pass are re-published."""
    schemas = compiled_schemas(spark, root)
    outbox = new_path(spark, "outbox/records")
    publish(read_table(spark, root, "outbound_records"), schemas, outbox)
    return replay_dead_letters(spark, outbox, schemas)


# Reference SQL (DuckDB dialect). ``validity_ctes`` restates the validation
# rule with DuckDB's JSON functions over a relation of (record_id, topic, value)
# and ends in ``checked(record_id, topic, valid)``.

def validity_ctes(records: str) -> str:
    return f"""
latest AS (
  SELECT subject, version, schema_json FROM (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM payload_schemas
  ) WHERE rn = 1
),
fields AS (
  SELECT l.subject, f.fj FROM latest l, unnest(CAST(json_extract(l.schema_json, '$.fields') AS JSON[])) AS f(fj)
),
typed AS (
  SELECT subject, json_extract_string(fj, '$.name') AS name,
    json_type(fj, '$.type') = 'ARRAY' AND contains(CAST(json_extract(fj, '$.type') AS VARCHAR), '"null"') AS optional,
    CASE WHEN json_type(fj, '$.type') <> 'ARRAY' THEN json_extract(fj, '$.type')
      WHEN json_extract_string(fj, '$.type[0]') = 'null' THEN json_extract(fj, '$.type[1]')
      ELSE json_extract(fj, '$.type[0]') END AS t
  FROM fields
),
specs AS (
  SELECT subject, name, optional,
    CASE WHEN json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$')
      WHEN json_extract_string(t, '$.logicalType') = 'date' THEN 'date'
      WHEN json_extract_string(t, '$.logicalType') IN ('timestamp-micros', 'timestamp-millis') THEN 'timestamp'
      ELSE json_extract_string(t, '$.type') END AS kind,
    CAST(json_extract(t, '$.symbols') AS VARCHAR[]) AS symbols
  FROM typed
),
recs AS (
  SELECT record_id, topic, topic || '-value' AS subject,
    CASE WHEN json_valid(coalesce(value, '{{}}')) THEN CAST(coalesce(value, '{{}}') AS JSON) END AS j
  FROM {records}
),
field_values AS (
  SELECT r.record_id, s.name, s.optional, s.kind, s.symbols,
    json_type(r.j, '$."' || s.name || '"') AS jt,
    json_extract_string(r.j, '$."' || s.name || '"') AS txt
  FROM recs r JOIN specs s ON r.subject = s.subject
  WHERE json_type(r.j) = 'OBJECT'
),
bad AS (
  SELECT DISTINCT record_id FROM field_values
  WHERE (NOT optional AND (jt IS NULL OR jt = 'NULL'))
     OR (jt IS NOT NULL AND jt <> 'NULL' AND NOT coalesce(CASE kind
          WHEN 'string' THEN jt = 'VARCHAR'
          WHEN 'enum' THEN jt = 'VARCHAR' AND list_contains(symbols, txt)
          WHEN 'long' THEN jt IN ('BIGINT', 'UBIGINT')
          WHEN 'int' THEN jt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(txt AS INTEGER) IS NOT NULL
          WHEN 'double' THEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          WHEN 'float' THEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          WHEN 'boolean' THEN jt = 'BOOLEAN'
          WHEN 'date' THEN jt = 'VARCHAR' AND regexp_full_match(txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND try_strptime(txt, '%Y-%m-%d') IS NOT NULL
          WHEN 'timestamp' THEN jt = 'VARCHAR'
            AND regexp_full_match(txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-]00:?00)')
            AND TRY_CAST(txt AS TIMESTAMPTZ) IS NOT NULL
          ELSE false END, false))
),
checked AS (
  SELECT r.record_id, r.topic,
    r.subject IN (SELECT subject FROM latest)
      AND coalesce(json_type(r.j) = 'OBJECT', false)
      AND r.record_id NOT IN (SELECT record_id FROM bad) AS valid
  FROM recs r
)"""


VALID_RECORDS_SQL = "WITH" + validity_ctes("outbound_records") + "\nSELECT record_id, topic, valid FROM checked"

ROUTES_SQL = "WITH" + validity_ctes("outbound_records") + """
SELECT record_id, CASE WHEN valid THEN topic ELSE 'events.dlq' END AS destination FROM checked"""

DLQ_RATE_BY_TOPIC_SQL = "WITH" + validity_ctes("outbound_records") + """
SELECT topic, count(*) AS records, count(*) FILTER (WHERE NOT valid) AS dead_letters,
  CAST(count(*) FILTER (WHERE NOT valid) AS DOUBLE) / count(*) AS dlq_rate
FROM checked GROUP BY topic"""

REPLAYED_DEAD_LETTERS_SQL = "WITH" + validity_ctes("""(
  SELECT o.record_id, lower(trim(o.topic)) AS topic, o.value FROM outbound_records o
  WHERE o.record_id IN (SELECT record_id FROM first_pass WHERE NOT valid)
)""").replace("latest AS (", """first_pass AS (
  SELECT record_id, valid FROM (""" + "WITH" + validity_ctes("outbound_records").replace("checked AS", "checked0 AS") + """
  SELECT record_id, valid FROM checked0)
),
latest AS (""", 1) + """
SELECT record_id, topic, valid AS replayed FROM checked"""

LATEST_SCHEMA_PER_TOPIC_SQL = """
WITH latest AS (
  SELECT subject, version, schema_json FROM (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM payload_schemas
  ) WHERE rn = 1
), topics AS (SELECT DISTINCT topic FROM outbound_records)
SELECT t.topic, t.topic || '-value' AS subject, l.version, l.schema_json
FROM topics t LEFT JOIN latest l ON l.subject = t.topic || '-value'
"""

KEYS_AND_HEADERS_SQL = """
SELECT record_id,
  CASE WHEN record_key IS NULL OR record_key = '' THEN NULL ELSE encode(record_key) END AS key,
  list_transform(coalesce(headers, []), lambda h: {'key': h.key, 'value': encode(h.value)}) AS headers
FROM outbound_records
"""

PARTITION_ASSIGNMENT_SQL = """
SELECT record_id,
  coalesce(partition_hint, CAST(CAST('0x' || substr(md5(
    CASE WHEN record_key IS NOT NULL AND record_key <> '' THEN record_key ELSE coalesce(value, '{}') END), 1, 8) AS UBIGINT) % 12 AS INTEGER)) AS partition
FROM outbound_records
"""


def dead_letter_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per outbound topic and the first rule each failed record broke."""
    recs = validated_records(spark, root).where(F.col("error").isNotNull())
    return recs.groupBy("topic", F.col("error").alias("reason")).agg(F.count(F.lit(1)).alias("dead_letters"))
