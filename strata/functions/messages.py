"""Column functions for outgoing broker messages and dead letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dead-letter topic for records that fail validation.
DLQ_TOPIC = "events.dlq"
# Number of partitions of every outgoing topic.
TOPIC_PARTITIONS = 12
# Record key of a dead letter whose original key is null or empty.
UNKNOWN_KEY = "unknown"

HEADER_TYPE = "array<struct<key:string,value:string>>"
BINARY_HEADER_TYPE = "array<struct<key:string,value:binary>>"


def message_key(record_key: Column) -> Column:
    """UTF-8 bytes of the key; null and empty become null, any other text is kept byte for byte."""
    return F.encode(F.nullif(record_key, F.lit("")), "UTF-8")


def message_headers(headers: Column) -> Column:
    """Header entries in order with values as UTF-8 bytes; a null list becomes empty."""
    entries = F.coalesce(headers, F.array().cast(HEADER_TYPE))
    return F.transform(
        entries,
        lambda h: F.struct(h["key"].alias("key"), F.encode(h["value"], "UTF-8").alias("value")),
    ).cast(BINARY_HEADER_TYPE)


def empty_headers() -> Column:
    return F.array().cast(BINARY_HEADER_TYPE)


def hash_partition(text: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned number, modulo ``partitions``.

    Uses only standard digests, so any other system can reproduce the assignment.
    """
    prefix = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(partitions)).cast("int")


def partition_text(record_key: Column, value: Column) -> Column:
    """Text a record is partitioned by: its key unless null or empty, else its value (null as ``{}``)."""
    return F.when(
        record_key.isNotNull() & (record_key != F.lit("")), record_key
    ).otherwise(F.coalesce(value, F.lit("{}")))


def message_partition(hint: Column | None, record_key: Column, value: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """The explicit partition when given (0 stays 0), else the hash of key or value."""
    hashed = hash_partition(partition_text(record_key, value), partitions)
    return hashed if hint is None else F.coalesce(hint.cast("int"), hashed)


def dlq_key(record_key: Column) -> Column:
    """Record key of a dead letter: the original key unless null or empty, else ``unknown``."""
    return F.coalesce(F.nullif(record_key, F.lit("")), F.lit(UNKNOWN_KEY))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def dlq_envelope_json(topic: Column, record_key: Column, payload: Column, error: Column, timestamp_ms: Column) -> Column:
    """The dead-letter message body; nulls are written out, the payload stays raw text."""
    return F.to_json(
        F.struct(
            topic.alias("original_topic"),
            record_key.alias("original_key"),
            payload.alias("payload"),
            error.alias("error"),
            timestamp_ms.alias("timestamp_ms"),
        ),
        {"ignoreNullFields": "false"},
    )
