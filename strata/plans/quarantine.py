"""Repairing quarantined position messages and loading those that now pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payload import RecordSchema, add_validation, field_value, parse_payload
from strata.operators import layers
from strata.operators.quality import failed_rules
from strata.plans.market_messages import POSITIONS_TOPIC, position_fields
from strata.plans.publish import compiled_schemas, validity_ctes
from strata.plans.quality import POSITION_VALUE_HIGH, POSITION_VALUE_LOW, SUPPORTED_CURRENCIES, row_rules
from strata.session import new_path
from strata.sources.tables import read_table


def repaired_currency(payload: Column) -> Column:
    """The payload's currency without outer spaces and in upper case; null unless it is text."""
    currency = field_value(payload, "currency")
    text = F.when(F.schema_of_variant(currency) == "STRING", F.try_variant_get(currency, "$", "string"))
    return F.upper(F.trim(text))


def with_currency(payload: Column, currency: Column) -> Column:
    """The payload with its currency replaced, where there is a new one."""
    fields = F.try_variant_get(payload, "$", "map<string,variant>")
    others = F.map_filter(fields, lambda name, _: name != "currency")
    changed = F.map_concat(others, F.create_map(F.lit("currency"), currency.cast("variant")))
    return F.when(currency.isNull(), payload).otherwise(F.try_parse_json(F.to_json(changed)))


def replay_quarantined(rows: DataFrame, schemas: dict[str, RecordSchema], silver: str, kept: str) -> DataFrame:
    """Append repaired positions that pass to ``silver``, and the rest with reasons to ``kept``.

    Returns ``quarantine_id, currency, replayed``. Of producer retries only the
    first counts, and what ``silver`` already holds is not loaded again.
    """
    spark = rows.sparkSession
    messages = rows.dropDuplicates(["quarantine_id"]).withColumn("_digest", F.sha2("value", 256))
    first = messages.groupBy("msg_key", "_digest", "produced_ts").agg(F.min("quarantine_id").alias("quarantine_id"))
    parsed = (
        messages.join(first.select("quarantine_id", F.lit(True).alias("_first")), "quarantine_id", "left")
        .withColumn("topic", F.lit(POSITIONS_TOPIC))
        .withColumn("_payload", parse_payload(F.col("value")))
        .withColumn("currency", repaired_currency(F.col("_payload")))
        .withColumn("_payload", with_currency(F.col("_payload"), F.col("currency")))
    )
    checked = add_validation(parsed, schemas).withColumn("_repaired", F.col("currency"))
    typed = checked.withColumns({name: F.when(F.col("error").isNull(), value) for name, value in position_fields().items()})
    broken = F.array_join(failed_rules(row_rules()), ", ")
    reason = F.coalesce("error", F.when(F.col("_first").isNull(), "retry of an earlier message"), F.when(broken != "", broken))
    path = new_path(spark, "staging/quarantine_replay")
    typed.select(
        "quarantine_id", *position_fields(), "_repaired", "msg_key", "value", "produced_ts", reason.alias("reason")
    ).write.parquet(path)
    judged = spark.read.parquet(path)
    passing = judged.where("reason IS NULL")
    if layers.table_exists(spark, silver):
        passing = passing.join(spark.read.parquet(silver), "quarantine_id", "left_anti")
    layers.append(passing.select("quarantine_id", *position_fields()), silver)
    layers.append(judged.where("reason IS NOT NULL").select("quarantine_id", "msg_key", "value", "produced_ts", "reason"), kept)
    return judged.select("quarantine_id", F.col("_repaired").alias("currency"), F.col("reason").isNull().alias("replayed"))


def quarantine_replay_positions(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the currency of quarantined positions, check them again and load those that pass."""
    return replay_quarantined(
        read_table(spark, root, "position_quarantine"),
        compiled_schemas(spark, root, POSITIONS_TOPIC),
        new_path(spark, "silver/replayed_positions"),
        new_path(spark, "quarantine/positions"),
    )


# Reference SQL (DuckDB dialect).

_REPAIRED = """(
  SELECT quarantine_id AS record_id, 'risk.positions' AS topic, CASE WHEN cur IS NULL THEN value
    ELSE CAST(json_merge_patch(CAST(value AS JSON), json_object('currency', cur)) AS VARCHAR) END AS value FROM q)"""

REPLAYED_POSITIONS_SQL = """
WITH q AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON), '$.currency') = 'VARCHAR'
    THEN upper(trim(json_extract_string(CAST(value AS JSON), '$.currency'), ' ')) END AS cur
  FROM (SELECT DISTINCT quarantine_id, msg_key, value, produced_ts FROM position_quarantine)
), """ + validity_ctes(_REPAIRED) + f"""
SELECT q.quarantine_id, cur AS currency,
  c.valid AND q.quarantine_id = min(q.quarantine_id) OVER (PARTITION BY msg_key, q.value, produced_ts)
    AND CASE WHEN c.valid THEN coalesce(json_type(CAST(q.value AS JSON), '$.trade_id'), 'NULL') <> 'NULL'
      AND coalesce(json_type(CAST(q.value AS JSON), '$.position_value'), 'NULL') <> 'NULL'
      AND coalesce(cur IN ({", ".join(f"'{c}'" for c in SUPPORTED_CURRENCIES)}), true)
      AND CAST(json_extract(CAST(q.value AS JSON), '$.position_value') AS DOUBLE) BETWEEN {POSITION_VALUE_LOW} AND {POSITION_VALUE_HIGH}
      ELSE false END AS replayed
FROM q JOIN checked c ON c.record_id = q.quarantine_id
"""
