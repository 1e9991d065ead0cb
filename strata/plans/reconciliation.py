"""Do the tables agree: records against delivery reports, references against their targets, consumers against topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import layers
from strata.operators.merge import latest_per_key
from strata.plans.monitoring import deliveries
from strata.session import new_path
from strata.sources.tables import read_table


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every outbound record by its delivery reports; lost and failed ones are set aside for resending."""
    reports = deliveries(spark, root).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("delivered").alias("deliveries"),
        F.min(F.when(F.col("delivered"), F.col("reported_ts"))).alias("first_delivered_ts"),
    )
    records = read_table(spark, root, "outbound_records").select("record_id", F.lit(True).alias("_known"))
    outcome = (
        F.when(F.col("_known").isNull(), "unknown_record")
        .when(F.col("attempts") == 0, "unreported")
        .when(F.col("deliveries") == 0, "failed")
        .when(F.col("deliveries") > 1, "repeated")
        .otherwise("delivered")
    )
    found = records.join(reports, "record_id", "full_outer").fillna(0, ["attempts", "deliveries"]).select(
        "record_id", "attempts", "deliveries", "first_delivered_ts", outcome.alias("outcome")
    )
    path = new_path(spark, "metrics/delivery_reconciliation")
    found.write.partitionBy("outcome").parquet(path)
    table = spark.read.schema(found.schema).parquet(path)
    layers.append(table.where(F.col("outcome").isin("unreported", "failed")).select("record_id"), new_path(spark, "outbox/resend"))
    return table


def reference_check(name: str, values: DataFrame, targets: DataFrame) -> DataFrame:
    """One row: how many rows of a one-column table have a value that another one lacks.

    Rows are counted per value first, so a common value costs one row in the join.
    """
    left = values.toDF("value").where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    right = targets.toDF("value").distinct().withColumn("_found", F.lit(True))
    missing = F.col("_found").isNull()
    return left.join(right, "value", "left").agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("checked_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("rows"))), F.lit(0)).alias("failed_rows"),
        F.count_if(missing).alias("failed_values"),
        (F.count_if(missing) == 0).alias("success"),
    )


#: Column that refers, the rows of its table that count, and the column referred to.
REFERENCES = (
    ("risk_positions.currency", "true", "instruments.currency"),
    ("risk_positions.instrument", "true", "instruments.instrument"),
    ("risk_positions.trade_id", "true", "trade_book.trade_id"),
    ("trade_book.instrument", "true", "instruments.instrument"),
    ("trade_changes.trade_id", "lower(trim(op)) IN ('update', 'delete')", "trade_book.trade_id"),
    ("delivery_reports.record_id", "true", "outbound_records.record_id"),
)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Rows and values of each reference that its target table lacks."""
    checks = []
    for source, condition, target in REFERENCES:
        (table, column), (other, key) = source.split("."), target.split(".")
        values = read_table(spark, root, table).where(condition).select(column)
        checks.append(reference_check(source, values, read_table(spark, root, other).select(key)))
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result


OFFSET_BLOCK = 100_000


def messages_up_to(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``finished`` to positions: messages of their topic partition with an offset up to theirs.

    Offsets have gaps, so messages must be counted. Counts per block of
    offsets are added up first; only the block that a position falls into is
    compared message by message.
    """
    part = ["topic", "kafka_partition"]
    block = F.floor(F.col("msg_offset") / OFFSET_BLOCK)
    placed = messages.select(*part, "msg_offset", block.alias("block"))
    wanted = positions.withColumn("block", F.floor(F.col("committed_offset") / OFFSET_BLOCK))
    counts = placed.groupBy(*part, "block").agg(F.count(F.lit(1)).alias("n"))
    marks = wanted.select(*part, "block").distinct().withColumn("n", F.lit(0))
    before = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.unionByName(marks).groupBy(*part, "block").agg(F.sum("n").alias("n")).select(
        *part, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier")
    )
    offsets = wanted.select(*part, "block", "committed_offset").distinct()
    inside = offsets.join(placed, [*part, "block"]).where("msg_offset <= committed_offset").groupBy(
        *part, "committed_offset"
    ).agg(F.count(F.lit(1)).alias("_inside"))
    return (
        wanted.join(earlier, [*part, "block"])
        .join(inside, [*part, "committed_offset"], "left")
        .withColumn("finished", F.col("_earlier") + F.coalesce("_inside", F.lit(0)))
        .drop("block", "_earlier", "_inside")
    )


def consumer_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages landed, consumed and waiting per consumer group, topic and UTC hour."""
    messages = read_table(spark, root, "market_messages")
    commits = read_table(spark, root, "consumer_offsets").withColumn("hour", F.date_trunc("hour", "commit_ts"))
    part = ["group_name", "topic", "kafka_partition"]
    hourly = latest_per_key(commits, [*part, "hour"], [F.col("commit_ts"), F.col("commit_id")])
    step = F.lag("finished", 1, 0).over(Window.partitionBy(*part).orderBy("hour"))
    consumed = (
        messages_up_to(messages, hourly)
        .withColumn("_step", F.col("finished") - step)
        .groupBy("group_name", "topic", "hour")
        .agg(F.sum("_step").alias("consumed"))
    )
    landed = messages.groupBy("topic", F.date_trunc("hour", "landed_ts").alias("hour")).agg(F.count(F.lit(1)).alias("landed"))
    groups = commits.select("group_name", "topic").distinct()
    span = messages.agg(F.date_trunc("hour", F.min("landed_ts")).alias("_first"), F.date_trunc("hour", F.max("landed_ts")).alias("_last"))
    grid = groups.join(F.broadcast(span)).where("_first IS NOT NULL").select(
        "group_name", "topic", "_first", "_last", F.explode(F.expr("sequence(_first, _last, INTERVAL 1 HOUR)")).alias("hour")
    )
    so_far = Window.partitionBy("group_name", "topic").orderBy("hour")
    return (
        grid.join(consumed, ["group_name", "topic", "hour"], "full_outer")
        .join(landed, ["topic", "hour"], "left")
        .fillna(0, ["landed", "consumed"])
        .withColumn("backlog", F.sum(F.col("landed") - F.col("consumed")).over(so_far))
        .where("_first IS NOT NULL")
        .select("group_name", "topic", "hour", "landed", "consumed", "backlog")
    )


# Reference SQL (DuckDB dialect).

RECONCILED_DELIVERIES_SQL = """
WITH d AS (
  SELECT record_id, count(*) AS attempts, count(*) FILTER (delivered) AS deliveries,
    min(reported_ts) FILTER (delivered) AS first_delivered_ts
  FROM (SELECT DISTINCT delivery_id, record_id, delivered, reported_ts FROM delivery_reports) GROUP BY record_id
)
SELECT coalesce(r.record_id, d.record_id) AS record_id, coalesce(attempts, 0) AS attempts,
  coalesce(deliveries, 0) AS deliveries, first_delivered_ts,
  CASE WHEN r.record_id IS NULL THEN 'unknown_record' WHEN attempts IS NULL THEN 'unreported'
    WHEN deliveries = 0 THEN 'failed' WHEN deliveries > 1 THEN 'repeated' ELSE 'delivered' END AS outcome
FROM outbound_records r FULL JOIN d ON r.record_id = d.record_id
"""

REFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{source}' AS reference, count(*) AS checked_rows, count(*) FILTER (bad) AS failed_rows,
  count(DISTINCT v) FILTER (bad) AS failed_values, count(*) FILTER (bad) = 0 AS success
FROM (SELECT {source.split('.')[1]} AS v, {source.split('.')[1]} NOT IN (
    SELECT {target.split('.')[1]} FROM {target.split('.')[0]} WHERE {target.split('.')[1]} IS NOT NULL) AS bad
  FROM {source.split('.')[0]} WHERE {condition}) WHERE v IS NOT NULL"""
    for source, condition, target in REFERENCES
)

HOURLY_THROUGHPUT_SQL = """
WITH h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(landed_ts)), date_trunc('hour', max(landed_ts)), INTERVAL 1 HOUR)) AS hour
  FROM market_messages
), g AS (SELECT DISTINCT group_name, topic FROM consumer_offsets),
t AS (SELECT DISTINCT hour FROM (SELECT hour FROM h UNION ALL SELECT hour + INTERVAL 1 HOUR FROM h)),
p AS (
  SELECT c.group_name, c.topic, c.kafka_partition, t.hour, arg_max(committed_offset, (commit_ts, commit_id)) AS at
  FROM t JOIN consumer_offsets c ON c.commit_ts < t.hour GROUP BY ALL
), o AS (
  SELECT topic, kafka_partition, msg_offset, row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS n
  FROM market_messages
), f AS (
  SELECT p.group_name, p.topic, p.hour, sum(coalesce(o.n, 0)) AS finished
  FROM p ASOF LEFT JOIN o ON p.topic = o.topic AND p.kafka_partition = o.kafka_partition AND p.at >= o.msg_offset GROUP BY ALL
), l AS (SELECT topic, date_trunc('hour', landed_ts) AS hour, count(*) AS landed FROM market_messages GROUP BY ALL)
SELECT g.group_name, g.topic, h.hour, coalesce(l.landed, 0) AS landed,
  coalesce(b.finished, 0) - coalesce(a.finished, 0) AS consumed,
  (SELECT coalesce(sum(landed), 0) FROM l x WHERE x.topic = g.topic AND x.hour <= h.hour) - coalesce(b.finished, 0) AS backlog
FROM g CROSS JOIN h
LEFT JOIN l ON l.topic = g.topic AND l.hour = h.hour
LEFT JOIN f a ON a.group_name = g.group_name AND a.topic = g.topic AND a.hour = h.hour
LEFT JOIN f b ON b.group_name = g.group_name AND b.topic = g.topic AND b.hour = h.hour + INTERVAL 1 HOUR
"""
