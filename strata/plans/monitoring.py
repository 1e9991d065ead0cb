"""Operational reports: producer deliveries, consumer lag, message skew, lateness and SLAs.

All reports are aggregations that combine map-side (partial aggregation)
before any shuffle, so hot keys, books and topics reduce inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators import layers
from strata.operators.merge import latest_per_key
from strata.operators.stats import exact_percentiles, top_k_per_group
from strata.session import new_path
from strata.sources.tables import read_table

# Deliveries strictly slower than this are reported as slow.
SLOW_DELIVERY_MS = 100.0
MAIN_TOPICS = ["market.trades", "market.quotes", "risk.positions"]
TOPIC_PARTITIONS = 12
# Group of all rows beside the groups of single topics, whose names follow a "=".
TOTAL = "total"


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivery reports with rows logged twice (same ``delivery_id``) counted once."""
    return read_table(spark, root, "delivery_reports").dropDuplicates(["delivery_id"])


def _with_total(df: DataFrame, group: str = "topic") -> DataFrame:
    """Rows once under their own group, marked with a leading "=", and once under ``TOTAL``."""
    return df.withColumn("_groups", F.array(F.concat(F.lit("="), F.col(group)), F.lit(TOTAL))).withColumn(
        "_g", F.explode("_groups")
    ).drop("_groups")


def _delivery_measures() -> list:
    ok = F.col("delivered")
    return [
        F.count_if(ok).alias("sent"),
        F.count_if(~ok).alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.col("value_bytes"))), F.lit(0)).cast("bigint").alias("bytes_sent"),
        F.sum(F.when(ok, F.col("latency_ms"))).alias("_latency"),
        F.count_if(ok & (F.col("latency_ms") > SLOW_DELIVERY_MS)).alias("slow"),
    ]


def delivery_totals(reports: DataFrame) -> DataFrame:
    """Per topic plus a total row (topic null): counts, bytes, mean latency and success rate.

    The total is summed from the per-topic rows (a global aggregate, so it
    exists even for no reports); the per-topic shuffle is reused for it.
    """
    per_topic = reports.groupBy("topic").agg(*_delivery_measures())
    total = per_topic.agg(
        F.lit(None).cast("string").alias("topic"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("sent", "failed", "bytes_sent")],
        F.sum("_latency").alias("_latency"),
        F.coalesce(F.sum("slow"), F.lit(0)).cast("bigint").alias("slow"),
    )
    agg = per_topic.unionByName(total)
    sent, failed = F.col("sent"), F.col("failed")
    return agg.select(
        "topic", "sent", "failed", "bytes_sent",
        F.coalesce(F.try_divide(F.col("_latency"), sent), F.lit(0.0)).cast("double").alias("avg_latency_ms"),
        F.coalesce(F.try_divide(sent, sent + failed), F.lit(0.0)).cast("double").alias("success_rate"),
        "slow",
    )


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and failed sends and delivered bytes per topic and in total."""
    return delivery_totals(deliveries(spark, root)).select("topic", "sent", "failed", "bytes_sent")


def delivery_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery latency and success rate per topic and in total (0.0 when undefined)."""
    return delivery_totals(deliveries(spark, root)).select("topic", "avg_latency_ms", "success_rate")


def slow_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Successful deliveries strictly slower than 100 ms."""
    d = deliveries(spark, root)
    return d.where(F.col("delivered") & (F.col("latency_ms") > SLOW_DELIVERY_MS)).select(
        "delivery_id", "record_id", "topic", "latency_ms"
    )


PERCENTILES = {"p50_ms": 0.5, "p99_ms": 0.99}


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 99th percentile of delivered latency per topic (linear interpolation)."""
    d = deliveries(spark, root).where(F.col("delivered"))
    return exact_percentiles(d, "topic", "latency_ms", PERCENTILES)


# Rank accuracy of the percentile sketch: 1 / 10_000 of a group's size.
SKETCH_ACCURACY = 10_000


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile per topic from mergeable quantile sketches."""
    d = deliveries(spark, root).where(F.col("delivered"))
    q = F.percentile_approx("latency_ms", [0.5, 0.99], SKETCH_ACCURACY)
    return d.groupBy("topic").agg(q.alias("q")).select(
        "topic", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")
    )


def producer_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Producer metrics per topic and in total, including exact latency percentiles; written for dashboards."""
    d = deliveries(spark, root)
    totals = delivery_totals(d)
    delivered = _with_total(d.where(F.col("delivered")).select("topic", "latency_ms"))
    pct = exact_percentiles(delivered, "_g", "latency_ms", PERCENTILES).withColumn(
        "topic", F.when(F.col("_g") != TOTAL, F.expr("substring(_g, 2)"))
    ).drop("_g")
    report = totals.join(pct, totals.topic.eqNullSafe(pct.topic), "left").select(
        totals.topic, "sent", "failed", "bytes_sent", "avg_latency_ms", "success_rate", "slow", "p50_ms", "p99_ms"
    )
    path = new_path(spark, "metrics/producer_delivery")
    layers.append(report, path)
    return spark.read.parquet(path)


def latest_commits(spark: SparkSession, root: str) -> DataFrame:
    """Latest commit per (group, topic, partition): latest ``commit_ts``, then highest ``commit_id``."""
    commits = read_table(spark, root, "consumer_offsets")
    return latest_per_key(
        commits, ["group_name", "topic", "kafka_partition"], [F.col("commit_ts"), F.col("commit_id")]
    )


def _backlog(spark: SparkSession, root: str, positions: DataFrame, offset_col: str) -> DataFrame:
    """Messages of each position's topic partition beyond its offset.

    The positions are one row per group and topic partition, so adaptive
    execution broadcasts them; every message is compared with the few
    positions of its partition and counted inside its task.
    """
    msgs = read_table(spark, root, "market_messages").select("topic", "kafka_partition", "msg_offset")
    pos = positions.select("group_name", "topic", "kafka_partition", F.col(offset_col).alias("_at"))
    beyond = msgs.join(pos, ["topic", "kafka_partition"]).where(F.col("msg_offset") > F.col("_at"))
    return beyond.groupBy("group_name", "topic", "kafka_partition").agg(F.count(F.lit(1)).alias("lag"))


def lag_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Consumer backlog per group and topic partition from its latest commit; written for alerting."""
    latest = latest_commits(spark, root).select(
        "group_name", "topic", "kafka_partition", "committed_offset", F.col("commit_ts").alias("last_commit_ts")
    )
    ends = read_table(spark, root, "market_messages").groupBy("topic", "kafka_partition").agg(
        F.max("msg_offset").alias("end_offset")
    )
    lag = _backlog(spark, root, latest, "committed_offset")
    keys = ["group_name", "topic", "kafka_partition"]
    table = (
        latest.join(ends, ["topic", "kafka_partition"], "left")
        .join(lag, keys, "left")
        .select(*keys, "committed_offset", "last_commit_ts", "end_offset", F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"))
    )
    path = new_path(spark, "metrics/consumer_lag")
    layers.append(table, path)
    return spark.read.parquet(path)


STALL_HOURS = 24


def consumer_stall_detect(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose offset on a partition has not advanced for a day while messages wait.

    Per (group, topic, partition): the highest committed offset and the
    earliest commit that reached it; stalled when that commit is more than a
    day before the newest commit of the whole log and messages lie beyond it.
    """
    commits = read_table(spark, root, "consumer_offsets")
    keys = ["group_name", "topic", "kafka_partition"]
    top = commits.groupBy(*keys).agg(
        F.max("committed_offset").alias("top"),
        F.min_by("commit_ts", F.struct(-F.col("committed_offset"), F.col("commit_ts"))).alias("stalled_since"),
    )
    end = commits.agg(F.max("commit_ts")).first()[0]
    if end is None:
        return top.select(*keys, "stalled_since", F.lit(0).cast("bigint").alias("lag")).limit(0)
    cutoff = F.lit(end).cast("timestamp") - F.expr(f"INTERVAL {STALL_HOURS} HOURS")
    stalled = top.where(F.col("stalled_since") < cutoff)
    lag = _backlog(spark, root, stalled, "top")
    return stalled.join(lag, keys).where(F.col("lag") > 0).select(*keys, "stalled_since", "lag")


def hot_key_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten message keys per topic by count and their share of the topic's messages."""
    msgs = read_table(spark, root, "market_messages").select("topic", "msg_key")
    per_key = msgs.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("messages"))
    totals = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    keyed = per_key.where(F.col("msg_key").isNotNull() & (F.col("msg_key") != ""))
    top = top_k_per_group(keyed, "topic", [F.col("messages").desc(), F.col("msg_key").asc()], k, salt=F.xxhash64("msg_key"))
    return top.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "msg_key", "messages",
        (F.col("messages") / F.col("_all")).cast("double").alias("share"),
    )


def topic_partition_grid(spark: SparkSession, topics: list[str], partitions: int) -> DataFrame:
    grid = spark.createDataFrame([(t,) for t in topics], "topic string")
    return grid.select("topic", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("kafka_partition"))


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic partition of the main topics and each partition's share against an even spread."""
    msgs = read_table(spark, root, "market_messages").where(F.col("topic").isin(MAIN_TOPICS))
    counts = msgs.groupBy("topic", "kafka_partition").agg(F.count(F.lit(1)).alias("n"))
    grid = topic_partition_grid(spark, MAIN_TOPICS, TOPIC_PARTITIONS)
    full = grid.join(counts, ["topic", "kafka_partition"], "left").withColumn("messages", F.coalesce("n", F.lit(0)).cast("bigint"))
    topic_rows = F.sum("messages").over(Window.partitionBy("topic"))
    return full.select(
        "topic", F.col("kafka_partition").cast("int").alias("kafka_partition"), "messages",
        F.coalesce(F.try_divide(F.col("messages"), topic_rows / TOPIC_PARTITIONS), F.lit(0.0)).cast("double").alias("skew"),
    )


def delay_micros() -> F.Column:
    return F.unix_micros("landed_ts") - F.unix_micros("produced_ts")


# Arrival delay buckets: upper bounds in microseconds, in order.
DELAY_BUCKETS = [
    ("lt_1s", 1_000_000),
    ("1s_1m", 60_000_000),
    ("1m_10m", 600_000_000),
    ("10m_1h", 3_600_000_000),
    ("1h_1d", 86_400_000_000),
]


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of arrival delay (landed minus produced time) per topic."""
    msgs = read_table(spark, root, "market_messages")
    d = delay_micros()
    bucket = None
    for name, bound in DELAY_BUCKETS:
        bucket = F.when(d < bound, name) if bucket is None else bucket.when(d < bound, name)
    bucket = bucket.otherwise("ge_1d")
    return msgs.groupBy("topic", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def value_digest(value: F.Column) -> F.Column:
    """SHA-256 of a message value (null for a null value): a 32-byte stand-in for grouping by the text."""
    return F.sha2(value, 256)


def retry_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Producer retry copies per topic: groups of equal key, value and producer time.

    Values are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per message instead of payloads of several kilobytes.
    """
    msgs = read_table(spark, root, "market_messages")
    groups = msgs.groupBy("topic", "msg_key", value_digest(F.col("value")).alias("v"), "produced_ts").agg(
        F.count(F.lit(1)).alias("c")
    )
    return groups.groupBy("topic").agg(
        F.count_if(F.col("c") > 1).alias("duplicate_groups"),
        F.sum(F.col("c") - 1).cast("bigint").alias("extra_copies"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct message keys per topic and UTC day (HyperLogLog++ sketches)."""
    msgs = read_table(spark, root, "market_messages")
    return msgs.groupBy("topic", F.to_date("produced_ts").alias("day")).agg(
        F.approx_count_distinct("msg_key", DISTINCT_RSD).cast("bigint").alias("keys")
    )


SLA_FIRST_DAY = "2025-03-03"
SLA_LAST_DAY = "2025-03-28"
# A message is late for the SLA when it lands more than this after production.
SLA_MAX_DELAY_US = 5 * 60 * 1_000_000
SLA_MAX_LATE_SHARE = 0.01


def sla_report(spark: SparkSession, root: str, first_day: str = SLA_FIRST_DAY, last_day: str = SLA_LAST_DAY) -> DataFrame:
    """Daily freshness and completeness of each main topic; days without messages included."""
    msgs = read_table(spark, root, "market_messages").where(F.col("topic").isin(MAIN_TOPICS))
    d = delay_micros()
    daily = msgs.groupBy(F.to_date("produced_ts").alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(d > SLA_MAX_DELAY_US).alias("late"),
        F.max(d).alias("max_delay_us"),
    )
    days = spark.createDataFrame([(t,) for t in MAIN_TOPICS], "topic string").select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"), "topic"
    )
    joined = days.join(daily, ["day", "topic"], "left")
    messages = F.coalesce("n", F.lit(0)).cast("bigint")
    late = F.coalesce("late", F.lit(0)).cast("bigint")
    return joined.select(
        "day", "topic", messages.alias("messages"), late.alias("late_messages"),
        (F.col("max_delay_us") / 1_000_000).cast("double").alias("max_delay_s"),
        ((messages > 0) & (late <= messages * SLA_MAX_LATE_SHARE)).alias("met"),
    )


def position_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily exposure per book and its change from the book's previous day with data."""
    pos = read_table(spark, root, "risk_positions").where(
        F.col("position_value").isNotNull() & ~F.isnan("position_value") & F.col("event_timestamp").isNotNull()
    )
    unique = pos.dropDuplicates(["book", "trade_id", "instrument", "position_value", "currency", "event_timestamp"])
    daily = unique.groupBy("book", F.to_date("event_timestamp").alias("day")).agg(F.sum("position_value").alias("exposure"))
    prev = F.lag("exposure").over(Window.partitionBy("book").orderBy("day"))
    return daily.select("book", "day", "exposure", (F.col("exposure") - prev).alias("change"))


# Reference SQL (DuckDB dialect).

DELIVERY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_reports)
SELECT topic, count(*) FILTER (WHERE delivered) AS sent, count(*) FILTER (WHERE NOT delivered) AS failed,
  coalesce(sum(value_bytes) FILTER (WHERE delivered), 0) AS bytes_sent
FROM d GROUP BY ROLLUP (topic)
"""

DELIVERY_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_reports)
SELECT topic,
  coalesce(sum(latency_ms) FILTER (WHERE delivered) / nullif(count(*) FILTER (WHERE delivered), 0), 0.0) AS avg_latency_ms,
  coalesce(count(*) FILTER (WHERE delivered) / nullif(count(*), 0), 0.0) AS success_rate
FROM d GROUP BY ROLLUP (topic)
"""

SLOW_DELIVERIES_SQL = """
SELECT DISTINCT delivery_id, record_id, topic, latency_ms FROM delivery_reports WHERE delivered AND latency_ms > 100
"""

LATENCY_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_reports)
SELECT topic, quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM d WHERE delivered GROUP BY topic
"""

PRODUCER_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_reports)
SELECT topic, count(*) FILTER (WHERE delivered) AS sent, count(*) FILTER (WHERE NOT delivered) AS failed,
  coalesce(sum(value_bytes) FILTER (WHERE delivered), 0) AS bytes_sent,
  coalesce(sum(latency_ms) FILTER (WHERE delivered) / nullif(count(*) FILTER (WHERE delivered), 0), 0.0) AS avg_latency_ms,
  coalesce(count(*) FILTER (WHERE delivered) / nullif(count(*), 0), 0.0) AS success_rate,
  count(*) FILTER (WHERE delivered AND latency_ms > 100) AS slow,
  quantile_cont(latency_ms, 0.5) FILTER (WHERE delivered) AS p50_ms,
  quantile_cont(latency_ms, 0.99) FILTER (WHERE delivered) AS p99_ms
FROM d GROUP BY ROLLUP (topic)
"""

CONSUMER_LAG_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_name, topic, kafka_partition
    ORDER BY commit_ts DESC, commit_id DESC) AS rn FROM c) WHERE rn = 1
),
ends AS (SELECT topic, kafka_partition, max(msg_offset) AS end_offset FROM market_messages GROUP BY topic, kafka_partition)
SELECT l.group_name, l.topic, l.kafka_partition, l.committed_offset, l.commit_ts AS last_commit_ts, e.end_offset,
  (SELECT count(*) FROM market_messages m WHERE m.topic = l.topic AND m.kafka_partition = l.kafka_partition
     AND m.msg_offset > l.committed_offset) AS lag
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e.kafka_partition = l.kafka_partition
"""

STALLED_CONSUMERS_SQL = """
WITH t AS (
  SELECT group_name, topic, kafka_partition, max(committed_offset) AS top FROM consumer_offsets GROUP BY ALL
), s AS (
  SELECT t.*, (SELECT min(c.commit_ts) FROM consumer_offsets c WHERE c.group_name = t.group_name AND c.topic = t.topic
     AND c.kafka_partition = t.kafka_partition AND c.committed_offset = t.top) AS stalled_since,
    (SELECT count(*) FROM market_messages m WHERE m.topic = t.topic AND m.kafka_partition = t.kafka_partition
     AND m.msg_offset > t.top) AS lag
  FROM t
)
SELECT group_name, topic, kafka_partition, stalled_since, lag FROM s
WHERE lag > 0 AND stalled_since < (SELECT max(commit_ts) FROM consumer_offsets) - INTERVAL 24 HOUR
"""

HOT_KEYS_SQL = """
WITH t AS (SELECT topic, count(*) AS n FROM market_messages GROUP BY topic),
k AS (SELECT topic, msg_key, count(*) AS messages FROM market_messages
      WHERE msg_key IS NOT NULL AND msg_key <> '' GROUP BY topic, msg_key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, msg_key ASC) AS rank FROM k)
SELECT r.topic, r.rank, r.msg_key, r.messages, r.messages / t.n AS share
FROM r JOIN t ON r.topic = t.topic WHERE r.rank <= 10
"""

PARTITION_SKEW_SQL = """
WITH g AS (
  SELECT topic, p AS kafka_partition FROM (VALUES ('market.trades'), ('market.quotes'), ('risk.positions')) v(topic),
    range(0, 12) r(p)
), c AS (SELECT topic, kafka_partition, count(*) AS n FROM market_messages GROUP BY ALL),
j AS (SELECT g.topic, g.kafka_partition, coalesce(c.n, 0) AS messages FROM g LEFT JOIN c USING (topic, kafka_partition))
SELECT topic, kafka_partition, messages,
  coalesce(messages / nullif(sum(messages) OVER (PARTITION BY topic) / 12.0, 0), 0.0) AS skew
FROM j
"""

LATE_ARRIVAL_SQL = """
WITH d AS (SELECT topic, epoch_us(landed_ts) - epoch_us(produced_ts) AS us FROM market_messages)
SELECT topic, CASE WHEN us < 1000000 THEN 'lt_1s' WHEN us < 60000000 THEN '1s_1m' WHEN us < 600000000 THEN '1m_10m'
  WHEN us < 3600000000 THEN '10m_1h' WHEN us < 86400000000 THEN '1h_1d' ELSE 'ge_1d' END AS bucket, count(*) AS messages
FROM d GROUP BY ALL
"""

RETRY_AUDIT_SQL = """
WITH g AS (SELECT topic, msg_key, value, produced_ts, count(*) AS c FROM market_messages GROUP BY ALL)
SELECT topic, count(*) FILTER (WHERE c > 1) AS duplicate_groups, sum(c - 1) AS extra_copies FROM g GROUP BY topic
"""

SLA_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day, t AS topic FROM range(DATE '2025-03-03', DATE '2025-03-29', INTERVAL 1 DAY) r(d),
    (VALUES ('market.trades'), ('market.quotes'), ('risk.positions')) v(t)
), m AS (
  SELECT CAST(produced_ts AT TIME ZONE 'UTC' AS DATE) AS day, topic, epoch_us(landed_ts) - epoch_us(produced_ts) AS us
  FROM market_messages
), a AS (
  SELECT day, topic, count(*) AS n, count(*) FILTER (WHERE us > 300000000) AS late, max(us) / 1e6 AS mx FROM m GROUP BY ALL
)
SELECT d.day, d.topic, coalesce(a.n, 0) AS messages, coalesce(a.late, 0) AS late_messages, a.mx AS max_delay_s,
  coalesce(a.n, 0) > 0 AND coalesce(a.late, 0) <= 0.01 * coalesce(a.n, 0) AS met
FROM days d LEFT JOIN a USING (day, topic)
"""

POSITION_CHANGE_SQL = """
WITH u AS (
  SELECT DISTINCT book, trade_id, instrument, position_value, currency, event_timestamp FROM risk_positions
  WHERE position_value IS NOT NULL AND NOT isnan(position_value) AND CAST(position_value AS VARCHAR) NOT ILIKE '%nan%'
    AND event_timestamp IS NOT NULL
), d AS (
  SELECT book, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, sum(position_value) AS exposure FROM u GROUP BY ALL
)
SELECT book, day, exposure, exposure - lag(exposure) OVER (PARTITION BY book ORDER BY day) AS change FROM d
"""
