"""Alerts for consumers that fall silent, from the stream of their offset commits.

The commits of a consumer form sessions that 24 hours without a commit close. A
closed session is a silence: it began with the session's last commit and is
certain when the watermark, which other consumers keep moving, passes its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.jobs import sessions_by_bins
from strata.streaming.replay import LANDING_PERIOD, replay

CONSUMER = ["group_name", "topic", "kafka_partition"]
SILENCE = dt.timedelta(hours=24)
SILENCE_US = SILENCE // dt.timedelta(microseconds=1)
#: How far commits may be out of order in the stream.
COMMIT_DELAY = "10 minutes"
ALERT = "group_name string, topic string, kafka_partition int, last_commit_ts timestamp, alert_ts timestamp"


def silences(commits: DataFrame) -> DataFrame:
    """Sessions of commits per consumer, as the silence that follows each."""
    session = F.session_window("commit_ts", f"{SILENCE_US} microseconds")
    return commits.groupBy(*CONSUMER, session.alias("session")).count().select(
        *CONSUMER, F.timestamp_micros(F.unix_micros("session.end") - SILENCE_US).alias("last_commit_ts"), F.col("session.end").alias("alert_ts")
    )


def silences_at_end(commits: DataFrame, alerts: DataFrame) -> DataFrame:
    """Silences after the last alert of each consumer that the newest of all commits makes certain."""
    known = alerts.groupBy(*CONSUMER).agg(F.max("last_commit_ts").alias("_known"))
    rest = commits.join(known, CONSUMER, "left").where("_known IS NULL OR commit_ts > _known")
    sessions = sessions_by_bins(rest.withColumn("consumer", F.struct(*CONSUMER)), "consumer", "commit_ts", SILENCE_US)
    newest = commits.agg(F.max("commit_ts")).first()[0]
    return sessions.where(F.col("session_end") < F.lit(newest)).select(
        "consumer.*", F.timestamp_micros(F.unix_micros("session_end") - SILENCE_US).alias("last_commit_ts"), F.col("session_end").alias("alert_ts")
    )


def stream_consumer_silence(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """One alert each time a consumer commits no offset on a topic partition for 24 hours.

    Alerts are appended to a file sink as soon as they are certain, each once
    across restarts. When a bounded replay ends, the last ones are added by the
    newest commit instead of the watermark behind it.
    """
    commits = read_table(spark, root, "consumer_offsets").select(*CONSUMER, "commit_ts")
    out = new_path(spark, "stream/consumer_silence")

    def start(stream: DataFrame, checkpoint: str):
        found = silences(stream.withWatermark("commit_ts", COMMIT_DELAY))
        return (
            found.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start()
        )

    replay(spark, commits, "commit_ts", start, period, "consumer_silence")
    alerts = spark.read.schema(ALERT).parquet(out)
    return alerts.unionByName(silences_at_end(commits, alerts))


# Reference SQL (DuckDB dialect).

CONSUMER_SILENCE_SQL = """
WITH c AS (
  SELECT DISTINCT group_name, topic, kafka_partition, commit_ts FROM consumer_offsets
), n AS (
  SELECT *, lead(commit_ts) OVER (PARTITION BY group_name, topic, kafka_partition ORDER BY commit_ts) AS following FROM c
)
SELECT group_name, topic, kafka_partition, commit_ts AS last_commit_ts, commit_ts + INTERVAL 24 HOUR AS alert_ts FROM n
WHERE coalesce(following > commit_ts + INTERVAL 24 HOUR, true) AND (SELECT max(commit_ts) FROM c) > commit_ts + INTERVAL 24 HOUR
"""
