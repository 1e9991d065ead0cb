"""Publishing outbound records as they arrive, each exactly once across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.functions.payload import RecordSchema
from strata.plans.publish import as_messages, clock_column, compiled_schemas, count_sends, routed
from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.replay import LANDING_PERIOD, replay


def publish_stream(records: DataFrame, schemas: dict[str, RecordSchema], outbox: str, checkpoint: str) -> StreamingQuery:
    """Append every arriving record to the outbox, as a message or a dead letter.

    Routing is a projection, so the file sink's own log and the checkpoint make
    each record appear exactly once.
    """
    return (
        routed(records, schemas, clock_column(None)).writeStream.format("parquet").partitionBy("route")
        .option("path", outbox).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def stream_publish_records(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Publish outbound records from a stream: valid ones to their topics, the rest as dead letters."""
    schemas, outbox = compiled_schemas(spark, root), new_path(spark, "outbox/streamed")

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return publish_stream(stream, schemas, outbox, checkpoint)

    replay(spark, read_table(spark, root, "outbound_records"), "created_ts", start, period, "outbound_records")
    rows = spark.read.parquet(outbox)
    count_sends(rows).write.parquet(new_path(spark, "metrics/streamed_sends"))
    return as_messages(rows)
