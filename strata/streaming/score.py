"""Scoring streamed trade messages with the fitted cancellation model."""

from __future__ import annotations

import datetime as dt
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payload import add_validation, parse_payload
from strata.plans.market_messages import TRADES_TOPIC, trade_rows
from strata.plans.model import feature_columns, fit_cancel_model, p_cancel, with_instrument
from strata.plans.publish import compiled_schemas
from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.replay import LANDING_PERIOD, replay


def score_messages(messages: DataFrame, model: PipelineModel, schemas, instruments: DataFrame) -> DataFrame:
    """``message_id, trade_id, p_cancel`` for trade messages valid under the latest trade schema.

    Stateless: works the same on a batch or a stream (the instrument
    dimension is a size-checked broadcast, a stream-static join).
    """
    trades = messages.where(F.col("topic") == TRADES_TOPIC).withColumn("_payload", parse_payload(F.col("value")))
    checked = add_validation(trades, schemas).where(F.col("error").isNull())
    features = feature_columns(with_instrument(trade_rows(checked), instruments))
    return p_cancel(model.transform(features)).select("message_id", "trade_id", "p_cancel")


def stream_score(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Fit and save the model, then score the trade message stream into a checkpointed sink."""
    _, _, model_path = fit_cancel_model(spark, root)
    model = PipelineModel.load(model_path)
    schemas = compiled_schemas(spark, root, TRADES_TOPIC)
    instruments = read_table(spark, root, "instruments")
    out = new_path(spark, "stream/trade_scores")

    def start(stream: DataFrame, checkpoint: str):
        scored = score_messages(stream, model, schemas, instruments)
        return (
            scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start()
        )

    replay(spark, read_table(spark, root, "market_messages"), "landed_ts", start, period, "trade_scores")
    return spark.read.schema("message_id bigint, trade_id string, p_cancel double").parquet(out)
