"""Streams survive restarts and agree with batch; the model scores held-out and streamed trades."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import assert_same, duck
from strata.plans import model as M
from strata.plans.publish import compiled_schemas
from strata.plans.trades import read_book
from strata.session import new_path
from strata.streaming import jobs as S
from strata.streaming.replay import landing_slices, replay
from strata.streaming.score import score_messages
from strata.streaming.silver import SilverTradeSink


def test_landing_slices_partition_the_table(spark, tiny):
    msgs = spark.read.parquet(f"{tiny}/market_messages.parquet")
    parts = [msgs.where(c).count() for c in landing_slices(msgs, "landed_ts", dt.timedelta(days=7))]
    assert sum(parts) == msgs.count() and all(p > 0 for p in parts)


def test_windowed_stream_emits_closed_windows_across_restarts(spark, tiny):
    msgs = spark.read.parquet(f"{tiny}/market_messages.parquet")
    out_path = f"{spark.sparkContext.getCheckpointDir()}/test-hourly"

    def start(stream, checkpoint):
        agg = S.hourly_topic_counts(stream.withWatermark("produced_ts", S.LATE_AFTER))
        return agg.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).outputMode(
            "append").trigger(availableNow=True).start()

    run = replay(spark, msgs, "landed_ts", start, period=dt.timedelta(days=9), name="test_hourly")
    emitted = spark.read.parquet(out_path)
    batch = S.hourly_topic_counts(msgs)
    assert emitted.count() > 0
    assert emitted.exceptAll(batch.select(*emitted.columns)).count() == 0
    assert run.last_watermark is not None
    closed = batch.where(F.col("window_end") <= F.lit(run.last_watermark))
    assert closed.exceptAll(emitted.select(*closed.columns)).count() == 0


STREAM_JOBS = {
    S.stream_tumbling: S.HOURLY_COUNTS_SQL,
    S.stream_sliding: S.SLIDING_COUNTS_SQL,
    S.stream_session: S.BOOK_SESSIONS_SQL,
    S.quote_bars: S.MINUTE_BARS_SQL,
    S.stream_interval_join: S.TRADE_QUOTE_PAIRS_SQL,
    S.trade_quote_markout: S.MARKOUTS_SQL,
    S.stream_dedup: S.FIRST_COPIES_SQL,
}


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_many_shuffled_files_change_no_result(spark, tiny, tmp_path_factory, job):
    root = str(tmp_path_factory.mktemp("shuffled"))
    msgs = spark.read.parquet(f"{tiny}/market_messages.parquet")
    msgs.repartition(48, F.xxhash64("message_id")).write.parquet(f"{root}/market_messages.parquet")
    assert_same(job(spark, root), duck(tiny), STREAM_JOBS[job])


def test_zero_mid_gives_no_slippage(spark):
    # A made-up quote whose bid and ask cancel out.
    pairs = spark.sql(
        "SELECT 1L AS trade_message_id, TIMESTAMP'2025-03-03' AS trade_ts, 5.0D AS price, 'BUY' AS side,"
        " 2L AS quote_message_id, TIMESTAMP'2025-03-03' AS quote_ts, -1.0D AS bid, 1.0D AS ask"
    )
    assert S.markouts(pairs).first()["slippage_bps"] is None


def test_retried_batch_publishes_its_staged_copy(spark, tiny):
    schemas = compiled_schemas(spark, tiny, "market.trades")
    msgs = spark.read.parquet(f"{tiny}/market_messages.parquet")
    whole, broken = (SilverTradeSink(spark, new_path(spark, "test/sink"), schemas) for _ in range(2))
    for sink in (whole, broken):
        sink.create(read_book(spark, tiny))
    whole(msgs, 0)
    # The state after a crash while publishing: staged in full, one old date already gone.
    broken.stage(msgs, 0)
    gone = whole.table().where("event_date IS NOT NULL").first()["event_date"]
    left = broken.table().where(~F.col("event_date").eqNullSafe(F.lit(gone)))
    broken.rows = new_path(spark, "test/after-crash")
    left.write.partitionBy("event_date").parquet(broken.rows)
    broken(msgs, 0)
    assert broken.committed(0)
    assert_same_rows(broken.table(), whole.table())
    assert broken.quarantined().count() == whole.quarantined().count() > 0


def assert_same_rows(one, other):
    other = other.select(*one.columns)
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_stream_dedup_keeps_first_copies(spark, tiny):
    out = S.stream_dedup(spark, tiny)
    msgs = spark.read.parquet(f"{tiny}/market_messages.parquet")
    groups = msgs.groupBy("topic", "msg_key", "value", "produced_ts").agg(F.min("message_id").alias("message_id"))
    assert sorted(r[0] for r in out.select("message_id").collect()) == sorted(r[0] for r in groups.select("message_id").collect())


@pytest.fixture(scope="module")
def fitted(spark, sf):
    return M.fit_cancel_model(spark, sf)


def test_cancel_model_beats_chance_on_held_out_trades(spark, sf, fitted):
    model, holdout, _ = fitted
    scored = M.p_cancel(model.transform(holdout))
    auc = BinaryClassificationEvaluator(labelCol="_label", rawPredictionCol="p_cancel").evaluate(scored)
    assert auc >= 0.6
    assert scored.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0


def test_stream_scores_equal_batch_scores(spark, tiny, fitted):
    _, _, path = fitted
    model = PipelineModel.load(path)
    schemas = compiled_schemas(spark, tiny)
    instruments = spark.read.parquet(f"{tiny}/instruments.parquet")
    msgs = spark.read.parquet(f"{tiny}/market_messages.parquet")
    out_path = f"{spark.sparkContext.getCheckpointDir()}/test-scores"

    def start(stream, checkpoint):
        return score_messages(stream, model, schemas, instruments).writeStream.format("parquet").option(
            "path", out_path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    replay(spark, msgs, "landed_ts", start, period=dt.timedelta(days=15), name="test_scores")
    streamed = spark.read.parquet(out_path)
    batch = score_messages(msgs, model, schemas, instruments)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_binned_sessions_equal_session_windows(spark):
    from datetime import datetime, timedelta

    base = datetime(2025, 3, 3)
    minutes = [0, 10, 40, 70, 101, 131, 200, 230, 231, 400]  # gaps of exactly 30 minutes stay in one session
    rows = [("hot", base + timedelta(minutes=m)) for m in minutes] + [("cold", base), ("cold", base + timedelta(hours=5))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = S.sessions_by_bins(df, "k", "ts", S.SESSION_GAP_US)
    want = df.groupBy("k", F.session_window("ts", "30 minutes").alias("s")).agg(F.count(F.lit(1)).alias("messages"))
    want = want.select("k", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "messages")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
