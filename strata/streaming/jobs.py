"""Structured Streaming jobs over the broker message stream.

Event time is ``produced_ts``; arrival order is ``landed_ts``. A message is
late when it lands more than ten minutes after it was produced. Late rows are
removed explicitly by that rule, and every stateful job carries a ten-minute
watermark on ``produced_ts`` to bound its state. Because messages arrive in
landing order, the watermark never passes an on-time row, so the watermark
drops nothing the rule keeps.

Each job is a pure transformation shared by batch and streaming; the same
function run on the whole table closes the windows still open when a bounded
replay ends (those ending after the final watermark).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.ingest import stamp_ingest
from strata.functions.payload import is_json_object, parse_json
from strata.operators.merge import latest_per_key
from strata.session import new_path
from strata.sources.tables import read_table
from strata.streaming.replay import LANDING_PERIOD, replay

LATE_AFTER = "10 minutes"
LATE_AFTER_US = 10 * 60 * 1_000_000
TRADES_TOPIC = "market.trades"
QUOTES_TOPIC = "market.quotes"
POSITIONS_TOPIC = "risk.positions"
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def delay_micros() -> Column:
    return F.unix_micros("landed_ts") - F.unix_micros("produced_ts")


def on_time(df: DataFrame) -> DataFrame:
    """Messages landing at most ten minutes after production."""
    return df.where(delay_micros() <= LATE_AFTER_US)


def late(df: DataFrame) -> DataFrame:
    return df.where(delay_micros() > LATE_AFTER_US)


def with_payload(df: DataFrame) -> DataFrame:
    """Messages whose value parses as a JSON object, with it parsed into ``_p``."""
    parsed = df.withColumn("_p", parse_json(F.col("value")))
    return parsed.where(is_json_object(F.col("_p")))


def text_field(name: str) -> Column:
    v = F.variant_get(F.col("_p"), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def number_field(name: str) -> Column:
    v = F.variant_get(F.col("_p"), f"$.{name}", "variant")
    t = F.schema_of_variant(v)
    numeric = t.isin(list(NUMERIC_VARIANT_TYPES)) | t.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(v, "$", "double"))


def windowed(df: DataFrame, window: Column, keys: list[str], aggs: list[Column]) -> DataFrame:
    out = df.groupBy(window.alias("w"), *keys).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *[a for a in out.columns if a not in ("w", *keys)])


def hourly_topic_counts(df: DataFrame) -> DataFrame:
    """On-time messages per topic in one-hour windows aligned to the hour."""
    return windowed(on_time(df), F.window("produced_ts", "1 hour"), ["topic"], [F.count(F.lit(1)).alias("messages")])


def sliding_topic_counts(df: DataFrame) -> DataFrame:
    """On-time messages per topic in one-hour windows starting every quarter hour."""
    return windowed(
        on_time(df), F.window("produced_ts", "1 hour", "15 minutes"), ["topic"], [F.count(F.lit(1)).alias("messages")]
    )


SESSION_GAP = "30 minutes"


def book_sessions(df: DataFrame) -> DataFrame:
    """Activity sessions per position book (message key), closed by 30 minutes of silence."""
    pos = on_time(df).where((F.col("topic") == POSITIONS_TOPIC) & F.col("msg_key").isNotNull())
    out = pos.groupBy("msg_key", F.session_window("produced_ts", SESSION_GAP).alias("s")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return out.select("msg_key", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "messages")


def sessions_by_bins(df: DataFrame, key: str, ts: str, gap_us: int) -> DataFrame:
    """Sessions per key closed by a silence longer than ``gap_us`` (exactly ``gap_us`` stays), in batch.

    Events are first summarised per key and gap-length time bin (first and
    last time, count) with a partial aggregation. Two events in one bin are
    less than a gap apart, so a session can only break between bins: the
    per-key ordered window runs over at most one row per bin of the time
    span, however many events a hot key has.
    """
    t = F.unix_micros(F.col(ts))
    bins = df.groupBy(key, F.floor(t / F.lit(gap_us)).alias("_bin")).agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(key).orderBy("_bin")
    prev_hi = F.lag("_hi").over(w)
    starts = bins.withColumn(
        "_start", (prev_hi.isNull() | ((F.unix_micros("_lo") - F.unix_micros(prev_hi)) > F.lit(gap_us))).cast("int")
    )
    numbered = starts.withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_sid").agg(
        F.min("_lo").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("_hi")) + F.lit(gap_us)).alias("session_end"),
        F.count(F.lit(1)).alias("_bins"),
        F.sum("_n").alias("messages"),
    ).drop("_sid", "_bins")


SESSION_GAP_US = 30 * 60 * 1_000_000


def book_sessions_batch(df: DataFrame) -> DataFrame:
    """``book_sessions`` for a bounded input, computed without sorting any key's events in one task."""
    pos = on_time(df).where((F.col("topic") == POSITIONS_TOPIC) & F.col("msg_key").isNotNull())
    return sessions_by_bins(pos, "msg_key", "produced_ts", SESSION_GAP_US).select(
        "msg_key", "session_start", "session_end", "messages"
    )


def quote_mids(df: DataFrame) -> DataFrame:
    """On-time quotes with a text instrument and numeric bid and ask, with their mid price."""
    q = with_payload(on_time(df).where(F.col("topic") == QUOTES_TOPIC)).select(
        "message_id", "produced_ts", text_field("instrument").alias("instrument"),
        number_field("bid").alias("bid"), number_field("ask").alias("ask"),
    )
    q = q.where(F.col("instrument").isNotNull() & F.col("bid").isNotNull() & F.col("ask").isNotNull())
    return q.withColumn("mid", (F.col("bid") + F.col("ask")) / 2)


def minute_bars(df: DataFrame) -> DataFrame:
    """One-minute open/high/low/close of quote mids per instrument."""
    q = quote_mids(df)
    first_key = F.struct(-F.unix_micros("produced_ts"), -F.col("message_id"))
    last_key = F.struct(F.unix_micros("produced_ts"), F.col("message_id"))
    return windowed(q, F.window("produced_ts", "1 minute"), ["instrument"], [
        F.max_by("mid", first_key).alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", last_key).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    ])


RETRY_GAP = "30 seconds"


def first_copies(df: DataFrame) -> DataFrame:
    """One row per producer retry group (equal topic, key, value and producer time): the first copy.

    Copies land within 30 seconds of the first, so a group is a session of
    landing times with a 30-second gap; the session window on the arrival
    column makes the state expire once no copy can still arrive. State holds
    a digest of the value, not the text.
    """
    copies = df.withColumn("_digest", F.sha2("value", 256))
    g = copies.groupBy("topic", "msg_key", "_digest", "produced_ts", F.session_window("landed_ts", RETRY_GAP).alias("s")).agg(
        F.min("message_id").alias("message_id")
    )
    return g.select("message_id", "topic", "msg_key", "produced_ts", F.col("s.end").alias("_closes"))


INTERVAL_JOIN_SECONDS = 5
MARKOUT_LOOKBACK_SECONDS = 60


def trade_side(df: DataFrame) -> DataFrame:
    return with_payload(on_time(df).where(F.col("topic") == TRADES_TOPIC)).select(
        F.col("message_id").alias("trade_message_id"), F.col("produced_ts").alias("trade_ts"),
        text_field("instrument").alias("instrument"), number_field("price").alias("price"), text_field("side").alias("side"),
    ).where(F.col("instrument").isNotNull())


def quote_side(df: DataFrame) -> DataFrame:
    return with_payload(on_time(df).where(F.col("topic") == QUOTES_TOPIC)).select(
        F.col("message_id").alias("quote_message_id"), F.col("produced_ts").alias("quote_ts"),
        text_field("instrument").alias("q_instrument"), number_field("bid").alias("bid"), number_field("ask").alias("ask"),
    ).where(F.col("q_instrument").isNotNull())


def trade_quote_pairs(trades: DataFrame, quotes: DataFrame, seconds: int, how: str = "inner") -> DataFrame:
    """Trades joined to quotes of the same instrument produced up to ``seconds`` before them.

    With ``how="left"`` trades without such a quote stay, with nulls.

    Both sides also carry a time bucket of that length, so that a hot
    instrument spreads over tasks. A trade looks back no further than one
    bucket: each quote therefore stands in its own bucket and in the next.
    """
    bucket = seconds * 1_000_000
    trades = trades.withColumn("_bucket", F.floor(F.unix_micros("trade_ts") / bucket))
    own = F.floor(F.unix_micros("quote_ts") / bucket)
    quotes = quotes.withColumn("_q_bucket", F.explode(F.array(own, own + 1)))
    cond = (
        (F.col("instrument") == F.col("q_instrument"))
        & (F.col("_bucket") == F.col("_q_bucket"))
        & (F.col("quote_ts") >= F.col("trade_ts") - F.expr(f"INTERVAL {seconds} SECONDS"))
        & (F.col("quote_ts") <= F.col("trade_ts"))
    )
    return trades.join(quotes, cond, how)


def markouts(pairs: DataFrame) -> DataFrame:
    """Per trade: the latest quote in the look-back (ties to the highest id) and slippage from its mid (null for a mid of 0)."""
    best = pairs.groupBy("trade_message_id", "trade_ts", "price", "side").agg(
        F.max_by(F.struct("quote_message_id", "bid", "ask"), F.struct("quote_ts", "quote_message_id")).alias("q")
    )
    mid = (F.col("q.bid") + F.col("q.ask")) / 2
    bps = F.try_divide(F.col("price") - mid, mid) * 10000
    return best.select(
        "trade_message_id", "trade_ts", F.col("q.quote_message_id").alias("quote_message_id"), mid.alias("mid"),
        F.when(F.col("side") == "SELL", -bps).otherwise(bps).alias("slippage_bps"),
    )


def markout_trades(df: DataFrame) -> DataFrame:
    return trade_side(df).where(F.col("price").isNotNull() & F.col("side").isNotNull())


def markout_quotes(df: DataFrame) -> DataFrame:
    return quote_side(df).where(F.col("bid").isNotNull() & F.col("ask").isNotNull())


def after_last_session(source: DataFrame, sessions: DataFrame) -> DataFrame:
    """Messages of each book after the last event of its last finished session."""
    last = sessions.groupBy("msg_key").agg((F.max("session_end") - F.expr(f"INTERVAL {SESSION_GAP}")).alias("_last"))
    return source.join(last, "msg_key", "left").where("_last IS NULL OR produced_ts > _last").drop("_last")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_messages")


def _file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append"):
    return (
        df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode(mode).trigger(availableNow=True).start()
    )


def run_windowed(
    spark: SparkSession,
    root: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    end_col: str,
    watermark_col: str = "produced_ts",
    delay: str = LATE_AFTER,
    period: dt.timedelta = LANDING_PERIOD,
    span: str | None = None,
    batch_transform: Callable[[DataFrame], DataFrame] | None = None,
    unfinished: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replay messages through an append-mode windowed aggregation, then close the open windows.

    Windows the final watermark has passed were emitted by the stream; the
    rest (ending after it) are what a bounded replay leaves open, and are
    computed by the same transformation in batch. With ``span`` (the longest
    a window or group can stretch over ``watermark_col``) that batch reads
    only rows within ``span`` of the watermark. Where no such bound exists,
    ``unfinished(source, emitted)`` picks the rows that open windows can hold.
    ``batch_transform`` replaces ``transform`` for that batch when a bounded
    input allows a cheaper plan with the same result.
    """
    source = messages(spark, root)
    out = new_path(spark, f"stream/{name}")

    def start(stream: DataFrame, checkpoint: str):
        return _file_sink(transform(stream.withWatermark(watermark_col, delay)), out, checkpoint)

    run = replay(spark, source, "landed_ts", start, period, name)
    wm = run.last_watermark
    tail = source
    if wm is not None and span is not None:
        tail = source.where(F.col(watermark_col) >= F.lit(wm).cast("timestamp") - F.expr(f"INTERVAL {span}"))
    emitted = spark.read.schema((batch_transform or transform)(source).schema).parquet(out)
    if wm is not None and unfinished is not None:
        tail = unfinished(source, emitted)
    batch = (batch_transform or transform)(tail)
    still_open = batch if wm is None else batch.where(F.col(end_col) > F.lit(wm).cast("timestamp"))
    return emitted.unionByName(still_open)


def stream_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Hourly on-time message counts per topic from the message stream."""
    return run_windowed(spark, root, "hourly_topic_counts", hourly_topic_counts, "window_end", span="1 hour")


def stream_sliding(spark: SparkSession, root: str) -> DataFrame:
    """One-hour on-time message counts per topic, sliding every 15 minutes."""
    return run_windowed(spark, root, "sliding_topic_counts", sliding_topic_counts, "window_end", span="1 hour")


def stream_session(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per position book from the position stream (30-minute gap)."""
    return run_windowed(
        spark, root, "book_sessions", book_sessions, "session_end",
        batch_transform=book_sessions_batch, unfinished=after_last_session,
    )


def quote_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC bars of quote mid prices per instrument from the stream."""
    return run_windowed(spark, root, "quote_bars", minute_bars, "window_end", span="1 minute")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Message stream with producer retry copies dropped (first copy kept); nothing dropped for lateness."""
    out = run_windowed(
        spark, root, "first_copies", first_copies, "_closes", watermark_col="landed_ts", delay=RETRY_GAP, span="1 minute"
    )
    return out.drop("_closes")


def stream_interval_join(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Streamed trades joined to streamed quotes of the same instrument produced up to 5 s before."""
    source = messages(spark, root)
    out = new_path(spark, "stream/trade_quote_pairs")
    cols = ["trade_message_id", "quote_message_id", "instrument"]

    def start(stream: DataFrame, checkpoint: str):
        s = stream.withWatermark("produced_ts", LATE_AFTER)
        pairs = trade_quote_pairs(trade_side(s), quote_side(s), INTERVAL_JOIN_SECONDS).select(*cols)
        return _file_sink(pairs, out, checkpoint)

    replay(spark, source, "landed_ts", start, period, "trade_quote_pairs")
    return spark.read.schema("trade_message_id bigint, quote_message_id bigint, instrument string").parquet(out)


UNQUOTED_COLUMNS = "trade_message_id bigint, instrument string, produced_ts timestamp"


def unquoted_trades(df: DataFrame) -> DataFrame:
    """On-time trades without an on-time quote of their instrument in the seconds before.

    As a stream, a trade waits in the join's state until the watermark shows
    that no quote can come any more.
    """
    pairs = trade_quote_pairs(trade_side(df), quote_side(df), INTERVAL_JOIN_SECONDS, how="left")
    return pairs.where("quote_message_id IS NULL").select("trade_message_id", "instrument", F.col("trade_ts").alias("produced_ts"))


def stream_unquoted_trades(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Streamed trades for which no quote of their instrument was produced in the five seconds before.

    Trades still waiting when a bounded replay ends are decided from the rows
    around the last watermark.
    """
    source, out = messages(spark, root), new_path(spark, "stream/unquoted_trades")

    def start(stream: DataFrame, checkpoint: str):
        return _file_sink(unquoted_trades(stream.withWatermark("produced_ts", LATE_AFTER)), out, checkpoint)

    watermark = replay(spark, source, "landed_ts", start, period, "unquoted_trades").last_watermark
    emitted = spark.read.schema(UNQUOTED_COLUMNS).parquet(out)
    tail = source
    if watermark is not None:
        tail = source.where(F.col("produced_ts") >= F.lit(watermark - dt.timedelta(minutes=2)))
    waiting = unquoted_trades(tail)
    if watermark is not None:
        waiting = waiting.where(F.col("produced_ts") >= F.lit(watermark - dt.timedelta(minutes=1)))
    return emitted.unionByName(waiting.join(emitted.select("trade_message_id"), "trade_message_id", "left_anti"))


def trade_quote_markout(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """For each streamed trade, the latest quote of its instrument in the prior minute and the slippage.

    A stream-stream interval join feeds an append-mode aggregation keyed by
    the trade and its event time; a trade's markout is emitted once the
    watermark shows no earlier quote can still arrive. Trades still waiting
    when a bounded replay ends are completed from the whole input.
    """
    source = messages(spark, root)
    out = new_path(spark, "stream/markouts")

    def build(df: DataFrame) -> DataFrame:
        return markouts(trade_quote_pairs(markout_trades(df), markout_quotes(df), MARKOUT_LOOKBACK_SECONDS))

    def start(stream: DataFrame, checkpoint: str):
        s = stream.withWatermark("produced_ts", LATE_AFTER)
        return _file_sink(build(s), out, checkpoint)

    run = replay(spark, source, "landed_ts", start, period, "markouts")
    wm = run.last_watermark
    tail = source
    if wm is not None:
        # Trades a few minutes before the watermark may still wait in the join and
        # aggregation state; their quotes lie at most the look-back before them.
        tail = source.where(F.col("produced_ts") >= F.lit(wm).cast("timestamp") - F.expr("INTERVAL 12 MINUTES"))
    batch = build(tail)
    if wm is not None:
        batch = batch.where(F.col("trade_ts") >= F.lit(wm).cast("timestamp") - F.expr("INTERVAL 11 MINUTES"))
    emitted = spark.read.schema(build(source.limit(0)).schema).parquet(out)
    waiting = batch.join(emitted.select("trade_message_id"), "trade_message_id", "left_anti")
    return emitted.unionByName(waiting).drop("trade_ts")


def stream_late_data(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Messages the ten-minute lateness rule drops, per topic with their delay; counted per micro-batch."""
    source = messages(spark, root)
    out = new_path(spark, "stream/late_messages")
    counts = new_path(spark, "metrics/late_rows")

    def start(stream: DataFrame, checkpoint: str):
        rows = late(stream).select("message_id", "topic", (delay_micros() / 1_000_000).alias("delay_s"))
        observed = rows.observe("late_rows", F.count(F.lit(1)).alias("rows"))
        return _file_sink(observed, out, checkpoint)

    run = replay(spark, source, "landed_ts", start, period, "late_messages")
    per_batch = [(i, int(m.get("rows", 0))) for i, m in enumerate(run.observed("late_rows"))]
    spark.createDataFrame(per_batch, "batch int, rows bigint").write.parquet(counts)
    return spark.read.schema("message_id bigint, topic string, delay_s double").parquet(out)


def bronze_stream(stream: DataFrame) -> DataFrame:
    """Messages stamped with the clock of the micro-batch that lands them."""
    return stamp_ingest(stream)


MESSAGE_COLUMNS = [
    "message_id", "topic", "kafka_partition", "msg_offset", "msg_key", "value", "headers", "produced_ts", "landed_ts",
]


def stream_bronze_ingest(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Checkpointed raw append of the message stream to bronze; each message exactly once across restarts."""
    source = messages(spark, root)
    out = new_path(spark, "bronze/market_messages_stream")

    def start(stream: DataFrame, checkpoint: str):
        return _file_sink(bronze_stream(stream), out, checkpoint)

    replay(spark, source, "landed_ts", start, period, "bronze_ingest")
    schema = bronze_stream(source).schema
    return spark.read.schema(schema).parquet(out).select(*MESSAGE_COLUMNS, "_ingest_timestamp", "_ingest_date")


def position_totals(df: DataFrame) -> DataFrame:
    """Running message count and total numeric position value per book key."""
    pos = with_payload(df.where((F.col("topic") == POSITIONS_TOPIC) & F.col("msg_key").isNotNull()))
    return pos.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(number_field("position_value")).alias("total_value")
    )


def stream_stateful_agg(spark: SparkSession, root: str, period: dt.timedelta = LANDING_PERIOD) -> DataFrame:
    """Running totals per book that survive restarts: update-mode state, idempotent per batch id.

    Each micro-batch's updated keys are appended under ``updates/batch_id=<id>``.
    A replayed batch id recomputes the same updates from the checkpointed
    state, so a second copy is identical; the current totals are the newest
    update of each key.
    """
    source = messages(spark, root)
    updates = new_path(spark, "stream/position_totals_updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{updates}/batch_id={batch_id}")

    def start(stream: DataFrame, checkpoint: str):
        return (
            position_totals(stream).writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )

    replay(spark, source, "landed_ts", start, period, "position_totals")
    latest = latest_per_key(spark.read.parquet(updates), ["msg_key"], [F.col("batch_id")])
    return latest.select("msg_key", "messages", "total_value")


# Reference SQL (DuckDB dialect) for the final result of each stream job.

_ON_TIME = "epoch_us(landed_ts) - epoch_us(produced_ts) <= 600000000"
_PARSED = f"""
  SELECT *, CAST(value AS JSON) AS j FROM market_messages
  WHERE {_ON_TIME} AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'"""


def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _number(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) END"


HOURLY_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(produced_ts) // 3600000000 * 3600000000) AS window_start,
  make_timestamp(epoch_us(produced_ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
  topic, count(*) AS messages
FROM market_messages WHERE {_ON_TIME} GROUP BY ALL
"""

SLIDING_COUNTS_SQL = f"""
WITH w AS (
  SELECT topic, epoch_us(produced_ts) // 900000000 * 900000000 - k * 900000000 AS s
  FROM market_messages, range(0, 4) r(k) WHERE {_ON_TIME}
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end, topic, count(*) AS messages
FROM w GROUP BY ALL
"""

BOOK_SESSIONS_SQL = f"""
WITH p AS (
  SELECT msg_key, produced_ts,
    CASE WHEN epoch_us(produced_ts) - epoch_us(lag(produced_ts) OVER (PARTITION BY msg_key ORDER BY produced_ts)) <= 1800000000
      THEN 0 ELSE 1 END AS new_session
  FROM market_messages WHERE topic = 'risk.positions' AND msg_key IS NOT NULL AND {_ON_TIME}
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY msg_key ORDER BY produced_ts ROWS UNBOUNDED PRECEDING) AS sid FROM p
)
SELECT msg_key, min(produced_ts) AS session_start, max(produced_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM s GROUP BY msg_key, sid
"""

MINUTE_BARS_SQL = f"""
WITH q AS (
  SELECT message_id, produced_ts, {_text('instrument')} AS instrument,
    ({_number('bid')} + {_number('ask')}) / 2 AS mid
  FROM ({_PARSED}) WHERE topic = 'market.quotes'
), b AS (
  SELECT *, epoch_us(produced_ts) // 60000000 * 60000000 AS s FROM q WHERE instrument IS NOT NULL AND mid IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY instrument, s ORDER BY produced_ts, message_id) AS fwd,
    row_number() OVER (PARTITION BY instrument, s ORDER BY produced_ts DESC, message_id DESC) AS bwd FROM b
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, instrument,
  max(mid) FILTER (WHERE fwd = 1) AS open, max(mid) AS high, min(mid) AS low, max(mid) FILTER (WHERE bwd = 1) AS close,
  count(*) AS quotes
FROM r GROUP BY ALL
"""

FIRST_COPIES_SQL = """
SELECT min(message_id) AS message_id, topic, msg_key, produced_ts FROM market_messages GROUP BY topic, msg_key, value, produced_ts
"""

TRADE_QUOTE_PAIRS_SQL = f"""
WITH p AS ({_PARSED}),
t AS (SELECT message_id, produced_ts, {_text('instrument')} AS instrument FROM p WHERE topic = 'market.trades'),
q AS (SELECT message_id, produced_ts, {_text('instrument')} AS instrument FROM p WHERE topic = 'market.quotes')
SELECT t.message_id AS trade_message_id, q.message_id AS quote_message_id, t.instrument
FROM t JOIN q ON q.instrument = t.instrument
  AND q.produced_ts BETWEEN t.produced_ts - INTERVAL 5 SECOND AND t.produced_ts
"""

UNQUOTED_TRADES_SQL = f"""
WITH p AS ({_PARSED}), t AS (
  SELECT message_id AS trade_message_id, {_text('instrument')} AS instrument, produced_ts FROM p WHERE topic = 'market.trades'
)
SELECT * FROM t WHERE instrument IS NOT NULL AND trade_message_id NOT IN (SELECT trade_message_id FROM ({TRADE_QUOTE_PAIRS_SQL}))
"""

MARKOUTS_SQL = f"""
WITH p AS ({_PARSED}),
t AS (SELECT message_id, produced_ts, {_text('instrument')} AS instrument, {_number('price')} AS price, {_text('side')} AS side
      FROM p WHERE topic = 'market.trades'),
q AS (SELECT message_id, produced_ts, {_text('instrument')} AS instrument, ({_number('bid')} + {_number('ask')}) / 2 AS mid
      FROM p WHERE topic = 'market.quotes' AND {_number('bid')} IS NOT NULL AND {_number('ask')} IS NOT NULL),
m AS (
  SELECT t.message_id AS trade_message_id, q.message_id AS quote_message_id, q.mid, t.price, t.side,
    row_number() OVER (PARTITION BY t.message_id ORDER BY q.produced_ts DESC, q.message_id DESC) AS rn
  FROM t JOIN q ON q.instrument = t.instrument AND q.produced_ts BETWEEN t.produced_ts - INTERVAL 60 SECOND AND t.produced_ts
  WHERE t.instrument IS NOT NULL AND t.price IS NOT NULL AND t.side IS NOT NULL
)
SELECT trade_message_id, quote_message_id, mid,
  CASE WHEN side = 'SELL' THEN -1 ELSE 1 END * (price - mid) / mid * 10000 AS slippage_bps
FROM m WHERE rn = 1
"""

LATE_MESSAGES_SQL = """
SELECT message_id, topic, (epoch_us(landed_ts) - epoch_us(produced_ts)) / 1e6 AS delay_s FROM market_messages
WHERE epoch_us(landed_ts) - epoch_us(produced_ts) > 600000000
"""

POSITION_TOTALS_SQL = """
WITH p AS (
  SELECT msg_key, CAST(value AS JSON) AS j FROM market_messages
  WHERE topic = 'risk.positions' AND msg_key IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
)
SELECT msg_key, count(*) AS messages,
  sum(CASE WHEN json_type(j, '$.position_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN CAST(json_extract(j, '$.position_value') AS DOUBLE) END) AS total_value
FROM p GROUP BY msg_key
"""
