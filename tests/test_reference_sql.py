"""Every job with reference SQL equals it, on the small scale and on the copy with odd rows.

The odd copy holds nulls, repeated rows and repeated keys in every table.
"""

import os

import pytest

from compare import assert_same, duck
from strata.plans import bronze, history, market_messages, monitoring, publish, quality, trades
from strata.streaming import jobs as streams
from strata.streaming.silver import stream_silver_upsert

BATCH_CASES = [
    (trades.merge_upsert, trades.UPSERTED_BOOK_SQL),
    (trades.merge_bucketed_book, trades.UPSERTED_BOOK_SQL),
    (trades.merge_update_columns, trades.UPDATE_QTY_PRICE_STATUS_SQL),
    (trades.merge_update_only, trades.UPDATE_EXISTING_ONLY_SQL),
    (trades.merge_delete, trades.DELETE_NAMED_KEYS_SQL),
    (trades.merge_replay, trades.REPLAYED_UPSERT_SQL),
    (trades.merge_composite_key, trades.COMPOSITE_KEY_MATCH_SQL),
    (trades.cdc_apply, trades.CDC_APPLIED_SQL),
    (trades.silver_create, trades.INSERTED_TRADES_SQL),
    (trades.silver_dedup, trades.LATEST_CHANGE_PER_KEY_SQL),
    (trades.silver_enrich, trades.ENRICHED_TRADES_SQL),
    (trades.gold_aggregate, trades.DAILY_TRADE_FIGURES_SQL),
    (trades.gold_partitioned, trades.DAILY_FIGURES_SECOND_RANGE_SQL),
    (trades.gold_daily_trade_summary, trades.DAILY_FIGURES_AFTER_UPSERT_SQL),
    (trades.zorder_cluster, trades.TRADE_BOOK_SQL),
    (trades.feature_table, trades.ROLLING_FEATURES_SQL),
    (publish.schema_resolve_latest, publish.LATEST_SCHEMA_PER_TOPIC_SQL),
    (publish.message_key_headers, publish.KEYS_AND_HEADERS_SQL),
    (publish.message_partition, publish.PARTITION_ASSIGNMENT_SQL),
    (publish.dlq_topic_summary, publish.DLQ_RATE_BY_TOPIC_SQL),
    (publish.dlq_replay, publish.REPLAYED_DEAD_LETTERS_SQL),
    (market_messages.silver_cast, market_messages.TYPED_TRADE_FIELDS_SQL),
    (market_messages.schema_drift, market_messages.TRADE_FIELD_DRIFT_SQL),
    (market_messages.schema_evolve, market_messages.EVOLVED_TRADES_SQL),
    (market_messages.silver_trades_from_messages, market_messages.TRADES_FROM_MESSAGES_SQL),
    (market_messages.silver_positions_from_messages, market_messages.POSITIONS_FROM_MESSAGES_SQL),
    (market_messages.feed_validity_daily, market_messages.FEED_VALIDITY_SQL),
    (monitoring.delivery_counts, monitoring.DELIVERY_COUNTS_SQL),
    (monitoring.delivery_rates, monitoring.DELIVERY_RATES_SQL),
    (monitoring.slow_deliveries, monitoring.SLOW_DELIVERIES_SQL),
    (monitoring.latency_percentiles, monitoring.LATENCY_PERCENTILES_SQL),
    (monitoring.producer_delivery_report, monitoring.PRODUCER_REPORT_SQL),
    (monitoring.lag_throughput, monitoring.CONSUMER_LAG_SQL),
    (monitoring.consumer_stall_detect, monitoring.STALLED_CONSUMERS_SQL),
    (monitoring.hot_key_report, monitoring.HOT_KEYS_SQL),
    (monitoring.partition_skew, monitoring.PARTITION_SKEW_SQL),
    (monitoring.late_arrival_report, monitoring.LATE_ARRIVAL_SQL),
    (monitoring.retry_duplicate_audit, monitoring.RETRY_AUDIT_SQL),
    (monitoring.sla_report, monitoring.SLA_SQL),
    (monitoring.position_daily_change, monitoring.POSITION_CHANGE_SQL),
    (quality.expect_not_null_job, quality.NOT_NULL_SQL),
    (quality.expect_in_set_job, quality.IN_SET_SQL),
    (quality.expect_between_job, quality.BETWEEN_SQL),
    (quality.expect_max_between_job, quality.FRESHNESS_SQL),
    (quality.expectation_suite, quality.SUITE_SQL),
    (quality.quality_gate, quality.GATE_SQL),
    (bronze.bronze_partitioned, bronze.MESSAGES_PER_PRODUCED_DATE_SQL),
    (bronze.write_row_count, bronze.MESSAGE_COUNT_SQL),
    (bronze.backfill_partitions, bronze.BACKFILLED_COUNTS_SQL),
    (bronze.compact_files, bronze.MESSAGES_SQL),
    (history.read_current, history.CURRENT_STATE_SQL),
    (history.read_as_of_version, history.STATE_AT_VERSION_60_SQL),
    (history.read_as_of_timestamp, history.STATE_AT_MARCH_15_SQL),
    (history.change_feed, history.CHANGES_40_TO_80_SQL),
    (history.history_retention, history.RETAINED_HISTORY_SQL),
]

STREAM_CASES = [
    (streams.stream_tumbling, streams.HOURLY_COUNTS_SQL),
    (streams.stream_sliding, streams.SLIDING_COUNTS_SQL),
    (streams.stream_session, streams.BOOK_SESSIONS_SQL),
    (streams.quote_bars, streams.MINUTE_BARS_SQL),
    (streams.stream_dedup, streams.FIRST_COPIES_SQL),
    (streams.stream_interval_join, streams.TRADE_QUOTE_PAIRS_SQL),
    (streams.trade_quote_markout, streams.MARKOUTS_SQL),
    (streams.stream_late_data, streams.LATE_MESSAGES_SQL),
    (streams.stream_stateful_agg, streams.POSITION_TOTALS_SQL),
    (stream_silver_upsert, market_messages.TRADES_FROM_MESSAGES_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.fixture(scope="module")
def tiny_db(tiny):
    return duck(tiny)


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="module")
def odd_db(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=_ids(BATCH_CASES))
def test_batch_job_matches_sql(spark, tiny, tiny_db, job, sql):
    assert_same(job(spark, tiny), tiny_db, sql)


@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=_ids(BATCH_CASES))
def test_batch_job_matches_sql_on_odd_rows(spark, odd, odd_db, job, sql):
    assert_same(job(spark, odd), odd_db, sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=_ids(STREAM_CASES))
def test_stream_job_matches_sql(spark, tiny, tiny_db, job, sql):
    assert_same(job(spark, tiny), tiny_db, sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=_ids(STREAM_CASES))
def test_stream_job_matches_sql_on_odd_rows(spark, odd, odd_db, job, sql):
    assert_same(job(spark, odd), odd_db, sql)


def test_validity_matches_sql(spark, tiny, tiny_db):
    df = publish.payload_validate(spark, tiny).select("record_id", "topic", "valid")
    assert_same(df, tiny_db, publish.VALID_RECORDS_SQL)


def test_validity_matches_sql_on_odd_rows(spark, odd, odd_db):
    df = publish.payload_validate(spark, odd).select("record_id", "topic", "valid")
    assert_same(df, odd_db, publish.VALID_RECORDS_SQL)


def test_routes_match_sql(spark, tiny, tiny_db):
    df = publish.dlq_route(spark, tiny).select("record_id", "destination")
    assert_same(df, tiny_db, publish.ROUTES_SQL)
