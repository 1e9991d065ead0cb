"""Audits, alerts, streamed change feeds and mergeable summaries, against SQL, laws and exact figures."""

import os
import random

import pytest

from compare import assert_same, duck
from strata.plans import audits, trades
from strata.plans.trades import BOOK_COLUMNS
from strata.session import new_path
from strata.streaming import jobs as streams
from strata.streaming import silence
from strata.streaming.changes import ChangeLedger, stream_cdc_apply

JOBS = {
    audits.position_trade_state: audits.POSITION_TRADE_STATE_SQL,
    audits.table_copy_diff: audits.COPY_DIFFERENCES_SQL,
    silence.stream_consumer_silence: silence.CONSUMER_SILENCE_SQL,
    streams.stream_unquoted_trades: streams.UNQUOTED_TRADES_SQL,
    stream_cdc_apply: trades.CDC_APPLIED_SQL,
}


@pytest.fixture(scope="module")
def root(data_root):
    odd = f"{data_root}/odd"  # a copy with nulls and repeated rows
    return odd if os.path.isdir(odd) else f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, root, job):
    assert_same(job(spark, root), duck(root), JOBS[job])


def test_changes_give_one_table_in_any_order_and_however_often_they_come(spark, root):
    changes, book = spark.read.parquet(f"{root}/trade_changes.parquet"), trades.read_book(spark, root)
    ledger = ChangeLedger(spark, new_path(spark, "test/ledger"))
    assert ledger.table(book).count() == book.count()
    parts = list(range(5))
    random.Random(3).shuffle(parts)
    for batch_id, part in enumerate([*parts, parts[0]]):
        batch = changes.where(f"pmod(hash(change_id, seq), 5) = {part}")
        ledger(batch.limit(3), batch_id)  # a run of this batch that was interrupted
        ledger(batch, batch_id)
    assert_same(ledger.table(book).select(*BOOK_COLUMNS), duck(root), trades.CDC_APPLIED_SQL)
    bad = "coalesce(lower(trim(op)) NOT IN ('insert', 'update', 'delete'), true) OR trade_id IS NULL OR event_date IS NULL"
    assert ledger.quarantined().count() == changes.where(bad).select("change_id").distinct().count()


def test_differences_swap_with_the_copies(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "n int, s string")
    other = spark.createDataFrame([(3, "c"), (1, None), (4, "B")], "n int, s string")
    found = {tuple(row) for row in audits.copy_differences(one, other).collect()}
    assert found == {(1, None, 2, 1), (2, "b", 1, 0), (4, "B", 0, 1)}
    assert {(n, s, right, left) for n, s, left, right in found} == {tuple(row) for row in audits.copy_differences(other, one).collect()}
    assert audits.copy_differences(one, one).count() == 0


@pytest.mark.parametrize("hours, alerts", [([0, 24, 48], [48]), ([0, 25, 30, 30, 100], [0, 30, 100]), ([5], [5])])
def test_a_day_without_a_commit_is_a_silence(spark, hours, alerts):
    def commits(group, at):
        rows = [(group, "t", 0, hour) for hour in at]
        return spark.createDataFrame(rows, "group_name string, topic string, kafka_partition int, hour int").selectExpr(
            "group_name", "topic", "kafka_partition", "timestamp '2025-03-03' + make_dt_interval(0, hour) AS commit_ts"
        )

    both = commits("a", hours).union(commits("b", [200]))
    none = spark.createDataFrame([], silence.ALERT)
    found = silence.silences_at_end(both, none).selectExpr("timestampdiff(HOUR, timestamp '2025-03-03', last_commit_ts) AS hour")
    assert sorted(row.hour for row in found.collect()) == alerts
    as_stream = silence.silences(both).where("group_name = 'a'").selectExpr("timestampdiff(HOUR, timestamp '2025-03-03', last_commit_ts) AS hour")
    assert sorted(row.hour for row in as_stream.collect()) == alerts
