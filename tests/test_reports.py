"""Reconciliations and history reports equal their SQL, on plain tables and on ones with odd rows."""

import os

import pytest

from compare import assert_same, duck
from strata.plans import publish, quarantine, reconciliation, reporting, risk
from strata.session import new_path
from strata.streaming.outbox import publish_stream, stream_publish_records

JOBS = {
    reconciliation.delivery_reconciliation: reconciliation.RECONCILED_DELIVERIES_SQL,
    reconciliation.referential_integrity: reconciliation.REFERENCES_SQL,
    reconciliation.consumer_throughput_hourly: reconciliation.HOURLY_THROUGHPUT_SQL,
    quarantine.quarantine_replay_positions: quarantine.REPLAYED_POSITIONS_SQL,
    reporting.gold_incremental_refresh: reporting.REFRESHED_TOTALS_SQL,
    reporting.gold_daily_pnl: reporting.DAILY_PNL_SQL,
    reporting.regulatory_trade_report: reporting.TRADE_REPORT_SQL,
    risk.gold_value_at_risk: risk.VALUE_AT_RISK_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_equals_its_sql(spark, data_root, job, scale):
    root = f"{data_root}/{scale}"
    if not os.path.isdir(root):
        pytest.skip("no such copy of the tables")
    assert_same(job(spark, root), duck(root), JOBS[job])


def test_blocks_of_offsets_are_added_up(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    monkeypatch.setattr(reconciliation, "OFFSET_BLOCK", 7)
    assert_same(reconciliation.consumer_throughput_hourly(spark, root), duck(root), reconciliation.HOURLY_THROUGHPUT_SQL)


def test_streamed_records_are_published_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    records, schemas = spark.read.parquet(f"{root}/outbound_records.parquet"), publish.compiled_schemas(spark, root)
    landing, outbox, checkpoint = (new_path(spark, f"test/{name}") for name in ("landing", "outbox", "checkpoint"))
    for half in (0, 1, None):  # the last run finds nothing new
        if half is not None:
            records.where(f"record_id % 2 = {half}").write.mode("append").parquet(landing)
        publish_stream(spark.readStream.schema(records.schema).parquet(landing), schemas, outbox, checkpoint).awaitTermination()
    want = publish.publish_records(spark, root)
    got = publish.published_messages(spark, outbox).select(*want.columns)
    assert got.count() == want.count() and got.select("record_id", "key").exceptAll(want.select("record_id", "key")).count() == 0
    assert publish.dead_letters(spark, outbox).count() == records.count() - want.count()
    assert stream_publish_records(spark, root).count() == want.count()


def test_quarantined_positions_load_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{root}/position_quarantine.parquet")
    schemas = publish.compiled_schemas(spark, root, "risk.positions")
    silver, kept = new_path(spark, "test/replayed"), new_path(spark, "test/kept")
    for _ in range(2):
        loaded = quarantine.replay_quarantined(rows, schemas, silver, kept).where("replayed").count()
        assert spark.read.parquet(silver).count() == loaded > 0


def test_closes_are_exact(spark):
    # Made-up quotes whose prices differ only far behind the decimal point.
    rows = [(1, "market.quotes", '{"instrument": "A", "bid": 0.000049999, "ask": 0.000049999}'),
            (2, "market.quotes", '{"instrument": "B", "bid": 0.00005, "ask": 0.00005}')]
    quotes = spark.createDataFrame(rows, "message_id long, topic string, value string").selectExpr("*", "timestamp '2025-03-03' AS produced_ts")
    assert {row.instrument: str(row.close) for row in reporting.daily_closes(quotes).collect()} == {"A": "0.0000", "B": "0.0001"}
