"""Laws of history reads, retention, change feeds and layout rewrites."""

import datetime as dt

import pytest
from strata.plans import bronze, history, trades
from strata.session import new_path


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def versions(spark, sf):
    return spark.read.parquet(f"{sf}/trade_versions.parquet").cache()


def test_bronze_append_twice_duplicates_with_one_clock_per_run(spark, tiny):
    out = bronze.bronze_append(spark, tiny)
    src = spark.read.parquet(f"{tiny}/risk_positions.parquet")
    assert out.count() == 2 * src.count()
    clocks = out.groupBy("_ingest_timestamp").count().collect()
    assert len(clocks) == 2 and all(r["count"] == src.count() for r in clocks)


def test_bronze_ingest_keeps_rows_and_records_source(spark, tiny):
    out = bronze.bronze_ingest_messages(spark, tiny)
    src = spark.read.parquet(f"{tiny}/market_messages.parquet")
    assert out.drop("_ingest_timestamp", "_ingest_date", "_source_file").exceptAll(src).count() == 0
    assert out.count() == src.count()
    files = [r[0] for r in out.select("_source_file").distinct().collect()]
    assert len(files) == 1 and files[0].endswith("market_messages.parquet")


def test_gold_partitioned_drops_absent_partitions(spark, tiny):
    out = trades.gold_partitioned(spark, tiny)
    dates = [r[0] for r in out.select("event_date").distinct().collect()]
    assert dates and min(dates) >= dt.date(2025, 3, 10)


def test_export_manifest_counts_rows(spark, tiny):
    manifest = trades.gold_bulk_export(spark, tiny).collect()
    assert sum(r["rows"] for r in manifest) == trades.gold_aggregate(spark, tiny).count()
    assert all(1 <= r["rows"] <= 50_000 for r in manifest)


def test_csv_export_reads_back_equal(spark):
    rows = [("  padded ", 1), ('say "hi", all', 2), ("two\nlines", 3), ("", 4), (None, 5), ("back\\slash", None)]
    df = spark.createDataFrame(rows, "text string, n int")
    path = new_path(spark, "test/csv")
    manifest = trades.export_csv(df, path, 2)
    back = trades.read_csv_export(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert sum(r["rows"] for r in manifest.collect()) == len(rows)
