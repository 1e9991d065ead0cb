"""Silver tables over several loads: stopped loads, reads of earlier versions, undone loads and retention."""

import datetime as dt
import os

import pytest

from compare import assert_same, duck
from strata.operators import layers
from strata.plans import versioned_trades
from strata.session import new_path

SCHEMA = "id int, day date, v string"
DAY = dt.date(2025, 3, 3)


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def batch(spark, *rows):
    return spark.createDataFrame([(n, DAY, v) for n, v in rows], SCHEMA)


@pytest.mark.parametrize("stopped_load", [1, 2])
def test_a_load_that_stopped_before_its_log_entry_can_be_run_again(spark, monkeypatch, stopped_load):
    table, batches = new_path(spark, "test/silver"), [batch(spark, (1, "a"), (2, "b")), batch(spark, (2, "x"), (3, "c"))]
    data_files = layers.data_files
    for number, rows in enumerate(batches, 1):
        if number == stopped_load:
            monkeypatch.setattr(layers, "data_files", lambda *_: 1 / 0)  # the rows are written, the log entry is not
            with pytest.raises(ZeroDivisionError):
                layers.write_silver(rows, table, ["id"], str(number), partition_by=["day"])
            monkeypatch.setattr(layers, "data_files", data_files)
        layers.write_silver(rows, table, ["id"], str(number), partition_by=["day"])
    found = layers.read_silver(spark, table)
    assert rows_of(found.select("id", "v")) == [(1, "a"), (2, "x"), (3, "c")]
    assert all("day=2025-03-03" in file for version in (1, 2) for file in layers.read_silver(spark, table, version).inputFiles())


JOBS = {
    versioned_trades.silver_versioned_load: versioned_trades.VERSIONED_LOAD_SQL,
    versioned_trades.silver_rollback: versioned_trades.WITHOUT_BATCH_15_SQL,
    versioned_trades.silver_version_log: versioned_trades.VERSION_LOG_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, data_root, job):
    root = f"{data_root}/{'odd' if os.path.isdir(f'{data_root}/odd') else 'sf0.001'}"
    result = job(spark, root)
    if job is versioned_trades.silver_versioned_load:
        result = result.drop("_commit_ts")
    assert_same(result, duck(root), JOBS[job])
