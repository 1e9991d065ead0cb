"""Exact percentiles, top-k, delivery metrics and quality rules against brute force on small rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.quality import (
    expect_between,
    expect_in_set,
    expect_max_fresh,
    expect_not_null,
    failed_rules,
    suite_results,
)
from strata.operators.stats import exact_percentiles, top_k_per_group
from strata.plans.monitoring import delivery_totals


def test_exact_percentiles_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.random() * 100) for _ in range(3000)]
    rows += [("cold", float(v)) for v in (1, 2, 3, 10)] + [("one", 7.0)]
    rows += [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["p50"], r["p99"]) for r in exact_percentiles(df, "g", "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == pytest.approx(np.percentile(vals, 50), rel=1e-12)
        assert got[g][1] == pytest.approx(np.percentile(vals, 99), rel=1e-12)


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), f"k{i}", rng.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, key string, n int")
    got = top_k_per_group(df, "g", [F.col("n").desc(), F.col("key").asc()], 10, buckets=8, salt=F.xxhash64("key"))
    got = sorted((r["g"], r["rank"], r["key"]) for r in got.collect())
    want = []
    for g in "ab":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_delivery_rates_small_case(spark):
    rows = [("t", True, 100.0, 10), ("t", True, 101.0, 20), ("t", False, 30000.0, None)]
    df = spark.createDataFrame(rows, "topic string, delivered boolean, latency_ms double, value_bytes int")
    got = {r["topic"]: r for r in delivery_totals(df).collect()}
    t = got["t"]
    assert (t["sent"], t["failed"], t["bytes_sent"], t["slow"]) == (2, 1, 30, 1)
    assert t["avg_latency_ms"] == pytest.approx(100.5)
    assert t["success_rate"] == pytest.approx(2 / 3)
    assert got[None]["sent"] == 2


def test_delivery_rates_without_deliveries(spark):
    df = spark.createDataFrame([], "topic string, delivered boolean, latency_ms double, value_bytes int")
    got = delivery_totals(df).collect()
    assert len(got) == 1 and got[0]["topic"] is None
    assert (got[0]["avg_latency_ms"], got[0]["success_rate"], got[0]["bytes_sent"]) == (0.0, 0.0, 0)


def test_rules_and_null_handling(spark):
    rows = [("T1", 5.0, "USD"), (None, None, None), ("T2", float("nan"), "usd"), ("T3", 2e12, " EUR")]
    df = spark.createDataFrame(rows, "trade_id string, position_value double, currency string")
    rules = [
        expect_not_null("trade_id"),
        expect_not_null("position_value"),
        expect_in_set("currency", ["USD", "EUR"], "currency_in_set"),
        expect_between("position_value", -1e12, 1e12),
    ]
    res = {r["rule"]: r["failed_rows"] for r in suite_results(df, rules).collect()}
    assert res == {"trade_id_not_null": 1, "position_value_not_null": 1, "currency_in_set": 2, "position_value_between": 2}
    flags = [list(r[0]) for r in df.select(failed_rules(rules)).collect()]
    assert flags == [[], ["trade_id_not_null", "position_value_not_null"], ["currency_in_set", "position_value_between"],
                     ["currency_in_set", "position_value_between"]]


def test_freshness_rule(spark):
    now = dt.datetime(2025, 3, 29, tzinfo=dt.timezone.utc)
    rule = expect_max_fresh("ts", now, dt.timedelta(minutes=5))
    fresh = spark.createDataFrame([(now - dt.timedelta(minutes=4),)], "ts timestamp")
    stale = spark.createDataFrame([(now - dt.timedelta(minutes=6),), (None,)], "ts timestamp")
    empty = spark.createDataFrame([], "ts timestamp")
    assert suite_results(fresh, [rule]).first()["success"] is True
    assert suite_results(stale, [rule]).first()["success"] is False
    row = suite_results(empty, [rule]).first()
    assert row["success"] is False and row["max_value"] is None
