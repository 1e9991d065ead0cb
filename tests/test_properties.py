"""Property checks on random small tables, and empty inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from strata.operators.merge import ACTION, latest_per_key, merge_into
from strata.operators.quality import expect_between, expect_not_null, suite_results
from strata.operators.stats import exact_percentiles
from strata.plans.monitoring import delivery_totals

SCHEMA = "k int, v int"
keys = st.one_of(st.none(), st.integers(0, 5))
tables = st.lists(st.tuples(keys, st.integers(0, 9)), max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_upsert(target, source):
    src = {k: v for k, v in source if k is not None}
    out = [(k, src[k]) if k in src else (k, v) for k, v in target]
    tkeys = {k for k, _ in target if k is not None}
    out += [(k, v) for k, v in source if k is None or k not in tkeys]
    return sorted(out, key=lambda r: (r[0] is None, r))


def unique_source(rows):
    seen, out = set(), []
    for k, v in rows:
        if k is None or k not in seen:
            out.append((k, v))
            seen.add(k)
    return out


@SETTINGS
@given(target=tables, source=tables)
def test_upsert_matches_brute_force(spark, target, source):
    source = unique_source(source)
    got = merge_into(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA), ["k"])
    rows = sorted((tuple(r) for r in got.drop(ACTION).collect()), key=lambda r: (r[0] is None, r))
    assert rows == brute_upsert(target, source)


@SETTINGS
@given(target=tables, source=tables)
def test_upsert_twice_only_reinserts_null_keys(spark, target, source):
    source = [(k, v) for k, v in unique_source(source) if k is not None]
    src = spark.createDataFrame(source, SCHEMA)
    once = merge_into(spark.createDataFrame(target, SCHEMA), src, ["k"]).drop(ACTION)
    twice = merge_into(spark.createDataFrame(once.collect(), SCHEMA), src, ["k"]).drop(ACTION)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 3), st.integers(0, 1000)), max_size=15, unique_by=lambda r: r[2]))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, seq int, id int")
    got = {r["k"]: r["id"] for r in latest_per_key(df, ["k"], [F.col("seq"), F.col("id")]).collect()}
    want = {}
    for k, seq, i in rows:
        if k not in want or (seq, i) > want[k]:
            want[k] = (seq, i)
    assert got == {k: v[1] for k, v in want.items()}


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_exact_percentiles_match_linear_interpolation(spark, values):
    import numpy as np

    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = exact_percentiles(df, "g", "v", {"p": 0.37}).first()["p"]
    assert abs(got - float(np.percentile(values, 37))) <= 1e-6 * max(1.0, abs(got))


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, 1)], SCHEMA)
    assert merge_into(empty, some, ["k"]).drop(ACTION).collect() == [(1, 1)]
    assert merge_into(some, empty, ["k"]).drop(ACTION).collect() == [(1, 1)]
    res = suite_results(spark.createDataFrame([], "x double"), [expect_not_null("x"), expect_between("x", 0, 1)]).collect()
    assert [(r["failed_rows"], r["total_rows"], r["success"]) for r in res] == [(0, 0, True), (0, 0, True)]
    assert exact_percentiles(spark.createDataFrame([], "g string, v double"), "g", "v", {"p": 0.5}).count() == 0
    totals = delivery_totals(spark.createDataFrame([], "topic string, delivered boolean, latency_ms double, value_bytes int"))
    assert totals.count() == 1
