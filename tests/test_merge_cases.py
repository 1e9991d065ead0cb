"""Keyed merge semantics on small hand-worked tables."""

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import ACTION, assert_unique_source, latest_per_key, merge_into

SCHEMA = "k int, a string, b int"


def rows(df):
    return sorted(tuple(r) for r in df.drop(ACTION).collect())


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "x", 10), (2, "y", 20)], SCHEMA)


@pytest.fixture()
def source(spark):
    return spark.createDataFrame([(2, None, 21), (3, "z", 30)], SCHEMA)


def test_upsert(target, source):
    assert rows(merge_into(target, source, ["k"])) == [(1, "x", 10), (2, None, 21), (3, "z", 30)]


def test_upsert_replayed_is_unchanged(spark, target, source):
    once = merge_into(target, source, ["k"]).drop(ACTION)
    twice = merge_into(spark.createDataFrame(once.collect(), SCHEMA), source, ["k"])
    assert rows(twice) == rows(once)


def test_update_listed_columns_only(target, source):
    out = merge_into(target, source, ["k"], update_columns=["b"])
    assert rows(out) == [(1, "x", 10), (2, "y", 21), (3, "z", 30)]


def test_no_inserts(target, source):
    out = merge_into(target, source, ["k"], insert_if_not_matched=False)
    assert rows(out) == [(1, "x", 10), (2, None, 21)]


def test_delete_matches_with_inserts(target, source):
    out = merge_into(target, source, ["k"], delete_when_matched=True).where(F.col(ACTION) != "delete")
    assert rows(out) == [(1, "x", 10), (3, "z", 30)]


def test_actions_are_labelled(target, source):
    out = merge_into(target, source, ["k"])
    labels = sorted((r["k"], r[ACTION]) for r in out.collect())
    assert labels == [(1, "keep"), (2, "update"), (3, "insert")]


def test_repeated_source_key_is_refused(spark, target):
    dup = spark.createDataFrame([(2, "p", 1), (2, "q", 2)], SCHEMA)
    with pytest.raises(ValueError):
        assert_unique_source(dup, ["k"])


def test_null_key_never_matches_and_is_inserted_again(spark):
    schema = "k1 string, k2 int, v int"
    target = spark.createDataFrame([("a", None, 1), (None, None, 2)], schema)
    source = spark.createDataFrame([("a", None, 9), (None, None, 8)], schema)
    out = merge_into(target, source, ["k1", "k2"])
    assert sorted((r["v"], r[ACTION]) for r in out.collect()) == [(1, "keep"), (2, "keep"), (8, "insert"), (9, "insert")]


def test_composite_key_needs_both_parts(spark):
    schema = "k1 string, k2 int, v int"
    target = spark.createDataFrame([("a", 1, 1), ("a", 2, 2)], schema)
    source = spark.createDataFrame([("a", 2, 20), ("b", 1, 30)], schema)
    assert rows(merge_into(target, source, ["k1", "k2"])) == [("a", 1, 1), ("a", 2, 20), ("b", 1, 30)]


def test_repeated_target_rows_all_update(spark):
    target = spark.createDataFrame([(1, "x", 10), (1, "x", 10)], SCHEMA)
    source = spark.createDataFrame([(1, "n", 11)], SCHEMA)
    assert rows(merge_into(target, source, ["k"])) == [(1, "n", 11), (1, "n", 11)]


def test_conditional_update_keeps_newer_rows(spark):
    target = spark.createDataFrame([(1, "x", 10), (2, "y", 20)], SCHEMA)
    source = spark.createDataFrame([(1, "old", 5), (2, "new", 25)], SCHEMA)
    out = merge_into(target, source, ["k"], update_if=lambda t, s: s("b") > t("b"))
    assert rows(out) == [(1, "x", 10), (2, "new", 25)]


def test_latest_per_key_breaks_ties_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 2), ("a", 2, 3), (None, 5, 4), (None, 1, 5)], "k string, seq int, id int"
    )
    picked = latest_per_key(df, ["k"], [F.col("seq"), F.col("id")]).collect()
    got = {r["k"]: r["id"] for r in picked}
    assert got == {"a": 3, None: 4}


def test_apply_changes_last_change_decides(spark):
    from strata.operators.merge import apply_changes

    target = spark.createDataFrame([(1, "x", 10), (1, "x", 10), (2, "y", 20), (3, "w", 30)], SCHEMA)
    changes = spark.createDataFrame(
        [(1, 11, "update", 1), (1, None, "delete", 2), (2, 21, "update", 1), (2, 22, "update", 2), (4, 40, "insert", 1)],
        "k int, b int, op string, seq int",
    )
    out = apply_changes(target, changes, ["k"], [F.col("seq")], carry={"a": F.min("a")})
    assert rows(out) == [(2, "y", 22), (3, "w", 30), (4, None, 40)]
