"""Column expectations, suites and row-level quality gates.

A rule is a name plus the predicate that marks a failing row. A suite
evaluates all of its rules in one aggregation over the data, then unpivots the
counts into one result row per rule. Only not-null rules fail on a null value;
every other rule lets nulls pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A rule checked on every row: ``fails`` is true for a failing row (never null)."""

    name: str
    fails: Column


@dataclass(frozen=True)
class FreshnessRule:
    """The newest value of ``column`` must be at least ``now - max_age``; empty input fails."""

    name: str
    column: str
    now: dt.datetime
    max_age: dt.timedelta


def expect_not_null(column: str, name: str | None = None) -> RowRule:
    return RowRule(name or f"{column}_not_null", F.col(column).isNull())


def expect_in_set(column: str, values: list[str], name: str | None = None) -> RowRule:
    """Non-null values must be one of ``values`` (exact text); null passes."""
    c = F.col(column)
    return RowRule(name or f"{column}_in_set", F.coalesce(c.isNotNull() & ~c.isin(values), F.lit(False)))


def expect_between(column: str, low: float, high: float, name: str | None = None) -> RowRule:
    """Non-null values must lie in ``[low, high]``; NaN fails, null passes."""
    c = F.col(column)
    outside = F.isnan(c) | (c < F.lit(low)) | (c > F.lit(high))
    return RowRule(name or f"{column}_between", F.coalesce(c.isNotNull() & outside, F.lit(False)))


def expect_max_fresh(column: str, now: dt.datetime, max_age: dt.timedelta, name: str | None = None) -> FreshnessRule:
    return FreshnessRule(name or f"{column}_max_fresh", column, now, max_age)


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)


def suite_results(df: DataFrame, rules: list[RowRule | FreshnessRule]) -> DataFrame:
    """One pass over ``df``: per rule ``rule, failed_rows, total_rows, max_value, success, pass_rate``.

    ``failed_rows`` is null for freshness rules, ``max_value`` null for row
    rules; ``pass_rate`` (successful rules / rules) is the same on every row.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, r in enumerate(rules):
        if isinstance(r, RowRule):
            aggs.append(F.count_if(r.fails).alias(f"_r{i}"))
        else:
            aggs.append(F.max(r.column).alias(f"_r{i}"))
    counts = df.agg(*aggs)
    entries = []
    for i, r in enumerate(rules):
        v = F.col(f"_r{i}")
        if isinstance(r, RowRule):
            entries.append(F.struct(
                F.lit(r.name).alias("rule"), v.cast("bigint").alias("failed_rows"),
                F.lit(None).cast("timestamp").alias("max_value"), (v == 0).alias("success"),
            ))
        else:
            bound = F.lit(_utc(r.now) - r.max_age).cast("timestamp")
            entries.append(F.struct(
                F.lit(r.name).alias("rule"), F.lit(None).cast("bigint").alias("failed_rows"),
                v.cast("timestamp").alias("max_value"), F.coalesce(v >= bound, F.lit(False)).alias("success"),
            ))
    arr = F.array(*entries)
    passed = F.size(F.filter(arr, lambda e: e["success"]))
    return counts.select(
        F.col("_total").alias("total_rows"),
        (passed / F.lit(len(rules))).cast("double").alias("pass_rate"),
        F.explode(arr).alias("e"),
    ).select("e.rule", "e.failed_rows", "total_rows", "e.max_value", "e.success", "pass_rate")


def failed_rules(rules: list[RowRule]) -> Column:
    """Names of the rules a row fails, in rule order (empty when none)."""
    return F.array_compact(F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules]))
