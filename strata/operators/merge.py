"""Keyed merges of a source batch into a target table.

``merge_into`` is MERGE written as joins, with the same switches a MERGE
statement has: update all or some columns of matched rows, insert unmatched
source rows, or delete matched rows.

Matching is plain equality on every key column, ANDed, so a null key part
never matches anything (not even another null); such source rows are always
inserted.

Plan shape. The target is the big side and is never shuffled whole:

* ``target LEFT JOIN source`` labels each target row ``update``/``delete``
  or ``keep``. When the source batch is small AQE broadcasts it and the
  target streams through a hash join without any shuffle; when it is large it
  is a sort-merge join whose target side AQE can split for hot keys.
* Inserts are ``source LEFT ANTI (target keys that hit the source)``. The hit
  keys come from a semi join of the target's key columns with the source keys
  (column-pruned scan, broadcastable) followed by a partial aggregation, so a
  key holding a third of the target collapses to one row per task before it
  reaches a shuffle.

Each output row carries ``_merge_action`` so writers count inserts, updates
and deletes with ``observe`` during the write instead of re-reading.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_merge_action"
_SRC = "__src_"


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key (nulls group with nulls): the row with the greatest ``order`` tuple.

    ``order`` must break every tie (end with a unique column) so the result is
    deterministic. Implemented as a ``max_by`` aggregation rather than a
    ranked window: the aggregation is partial (map-side), so a hot key is
    reduced inside each task before the shuffle instead of being sorted whole
    in one task. The keys stay the grouping columns, so a later join on them
    reuses the shuffle and filters on them reach the scan.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    rank_key = F.struct(*order)
    agg = df.groupBy(*keys).agg(F.max_by(packed, rank_key).alias("__row"))
    return agg.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in cols])


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update_columns: list[str] | None = None,
    insert_if_not_matched: bool = True,
    delete_when_matched: bool = False,
    update_if: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; returns the new table plus ``_merge_action``.

    ``source`` must have the target's columns (extra columns are ignored) and
    at most one row per non-null key. ``update_columns`` lists the columns a
    matched row takes from the source (none listed: every non-key column); a
    source null overwrites. Inserts take every source column. With
    ``delete_when_matched`` matched target rows are removed (labelled
    ``delete``; writers drop them after counting). ``update_if(target, source)``
    builds an extra condition a matched row must meet to be updated, from
    accessors of target and source columns by name.
    """
    cols = target.columns
    if not update_columns:
        update_columns = [c for c in cols if c not in keys]
    unknown = [c for c in update_columns if c not in cols]
    if unknown:
        raise ValueError(f"update columns not in target: {unknown}")
    src = source.select(*[F.col(c) for c in cols])

    renamed = src.select(*[F.col(c).alias(_SRC + c) for c in cols]).withColumn(_SRC + "hit", F.lit(True))
    cond = _and([F.col(k) == F.col(_SRC + k) for k in keys])
    joined = target.join(renamed, cond, "left")
    matched = F.coalesce(F.col(_SRC + "hit"), F.lit(False))
    if update_if is not None:
        matched = matched & F.coalesce(update_if(F.col, lambda c: F.col(_SRC + c)), F.lit(False))
    if delete_when_matched:
        kept = joined.select(
            *[F.col(c) for c in cols],
            F.when(matched, F.lit("delete")).otherwise(F.lit("keep")).alias(ACTION),
        )
    else:
        kept = joined.select(
            *[
                (F.when(matched, F.col(_SRC + c)).otherwise(F.col(c)) if c in update_columns else F.col(c)).alias(c)
                for c in cols
            ],
            F.when(matched, F.lit("update")).otherwise(F.lit("keep")).alias(ACTION),
        )
    if not insert_if_not_matched:
        return kept

    non_null = _and([F.col(k).isNotNull() for k in keys])
    hit_keys = (
        target.select(*keys)
        .where(non_null)
        .join(src.select(*keys).where(non_null), keys, "left_semi")
        .dropDuplicates(keys)
    )
    inserts = src.join(hit_keys, keys, "left_anti").select(*[F.col(c) for c in cols], F.lit("insert").alias(ACTION))
    return kept.unionByName(inserts)


def duplicate_source_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Non-null keys that occur more than once in a merge source (a partial aggregation)."""
    non_null = _and([F.col(k).isNotNull() for k in keys])
    return source.where(non_null).groupBy(*keys).count().where("count > 1")


def assert_unique_source(source: DataFrame, keys: list[str]) -> None:
    """Refuse a merge whose source repeats a non-null key (the result would be ambiguous)."""
    dup = duplicate_source_keys(source, keys).limit(1).collect()
    if dup:
        raise ValueError(f"merge source repeats key {dup[0].asDict()}")


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    order: list[Column],
    op: str = "op",
    delete_ops: tuple[str, ...] = ("delete",),
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply an ordered change feed to ``target``; the last change of each key decides.

    ``changes`` holds the target's columns (except those in ``carry``) plus
    ``op`` and the ``order`` columns; rows must have non-null keys. For each
    key the change with the greatest ``order`` tuple wins: a delete op
    removes every target row of the key; any other op leaves exactly one
    row built from the change, with each ``carry`` column aggregated from
    the key's existing target rows (null for new keys). Target rows of
    unchanged keys stay as they are, repeats included.

    The target is never shuffled whole for a small feed: the changed keys
    are broadcast by AQE into an anti join (rows kept) and a semi join
    (rows whose carried columns are needed).
    """
    carry = carry or {}
    cols = target.columns
    last = latest_per_key(changes, keys, order)
    changed = last.select(*keys)
    kept = target.join(changed, keys, "left_anti")
    upserts = last.where(~F.col(op).isin(list(delete_ops)))
    if carry:
        carried = target.join(changed, keys, "left_semi").groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in carry.items()]
        )
        upserts = upserts.drop(*carry).join(carried, keys, "left")
    return kept.unionByName(upserts.select(*cols))
