"""Keys of a table, and columns that determine other columns.

The search goes from small sets of columns to larger ones. A set is looked at
only while its subsets leave something open: what a subset determines, a larger
set determines too, and a set that contains a key or a column determined by the
others adds nothing. Most sets determine nothing, which a share of their groups
shows; only what that leaves open is decided over all rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows looked at first. They only rule dependencies out; what they leave open is decided over all rows.
FIRST_LOOK_ROWS = 1_000
#: Then one in so many groups of each set, which keep all their rows. They too only rule dependencies out.
GROUPS_PER_LOOK = 64

Columns = tuple[str, ...]


def broken(rows: DataFrame, asked: dict[Columns, set[str]], one_in: int = 1) -> dict[Columns, set[str]]:
    """For each set, those of the columns asked for in which two rows differ that agree on the set.

    Sets without a group are left out, as all are for a table without rows. With
    ``one_in``, only one in so many groups is looked at.

    All sets are checked in one pass: every row is grouped under its values of
    each set, and a group keeps only the least and the greatest digest of each
    column, so groups of any size are reduced before the shuffle.
    """
    if not asked:
        return {}
    names, sets = rows.columns, list(asked)
    places = F.array(*(F.array(*(F.lit(names.index(name)) for name in each)).cast("array<int>") for each in sets))
    texts = rows.select(F.array(*(F.col(f"`{name}`").cast("string") for name in names)).alias("texts"))
    keys = F.transform(places, lambda each: F.transform(each, lambda at: F.get("texts", at)))
    placed = texts.select("texts", F.posexplode(keys).alias("n", "key")).where(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0)
    digests = []
    for i, name in enumerate(names):
        wanted = F.col("n").isin([n for n, each in enumerate(sets) if name in asked[each]])
        text = F.get("texts", F.lit(i))
        digests.append(F.when(wanted, F.xxhash64(text, text.isNull())).alias(f"d{i}"))
    grouped = placed.select("n", "key", *digests).groupBy("n", "key").agg(
        *(end(f"d{i}").alias(f"{end.__name__}{i}") for i in range(len(names)) for end in (F.min, F.max))
    )
    differ = grouped.groupBy("n").agg(*(F.bool_or(F.col(f"min{i}") != F.col(f"max{i}")).alias(f"d{i}") for i in range(len(names))))
    return {sets[row["n"]]: {name for i, name in enumerate(names) if row[f"d{i}"]} for row in differ.collect()}


def dependencies(rows: DataFrame, largest: int = 3) -> list[tuple[Columns, str]]:
    """Minimal keys, as (columns, ``*``), and minimal dependencies, as (columns, column they determine).

    Sets have up to ``largest`` columns. Rows that are equal throughout count
    once, nulls equal nulls and NaN equals NaN. The empty set determines a column
    with one value throughout. Columns below a key are not listed again. A table
    without rows gives nothing. Values are compared by 64-bit digests within a group.
    """
    names = rows.columns
    sizes = range(min(largest, len(names)) + 1)
    first = broken(rows.limit(FIRST_LOOK_ROWS), {each: set(names) for size in sizes for each in combinations(names, size)})
    if not first:
        return []
    found: list[tuple[Columns, str]] = []
    determined: dict[Columns, set[str]] = {}
    for size in sizes:
        unsettled = {}
        for each in combinations(names, size):
            below = [determined.get(part) for part in combinations(each, size - 1)] if size else []
            if None in below:
                continue  # contains a key, or a column that others in it determine
            known = set().union(*below)
            if known.isdisjoint(each):
                determined[each] = known
                unsettled[each] = set(names) - known - set(each) - first[each]
        for one_in in (GROUPS_PER_LOOK, 1):
            differ = broken(rows, {each: columns for each, columns in unsettled.items() if columns}, one_in)
            unsettled = {each: columns - differ.get(each, set()) for each, columns in unsettled.items()}
        for each, new in unsettled.items():
            determined[each] |= new
            if len(determined[each]) + size == len(names):
                found.append((each, "*"))
                del determined[each]
            else:
                found += [(each, name) for name in names if name in new]
    return found
