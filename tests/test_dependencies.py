"""Keys and dependencies between columns equal those found by comparing all rows, set by set."""

from itertools import combinations

import pytest

from strata.operators import dependencies as found_by
from strata.plans import quality


def by_brute_force(names, rows, largest=3):
    """Every minimal key and dependency of the rows, straight from the definition."""
    rows = {tuple(map(repr, row)) for row in rows}

    def determines(each, column):
        seen = {}
        return all(seen.setdefault(tuple(row[i] for i in each), row[column]) == row[column] for row in rows)

    def subsets(each):
        return [part for size in range(len(each)) for part in combinations(each, size)]

    def is_key(each):
        return len({tuple(row[i] for i in each) for row in rows}) == len(rows)

    found = set()
    for size in range(min(largest, len(names)) + 1 if rows else 0):
        for each in combinations(range(len(names)), size):
            named = tuple(names[i] for i in each)
            if is_key(each):
                if not any(map(is_key, subsets(each))):
                    found.add((named, "*"))
                continue
            for column in set(range(len(names))) - set(each):
                if determines(each, column) and not any(determines(part, column) for part in subsets(each) if column not in part):
                    found.add((named, names[column]))
    return found


@pytest.mark.parametrize("first_look", [1, 1_000])
@pytest.mark.parametrize("count, modulus", [(0, 2), (1, 2), (200, 5)])
def test_small_tables(spark, monkeypatch, first_look, count, modulus):
    monkeypatch.setattr(found_by, "FIRST_LOOK_ROWS", first_look)
    rows = []
    for n in range(count):
        a, b, c = (n * 7 + 1) % modulus, (n * n) % (modulus + 2), (n // 3) % modulus
        rows.append((a, None if b == 1 else str(b), float("nan") if c == 0 else float(c), a + c, "same", n // 2))
    df = spark.createDataFrame(rows, "a int, b string, `c.x` double, d int, e string, f int")
    assert set(found_by.dependencies(df)) == by_brute_force(df.columns, rows)
    assert set(found_by.dependencies(df.union(df))) == by_brute_force(df.columns, rows)


def test_only_what_a_share_of_the_groups_leaves_open_is_decided_over_all_rows(spark, monkeypatch):
    over_all_rows = []

    def noted(rows, asked, one_in=1, broken=found_by.broken):
        if one_in == 1:
            over_all_rows.append(set(asked))
        return broken(rows, asked, *[one_in] * (one_in > 1))

    monkeypatch.setattr(found_by, "broken", noted)
    df = spark.range(20_000).selectExpr("id", "id % 7000 AS place", "id div 7000 AS turn")
    assert set(found_by.dependencies(df)) == {(("id",), "*"), (("place", "turn"), "*")}
    assert [each for each in over_all_rows[1:] if each] == [{()}, {("id",)}, {("place", "turn")}]


def test_trade_and_position_tables(spark, tiny):
    want = set()
    for table in quality.PROFILED_TABLES:
        df = spark.read.parquet(f"{tiny}/{table}.parquet")
        want |= {(table, ",".join(columns), dependent) for columns, dependent in by_brute_force(df.columns, df.collect())}
    assert {tuple(row) for row in quality.column_dependencies(spark, tiny).collect()} == want
