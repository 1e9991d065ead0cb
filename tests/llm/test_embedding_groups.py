"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from strata.llm import embedding_groups
from strata.llm.embedding_groups import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, threshold):
    """Links and component of each vector by comparing all."""
    sound = [(i, label, np.array(v, float)) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    near = {
        i: {j for j, other_label, w in sound if j != i and label == other_label and v @ w >= threshold * np.linalg.norm(v) * np.linalg.norm(w)}
        for i, label, v in sound
    }
    component = {}
    for start in sorted(i for i, *_ in rows):
        reached = [start]
        while reached:
            at = reached.pop()
            if at not in component:
                component[at] = start
                reached += near.get(at, ())
    return {i: (len(near.get(i, ())), component[i]) for i, *_ in rows}


def vectors(draw, count, copies, closeness, size=32):
    """Random vectors, near copies with a given cosine, and a crowd around the first one."""
    base = draw.normal(size=(count, size))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    rows = [(n, row.tolist(), n % 3) for n, row in enumerate(base)]
    for n in range(copies):
        of = int(draw.integers(count)) if n % 2 else 0
        aside = draw.normal(size=size)
        aside -= (aside @ base[of]) * base[of]
        aside *= np.sqrt(1 - closeness**2) / np.linalg.norm(aside)
        rows.append((count + n, (closeness * base[of] + aside).tolist(), of % 3))
    return rows


@pytest.mark.parametrize("block", [4000, 60])
def test_links_and_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_groups, "ROWS_PER_BLOCK", block)  # crowded lists are split
    rows = vectors(np.random.default_rng(4), 400, 300, 0.985)
    rows += [(5000 + n, rows[1][1], 1) for n in range(100)] + [(6000, rows[1][1], 2), (6001, rows[1][1], None)]
    found = {row.vec_id: (row.n_links, row.component_id) for row in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == all_pairs(rows, 0.93)


def test_few_links_near_the_threshold_are_missed_and_none_below_it_is_found(spark):
    rows = vectors(np.random.default_rng(5), 1500, 0, 1.0, 64)
    draw = np.random.default_rng(6)
    for n in range(1500):
        closeness, own = (0.931, 0.929)[n % 2], np.array(rows[n][1])
        aside = draw.normal(size=64)
        aside -= (aside @ own) * own
        rows.append((10_000 + n, (closeness * own + np.sqrt(1 - closeness**2) * aside / np.linalg.norm(aside)).tolist(), n % 3))
    found = {row.vec_id: row.n_links for row in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[10_000 + n] for n in range(0, 1500, 2)) >= 0.95 * 750
    assert not any(found[10_000 + n] for n in range(1, 1500, 2))


def test_vectors_that_take_no_part(spark):
    nan = float("nan")
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [nan, 1.0], 1), (4, [1.0, None], 1), (5, [1.0, 2.0], None), (6, [1.0], 1),
            (7, [1.0, 2.0], 1), (8, [2.0, 4.0], 1), (8, [2.0, 4.0], 1), (None, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS id", "0 AS pivot")
    found = sorted((tuple(row) for row in near_duplicate_vectors(table).collect()), key=str)
    alone = [(n, 0, n, True) for n in range(1, 7)]
    assert found == sorted([*alone, (7, 2, 7, True), (8, 2, 7, False), (8, 2, 7, False), (None, 0, None, True)], key=str)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.where("vec_id < 3")).count() == 2
