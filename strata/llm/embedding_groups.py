"""Near-duplicate vectors, found through the order in which they see a set of pivots.

Pivots are reference vectors drawn from the table, no two of them near
duplicates. Each vector is described by its nearest pivots, and an inverted list
for every pivot names the vectors that hold it among them. Vectors that share
several pivots are candidates, and their exact cosine decides. A pair that meets
in several lists counts in that of its first shared pivot alone.

Pivots grow in number with the square root of the table, so lists stay short.
Equal vectors are merged before the search, however many there are. A list that
crowds nevertheless is compared block against block in many tasks. Pairs never
leave a task: it returns link counts and one link for each vector to a
representative, which is what the components need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.neighbours import to_matrix
from strata.llm.text import quoted, stored

ROWS_PER_BLOCK = 4_000
#: Rows compared with a whole block at once.
TILE = 256
#: Parts into which the rows of one group of equal vectors are dealt.
SPREAD = 32
FINITE = (
    "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0) "
    "AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
)


def to_units(column: pa.Array) -> np.ndarray:
    """Vectors as rows of length one, in double precision; scaled first, so that squares stay finite."""
    rows = to_matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, wanted: int, threshold: float) -> np.ndarray:
    """Up to ``wanted`` rows of the sample in its order, each with a cosine below the threshold to all before it."""
    pivots = np.empty((0, sample.shape[1]))
    for row in sample:
        if len(pivots) < wanted and (pivots @ row < threshold).all():
            pivots = np.vstack([pivots, row])
    return pivots


def links_in_list(rows: pa.Table, pivot: int, low: int, high: int, threshold: float, min_shared: int) -> pa.Table:
    """Links between two blocks of a pivot's list, or within one, that belong to this pivot.

    Returns for each linked vector the number of vectors it links to here and
    one vector that stands for all it is connected with.
    """
    near, units = to_matrix(rows["near"].combine_chunks()).astype(np.int32), to_units(rows["vector"].combine_chunks())
    order = np.lexsort(near.T)
    near, units = near[order], units[order]
    ids, copies, block = (rows[name].to_numpy()[order] for name in ("id", "copies", "block"))
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for tile in np.split(one, range(TILE, len(one), TILE)):
        shared, owned = np.zeros((len(tile), len(other)), np.int8), np.zeros((len(tile), len(other)), bool)
        for place in range(near.shape[1]):
            held = near[tile, place]
            hit = (near[other] == held[:, None, None]).any(axis=2)
            owned |= hit & (shared == 0) & (held == pivot)[:, None]
            shared += hit
        candidates = owned & (shared >= min_shared)
        if low == high:
            candidates &= tile[:, None] < other
        columns = np.flatnonzero(candidates.any(axis=0))
        partners = other[columns]
        linked = candidates[:, columns] & (units[tile] @ units[partners].T >= threshold)
        links[tile] += linked @ copies[partners]
        links[partners] += copies[tile] @ linked
        for at in np.flatnonzero(linked.any(axis=1)):
            roots = root[np.append(partners[linked[at]], tile[at])]
            if (roots != roots[0]).any():
                root[np.isin(root, roots)] = roots.min()
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.93,
    nearest_pivots: int = 6,
    min_shared: int = 2,
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``. ``n_links`` counts the other vectors that one links to
    directly, ``component_id`` is the smallest id reachable over links, its own
    included, and ``kept`` marks the vector that has this id. No link is below the
    threshold; a pair that shares fewer than ``min_shared`` of its
    ``nearest_pivots`` is missed, which at a cosine of 0.93 happens to a few in
    a hundred pairs and to fewer the closer they are.

    Vectors that are null, zero, not finite or of another length than most, and
    those without a label or an id, link with nothing and are their own
    component. Repeated rows count as equal vectors. Other columns are not read;
    an empty table gives an empty result. Ids are integers.

    Every row is indexed. Only the pivots are drawn from a sample: twice the
    square root of the number of different vectors, by a hash of the id.
    """
    rows = vectors.select(
        F.col(quoted(id_column)).alias("id"), F.col(quoted(label)).alias("label"), F.col(quoted(vector)).alias("vector")
    ).withColumn("sound", F.coalesce(F.expr(FINITE), F.lit(False)))
    common = rows.where("sound").groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    sound = F.col("sound") & (F.size("vector") == (common["length"] if common else 0))
    equal = ["label", "hash", "other_hash"]
    hashed = rows.where(sound).selectExpr("*", "xxhash64(vector) AS hash", "xxhash64(1, vector) AS other_hash")
    distinct = stored(
        hashed.groupBy(*equal).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "vectors",
    )
    found = stored(_links(distinct, threshold, nearest_pivots, min_shared), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "root"))
    parts = F.when(F.col("copies") == 1, F.array(F.pmod("id", F.lit(SPREAD)))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))
    )
    groups = (
        distinct.drop("vector")
        .join(links, "id", "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select(
            *equal,
            F.explode(parts).alias("part"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    dealt = hashed.select("id", *equal, F.pmod("id", F.lit(SPREAD)).cast("long").alias("part"))
    alone = rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (
        dealt.join(groups, [*equal, "part"])
        .select("id", "n_links", "component_id")
        .union(alone)
        .select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _links(distinct: DataFrame, threshold: float, nearest_pivots: int, min_shared: int) -> DataFrame:
    """``links_in_list`` for all lists: columns ``id``, ``links`` and ``root``, an id once for each list that links it."""
    kinds = dict(distinct.dtypes)
    wanted = max(16, math.ceil(math.sqrt(distinct.count())))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(2 * wanted).select("vector").toArrow()["vector"].combine_chunks()
    pivots = choose_pivots(to_units(sample), wanted, threshold)
    held, needed = min(nearest_pivots, len(pivots)), min(min_shared, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the numbers of each vector's nearest pivots, in ascending order."""
        for batch in batches:
            closeness = to_units(batch.column("vector")) @ pivots.T
            near = np.sort(np.argpartition(-closeness, held - 1, axis=1)[:, :held], axis=1).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), held).cast(pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "near"])

    posted = (
        distinct.select("id", "label", "copies", "vector")
        .mapInArrow(describe, f"id {kinds['id']}, label {kinds['label']}, copies long, vector {kinds['vector']}, near array<int>")
        .withColumn("pivot", F.explode("near"))
    )
    crowded = (
        posted.groupBy("label", "pivot")
        .agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("blocks"))
        .where("blocks > 1")
    )
    paired = (
        posted.join(crowded, ["label", "pivot"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "id", "label", "copies", "vector", "near", "pivot", "block",
            F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
        )
    )

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, pivot, low, high = (part.as_py() for part in key)
        return links_in_list(table, pivot, low, high, threshold, needed)

    return paired.groupBy("label", "pivot", "low", "high").applyInArrow(compare, f"id {kinds['id']}, links long, root {kinds['id']}")
