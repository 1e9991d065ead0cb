"""Nearest vectors by a forest of random-projection trees, with exact reranking.

Each tree halves a sample of the vectors again and again, across the line
between two random members. All vectors are then sorted into the leaves. A query
searches all trees through one priority queue, always opening the leaf whose
dividing lines it came closest to, until its budget of leaves is spent. Vectors
and queries that share a leaf meet there, exact distances decide, and the best
of every leaf are merged.

A leaf holds a share of all rows, and near-equal vectors can crowd into one.
Leaves are therefore dealt out in blocks by their measured size, and so are
queries, so that no task holds more than one block of each.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import quoted

ROWS_PER_BLOCK = 20_000
#: Every row is sent once per tree and block of queries; a block is as large as a task holds comfortably.
QUERIES_PER_BLOCK = 50_000
#: Slack for rounding when candidates are preselected by inner products.
ROUNDING = 1e-6


@dataclass(frozen=True)
class Forest:
    """Trees of one depth; node k has the children 2k and 2k + 1, and its leaves follow its last level."""

    directions: np.ndarray  # trees x nodes x dimensions
    thresholds: np.ndarray  # trees x nodes
    depth: int

    @property
    def trees(self) -> int:
        return len(self.directions)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        found = np.ones((len(vectors), self.trees), int)
        for tree in range(self.trees):
            at = found[:, tree]
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[tree, at]) >= self.thresholds[tree, at]
                at[:] = 2 * at + side
        return found

    def search(self, vector: np.ndarray, sizes: dict[tuple[int, int], int], budget: int, wanted: int) -> list[tuple[int, int]]:
        """Leaves to read, nearest first: the budget's worth, or more until a tree has given ``wanted`` rows."""
        margins = self.directions @ vector - self.thresholds
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        opened, rows = [], [0] * self.trees
        while queue and (len(opened) < budget or max(rows) < wanted):
            margin, tree, at = heapq.heappop(queue)
            while at < 1 << self.depth:
                distance = margins[tree, at]
                at = 2 * at + (distance >= 0)
                heapq.heappush(queue, (max(margin, abs(distance)), tree, at ^ 1))
            opened.append((tree, int(at)))
            rows[tree] += sizes.get((tree, int(at)), 0)
        return opened


def grow_forest(sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
    """Split the sample at the median along the line between two random members of each node."""
    draw = np.random.default_rng(seed)
    nodes = 1 << depth
    directions = draw.normal(size=(trees, nodes, sample.shape[1]))
    thresholds = np.zeros((trees, nodes))
    for tree in range(trees):
        place = np.ones(len(sample), int)
        for node in range(1, nodes):
            members = np.flatnonzero(place == node)
            if len(members) > 1:
                one, other = sample[draw.choice(members, 2, replace=False)]
                if (one != other).any():
                    directions[tree, node] = one - other
            directions[tree, node] /= np.linalg.norm(directions[tree, node])
            along = sample[members] @ directions[tree, node]
            thresholds[tree, node] = np.median(along) if len(members) else 0.0
            place[members] = 2 * node + (along >= thresholds[tree, node])
    return Forest(directions, thresholds, depth)


def to_matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as rows of a double matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows that have an id and a finite vector other than zero."""
    sound = "vector IS NOT NULL AND id IS NOT NULL AND exists(vector, x -> x <> 0)"
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return vectors.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(vector)).alias("vector")).where(
        f"{sound} AND {finite}"
    )


def nearest_in_block(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The nearest rows to each query within one block, by exact distance and then id; each id once."""
    rows = rows.sort_by("id")
    ids, vectors = rows["id"].to_numpy(), to_matrix(rows["vector"].combine_chunks())
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    firsts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))  # where each id begins
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(queries["id"].to_numpy(), to_matrix(queries["vector"].combine_chunks())):
        rough = lengths - 2 * (vectors @ query)
        slack = ROUNDING * (1.0 + float(query @ query) + float(lengths.max()))
        closest = np.minimum.reduceat(rough, firsts) if len(firsts) < len(ids) else rough
        bound = np.partition(closest, count)[count] + slack if len(closest) > count + 1 else np.inf
        near = np.flatnonzero((rough <= bound) & (ids != query_id))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))
        best = order[np.sort(np.unique(ids[near][order], return_index=True)[1])[:count]]
        found["query_id"] += [query_id] * len(best)
        found["vec_id"] += ids[near][best].tolist()
        found["score"] += exact[best].tolist()
    kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    return pa.table(found, kinds)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    trees: int = 4,
    depth: int = 7,
    search_share: float = 0.35,
    sample_rows: int = 10_000,
    seed: int = 11,
) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query never finds its own id. Every row is indexed; only
    the trees are grown on a sample of at most ``sample_rows`` rows, chosen by a
    hash of the id. ``search_share`` is the share of all leaves that a query
    opens: more finds more of the true neighbours and costs more.

    Rows without an id, and vectors that are null, zero, not finite or of
    another length than most, take no part. Rows that repeat an id count once,
    by their nearest vector. With fewer than ``count`` candidates all are returned;
    empty tables give an empty result. Ids are integers.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors, id_column, vector), usable(queries, id_column, vector)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = rows.where(F.size("vector") == common["length"]), asked.where(F.size("vector") == common["length"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    forest = grow_forest(to_matrix(sample["vector"].combine_chunks()), trees, depth, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(list(forest.leaves(to_matrix(batch.column("vector")))), pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, leaves], [*batch.schema.names, "leaves"])

    element = dict(rows.dtypes)["vector"]
    placed = rows.mapInArrow(place, f"id long, vector {element}, leaves array<int>").select(
        "id", "vector", F.posexplode("leaves").alias("tree", "leaf")
    )
    copies = placed.groupBy("tree", "leaf", "id").count()
    leaves = copies.groupBy("tree", "leaf").agg(F.count("*").alias("ids"), F.sum("count").alias("rows")).collect()
    sizes = {(r["tree"], r["leaf"]): r["ids"] for r in leaves}
    blocks = {(r["tree"], r["leaf"]): math.ceil(r["rows"] / ROWS_PER_BLOCK) for r in leaves}
    query_blocks = math.ceil(max(1, asked.count()) / QUERIES_PER_BLOCK)
    budget = math.ceil(search_share * trees * (1 << depth))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the leaves it opens and every block of theirs."""
        for batch in batches:
            places = [
                [{"tree": tree, "leaf": leaf, "block": block} for tree, leaf in opened for block in range(blocks.get((tree, leaf), 0))]
                for opened in (forest.search(row, sizes, budget, count + 1) for row in to_matrix(batch.column("vector")))
            ]
            kind = pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int32()), ("block", pa.int32())]))
            yield pa.record_batch([*batch.columns, pa.array(places, kind)], [*batch.schema.names, "places"])

    block_counts = spark.createDataFrame([(*leaf, n) for leaf, n in blocks.items()], "tree int, leaf int, blocks int")
    stocked = placed.join(F.broadcast(block_counts), ["tree", "leaf"]).select(
        "tree",
        "leaf",
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        "id",
        "vector",
    )
    routed = (
        asked.mapInArrow(route, f"id long, vector {element}, places array<struct<tree: int, leaf: int, block: int>>")
        .select("id", "vector", F.explode("places").alias("place"))
        .select("place.*", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"), "id", "vector")
    )
    key = ["tree", "leaf", "block", "query_block"]

    def meet(asking: pa.Table, stock: pa.Table) -> pa.Table:
        return nearest_in_block(asking if len(stock) else asking[:0], stock, count)

    found = routed.groupBy(*key).cogroup(stocked.groupBy(*key)).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
