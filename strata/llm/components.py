"""Connected components of a link table, by alternating star contractions.

Each round hangs the larger neighbours of every node on the smallest node it
sees, then does the same for its smaller neighbours. Trees flatten into stars
around their smallest node in a number of rounds that grows with the logarithm
of the component size, whatever its shape. Links never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type, one row per link in either
    direction; repeated links and loops do no harm. Returns ``node`` and
    ``root``, one row for each node that has a link to another one. No links
    give an empty result.
    """
    first, second = links.columns
    tree = stored(
        links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
        .where("node > root")
        .distinct(),
        "links",
    )
    before = None
    while True:
        tree = stored(_smaller_star(_larger_star(tree)), "links")
        after = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            return tree
        before = after


def _larger_star(tree: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the least of the node and its neighbours."""
    both = tree.select(F.col("node").alias("at"), F.col("root").alias("other")).union(tree.select("root", "node"))
    least = both.groupBy("at").agg(F.min("other").alias("lowest"))
    return (
        both.where("other > at")
        .join(least, "at")
        .select(F.col("other").alias("node"), F.least("at", "lowest").alias("root"))
        .distinct()
    )


def _smaller_star(tree: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the least of those neighbours."""
    least = tree.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = tree.join(least, "node").where("root > lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
    return moved.union(least.select("node", "lowest")).distinct()
