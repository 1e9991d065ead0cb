"""Distributed order statistics: exact percentiles and top-k per group.

Neither operator gathers a group into one task, so a group holding a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import work_root


def exact_percentiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Continuous percentiles per group with linear interpolation between closest ranks.

    For ``n`` values the percentile ``p`` sits at 0-based position
    ``p * (n - 1)`` of the ascending order. Instead of buffering each group's
    values (what ``percentile`` does, and what fails on a hot group), rows
    are globally sorted by ``(group, value)`` with a range-partitioned sort
    that splits hot groups across tasks. Each row's position inside its
    group is then its index within its task plus the rows of the same group
    in earlier tasks, known from a small per-(task, group) span table. Only
    the rows at the needed positions are kept and interpolated.

    The indexed rows are checkpointed to the session's checkpoint folder so
    positions are computed once and stay stable.
    """
    work_root(df.sparkSession)
    base = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    indexed = (
        base.orderBy("g", "v")
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = indexed.groupBy("_task", "g").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("g").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(Window.partitionBy("g"))
    )
    pos = F.col("_offset") + (F.col("_idx") - F.col("_first"))
    placed = indexed.join(spans, ["_task", "g"]).withColumn("_pos", pos)
    wanted = F.lit(False)
    for p in probs.values():
        rank = F.lit(p) * (F.col("_n") - 1)
        wanted = wanted | (F.col("_pos") == F.floor(rank)) | (F.col("_pos") == F.ceil(rank))
    picked = placed.where(wanted).select("g", "_n", "_pos", "v")
    aggs = []
    for name, p in probs.items():
        rank = F.lit(p) * (F.col("_n") - 1)
        lo = F.max(F.when(F.col("_pos") == F.floor(rank), F.col("v")))
        hi = F.max(F.when(F.col("_pos") == F.ceil(rank), F.col("v")))
        frac = F.max(rank - F.floor(rank))
        aggs.append((lo + frac * (hi - lo)).alias(name))
    return picked.groupBy(F.col("g").alias(group)).agg(*aggs)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, buckets: int = 64, salt: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must be a total order).

    Two rounds: a ranked window per (group, bucket) keeps each bucket's top
    ``k``, then a window per group ranks at most ``buckets * k`` survivors.
    The global top ``k`` of a group is always among its buckets' top ``k``,
    so the result is exact while no window ever holds a whole large group.
    Adds ``rank`` (1-based).
    """
    salt = salt if salt is not None else F.xxhash64(*df.columns)
    bucketed = df.withColumn("_bucket", F.pmod(salt, F.lit(buckets)))
    w1 = Window.partitionBy(group, "_bucket").orderBy(*order)
    local = bucketed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(group).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)

