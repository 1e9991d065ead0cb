"""Mix sources to target weights by words, with exact budgets and repeatable draws.

Every document gets a hash-random key, and its source's documents are taken in
key order until the source's budget is spent; a budget above the source's own
size takes all of them once more per full epoch. The cut is found by prefix sums
at two levels. Keys fall into 4,096 ranges, whose sums are added up first; then
only the range that holds the cut is added up key by key. No source, however
large, is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import WORD_PATTERN, quoted, stored

KEY_SEED = 2017
#: Leading key bits that name a range.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))


def word_targets(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the words each source gives, by weight, within its limit.

    The targets share ``total_share`` times all words. None exceeds
    ``max_epochs`` times its source's size; what a full source leaves goes to
    the others by weight. With the sources in the order in which they fill up,
    the level that results is the highest of those reached on the way.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(float(total_share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    leveled = sources.withColumn("_level", left / F.sum("weight").over(onward))
    return leveled.withColumn("target", F.least(limit, F.max("_level").over(whole) * F.col("weight"))).drop("_level")


def draw_keys(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Add ``_range`` and ``_key``: a hash of id and text, and its leading bits."""
    key = F.xxhash64(F.lit(KEY_SEED), F.col(quoted(id_column)), F.col(quoted(text)))
    return docs.withColumn("_key", key).withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS))


def cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each source its full ``epochs`` and the key up to which one more epoch goes.

    A document counts as taken if the cut lies past its middle, so a source
    misses its target by at most half a document.
    """
    budgets = sources.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0)).cast("int")
    ).withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    budget = budgets.select(F.col("source").alias("_source"), "_rest")
    so_far = Window.partitionBy("source").orderBy("_range")
    ranges = (
        sized.groupBy("source", "_range")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.sum("_words").over(so_far) - F.col("_words"))
        .join(budget, F.col("source").eqNullSafe(F.col("_source")))
        .where("_before < _rest and _rest <= _before + _words")
        .select("_source", F.col("_range").alias("_cut_range"), "_before", "_rest")
    )
    in_range = Window.partitionBy("_source").orderBy("_key")
    cut = (
        sized.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_cut_range")))
        .groupBy("_source", "_cut_range", "_before", "_rest", "_key")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_middle", F.col("_before") + F.sum("_words").over(in_range) - F.col("_words") / 2)
        .groupBy("_source", "_cut_range")
        .agg(F.max(F.when(F.col("_middle") <= F.col("_rest"), F.col("_key"))).alias("_cut_key"))
    )
    return budgets.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest")


def copies() -> Column:
    """How often a document with draw keys is taken, beside its source's cuts."""
    within = (F.col("_range") < F.col("_cut_range")) | (
        (F.col("_range") == F.col("_cut_range")) & (F.col("_key") <= F.col("_cut_key"))
    )
    return F.col("epochs") + F.when(within, 1).otherwise(0)


def plan_mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The narrow table of sized documents, and one row per source with target, epochs and cut.

    Null is a source of its own. Documents without words take no budget. Rows
    equal in id and text share a key and are taken or left together. An empty
    table has no sources.
    """
    sized = stored(
        draw_keys(docs, id_column, text).select(
            F.col(quoted(id_column)).alias("id"),
            F.col(quoted(source)).alias("source"),
            word_count(F.col(quoted(text))).alias("size"),
            "_range",
            "_key",
        ),
        "sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(word_targets(cyclic_weights(sizes, weights), total_share, max_epochs), "targets")
    return sized, stored(cuts(sized, targets), "cuts")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """For each document its ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted.

    Options are those of ``plan_mixture``; other columns of the input are not read.
    """
    sized, plan = plan_mixture(docs, **options)
    plan = plan.withColumnRenamed("source", "_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(options.get("id_column", "doc_id")),
        "size",
        "source_size",
        "target",
        (F.col("size") * copies()).alias("taken"),
    )


def mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents themselves, each as often as the mixture takes it, with the input's columns.

    The plan per source is small and read from a table, so the texts are joined
    without a shuffle while it fits Spark's broadcast threshold.
    """
    _, plan = plan_mixture(docs, id_column=id_column, text=text, source=source, **options)
    plan = plan.select(F.col("source").alias("_source"), "epochs", "_cut_range", "_cut_key")
    own = F.struct(*(F.col(quoted(name)) for name in docs.columns)).alias("_doc")
    drawn = draw_keys(docs, id_column, text).select(own, F.col(quoted(source)).alias("_from"), "_range", "_key")
    return (
        drawn.join(plan, F.col("_from").eqNullSafe(F.col("_source")))
        .where(copies() > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies())))
        .select("_doc.*")
    )
