"""Schema registry checks, computed with Spark over the registry table itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.sources.tables import read_table

# Type changes a reader of the new schema can still apply to old data.
PROMOTIONS = [("int", "long"), ("float", "double")]


def _canonical(t: Column) -> Column:
    """Canonical name of one non-union type: the primitive, logical type, or complex kind."""
    shape = F.schema_of_variant(t)
    as_text = F.variant_get(t, "$", "string")
    logical = F.try_variant_get(t, "$.logicalType", "string")
    base = F.try_variant_get(t, "$.type", "string")
    return F.when(shape == "STRING", as_text).otherwise(F.coalesce(logical, base))


def field_types(registry: DataFrame) -> DataFrame:
    """One row per field of every registered version.

    ``types`` is the sorted list of the field's type names: one entry for a
    plain type, every branch for a union. ``has_default`` is true when the
    field declares a default, even a null one.
    """
    reg = registry.dropDuplicates(["subject", "version"])
    fields = F.variant_get(F.parse_json(F.col("schema_json")), "$.fields", "array<variant>")
    exploded = reg.select("subject", "version", F.posexplode(fields).alias("pos", "f"))
    t = F.variant_get(F.col("f"), "$.type", "variant")
    union = F.try_variant_get(t, "$", "array<variant>")
    types = F.when(
        F.schema_of_variant(t).startswith("ARRAY"),
        F.array_sort(F.transform(union, _canonical)),
    ).otherwise(F.array(_canonical(t)))
    return exploded.select(
        "subject", "version", "pos",
        F.variant_get(F.col("f"), "$.name", "string").alias("name"),
        types.alias("types"),
        F.variant_get(F.col("f"), "$.default", "variant").isNotNull().alias("has_default"),
    )


def _compatible(old: Column, new: Column) -> Column:
    same = old == new
    promoted = F.lit(False)
    for a, b in PROMOTIONS:
        promoted = promoted | ((old == F.array(F.lit(a))) & (new == F.array(F.lit(b))))
    widened_to_union = (F.size(new) > 1) & (F.size(F.array_except(old, new)) == 0)
    return same | promoted | widened_to_union


def backward_compatibility(registry: DataFrame) -> DataFrame:
    """Each version against the next lower version of its subject: can the new schema read old data?

    A new field violates when it has no default and the previous version
    lacks it, or when its type changed other than by an allowed promotion
    (same type, int to long, float to double, or a type to a union holding
    it). Removed fields are allowed.
    """
    versions = registry.select("subject", "version").distinct()
    w = Window.partitionBy("subject").orderBy("version")
    pairs = versions.withColumn("previous_version", F.lag("version").over(w)).where(F.col("previous_version").isNotNull())
    fields = field_types(registry)
    new = fields.alias("n")
    old = fields.select(
        F.col("subject").alias("o_subject"), F.col("version").alias("o_version"),
        F.col("name").alias("o_name"), F.col("types").alias("o_types"),
    )
    joined = pairs.join(new, ["subject", "version"], "left").join(
        old,
        (F.col("subject") == F.col("o_subject")) & (F.col("previous_version") == F.col("o_version")) & (F.col("name") == F.col("o_name")),
        "left",
    )
    violates = F.when(F.col("name").isNull(), F.lit(False)).when(
        F.col("o_name").isNull(), ~F.col("has_default")
    ).otherwise(~_compatible(F.col("o_types"), F.col("types")))
    agg = joined.groupBy("subject", "version", "previous_version").agg(
        F.array_sort(F.collect_list(F.when(violates, F.struct("pos", "name")))).alias("v")
    )
    return agg.select(
        "subject",
        F.col("version").cast("int").alias("version"),
        F.col("previous_version").cast("int").alias("previous_version"),
        (F.size("v") == 0).alias("backward_compatible"),
        F.transform("v", lambda x: x["name"]).alias("violations"),
    )


def schema_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """Backward compatibility of every registered schema version against its predecessor."""
    return backward_compatibility(read_table(spark, root, "payload_schemas"))
