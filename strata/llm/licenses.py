"""Recognise licence texts by canonical digests.

Two copies of a licence rarely agree letter for letter: lines are wrapped anew,
quotes and dashes vary, spellings differ, and each names another copyright
holder. All of that is normalised away before hashing, so that a join on the
digest finds every copy. Whole texts are looked up, and so is each of their
lines, because a document often carries no more than a one-line notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_texts import LICENSES, NOTICES, long_texts
from strata.llm.text import quoted, stored

#: Spellings and terms that mean the same, each with the form that digests use.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "wilful": "willful",
    "whilst": "while",
    "per cent": "percent",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
}
#: A line that only says who holds the copyright, after punctuation is gone.
COPYRIGHT_LINE = r"(?m)^ ?(?:(?:copyright|c) (?:c )?(?:\d{4}|year|yyyy)\b.*|copyright (?:c|by|the) .*|all rights reserved ?)$"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, lines kept apart, copyright lines emptied."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, common in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(common))
    return F.regexp_replace(plain, COPYRIGHT_LINE, "")


def digest(canonical_text: Column) -> Column:
    """Digest of the words of a canonical text, however its lines are wrapped."""
    return F.md5(F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " ")))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license`` and ``digest`` of known texts; without ``texts``, those of ``license_texts``.

    The result is read from a stored table, so Spark knows how large it is.
    """
    if texts is None:
        untitled = [(name, text) for name, _, text in LICENSES]
        titled = [(name, f"{title}\n{text}") for name, title, text in LICENSES]
        texts = [*NOTICES, *untitled, *titled, *long_texts()]
    known = spark.createDataFrame(texts, "license string, text string")
    digests = known.groupBy(digest(canonical(F.col("text"))).alias("digest")).agg(F.min("license").alias("license"))
    return stored(digests, "license-digests")


def find_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the licence that its whole text is, and those that single lines of it name.

    Returns the id, ``license`` (null if the text is none), ``notices`` (sorted)
    and ``text_digest``. ``known`` has the columns ``license`` and ``digest``;
    Spark broadcasts it while its size allows. Rows equal in id and digest give
    one result row. A null text counts as empty and matches nothing; an empty
    table gives an empty result; other columns are not read.
    """
    lines = docs.select(F.col(quoted(id_column)).alias("_id"), canonical(F.coalesce(quoted(text), F.lit(""))).alias("_text"))
    whole = lines.select("_id", digest(F.col("_text")).alias("text_digest"), F.split("_text", "\n").alias("_lines"))
    units = whole.select("_id", "text_digest", F.posexplode(F.concat(F.array(F.lit("")), "_lines")).alias("_at", "_line"))
    looked_up = units.select(
        "_id",
        "text_digest",
        (F.col("_at") == 0).alias("_whole"),
        F.when(F.col("_at") == 0, F.col("text_digest")).otherwise(F.md5(F.trim("_line"))).alias("digest"),
    )
    matched = looked_up.join(known, "digest", "left").where("_whole OR license IS NOT NULL")
    return (
        matched.groupBy("_id", "text_digest")
        .agg(
            F.min(F.when(F.col("_whole"), F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(~F.col("_whole"), F.col("license")))).alias("notices"),
        )
        .select(F.col("_id").alias(id_column), "license", "notices", "text_digest")
    )
