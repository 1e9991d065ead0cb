"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Anchors are the codewords of a Hamming code of length 31, a perfect code: every
31-bit word lies within one bit of exactly one codeword. A 64-bit fingerprint is
read as parts of at most 32 bits, so many that two fingerprints within the
allowed distance differ by at most one bit in some part. There the first one's
own anchor lies within two bits of the second one (covering radius plus
threshold), and each fingerprint is copied to all anchors that near: 16 of the
67 million. Fingerprints are compared only where they meet at an anchor.

Equal fingerprints are merged first. What remains to compare does not grow with
the number of copies, and a fingerprint has a bounded number of near neighbours
however many documents share them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.components import connected_components
from strata.llm.text import per_text, quoted, stored

HASH_SEED = 42
CODE_LENGTH = 31
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(raw: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer; zero without words.

    A bit is set if over half the shingle hashes have it set. Letters A-Z count
    as lower case; a text with fewer words than a shingle is one shingle.
    """
    words = raw.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[at:] for at in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED) for words in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column; null counts as empty."""
    return per_text(lambda raw: fingerprint(raw, shingle_words), LongType(), pa.int64())(text)


def _at_anchors(prints: DataFrame, parts: int) -> DataFrame:
    """Each fingerprint at every anchor within two bits, for each part; ``own`` marks the anchor within one bit.

    The syndrome of a word names the one bit that leads to its own anchor.
    The others are reached over two bits whose positions combine to the syndrome.
    """
    width = -(-64 // parts)
    mask = (1 << min(width, CODE_LENGTH)) - 1
    checks = [sum(1 << (at - 1) for at in range(1, CODE_LENGTH + 1) if at >> k & 1) for k in range(5)]
    syndrome = " + ".join(f"(bit_count(word & {check}L) & 1) * {1 << k}" for k, check in enumerate(checks))
    flipped = "word ^ if(one = 0, 0L, shiftleft(1L, one - 1)) ^ if(two = 0, 0L, shiftleft(1L, two - 1))"
    return (
        prints.selectExpr("fingerprint", f"explode(sequence(0, {parts - 1})) AS part")
        .selectExpr("*", f"shiftrightunsigned(fingerprint, part * {width}) & {mask}L AS word")
        .selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", f"explode(sequence(0, {CODE_LENGTH})) AS one")
        .selectExpr("*", "one ^ syndrome AS two")
        .where("one < two OR (one = 0 AND two = 0)")
        .selectExpr("part", f"{flipped} AS anchor", "fingerprint", "one = 0 AS own")
    )


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of different fingerprints with at most ``max_distance`` differing bits, each at least once.

    ``prints`` holds distinct values in a column ``fingerprint``. Spark sizes a
    table as if its rows had not been copied to the anchors, so it is told to
    join by shuffle instead of sending either side through the driver.
    """
    placed = _at_anchors(prints, max(2, max_distance // 2 + 1))
    one = placed.where("own").select("part", "anchor", F.col("fingerprint").alias("low"))
    other = placed.select("part", "anchor", F.col("fingerprint").alias("high"))
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    met = one.hint("merge").join(other, ["part", "anchor"])
    return met.where((F.col("low") < F.col("high")) & (distance <= max_distance)).select("low", "high")


def _fingerprint_groups(
    docs: DataFrame, id_column: str, text: str, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Ids with fingerprints, and for each fingerprint its smallest id and the root of its component."""
    prints = stored(
        docs.select(
            F.col(quoted(id_column)).alias("_id"),
            fingerprint_column(F.col(quoted(text)), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    smallest = prints.groupBy("fingerprint").agg(F.min("_id").alias("_smallest"))
    roots = connected_components(near_pairs(smallest.select("fingerprint"), max_distance))
    return prints, smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", "_smallest", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``, the smallest id reachable over near pairs.

    Null and empty texts share the fingerprint zero and are linked like any
    others. Repeated rows stay repeated. Rows without an id take part, but a
    component has a null ``component_id`` only if none of its rows has an id.
    An empty table gives an empty result; other columns are not read.
    """
    prints, rooted = _fingerprint_groups(docs, id_column, text, shingle_words, max_distance)
    components = rooted.groupBy("root").agg(F.min("_smallest").alias("component_id"))
    return prints.join(
        rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint"
    ).select(F.col("_id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The documents with one row left of each component of ``near_duplicates``: that with the smallest id.

    All columns pass through. Of repeated rows one stays, and a component
    without any id keeps one of its rows. Fingerprints are computed once to
    compare and once more to pick the rows, so that texts move only once.
    """
    _, rooted = _fingerprint_groups(docs, id_column, text, shingle_words, max_distance)
    first = F.min(F.struct(F.col("_smallest").isNull(), F.col("_smallest").alias("id"), F.col("fingerprint").alias("print")))
    chosen = rooted.groupBy("root").agg(first.alias("_first")).select(
        F.col("_first.id").alias("_chosen_id"), F.col("_first.print").alias("_chosen_print")
    )
    return (
        docs.select(
            F.struct(*(F.col(quoted(name)) for name in docs.columns)).alias("_doc"),
            F.col(quoted(id_column)).alias("_id"),
            fingerprint_column(F.col(quoted(text)), shingle_words).alias("_print"),
        )
        .join(chosen, F.col("_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_print") == F.col("_chosen_print")))
        .dropDuplicates(["_id", "_print"])
        .select("_doc.*")
    )
