"""Align the tokens of two tokenizers over the same text, and count which tokens stand for which.

Both token sequences spell the same bytes. An as-of join finds for each token's
start the token of the other side that covers it; both directions together give
all overlaps. Where two overlapping tokens end at the same byte, both texts can
be cut, and the cuts divide the tokens into groups that translate each other.

A link is a pair of tokens, one of each side, that share a group. How many
documents hold a link tells common translations from accidents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.byte_bpe import WHITE_SPACE, byte_characters, ship
from strata.llm.text import quoted, stored, with_results

#: Bytes of text aligned at once; a longer text is aligned alone.
BYTES_AT_ONCE = 1 << 20
#: Links of a group that are listed one by one; larger groups are listed by different tokens.
PLAIN_LINKS = 64
#: Most links whose counts are sent to every executor. The others are few and rare, and are joined by a shuffle.
BROADCAST_LINKS = 1 << 18

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the faster of two equal encoders runs out of stack.
LONG_BLANK = re.compile(f"[{WHITE_SPACE}]{{10000}}")

LINK = StructType([StructField(name, IntegerType()) for name in ("a", "b", "times")])
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
RESULT = StructType(
    [*(StructField(name, LongType()) for name in COUNTS), StructField("groups", StringType()), StructField("links", ArrayType(LINK))]
)


class TokenizerPair:
    """A byte-level tokenizer that is given the text behind a space, and a SentencePiece model that adds the space itself."""

    def __init__(self, tokenizer_file: str, model_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(tokenizer_file)
        self.first.encode_special_tokens = True  # their strings are ordinary text
        self.second = SentencePieceProcessor(model_file=model_file)
        byte_of = {character: byte for byte, character in byte_characters().items()}
        entries = (self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size()))
        self.first_bytes = [
            bytes(map(byte_of.get, entry)) if all(c in byte_of for c in entry) else entry.encode() for entry in entries
        ]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))
        ]
        merged = [self.first.token_to_id("".join(merge)) for merge in json.loads(self.first.to_str())["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{tokenizer_file}: ids do not follow the order of merges")
        special = self.first.get_added_tokens_decoder()
        ranks = {entry: i for i, entry in enumerate(self.first_bytes) if i not in special}
        self.encoder = Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = [np.fromiter(map(len, table), np.int64) for table in (self.first_bytes, self.second_bytes)]
        #: Ids as text with the mark that follows them: none, within a list, between lists, between groups.
        size = max(len(self.first_bytes), len(self.second_bytes))
        self.printed = [f"{i}{mark}" for mark in ("", ",", "|", ";") for i in range(size)]
        self.size = size

    def encode(self, raw_texts: list[bytes]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of each text on both sides; none where the second side does not spell the text byte for byte.

        The first side is byte-level and always does.
        """
        texts = [raw.decode("utf-8", "replace") for raw in raw_texts]
        second = [
            ids if raw and b"".join(map(self.second_bytes.__getitem__, ids)) == b" " + raw else []
            for raw, ids in zip(raw_texts, self.second.encode(texts, num_threads=1))
        ]
        return [self.encode_first(" " + text) if ids else [] for text, ids in zip(texts, second)], second

    def encode_first(self, text: str) -> np.ndarray | list[int]:
        if LONG_BLANK.search(text):
            return self.first.encode(text, add_special_tokens=False).ids
        return self.encoder.encode_to_numpy(text)

    def align(self, raw_texts: list[bytes]) -> pa.StructArray:
        """``RESULT`` for each text."""
        sides, size = [], len(raw_texts)
        for encoded, lengths in zip(self.encode(raw_texts), self.lengths):
            counts = np.fromiter(map(len, encoded), np.int64, size)
            token = np.concatenate([np.empty(0, np.int64), *(np.asarray(ids, np.int64) for ids in encoded)])
            end = np.cumsum(lengths[token])
            sides.append(pd.DataFrame({"doc": np.repeat(np.arange(size), counts), "token": token, "start": end - lengths[token], "end": end}))
        first, second = sides
        covering = [
            pd.merge_asof(one[["doc", "start", "end"]], other[["doc", "start", "end"]], on="start", by="doc", suffixes=("", "_other"))
            for one, other in ((first, second), (second, first))
        ]
        cuts = np.sort(np.concatenate([pairs["end"].to_numpy()[pairs["end"] == pairs["end_other"]] for pairs in covering]), kind="stable")
        cuts = cuts[np.flatnonzero(np.diff(cuts, prepend=-1))]
        for side in sides:
            side["group"] = np.searchsorted(cuts, side["start"].to_numpy(), side="right")
        docs = [np.bincount(side["doc"], minlength=size) for side in sides]
        in_group = [np.bincount(side["group"], minlength=len(cuts)) for side in sides]
        group_doc = np.zeros(len(cuts), np.int64)
        group_doc[first["group"]] = first["doc"]
        n_links = np.bincount(group_doc, in_group[0] * in_group[1], size).astype(np.int64)
        counts = [*docs, np.bincount(group_doc, minlength=size), n_links]
        columns = [pa.array(column, pa.int64()) for column in counts]
        return pa.StructArray.from_arrays(
            [*columns, self._print(sides, size), self._links(sides, in_group, group_doc, size)], RESULT.names
        )

    def _print(self, sides: list[pd.DataFrame], size: int) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        group = np.concatenate([side["group"] for side in sides])
        which = np.repeat([0, 1], [len(side) for side in sides])
        order = np.lexsort((which, group))  # stable: tokens stay in their order
        token, doc = (np.concatenate([side[name] for side in sides])[order] for name in ("token", "doc"))
        group, which = group[order], which[order]
        mark = np.ones(len(order), np.int64)
        mark[:-1][which[1:] > which[:-1]] = 2
        mark[:-1][group[1:] > group[:-1]] = 3
        ends = np.searchsorted(doc, np.arange(size), side="right")
        mark[ends[ends > np.concatenate([[0], ends[:-1]])] - 1] = 0
        texts = list(map(self.printed.__getitem__, (mark * self.size + token).tolist()))
        return pa.array(["".join(texts[start:end]) for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.string())

    def _links(self, sides: list[pd.DataFrame], in_group: list[np.ndarray], group_doc: np.ndarray, size: int) -> pa.Array:
        """Different links of each text with the times they occur."""
        large = in_group[0] * in_group[1] > PLAIN_LINKS
        parts = []
        for wanted in (~large, large):
            chosen = []
            for side in sides:
                group, token = side["group"].to_numpy(), side["token"].to_numpy()
                of_part = wanted[group] if len(group) else np.empty(0, bool)
                group, token, times = group[of_part], token[of_part], np.ones(of_part.sum(), np.int64)
                if wanted is large and len(group):
                    keys, times = np.unique(group * self.size + token, return_counts=True)
                    group, token = keys // self.size, keys % self.size
                chosen.append((group, token, times))
            (a_group, a_token, a_times), (b_group, b_token, b_times) = chosen
            partners = np.bincount(b_group, minlength=len(large))
            begins, fan = np.cumsum(partners) - partners, partners[a_group]
            a = np.repeat(np.arange(len(a_group)), fan)
            b = np.arange(len(a)) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(begins[a_group], fan)
            parts.append((group_doc[a_group[a]], a_token[a], b_token[b], a_times[a] * b_times[b]))
        doc, a, b, times = map(np.concatenate, zip(*parts))
        keys = (doc * self.size + a) * self.size + b
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        total = np.add.reduceat(times[order], first) if len(first) else times
        keys = keys[first]
        columns = [keys // self.size % self.size, keys % self.size, total]
        offsets = np.searchsorted(keys // self.size**2, np.arange(size + 1))
        links = pa.StructArray.from_arrays([pa.array(column.astype(np.int32)) for column in columns], LINK.names)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)


@lru_cache(maxsize=1)
def tokenizer_pair(tokenizer_file: str, model_file: str) -> TokenizerPair:
    """The worker's tokenizers for two shipped files, loaded once per Python process."""
    return TokenizerPair(SparkFiles.get(tokenizer_file), SparkFiles.get(model_file))


def align_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, model_file: str, text: str = "text") -> DataFrame:
    """Add token counts of both sides, ``n_groups``, ``n_links``, ``groups`` and ``links`` to every document.

    ``tokenizer_file`` is a byte-level tokenizer as JSON, ``model_file`` a
    SentencePiece model. ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``,
    ``links`` the different pairs with the times they occur. Strings of special
    tokens are ordinary text.

    Texts are read whole, without a shuffle. A text that is null or empty, or
    that a side changes (such as by normalising characters), has no tokens.
    Repeated rows get equal results, an empty table gives an empty one, and
    input columns named like a result are replaced.
    """
    names = ship(spark, tokenizer_file), ship(spark, model_file)

    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Results leave the worker as they are made: they take several times the memory of their texts."""
        for texts in batches:
            waiting, held = [], 0
            for raw in texts:
                waiting.append(raw.as_py() or b"")
                held += len(waiting[-1])
                if held >= BYTES_AT_ONCE:
                    yield tokenizer_pair(*names).align(waiting)
                    waiting, held = [], 0
            if waiting:
                yield tokenizer_pair(*names).align(waiting)

    aligned.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(aligned, RESULT).asNondeterministic()
    return with_results(docs, udf(F.col(quoted(text)).cast("binary")), RESULT)


def link_counts(links: DataFrame) -> DataFrame:
    """Documents that hold each link, and whether no other link of the same ``a`` is in more: ``documents``, ``best``.

    ``links`` has the columns ``a`` and ``b`` and one row for each document that holds the pair.
    """
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("documents")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def score_alignment(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, model_file: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document that tells how usual its token links are in the whole corpus.

    Beside the counts of ``align_tokens``: ``n_best``, the links that are the
    most widespread ones of their first token, ties included; ``count_sum``, the
    documents holding each link, summed over links; and ``groups_sha256``, a
    digest of the groups (empty without tokens).

    Counts of widespread links, at most ``BROADCAST_LINKS``, go to every
    executor; the rest is joined by link. Repeated rows and rows without an id
    are documents of their own.
    """
    texts = docs.select(F.col(quoted(id_column)).alias("_id"), F.col(quoted(text)).alias("_text"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(
        align_tokens(spark, texts, tokenizer_file, model_file, "_text").select(
            "_id", F.monotonically_increasing_id().alias("row"), *COUNTS, digest.alias("groups_sha256"), "links"
        ),
        "aligned",
    )
    held = aligned.select("row", F.inline("links"))
    counts = stored(link_counts(held), "links")
    spread = F.floor(F.log2("documents"))
    least, seen = 64, 0
    for level, links in sorted(counts.groupBy(spread.alias("spread")).count().collect(), reverse=True):
        seen += links
        if seen > BROADCAST_LINKS:
            break
        least = level
    widespread, others = counts.where(spread >= least), counts.where(spread < least)
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    known = held.join(F.broadcast(widespread), ["a", "b"], "left")
    by_row = known.where("documents IS NOT NULL").groupBy("row").agg(*sums)
    if least > 0:
        rare = known.where("documents IS NULL").select("row", "a", "b", "times").join(others, ["a", "b"])
        by_row = by_row.union(rare.groupBy("row").agg(*sums)).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
    return aligned.drop("links").join(by_row, "row", "left").select(
        F.col("_id").alias(id_column),
        *COUNTS,
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
