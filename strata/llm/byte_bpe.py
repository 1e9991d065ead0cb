"""Byte-level BPE: encode texts into token ids and decode ids back into bytes.

A rank file lists tokens as bytes. The tokenizers library works on characters,
so every byte is mapped to a printable character before encoding, and the same
table is reversed for decoding. A token may end inside a character; offsets and
decoded texts therefore go by bytes first and are turned into characters last.
"""

from __future__ import annotations

import base64
import hashlib
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.text import per_text, quoted, with_results

#: Pieces kept in memory by one worker; beyond it the table starts anew.
MAX_PIECES = 400_000
#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

ENCODED = StructType([StructField("n_tokens", LongType()), StructField("token_ids", ArrayType(IntegerType()))])
ARROW_ENCODED = pa.struct([("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32()))])
OFFSET = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
ENCODED_WITH_OFFSETS = StructType([*ENCODED.fields, StructField("offsets", ArrayType(OFFSET))])
ARROW_ENCODED_WITH_OFFSETS = pa.struct(
    [*ARROW_ENCODED, ("offsets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)


def character_class(category: str) -> str:
    """The characters of a general category (``L``, ``N``) as ranges of a regular expression class."""
    flags = [unicodedata.category(chr(code))[0] == category for code in range(0x110000)]
    edges = [code for code in range(1, 0x110000) if flags[code] != flags[code - 1]]
    return "".join(f"\\U{start:08x}-\\U{end - 1:08x}" for start, end in zip(edges[::2], edges[1::2]))


def split_pattern() -> re.Pattern:
    """Contractions, words, numbers, other marks and white space, each with at most one leading space."""
    letter, number, space = character_class("L"), character_class("N"), WHITE_SPACE
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes this one: what is left after all merges of lower rank."""
    parts = [token[at : at + 1] for at in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class Codec:
    """Encoder and decoder of one rank file."""

    def __init__(self, rank_file: str):
        from tokenizers.models import BPE

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.characters = byte_characters()
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        merged = sorted((rank, token) for token, rank in ranks.items() if len(token) > 1)
        self.model = BPE(
            vocab={self.printable(token): rank for token, rank in ranks.items()},
            merges=[tuple(map(self.printable, merge_of(token, ranks))) for _, token in merged],
        )
        self.pattern = split_pattern()
        self.known: dict[str, bytes] = {}

    def printable(self, raw: bytes) -> str:
        return raw.decode("latin-1").translate(self.characters)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens are ordinary text."""
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        known, packed = self.known, []
        for piece in self.pattern.findall(text):
            ids = known.get(piece)
            if ids is None:
                tokens = self.model.tokenize(self.printable(piece.encode()))
                ids = known[piece] = np.fromiter((token.id for token in tokens), "<u4").tobytes()
            packed.append(ids)
        return np.frombuffer(b"".join(packed), "<u4")

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all tokens, joined before anything reads them as characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def offsets(self, ids: list[int]) -> list[tuple[int, int]]:
        """Start and end of each token in code points; tokens that share a split character all include it."""
        tokens = [self.token_bytes[i] for i in ids]
        raw = b"".join(tokens)
        starts_character = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
        before = np.concatenate([[0], np.cumsum(starts_character)])
        ends = list(accumulate(map(len, tokens)))
        return [(int(before[end - len(token) + 1]) - 1, int(before[end])) for token, end in zip(tokens, ends)]


@lru_cache(maxsize=2)
def codec(rank_file: str) -> Codec:
    """The worker's codec for a shipped rank file, built once per Python process."""
    return Codec(SparkFiles.get(rank_file))


def ship(spark: SparkSession, rank_file: str) -> str:
    """Send the rank file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(rank_file)
    return rank_file.rsplit("/", 1)[-1]


def encode(spark: SparkSession, docs: DataFrame, rank_file: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, and on request ``offsets``.

    Offsets are the start and exclusive end of each token in code points; tokens
    that share a split character all include it.

    A null or empty text has no tokens. Rows are handled one by one: repeated
    rows get equal ids, an empty table gives an empty result, and input columns
    named like a result are replaced.
    """
    name = ship(spark, rank_file)

    def ids_of(raw: bytes) -> dict:
        ids = codec(name).encode(raw.decode("utf-8", "replace")).astype(np.int32)
        return {"n_tokens": len(ids), "token_ids": ids}

    def ids_and_offsets_of(raw: bytes) -> dict:
        found = ids_of(raw)
        places = codec(name).offsets(found["token_ids"].tolist())
        return found | {"offsets": [{"start": start, "end": end} for start, end in places]}

    if offsets:
        encoded = per_text(ids_and_offsets_of, ENCODED_WITH_OFFSETS, ARROW_ENCODED_WITH_OFFSETS)
        return with_results(docs, encoded(F.col(quoted(text))), ENCODED_WITH_OFFSETS)
    return with_results(docs, per_text(ids_of, ENCODED, ARROW_ENCODED)(F.col(quoted(text))), ENCODED)


def decode(spark: SparkSession, docs: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give no bytes."""
    name = ship(spark, rank_file)

    def batch(column: pa.Array) -> pa.Array:
        return pa.array((codec(name).decode(row or []) for row in column.to_pylist()), pa.binary())

    batch.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return docs.withColumn("decoded", F.arrow_udf(batch, BinaryType())(F.col(quoted(ids))))


ROUND_TRIP = StructType(
    [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
)
ARROW_ROUND_TRIP = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def round_trip_digests(spark: SparkSession, docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Encode and decode every text and keep digests of both steps, to prove a corpus survives encoding.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes. Nulls, repeated rows and clashing
    names are treated as in ``encode``.
    """
    name = ship(spark, rank_file)

    def digests(raw: bytes) -> dict:
        ids = codec(name).encode(raw.decode("utf-8", "replace"))
        decoded = codec(name).decode(ids.tolist())
        return {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded).hexdigest(),
        }

    return with_results(docs, per_text(digests, ROUND_TRIP, ARROW_ROUND_TRIP)(F.col(quoted(text))), ROUND_TRIP)
