"""Helpers shared by the text operators.

Texts reach Python as UTF-8 bytes. ``bytes.split()`` divides at exactly the
characters space, tab, line feed, vertical tab, form feed and carriage return,
which is what a word boundary means throughout this package.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from strata.session import new_path

BLANKS = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def per_text(compute: Callable[[bytes], object], returns: DataType, arrow_type: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to each text's bytes; null counts as empty.

    The result is marked non-deterministic so that Spark evaluates it once per
    row instead of copying it into every filter and projection that uses it.
    """

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array((compute(raw or b"") for raw in texts.to_pylist()), type=arrow_type)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(batch, returns).asNondeterministic()
    return lambda column: udf(column.cast("binary"))


def with_results(docs: DataFrame, result: Column, schema: StructType) -> DataFrame:
    """Add each field of a struct column; an input column of the same name is replaced."""
    taken = {name.lower() for name in schema.names}
    kept = [F.col(quoted(name)) for name in docs.columns if name.lower() not in taken]
    packed = docs.select(*kept, result.alias("_result"))
    return packed.select(*kept, *(F.col(f"_result.{name}").alias(name) for name in schema.names))


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def without(raw: bytes, characters: bytes) -> bytes:
    """The bytes that are none of the given characters."""
    return raw.translate(None, characters)


def repeated_word_positions(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered[at : at + 3] = b"\x01\x01\x01"
    return covered.count(1)


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared work folder and read it back.

    Cuts the lineage at a point that outlives any executor.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
