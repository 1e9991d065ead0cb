"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents its predecessor left and the folder
of input tables, and returns the documents for the next one. ``run`` stores every
stage's result before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode
from strata.llm.mixing import mix
from strata.llm.quality_rules import apply_line_rules
from strata.llm.queries import documents, tokenizer_file
from strata.llm.secrets import find_secrets
from strata.llm.simhash import drop_near_duplicates
from strata.llm.text import quoted, stored


def packed(docs: DataFrame) -> DataFrame:
    """The text beside all columns in one struct, where no operator's result can replace them."""
    return docs.select("text", F.struct(*(F.col(quoted(name)) for name in docs.columns)).alias("_doc"))


def with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The packed documents with a new text; ``n_chars`` follows it where there is one."""
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return changed.select(*(new.get(name, F.col(f"_doc.{quoted(name)}")).alias(name) for name in docs.columns))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that break a rule, and documents that are poor or lose too much text."""
    judged = apply_line_rules(packed(docs)).where("kept")
    return with_text(docs, judged, F.col("clean_text"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in texts; every document stays."""
    return with_text(docs, find_secrets(packed(docs)), F.col("redacted_text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share of words, some documents twice."""
    return mix(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2.0)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return encode(spark, docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text", "n_chars")


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_copies),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
