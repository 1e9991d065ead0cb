"""Jobs that apply the operators of this package to whole tables of a folder.

Each takes a session and the folder that holds the tables as Parquet. Tokenizer
files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import round_trip_digests
from strata.llm.embedding_groups import near_duplicate_vectors
from strata.llm.licenses import find_licenses, known_digests
from strata.llm.mixing import mixed_sizes
from strata.llm.neighbours import nearest_neighbours
from strata.llm.quality_model import score_quality
from strata.llm.quality_rules import apply_line_rules
from strata.llm.secrets import find_secrets
from strata.llm.simhash import near_duplicates
from strata.llm.token_alignment import score_alignment
from strata.llm.token_counts import count_tokens


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Figures and verdict of the line rules for every document."""
    return apply_line_rules(documents(spark, root).select("doc_id", "text")).drop("text", "clean_text")


def secret_scans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind and spans as ``kind:start:end``."""
    spans = F.transform("secret_spans", lambda span: F.concat_ws(":", span.kind, span.start, span.end))
    return find_secrets(documents(spark, root).select("doc_id", "text")).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.col("format_sha256").alias("base_sha256"),
        F.array_join(spans, ",").alias("spans"),
        "n_literal",
    )


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, root), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = documents(spark, root).select("doc_id", "text")
    return count_tokens(spark, docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = documents(spark, root).select("doc_id", "text")
    return round_trip_digests(spark, docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 5, 2 and 1 in turn, takes from each document."""
    return mixed_sizes(documents(spark, root), weights=(5, 2, 1), total_share=1.5, max_epochs=2.0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    return score_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, count=10)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual that is in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return score_alignment(spark, documents(spark, root), *files)


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of each label, and the one that stands for each group."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.93)


def license_scans(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and licence notices found in every document."""
    return find_licenses(documents(spark, root), known_digests(spark))
