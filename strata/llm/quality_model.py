"""Text quality scores: random Fourier features, ridge regression, isotonic calibration.

Each document is reduced to a few statistics. Cosines of random projections of
them approximate a Gaussian kernel, so a linear fit on the cosines behaves like
a kernel machine. The fit needs only sums: every partition adds up its part of
the normal equations, and their fixed-size total is solved on the driver. Labels
of another fold then turn raw outputs into probabilities that never fall as the
output rises.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from strata.llm.text import BLANKS, per_text, quoted, repeated_lines, repeated_word_positions, stored, without

STATISTICS = (
    "log of the word count",
    "letters and marks per word",
    "share of words in repeated windows",
    "share of repeated lines",
    "symbols per word",
    "capitals per letter",
    "digits per byte",
    "separators per word",
    "exclamations per word",
    "sentence ends per word",
    "different words per root of the word count",
    "share of the most frequent word",
    "log of words per line",
)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL = bytes(range(ord("a"), ord("z") + 1))
RAW_BINS = 1000


def statistics(raw: bytes) -> list[float]:
    """The figures named in ``STATISTICS``; all zero for a text without words."""
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)

    def counted(characters: bytes) -> int:
        return len(raw) - len(without(raw, characters))

    capitals, small = counted(CAPITALS), counted(SMALL)
    lines = raw.count(b"\n") + 1
    frequency: dict[bytes, int] = {}
    for word in words:
        frequency[word] = frequency.get(word, 0) + 1
    return [
        math.log1p(n),
        (len(raw) - counted(BLANKS)) / n,
        repeated_word_positions(words) / n,
        repeated_lines(raw) / lines,
        counted(b"#*$%&<>@^~=") / n,
        capitals / max(1, capitals + small),
        counted(b"0123456789") / len(raw),
        counted(b"|") / n,
        counted(b"!?") / n,
        counted(b".;:") / n,
        len(frequency) / math.sqrt(n),
        max(frequency.values()) / n,
        math.log1p(n / lines),
    ]


def statistics_column(text: Column) -> Column:
    return per_text(statistics, ArrayType(DoubleType()), pa.list_(pa.float64()))(text)


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; its size depends on its parameters only, never on the data."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    coefficients: np.ndarray
    outputs: np.ndarray
    probabilities: np.ndarray

    def cosines(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, with a constant."""
        standard = np.clip((rows - self.mean) / self.scale, -5, 5)
        waves = np.cos(standard @ self.projection + self.phase) * math.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.cosines(rows) @ self.coefficients, -0.5, 1.5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.outputs, self.probabilities)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long rows as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def scorer(model: QualityModel, method: str) -> Column:
    """Column of a model's ``raw`` or ``score`` for the column ``statistics``."""

    def batch(column: pa.Array) -> pa.Array:
        return pa.array(getattr(model, method)(matrix(column)))

    batch.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, DoubleType())("statistics")


def normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum over all rows of the products of features with features and label."""
    width = len(model.phase) + 2

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False).reshape(-1, 1)
            joined = np.hstack([model.cosines(matrix(batch.column("statistics"))), label])
            total += joined.T @ joined
        yield pa.record_batch({"row": pa.array(range(width), pa.int32()), "sums": pa.array(total.tolist())})

    sums = rows.select("statistics", F.col("label").cast("double")).mapInArrow(partial, "row int, sums array<double>")
    cells = sums.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column")
    total = np.zeros((width, width))
    for row, column, value in cells.agg(F.sum("value")).toLocalIterator():
        total[row, column] = value
    return total


def isotonic(outputs: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing label shares for ascending outputs: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for output, positive, count in zip(outputs, positives, counts):
        blocks.append([output * count, positive, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def fit(labelled: DataFrame, features: int = 256, ridge: float = 1e-3, bandwidth: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit on all rows of a table with ``statistics``, ``label`` (0 or 1) and boolean ``calibrate``.

    Rows marked ``calibrate`` set the probabilities, the others the regression.
    Without labels, or without any for calibration, outputs stand for themselves.
    """
    count = len(STATISTICS)
    values = [F.col("statistics")[at] for at in range(count)]
    spread = labelled.agg(*(F.avg(value) for value in values), *(F.stddev_pop(value) for value in values)).first()
    known = spread[0] is not None
    mean = np.array(spread[:count], float) if known else np.zeros(count)
    scale = np.array(spread[count:], float) if known else np.ones(count)
    draw = np.random.default_rng(seed)
    model = QualityModel(
        mean=mean,
        scale=np.where(scale > 1e-9, scale, 1.0),
        projection=draw.normal(scale=bandwidth / math.sqrt(count), size=(count, features)),
        phase=draw.uniform(0, 2 * math.pi, features),
        coefficients=np.zeros(features + 1),
        outputs=np.array([0.0, 1.0]),
        probabilities=np.array([0.0, 1.0]),
    )
    sums = normal_equations(labelled.where("not calibrate"), model)
    rows = max(1.0, sums[-2, -2])
    coefficients = np.linalg.solve(sums[:-1, :-1] / rows + ridge * np.eye(features + 1), sums[:-1, -1] / rows)
    model = QualityModel(**{**model.__dict__, "coefficients": coefficients})
    binned = (
        labelled.where("calibrate")
        .select("label", scorer(model, "raw").alias("raw"))
        .groupBy(F.floor(F.col("raw") * RAW_BINS).alias("bin"))
        .agg(F.avg("raw"), F.sum("label"), F.count("*"))
        .orderBy("bin")
        .collect()
    )
    if binned:
        _, raws, positives, counts = np.array(binned, float).T
        outputs, probabilities = isotonic(raws, positives, counts)
        model = QualityModel(**{**model.__dict__, "outputs": outputs, "probabilities": probabilities})
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (score of 0.3 or more).

    A fifth of the ids, by checksum, is held out: their labels are never read.
    Another fifth calibrates. Scores depend on the text alone; a null text counts
    as empty, repeated rows score alike, and rows without an id are scored but
    teach nothing. An empty table gives an empty result, and a null label or a
    document without one is not learned from.
    """
    fold = F.pmod(F.crc32(F.col("_id").cast("string").cast("binary")), F.lit(5))
    measured = stored(
        docs.select(F.col(quoted(id_column)).alias("_id"), statistics_column(F.col(quoted(text))).alias("statistics")),
        "statistics",
    )
    known = labels.select(F.col(quoted(id_column)).alias("_id"), F.col(quoted(label)).alias("label"))
    labelled = (
        known.where(F.col("label").isNotNull() & (fold != 0))
        .join(measured, "_id")
        .select("statistics", "label", (fold == 1).alias("calibrate"))
    )
    model = fit(stored(labelled, "labelled"))
    return (
        measured.withColumn("score", scorer(model, "score"))
        .select(
            F.col("_id").alias(id_column),
            F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
            "score",
            (F.col("score") >= 0.3).cast("int").alias("predicted"),
        )
    )
