"""Trade cancellation model: train on the silver trade book, score held-out trades and live messages.

Features are what is known when a trade is booked: desk, side, venue,
currency (and its letter case), the order of magnitude of the quantity, the
weekday of the trade date and the instrument's asset class and lot size. Status and update time are never
used. Training and scoring are Spark ML stages, so both run distributed and
the streaming scorer applies exactly the fitted pipeline the batch scorer
uses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_path
from strata.sources.tables import read_table

CATEGORICAL = ["desk", "side", "venue", "currency", "asset_class", "currency_case", "size_bucket", "weekday", "lot_size"]


def with_instrument(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    dim = instruments.select("instrument", "asset_class", "lot_size")
    return trades.join(dim, "instrument", "left")


def feature_columns(df: DataFrame) -> DataFrame:
    """Model inputs as categories: trade attributes, currency letter case, order of magnitude of size.

    Every input becomes a category (nulls included as their own value), so
    unseen values at scoring time fall into the indexers' reserved bucket.
    """
    derived = df.select(
        "*",
        F.when(F.col("currency") == F.upper("currency"), "upper").when(F.col("currency").isNotNull(), "mixed").alias("currency_case"),
        F.floor(F.log10(F.abs(F.col("quantity").cast("double")) + 1)).cast("string").alias("size_bucket"),
        F.dayofweek("event_date").cast("string").alias("weekday"),
    )
    for c in CATEGORICAL:
        derived = derived.withColumn(f"_{c}", F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
    return derived


def cancel_pipeline() -> Pipeline:
    """One-hot categories into an L2-regularised logistic regression.

    The cancellation signal is mostly additive (venue, desk, side, size), so a
    regularised linear model on one-hot features generalises from small books
    where tree ensembles overfit.
    """
    indexer = StringIndexer(
        inputCols=[f"_{c}" for c in CATEGORICAL], outputCols=[f"_{c}_ix" for c in CATEGORICAL],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL], outputCols=[f"_{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"_{c}_oh" for c in CATEGORICAL], outputCol="_features")
    lr = LogisticRegression(labelCol="_label", featuresCol="_features", regParam=0.1, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def p_cancel(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p_cancel", vector_to_array("probability")[1])


def holdout_flag() -> F.Column:
    """Held-out trades: trade ids ending in 0 or 1."""
    return F.col("trade_id").rlike("[01]$")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    book = read_table(spark, root, "trade_book").where(F.col("event_date").isNotNull())
    labelled = book.withColumn("_label", (F.col("status") == "CANCELLED").cast("double"))
    return feature_columns(with_instrument(labelled, read_table(spark, root, "instruments")))


def fit_cancel_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame, str]:
    """Fit on non-held-out trades and save the model; returns (saved model, held-out rows, model path).

    Scoring uses the model as loaded back from storage: that is what other
    jobs and streams use, and it carries no training summary (which holds
    the session and cannot be shipped to executors).
    """
    rows = training_rows(spark, root)
    fitted = cancel_pipeline().fit(rows.where(~holdout_flag()))
    path = new_path(spark, "models/trade_cancel")
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path), rows.where(holdout_flag()), path


def trade_cancel_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the cancellation classifier, save it, and score held-out trades (AUC recorded with the model)."""
    model, holdout, path = fit_cancel_model(spark, root)
    scored = p_cancel(model.transform(holdout))
    auc = BinaryClassificationEvaluator(labelCol="_label", rawPredictionCol="p_cancel").evaluate(scored)
    spark.createDataFrame([(float(auc),)], "holdout_auc double").write.parquet(f"{path}_metrics")
    return scored.select("trade_id", "event_date", "p_cancel")
