"""Run each stage of the arrest classifier in isolation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.ml.classifier import (
    fit_logistic,
    fit_text_model,
    predict,
    build_weighted_examples,
)
from blotter.ml.evaluation import precision_recall
from blotter.ml.features import (
    TEXT_COLUMNS,
    hash_features,
    labelled,
    tokenize,
    with_text,
)
from blotter.ml.splits import train_test_split
from blotter.operators.incidents import count_incidents
from blotter.plans.prediction.outcome import preview_predictions
from blotter.sources.parquet import load_table


def run_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each incident's text and return one row per token with its zero-based position."""
    tokens = tokenize(with_text(load_table(spark, data_dir, "incidents")))
    return tokens.selectExpr("id", "posexplode_outer(tokens) AS (place, token)").where(
        "place IS NOT NULL"
    )


def run_fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled incidents and return each feature bucket's weight. The null bucket holds the intercept."""
    examples = build_weighted_examples(
        labelled(load_table(spark, data_dir, "incidents"))
    )
    model = fit_logistic(hash_features(tokenize(with_text(examples))))
    buckets = pa.array([*range(model.numFeatures), None], pa.int32())
    weights = [*model.coefficients.toArray(), model.intercept]
    return spark.createDataFrame(pa.table({"bucket": buckets, "weight": weights}))


def run_fit_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set and predict the arrest probability for each distinct incident text."""
    incidents = load_table(spark, data_dir, "incidents")
    train, _ = train_test_split(labelled(incidents))
    return predict(fit_text_model(train), count_incidents(incidents, *TEXT_COLUMNS))


def run_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled incidents, fit on the training set and score the test set."""
    train, test = train_test_split(labelled(load_table(spark, data_dir, "incidents")))
    return predict(
        fit_text_model(train), test.select("id", *TEXT_COLUMNS, "arrest", "label")
    )


def run_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten scored rows from the test set."""
    return preview_predictions(run_predict(spark, data_dir))


def run_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the full test set."""
    return precision_recall(run_predict(spark, data_dir))
