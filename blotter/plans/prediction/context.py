"""Evaluate whether location and time features improve on the text-only arrest model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.ml.classifier import (
    ClassifierConfig,
    fit_logistic,
    fit_text_model,
    predict,
    build_weighted_examples,
)
from blotter.ml.features import build_hashing_tf, labelled
from blotter.operators.incidents import filter_valid_timestamps
from blotter.plans.prediction.validation import FIRST_TEST_YEAR
from blotter.sources.parquet import load_table

CONTEXT_FEATURES = {
    "place": "location_description",
    "at_home": "domestic",
    "area": "district",
    "hour": "hour(occurred_at)",
    "weekday": "weekday(occurred_at)",
}

_CONTEXT_BUCKETS = 1 << 14

# Regularization strength. It acts like a pseudo-count, keeping the coefficients of rare context values near zero.
_SHRINKAGE = 20.0


def score_with_context_model(
    incidents: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Score the labelled incidents from ``first_test_year`` onward with arrest probabilities from two models.

    ``text_probability`` comes from the text model. ``context_probability`` comes from a stacked logistic regression
    on the text model's log odds and :data:`CONTEXT_FEATURES`. Both are trained on the earlier years only.
    """
    df = filter_valid_timestamps(labelled(incidents)).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in CONTEXT_FEATURES.items())
    )
    is_test = col("occurred_year") >= first_test_year
    examples = build_weighted_examples(df.where(~is_test), *CONTEXT_FEATURES)
    text_model = fit_text_model(examples)

    stages = [
        build_hashing_tf("context", "context_counts", _CONTEXT_BUCKETS),
        VectorAssembler(inputCols=["log_odds", "context_counts"], outputCol="features"),
    ]
    features = PipelineModel(stages).transform(
        _with_text_log_odds(text_model, examples)
    )
    train_count = examples.agg(F.sum("weight")).first()[0] or 1
    config = ClassifierConfig(penalty=_SHRINKAGE / train_count, max_iterations=25)
    context_model = fit_logistic(features, config, standardization=False)

    scored = predict(
        PipelineModel([*stages, context_model]),
        _with_text_log_odds(text_model, df.where(is_test)),
    )
    return scored.selectExpr(
        "id",
        "date_text",
        "label",
        "text_probability",
        "probability AS context_probability",
    )


def run_context_arrest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored incidents from 2018 onward with both models."""
    return score_with_context_model(load_table(spark, data_dir, "incidents"))


def _with_text_log_odds(text_model: PipelineModel, df: DataFrame) -> DataFrame:
    context_sql = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in CONTEXT_FEATURES
    )
    return predict(text_model, df).selectExpr(
        *df.columns,
        "probability AS text_probability",
        "ln((probability + 1e-4) / (1 - probability + 1e-4)) AS log_odds",
        f"array({context_sql}) AS context",
    )
