"""Predict arrests from an incident's type and description."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from blotter.ml.classifier import (
    fit_text_model,
    fit_weighted,
    load_model,
    predict,
    save_model,
    build_weighted_examples,
)
from blotter.ml.evaluation import precision_recall
from blotter.ml.features import labelled
from blotter.ml.splits import assign_split
from blotter.operators.projection import with_totals
from blotter.sources.parquet import (
    create_table,
    load_table,
    parquet_sink,
    read_prepared,
    table_path,
)
from blotter.workspace import materialize, scratch_path

_PREVIEW_COLUMNS = ("primary_type", "description", "arrest", "label", "prediction")
_PREVIEW_ROWS = 10


@dataclass(frozen=True)
class OutcomePredictionResult:
    """A model trained on 80% of the labelled incidents, with its evaluation on the held-out 20%."""

    model: PipelineModel
    training_seconds: float
    scored: DataFrame
    """Every labelled incident with its ``label``, ``split`` and, for test rows, ``prediction``."""
    metrics: DataFrame
    """A single row with the test set's confusion counts, precision and recall, and the ``labelled`` row count."""


def outcome_prediction(incidents: DataFrame) -> OutcomePredictionResult:
    """Split the labelled incidents by id, fit the text model on the training set and score the test set."""
    df = labelled(incidents).withColumn("split", assign_split())
    start_time = time.perf_counter()
    examples = build_weighted_examples(df, "split")
    model = fit_weighted(examples.where("split = 'train'"))
    training_seconds = time.perf_counter() - start_time
    test_metrics = precision_recall(
        predict(model, examples.where("split = 'test'")), weight="weight"
    )
    metrics = materialize(
        with_totals(test_metrics, examples, labelled=expr("coalesce(sum(weight), 0)"))
    )
    scored = predict(model, df).withColumn(
        "prediction", expr("if(split = 'test', prediction, NULL)")
    )
    return OutcomePredictionResult(model, training_seconds, scored, metrics)


def preview_predictions(scored: DataFrame, num_rows: int = _PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` scored incidents, ordered by id so that the preview is deterministic."""
    return (
        scored.orderBy("id", "primary_type", "description", "arrest")
        .limit(num_rows)
        .select(*_PREVIEW_COLUMNS)
    )


def report_outcome_prediction(
    spark: SparkSession, incidents_path: str
) -> OutcomePredictionResult:
    """Run :func:`outcome_prediction` on a prepared table and print ten test rows, the training time and the metrics."""
    result = outcome_prediction(read_prepared(spark, incidents_path))
    result.scored.where("split = 'test'").select(*_PREVIEW_COLUMNS).show(
        _PREVIEW_ROWS, truncate=False
    )
    metrics = result.metrics.first()
    print(
        f"Trained in {result.training_seconds:.1f} s;",
        f"precision {metrics.test_precision:.4f}, recall {metrics.test_recall:.4f}",
    )
    return result


def write_outcome_metrics(
    spark: SparkSession, incidents_path: str, output_path: str
) -> DataFrame:
    """Run :func:`outcome_prediction` on a prepared table and overwrite ``output_path`` with its metrics."""
    return parquet_sink(
        outcome_prediction(read_prepared(spark, incidents_path)).metrics, output_path
    )


def train_and_save(incidents: DataFrame, model_path: str) -> None:
    """Fit the text model on all labelled incidents and save it to ``model_path``."""
    save_model(fit_text_model(labelled(incidents)), model_path)


def score_feed(feed: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score every feed record with a saved model, write the scores as a table and return them."""
    scores = predict(load_model(model_path), feed).select(
        "row_id", "id", "probability", "prediction"
    )
    return create_table(scores, output_path)


def run_outcome_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled incident with its split and prediction, plus the model's test precision and recall."""
    result = report_outcome_prediction(spark, table_path(data_dir, "incidents"))
    scored = result.scored.select(
        "id", "primary_type", "description", "arrest", "label", "split", "prediction"
    )
    return with_totals(
        scored,
        result.metrics,
        **{name: F.max(name) for name in ("test_precision", "test_recall")},
    )


def run_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored incidents, then score the whole feed with the reloaded model."""
    model_path = scratch_path(spark, "model")
    train_and_save(load_table(spark, data_dir, "incidents"), model_path)
    return score_feed(
        load_table(spark, data_dir, "incident_feed"),
        model_path,
        scratch_path(spark, "scores"),
    )
