"""Evaluation metrics for binary classification."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def rate(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def confusion_counts(weight: str = "1", positive_label: float = 1.0) -> list[Column]:
    """Build the ``positives``, ``negatives``, ``tp`` and ``fp`` aggregates from ``label`` and ``prediction``."""
    conditions = {
        "positives": f"label = {positive_label}",
        "negatives": f"label != {positive_label}",
        "tp": f"label = {positive_label} AND prediction = {positive_label}",
        "fp": f"label != {positive_label} AND prediction = {positive_label}",
    }
    return [
        expr(f"coalesce(sum(if({cond}, {weight}, 0)), 0) AS {name}")
        for name, cond in conditions.items()
    ]


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    """Add ``test_precision`` and ``test_recall`` to rows of confusion counts."""
    return counts.withColumns(
        {
            "test_precision": rate("tp", "tp + fp"),
            "test_recall": rate("tp", "positives"),
        }
    )


def precision_recall(
    predictions: DataFrame, positive_label: float = 1.0, weight: str = "1"
) -> DataFrame:
    """Return a single row with the confusion counts, precision and recall for ``positive_label``."""
    return with_precision_and_recall(
        predictions.agg(*confusion_counts(weight, positive_label))
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the exact area under the ROC curve from ``probability``, weighting rows by ``weight``."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight", numBins=0
    ).evaluate(predictions)
