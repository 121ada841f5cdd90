"""Tune the classifier's hash bucket count and regularization penalty by cross-validation."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from blotter.ml.classifier import (
    ClassifierConfig,
    run_concurrently,
    fit_logistic,
    fit_weighted,
    predict,
    save_model,
    build_feature_pipeline,
    build_weighted_examples,
)
from blotter.ml.evaluation import area_under_roc
from blotter.ml.features import labelled
from blotter.ml.splits import assign_fold
from blotter.sources.parquet import load_table
from blotter.workspace import materialize, scratch_path


def select_best_model(
    incidents: DataFrame,
    model_path: str,
    buckets: Sequence[int] = (100, 1000, 10000),
    penalties: Sequence[float] = (0.0, 0.01, 0.1),
    num_folds: int = 3,
) -> DataFrame:
    """Run a grid search, refit and save the best (``chosen``) model, and return validation ROC AUC per configuration.

    All configurations share folds assigned by id. The highest mean AUC is selected; ties go to the simpler model.
    """
    examples = build_weighted_examples(
        labelled(incidents).withColumn("fold", assign_fold(num_folds)), "fold"
    )
    train_columns = ("features", "label", "weight", "parts", "fold")
    features_by_size = {
        size: materialize(
            build_feature_pipeline(size).transform(examples).select(*train_columns)
        )
        for size in buckets
    }

    def evaluate_fold(trial: tuple[ClassifierConfig, int]) -> float:
        config, fold = trial
        df = features_by_size[config.buckets]
        is_validation = col("fold") == fold
        model = fit_logistic(df.where(~is_validation), config)
        return area_under_roc(predict(model, df.where(is_validation)))

    param_grid = [
        ClassifierConfig(size, penalty) for size in buckets for penalty in penalties
    ]
    results = run_concurrently(
        incidents.sparkSession,
        evaluate_fold,
        itertools.product(param_grid, range(num_folds)),
    )
    fold_aucs = {
        config: results[i * num_folds : (i + 1) * num_folds]
        for i, config in enumerate(param_grid)
    }
    best_config = max(
        param_grid,
        key=lambda config: (fmean(fold_aucs[config]), -config.buckets, config.penalty),
    )
    save_model(fit_weighted(examples, best_config), model_path)

    row_count = examples.agg(expr("coalesce(sum(weight), 0)")).first()[0]
    return incidents.sparkSession.createDataFrame(
        _build_comparison_table(fold_aucs, best_config, row_count)
    )


def run_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine hyperparameter configurations on the stored incidents."""
    return select_best_model(
        load_table(spark, data_dir, "incidents"), scratch_path(spark, "model")
    )


def _build_comparison_table(
    fold_aucs: Mapping[ClassifierConfig, Sequence[float]],
    best_config: ClassifierConfig,
    row_count: int,
) -> pa.Table:
    return pa.table(
        {
            "buckets": pa.array([config.buckets for config in fold_aucs], pa.int32()),
            "penalty": [float(config.penalty) for config in fold_aucs],
            "labelled": [row_count] * len(fold_aucs),
            "mean_auc": [fmean(aucs) for aucs in fold_aucs.values()],
            "min_auc": [min(aucs) for aucs in fold_aucs.values()],
            "max_auc": [max(aucs) for aucs in fold_aucs.values()],
            "chosen": [config == best_config for config in fold_aucs],
        }
    )
