"""Train, save and apply the model that predicts arrests from an incident's type and description.

Incidents share a small set of distinct texts, so training runs on deduplicated examples weighted by their
counts. The loss is the same, but the incidents are read once instead of once per iteration.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from blotter import limits
from blotter.ml.features import (
    NUM_FEATURES,
    TEXT_COLUMNS,
    build_hashing_tf,
    build_tokenizer,
)
from blotter.operators.projection import quoted
from blotter.workspace import materialize_with_totals

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_FITS = 8
_MIN_EXAMPLES = 10_000

# Approximate per-task cost of training, relative to a single pass over the same rows.
_ITERATION_COST = 10


@dataclass(frozen=True)
class ClassifierConfig:
    """Classifier hyperparameters. ``penalty`` is the L2 regularization strength on the standardized coefficients."""

    buckets: int = NUM_FEATURES
    penalty: float = 0.0
    max_iterations: int = 10


def build_weighted_examples(df: DataFrame, *columns: str) -> DataFrame:
    """Group labelled rows by text, label and any extra ``columns``, with each group's count as ``weight``.

    If the input already has a ``weight`` column, it is summed instead. The result is materialized and coalesced to
    only as many partitions as its size requires, since every training iteration scans every partition.
    """
    weight = F.sum("weight") if "weight" in df.columns else count("*")
    weighted = df.groupBy(*TEXT_COLUMNS, "label", *columns).agg(weight.alias("weight"))
    materialized, totals = materialize_with_totals(
        weighted, rows=count("*"), weight=F.sum("weight")
    )
    num_partitions = math.ceil(
        _ITERATION_COST * totals["rows"] / limits.get_rows_per_task(df.sparkSession)
    )
    num_parts = expr(
        f"ceil(weight / {totals['weight'] or 1} * {_MIN_EXAMPLES}) AS parts"
    )
    return materialized.coalesce(max(1, num_partitions)).select("*", num_parts)


def fit_logistic(
    examples: DataFrame, config: ClassifierConfig = ClassifierConfig(), **options
) -> LogisticRegressionModel:
    """Fit a binary logistic regression to weighted examples with a ``features`` column.

    Spark overestimates a feature's variance, and therefore its penalty, when a few examples carry much of the weight.
    To avoid this, those examples are split into ``parts`` rows of lower weight. If there are no examples, the model
    always predicts no arrest.
    """
    with_parts = examples.selectExpr(
        "features", "label", "weight", "int(least(parts, weight)) AS parts"
    )
    train_df = with_parts.selectExpr(
        "features", "label", "explode(array_repeat(weight / parts, parts)) AS weight"
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        maxIter=config.max_iterations,
        regParam=config.penalty,
        **options,
    )
    try:
        return estimator.fit(train_df)
    except IllegalArgumentException:
        if not train_df.isEmpty():
            raise
    log.warning("there are no labelled rows to learn from")
    zero_vector = Vectors.sparse(
        examples.schema["features"].metadata["ml_attr"]["num_attrs"], {}
    )
    return estimator.fit(
        examples.sparkSession.createDataFrame(
            [(zero_vector, 0.0, 1.0)], train_df.columns
        )
    )


def build_feature_pipeline(buckets: int = NUM_FEATURES) -> PipelineModel:
    """Build the stateless pipeline that converts an incident's type and description into ``features``."""
    concat_stage = SQLTransformer(
        statement=f"SELECT *, concat_ws(' ', {', '.join(TEXT_COLUMNS)}) AS text FROM __THIS__"
    )
    return PipelineModel(
        [concat_stage, build_tokenizer(), build_hashing_tf(buckets=buckets)]
    )


def fit_weighted(
    examples: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> PipelineModel:
    """Fit the text model to the output of :func:`build_weighted_examples`."""
    feature_pipeline = build_feature_pipeline(config.buckets)
    return PipelineModel(
        [
            *feature_pipeline.stages,
            fit_logistic(feature_pipeline.transform(examples), config),
        ]
    )


def fit_text_model(
    train_df: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> PipelineModel:
    """Fit the text model to labelled rows. Class 1 is always an arrest."""
    return fit_weighted(build_weighted_examples(train_df), config)


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add the arrest ``probability`` and the ``prediction`` (1 if the probability exceeds 0.5, otherwise 0)."""
    scored = model.transform(df).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    return scored.selectExpr(
        *map(quoted, df.columns),
        "probability",
        "double(probability > 0.5) AS prediction",
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model, including its text feature settings and class order. ``path`` must not already exist."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.load(path)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool so that their many short Spark jobs overlap."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
