"""Estimate each token's effect on the odds of arrest, using a vocabulary as hashed features are not interpretable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from blotter.ml.classifier import (
    ClassifierConfig,
    fit_logistic,
    build_weighted_examples,
)
from blotter.ml.features import labelled, tokenize, with_text
from blotter.operators.joins import lookup_join
from blotter.operators.ordered import WHOLE_TABLE
from blotter.sources.parquet import load_table
from blotter.workspace import materialize, materialize_with_totals


def fit_arrest_token_weights(
    incidents: DataFrame, min_incidents: int = 5, penalty: float = 0.0005
) -> DataFrame:
    """Fit a weight per token found in at least ``min_incidents`` labelled rows, plus an intercept with a null token.

    The weights minimise mean log loss plus ``penalty`` times their squared L2 norm, on binary token presence
    features. The vocabulary remains a DataFrame, so it has no size limit. Only the coefficients, one per token,
    pass through the optimiser.
    """
    examples = tokenize(with_text(build_weighted_examples(labelled(incidents))))
    # Append a null token to every row to represent the intercept, so that its count is the total row count.
    distinct_tokens = array_append(
        array_distinct(array_remove("tokens", "")), None
    ).alias("tokens")
    example = struct(
        monotonically_increasing_id().alias("number"), "label", "weight", "parts"
    ).alias("example")
    exploded = materialize(examples.select(example, distinct_tokens)).select(
        "example", explode("tokens").alias("token")
    )
    token_counts = exploded.groupBy("token").agg(
        F.sum("example.weight").alias("incidents")
    )
    frequent_tokens = token_counts.where(
        col("token").isNull() | (col("incidents") >= min_incidents)
    )
    indexed_tokens = WHOLE_TABLE.with_running_totals(
        frequent_tokens, [asc_nulls_last("token")], term=lit(1)
    )
    vocabulary, totals = materialize_with_totals(indexed_tokens, tokens=count("token"))

    terms = lookup_join(exploded, vocabulary.select("token", "term"), ["token"], "left")
    config = ClassifierConfig(penalty=2 * penalty, max_iterations=200)
    model = fit_logistic(
        _to_feature_vectors(terms, max(totals["tokens"], 1)),
        config,
        standardization=False,
        tol=1e-5,
    )
    weights = np.append(
        model.coefficients.toArray()[: totals["tokens"]], model.intercept
    )
    term_weights = incidents.sparkSession.createDataFrame(
        pa.table({"term": np.arange(len(weights)) + 1, "weight": weights})
    )
    return vocabulary.join(term_weights, "term").drop("term")


def run_arrest_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit token weights on the stored incidents."""
    return fit_arrest_token_weights(load_table(spark, data_dir, "incidents"))


def _to_feature_vectors(terms: DataFrame, size: int) -> DataFrame:
    """Multi-hot encode each example's terms as ``features``, via JSON because SQL has no sparse vector constructor."""
    examples = terms.groupBy("example").agg(
        sort_array(collect_list(col("term") - 1)).alias("indices")
    )
    vector_sql = f"struct(struct(0 AS type, {size} AS size, indices, array_repeat(1, size(indices)) AS values) AS vector)"
    vector = from_json(
        to_json(expr(vector_sql)), StructType().add("vector", VectorUDT())
    )["vector"]
    features = vector.alias("features", metadata={"ml_attr": {"num_attrs": size}})
    return materialize(examples.select("example.*", features))
