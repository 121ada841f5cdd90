"""Impute missing incident types from their descriptions.

The model is two lookup tables applied with joins, so there is no limit on vocabulary size or the number of types. A
description seen in training gets its most frequent type. Otherwise each of its words casts a weighted vote for that
word's most frequent type. If no word is in the vocabulary, the most frequent type overall is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, when

from blotter.functions.aggregates import top_value
from blotter.operators.incidents import with_year
from blotter.operators.joins import lookup_join
from blotter.operators.projection import with_totals
from blotter.plans.prediction.validation import FIRST_TEST_YEAR
from blotter.sources.parquet import load_table
from blotter.workspace import materialize


def impute_primary_type(
    incidents: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return a ``predicted_type`` for incidents with a description and no type (``fill``) or a test year (``test``).

    Training uses only incidents with a known type from before ``first_test_year``.
    """
    role = (
        when(col("primary_type").isNull(), "fill")
        .when(col("occurred_year") >= first_test_year, "test")
        .when(col("occurred_year") < first_test_year, "train")
    )
    with_description = with_year(incidents.where("description IS NOT NULL"))
    df = with_description.withColumns(
        {"row_role": role, "wording": lower("description")}
    )
    training_type = when(col("row_role") == "train", col("primary_type")).alias("type")
    description_counts = materialize(df.groupBy("wording", training_type).count())
    scored = lookup_join(
        df.where("row_role != 'train'"), _predict_types(description_counts), ["wording"]
    )
    return scored.select(
        "id", "description", "primary_type", "row_role", "predicted_type"
    )


def run_impute_primary_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute types for the stored incidents."""
    return impute_primary_type(load_table(spark, data_dir, "incidents"))


def _predict_types(description_counts: DataFrame) -> DataFrame:
    """Predict each description's type from counts per ``wording`` and ``type`` (null for non-training rows)."""
    train_counts = description_counts.where("type IS NOT NULL")
    exact_matches = description_counts.groupBy("wording").agg(
        top_value("type", "count").alias("own_type")
    )

    word_type_counts = (
        _words(train_counts).groupBy("word", "type").agg(F.sum("count").alias("count"))
    )
    # Weight each vote by the squared share of the word's top type. Integer millionths keep sums order-independent.
    vote_weight = expr("bigint(1e6 * pow(max(count) / (sum(count) + 1), 2)) AS vote")
    word_votes = word_type_counts.groupBy("word").agg(
        top_value("type", "count").alias("type"), vote_weight
    )
    description_votes = lookup_join(
        _words(exact_matches.where("own_type IS NULL")), word_votes, ["word"]
    )
    vote_totals = description_votes.groupBy("wording", "type").agg(
        F.sum("vote").alias("votes")
    )
    voted_types = vote_totals.groupBy("wording").agg(
        top_value("type", "votes").alias("voted_type")
    )

    type_counts = train_counts.groupBy("type").agg(F.sum("count").alias("count"))
    candidates = with_totals(
        exact_matches.join(voted_types, "wording", "left"),
        type_counts,
        usual_type=top_value("type", "count"),
    )
    return candidates.selectExpr(
        "wording", "coalesce(own_type, voted_type, usual_type) AS predicted_type"
    )


def _words(descriptions: DataFrame) -> DataFrame:
    return descriptions.selectExpr(
        "*",
        r"explode(array_distinct(array_remove(split(wording, r'[\s\h]+'), ''))) AS word",
    )
