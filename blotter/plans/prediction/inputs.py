"""Inspect the classifier's inputs: tokens, hashed term counts, label indices and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, unwrap_udt

from blotter.functions.aggregates import sum_where
from blotter.ml.features import (
    TEXT_COLUMNS,
    hash_features,
    index_labels,
    tokenize,
    with_text,
)
from blotter.ml.splits import assign_split
from blotter.operators.filters import filter_valid_labels
from blotter.operators.incidents import count_with_arrests
from blotter.sources.parquet import load_table


def count_arrests_by_token(incidents: DataFrame) -> DataFrame:
    """Compute each token's term frequency, document frequency and arrest count over the labelled incidents.

    Each distinct text is tokenized only once.
    """
    tokenized = tokenize(
        with_text(count_with_arrests(filter_valid_labels(incidents), *TEXT_COLUMNS))
    )
    # Stack two arrays per text: all tokens for term frequency, and distinct tokens (``once``) for document frequency.
    stack_sql = (
        "stack(2, tokens, false, array_distinct(tokens), true) AS (listed, once)"
    )
    tokens = tokenized.selectExpr("incidents", "arrests", stack_sql).withColumn(
        "token", explode("listed")
    )
    return tokens.groupBy("token").agg(
        sum_where(~col("once"), "incidents").alias("occurrences"),
        sum_where(col("once"), "incidents").alias("incidents"),
        sum_where(col("once"), "arrests").alias("arrests"),
    )


def count_hashed_terms(records: DataFrame, key: str = "row_id") -> DataFrame:
    """Return the term count for each record and non-empty hash bucket."""
    vectors = hash_features(tokenize(with_text(records))).select(
        key, unwrap_udt("features").alias("sparse")
    )
    entries = vectors.selectExpr(
        key, "inline(arrays_zip(sparse.indices, sparse.values)) AS (bucket, term_count)"
    )
    return entries.withColumn("term_count", col("term_count").cast("int"))


def run_token_arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token frequencies and arrest counts for the stored incidents."""
    return count_arrests_by_token(load_table(spark, data_dir, "incidents"))


def run_hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term counts for all feed records."""
    return count_hashed_terms(load_table(spark, data_dir, "incident_feed"))


def run_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each feed record's arrest flag, type and location by their frequency in the stored incidents."""
    index_columns = {
        "arrest": "arrest_index",
        "primary_type": "type_index",
        "location_description": "place_index",
    }
    feed = load_table(spark, data_dir, "incident_feed").select("row_id", *index_columns)
    return index_labels(
        feed, index_columns, learn_from=load_table(spark, data_dir, "incidents")
    ).drop(*index_columns)


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled incident to the training or test set in an 80/20 split."""
    incidents = filter_valid_labels(load_table(spark, data_dir, "incidents"))
    return incidents.select(
        "id", "case_number", "arrest", assign_split().alias("split")
    )
