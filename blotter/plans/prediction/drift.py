"""Measure data drift between the feed and the stored incidents that the models were trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, trunc, try_divide, zeroifnull

from blotter.functions.aggregates import top_value, sum_where
from blotter.operators.joins import lookup_join
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_tables

MODEL_FIELDS = (
    "primary_type",
    "description",
    "location_description",
    "district",
    "arrest",
)


def compute_feed_drift(
    feed: DataFrame, incidents: DataFrame, fields: Sequence[str] = MODEL_FIELDS
) -> DataFrame:
    """Compare the feed's value distribution with the stored baseline, per arrival month and string field.

    ``distance`` is the total variation distance: the share of feed records that would have to change to match the
    baseline. ``unseen_share`` is the share with a value absent from the baseline. ``grown_value`` is the non-null value
    whose share increased most. A spike is a reason to check the upstream source or retrain the models.
    """
    baseline_counts = _value_counts(incidents, fields).withColumnRenamed(
        "count", "stored"
    )
    feed_with_month = feed.withColumn(
        "month_start", trunc(col("received_at").cast("date"), "month")
    )
    monthly_totals = feed_with_month.groupBy("month_start").agg(
        count("*").alias("deliveries")
    )
    feed_counts = lookup_join(
        _value_counts(feed_with_month, fields, "month_start"),
        monthly_totals,
        ["month_start"],
    )

    joined = with_totals(
        feed_counts.join(baseline_counts, "entry", "left"),
        incidents,
        stored_rows=count("*"),
    )
    feed_share = col("count") / col("deliveries")
    share_deltas = joined.withColumn(
        "gain", feed_share - zeroifnull(try_divide("stored", "stored_rows"))
    )
    return share_deltas.groupBy("month_start", "entry.field", "deliveries").agg(
        sum_where(col("gain") > 0, "gain").alias("distance"),
        sum_where(col("stored").isNull(), feed_share).alias("unseen_share"),
        top_value("entry.value", "gain").alias("grown_value"),
    )


def run_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature and label drift over the whole feed."""
    return compute_feed_drift(
        *load_tables(spark, data_dir, "incident_feed", "incidents")
    )


def _value_counts(df: DataFrame, fields: Sequence[str], *keys: str) -> DataFrame:
    """Count rows per ``keys`` and ``entry``, a (field, value) struct that serves as a null-safe join key."""
    counts = (
        df.unpivot(list(keys), list(fields), "field", "value")
        .groupBy(*keys, "field", "value")
        .count()
    )
    return counts.select(*keys, struct("field", "value").alias("entry"), "count")
