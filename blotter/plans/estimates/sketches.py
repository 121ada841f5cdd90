"""Approximate distinct counts, quantiles and frequent items using mergeable, bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, zeroifnull

from blotter.functions.times import hours_between
from blotter.operators.deliveries import first_deliveries
from blotter.operators.incidents import filter_valid_timestamps
from blotter.sources.parquet import create_table, load_table
from blotter.workspace import scratch_path

# 2**14 registers give a standard error of 0.8% in 16 KB.
_REGISTER_BITS = 14
_SKETCH_COLUMNS = {"cases": "case_number", "blocks": "block"}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def distinct_summaries(incidents: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of case numbers and blocks per zone and year.

    Values are hashed first because the sketch ignores empty strings.
    """
    sketches = (
        expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS}) AS {name}"
        )
        for name, column in _SKETCH_COLUMNS.items()
    )
    return (
        filter_valid_timestamps(incidents)
        .groupBy("zip_code", "occurred_year")
        .agg(count("*").alias("incidents"), *sketches)
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct cases and blocks per zone and year, per zone (null year) and overall."""
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in _SKETCH_COLUMNS
    )
    agg_exprs = [zeroifnull(F.sum("incidents")).alias("incidents"), *estimates]
    keys = ["zip_code", "occurred_year"]
    by_zone = summaries.groupingSets([keys, keys[:1]], *keys).agg(*agg_exprs)
    return by_zone.unionByName(summaries.agg(*agg_exprs), allowMissingColumns=True)


def approx_reporting_delay(feed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in hours from an incident to its first delivery, per type.

    These indicate how long after a period ends its counts can be considered complete.
    """
    first_reports = filter_valid_timestamps(
        first_deliveries(feed, "date_text", "primary_type")
    ).where("received_at >= occurred_at")
    quantiles = percentile_approx(
        hours_between("occurred_at", "received_at"),
        [0.5, 0.9, 0.99],
        _QUANTILE_ACCURACY,
    )
    delay_stats = first_reports.groupBy("primary_type").agg(
        count("*").alias("incidents"), quantiles.alias("p")
    )
    return delay_stats.selectExpr(
        "primary_type", "incidents", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def approx_busiest_blocks(incidents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every block with at least ``min_share`` of a year's incidents, and none below half that threshold.

    One frequent-items sketch per year avoids shuffling all blocks. It tracks enough blocks to overcount by
    less than a quarter of ``min_share``, and it never undercounts.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    top_k = expr(f"approx_top_k(block, {k}, {max_items_tracked})")
    valid_incidents = filter_valid_timestamps(incidents.where("block IS NOT NULL"))
    by_year = valid_incidents.groupBy("occurred_year").agg(
        count("*").alias("year_incidents"), top_k.alias("top")
    )
    blocks = by_year.selectExpr(
        "occurred_year", "inline(top) AS (block, estimate)", "year_incidents"
    )
    return blocks.where(col("estimate") >= 0.75 * min_share * col("year_incidents"))


def run_approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sketch summaries of all incidents and estimate distinct counts from the resulting table."""
    summaries = distinct_summaries(load_table(spark, data_dir, "incidents"))
    return estimate_distinct_counts(
        create_table(summaries, scratch_path(spark, "distinct-summaries"))
    )


def run_approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay percentiles for the full feed."""
    return approx_reporting_delay(load_table(spark, data_dir, "incident_feed"))


def run_approx_busiest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which blocks have the most incidents in each year."""
    return approx_busiest_blocks(load_table(spark, data_dir, "incidents"))
