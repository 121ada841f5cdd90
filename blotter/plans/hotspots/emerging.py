"""Detect multi-year incident trends per grid cell with the Mann-Kendall test.

The test uses each cell's share of the yearly total, so a uniform rise or fall across all cells is not flagged. It
depends only on the signs of the differences, so a single outlier year does not produce a trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.aggregates import sum_columns
from blotter.operators.incidents import (
    count_incidents,
    filter_valid_timestamps,
    with_grid_cell,
)
from blotter.operators.projection import with_totals
from blotter.plans.hotspots.hot_cells import SIGNIFICANT_Z
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

# A year is sparse if its count is below this fraction of the incident-weighted mean yearly count.
_SPARSE_YEAR_THRESHOLD = 0.1

# The S statistic (increases minus decreases over all pairs of years) and its tie-corrected variance under no trend.
_MANN_KENDALL_S_SQL = """aggregate(
    flatten(transform(shares, (later, place) -> transform(slice(shares, 1, place), earlier -> sign(later - earlier)))),
    0D, (total, step) -> total + step)"""
_MANN_KENDALL_VARIANCE_SQL = """aggregate(
    transform(array_distinct(shares), level -> size(shares) - size(array_remove(shares, level))),
    1D * size(shares) * (size(shares) - 1) * (2 * size(shares) + 5),
    (total, tied) -> total - 1D * tied * (tied - 1) * (2 * tied + 5)) / 18"""


def compute_hotspot_trends(
    incidents: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Return the incident count, ``z_score`` and ``trend`` (rising, falling or steady) for each non-empty cell.

    All years in the table are included. A year too sparse to give reliable shares is merged into the previous
    non-sparse year, or into the first non-sparse year if none precedes it.
    """
    with_cell = with_grid_cell(filter_valid_timestamps(incidents), cells_per_degree)
    counts = _merge_sparse_years(
        materialize(count_incidents(with_cell, "cell_x", "cell_y", "occurred_year"))
    )
    yearly_counts = collect_list(struct("occurred_year", "incidents"))
    cells = counts.groupBy("cell_x", "cell_y").agg(
        *sum_columns("incidents"), map_from_entries(yearly_counts).alias("own")
    )
    yearly_totals = counts.groupBy("occurred_year").agg(*sum_columns("incidents"))

    shares = transform(
        "overall",
        lambda year: zeroifnull(col("own")[year.occurred_year]) / year.incidents,
    )
    series = with_totals(
        cells, yearly_totals, overall=sort_array(yearly_counts)
    ).withColumn("shares", shares)
    trend_stats = series.withColumns(
        {
            "balance": expr(_MANN_KENDALL_S_SQL),
            "variance": expr(_MANN_KENDALL_VARIANCE_SQL),
        }
    )
    z_score = zeroifnull(
        try_divide(col("balance") - signum("balance"), sqrt("variance"))
    )
    trend = (
        when(z_score >= SIGNIFICANT_Z, "rising")
        .when(z_score <= -SIGNIFICANT_Z, "falling")
        .otherwise("steady")
    )
    return trend_stats.select(
        "cell_x", "cell_y", "incidents", z_score.alias("z_score"), trend.alias("trend")
    )


def run_hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend of each cell over all stored years."""
    return compute_hotspot_trends(load_table(spark, data_dir, "incidents"))


def _merge_sparse_years(counts: DataFrame) -> DataFrame:
    """Merge the counts of sparse years into non-sparse years. The collected list is small: one entry per year."""
    yearly_totals = counts.groupBy("occurred_year").agg(*sum_columns("incidents"))
    with_weighted_mean = with_totals(
        yearly_totals,
        yearly_totals,
        typical=expr("sum(pow(incidents, 2)) / sum(incidents)"),
    )
    dense_years = with_weighted_mean.where(
        col("incidents") >= _SPARSE_YEAR_THRESHOLD * col("typical")
    )
    target_year = expr(
        "coalesce(array_max(filter(covered, year -> year <= occurred_year)), array_min(covered))"
    )
    with_dense_years = with_totals(
        counts, dense_years, covered=collect_list("occurred_year")
    )
    return with_dense_years.groupBy(
        "cell_x", "cell_y", target_year.alias("occurred_year")
    ).agg(*sum_columns("incidents"))
