"""Estimate the size of a range report without scanning the incidents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from blotter.functions.times import SECONDS_PER_DAY, epoch_seconds
from blotter.operators.filters import filter_valid_coordinates
from blotter.operators.grid import BoxIndex
from blotter.operators.incidents import filter_valid_timestamps
from blotter.operators.requests import read_requests
from blotter.sources.parquet import create_table, load_tables
from blotter.workspace import scratch_path

CELL_DEGREES = 1 / 128
CELL_SECONDS = 30 * SECONDS_PER_DAY

_CELL_SIDES = {"x": CELL_DEGREES, "y": CELL_DEGREES, "t": CELL_SECONDS}


def range_summary(incidents: DataFrame) -> DataFrame:
    """Return the incident count and min/max ``x``, ``y`` and ``t`` (epoch seconds) per non-empty space-time cell."""
    valid_incidents = filter_valid_timestamps(
        filter_valid_coordinates(incidents)
    ).withColumn("t", epoch_seconds("occurred_at"))
    cell_keys = [
        expr(f"rint({axis} / {cell_size!r}D) AS cell_{axis}")
        for axis, cell_size in _CELL_SIDES.items()
    ]
    extents = [
        expr(f"{agg_func}({axis}) AS {axis}_{suffix}")
        for axis in _CELL_SIDES
        for agg_func, suffix in (("min", "low"), ("max", "high"))
    ]
    return (
        valid_incidents.groupBy(*cell_keys)
        .agg(count("*").alias("incidents"), *extents)
        .drop("cell_x", "cell_y", "cell_t")
    )


def approx_range_counts(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate the incident count of each valid request, with guaranteed lower and upper bounds.

    ``at_least`` sums the cells fully contained in the requested range and ``at_most`` sums those that intersect it.
    The estimate assumes incidents are uniformly distributed within each cell.
    """
    valid_requests = read_requests(requests).where("is_valid")
    ranges = valid_requests.withColumns(
        {"t_from": epoch_seconds("start_at"), "t_to": epoch_seconds("end_at")}
    ).selectExpr(
        "request_id",
        "x_min AS x_from",
        "x_max AS x_to",
        "y_min AS y_from",
        "y_max AS y_to",
        "t_from",
        "t_to",
    )
    # Pad the lower bounds: cells are looked up by their minimum corner, which can be up to one cell outside the box.
    boxes = ranges.where(_all_axes_sql("{0}_from <= {0}_to")).selectExpr(
        "*",
        *(f"{axis}_from - {CELL_DEGREES}D AS {axis}_min" for axis in "xy"),
        "x_to AS x_max",
        "y_to AS y_max",
    )
    intersects = expr(_all_axes_sql("{0}_high >= {0}_from AND {0}_low <= {0}_to"))
    matched_cells = BoxIndex.build(boxes).join(summary, intersects, "x_low", "y_low")

    overlap_template = "coalesce(try_divide(least({0}_high, {0}_to) - greatest({0}_low, {0}_from), {0}_high - {0}_low), 1)"
    estimates = matched_cells.groupBy("request_id").agg(
        expr(
            f"sum(if({_all_axes_sql('{0}_low >= {0}_from AND {0}_high <= {0}_to')}, incidents, 0)) AS at_least"
        ),
        expr(
            f"bigint(rint(sum(incidents * {' * '.join(map(overlap_template.format, _CELL_SIDES))}))) AS estimate"
        ),
        F.sum("incidents").alias("at_most"),
    )
    return (
        valid_requests.select("request_id")
        .join(estimates, "request_id", "left")
        .fillna(0)
    )


def run_approx_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the range summary of all incidents and use it to estimate counts for the stored requests."""
    incidents, requests = load_tables(spark, data_dir, "incidents", "report_requests")
    summary = create_table(
        range_summary(incidents), scratch_path(spark, "range-summary")
    )
    return approx_range_counts(summary, requests)


def _all_axes_sql(predicate_template: str) -> str:
    return " AND ".join(map(predicate_template.format, _CELL_SIDES))
