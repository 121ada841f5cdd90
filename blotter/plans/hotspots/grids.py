"""Incident counts on map grids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence, shiftright

from blotter.functions.aggregates import sum_columns
from blotter.operators.incidents import (
    count_incidents,
    count_with_arrests,
    aggregate_by_location,
)
from blotter.operators.joins import repartition_evenly
from blotter.sources.parquet import create_table, load_table
from blotter.workspace import scratch_path


def build_tile_pyramid(
    incidents: DataFrame, min_zoom: int = 6, max_zoom: int = 16
) -> DataFrame:
    """Count incidents and arrests per web map tile at ``max_zoom``, then roll up to the lower zoom levels."""
    tiles_per_axis = 2**max_zoom
    tile_x_sql = f"int(floor({tiles_per_axis} * (x + 180) / 360))"
    tile_y_sql = f"int(floor({tiles_per_axis} * (1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2))"
    in_bounds = incidents.where("x >= -180 AND x < 180 AND y >= -85 AND y <= 85")
    base_tiles = count_with_arrests(
        in_bounds, expr(tile_x_sql).alias("tile_x"), expr(tile_y_sql).alias("tile_y")
    )
    return _roll_up(
        base_tiles, "zoom", min_zoom, max_zoom, "tile", "incidents", "arrests"
    )


def build_quadtree_cells(
    incidents: DataFrame, capacity: int = 100, max_depth: int = 20
) -> DataFrame:
    """Return the non-empty leaves of a global quadtree that splits cells with more than ``capacity`` rows.

    Counts never increase with depth, so a cell exists exactly when its parent exceeds capacity. No iteration is needed.
    """
    cells_per_axis = 2**max_depth
    in_bounds = incidents.where("x >= -180 AND x < 180 AND y >= -90 AND y < 90")
    cell_x_sql = f"int(floor((x + 180) / 360 * {cells_per_axis})) AS cell_x"
    cell_y_sql = f"int(floor((y + 90) / 180 * {cells_per_axis})) AS cell_y"
    cells = _roll_up(
        count_incidents(in_bounds, expr(cell_x_sql), expr(cell_y_sql)),
        "depth",
        0,
        max_depth,
        "cell",
        "incidents",
    )
    parent_window = Window.partitionBy(
        "depth", shiftright("cell_x", 1), shiftright("cell_y", 1)
    )
    exists = (col("depth") == 0) | (col("in_parent") > capacity)
    is_split = (col("depth") < max_depth) & (col("incidents") > capacity)
    return (
        cells.withColumn("in_parent", F.sum("incidents").over(parent_window))
        .where(exists & ~is_split)
        .drop("in_parent")
    )


def estimate_kernel_density(
    incidents: DataFrame,
    bandwidth: float = 0.003,
    cells_per_degree: int = 1000,
    min_density: float = 0.01,
) -> DataFrame:
    """Sum a quartic kernel of radius ``bandwidth`` degrees at cell centres, dropping cells below ``min_density``."""
    radius_cells = math.floor(bandwidth * cells_per_degree + 0.5)
    candidates = repartition_evenly(aggregate_by_location(incidents), "x", "y")
    for axis in "xy":
        cell_index = floor(col(axis) * cells_per_degree).cast("int")
        candidates = candidates.withColumn(
            f"cell_{axis}",
            explode(sequence(cell_index - radius_cells, cell_index + radius_cells)),
        )
    dx, dy = (
        (col(f"cell_{axis}") + 0.5) / cells_per_degree - col(axis) for axis in "xy"
    )
    within_bandwidth = candidates.withColumn(
        "closeness", 1 - (dx * dx + dy * dy) / bandwidth**2
    ).where("closeness > 0")
    surface = within_bandwidth.groupBy("cell_x", "cell_y").agg(
        expr("sum(incidents * closeness * closeness) AS density")
    )
    return surface.where(col("density") >= min_density)


def run_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tile pyramid for all incidents, partitioned by zoom, and return it."""
    return create_table(
        build_tile_pyramid(load_table(spark, data_dir, "incidents")),
        scratch_path(spark, "tiles"),
        ["zoom"],
    )


def run_adaptive_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quadtree cells for all incidents."""
    return build_quadtree_cells(load_table(spark, data_dir, "incidents"))


def run_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density surface for all incidents."""
    return estimate_kernel_density(load_table(spark, data_dir, "incidents"))


def _roll_up(
    base_cells: DataFrame,
    level_col: str,
    min_level: int,
    max_level: int,
    prefix: str,
    *value_cols: str,
) -> DataFrame:
    """Aggregate ``max_level`` cells into every level down to ``min_level``, doubling the cell width at each step."""
    exploded = base_cells.selectExpr(
        "*", f"explode(sequence({int(min_level)}, {int(max_level)})) AS {level_col}"
    )
    cell_keys = (
        expr(
            f"shiftright({prefix}_{axis}, {int(max_level)} - {level_col}) AS {prefix}_{axis}"
        )
        for axis in "xy"
    )
    return exploded.groupBy(level_col, *cell_keys).agg(*sum_columns(*value_cols))
