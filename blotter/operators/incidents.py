"""Common incident transformations used by most jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, substring

from blotter import limits
from blotter.functions.casts import parse_decimal
from blotter.functions.sphere import is_valid_lon_lat
from blotter.functions.times import parse_timestamp
from blotter.operators.filters import (
    DateRange,
    filter_by_date_range,
    filter_by_timestamp_range,
)
from blotter.operators.projection import with_computed_columns

TILED_CELL_COLUMNS = ("tile", "cell_x", "cell_y")

# A tile is 2**2 cells wide. Larger tiles would replicate fewer rows, but spread a dense area over fewer tasks.
_TILE_BITS = 2


def with_timestamp(incidents: DataFrame) -> DataFrame:
    """Add ``occurred_at`` unless it already exists. It is null where ``date_text`` cannot be parsed."""
    if "occurred_at" in incidents.columns:
        return incidents
    return with_computed_columns(incidents, occurred_at=parse_timestamp("date_text"))


def with_year(incidents: DataFrame) -> DataFrame:
    """Add ``occurred_at`` and its calendar year, ``occurred_year``."""
    df = with_timestamp(incidents)
    return (
        df
        if "occurred_year" in df.columns
        else df.selectExpr("*", "year(occurred_at) AS occurred_year")
    )


def filter_valid_timestamps(incidents: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, adding ``occurred_at`` and ``occurred_year``."""
    return with_year(incidents).where("occurred_at IS NOT NULL")


def filter_by_years(incidents: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Like :func:`filter_valid_timestamps`, but restricted to an inclusive range of years.

    Tables partitioned by year benefit from partition pruning. Unparsed input is filtered on the year substring
    before any timestamps are parsed.
    """
    if "occurred_at" not in incidents.columns:
        incidents = incidents.where(
            substring("date_text", 7, 4).between(f"{start_year:04d}", f"{end_year:04d}")
        )
    return with_year(incidents).where(
        col("occurred_year").between(start_year, end_year)
    )


def filter_by_days(incidents: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep incidents within ``date_range``, including the whole end date, and add ``occurred_at``."""
    return filter_by_date_range(
        filter_by_years(incidents, date_range.start.year, date_range.end.year),
        date_range,
    )


def filter_between_midnights(incidents: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep incidents from 00:00 on the start date to 00:00 on the end date, inclusive, and add ``occurred_at``."""
    return filter_by_timestamp_range(
        filter_by_years(incidents, date_range.start.year, date_range.end.year),
        date_range,
    )


def parse_coordinates(raw_df: DataFrame) -> DataFrame:
    """Parse the ``x`` and ``y`` strings into finite numbers, or null if invalid."""
    return with_computed_columns(raw_df, x=parse_decimal("x"), y=parse_decimal("y"))


def aggregate_by_location(incidents: DataFrame, *keys: str) -> DataFrame:
    """Count ``incidents`` and ``arrests`` per valid location and ``keys``.

    Many incidents share an address, so aggregating first saves much geometry work and avoids skew from hot locations.
    """
    return count_with_arrests(incidents.where(is_valid_lon_lat()), *keys, "x", "y")


def with_grid_cell(incidents: DataFrame, cells_per_degree: int) -> DataFrame:
    """Keep rows with valid coordinates and add their square grid cell as ``cell_x`` and ``cell_y``."""
    cell_exprs = [
        f"int(floor({axis} * {int(cells_per_degree)})) AS cell_{axis}"
        for axis in ("x", "y")
    ]
    return incidents.where(is_valid_lon_lat()).selectExpr("*", *cell_exprs)


def explode_to_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Replicate each row to its 3 by 3 cell neighbourhood; ``is_own`` marks the copy in the original cell."""
    offsets = ", ".join(
        f"named_struct('_dx', {dx}, '_dy', {dy})"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    shifted = {"cell_x": "cell_x + _dx AS cell_x", "cell_y": "cell_y + _dy AS cell_y"}
    exploded = cells.selectExpr("*", f"inline(array({offsets}))")
    return exploded.selectExpr(
        *(shifted.get(name, name) for name in cells.columns),
        "_dx = 0 AND _dy = 0 AS is_own",
    )


def explode_neighbours_for_grouping(cells: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`explode_to_neighbour_cells`, but partitioned for grouping. Counts ``cells``, so materialize it first.

    Spark sizes tasks by their input rows, not by the ninefold exploded rows they then have to group. Each row is
    therefore shuffled to the square tiles that its neighbourhood overlaps, with enough partitions for the exploded
    size, and only then exploded. Aggregations and windows whose keys include ``keys`` and :data:`TILED_CELL_COLUMNS`
    need no further shuffle.
    """

    def tile_key_sql(dx: int, dy: int) -> str:
        column = f"shiftright(cell_x + {dx}, {_TILE_BITS})"
        row = f"shiftright(cell_y + {dy}, {_TILE_BITS})"
        return f"shiftleft(bigint({column}), 32) + {row}"

    corner_tiles = ", ".join(tile_key_sql(dx, dy) for dx in (-1, 1) for dy in (-1, 1))
    tiled = cells.selectExpr(
        "*", f"explode(array_distinct(array({corner_tiles}))) AS tile"
    )
    num_partitions = limits.num_tasks_for_rows(cells.sparkSession, 9 * cells.count())
    return explode_to_neighbour_cells(
        tiled.repartition(num_partitions, *keys, "tile")
    ).where(f"tile = {tile_key_sql(0, 0)}")


def count_incidents(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per group as ``incidents``."""
    return incidents.groupBy(*keys).agg(count("*").alias("incidents"))


def count_with_arrests(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per group as ``incidents``, and those whose arrest flag is exactly ``true`` as ``arrests``."""
    arrest_count = count_if(col("arrest") == "true")
    return incidents.groupBy(*keys).agg(
        count("*").alias("incidents"), arrest_count.alias("arrests")
    )


def with_share(counts: DataFrame, *keys: str) -> DataFrame:
    """Add each row's ``share`` of its group's ``incidents``. Intended for aggregated input with few rows per group."""
    return counts.withColumn(
        "share", col("incidents") / F.sum("incidents").over(Window.partitionBy(*keys))
    )


def count_by_zone(incidents: DataFrame, key: str = "zip_code") -> DataFrame:
    """Count rows per zone as ``total_crimes``."""
    return incidents.groupBy(key).agg(count("*").alias("total_crimes"))


def count_by_category(incidents: DataFrame, key: str = "primary_type") -> DataFrame:
    """Count rows per category as ``count``. Null is treated as a separate category."""
    return incidents.groupBy(key).count()
