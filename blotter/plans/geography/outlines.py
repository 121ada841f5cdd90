"""Map outlines: convex hulls of each beat's incidents and simplified zone borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.functions import geometry
from blotter.operators.borders import simplify_shapes
from blotter.operators.hull import convex_hulls
from blotter.operators.incidents import filter_valid_timestamps, aggregate_by_location
from blotter.sources.parquet import load_table
from blotter.sources.shapefile import shapefile_sink
from blotter.workspace import materialize, scratch_path


def compute_beat_hulls(incidents: DataFrame) -> DataFrame:
    """Compute the incident count, mean centre, and convex hull area and perimeter per beat and year."""
    keys = ["beat", "occurred_year"]
    locations = materialize(
        aggregate_by_location(
            filter_valid_timestamps(incidents.where("beat IS NOT NULL")), *keys
        ).drop("arrests")
    )
    centres = locations.groupBy(*keys).agg(
        F.sum("incidents").alias("incidents"),
        *(
            expr(f"sum({axis} * incidents) / sum(incidents) AS center_{axis}")
            for axis in "xy"
        ),
    )
    hulls = convex_hulls(locations, keys).select(
        *keys,
        F.abs(geometry.area()).alias("hull_area"),
        geometry.perimeter().alias("hull_perimeter"),
    )
    return centres.join(hulls, keys)


def simplify_zones(zones: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Simplify each zone's ``rings``, recording the original size in ``vertices_before`` and ``area_before``.

    Vertices are dropped if that moves the outline by at most about ``tolerance`` degrees. All rings are preserved
    and shared borders stay identical, so no new gaps appear between adjacent zones.
    """
    with_original_size = zones.withColumns(
        {"vertices_before": geometry.vertex_count(), "area_before": geometry.area()}
    )
    return with_original_size.drop("rings").join(
        simplify_shapes(zones, "zone_id", tolerance), "zone_id", "left"
    )


def run_beat_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly convex hull statistics for all beats."""
    return compute_beat_hulls(load_table(spark, data_dir, "incidents"))


def run_simplify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the simplified zones as shapefiles and return each zone's vertex count and area before and after."""
    simplified = materialize(simplify_zones(load_table(spark, data_dir, "zones")))
    shapefile_sink(
        simplified.drop("vertices_before", "area_before"),
        scratch_path(spark, "light-zones"),
        single_file=False,
    )
    return simplified.select(
        "zone_id",
        col("zcta5ce10").alias("zip_code"),
        geometry.ring_count().alias("ring_count"),
        "vertices_before",
        geometry.vertex_count().alias("vertices_after"),
        "area_before",
        geometry.area().alias("area_after"),
    )
