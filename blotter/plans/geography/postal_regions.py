"""Dissolve zones into postal regions for a coarser choropleth map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from blotter.functions import geometry
from blotter.operators.dissolve import dissolve
from blotter.operators.incidents import count_by_zone
from blotter.schema import RINGS_TYPE
from blotter.sources.parquet import load_tables
from blotter.sources.shapefile import shapefile_scan, shapefile_sink
from blotter.workspace import materialize, scratch_path

REGION_PREFIX_LENGTH = 3


def dissolve_zones(
    incidents: DataFrame, zones: DataFrame, prefix_length: int = REGION_PREFIX_LENGTH
) -> DataFrame:
    """Return one row per ``region_code``, the ZIP code truncated to at most ``prefix_length`` characters.

    ``zone_records`` counts the region's zones, including those without a geometry. ``total_crimes`` counts the
    incident rows with one of their ZIP codes, once each even if several zone records share the code. ``rings`` is
    the union of the zone geometries, or null if there are none.
    """
    if prefix_length < 1:
        raise ValueError(
            f"a region code needs at least one character, not {prefix_length}"
        )
    with_region = zones.select(
        substring("zcta5ce10", 1, prefix_length).alias("region_code"),
        col("zcta5ce10").alias("zip_code"),
        "rings",
    )
    zip_counts = (
        with_region.groupBy("region_code", "zip_code")
        .count()
        .join(count_by_zone(incidents), "zip_code", "left")
    )
    region_totals = zip_counts.groupBy("region_code").agg(
        F.sum("count").alias("zone_records"),
        expr("coalesce(sum(total_crimes), 0) AS total_crimes"),
    )
    return region_totals.join(
        dissolve(with_region, "region_code").hint("merge"), "region_code", "left"
    )


def write_region_map(
    incidents: DataFrame,
    zones: DataFrame,
    output_path: str,
    prefix_length: int = REGION_PREFIX_LENGTH,
) -> DataFrame:
    """Export :func:`dissolve_zones` as one shapefile with the fields ``Record``, ``RegionCode`` and ``TotalCrime``.

    Return the regions with the ``area`` and ``perimeter`` of their written geometry in degrees, or 0 if they have
    none. ``Record`` is the join key because shapefile text fields lose trailing spaces.
    """
    regions = dissolve_zones(incidents, zones, prefix_length)
    regions = materialize(regions.withColumn("Record", monotonically_increasing_id()))
    features = regions.selectExpr(
        "Record", "region_code AS RegionCode", "total_crimes AS TotalCrime", "rings"
    )
    output_dir = shapefile_sink(features, output_path)
    written = shapefile_scan(
        zones.sparkSession, output_dir, f"Record bigint, rings {RINGS_TYPE}"
    )
    shape_metrics = written.withColumns(
        {"area": geometry.area(), "perimeter": zeroifnull(geometry.perimeter())}
    )
    return (
        regions.drop("rings")
        .join(shape_metrics.select("Record", "area", "perimeter"), "Record")
        .drop("Record")
    )


def run_dissolve_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a map of incident counts by postal region, using the current zones."""
    return write_region_map(
        *load_tables(spark, data_dir, "incidents", "zones"),
        scratch_path(spark, "region-map"),
    )
