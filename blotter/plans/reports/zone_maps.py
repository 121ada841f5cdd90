"""Incident counts with zone polygons, for choropleth maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.functions import geometry
from blotter.functions.aggregates import top_amount, top_value
from blotter.operators.filters import BoundingBox, DateRange, filter_by_bbox
from blotter.operators.incidents import count_by_zone, count_incidents, filter_by_days
from blotter.operators.spatial_join import attach_geometry
from blotter.plans.reports.categories import CATEGORY_DATES
from blotter.schema import RINGS_TYPE
from blotter.sources.parquet import load_table, load_tables, read_prepared, table_path
from blotter.sources.replay import replay_archives
from blotter.sources.shapefile import read_zone_release, shapefile_scan, shapefile_sink
from blotter.workspace import materialize, scratch_path


def zone_counts(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the count for each zone record whose ZIP code has incidents, aggregating before the geometry join."""
    return attach_geometry(count_by_zone(incidents), zones).select(
        "zip_code", "rings", "total_crimes"
    )


def write_zone_counts(
    spark: SparkSession, incidents_path: str, zones_path: str, output_path: str
) -> str:
    """Write the counts to one shapefile with ``ZIPCode`` and ``TotalCrime`` fields and return its directory."""
    counts = zone_counts(
        read_prepared(spark, incidents_path), read_zone_release(spark, zones_path)
    )
    return shapefile_sink(counts.toDF("ZIPCode", "rings", "TotalCrimes"), output_path)


def read_zone_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported counts, replacing each geometry with its ring count, vertex count and area."""
    records = shapefile_scan(
        spark, path, f"ZIPCode string, TotalCrime bigint, rings {RINGS_TYPE}"
    )
    return records.select(
        col("ZIPCode").alias("zip_code"),
        col("TotalCrime").alias("total_crimes"),
        geometry.ring_count().alias("ring_count"),
        geometry.vertex_count().alias("vertex_count"),
        geometry.area().alias("area"),
    )


def build_filtered_zone_map(
    incidents: DataFrame, zones: DataFrame, date_range: DateRange, bbox: BoundingBox
) -> DataFrame:
    """Return each zone record's polygon, incident count and most frequent type for a bounding box and date range."""
    type_counts = count_incidents(
        filter_by_days(filter_by_bbox(incidents, bbox), date_range),
        "zip_code",
        "primary_type",
    )
    zone_stats = type_counts.groupBy("zip_code").agg(
        F.sum("incidents").alias("total_crimes"),
        top_value("primary_type", "incidents").alias("top_type"),
        top_amount("primary_type", "incidents").alias("top_count"),
    )
    return attach_geometry(zone_stats, zones).select(
        "zone_id", *zone_stats.columns, "rings"
    )


def write_filtered_zone_map(
    incidents: DataFrame,
    zones: DataFrame,
    date_range: DateRange,
    bbox: BoundingBox,
    output_path: str,
) -> DataFrame:
    """Write the result of :func:`build_filtered_zone_map` to a shapefile and return it without geometry."""
    zone_map = materialize(build_filtered_zone_map(incidents, zones, date_range, bbox))
    shapefile_sink(zone_map, output_path)
    return zone_map.drop("rings")


def run_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incident counts for the archived zone release to a shapefile and read it back."""
    zones_path = replay_archives(load_table(spark, data_dir, "zone_files"))
    output_dir = write_zone_counts(
        spark,
        table_path(data_dir, "incidents"),
        zones_path,
        scratch_path(spark, "zone-counts"),
    )
    return read_zone_counts(spark, output_dir)


def run_filtered_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inner-city zone map for the year ending 15 March 2019."""
    incidents, zones = load_tables(spark, data_dir, "incidents", "zones")
    date_range = DateRange.of(*CATEGORY_DATES)
    bbox = BoundingBox(-87.8, 41.7, -87.6, 41.9)
    return write_filtered_zone_map(
        incidents, zones, date_range, bbox, scratch_path(spark, "zone-map")
    )
