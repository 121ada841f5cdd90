"""Spatial joins of records to zones and building footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from blotter.functions.aggregates import sum_columns
from blotter.functions.sphere import is_valid_lon_lat
from blotter.operators.borders import compute_border_distances
from blotter.operators.filters import filter_valid_coordinates
from blotter.operators.incidents import (
    count_incidents,
    aggregate_by_location,
    parse_coordinates,
)
from blotter.operators.joins import LookupTable, lookup_join
from blotter.operators.overlay import compute_overlap_areas
from blotter.operators.spatial_join import ShapeIndex, spatial_join
from blotter.sources.parquet import load_tables
from blotter.workspace import materialize

_TIE_TOLERANCE_DEGREES = 1e-12


def join_deliveries_to_zones(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each delivery with valid coordinates to every zone record that covers it."""
    points = filter_valid_coordinates(
        parse_coordinates(feed.select("row_id", "id", "x", "y"))
    )
    tagged = spatial_join(
        points, zones.selectExpr("zone_id", "zcta5ce10 AS zip_code", "rings")
    )
    return tagged.select("row_id", "zone_id", "id", "x", "y", "zip_code")


def join_incidents_to_premises(incidents: DataFrame, premises: DataFrame) -> DataFrame:
    """Join each incident to every building footprint that covers it."""
    footprints = premises.select("premises_id", "kind", "rings")
    matches = spatial_join(incidents.select("id", "case_number", "x", "y"), footprints)
    return matches.select("premises_id", "kind", "id", "case_number", "x", "y")


def find_nearest_zone_for_unmatched(
    feed: DataFrame, zones: DataFrame, reach: float = 0.05
) -> DataFrame:
    """Find the nearest zone and its planar distance in degrees for each delivery outside all zones.

    The zone and distance are null if no zone is within ``reach``. Ties are broken by the lowest zone id.
    """
    points = parse_coordinates(feed.select("row_id", "x", "y")).where(
        is_valid_lon_lat()
    )
    index = ShapeIndex.build(zones.select("zone_id", "rings"), for_points=points)
    locations = index.left_join(points.select("x", "y").distinct())
    unmatched = materialize(locations.where("zone_id IS NULL").select("x", "y"))

    distances = compute_border_distances(
        unmatched, zones.selectExpr("zone_id", "zcta5ce10 AS zip_code", "rings"), reach
    )
    with_min_distance = distances.withColumn(
        "least_distance", F.min("distance").over(Window.partitionBy("x", "y"))
    )
    candidates = with_min_distance.where(
        f"least_distance <= {reach!r}D AND distance <= least_distance + {_TIE_TOLERANCE_DEGREES}D"
    )
    nearest = candidates.groupBy("x", "y").agg(
        F.min("zone_id").alias("zone_id"),
        min_by("zip_code", "zone_id").alias("zip_code"),
        F.min("distance").alias("distance"),
    )
    zone_lookup = unmatched.join(nearest, ["x", "y"], "left")
    return lookup_join(points, zone_lookup, ["x", "y"]).select(
        "row_id", "zone_id", "zip_code", "distance"
    )


def find_zone_overlaps(
    incidents: DataFrame, zones: DataFrame, min_area: float = 1e-10
) -> DataFrame:
    """Find zone record pairs that overlap by at least ``min_area`` square degrees, and count the incidents in both.

    Zone tagging double-counts those incidents, so these borders should be fixed first.
    """
    layers = [
        zones.selectExpr(f"zone_id AS {name}", "rings") for name in ("zone_a", "zone_b")
    ]
    overlaps = compute_overlap_areas(layers[0], "zone_a", layers[1], "zone_b").where(
        "zone_a < zone_b"
    )
    left_matches = LookupTable.of(
        spatial_join(count_incidents(incidents, "x", "y"), layers[0])
    )
    right_matches = left_matches.table.selectExpr("x", "y", "zone_a AS zone_b")
    shared_locations = left_matches.join(
        right_matches, ["x", "y"], condition=expr("zone_a < zone_b")
    )
    counts = shared_locations.groupBy("zone_a", "zone_b").agg(*sum_columns("incidents"))
    return (
        overlaps.where(col("overlap_area") >= min_area)
        .join(counts, ["zone_a", "zone_b"], "left")
        .fillna(0)
    )


def count_border_incidents(
    incidents: DataFrame, zones: DataFrame, reach: float = 0.0003
) -> DataFrame:
    """Return the count and share of incidents within ``reach`` degrees of any zone border, per stored ZIP code.

    Borders follow streets, so a geocoding error of a few metres can put an address in the neighbouring zone. The
    share shows how sensitive a zone's count is to such errors.
    """
    locations = materialize(
        aggregate_by_location(incidents, "zip_code").drop("arrests")
    )
    distances = compute_border_distances(locations, zones.select("rings"), reach)
    border_counts = (
        distances.where(col("distance") <= reach)
        .groupBy("zip_code")
        .agg(F.sum("incidents").alias("near_border"))
    )
    counts = (
        locations.groupBy("zip_code")
        .agg(*sum_columns("incidents"))
        .join(border_counts, "zip_code", "left")
        .fillna(0)
    )
    return counts.withColumn("share", col("near_border") / col("incidents"))


def run_border_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored incidents within about 30 metres of a zone border."""
    return count_border_incidents(*load_tables(spark, data_dir, "incidents", "zones"))


def run_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps among all zones."""
    return find_zone_overlaps(*load_tables(spark, data_dir, "incidents", "zones"))


def run_tag_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all deliveries to their zones."""
    return join_deliveries_to_zones(
        *load_tables(spark, data_dir, "incident_feed", "zones")
    )


def run_spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored incidents that fall within a building footprint."""
    return join_incidents_to_premises(
        *load_tables(spark, data_dir, "incidents", "premises")
    )


def run_nearest_zone_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone for deliveries left unmatched by zone tagging."""
    return find_nearest_zone_for_unmatched(
        *load_tables(spark, data_dir, "incident_feed", "zones")
    )
