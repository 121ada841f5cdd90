"""Detect geocoder fallback points and impute missing coordinates in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from blotter.functions import geometry
from blotter.functions.aggregates import top_value, sum_columns
from blotter.functions.sphere import is_valid_lon_lat
from blotter.operators.filters import filter_valid_coordinates
from blotter.operators.incidents import (
    count_incidents,
    aggregate_by_location,
    parse_coordinates,
)
from blotter.operators.joins import lookup_join
from blotter.sources.parquet import load_tables


def find_outlier_points(
    incidents: DataFrame, areas: DataFrame, margin: float = 0.25
) -> DataFrame:
    """Return incident locations more than ``margin`` degrees outside their reported district's bounding box.

    Geocoders assign all unresolved addresses to one such fallback point, which creates a false hotspot.
    """
    districts = (
        areas.where("layer = 'district'")
        .where(geometry.has_shape())
        .withColumns(geometry.bounds())
    )
    bbox_exprs = (
        expr(f"{agg_func}({axis}_{agg_func}) AS {axis}_{agg_func}")
        for axis in "xy"
        for agg_func in ("min", "max")
    )
    district_bboxes = districts.groupBy(col("area_code").alias("district")).agg(
        *bbox_exprs
    )
    location_counts = count_incidents(
        filter_valid_coordinates(incidents), "district", "x", "y"
    )
    return (
        lookup_join(location_counts, district_bboxes, ["district"])
        .selectExpr("*", "greatest(x_min - x, x - x_max, y_min - y, y - y_max) AS gap")
        .where(col("gap") > margin)
        .groupBy("x", "y")
        .agg(
            *sum_columns("incidents"),
            count("*").alias("districts"),
            F.min("gap").alias("degrees_off"),
        )
    )


def impute_missing_points(feed: DataFrame, incidents: DataFrame) -> DataFrame:
    """Impute the block's most frequent point for feed records without valid coordinates, to avoid dropping them.

    ``support`` is that point's share of the block's stored incidents. It, ``x`` and ``y`` are null for unknown blocks.
    """
    location_counts = aggregate_by_location(
        incidents.where("block IS NOT NULL"), "block"
    ).selectExpr("*", "struct(x, y) AS point")
    most_frequent_points = location_counts.groupBy("block").agg(
        top_value("point", "incidents").alias("point"),
        expr("max(incidents) / sum(incidents) AS support"),
    )
    has_valid_point = is_valid_lon_lat() & expr("x != 0 OR y != 0")
    to_impute = (
        parse_coordinates(feed)
        .where(~has_valid_point.eqNullSafe(True))
        .select("row_id", "id", "block")
    )
    return lookup_join(to_impute, most_frequent_points, ["block"], "left").select(
        *to_impute.columns, "point.x", "point.y", "support"
    )


def run_stray_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier points in the incidents table."""
    return find_outlier_points(*load_tables(spark, data_dir, "incidents", "areas"))


def run_recover_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates across the full feed."""
    return impute_missing_points(
        *load_tables(spark, data_dir, "incident_feed", "incidents")
    )
