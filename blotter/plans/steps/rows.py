"""Run each column function, filter and aggregation used by the reports in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions import geometry
from blotter.functions.casts import lenient_cast
from blotter.functions.text import combine_text
from blotter.functions.times import (
    format_timestamp,
    parse_date,
    parse_timestamp,
    timestamp_to_date,
)
from blotter.operators import filters
from blotter.operators.incidents import (
    count_by_category,
    count_by_zone,
    count_incidents,
    parse_coordinates,
    with_timestamp,
)
from blotter.operators.joins import lookup_join
from blotter.operators.projection import derive_columns
from blotter.operators.spatial_join import attach_geometry
from blotter.plans.reports.ranges import DOWNTOWN_BBOX
from blotter.sources.parquet import load_table

_DATE_RANGE = filters.DateRange.of("01/01/2008", "01/01/2018")


def run_lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's numeric columns from raw text."""
    column_types = {
        "x": "double",
        "y": "double",
        "community_area": "int",
        "x_coordinate": "int",
    }
    cast_exprs = (
        lenient_cast(name, data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return load_table(spark, data_dir, "incident_feed").select("row_id", *cast_exprs)


def run_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's raw and parsed timestamp."""
    incidents = load_table(spark, data_dir, "incidents")
    return incidents.select(
        "id", "date_text", parse_timestamp("date_text").alias("occurred_at")
    )


def run_parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's dates and count incidents on the end date, where date and timestamp ranges differ."""
    requests = load_table(spark, data_dir, "report_requests")
    request_dates = requests.select(
        "request_id",
        *(
            parse_date(f"{bound}_date").alias(f"{bound}_on")
            for bound in ("start", "end")
        ),
    )
    daily_counts = count_incidents(
        _load_incident_timestamps(spark, data_dir),
        timestamp_to_date("occurred_at").alias("end_on"),
    )
    joined = lookup_join(request_dates, daily_counts, ["end_on"], "left")
    return joined.selectExpr(
        *request_dates.columns, "coalesce(incidents, 0) AS last_day_incidents"
    )


def run_timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's timestamp and calendar date."""
    return _load_incident_timestamps(spark, data_dir).withColumn(
        "occurred_on", timestamp_to_date("occurred_at")
    )


def run_format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each incident's timestamp using the report format."""
    return _load_incident_timestamps(spark, data_dir).withColumn(
        "crime_timestamp", format_timestamp("occurred_at")
    )


def run_combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each incident's type and description."""
    incidents = load_table(spark, data_dir, "incidents")
    return incidents.select(
        "id", combine_text("primary_type", "description").alias("text")
    )


def run_make_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's point coordinates. Both are null if either fails to parse."""
    points = parse_coordinates(load_table(spark, data_dir, "incident_feed")).withColumn(
        "point", geometry.make_point()
    )
    return points.select("row_id", "point.x", "point.y")


def run_derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each incident's coordinates, case number and parsed timestamp using the report column names."""
    column_mapping = {
        "x": "X",
        "y": "Y",
        "case_number": "CaseNumber",
        "occurred_at": "CrimeTimestamp",
    }
    incidents = load_table(spark, data_dir, "incidents")
    return derive_columns(
        incidents,
        add={"occurred_at": parse_timestamp("date_text")},
        keep=column_mapping,
    )


def run_require_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records with valid coordinates."""
    feed = load_table(spark, data_dir, "incident_feed")
    return filters.filter_valid_coordinates(
        parse_coordinates(feed.select("row_id", "x", "y"))
    )


def run_day_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents from 1 January 2008 to the end of 1 January 2018."""
    return filters.filter_by_date_range(
        _load_incident_timestamps(spark, data_dir), _DATE_RANGE
    )


def run_instant_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents from 1 January 2008 to the start of 1 January 2018."""
    return filters.filter_by_timestamp_range(
        _load_incident_timestamps(spark, data_dir), _DATE_RANGE
    )


def run_bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents within the downtown bounding box."""
    return filters.filter_by_bbox(
        load_table(spark, data_dir, "incidents"), filters.BoundingBox(*DOWNTOWN_BBOX)
    ).select("id", "x", "y")


def run_valid_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents with a valid arrest label for training."""
    return filters.filter_valid_labels(load_table(spark, data_dir, "incidents")).select(
        "id", "arrest"
    )


def run_count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all incidents by ZIP code."""
    return count_by_zone(load_table(spark, data_dir, "incidents"))


def run_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all incidents by type."""
    return count_by_category(load_table(spark, data_dir, "incidents"))


def run_attach_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and vertex count for each zone record with incidents."""
    joined = attach_geometry(
        run_count_by_zone(spark, data_dir), load_table(spark, data_dir, "zones")
    )
    return joined.select(
        "zone_id",
        "zip_code",
        "total_crimes",
        geometry.vertex_count().alias("vertex_count"),
    )


def _load_incident_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_timestamp(load_table(spark, data_dir, "incidents")).select(
        "id", "occurred_at"
    )
