"""Incident listings filtered by bounding box and time range.

A range runs from 00:00 on the start date to 00:00 on the end date, inclusive. The rest of the end date is excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.functions.times import format_timestamp
from blotter.operators.filters import BoundingBox, DateRange, filter_by_bbox
from blotter.operators.incidents import (
    filter_between_midnights,
    filter_valid_timestamps,
)
from blotter.operators.requests import RequestIndex, read_requests
from blotter.schema import to_ddl
from blotter.sources.csv import csv_sink, read_report
from blotter.sources.files import require_disjoint_paths
from blotter.sources.parquet import load_tables, read_prepared, table_path
from blotter.workspace import scratch_path, store

_REPORT_TYPES = {
    "X": "double",
    "Y": "double",
    "CaseNumber": "string",
    "CrimeTimestamp": "string",
}

# The standard report covers the downtown bounding box from 2000 to 2009.
RANGE_DATES = ("01/01/2000", "01/01/2010")
DOWNTOWN_BBOX = (-87.64, 41.87, -87.61, 41.90)


def range_report(
    incidents: DataFrame, date_range: DateRange, bbox: BoundingBox
) -> DataFrame:
    """Return the coordinates, case number and formatted timestamp of incidents in the bounding box and range."""
    return _select_report_columns(
        filter_between_midnights(filter_by_bbox(incidents, bbox), date_range)
    )


def write_range_report(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    start: str,
    end: str,
    bounds: Sequence[str | float],
    single_file: bool = True,
) -> DataFrame:
    """Write the report for two ``MM/dd/yyyy`` dates and ``x_min, y_min, x_max, y_max`` bounds to CSV and return it."""
    date_range = DateRange.of(start, end)
    bbox = BoundingBox.of(*bounds)
    require_disjoint_paths(spark, output_path, incidents_path)
    report = range_report(read_prepared(spark, incidents_path), date_range, bbox)
    return csv_sink(report.toDF(*_REPORT_TYPES), output_path, single_file).toDF(
        *report.columns
    )


def read_range_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_range_report`."""
    return read_report(spark, path, to_ddl(_REPORT_TYPES))


def batch_range_reports(
    incidents: DataFrame, requests: DataFrame, output_path: str
) -> DataFrame:
    """Process a batch of requests, writing matches and their request ids to a new CSV directory in parallel.

    Returns one row per request with its match count and first and last timestamps. A request with an unparseable
    date or bound is marked ``rejected`` and doesn't affect the others.
    """
    matched = RequestIndex(requests).match(filter_valid_timestamps(incidents))
    matches = store(
        matched.select("request_id", "x", "y", "case_number", "occurred_at"), "matches"
    )
    report = _select_report_columns(matches, "request_id").toDF(
        "RequestId", *_REPORT_TYPES
    )
    csv_sink(report, output_path, single_file=False, mode="errorifexists")
    match_stats = matches.groupBy("request_id").agg(
        count("*").alias("matches"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
    summary = read_requests(requests).join(match_stats, "request_id", "left")
    return summary.selectExpr(
        "request_id",
        "if(is_valid, 'ok', 'rejected') AS status",
        "if(is_valid, coalesce(matches, 0), NULL) AS matches",
        "first_at",
        "last_at",
    )


def run_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of downtown incidents from 2000 to 2009."""
    incidents_path = table_path(data_dir, "incidents")
    output_path = scratch_path(spark, "range-report")
    return write_range_report(
        spark, incidents_path, output_path, *RANGE_DATES, DOWNTOWN_BBOX
    )


def run_batch_range_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate range reports for all stored report requests."""
    incidents, requests = load_tables(spark, data_dir, "incidents", "report_requests")
    return batch_range_reports(
        incidents, requests, scratch_path(spark, "range-reports")
    )


def _select_report_columns(incidents: DataFrame, *leading_columns: str) -> DataFrame:
    return incidents.select(
        *leading_columns,
        "x",
        "y",
        "case_number",
        format_timestamp("occurred_at").alias("crime_timestamp"),
    )
