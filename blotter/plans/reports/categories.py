"""Incident counts by type over date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from blotter.operators.filters import DateRange
from blotter.operators.incidents import (
    count_by_category,
    count_incidents,
    filter_valid_timestamps,
    filter_by_days,
)
from blotter.operators.joins import lookup_join
from blotter.operators.requests import read_requests
from blotter.schema import to_ddl
from blotter.sources.csv import csv_sink, read_report
from blotter.sources.files import require_disjoint_paths
from blotter.sources.parquet import load_tables, read_prepared, table_path
from blotter.workspace import scratch_path

# The standard report covers the year ending 15 March 2019.
CATEGORY_DATES = ("03/15/2018", "03/15/2019")

_REPORT_TYPES = {"PrimaryType": "string", "count": "bigint"}

# Daily counts are rolled up into buckets of 8, 64, 512 and 4096 days.
_BUCKET_SIZE_BITS = (0, 3, 6, 9, 12)
_BUCKET_FANOUT = 8


def category_counts(incidents: DataFrame, date_range: DateRange) -> DataFrame:
    """Count incidents by type within the date range, including the entire end date."""
    return count_by_category(filter_by_days(incidents, date_range))


def write_category_counts(
    spark: SparkSession, incidents_path: str, output_path: str, start: str, end: str
) -> DataFrame:
    """Write the counts between two ``MM/dd/yyyy`` dates to a single CSV file and return them."""
    date_range = DateRange.of(start, end)
    require_disjoint_paths(spark, output_path, incidents_path)
    counts = category_counts(read_prepared(spark, incidents_path), date_range)
    return csv_sink(counts.toDF(*_REPORT_TYPES), output_path).toDF(*counts.columns)


def read_category_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_category_counts`."""
    return read_report(spark, path, to_ddl(_REPORT_TYPES))


def batch_category_counts(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute :func:`category_counts` for every request with parseable dates, in one scan of the incidents.

    Daily counts are pre-aggregated into a hierarchy of aligned date buckets. Each range is then covered by a
    few dozen buckets, regardless of its length or how many requests overlap it.
    """
    daily_counts = count_incidents(
        filter_valid_timestamps(incidents),
        expr("unix_date(date(occurred_at)) AS day"),
        "primary_type",
    )
    by_bucket = _explode_bucket_levels(daily_counts).groupBy(
        "bits", expr("shiftright(day, bits) AS run"), "primary_type"
    )
    bucket_counts = by_bucket.agg(F.sum("incidents").alias("incidents"))
    partial_counts = lookup_join(
        _get_covering_buckets(read_requests(requests)), bucket_counts, ["bits", "run"]
    )
    return partial_counts.groupBy("request_id", "primary_type").agg(
        F.sum("incidents").alias("count")
    )


def run_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the category counts for the year ending 15 March 2019."""
    output_path = scratch_path(spark, "category-counts")
    return write_category_counts(
        spark, table_path(data_dir, "incidents"), output_path, *CATEGORY_DATES
    )


def run_batch_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category counts for all stored report requests."""
    return batch_category_counts(
        *load_tables(spark, data_dir, "incidents", "report_requests")
    )


def _explode_bucket_levels(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"explode(array{_BUCKET_SIZE_BITS}) AS bits")


def _get_covering_buckets(requests: DataFrame) -> DataFrame:
    """Return the buckets fully contained in each request's date range whose parent bucket is not.

    For a bucket size of ``2**bits`` days, indexes ``low`` to ``high`` are contained in the range. Below the top
    level, only a few buckets at either end can qualify.
    """
    bucket_ranges = _explode_bucket_levels(
        requests.where("start_on <= end_on")
    ).selectExpr(
        "request_id",
        "bits",
        f"bits = {_BUCKET_SIZE_BITS[-1]} AS is_longest",
        "shiftright(unix_date(start_on) - 1, bits) + 1 AS low",
        "shiftright(unix_date(end_on) + 1, bits) - 1 AS high",
    )
    fanout = _BUCKET_FANOUT
    boundary_buckets_sql = f"array_union(sequence(low, least(high, low + {fanout})), sequence(greatest(low, high - {fanout}), high))"
    return (
        bucket_ranges.where("low <= high")
        .selectExpr(
            "*",
            f"explode(if(is_longest, sequence(low, high), {boundary_buckets_sql})) AS run",
        )
        .selectExpr("*", f"run - pmod(run, {fanout}) AS first_sibling")
        .where(
            f"is_longest OR first_sibling < low OR first_sibling + {fanout - 1} > high"
        )
        .select("request_id", "bits", "run")
    )
