"""Monthly, weekly and daily incident trends.

Rows are aggregated by period before window functions are applied, so window partition size is bounded by the
number of periods regardless of a zone's incident volume.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    first,
    greatest,
    hour,
    lag,
    lead,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from blotter.functions.times import parse_date_arg, timestamp_to_date
from blotter.operators.filters import DateRange
from blotter.operators.incidents import (
    count_incidents,
    filter_valid_timestamps,
    filter_by_days,
)
from blotter.sources.parquet import load_table

HOURS_PER_WEEK = 7 * 24


def count_by_zone_month(incidents: DataFrame) -> DataFrame:
    """Count incidents by zone and ``month``, expressed as months since January of year 0."""
    return count_incidents(
        filter_valid_timestamps(incidents),
        "zip_code",
        expr("12 * occurred_year + month(occurred_at) - 1 AS month"),
    )


def compute_monthly_zone_trend(incidents: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per zone, with a trailing 12-month total and year-over-year growth."""
    zone_window = Window.partitionBy("zip_code").orderBy("month")
    # Fill gaps by expanding each observed month to cover the missing months before the next one.
    month_ranges = count_by_zone_month(incidents).withColumn(
        "until", coalesce(lead("month").over(zone_window) - 1, "month")
    )
    months = month_ranges.select(
        "zip_code",
        "incidents",
        posexplode(sequence("month", "until")).alias("step", "month"),
    )
    filled_df = months.withColumn(
        "incidents", when(col("step") == 0, col("incidents")).otherwise(0)
    )
    trend_df = filled_df.select(
        "zip_code",
        expr("make_date(month div 12, month % 12 + 1, 1)").alias("month_start"),
        "incidents",
        F.sum("incidents")
        .over(zone_window.rowsBetween(-11, Window.currentRow))
        .alias("trailing_12"),
        lag("incidents", 12).over(zone_window).alias("year_before"),
    )
    return trend_df.withColumn("growth", _relative_change("incidents", "year_before"))


def compute_hour_weekday_profile(incidents: DataFrame) -> DataFrame:
    """Compute each district's incident count and share for all 168 hours of the week. Monday is day 1."""
    hour_of_week = 24 * weekday("occurred_at") + hour("occurred_at")
    hourly_counts = count_incidents(
        filter_valid_timestamps(incidents), "district", hour_of_week.alias("slot")
    )
    counts_by_hour = map_from_entries(collect_list(struct("slot", "incidents")))
    profiles = hourly_counts.groupBy("district").agg(
        counts_by_hour.alias("by_slot"), F.sum("incidents").alias("total")
    )
    return profiles.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "district",
        "int(slot div 24) + 1 AS day_of_week",
        "slot % 24 AS hour_of_day",
        "coalesce(by_slot[slot], 0) AS incidents",
        "coalesce(by_slot[slot], 0) / total AS share",
    )


def detect_daily_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Find days when a zone's count is over ``z_threshold`` Poisson standard deviations above its trailing mean."""
    daily_counts = count_incidents(
        filter_valid_timestamps(incidents),
        "zip_code",
        timestamp_to_date("occurred_at").alias("occurred_on"),
    )
    zone_window = Window.partitionBy("zip_code").orderBy(unix_date("occurred_on"))
    baseline = (
        zeroifnull(
            F.sum("incidents").over(zone_window.rangeBetween(-baseline_days, -1))
        )
        / baseline_days
    )
    history_days = datediff("occurred_on", first("occurred_on").over(zone_window))
    baseline_df = daily_counts.withColumns({"baseline": baseline, "age": history_days})
    is_spike = col("incidents") > col("baseline") + z_threshold * sqrt("baseline")
    return baseline_df.where(
        is_spike & (col("incidents") >= min_incidents) & (col("age") >= baseline_days)
    ).drop("age")


def compare_periods(incidents: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Compare 28-day and year-to-date counts as of ``report_date`` with their prior periods, by district and type."""
    as_of = parse_date_arg(report_date)
    year_ago = dt.date(
        as_of.year - 1,
        as_of.month,
        min(as_of.day, calendar.monthrange(as_of.year - 1, as_of.month)[1]),
    )
    periods = {
        "last_28": (as_of - dt.timedelta(27), as_of),
        "prior_28": (as_of - dt.timedelta(55), as_of - dt.timedelta(28)),
        "year_to_date": (dt.date(as_of.year, 1, 1), as_of),
        "prior_year_to_date": (dt.date(year_ago.year, 1, 1), year_ago),
    }
    recent_df = filter_by_days(
        incidents, DateRange(min(start for start, _ in periods.values()), as_of)
    )
    occurred_on = timestamp_to_date("occurred_at")
    period_aggs = (
        count_if(occurred_on.between(*bounds)).alias(name)
        for name, bounds in periods.items()
    )
    counts = (
        recent_df.groupBy("district", "primary_type")
        .agg(*period_aggs)
        .where(greatest(*periods) > 0)
    )
    return counts.withColumns(
        {
            "change_28": _relative_change("last_28", "prior_28"),
            "change_year": _relative_change("year_to_date", "prior_year_to_date"),
        }
    )


def run_monthly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and compute the monthly trend for all zones."""
    return compute_monthly_zone_trend(load_table(spark, data_dir, "incidents"))


def run_hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and compute the hour-of-week profile for all districts."""
    return compute_hour_weekday_profile(load_table(spark, data_dir, "incidents"))


def run_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and detect daily spikes in all zones."""
    return detect_daily_spikes(load_table(spark, data_dir, "incidents"))


def run_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and run the period-over-period comparison as of 15 March 2019."""
    return compare_periods(load_table(spark, data_dir, "incidents"), "03/15/2019")


def _relative_change(current: str, prior: str) -> Column:
    """Return the change relative to the prior count, or null if the prior count is null or 0."""
    return try_divide(col(current) - col(prior), prior)
