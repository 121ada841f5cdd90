"""Adjust recent daily counts for late-arriving reports.

Without this adjustment, every daily chart ends in an artificial drop caused by reporting delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.operators.deliveries import first_deliveries
from blotter.operators.incidents import count_incidents, filter_valid_timestamps
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table
from blotter.workspace import materialize


def compute_delay_adjusted_counts(feed: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return the counts ``reported`` so far and ``expected`` within ``horizon_days``, per type and recent day.

    ``completeness`` is the fraction historically received by the same age, measured on days whose full horizon
    is covered by the feed.
    """
    first_reports = filter_valid_timestamps(
        first_deliveries(feed, "date_text", "primary_type")
    )
    with_lag = first_reports.selectExpr(
        "*",
        "date(occurred_at) AS occurred_on",
        "datediff(received_at, occurred_at) AS lag",
    )
    counts = count_incidents(
        with_lag.where(col("lag").between(0, horizon_days)),
        "primary_type",
        "occurred_on",
        "lag",
    )
    with_feed_dates = with_totals(
        counts,
        feed,
        opened=expr("date(min(received_at))"),
        today=expr("date(max(received_at))"),
    )
    with_age = materialize(
        with_feed_dates.where("occurred_on >= opened").selectExpr(
            "*", "datediff(today, occurred_on) AS age"
        )
    )

    completeness_sql = ", ".join(
        f"sum(if(lag <= {age}, incidents, 0)) / sum(incidents)"
        for age in range(horizon_days)
    )
    history_by_type = with_age.where(col("age") >= horizon_days).groupBy(
        col("primary_type").alias("settled_type")
    )
    completeness_curves = history_by_type.agg(
        expr(f"array({completeness_sql}) AS arrived_by_age")
    )
    recent_groups = with_age.where(col("age") < horizon_days).groupBy(
        "primary_type", "occurred_on", "age"
    )
    return (
        recent_groups.agg(F.sum("incidents").alias("reported"))
        .join(completeness_curves, expr("primary_type <=> settled_type"), "left")
        .selectExpr(
            "primary_type",
            "occurred_on",
            "reported",
            "arrived_by_age[age] AS completeness",
        )
        .selectExpr("*", "try_divide(reported, completeness) AS expected")
    )


def run_delay_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay-adjusted counts for the last four weeks of the feed."""
    return compute_delay_adjusted_counts(load_table(spark, data_dir, "incident_feed"))
