"""Time-to-arrest analysis for incidents first reported without an arrest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, product, when

from blotter.functions.times import hours_between
from blotter.operators.deliveries import earliest_delivery
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table


def compute_time_to_arrest(feed: DataFrame) -> DataFrame:
    """Compute ``arrests`` and the cumulative ``share_arrested`` by incident type and whole ``days`` elapsed.

    Recent incidents are right-censored, so a simple proportion would underestimate the share. The Kaplan-Meier
    (1958) estimator counts them as at risk (``waiting``) only for the days observed. Days with no arrests are omitted.
    """
    incidents = feed.groupBy("id").agg(
        earliest_delivery("arrest", "primary_type").alias("opening"),
        F.min(when(col("arrest") == "true", col("received_at"))).alias("arrested_at"),
    )
    cohort = with_totals(
        incidents.where("opening.arrest = 'false'"), feed, now=F.max("received_at")
    )
    days = floor(
        hours_between("opening.received_at", "coalesce(arrested_at, now)") / 24
    ).cast("int")
    duration_counts = cohort.groupBy("opening.primary_type", days.alias("days")).agg(
        count("*").alias("ended"), count("arrested_at").alias("arrests")
    )

    type_window = Window.partitionBy("primary_type")
    risk_table = duration_counts.withColumn(
        "waiting", F.sum("ended").over(type_window.orderBy(desc("days")))
    ).where("arrests > 0")
    survival_prob = product(1 - col("arrests") / col("waiting")).over(
        type_window.orderBy("days")
    )
    return risk_table.select(
        "primary_type",
        "days",
        "waiting",
        "arrests",
        (1 - survival_prob).alias("share_arrested"),
    )


def run_time_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incident feed and compute time-to-arrest curves."""
    return compute_time_to_arrest(load_table(spark, data_dir, "incident_feed"))
