"""Incident versioning: change history for auditing past reports, and the current record for each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from blotter.functions.times import epoch_seconds
from blotter.operators.deliveries import (
    earliest_delivery,
    latest_delivery,
    with_update_time,
)
from blotter.operators.incidents import count_incidents, with_share
from blotter.operators.ordered import OrderedGroups
from blotter.sources.parquet import create_table, load_table
from blotter.workspace import scratch_path

TRACKED_COLUMNS = ("primary_type", "description", "arrest")


def incident_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per incident version, valid from its update time until the next version.

    Records are ordered by update time regardless of arrival order, with ties resolved by the latest arrival.
    A record that changes none of the tracked columns does not create a version.
    """
    by_id = OrderedGroups.of(feed, "id")
    updates = with_update_time(feed).where("updated_at IS NOT NULL")
    states = updates.groupBy("id", col("updated_at").alias("valid_from")).agg(
        max_by(struct(*TRACKED_COLUMNS), struct("received_at", "row_id")).alias("state")
    )
    changes = by_id.with_previous(states, ["valid_from"], earlier=col("state")).where(
        "NOT earlier <=> state"
    )
    versions = by_id.with_running_totals(
        changes.drop("earlier"), ["valid_from"], version_no=lit(1)
    )
    with_descending_key = versions.withColumn("age", -epoch_seconds("valid_from"))
    history = by_id.with_previous(
        with_descending_key, ["age"], valid_to=col("valid_from")
    )
    return history.selectExpr(
        "id", "int(version_no) AS version_no", "state.*", "valid_from", "valid_to"
    )


def count_type_reclassifications(feed: DataFrame) -> DataFrame:
    """Count incidents by initial and current type, with each pair's share of the initial type.

    Unchanged incidents are included. Systematic downgrading from a serious type to a lesser one biases category counts.
    """
    by_id = with_update_time(feed).groupBy("id")
    type_transitions = by_id.agg(
        earliest_delivery("primary_type").primary_type.alias("first_type"),
        latest_delivery("primary_type").primary_type.alias("current_type"),
    )
    return with_share(
        count_incidents(type_transitions, "first_type", "current_type"), "first_type"
    )


def get_current_incidents(incidents: DataFrame) -> DataFrame:
    """Deduplicate incidents so that repeated rows, multiple zone matches and older versions don't inflate counts.

    Keeps the most recently updated row per id, breaking ties by the greatest column values. Rows with a null id
    are merged only with exact duplicates. ``stored_rows`` is the number of input rows behind each output row.
    """
    records = with_update_time(incidents).withColumn("row", struct(*incidents.columns))
    latest_records = records.groupBy("id", expr("if(id IS NULL, row, NULL)")).agg(
        expr("max(struct(updated_at, row)).row AS newest"),
        count("*").alias("stored_rows"),
    )
    return latest_records.select("newest.*", "stored_rows")


def run_type_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type reclassifications across the full feed."""
    return count_type_reclassifications(load_table(spark, data_dir, "incident_feed"))


def run_current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each stored incident."""
    return get_current_incidents(load_table(spark, data_dir, "incidents"))


def run_incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of the full feed to a table and return it."""
    return create_table(
        incident_history(load_table(spark, data_dir, "incident_feed")),
        scratch_path(spark, "history"),
    )
