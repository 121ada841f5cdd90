"""Upsert new and corrected incidents into the prepared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators.deliveries import latest_delivery, with_update_time
from blotter.operators.joins import lookup_join
from blotter.plans.ingest.prepare import prepare_incidents
from blotter.schema import FEED_TEXT_COLUMNS
from blotter.sources.parquet import load_table, load_tables
from blotter.sources.versions import SnapshotTable
from blotter.workspace import materialize, scratch_path


def upsert_incidents(
    table: SnapshotTable, feed: DataFrame, zones: DataFrame
) -> DataFrame:
    """Upsert each id's latest feed record if it is newer than all of the id's stored rows; return the new snapshot.

    A record without coordinates, or outside all zones, deletes the id. The merge is idempotent, so an interrupted
    run can be retried. Only two columns are read from files that contain no changed id.
    """
    deduplicated = (
        with_update_time(feed)
        .groupBy("id")
        .agg(latest_delivery(*FEED_TEXT_COLUMNS).alias("newest"))
    )
    latest_records = materialize(deduplicated.select("id", "newest.*"))
    changes = lookup_join(
        latest_records,
        _find_up_to_date_ids(table.read(), latest_records),
        ["id"],
        "left_anti",
    )
    table.replace_keys(changes.select("id"), prepare_incidents(changes, zones))
    return table.read()


def run_upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a working copy of the stored incidents."""
    table = SnapshotTable(spark, scratch_path(spark, "incidents"))
    table.replace(load_table(spark, data_dir, "incidents").repartitionByRange("id"))
    merged = upsert_incidents(
        table, *load_tables(spark, data_dir, "incident_feed", "zones")
    )
    return merged.select(
        "id",
        "case_number",
        "date_text",
        "primary_type",
        "arrest",
        "updated_on",
        "x",
        "y",
        "zip_code",
    )


def _find_up_to_date_ids(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return ids with a ``target`` row at least as recent as their ``source`` row. Invalid timestamps sort earliest."""
    source_timestamps = source.select("id", col("updated_at").alias("offered_at"))
    matched = with_update_time(
        lookup_join(target.select("id", "updated_on"), source_timestamps, ["id"])
    )
    return (
        matched.where("offered_at IS NULL OR offered_at <= updated_at")
        .select("id")
        .distinct()
    )
