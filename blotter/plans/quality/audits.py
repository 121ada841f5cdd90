"""Audit the codes and timestamps of stored incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    day,
    equal_null,
    expr,
    hour,
    minute,
    month,
    second,
    struct,
    when,
)

from blotter.functions.aggregates import sum_columns
from blotter.operators.incidents import count_incidents, with_share, with_timestamp
from blotter.operators.joins import lookup_join
from blotter.operators.spatial_join import ShapeIndex
from blotter.sources.parquet import load_table, load_tables

# Maps each boundary layer to the incident column that holds its reported area code.
LAYER_COLUMNS = {
    "beat": "beat",
    "district": "district",
    "ward": "ward",
    "community": "community_area",
}


def audit_offense_codes(incidents: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Count each code's incidents by whether their text matches the reference table. Variants split category counts.

    ``status`` is ``unknown_code``, ``type_differs``, ``description_differs``, ``agrees`` or ``unused``.
    """
    variant_counts = count_incidents(incidents, "iucr", "primary_type", "description")
    reference = offense_codes.select(
        "iucr", struct("primary_type", "description").alias("listed")
    )
    status = (
        when(col("listed").isNull(), "unknown_code")
        .when(~equal_null("primary_type", "listed.primary_type"), "type_differs")
        .when(~equal_null("description", "listed.description"), "description_differs")
        .otherwise("agrees")
    )
    audited = lookup_join(variant_counts, reference, ["iucr"], "left").withColumn(
        "status", status
    )
    used_codes = audited.groupBy("iucr", "status").agg(
        *sum_columns("incidents"), count("*").alias("wordings")
    )
    all_codes = used_codes.join(offense_codes.select("iucr"), "iucr", "full")
    return all_codes.fillna({"status": "unused", "incidents": 0, "wordings": 0})


def audit_area_codes(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Count incidents per layer and reported code by whether their coordinates fall in an area with that code.

    ``status`` is ``missing``, ``uncovered``, ``agrees`` or ``differs``. Each incident is counted once per layer.
    """
    reported_codes = [
        col(column).cast("string").alias(f"{layer}_code")
        for layer, column in LAYER_COLUMNS.items()
    ]
    point_counts = count_incidents(incidents, "x", "y", *reported_codes)
    boundaries = areas.where(col("layer").isin(*LAYER_COLUMNS)).select(
        "layer", "area_code", "rings"
    )
    index = ShapeIndex.build(boundaries, for_points=incidents)
    match_exprs = [
        expr(
            f"max(if(layer = '{layer}', area_code = {layer}_code, NULL)) AS {layer}_agrees"
        )
        for layer in LAYER_COLUMNS
    ]
    match_flags = (
        index.left_join(point_counts).groupBy(*point_counts.columns).agg(*match_exprs)
    )
    stack_args = ", ".join(
        f"'{layer}', {layer}_code, {layer}_agrees" for layer in LAYER_COLUMNS
    )
    stack_sql = (
        f"stack({len(LAYER_COLUMNS)}, {stack_args}) AS (layer, reported_code, agrees)"
    )
    status = (
        when(col("reported_code").isNull(), "missing")
        .when(col("agrees").isNull(), "uncovered")
        .when(col("agrees"), "agrees")
        .otherwise("differs")
    )
    audited = match_flags.selectExpr("incidents", stack_sql).withColumn(
        "status", status
    )
    return audited.groupBy("layer", "reported_code", "status").agg(
        *sum_columns("incidents")
    )


def audit_time_rounding(incidents: DataFrame) -> DataFrame:
    """Count timestamps per type by the coarsest ``unit`` (year, month, day or hour) whose start they fall on exactly.

    Unknown times are entered as rounded values. A type with many of them shows false peaks at midnight and on 1 January.
    """
    occurred_at = col("occurred_at")
    unit = (
        when(occurred_at.isNull(), "unreadable")
        .when(minute(occurred_at) + second(occurred_at) > 0, "finer")
        .when(hour(occurred_at) > 0, "hour")
        .when(day(occurred_at) > 1, "day")
        .when(month(occurred_at) > 1, "month")
        .otherwise("year")
    )
    return with_share(
        count_incidents(with_timestamp(incidents), "primary_type", unit.alias("unit")),
        "primary_type",
    )


def run_time_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored incidents' timestamps for rounding."""
    return audit_time_rounding(load_table(spark, data_dir, "incidents"))


def run_offense_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored incidents' offense codes."""
    return audit_offense_codes(
        *load_tables(spark, data_dir, "incidents", "offense_codes")
    )


def run_area_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored incidents' beats, districts, wards and community areas."""
    return audit_area_codes(*load_tables(spark, data_dir, "incidents", "areas"))
