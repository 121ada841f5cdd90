"""Quarantine the raw lines rejected during preparation so that the data provider can correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from blotter.functions.casts import parse_decimal
from blotter.operators.projection import stored_name, with_computed_columns
from blotter.schema import EXPORT_HEADER
from blotter.sources.csv import (
    LINE_COLUMN,
    parse_header,
    filter_record_lines,
    require_same_field_order,
    split_fields,
)
from blotter.sources.parquet import create_table, load_table
from blotter.workspace import scratch_path


def split_export_lines(lines: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """Split record lines into string columns with the stored names and add a ``well_formed`` flag.

    The job fails if an export's header has a different field order.
    """
    records = filter_record_lines(lines.where(require_same_field_order(header)), header)
    return split_fields(records, [stored_name(name) for name in parse_header(header)])


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column: ``malformed``, ``missing_point``, ``bad_point``, or null for a valid line."""
    reason = (
        when(expr("NOT well_formed"), "malformed")
        .when(expr("x IS NULL OR y IS NULL"), "missing_point")
        .when(parse_decimal("x").isNull() | parse_decimal("y").isNull(), "bad_point")
    )
    return with_computed_columns(records, reason=reason).drop("well_formed")


def quarantine_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write record lines to two Parquet partitions in one pass and return the quarantined lines.

    ``outcome=accepted`` holds records split into string columns. ``outcome=quarantined`` holds the rejected lines
    unchanged, each with its rejection reason.
    """
    is_rejected = col("reason").isNotNull()
    outcome = when(is_rejected, "quarantined").otherwise("accepted")
    validated = with_rejection_reason(split_export_lines(lines))
    routed = validated.withColumns(
        {LINE_COLUMN: when(is_rejected, col(LINE_COLUMN)), "outcome": outcome}
    )
    quarantined = create_table(routed, output_path, ["outcome"]).where(
        "outcome = 'quarantined'"
    )
    return quarantined.select(*lines.drop(LINE_COLUMN).columns, "reason", LINE_COLUMN)


def run_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of the archived exports and return them with their rejection reasons."""
    return quarantine_lines(
        load_table(spark, data_dir, "incident_lines"), scratch_path(spark, "lines")
    )
