"""Convert raw CSV exports into the typed, zone-enriched table that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.filters import filter_valid_coordinates
from blotter.operators.projection import (
    to_compact_header,
    normalize_columns,
    stored_name,
    select_typed_columns,
)
from blotter.operators.spatial_join import spatial_join
from blotter.schema import EXPORT_HEADER, INCIDENT_TYPES, PREPARED_TYPES
from blotter.sources.csv import (
    QUOTE,
    get_first_line,
    parse_header,
    parse_records,
    read_lines,
    require_same_field_order,
)
from blotter.sources.files import require_disjoint_paths
from blotter.sources.parquet import (
    load_table,
    parquet_scan,
    parquet_sink,
    verify_schema,
)
from blotter.sources.replay import replay_archives, replay_exports
from blotter.sources.shapefile import read_zone_release
from blotter.workspace import scratch_path


def read_exports(
    spark: SparkSession, path: str, header: str | None = None, escape: str = QUOTE
) -> DataFrame:
    """Read the well-formed records of raw exports as string columns named after the header fields.

    If ``header`` is omitted, the first input line is used when it names every incident field, in any order.
    Otherwise the standard header is used. The read fails if any file has a different field order.
    """
    lines = read_lines(spark, path)
    header = header or _detect_header(lines) or EXPORT_HEADER
    return parse_records(lines.where(require_same_field_order(header)), header, escape)


def read_raw_records(
    spark: SparkSession, path: str, header: str | None = None, escape: str = QUOTE
) -> DataFrame:
    """Call :func:`read_exports` and rename the columns to their stored names, lowercasing any extra column names.

    Values are not cast or trimmed, empty fields are null, and records without valid coordinates are kept.
    """
    records = read_exports(spark, path, header, escape)
    return records.toDF(*(stored_name(name).lower() for name in records.columns))


def parse_incidents(records: DataFrame) -> DataFrame:
    """Rename and cast raw records to the stored schema, dropping those without finite coordinates."""
    return filter_valid_coordinates(select_typed_columns(normalize_columns(records)))


def prepare_incidents(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Spatially join raw records to zones, giving one row per record and covering zone. Records are parsed once."""
    return spatial_join(
        parse_incidents(records),
        zones.selectExpr("zcta5ce10 AS zip_code", "rings"),
        compute_once=True,
    )


def write_prepared(
    spark: SparkSession,
    csv_path: str,
    zones_path: str,
    output_path: str,
    header: str | None = None,
    escape: str = QUOTE,
    joined_names: bool = False,
) -> DataFrame:
    """Prepare CSV exports using zipped zone shapefiles and overwrite ``output_path`` with the result.

    ``joined_names`` writes column names such as ``CaseNumber`` instead of ``case_number``, for consumers that expect
    them. The output is read back and returned after its schema is validated.
    """
    require_disjoint_paths(spark, output_path, csv_path, zones_path)
    prepared = prepare_incidents(
        read_exports(spark, csv_path, header, escape),
        read_zone_release(spark, zones_path),
    )
    column_types = {
        to_compact_header(name) if joined_names else name: dtype
        for name, dtype in PREPARED_TYPES.items()
    }
    parquet_sink(prepared.toDF(*column_types), output_path)
    return verify_schema(parquet_scan(spark, output_path), column_types)


def run_prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the archived exports using the archived zone release."""
    csv_path = replay_exports(load_table(spark, data_dir, "incident_lines"))
    zones_path = replay_archives(load_table(spark, data_dir, "zone_files"))
    return write_prepared(
        spark, csv_path, zones_path, scratch_path(spark, "prepared"), EXPORT_HEADER
    )


def _detect_header(lines: DataFrame) -> str | None:
    first_line = get_first_line(lines) or ""
    return (
        first_line
        if set(INCIDENT_TYPES) <= set(map(stored_name, parse_header(first_line)))
        else None
    )
