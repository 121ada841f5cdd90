"""Export the prepared table in the legacy schema, for consumers that expect ``CaseNumber`` and a 32-bit ``ID``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators.projection import to_compact_header, stored_name
from blotter.schema import PREPARED_TYPES
from blotter.sources.files import require_disjoint_paths
from blotter.sources.parquet import (
    parquet_scan,
    parquet_sink,
    read_prepared,
    table_path,
    verify_schema,
)
from blotter.workspace import scratch_path

LEGACY_TYPES = {
    to_compact_header(name): data_type
    for name, data_type in {**PREPARED_TYPES, "id": "int"}.items()
}


def to_legacy_schema(incidents: DataFrame) -> DataFrame:
    """Rename and cast columns to :data:`LEGACY_TYPES`. Ids that overflow 32 bits become null; other values are unchanged."""
    columns = (
        col(stored_name(name)).try_cast(data_type).alias(name)
        for name, data_type in LEGACY_TYPES.items()
    )
    return incidents.select(*columns)


def write_legacy_table(
    spark: SparkSession, incidents_path: str, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with :func:`to_legacy_schema` output as unpartitioned Snappy Parquet, without a shuffle.

    Reads the output back and returns it after validating the stored schema.
    """
    require_disjoint_paths(spark, output_path, incidents_path)
    parquet_sink(to_legacy_schema(read_prepared(spark, incidents_path)), output_path)
    return verify_schema(parquet_scan(spark, output_path), LEGACY_TYPES)


def run_export_legacy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored incidents in the legacy schema and read the output back."""
    return write_legacy_table(
        spark, table_path(data_dir, "incidents"), scratch_path(spark, "legacy")
    )
