"""Run each reader and writer in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions import geometry
from blotter.operators.projection import normalize_columns
from blotter.schema import EXPORT_HEADER
from blotter.sources.csv import csv_scan, csv_sink, read_report
from blotter.sources.parquet import load_table, parquet_scan, parquet_sink, table_path
from blotter.sources.replay import replay_exports
from blotter.sources.shapefile import shapefile_scan, shapefile_sink
from blotter.workspace import scratch_path


def run_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from the archived CSV exports (plain and bzip2), keeping the header column names."""
    return csv_scan(
        spark,
        replay_exports(load_table(spark, data_dir, "incident_lines")),
        EXPORT_HEADER,
    )


def run_normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports and normalize their column names to the table schema."""
    return normalize_columns(run_csv_scan(spark, data_dir))


def run_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incidents table from Parquet."""
    return parquet_scan(spark, table_path(data_dir, "incidents"))


def run_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incidents table to Snappy-compressed Parquet and read it back."""
    return parquet_sink(
        load_table(spark, data_dir, "incidents"), scratch_path(spark, "parquet")
    )


def run_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incidents table to CSV in parallel and read it back."""
    incidents = load_table(spark, data_dir, "incidents")
    path = scratch_path(spark, "csv")
    csv_sink(incidents, path, single_file=False)
    return read_report(spark, path, incidents.schema.toDDL())


def run_shapefile_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write building footprints to shapefiles in parallel, read them back and count their rings and vertices."""
    footprints = load_table(spark, data_dir, "premises").selectExpr(
        "premises_id AS id", "kind", "rings"
    )
    reloaded = shapefile_scan(
        spark,
        shapefile_sink(
            footprints, scratch_path(spark, "footprints"), single_file=False
        ),
    )
    return reloaded.select(
        "id",
        "kind",
        geometry.ring_count().alias("ring_count"),
        geometry.vertex_count().alias("vertex_count"),
    )
