"""Export incidents as point shapefiles for GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geometry import make_point
from blotter.operators.filters import filter_valid_coordinates
from blotter.schema import POINT_TYPE, PREPARED_TYPES, to_ddl
from blotter.sources.parquet import load_table
from blotter.sources.shapefile import shapefile_scan, shapefile_sink
from blotter.sources.shapefile.dbf import truncate_field_names
from blotter.workspace import scratch_path

EXPORT_COLUMNS = (
    "id",
    "case_number",
    "date_text",
    "primary_type",
    "description",
    "zip_code",
)


def export_points(incidents: DataFrame, path: str) -> str:
    """Write incidents with finite coordinates to as many shapefiles as needed and return the output directory."""
    points = filter_valid_coordinates(incidents).select(
        make_point().alias("point"), *EXPORT_COLUMNS
    )
    return shapefile_sink(points, path, single_file=False)


def read_exported_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export and restore the original incident column names."""
    field_types = dict(
        zip(
            truncate_field_names(EXPORT_COLUMNS),
            (PREPARED_TYPES[name] for name in EXPORT_COLUMNS),
        )
    )
    records = shapefile_scan(spark, path, to_ddl({"point": POINT_TYPE, **field_types}))
    return records.select("point.*", *field_types).toDF("x", "y", *EXPORT_COLUMNS)


def run_point_shapefile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored incidents and read the output back."""
    output_dir = export_points(
        load_table(spark, data_dir, "incidents"), scratch_path(spark, "points")
    )
    return read_exported_points(spark, output_dir)
