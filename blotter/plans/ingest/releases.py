"""Ingest a new release of the zone boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blotter.functions import geometry
from blotter.operators.incidents import count_incidents, with_share
from blotter.operators.spatial_join import ShapeIndex
from blotter.sources.parquet import create_table, load_table
from blotter.sources.replay import decode_archive_name, replay_archives
from blotter.sources.shapefile import read_zone_release
from blotter.workspace import scratch_path


def describe_rings(zones: DataFrame) -> DataFrame:
    """Return one summary row per zone ring, for validating an import. A null shape gives one row with ``ring_no`` 0."""
    rings = zones.selectExpr("*", "posexplode_outer(rings) AS (place, ring)")
    return rings.selectExpr(
        "file_name",
        "record_no",
        "coalesce(place + 1, 0) AS ring_no",
        "zcta5ce10",
        "zone_name",
        "population",
        "coalesce(array_size(ring), 0) AS vertex_count",
        "ring[0].x AS first_x",
        "ring[0].y AS first_y",
        f"if(ring IS NULL, NULL, {geometry.area_sql('array(ring)')}) AS signed_area",
    )


def retag_zones(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Return incidents with ``old_zip_code``, each covering ``new_zip_code`` and ``outcome`` (kept, moved or lost)."""
    index = ShapeIndex.build(
        zones.selectExpr("zcta5ce10 AS new_zip_code", "rings"), for_points=incidents
    )
    joined = index.left_join(incidents.withColumnRenamed("zip_code", "old_zip_code"))
    old = col("old_zip_code")
    new = col("new_zip_code")
    return joined.withColumn(
        "outcome",
        when(new.isNull(), "lost").when(new == old, "kept").otherwise("moved"),
    )


def count_zone_transitions(retagged: DataFrame) -> DataFrame:
    """Count rows per pair of old and new ZIP codes, with each pair's share of the old code's total."""
    return with_share(
        count_incidents(retagged, "old_zip_code", "new_zip_code", "outcome"),
        "old_zip_code",
    )


def write_retagged(
    incidents: DataFrame, zones_path: str, output_path: str
) -> DataFrame:
    """Reassign incidents to the zones in zipped shapefiles, write them and return the zone transition counts.

    Matched rows go to the ``placement=zoned`` partition of ``output_path``, and unmatched rows to ``placement=lost``.
    """
    retagged = retag_zones(
        incidents, read_zone_release(incidents.sparkSession, zones_path)
    )
    output = retagged.selectExpr(
        "*", "if(new_zip_code IS NULL, 'lost', 'zoned') AS placement"
    )
    return count_zone_transitions(create_table(output, output_path, ["placement"]))


def run_shapefile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived release as a Parquet table and describe its rings."""
    zones = read_zone_release(
        spark,
        replay_archives(load_table(spark, data_dir, "zone_files")),
        with_details=True,
    )
    return describe_rings(
        create_table(
            zones.withColumn("file_name", decode_archive_name()),
            scratch_path(spark, "zones"),
        )
    )


def run_retag_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the stored incidents to the archived release's zones and return the transition counts."""
    zones_path = replay_archives(load_table(spark, data_dir, "zone_files"))
    return write_retagged(
        load_table(spark, data_dir, "incidents"),
        zones_path,
        scratch_path(spark, "retagged"),
    )
