"""Group beats into contiguous, compact districts with roughly equal workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_if, expr, try_divide

from blotter.functions import geometry
from blotter.operators.borders import symmetrize_pairs, find_shared_borders
from blotter.operators.components import connected_components
from blotter.operators.incidents import aggregate_by_location
from blotter.operators.joins import lookup_join
from blotter.operators.regions import build_balanced_regions
from blotter.operators.spatial_join import spatial_join
from blotter.sources.parquet import load_tables
from blotter.workspace import materialize


def build_balanced_districts(
    incidents: DataFrame, areas: DataFrame, beats_per_district: int = 4
) -> DataFrame:
    """Return one row per beat that has a geometry, with its ``district_id`` (the district's lowest beat id).

    A territory is a connected component of adjacent beats, of any size. Its districts average ``beats_per_district``
    beats, fewer where the workload is high. ``load_ratio`` is a district's workload divided by its territory's mean,
    or null if the territory has no incidents. An incident on a border is assigned to the beat with the lower id.
    """
    beats = materialize(
        _build_beat_graph(
            incidents, areas.where("layer = 'beat'").where(geometry.has_shape())
        )
    )
    nodes = beats.withColumnsRenamed(
        {"area_id": "node", "territory_id": "territory", "incidents": "load"}
    )
    assigned = beats.join(
        build_balanced_regions(nodes, beats_per_district).toDF(
            "area_id", "district_id"
        ),
        "area_id",
    )
    mean_load = (F.sum("incidents") / count_if(expr("area_id = district_id"))).alias(
        "mean_load"
    )
    with_mean_load = lookup_join(
        assigned, assigned.groupBy("territory_id").agg(mean_load), ["territory_id"]
    )
    with_district_load = with_mean_load.withColumn(
        "district_incidents", F.sum("incidents").over(Window.partitionBy("district_id"))
    )
    load_ratio = try_divide("district_incidents", "mean_load").alias("load_ratio")
    return with_district_load.select(
        "area_id",
        "beat",
        "territory_id",
        "district_id",
        "incidents",
        "district_incidents",
        load_ratio,
    )


def run_balanced_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build districts of about four beats each, balanced by incident count."""
    return build_balanced_districts(*load_tables(spark, data_dir, "incidents", "areas"))


def _build_beat_graph(incidents: DataFrame, beats: DataFrame) -> DataFrame:
    """Return each beat with its bounding box centre, incident count, ``neighbours`` and ``territory_id``."""
    matches = spatial_join(
        aggregate_by_location(incidents), beats.select("area_id", "rings")
    )
    assigned_locations = matches.groupBy("x", "y", "incidents").agg(
        F.min("area_id").alias("area_id")
    )
    workloads = assigned_locations.groupBy("area_id").agg(
        F.sum("incidents").alias("incidents")
    )
    centres = beats.withColumns(geometry.bounds()).selectExpr(
        "area_id",
        "area_code AS beat",
        "(x_min + x_max) / 2 AS x",
        "(y_min + y_max) / 2 AS y",
    )
    borders = materialize(
        find_shared_borders(beats, "area_id")
        .where("shared_length > 0")
        .select("a", "b")
    )
    directed_edges = symmetrize_pairs(borders, "area_id", "other")
    neighbours = directed_edges.groupBy("area_id").agg(
        collect_list("other").alias("neighbours")
    )
    territories = connected_components(
        borders.union(centres.select("area_id", "area_id"))
    )
    return (
        centres.join(territories.toDF("area_id", "territory_id"), "area_id")
        .join(neighbours, "area_id", "left")
        .join(workloads, "area_id", "left")
        .fillna({"incidents": 0})
    )
