"""Density-based clustering of incident locations (DBSCAN).

Locations are first bucketed into voxels whose diagonal equals the radius. If a voxel has enough incidents, all its
locations are core points, with no distance checks needed. Clusters are connected components of voxels, which avoids
pairwise comparisons in the densest areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from blotter.functions import geometry
from blotter.functions.aggregates import sum_columns
from blotter.functions.sphere import AXES
from blotter.operators.components import connected_components
from blotter.operators.hull import convex_hulls
from blotter.operators.incidents import aggregate_by_location
from blotter.operators.joins import lookup_join
from blotter.operators.linkage import ProximityRule, voxel_key
from blotter.operators.proximity import PointIndex
from blotter.sources.parquet import load_table
from blotter.sources.shapefile import shapefile_sink
from blotter.workspace import materialize, scratch_path

_LOCATION_COLUMNS = ("x", "y", "incidents")


def density_clusters(
    incidents: DataFrame, radius_m: float = 50, min_incidents: int = 10
) -> DataFrame:
    """Return each incident location with its ``point_role`` and cluster label (the cluster's minimum core location).

    A location is ``core`` if at least ``min_incidents`` rows are within the radius, ``border`` if it is within the
    radius of a core location, and ``noise`` otherwise. Border points take the lowest cluster label in range.
    """
    location_index = PointIndex.build(
        aggregate_by_location(incidents).select(*_LOCATION_COLUMNS), radius_m
    )
    flagged = materialize(_with_core_flag(location_index, min_incidents))
    core_index = PointIndex.build(
        _with_cluster(flagged.where("is_core"), radius_m), radius_m
    )

    non_core_points = flagged.where("NOT is_core")
    border_matches = core_index.search(non_core_points).selectExpr(
        *_LOCATION_COLUMNS, "is_core", "near_cluster AS cluster"
    )
    all_points = core_index.table.unionByName(
        non_core_points, allowMissingColumns=True
    ).select(border_matches.columns)
    labelled = (
        all_points.union(border_matches)
        .groupBy(*_LOCATION_COLUMNS, "is_core")
        .agg(F.min("cluster").alias("cluster"))
    )
    role_sql = "CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS point_role"
    return labelled.selectExpr(
        *_LOCATION_COLUMNS, role_sql, "cluster.x AS cluster_x", "cluster.y AS cluster_y"
    )


def cluster_outlines(clustered: DataFrame) -> DataFrame:
    """Return the location count, incident count and convex hull (``rings``) per :func:`density_clusters` cluster."""
    cluster_keys = ["cluster_x", "cluster_y"]
    members = materialize(
        clustered.where("point_role != 'noise'").select(
            *cluster_keys, *_LOCATION_COLUMNS
        )
    )
    sizes = members.groupBy(*cluster_keys).agg(
        count("*").alias("locations"), *sum_columns("incidents")
    )
    return sizes.join(convex_hulls(members, cluster_keys), cluster_keys).withColumn(
        "area", F.abs(geometry.area())
    )


def run_cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of all clusters and export those with a positive area as shapefiles."""
    outlines = materialize(cluster_outlines(run_density_clusters(spark, data_dir)))
    shapefile_sink(
        outlines.where("area > 0"),
        scratch_path(spark, "cluster-outlines"),
        single_file=False,
    )
    return outlines.drop("rings")


def run_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations of all incidents."""
    return density_clusters(load_table(spark, data_dir, "incidents"))


def _with_core_flag(location_index: PointIndex, min_incidents: int) -> DataFrame:
    """Add ``is_core`` and ``node``, the id of the location's voxel.

    Only locations in sparse voxels need a neighbour search, and few of those can be near any given point.
    """
    with_voxel = location_index.table.withColumn(
        "cube", voxel_key(location_index.radius_m)
    )
    voxels = with_voxel.groupBy("cube").agg(
        (F.sum("incidents") >= min_incidents).alias("is_core")
    )
    flagged = lookup_join(
        with_voxel, voxels.withColumn("node", monotonically_increasing_id()), ["cube"]
    ).drop("cube")
    candidates = flagged.where("NOT is_core").drop("is_core")
    is_core = (F.sum("near_incidents") >= min_incidents).alias("is_core")
    return flagged.where("is_core").unionByName(
        location_index.search(candidates).groupBy(candidates.columns).agg(is_core)
    )


def _with_cluster(core_points: DataFrame, radius_m: float) -> DataFrame:
    """Add ``cluster``, the minimum core location in each core point's connected component."""
    voxel_edges = (
        ProximityRule(radius_m).links(core_points.select("node", *AXES)).distinct()
    )
    members = lookup_join(core_points, connected_components(voxel_edges), ["node"])
    labels = members.groupBy("component").agg(expr("min(struct(x, y)) AS cluster"))
    return lookup_join(members, labels, ["component"]).drop("component")
