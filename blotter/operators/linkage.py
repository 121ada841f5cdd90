"""Build a connectivity graph of nearby points without enumerating all neighbour pairs.

Space is divided into voxels small enough that all points in one are within the radius of each other (Gan and Tao,
"DBSCAN Revisited", 2015). Points in a dense voxel are linked to one hub node, and a single neighbour pair is enough
to connect two dense voxels. The edge count is therefore linear in the number of points, even in very dense regions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, max_by, min_by, struct

from blotter.functions.sphere import AXES, chord_length
from blotter.operators.joins import LookupTable, lookup_join, repartition_evenly
from blotter.operators.proximity import (
    BOX,
    NEAR_BOX,
    NEAR_POINT,
    POINT,
    LagCondition,
    PointIndex,
    prefix_neighbour_columns,
    bbox_aggregates,
    within_distance_sql,
)
from blotter.workspace import materialize

DENSE_POINT_THRESHOLD = 32


def voxel_key(radius_m: float) -> Column:
    """Return a point's voxel key in a 3D grid whose voxel diagonal corresponds to ``radius_m``."""
    side = chord_length(radius_m) / math.sqrt(3)
    return expr(
        "struct(" + ", ".join(f"floor({axis} / {side!r}D)" for axis in AXES) + ")"
    )


@dataclass(frozen=True)
class ProximityRule:
    """Criteria for two points to be neighbours: within ``radius_m``, equal ``keys`` and, if set, within ``seconds``.

    With ``seconds``, each point needs ``first`` and ``last`` times that fall in the same ``period`` of that length.
    """

    radius_m: float
    keys: Sequence[str] = ()
    seconds: int | None = None

    def links(self, points: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` between ``node`` ids with the same connected components as all neighbour pairs."""
        index = PointIndex.build(points, self.radius_m, self.keys)
        voxel = struct(
            *self.keys, *(["period"] if self.seconds else []), voxel_key(self.radius_m)
        )
        with_voxels = index.table.withColumn("cube", voxel)
        dense_voxels = LookupTable.of(
            with_voxels.groupBy("cube")
            .count()
            .where(col("count") > DENSE_POINT_THRESHOLD)
        )
        if dense_voxels.is_empty:
            return _pairs_to_edges(
                self._search(index, index.table, "node <= near_node")
            )

        sparse_points = dense_voxels.join(with_voxels, ["cube"], "left_anti").drop(
            "cube"
        )
        dense_points = materialize(
            dense_voxels.join(with_voxels, ["cube"], "left_semi")
        )
        with_hubs = lookup_join(
            dense_points,
            dense_points.groupBy("cube").agg(F.min("node").alias("near_node")),
            ["cube"],
        )
        hub_edges = self._hub_links(
            with_hubs.drop("node").withColumnRenamed("near_node", "node")
        )
        return (
            _pairs_to_edges(self._search(index, sparse_points))
            .union(_pairs_to_edges(with_hubs))
            .union(hub_edges)
        )

    @property
    def _in_time(self) -> str:
        return (
            f"greatest(near_first - last, first - near_last) <= {self.seconds}"
            if self.seconds
            else "true"
        )

    def _search(
        self, index: PointIndex, query_points: DataFrame, condition: str = "true"
    ) -> DataFrame:
        lag = LagCondition("period", -1, 1) if self.seconds else None
        return index.search(query_points, expr(f"{condition} AND {self._in_time}"), lag)

    def _hub_links(self, dense_points: DataFrame) -> DataFrame:
        """Return edges between dense voxels. Extreme points find nearly all; an exhaustive search resolves the rest."""
        index = PointIndex.build(dense_points, self.radius_m, self.keys)
        voxels = materialize(self._cubes(index.table))
        edges = materialize(
            _pairs_to_edges(
                self._search(index, voxels.selectExpr("inline(outermost)"))
            ).distinct()
        )
        linked_pairs = edges.selectExpr(
            "least(a, b) AS node", "greatest(a, b) AS near_node"
        )
        candidate_pairs = self._cubes_in_reach(voxels).join(
            linked_pairs, ["node", "near_node"], "left_anti"
        )
        return edges.union(self._confirmed(candidate_pairs, index.table))

    def _cubes(self, dense_points: DataFrame) -> DataFrame:
        """Compute each voxel's bounding box, time range and extreme points along each axis (``outermost``)."""
        time_aggs = {"first": F.min, "last": F.max} if self.seconds else {}
        extreme_points = [
            agg_fn(struct(*dense_points.columns), axis)
            for axis in (*AXES, *time_aggs)
            for agg_fn in (min_by, max_by)
        ]
        extents = [
            *bbox_aggregates(),
            *(agg_fn(name).alias(name) for name, agg_fn in time_aggs.items()),
        ]
        return dense_points.groupBy("cube").agg(
            array(*extreme_points).alias("outermost"), *extents
        )

    def _cubes_in_reach(self, voxels: DataFrame) -> DataFrame:
        """Return voxel pairs whose extents are within range. Points in such a pair are at most three radii apart."""
        fields = voxels.schema["outermost"].dataType.elementType.names
        representative_cols = [
            f"outermost[0].{name} AS {name}"
            for name in fields
            if name not in voxels.columns
        ]
        boxes = voxels.selectExpr("*", *representative_cols).drop("outermost")
        condition = (
            f"node < near_node AND {within_distance_sql(self.radius_m, BOX, NEAR_BOX)}"
        )
        return self._search(
            PointIndex.build(boxes, 3 * self.radius_m, self.keys), boxes, condition
        )

    def _confirmed(
        self, candidate_pairs: DataFrame, dense_points: DataFrame
    ) -> DataFrame:
        """Return edges for the candidate voxel pairs that contain a pair of neighbours.

        Only points within the radius of the other voxel's bounding box are compared, each until its first match.
        """
        pair_keys = ["cube", "near_cube"]
        bbox_cols = [
            template.format(axis) for template in (*BOX, *NEAR_BOX) for axis in AXES
        ]
        pairs = LookupTable.of(
            candidate_pairs.selectExpr(
                *pair_keys, *bbox_cols, "node AS a", "near_node AS b"
            )
        )
        left = pairs.join(dense_points, ["cube"]).where(
            within_distance_sql(self.radius_m, POINT, NEAR_BOX)
        )
        right = pairs.join(prefix_neighbour_columns(dense_points), ["near_cube"]).where(
            within_distance_sql(self.radius_m, BOX, NEAR_POINT)
        )
        is_neighbour = expr(f"{within_distance_sql(self.radius_m)} AND {self._in_time}")
        query_points = repartition_evenly(left.drop(*bbox_cols), *AXES)
        candidates = right.drop(*bbox_cols, "a", "b")
        return lookup_join(
            query_points, candidates, pair_keys, "left_semi", is_neighbour
        ).select("a", "b")


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("node AS a", "near_node AS b")
