"""Polygon border operations: point-to-border distances and shared borders, matched on exactly equal vertices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, inline, lit, struct

from blotter.functions import geometry
from blotter.operators.batches import points_to_numpy, make_list_array, numpy_to_points
from blotter.operators.grid import BoxIndex
from blotter.operators.joins import LookupTable, lookup_join, repartition_evenly
from blotter.workspace import materialize, store

# A ring whose area would change by more than this fraction is simplified with a smaller tolerance.
_MAX_AREA_CHANGE = 0.25

_EDGES_PER_CHUNK = 32


def compute_border_distances(
    points: DataFrame, shapes: DataFrame, max_distance: float
) -> DataFrame:
    """Compute the planar ``distance`` from each distinct point to the nearest ring of each nearby shape.

    The result has the columns of both inputs and includes every pair within ``max_distance``. Some pairs beyond it
    also appear, and their distance may be overestimated.
    """
    edges = (
        BoxIndex.build(_chunk_outlines(shapes, max_distance))
        .join(points)
        .withColumn("edge", explode("stretch"))
    )
    pairs = edges.groupBy(*points.columns, *shapes.drop("rings").columns)
    return pairs.agg(F.min(geometry.distance_to_edge("edge")).alias("distance"))


def find_shared_borders(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per pair of ``key`` values (``a`` < ``b``) whose shapes share a vertex.

    ``shared_vertices`` is the number of common vertices and ``shared_length`` is the total length of common segments.
    """
    endpoints = "named_struct('x', e.x1, 'y', e.y1), named_struct('x', e.x2, 'y', e.y2)"
    segments = shapes.select(key, explode(geometry.edges()).alias("e")).selectExpr(
        key,
        "named_struct('x', e.x1, 'y', e.y1) AS vertex",
        f"least({endpoints}) AS low",
        f"greatest({endpoints}) AS high",
    )
    # Represent each vertex as a zero-length segment so that one join finds both shared vertices and shared segments.
    all_segments = segments.selectExpr(
        key,
        "stack(2, vertex.x, vertex.y, vertex.x, vertex.y, low.x, low.y, high.x, high.y) AS (x1, y1, x2, y2)",
    )
    join_keys = ["x1", "y1", "x2", "y2"]
    lookup = LookupTable.of(all_segments.distinct().toDF("b", *join_keys))
    shared_segments = lookup.join(
        lookup.table.toDF("a", *join_keys), join_keys, condition=expr("a < b")
    )
    return shared_segments.groupBy("a", "b").agg(
        expr("count_if(x1 = x2 AND y1 = y2) AS shared_vertices"),
        expr("sum(hypot(x2 - x1, y2 - y1)) AS shared_length"),
    )


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each pair in both directions, as ``(a, b)`` and ``(b, a)``."""
    return pairs.selectExpr(f"stack(2, a, b, b, a) AS ({source_col}, {target_col})")


def simplify_shapes(shapes: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Simplify the ``rings`` of each ``key`` that has a shape, keeping shared borders identical.

    Junction vertices are always retained. Between junctions, each ring selects the vertices it needs to stay within
    ``tolerance`` of its original outline (Douglas and Peucker, 1973). A vertex selected by any ring is retained in
    all rings, so both sides of a border end up with the same vertices. A simplified segment that would cross any ring
    or move to its other side is then split until it no longer does (Saalfeld, 1999).
    """
    rings = repartition_evenly(shapes.select(key, "rings"), key).selectExpr(
        key, "posexplode(rings) AS (ring_no, ring)"
    )
    exploded = rings.selectExpr(key, "ring_no", "posexplode(ring) AS (place, vertex)")
    vertices = exploded.select(key, "ring_no", "place", "vertex.*")

    def build_outlines(pinned_vertices: DataFrame) -> DataFrame:
        flagged = lookup_join(
            vertices,
            pinned_vertices.withColumn("pinned", lit(True)),
            ["x", "y"],
            "left",
        )
        outline_agg = expr(
            "sort_array(collect_list(struct(place, x, y, pinned IS NOT NULL AS pinned))) AS outline"
        )
        return repartition_evenly(flagged, key).groupBy(key, "ring_no").agg(outline_agg)

    retained = build_outlines(_find_junctions(shapes)).select(
        inline(_select_retained_vertices(tolerance, col("outline")))
    )
    while True:
        retained = store(retained.distinct(), "vertices")
        outlines = materialize(build_outlines(retained))
        split_vertices = materialize(_find_topology_split_vertices(outlines, retained))
        if split_vertices.isEmpty():
            break
        retained = retained.union(split_vertices)
    ring_sql = "transform(filter(outline, v -> v.pinned), v -> named_struct('x', v.x, 'y', v.y)) AS ring"
    return outlines.groupBy(key).agg(
        expr(f"sort_array(collect_list(struct(ring_no, {ring_sql}))).ring AS rings")
    )


def _find_topology_split_vertices(
    outlines: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return the farthest dropped vertex of each simplified segment that has a topology conflict.

    A conflict is a ``retained`` vertex, other than the segment's endpoints, that lies between the segment and the
    original outline. Simplified rings can only cross or change sides where there is such a vertex.
    """
    pinned = outlines.selectExpr(
        "outline", "filter(outline, v -> v.pinned).place AS pins"
    )
    spans = pinned.selectExpr(
        "outline",
        "inline(arrays_zip(pins, slice(pins, 2, size(pins)))) AS (first, last)",
    )
    span_polygons = spans.where("last > first + 1").selectExpr(
        "array(array_append(slice(outline, first + 1, last - first + 1), outline[first])) AS rings",
        "slice(outline, first + 2, last - first - 1) AS skipped",
        "struct(outline[first].x AS x1, outline[first].y AS y1, outline[last].x AS x2, outline[last].y AS y2) AS cut",
    )
    index = BoxIndex.build(materialize(span_polygons.withColumns(geometry.bounds())))
    is_not_endpoint = expr(
        "(x != cut.x1 OR y != cut.y1) AND (x != cut.x2 OR y != cut.y2)"
    )
    conflicts = index.join(retained, is_not_endpoint).where(geometry.covers())
    skipped = (
        conflicts.select("cut", "skipped").distinct().select("*", inline("skipped"))
    )
    farthest = F.max(struct(geometry.distance_to_edge("cut"), "x", "y")).alias(
        "farthest"
    )
    return (
        skipped.groupBy("cut", col("skipped")[0])
        .agg(farthest)
        .select("farthest.x", "farthest.y")
    )


def _chunk_outlines(shapes: DataFrame, margin: float) -> DataFrame:
    """Split each outline into chunks of consecutive edges, each with its bounding box expanded by ``margin``."""
    outlines = shapes.where(geometry.has_shape()).withColumn("edges", geometry.edges())
    chunk_starts = outlines.selectExpr(
        "*", f"explode(sequence(1, size(edges), {_EDGES_PER_CHUNK})) AS start"
    )
    chunks = chunk_starts.withColumn(
        "stretch", F.slice("edges", "start", _EDGES_PER_CHUNK)
    )
    bbox_exprs = (
        f"array_{bound}(concat(stretch.{axis}1, stretch.{axis}2)) {sign} {margin!r}D AS {axis}_{bound}"
        for bound, sign in (("min", "-"), ("max", "+"))
        for axis in "xy"
    )
    return chunks.selectExpr("* EXCEPT (rings, edges, start)", *bbox_exprs)


def _find_junctions(shapes: DataFrame) -> DataFrame:
    """Return the vertices that have more than two distinct neighbours."""
    edges = shapes.select(inline(geometry.edges())).where("x1 != x2 OR y1 != y2")
    adjacency = edges.selectExpr(
        "stack(2, x1, y1, x2, y2, x2, y2, x1, y1) AS (x, y, to_x, to_y)"
    ).distinct()
    return adjacency.groupBy("x", "y").count().where("count > 2").select("x", "y")


def _select_retained_vertices(tolerance: float, outline: Column) -> Column:
    @arrow_udf("array<struct<x:double,y:double>>")
    def select_vertices(outlines: pa.Array) -> pa.Array:
        vertices = outlines.flatten()
        xy = points_to_numpy(vertices)
        pinned = vertices.field("pinned").to_numpy(zero_copy_only=False)
        offsets = np.cumsum(outlines.value_lengths().to_numpy())[:-1]
        masks = [
            _simplify_ring(*ring, tolerance)
            for ring in zip(np.split(xy, offsets), np.split(pinned, offsets))
        ]
        return make_list_array(
            [mask.sum() for mask in masks], numpy_to_points(xy[np.concatenate(masks)])
        )

    return select_vertices(outline)


def _simplify_ring(xy: np.ndarray, pinned: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a mask of the vertices to keep in a closed ring, reducing the tolerance so small rings don't collapse."""
    original_area = _ring_area(xy)
    for divisor in (1, 4, 16, 64):
        keep = _douglas_peucker(xy, pinned, tolerance / divisor)
        if abs(_ring_area(xy[keep]) - original_area) < _MAX_AREA_CHANGE * abs(
            original_area
        ):
            return keep
    return np.ones(len(xy), bool)


def _douglas_peucker(
    xy: np.ndarray, pinned: np.ndarray, tolerance: float
) -> np.ndarray:
    """Build a mask of vertices to keep, adding each segment's farthest vertex until all are within ``tolerance``."""
    keep = pinned.copy()
    keep[[0, -1]] = True
    while True:
        anchors = np.flatnonzero(keep)
        span = np.cumsum(keep[:-1]) - 1
        offset = xy[:-1] - xy[anchors[span]]
        chord = np.diff(xy[anchors], axis=0)[span]
        length_sq = (chord * chord).sum(axis=1)
        t = np.divide(
            (offset * chord).sum(axis=1),
            length_sq,
            out=np.zeros(len(span)),
            where=length_sq > 0,
        ).clip(0, 1)
        distance = np.hypot(*(offset - t[:, None] * chord).T)
        farthest = (distance > tolerance) & (
            distance == np.maximum.reduceat(distance, anchors[:-1])[span]
        )
        if not farthest.any():
            return keep
        keep[:-1] |= farthest


def _ring_area(xy: np.ndarray) -> float:
    x, y = (xy - xy[0]).T
    return (np.dot(x[1:], y[:-1]) - np.dot(x[:-1], y[1:])) / 2
