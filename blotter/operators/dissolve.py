"""Compute the planar union of all shapes that share a key.

Shells run clockwise and holes anticlockwise, so crossing an edge from left to right enters one shape. Edges are
summed with that sign, which cancels shared borders, and the rest are split at their intersections. An edge is then
on the union's boundary if no shape covers one of its sides.

An edge runs from its smaller endpoint ``a`` to ``b``, ordered by x and then y. Its ``weight`` is the number of shapes
on its right minus the number on its left. Every stage is a join or aggregation over edges, so keys may be arbitrarily
skewed. Only the final boundary, which is a single value in the result, is collected into one task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    isnull,
    monotonically_increasing_id,
    sort_array,
)

from blotter.functions import geometry
from blotter.operators.batches import points_to_numpy, make_list_array, numpy_to_points
from blotter.operators.components import connected_components
from blotter.operators.grid import cell_span_sql, in_box, join_overlapping_boxes
from blotter.operators.joins import lookup_join, repartition_evenly
from blotter.schema import RINGS_TYPE
from blotter.workspace import materialize, store

Point = tuple[float, float]

# Rounding can't flip the sign of a difference of two products if it exceeds this fraction of their summed magnitudes
# (Shewchuk, "Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric Predicates", 1997).
_ROUNDING_ERROR_BOUND = 3.4e-16


def dissolve(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key`` whose shapes have non-zero area, with the ``rings`` of their union.

    Internal borders are removed, overlaps are merged, and holes are filled where another shape covers them. No
    boundary vertex is moved or dropped; new ones are added where borders cross. Rings may touch each other at a
    point, but never cross or touch themselves. Shells run clockwise and holes anticlockwise.
    """
    edges = shapes.where(col(key).isNotNull()).select(
        col(key).alias("owner"), inline(geometry.edges())
    )
    endpoints = "struct(x1 AS x, y1 AS y) AS tail", "struct(x2 AS x, y2 AS y) AS head"
    boundary = _get_boundary_edges(
        _split_at_intersections(
            _cancel_opposing_edges(edges.selectExpr("owner", *endpoints, "1 AS weight"))
        )
    )
    grouped = (
        repartition_evenly(boundary, "owner")
        .groupBy("owner")
        .agg(F.expr("collect_list(struct(tail, head)) AS steps"))
    )
    return grouped.select(
        col("owner").alias(key), _build_rings(sort_array("steps")).alias("rings")
    )


def _cancel_opposing_edges(directed_edges: DataFrame) -> DataFrame:
    """Sum the signed weights of ``tail``-to-``head`` edges, drop those that cancel, and assign the rest an ``id``."""
    signed = directed_edges.where("tail != head").selectExpr(
        "owner",
        "least(tail, head) AS a",
        "greatest(tail, head) AS b",
        "if(tail < head, weight, -weight) AS weight",
    )
    net_edges = (
        signed.groupBy("owner", "a", "b")
        .agg(F.sum("weight").alias("weight"))
        .where("weight != 0")
    )
    return store(net_edges.withColumn("id", monotonically_increasing_id()), "edges")


def _split_at_intersections(edges: DataFrame) -> DataFrame:
    """Split edges until those with the same ``owner`` intersect only at their endpoints.

    Splits at existing vertices are applied first, so that partly shared borders cancel before a rounded intersection
    can create a sliver between them. Rounding may also introduce new intersections, which the next iteration finds.
    """
    while not (splits := materialize(_find_split_points(edges))).isEmpty():
        vertex_splits = splits.where("at_vertex")
        edges = _cancel_opposing_edges(
            _pieces(edges, splits if vertex_splits.isEmpty() else vertex_splits)
        )
    return edges


def _find_split_points(edges: DataFrame) -> DataFrame:
    """Find the interior ``points`` of each edge ``id`` where edges of the same owner end (``at_vertex``) or cross."""
    bbox_exprs = [
        f"{expr} AS {name}" for name, expr in geometry.bounds_sql("array(a, b)").items()
    ]
    left, right = (
        edges.selectExpr("owner", f"struct(id, a, b) AS {name}", *bbox_exprs)
        for name in "ef"
    )
    pairs = join_overlapping_boxes(left, right, ["owner"]).where("e.id < f.id")

    fraction = f"{_cross_product_sql('f', 'e.a')} / ({_cross_product_sql('f', 'e.a')} - {_cross_product_sql('f', 'e.b')})"
    x, y = (
        f"greatest({c}_min, least({c}_max, e.a.{c} + (e.b.{c} - e.a.{c}) * {fraction})) AS {c}"
        for c in "xy"
    )
    crosses = f"{_side('e', 'f.a')} * {_side('e', 'f.b')} < 0 AND {_side('f', 'e.a')} * {_side('f', 'e.b')} < 0"
    endpoint_checks = (("e", "f.a"), ("e", "f.b"), ("f", "e.a"), ("f", "e.b"))
    touches = ", ".join(
        f"{edge}, if({_side(edge, point)} = 0, {point}, NULL)"
        for edge, point in endpoint_checks
    )
    candidates = pairs.selectExpr(
        "*", f"if({crosses}, struct({x}, {y}), NULL) AS crossing"
    ).selectExpr("*", f"stack(6, e, crossing, f, crossing, {touches}) AS (edge, point)")
    interior = candidates.where(in_box("point.x", "point.y")).where(
        "point != edge.a AND point != edge.b"
    )
    return interior.groupBy("edge.id", isnull("crossing").alias("at_vertex")).agg(
        F.expr("collect_set(point) AS points")
    )


def _pieces(edges: DataFrame, splits: DataFrame) -> DataFrame:
    """Break each edge at its split points into weighted, directed segments."""
    sortable = "transform(points, p -> struct(p.x AS x, p.y * signum(b.y - a.y) AS rise, p AS point))"
    path_sql = f"if(points IS NULL, array(a, b), concat(array(a), sort_array({sortable}).point, array(b))) AS path"
    paths = lookup_join(edges, splits, ["id"], "left").selectExpr(
        "owner", "weight", path_sql
    )
    segments_sql = "transform(slice(path, 2, size(path)), (p, i) -> struct(path[i] AS tail, p AS head))"
    return paths.selectExpr("owner", "weight", f"inline({segments_sql})")


def _get_boundary_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with one uncovered side, directed from ``tail`` to ``head`` with the union on their right."""
    edges = materialize(_with_arc_id(edges))
    boundary_arcs = (
        _with_coverage_count(edges.where("id = arc"), edges)
        .where("least(cover, cover + weight) = 0")
        .select("arc")
    )
    boundary_edges = lookup_join(edges, boundary_arcs, ["arc"], "left_semi")
    return boundary_edges.selectExpr(
        "owner", "if(weight > 0, a, b) AS tail", "if(weight > 0, b, a) AS head"
    )


def _with_arc_id(edges: DataFrame) -> DataFrame:
    """Add ``arc``, the smallest edge id in each chain between junctions. An arc's edges separate the same two faces."""
    by_vertex = edges.selectExpr(
        "owner", "id", "explode(array(a, b)) AS vertex"
    ).groupBy("owner", "vertex")
    edge_pairs = by_vertex.agg(
        count("*").alias("edges"), F.min("id").alias("a"), F.max("id").alias("b")
    ).where("edges = 2")
    arcs = connected_components(edge_pairs).toDF("id", "arc")
    return lookup_join(edges, arcs, ["id"], "left").withColumn(
        "arc", coalesce("arc", "id")
    )


def _with_coverage_count(probes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each probe edge's ``arc`` and ``weight``, with the number of shapes on its left as ``cover``.

    The count is the total weight of the edges hit by a ray cast north from just past ``a``. Edges are bucketed into
    vertical slabs sized to their owner's mean edge width, so each ray is tested against few edges that it misses.
    """
    widths = edges.groupBy("owner").agg(F.expr("avg(b.x - a.x) AS width"))
    probes, edges = (lookup_join(df, widths, ["owner"]) for df in (probes, edges))
    rays = probes.selectExpr(
        "owner", "floor(a.x / width) AS slab", "arc", "weight", "a", "b"
    )
    slabs = edges.selectExpr(
        "owner",
        "struct(a, b, weight) AS f",
        f"explode({cell_span_sql('a.x', 'b.x', 'width')}) AS slab",
    )
    candidates = lookup_join(
        slabs, rays, ["owner", "slab"], condition=F.expr("f.a <= a AND a < f.b")
    )
    is_hit = f"if(f.a = a, {_cross_product_sql('f', 'b')}, {_cross_product_sql('f', 'a')}) < 0"
    return candidates.groupBy("arc", "weight").agg(
        F.expr(f"sum(if({is_hit}, f.weight, 0)) AS cover")
    )


def _cross_product_terms(edge: str, point: str) -> list[str]:
    return [
        f"({edge}.b.{u} - {edge}.a.{u}) * ({point}.{v} - {edge}.a.{v})"
        for u, v in ("xy", "yx")
    ]


def _cross_product_sql(edge: str, point: str) -> str:
    """Build SQL for twice the signed area of the edge-point triangle, positive if the point is left of the edge."""
    return f"({' - '.join(_cross_product_terms(edge, point))})"


def _side(edge: str, point: str) -> str:
    """Build SQL for the sign of :func:`_cross_product_sql`, or 0 if the point is collinear within rounding error."""
    magnitude = " + ".join(
        f"abs({product})" for product in _cross_product_terms(edge, point)
    )
    return f"if(abs({_cross_product_sql(edge, point)}) > {_ROUNDING_ERROR_BOUND!r}D * ({magnitude}), signum({_cross_product_sql(edge, point)}), 0D)"


def _build_rings(edges: Column) -> Column:
    @arrow_udf(RINGS_TYPE)
    def assemble_rings(outlines: pa.Array) -> pa.Array:
        shapes = []
        for outline in outlines:
            tails, heads = (
                map(tuple, points_to_numpy(outline.values.field(end)).tolist())
                for end in ("tail", "head")
            )
            shapes.append(
                [np.array(ring) for ring in _trace_rings(list(zip(tails, heads)))]
            )
        rings = [ring for shape in shapes for ring in shape]
        ring_array = make_list_array(
            [len(ring) for ring in rings], numpy_to_points(np.concatenate(rings))
        )
        return make_list_array([len(shape) for shape in shapes], ring_array)

    return assemble_rings(edges)


def _trace_rings(edges: list[tuple[Point, Point]]) -> Iterator[list[Point]]:
    """Traverse directed edges, taking the rightmost turn at junctions, and yield a ring at each revisited vertex."""
    successors = defaultdict(list)
    unvisited = set(edges)
    for tail, head in edges:
        successors[tail].append(head)
    for tail, head in edges:
        path = {tail: None}
        while (tail, head) in unvisited:
            unvisited.remove((tail, head))
            if head in path:
                ring = [head]
                while head in path:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[head] = None
            tail, head = head, _pick_rightmost_turn(tail, head, successors[head])


def _pick_rightmost_turn(tail: Point, head: Point, candidates: list[Point]) -> Point:
    def turn_angle(point: Point) -> float:
        dx = head[0] - tail[0]
        dy = head[1] - tail[1]
        next_dx = point[0] - head[0]
        next_dy = point[1] - head[1]
        return math.atan2(dx * next_dy - dy * next_dx, dx * next_dx + dy * next_dy)

    return candidates[0] if len(candidates) == 1 else min(candidates, key=turn_angle)
