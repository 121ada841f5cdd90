"""Planar geometry on plain structs and arrays.

A point is ``struct<x, y>``. A shape is a flat list of closed rings, shells clockwise and holes
anticlockwise. An edge is ``struct<x1, y1, x2, y2>``. The ``*_sql`` functions take and return SQL expression
strings, so the DataFrame API and the registered SQL functions share one implementation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_sql(x: str, y: str) -> str:
    """Build SQL for a point struct, which is null unless both coordinates are finite."""
    both_finite = f"abs({x}) < double('inf') AND abs({y}) < double('inf')"
    return f"CASE WHEN {both_finite} THEN named_struct('x', {x}, 'y', {y}) END"


def edges_sql(rings: str) -> str:
    """Build SQL for the edges of all rings, preserving ring orientation."""
    edge = "named_struct('x1', ring[i].x, 'y1', ring[i].y, 'x2', head.x, 'y2', head.y)"
    return f"flatten(transform({rings}, ring -> transform(slice(ring, 2, size(ring)), (head, i) -> {edge})))"


def bounds_sql(vertices: str) -> dict[str, str]:
    """Build SQL for the bounding box of an array of points, keyed by column name."""
    return {
        "x_min": f"array_min({vertices}.x)",
        "y_min": f"array_min({vertices}.y)",
        "x_max": f"array_max({vertices}.x)",
        "y_max": f"array_max({vertices}.y)",
    }


def edges_cover_sql(edges: str, x: str, y: str) -> str:
    """Build SQL for a ray-casting test: true if the point is on an edge or a rightward ray has an odd crossing count.

    Edges must be oriented upward (``y1 <= y2``), so adjacent shapes evaluate a shared edge identically. The
    accumulator counts crossings and stays at -1 once the point is found on an edge. No division is used.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    return f"""aggregate({edges}, 0, (crossed, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR crossed < 0 OR ({x} > e.x1 AND {x} > e.x2) THEN crossed
        WHEN ({x} < e.x1 AND {x} < e.x2) OR {cross_product} > 0 THEN if({y} < e.y2, crossed + 1, crossed)
        WHEN {cross_product} = 0 THEN -1
        ELSE crossed END, crossed -> crossed % 2 != 0)"""


def covers_sql(rings: str, x: str, y: str) -> str:
    """Build SQL for an even-odd point-in-polygon test, boundary included. Null shapes and points return false."""
    forward_edge = (
        "named_struct('x1', ring[i - 1].x, 'y1', ring[i - 1].y, 'x2', v.x, 'y2', v.y)"
    )
    reversed_edge = (
        "named_struct('x1', v.x, 'y1', v.y, 'x2', ring[i - 1].x, 'y2', ring[i - 1].y)"
    )
    edge_at_y = f"if((v.y - {y}) * (get(ring, i - 1).y - {y}) <= 0, if(v.y < ring[i - 1].y, {reversed_edge}, {forward_edge}), NULL)"
    ring_edges = f"filter(transform(ring, (v, i) -> {edge_at_y}), e -> e IS NOT NULL)"
    candidate_edges = f"flatten(transform({rings}, ring -> {ring_edges}))"
    return f"coalesce({edges_cover_sql(candidate_edges, x, y)}, false)"


def area_sql(rings: str) -> str:
    """Build SQL for the area of a shape (shells minus holes), or 0 for a null shape.

    Y coordinates are relative to the first vertex, which preserves precision for small shapes far from the origin.
    """
    base_y = f"{rings}[0][0].y"
    trapezoid_area = f"(e.x2 - e.x1) * ((e.y1 - {base_y}) + (e.y2 - {base_y})) / 2"
    return f"coalesce(aggregate({edges_sql(rings)}, 0D, (total, e) -> total + {trapezoid_area}), 0D)"


def make_point(x: str = "x", y: str = "y") -> Column:
    """Build a point from two double columns. Returns null unless both are finite."""
    return F.expr(point_sql(x, y))


def covers(rings: str = "rings", x: str = "x", y: str = "y") -> Column:
    """Check whether the point lies on a ring or inside an odd number of rings. Null shapes return false."""
    return F.expr(covers_sql(rings, x, y))


def edges(rings: str = "rings") -> Column:
    """Return the directed edges of a shape."""
    return F.expr(edges_sql(rings))


def bounds(rings: str = "rings") -> dict[str, Column]:
    """Return a shape's ``x_min``, ``y_min``, ``x_max`` and ``y_max`` as a mapping for ``withColumns``."""
    return {
        name: F.expr(expr) for name, expr in bounds_sql(f"flatten({rings})").items()
    }


def has_shape(rings: str = "rings") -> Column:
    """Return false for a null shape, meaning a null or empty list of rings."""
    return F.expr(f"coalesce(array_size({rings}), 0) > 0")


def area(rings: str = "rings") -> Column:
    """Return the signed planar area of a shape. Clockwise rings are positive."""
    return F.expr(area_sql(rings))


def perimeter(rings: str = "rings") -> Column:
    """Return the total planar length of all rings."""
    return F.expr(
        f"aggregate({edges_sql(rings)}, 0D, (total, e) -> total + hypot(e.x2 - e.x1, e.y2 - e.y1))"
    )


def ring_count(rings: str = "rings") -> Column:
    """Return the number of rings, or 0 for a null shape."""
    return F.expr(f"coalesce(array_size({rings}), 0)")


def vertex_count(rings: str = "rings") -> Column:
    """Return the number of vertices, including closing vertices, or 0 for a null shape."""
    return F.expr(f"coalesce(array_size(flatten({rings})), 0)")


def distance_to_edge(edge: str, x: str = "x", y: str = "y") -> Column:
    """Return the planar distance from a point to the closest point on an edge."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    fraction = f"least(1D, greatest(0D, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return F.expr(
        f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"
    )
