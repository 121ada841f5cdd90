"""Intersection areas between the polygons of two layers.

A polygon is the signed sum of the regions below its edges. Multiplying two such sums shows that the intersection
area is -1/2 times the sum, over pairs of edges, of the area between them, signed by their directions. This is a
plain aggregation with no polygon clipping, so holes, islands and shared borders need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least

from blotter.functions import geometry
from blotter.operators.grid import BOX_COLUMNS, join_overlapping_boxes
from blotter.operators.joins import LookupTable, repartition_evenly

_EDGE_PAIRS_PER_SLAB = 1024


def compute_overlap_areas(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str
) -> DataFrame:
    """Return both ids and the planar ``overlap_area`` for each pair of polygons whose bounding boxes overlap.

    Polygons that only touch or are disjoint have an area of zero, up to rounding error.
    """
    left, right = (
        layer.where(geometry.has_shape()).withColumns(geometry.bounds())
        for layer in (left, right)
    )
    pairs = join_overlapping_boxes(
        left.select(left_id, geometry.vertex_count().alias("first_size"), *BOX_COLUMNS),
        right.select(
            right_id, geometry.vertex_count().alias("second_size"), *BOX_COLUMNS
        ),
    )
    slab_count_sql = (
        f"ceil(sqrt(1D * first_size * second_size / {_EDGE_PAIRS_PER_SLAB})) AS slabs"
    )
    pairs = pairs.where("x_min < x_max AND y_min < y_max").selectExpr(
        left_id, right_id, "x_min", "x_max", slab_count_sql
    )
    pairs, slab_keys = LookupTable.of(pairs), [
        left_id,
        right_id,
        "slab_west",
        "slab_east",
    ]
    left_edges, right_edges = (
        repartition_evenly(
            _explode_edges_to_slabs(layer, key, pairs).select(
                *slab_keys, col("edge").alias(name)
            ),
            *slab_keys,
        )
        for layer, key, name in ((left, left_id, "e"), (right, right_id, "f"))
    )
    edge_pairs = _find_x_overlapping_edges(
        left_edges.join(right_edges.hint("merge"), slab_keys)
    )
    with_gaps = edge_pairs.selectExpr(
        "*",
        *(
            f"{_height('e', endpoint)} - {_height('f', endpoint)} AS {endpoint}_gap"
            for endpoint in ("west", "east")
        ),
    )
    mean_gap_sql = """CASE WHEN west_gap * east_gap >= 0 THEN abs(west_gap + east_gap) / 2
        ELSE (west_gap * west_gap + east_gap * east_gap) / (2 * abs(west_gap - east_gap)) END"""
    signed_area_sql = (
        f"signum(e.x2 - e.x1) * signum(f.x2 - f.x1) * (east - west) * {mean_gap_sql}"
    )
    return with_gaps.groupBy(left_id, right_id).agg(
        expr(f"-sum({signed_area_sql}) / 2 AS overlap_area")
    )


def _explode_edges_to_slabs(
    polygons: DataFrame, key: str, pairs: LookupTable
) -> DataFrame:
    """Return one row per ``edge``, polygon pair and slab that the edge intersects.

    The shared x-range of two complex polygons is split into vertical slabs to limit edge comparisons. An edge's
    slab index range is padded for rounding error; the exact slab boundaries filter out false matches later.
    """
    edges = polygons.select(key, explode(geometry.edges()).alias("edge")).where(
        "edge.x1 != edge.x2"
    )
    edge_x_min = "least(edge.x1, edge.x2)"
    edge_x_max = "greatest(edge.x1, edge.x2)"
    first_slab, last_slab = (
        f"floor(greatest(0, least(slabs - 1, ({endpoint} - x_min) / (x_max - x_min) * slabs {margin})))"
        for endpoint, margin in ((edge_x_min, "- 0.01"), (edge_x_max, "+ 0.01"))
    )
    joined = pairs.join(
        edges, [key], condition=expr(f"{edge_x_max} > x_min AND {edge_x_min} < x_max")
    )
    return joined.selectExpr(
        "*", f"explode(sequence({first_slab}, {last_slab})) AS slab"
    ).selectExpr(
        "*",
        "x_min + (x_max - x_min) * slab / slabs AS slab_west",
        "if(slab + 1 = slabs, x_max, x_min + (x_max - x_min) * (slab + 1) / slabs) AS slab_east",
    )


def _find_x_overlapping_edges(edge_pairs: DataFrame) -> DataFrame:
    """Keep edge pairs ``e``, ``f`` whose x-ranges overlap in the slab, adding the overlap as ``west`` and ``east``."""
    west = greatest("slab_west", least("e.x1", "e.x2"), least("f.x1", "f.x2"))
    east = least("slab_east", greatest("e.x1", "e.x2"), greatest("f.x1", "f.x2"))
    return edge_pairs.withColumns({"west": west, "east": east}).where("west < east")


def _height(edge: str, x: str) -> str:
    return f"({edge}.y1 + ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1) / ({edge}.x2 - {edge}.x1))"
