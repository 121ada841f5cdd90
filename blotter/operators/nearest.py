"""Exact k-nearest-neighbour search by great-circle distance, with no distance limit.

Candidates are counted in a hierarchical voxel grid. The smallest voxel around a point with enough candidates bounds
its search radius, and one join then fetches the voxels within that radius. Where this would compare distant points
with large, dense clusters, the voxels are first subdivided and pruned until few comparisons remain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from blotter import limits
from blotter.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    great_circle_m,
    to_ecef_coordinates,
)
from blotter.operators.joins import LookupTable, repartition_evenly
from blotter.operators.proximity import (
    BOX,
    POINT,
    prefix_neighbour_columns,
    bbox_aggregates,
    squared_distance_sql,
    explode_to_cells_in_radius,
)
from blotter.workspace import materialize, materialize_with_totals

# A voxel at level n has sides of 2**n metres. A single top-level voxel contains the whole earth.
_FINEST, _TOP = 4, 24
_LEVELS_PER_SPLIT = 2
_VOXEL_SIDE_SQL = "shiftleft(1, _level)"
_VOXEL_IN_RADIUS_SQL = f"{squared_distance_sql(POINT, BOX)} <= _reach * _reach"
_VOXEL_KEYS = ("_level", "_sx", "_sy", "_sz")

# Pad bounds by a millimetre so rounding errors can't exclude a neighbour.
_TOLERANCE_M = 0.001

# Thresholds on candidates per voxel: the first triggers a split, the second tightens the search radius.
_COMPARISONS_PER_CUBE = 256
_PAIRS_WORTH_SORTING = 24


def find_nearest_neighbours(
    points: DataFrame, candidates: DataFrame, count: int, candidate_id: str
) -> DataFrame:
    """Pair each point with its ``count`` nearest candidates, or with all of them if there are fewer.

    Both inputs must have valid ``x`` and ``y``, and the points must be distinct. The result has the point columns,
    the candidate columns prefixed with ``near_``, ``distance_m`` and the 1-based rank ``nearness``. Ties are broken
    by ascending ``candidate_id``.
    """
    rank_at_location = row_number().over(
        Window.partitionBy("x", "y").orderBy(candidate_id)
    )
    eligible = (
        candidates.withColumn("_place", rank_at_location)
        .where(col("_place") <= count)
        .drop("_place")
    )
    voxel_members = _explode_to_voxels(materialize(_with_shifted_coordinates(eligible)))
    voxels = LookupTable.of(
        voxel_members.groupBy(*_VOXEL_KEYS).agg(
            F.count("*").alias("_members"), *bbox_aggregates()
        )
    )

    query_points = _with_shifted_coordinates(points)
    frontier, pairs_per_voxel = _refine_frontier(
        _init_frontier(query_points, voxels, count), voxels, count
    )
    frontier_members = voxel_members.join(
        frontier.select(*_VOXEL_KEYS).distinct(), list(_VOXEL_KEYS), "left_semi"
    )
    candidate_lookup = LookupTable.of(
        prefix_neighbour_columns(frontier_members, _VOXEL_KEYS)
    )
    if pairs_per_voxel > _PAIRS_WORTH_SORTING:
        frontier = materialize(
            _tightened(frontier, candidate_lookup, count, candidate_id)
        )
    pairs = _join_candidates_in_radius(frontier, candidate_lookup)

    neighbour_cols = [f"near_{name}" for name in candidates.columns]
    distance = great_circle_m("x", "y", "near_x", "near_y")
    with_distances = pairs.select(
        *points.columns, *neighbour_cols, distance.alias("distance_m")
    )
    distance_rank = row_number().over(
        Window.partitionBy("x", "y").orderBy("distance_m", f"near_{candidate_id}")
    )
    return with_distances.withColumn("nearness", distance_rank).where(
        col("nearness") <= count
    )


def _with_shifted_coordinates(points: DataFrame) -> DataFrame:
    """Add ECEF coordinates, offset by the earth's radius to make them non-negative."""
    return points.withColumns(
        {axis: value + EARTH_RADIUS_M for axis, value in to_ecef_coordinates().items()}
    )


def _explode_to_voxels(points: DataFrame) -> DataFrame:
    """Return one row per point and level, with the key of the containing voxel."""
    with_levels = points.selectExpr(
        "*", f"explode(sequence({_FINEST}, {_TOP})) AS _level"
    )
    return with_levels.selectExpr(
        "*", *(f"floor({axis} / {_VOXEL_SIDE_SQL}) AS _{axis}" for axis in AXES)
    )


def _radius_upper_bound_sql(count: int) -> str:
    """Build SQL for the distance to the farthest corner of a voxel's bounding box.

    The result is null unless the voxel has at least ``count`` candidates or is at the top level.
    """
    max_squared_distance = " + ".join(
        f"pow(greatest({axis} - low_{axis}, high_{axis} - {axis}), 2)" for axis in AXES
    )
    return f"CASE WHEN _members >= {int(count)} OR _level = {_TOP} THEN sqrt({max_squared_distance}) + {_TOLERANCE_M}D END"


def _join_voxels_in_radius(probes: DataFrame, cubes: LookupTable) -> DataFrame:
    return cubes.join(probes, _VOXEL_KEYS, condition=expr(_VOXEL_IN_RADIUS_SQL))


def _init_frontier(points: DataFrame, cubes: LookupTable, count: int) -> DataFrame:
    """Find each point's search radius (``_reach``) and the similarly sized voxels that may contain its neighbours."""
    containing_voxels = cubes.join(
        _explode_to_voxels(repartition_evenly(points, "x", "y")), _VOXEL_KEYS
    )
    with_radius = containing_voxels.groupBy(*points.columns).agg(
        expr(f"min({_radius_upper_bound_sql(count)}) AS _reach")
    )
    level_sql = f"int(least({_TOP}, greatest({_FINEST}, ceil(log2(2 * _reach)))))"
    with_level = repartition_evenly(with_radius, "x", "y").selectExpr(
        "*", f"{level_sql} AS _level"
    )
    return _join_voxels_in_radius(
        explode_to_cells_in_radius(with_level, AXES, "_reach", _VOXEL_SIDE_SQL), cubes
    )


def _refine_frontier(
    frontier: DataFrame, cubes: LookupTable, count: int
) -> tuple[DataFrame, float]:
    """Split dense voxels and tighten search radii until comparisons are within budget and no voxel is oversized.

    Returns the refined frontier and its mean number of candidates per voxel.
    """
    rows_per_task = limits.get_rows_per_task(frontier.sparkSession)
    should_split = expr(
        f"_members > {_COMPARISONS_PER_CUBE} AND _level >= {_FINEST + _LEVELS_PER_SPLIT}"
    )
    comparisons = when(should_split, col("_members"))
    metrics = {
        "cubes": F.count("*"),
        "mean": avg("_members"),
        "work": F.sum(comparisons),
        "most": F.max(comparisons),
    }
    while True:
        frontier, totals = materialize_with_totals(frontier, **metrics)
        max_comparisons = max(rows_per_task, _COMPARISONS_PER_CUBE * totals["cubes"])
        if totals["work"] is None or (
            totals["work"] <= max_comparisons and totals["most"] <= rows_per_task
        ):
            return frontier, totals["mean"] or 0
        frontier = frontier.where(~should_split).unionByName(
            _split_voxels(frontier.where(should_split), cubes, count)
        )


def _join_candidates_in_radius(frontier: DataFrame, partners: LookupTable) -> DataFrame:
    return partners.join(
        frontier,
        _VOXEL_KEYS,
        condition=expr(f"{squared_distance_sql()} <= _reach * _reach"),
    )


def _tightened(
    frontier: DataFrame, partners: LookupTable, count: int, candidate_id: str
) -> DataFrame:
    """Tighten each point's search radius with an aggregation, which is much cheaper than sorting all candidates.

    Candidates are hashed into ``count`` buckets. A radius covering the nearest in each contains at least ``count``.
    """
    bucket = pmod(xxhash64(f"near_{candidate_id}"), lit(count))
    squared_distance = expr(squared_distance_sql())
    bucket_minima = (
        F.min(when(bucket == bucket_id, squared_distance).otherwise(math.inf))
        for bucket_id in range(count)
    )
    bound = sqrt(array_max(array(*bucket_minima))) + _TOLERANCE_M
    bounds = (
        _join_candidates_in_radius(frontier, partners)
        .groupBy("x", "y")
        .agg(bound.alias("_bound"))
    )
    bounded = frontier.join(bounds, ["x", "y"]).withColumn(
        "_reach", least("_reach", "_bound")
    )
    return bounded.where(_VOXEL_IN_RADIUS_SQL).drop("_bound")


def _split_voxels(frontier: DataFrame, cubes: LookupTable, count: int) -> DataFrame:
    """Replace each voxel with its non-empty children that are still within the search radius."""
    splits_per_axis = 2**_LEVELS_PER_SPLIT
    children = frontier.drop(
        *(name for name in cubes.table.columns if name not in _VOXEL_KEYS)
    )
    for index_col in _VOXEL_KEYS[1:]:
        first_child = col(index_col) * splits_per_axis
        children = children.withColumn(
            index_col, explode(sequence(first_child, first_child + splits_per_axis - 1))
        )
    occupied = _join_voxels_in_radius(
        children.withColumn("_level", col("_level") - _LEVELS_PER_SPLIT), cubes
    )
    tightest_bound = F.min(expr(_radius_upper_bound_sql(count))).over(
        Window.partitionBy("x", "y")
    )
    return occupied.withColumn("_reach", least("_reach", tightest_bound)).where(
        _VOXEL_IN_RADIUS_SQL
    )
