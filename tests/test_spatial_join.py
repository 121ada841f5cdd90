"""Tests for the point-in-polygon join against an exact brute-force reference."""

import math
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter import limits
from blotter.operators.grid import join_overlapping_boxes
from blotter.operators.spatial_join import ShapeIndex, spatial_join, tag_with_zone
from blotter.schema import RINGS_TYPE
from blotter.session import overridden
from tests.support.plain_geometry import covers, rectangle, star
from tests.support.tables import assert_same_rows, make_df, get_physical_plan

SHAPE_SCHEMA = f"shape_id bigint, rings {RINGS_TYPE}"
POINT_SCHEMA = "x double, y double"

# A spacing of 0.25 puts many points exactly on vertices, edges, and cell and patch boundaries.
GRID_POINTS = [
    (column / 4, row / 4) for column in range(-34, 35) for row in range(-34, 35)
]


def snap_to_grid(ring):
    return [(round(4 * x) / 4, round(4 * y) / 4) for x, y in ring]


def brute_force_join(points, shapes):
    return [
        (x, y, shape_id)
        for x, y in points
        for shape_id, shape in enumerate(shapes)
        if covers(shape, x, y)
    ]


@pytest.fixture(scope="module")
def varied():
    rng = random.Random(1)
    comb_ring = (
        [(-8.0, -8.0)]
        + [
            (step / 2 - 8 + end / 2, -7.0 + 6 * (step % 2))
            for step in range(32)
            for end in (0, 1)
        ]
        + [(8.0, -8.0), (-8.0, -8.0)]
    )
    shapes = [
        [rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)[::-1], rectangle(1.5, 1.5, 2, 2)],
        [rectangle(4, 0, 8, 4)],
        [
            snap_to_grid(star(0, 0, [rng.uniform(6, 8) for _ in range(90)])),
            snap_to_grid(star(0, 0, [2, 3] * 8))[::-1],
        ],
        [
            star(
                -1.1,
                0.3,
                [5 + math.sin(step / 9) + rng.random() / 20 for step in range(700)],
            )
        ],
        [comb_ring],
        [rectangle(-900, -900, -6, 900)],
        None,
        [],
    ]
    return shapes, brute_force_join(GRID_POINTS, shapes)


@pytest.mark.parametrize("cell_size", [None, 0.25, 3, 4000])
def test_spatial_join_matches_brute_force_for_any_cell_size(spark, varied, cell_size):
    shapes, expected = varied
    assert_same_rows(
        spatial_join(
            make_df(spark, GRID_POINTS, POINT_SCHEMA),
            make_df(spark, enumerate(shapes), SHAPE_SCHEMA),
            cell_size,
        ),
        expected,
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.integers(2, 32), min_size=12, max_size=80), min_size=4, max_size=4
    )
)
def test_spatial_join_matches_brute_force_for_generated_polygons(spark, polygon_radii):
    shapes = [
        [snap_to_grid(star(0, 0, [radius / 4 for radius in radii]))]
        for radii in polygon_radii
    ]
    joined_df = spatial_join(
        make_df(spark, GRID_POINTS, POINT_SCHEMA),
        make_df(spark, enumerate(shapes), SHAPE_SCHEMA),
    )
    assert_same_rows(joined_df, brute_force_join(GRID_POINTS, shapes))


def test_shuffle_join_preserves_duplicate_points(spark, varied, as_if_huge):
    shapes, expected = varied
    joined_df = spatial_join(
        make_df(spark, GRID_POINTS + [(4.0, 2.0)] * 2500, POINT_SCHEMA),
        make_df(spark, enumerate(shapes), SHAPE_SCHEMA),
    )
    assert_same_rows(
        joined_df, expected + brute_force_join([(4.0, 2.0)], shapes) * 2500
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "_row_part" in get_physical_plan(joined_df)


def test_large_layer_is_pruned_to_occupied_cells_and_broadcast(spark):
    shapes = [[rectangle(2 * i, 0, 2 * i + 2, 2)] for i in range(500)]
    with overridden(spark, {limits.BROADCAST_BYTES_KEY: "20000"}):
        index = ShapeIndex.build(make_df(spark, enumerate(shapes), SHAPE_SCHEMA))
        joined_df = index.join(make_df(spark, GRID_POINTS, POINT_SCHEMA))
        assert (
            not index.cells.fits_broadcast
            and "SortMergeJoin" not in get_physical_plan(joined_df)
        )
    assert_same_rows(joined_df, brute_force_join(GRID_POINTS, shapes[:5]))


@pytest.mark.parametrize("cell_size", [None, 0.03, 2])
def test_index_for_points_prunes_distant_shapes_without_losing_matches(
    spark, as_if_huge, cell_size
):
    rng = random.Random(2)
    squares = [
        (rng.randint(-160, 160) / 4, rng.randint(-16, 16) / 4, 2 ** rng.randint(-2, 2))
        for _ in range(900)
    ]
    shapes = [[rectangle(x, y, x + side, y + side)] for x, y, side in squares] + [
        [rectangle(-500, -500, -1, -1)]
    ]
    points = [(x, y) for x, y in GRID_POINTS if max(abs(x), abs(y)) <= 1]
    points_df = make_df(
        spark, [*points, (None, 0.0), (math.nan, 0.0), (-math.inf, 1e300)], POINT_SCHEMA
    )
    index = ShapeIndex.build(
        make_df(spark, enumerate(shapes), SHAPE_SCHEMA), cell_size, for_points=points_df
    )
    assert index.cells.table.select("shape_id").distinct().count() < len(shapes) / 3
    assert_same_rows(index.join(points_df), brute_force_join(points, shapes))


@pytest.mark.parametrize("cell_size", [0.25, 4000])
def test_left_join_returns_each_unmatched_point_once(spark, varied, cell_size):
    shapes, expected = varied
    invalid_points = [(None, 1.0), (math.nan, 1.0), (1.0, -math.inf), (1e300, 1e300)]
    matched = {row[:2] for row in expected}
    index = ShapeIndex.build(make_df(spark, enumerate(shapes), SHAPE_SCHEMA), cell_size)
    unmatched = [
        (*point, None) for point in GRID_POINTS + invalid_points if point not in matched
    ]
    assert_same_rows(
        index.left_join(make_df(spark, GRID_POINTS + invalid_points, POINT_SCHEMA)),
        expected + unmatched,
    )


def test_index_adds_grid_level_for_sizable_minority_of_small_shapes(spark):
    shapes = [[rectangle(0, 0, side, side)] for side in [0.001] * 40 + [1] * 60]
    assert ShapeIndex.build(
        make_df(spark, enumerate(shapes), SHAPE_SCHEMA)
    ).grid.sizes == (2**-7, 1)


def test_spatial_join_is_empty_when_all_geometries_are_null(spark):
    assert spatial_join(
        make_df(spark, GRID_POINTS, POINT_SCHEMA),
        make_df(spark, [(1, None)], SHAPE_SCHEMA),
    ).isEmpty()


def test_tag_with_zone_avoids_shuffle_and_python_udfs(spark, small):
    incidents_df, zones_df = (
        spark.read.parquet(f"{small.path}/{name}.parquet")
        for name in ("incidents", "zones")
    )
    plan = get_physical_plan(tag_with_zone(incidents_df.select("x", "y"), zones_df))
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "Python", "Arrow", "NestedLoop")
    )


def test_spatial_join_uses_whole_stage_codegen(spark, varied):
    shapes, _ = varied
    joined_df = spatial_join(
        make_df(spark, GRID_POINTS, POINT_SCHEMA),
        make_df(spark, enumerate(shapes), SHAPE_SCHEMA),
    )
    joined_df.collect()
    assert re.search(r"\*\(\d+\) BroadcastHashJoin", get_physical_plan(joined_df))


def test_box_join_matches_mixed_size_boxes_once_within_join_key(spark, any_size):
    rng, boxes = random.Random(2), []
    for box_id in range(300):
        x = rng.random()
        y = rng.random()
        side = rng.choice([0, 0.0001, 0.0001, 0.05, 3])
        boxes.append((box_id, box_id % 2, x, y, x + side, y + side))
    bounds_schema = "x_min double, y_min double, x_max double, y_max double"
    left_df, right_df = (
        make_df(spark, boxes, f"{name} int, kind int, {bounds_schema}") for name in "ab"
    )
    expected = [
        (a[0], b[0])
        for a in boxes
        for b in boxes
        if a[1] == b[1]
        and a[2] <= b[4]
        and b[2] <= a[4]
        and a[3] <= b[5]
        and b[3] <= a[5]
    ]
    assert_same_rows(
        join_overlapping_boxes(left_df, right_df, ["kind"]).select("a", "b"), expected
    )
