"""Test the generic operators against reference implementations, with default limits and simulated large inputs."""

import itertools
import random
import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, desc, expr, lit, spark_partition_id

from blotter import limits
from blotter.operators import nearest
from blotter.operators.components import connected_components
from blotter.operators.hull import convex_hulls
from blotter.operators.incidents import (
    TILED_CELL_COLUMNS,
    explode_neighbours_for_grouping,
)
from blotter.operators.joins import LookupTable, has_hot_key, lookup_join
from blotter.operators.kmeans import kmeans
from blotter.operators.linkage import ProximityRule
from blotter.operators.nearest import find_nearest_neighbours
from blotter.operators.ordered import WHOLE_TABLE, OrderedGroups
from blotter.operators.overlay import compute_overlap_areas
from blotter.operators.proximity import PointIndex
from blotter.schema import RINGS_TYPE
from blotter.session import overridden
from tests.support import plain_geometry as plain
from tests.support.tables import (
    assert_same_rows,
    make_df,
    group_rows,
    get_physical_plan,
)

SKEWED_ROWS = [(["hot", None, f"k{i % 41}"][i % 3], i) for i in range(900)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = make_df(spark, SKEWED_ROWS, "key string, n bigint")
    lookup_df = make_df(
        spark,
        [("hot", 100), ("hot", 500), ("k5", 0), (None, 0), ("unused", 0)],
        "key string, least bigint",
    )
    expected = df.join(
        lookup_df, (df.key == lookup_df.key) & (df.n > lookup_df.least), how
    ).drop(lookup_df.key)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, expr("n > least")), expected.collect()
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, as_if_huge):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(df, spark.range(30_000).toDF("key"), ["key"])
        partition_counts = (
            joined.groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0).alias("hot"))
            .collect()
        )
    assert sum(row.hot for row in partition_counts) == 10_000
    assert max(row.hot for row in partition_counts) < 6_000


def test_lookup_join_spreads_lookup_side_hot_key_across_partitions(spark, as_if_huge):
    lookup_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS entry"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(spark.range(2).toDF("key"), lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partitions = group_rows(joined.collect(), lambda row: row.task).values()
    assert sorted(row.entry for rows in partitions for row in rows) == [
        0,
        1,
        *range(3, 30_000, 3),
    ]
    assert max(map(len, partitions)) < 5_000


def test_lookup_table_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    def make_wide_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "id", "array(named_struct('text', repeat('x', 1000))) AS nested"
        )

    with overridden(spark, {"spark.blotter.broadcastBytes": "50000"}):
        assert 100_000 < LookupTable.of(make_wide_df(100)).size_bytes < 120_000
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(spark.range(5), make_wide_df(10), ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(5), make_wide_df(100), ["id"])
        )


def test_detects_hot_keys(spark, as_if_huge):
    df = make_df(spark, SKEWED_ROWS, "key string, n bigint")
    assert has_hot_key(df, ["key"]) and not has_hot_key(df, ["n"])


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_and_lag_within_groups(spark, sliced):
    groups = OrderedGroups(("key",), sliced)
    df = make_df(spark, SKEWED_ROWS, "key string, n bigint")
    totals = groups.with_running_totals(df, [desc("n")], rank=lit(1), total=col("n"))
    result = groups.with_previous(totals, ["n"], before=expr("if(n % 2 = 0, n, NULL)"))
    expected = []
    for key, members in group_rows(SKEWED_ROWS, lambda row: row[0]).items():
        values = [n for _, n in members]
        lagged_values = [None] + [None if n % 2 else n for n in values]
        expected += [
            (key, n, len(values) - i, sum(values[i:]), lagged_values[i])
            for i, n in enumerate(values)
        ]
    assert_same_rows(result, expected)


def test_global_ranking_avoids_single_partition(spark):
    ranked = WHOLE_TABLE.with_running_totals(
        spark.range(1000), [desc("id")], rank=lit(1)
    )
    assert_same_rows(ranked, [(n, 1000 - n) for n in range(1000)])
    assert "SinglePartition" not in get_physical_plan(ranked)


def test_explode_neighbours_emits_each_row_once_per_neighbourhood_cell(spark, any_size):
    cells = [
        *itertools.product(range(-5, 6), repeat=2),
        (-180_000, 90_000),
        (180_000, -90_000),
    ]
    rows = [(key, x, y) for key in ("twice", "twice", None) for x, y in cells]
    exploded = explode_neighbours_for_grouping(
        make_df(spark, rows, "key string, cell_x int, cell_y int"), "key"
    ).drop("tile")
    offsets = list(itertools.product((-1, 0, 1), repeat=2))
    assert_same_rows(
        exploded,
        [
            (key, x + dx, y + dy, dx == dy == 0)
            for key, x, y in rows
            for dx, dy in offsets
        ],
    )


@pytest.mark.parametrize("side", [200, 400])
def test_explode_neighbours_bounds_partition_size_as_grid_grows(spark, side):
    cells = spark.range(side * side).selectExpr(
        f"int(id % {side}) AS cell_x", f"int(id div {side}) AS cell_y"
    )
    with overridden(spark, {limits.ROWS_PER_TASK_KEY: "20000"}):
        cell_counts = (
            explode_neighbours_for_grouping(cells).groupBy(*TILED_CELL_COLUMNS).count()
        )
    partition_counts = [
        count
        for _, count in cell_counts.groupBy(spark_partition_id()).sum("count").collect()
    ]
    assert sum(partition_counts) == 9 * side * side and max(partition_counts) < 30_000
    assert get_physical_plan(cell_counts).count("Exchange") == 1


def test_connected_components_of_chains_stars_and_random_edges(spark, any_size):
    rng = random.Random(3)
    chain = list(itertools.pairwise(rng.sample(range(-150, 150), 300)))
    edges = (
        chain
        + [(2**62, node) for node in range(1000, 1200)]
        + [(7000, 7000), (8001, 8000), (8000, 8001)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    assert_same_rows(
        connected_components(
            make_df(spark, edges, "a bigint, b bigint").repartition(5)
        ),
        plain.find_components(edges).items(),
    )


def generate_clustered_points(rng, count):
    """Generate clusters at a city, the antimeridian, a pole, the equator and a corner of the Earth's bounding cube."""
    centres = [
        (-87.6, 41.8, 0.004),
        (180, -20, 0.004),
        (0, 90, 180),
        (0, 0, 0.004),
        (45, 35.2644, 0.004),
    ]
    sampled_centres = (rng.choice(centres) for _ in range(count))
    return [
        (
            (x + rng.uniform(-dx, dx) + 180) % 360 - 180,
            min(y + 0.002, 90) - rng.uniform(0, 0.004),
        )
        for x, y, dx in sampled_centres
    ]


def test_radius_search_finds_each_pair_once_worldwide(spark, any_size):
    points = generate_clustered_points(random.Random(4), 300)
    points_df = make_df(spark, points, "x double, y double")
    expected = [
        (*a, *b) for a in points for b in points if plain.haversine_metres(a, b) <= 120
    ]
    assert_same_rows(
        PointIndex.build(points_df, 120)
        .search(points_df)
        .select("x", "y", "near_x", "near_y"),
        expected,
    )


def test_proximity_links_preserve_components_of_dense_points_with_fewer_edges(spark):
    rng, rows = random.Random(11), []
    for _ in range(30):
        x = rng.uniform(0, 0.004)
        y = rng.uniform(0, 0.001)
        start = rng.randrange(600)
        kind = rng.choice("ab")
        for _ in range(rng.choice([2, 120])):
            timestamp = start + rng.randrange(30)
            rows.append(
                (
                    len(rows),
                    kind,
                    rng.gauss(x, 3e-5),
                    rng.gauss(y, 3e-5),
                    timestamp,
                    timestamp,
                    timestamp // 100,
                )
            )
    close_pairs = [
        (a[0], b[0])
        for a, b in itertools.combinations_with_replacement(rows, 2)
        if a[1] == b[1]
        and abs(a[4] - b[4]) <= 100
        and plain.haversine_metres(a[2:4], b[2:4]) <= 100
    ]
    points = make_df(
        spark,
        rows,
        "node bigint, kind string, x double, y double, first int, last int, period int",
    )
    links = ProximityRule(100, ["kind"], 100).links(points).collect()
    assert plain.find_components(links) == plain.find_components(close_pairs)
    assert len(links) < len(close_pairs) / 4


@pytest.mark.parametrize("tip, groups", [(50.0, 1), (49.0, 2)])
def test_dense_cubes_are_linked_when_only_interior_points_are_within_radius(
    spark, any_size, tip, groups
):
    lower = [(tip, tip), (55.0, 1.0), (1.0, 55.0)] + [
        (2 + step / 10, 2.0) for step in range(40)
    ]
    upper = [(120.0, 120.0), (116.0, 170.0), (170.0, 116.0)] + [
        (160 + step / 10, 160.0) for step in range(40)
    ]
    depths = [1.0, 0.9, 1.1] + [1.0] * 40
    rows = [
        (node, depth, *point)
        for node, (depth, point) in enumerate(zip(2 * depths, lower + upper))
    ]
    links = ProximityRule(100).links(
        make_df(spark, rows, "node bigint, sx double, sy double, sz double")
    )
    assert len(set(plain.find_components(links.collect()).values())) == groups


@pytest.mark.parametrize("available", [0, 2, 2500])
def test_nearest_neighbours_are_exact_at_any_distance(spark, as_if_huge, available):
    rng = random.Random(5)
    locations = [(-87.6, 41.8)] * 6 + generate_clustered_points(rng, available)
    candidates = [(i, *location) for i, location in enumerate(locations[:available])]
    points = generate_clustered_points(rng, 20) + [
        (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(40)
    ]
    points.append((-87.6, 41.8))
    input_dfs = make_df(spark, points, "x double, y double"), make_df(
        spark, candidates, "n bigint, x double, y double"
    )
    actual = find_nearest_neighbours(*input_dfs, 3, "n")
    expected = []
    for point in points:
        ranked = sorted(
            (plain.haversine_metres(point, row[1:]), row[0]) for row in candidates
        )
        expected += [
            (*point, rank, candidate_id, distance)
            for rank, (distance, candidate_id) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        actual.select("x", "y", "nearness", "near_n", "distance_m"), expected
    )


@pytest.mark.parametrize("count", [1, 5])
def test_tightening_search_radius_preserves_neighbours_among_clustered_candidates(
    spark, count
):
    rng = random.Random(9)
    candidates = [
        (i, i % 3 / 10 + rng.random() / 500, rng.random() / 500) for i in range(600)
    ]
    points = [(rng.uniform(-0.1, 0.3), rng.uniform(-0.1, 0.1)) for _ in range(60)]
    input_dfs = make_df(spark, points, "x double, y double"), make_df(
        spark, candidates, "id bigint, x double, y double"
    )
    with mock.patch.object(
        nearest, "_tightened", wraps=nearest._tightened
    ) as tighten_spy:
        actual = find_nearest_neighbours(*input_dfs, count, "id")

    tighten_spy.assert_called_once()
    expected = [
        (*point, rank, candidate[0])
        for point in points
        for rank, candidate in enumerate(
            sorted(candidates, key=lambda row: plain.haversine_metres(point, row[1:]))[
                :count
            ],
            1,
        )
    ]
    assert_same_rows(actual.select("x", "y", "nearness", "near_id"), expected)


def test_convex_hulls_of_point_clouds_lines_and_single_points(spark, any_size):
    rng = random.Random(6)
    groups = {
        "cloud": [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(2000)],
        None: [(float(rng.randrange(5)), float(rng.randrange(5))) for _ in range(200)],
        "upright": [(1.0, float(y)) for y in range(9)],
        "single": [(2.0, 3.0)] * 4,
    }
    points = make_df(
        spark,
        [(key, *point) for key, members in groups.items() for point in members],
        "key string, x double, y double",
    )
    hulls = {
        key: plain.as_tuples(rings)
        for key, rings in convex_hulls(points.repartition(6), ["key"]).collect()
    }
    assert {key: set(shape[0]) for key, shape in hulls.items()} == {
        key: set(plain.convex_hull(group)) for key, group in groups.items()
    }
    assert all(
        plain.area(hulls[key])
        == pytest.approx(abs(plain.area([plain.convex_hull(group)])))
        for key, group in groups.items()
    )


def test_overlap_areas_with_holes_shared_borders_and_skewed_sizes(spark, any_size):
    left_shapes = [
        [
            plain.rectangle(0, 0, 4, 4),
            plain.rectangle(1, 1, 3, 3)[::-1],
            plain.rectangle(1.5, 1.5, 2, 2),
        ],
        [plain.star(3, 3, [3, 1.5, 2] * 30)],
        [plain.rectangle(-5000, -5000, 2.5, 5000)],
        None,
    ]
    right_shapes = [
        left_shapes[0],
        [plain.rectangle(4, 0, 8, 4)],
        [plain.star(2, 2.5, [2.5, 1] * 25)],
        [plain.rectangle(1, -4000, 4000, 9)],
    ]
    layers = [
        make_df(spark, enumerate(shapes), f"{name} bigint, rings {RINGS_TYPE}")
        for name, shapes in (("a", left_shapes), ("b", right_shapes))
    ]
    actual = {
        (a, b): area
        for a, b, area in compute_overlap_areas(
            layers[0], "a", layers[1], "b"
        ).collect()
    }
    for (a, left_shape), (b, right_shape) in itertools.product(
        enumerate(left_shapes[:-1]), enumerate(right_shapes)
    ):
        assert actual.get((a, b), 0) == pytest.approx(
            plain.intersection_area(left_shape, right_shape), abs=1e-8
        )


def test_kmeans_converges_to_cluster_weighted_means(spark, any_size):
    rng = np.random.default_rng(7)
    blobs = np.concatenate(
        [rng.normal(centre, 0.4, (150, 2)) for centre in ((0, 0), (5, 0), (0, 5))]
    )
    rows = [("large", vector.tolist(), int(rng.integers(1, 9))) for vector in blobs] + [
        ("small", [1.0, 1.0], 3),
        ("small", [2.0, 1.0], 1),
    ]
    points = make_df(spark, rows, "key string, vector array<double>, weight bigint")
    clustered = kmeans(points, ["key"], 3, 1e-9).collect()
    clusters = group_rows(clustered, lambda row: (row.key, row.cluster))
    assert sorted(map(len, clusters.values())) == [1, 1, 150, 150, 150]
    for members in clusters.values():
        mean = np.average(
            [row.vector for row in members],
            axis=0,
            weights=[row.weight for row in members],
        )
        assert members[0].centre == pytest.approx(mean.tolist(), abs=1e-9)


def test_limits_use_aqe_initial_partition_count(spark):
    assert limits.get_shuffle_partitions(spark) == 8
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "50000"}
    ):
        assert limits.get_shuffle_partitions(spark) == 50000
        assert (
            spark.sparkContext.defaultParallelism
            <= limits.num_tasks_for_cores(spark)
            < 50000
        )


def test_running_total_offsets_use_slice_as_join_key(spark):
    ranked = WHOLE_TABLE.with_running_totals(spark.range(100), ["id"], rank=lit(1))
    assert re.search(
        r"BroadcastHashJoin \[_slice#\d+, _group#\d+\]", get_physical_plan(ranked)
    )


def test_overlap_of_high_resolution_circles_matches_analytic_area(spark):
    def make_circle_df(id_column, centre_x):
        angle = "-2 * pi() * (n % 40000) / 40000"
        ring = f"transform(sequence(0, 40000), n -> named_struct('x', {centre_x} + cos({angle}), 'y', sin({angle})))"
        return spark.range(1).selectExpr(
            f"id AS {id_column}", f"array({ring}) AS rings"
        )

    area = (
        compute_overlap_areas(make_circle_df("a", 0), "a", make_circle_df("b", 1), "b")
        .first()
        .overlap_area
    )
    assert area == pytest.approx(2 * np.pi / 3 - np.sqrt(3) / 2, rel=1e-6)
