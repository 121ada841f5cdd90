"""Tests for patrol post placement, outbreak detection, risk forecasting and density clustering."""

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import monotonically_increasing_id

from blotter import limits
from blotter.operators.filters import BoundingBox
from blotter.plans.hotspots import clusters, outbreaks, patrol, risk
from blotter.plans.hotspots.emerging import compute_hotspot_trends
from blotter.plans.hotspots.interventions import estimate_intervention_effect
from blotter.plans.hotspots.near_repeats import (
    compute_near_repeat_ratios,
    build_near_repeat_table,
)
from blotter.session import overridden
from blotter.sources.parquet import load_table
from blotter.statements import load_statement
from tests.support import plain_geometry as plain
from tests.support.tables import (
    assert_same_rows,
    make_df,
    group_rows,
    get_physical_plan,
)

EVENT_SCHEMA = "x double, y double, occurred_at timestamp_ntz"
START = dt.datetime(2018, 1, 1)


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_patrol_posts_are_centroids_and_cost_no_more_than_quadrant_baseline(
    spark, request, name
):
    tables = request.getfixturevalue(name)
    valid_rows = [
        row
        for row in tables.rows("incidents")
        if row.district is not None and abs(row.x) <= 180 and abs(row.y) <= 90
    ]
    posts = group_rows(
        patrol.run_patrol_posts(spark, tables.path).orderBy("post_no").collect(),
        lambda post: post.district,
    )
    districts = group_rows(valid_rows, lambda row: row.district)
    assert posts.keys() == districts.keys()
    for district, rows in districts.items():
        points, centroids = np.array([(row.x, row.y) for row in rows]), [
            (post.x, post.y) for post in posts[district]
        ]
        assert centroids == sorted(set(centroids)) and len(centroids) == min(
            4, len(np.unique(points, axis=0))
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for index, post in enumerate(posts[district]):
            assigned = squared_distances.argmin(axis=1) == index
            assert (post.post_no, post.incidents, post.district_incidents) == (
                index + 1,
                assigned.sum(),
                len(rows),
            )
            assert post.cost == pytest.approx(
                squared_distances[assigned, index].sum(), rel=1e-12
            )
            assert math.dist(points[assigned].mean(axis=0), centroids[index]) <= 0.0005
        quadrant = (points >= points.mean(axis=0)) @ [1, 2]
        quadrant_cost = sum(
            points[quadrant == label].var(axis=0).sum() * (quadrant == label).sum()
            for label in set(quadrant)
        )
        assert sum(post.cost for post in posts[district]) <= quadrant_cost + 1e-9


def test_patrol_posts_are_independent_of_partitioning_and_size_limits(
    spark, medium, request
):
    incidents = load_table(spark, medium.path, "incidents")
    expected = patrol.compute_patrol_posts(incidents).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(patrol.compute_patrol_posts(incidents.repartition(5)), expected)


def test_dense_clusters_merge_only_if_nearest_points_are_within_radius(spark):
    rng, points = random.Random(2), []
    for pair_index in range(12):
        x = 0.02 * pair_index
        y = 0.013 * pair_index
        gap = [49.0, 51.0][pair_index % 2] / 111_195 / math.sqrt(2)
        for sign, (anchor_x, anchor_y) in ((-1, (x, y)), (1, (x + gap, y + gap))):
            offsets = [(0, 0)] + [
                (rng.uniform(2e-5, 5e-5), rng.uniform(-6e-5, 6e-5)) for _ in range(200)
            ]
            points += [
                (anchor_x + sign * axial + perp, anchor_y + sign * axial - perp)
                for axial, perp in offsets
            ]
    clustered = clusters.density_clusters(
        make_df(
            spark,
            [(*point, None) for point in points],
            "x double, y double, arrest string",
        )
    )
    assert (
        plain.haversine_metres(points[0], points[201])
        < 50
        < plain.haversine_metres(points[402], points[603])
    )
    assert (
        sorted(
            row["count"]
            for row in clustered.groupBy("cluster_x", "cluster_y").count().collect()
        )
        == [201] * 12 + [402] * 6
    )


def test_only_injected_outbreak_is_significant_despite_duplicates(spark):
    rng = random.Random(8)

    def generate_events(count, origin, width, first_day, days):
        return [
            (
                origin + rng.random() * width,
                origin + rng.random() * width,
                START + dt.timedelta(first_day + rng.random() * days),
            )
            for _ in range(count)
        ]

    hotspot = generate_events(1500, 0.01, 0.004, 0, 700)
    citywide_spike = generate_events(400, 0, 0.1, 70, 7)
    rows = (
        generate_events(4000, 0, 0.1, 0, 700)
        + hotspot
        + citywide_spike
        + generate_events(20, 0.0605, 0.004, 350, 14)
    )
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    duplicates = [rows_with_ids[0]] * 30 + [(None, *rows[1])] * 30
    scan = outbreaks.space_time_scan(
        make_df(spark, rows_with_ids + duplicates, f"id bigint, {EVENT_SCHEMA}")
    )
    (outbreak,) = scan.where("is_significant").collect()
    assert (outbreak.x, outbreak.y, outbreak.half_width) == (0.0625, 0.0625, 0.0025)
    assert (outbreak.first_day, outbreak.last_day) == (
        dt.date(2018, 12, 17),
        dt.date(2018, 12, 30),
    )
    assert outbreak.incidents >= 20 > 10 * outbreak.expected


def test_risk_model_recovers_simulated_branching_ratio(spark):
    rng = random.Random(9)
    rows = [
        (
            rng.random() * 0.08,
            rng.random() * 0.08,
            START + dt.timedelta(rng.randrange(1500)),
        )
        for _ in range(5000)
    ]
    for x, y, timestamp in rows:
        if rng.random() < 0.4:
            rows.append((x, y, timestamp + dt.timedelta(rng.randint(1, 7))))
    as_of = (START + dt.timedelta(1500)).date()
    recent = (0.5001, 0.5001, START + dt.timedelta(1499))
    ranking = (
        risk.self_exciting_forecast(
            make_df(spark, [*rows, recent], EVENT_SCHEMA), as_of=as_of
        )
        .orderBy("risk_rank")
        .collect()
    )

    assert [cell.risk_rank for cell in ranking] == list(range(1, len(ranking) + 1))
    assert [cell.expected for cell in ranking] == sorted(
        (cell.expected for cell in ranking), reverse=True
    )
    (triggered_cell,) = [
        cell for cell in ranking if (cell.cell_x, cell.cell_y) == (200, 200)
    ]
    assert (
        triggered_cell.week_start == as_of
        and triggered_cell.triggered == pytest.approx(0.4, abs=0.04)
    )


def test_outlier_dates_do_not_affect_forecast_week_or_level(spark):
    rng = random.Random(3)
    rows = [
        (rng.random() * 0.02, rng.random() * 0.02, START + dt.timedelta(n // 5))
        for n in range(2000)
    ]
    rows += [(0.01, 0.01, dt.datetime(year, 6, 1)) for year in (1999, 2000, 2091)]
    cells = risk.self_exciting_forecast(make_df(spark, rows, EVENT_SCHEMA)).collect()
    assert {(cell.week_start, cell.converged) for cell in cells} == {
        ((START + dt.timedelta(400)).date(), True)
    }
    assert sum(cell.expected for cell in cells) == pytest.approx(7 * 5, rel=0.05)


def test_fit_reports_non_convergence_at_iteration_limit(spark, small, monkeypatch):
    monkeypatch.setattr(risk, "_MAX_STEPS", 1)
    assert not risk.run_self_exciting_forecast(spark, small.path).first().converged


def test_pair_counts_are_exact_for_dense_clusters_of_distinct_points(spark, any_size):
    rng = np.random.default_rng(4)
    centres = [(0, 0), (100, 0), (0, 201), (283, 283), (40, 30)]
    metres = np.concatenate(
        [
            *(rng.normal(centre, 3, (300, 2)) for centre in centres),
            rng.uniform(0, 500, (200, 2)),
        ]
    )
    x, y = np.concatenate([metres, metres[:100]]).T / 111_195
    seconds = 86400 * rng.choice([0, 1, 4, 14], len(x)) + 3600 * rng.integers(
        0, 24, len(x)
    )
    rows = [
        (n, "T", x[n], y[n], START + dt.timedelta(seconds=int(seconds[n])))
        for n in range(len(x))
    ]

    a, b = np.triu_indices(len(x), 1)
    x, y = np.radians([x, y])
    haversine = (
        np.sin((y[a] - y[b]) / 2) ** 2
        + np.cos(y[a]) * np.cos(y[b]) * np.sin((x[a] - x[b]) / 2) ** 2
    )
    distance = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
    days = abs(seconds[a] - seconds[b]) / 86400
    near = (distance <= 400) & (days <= 14)
    bands = np.array([[0, 100, 200, 400], [1, 3, 7, 14]])
    pairs = Counter(
        zip(
            *(
                bins[np.searchsorted(bins, gap[near])].tolist()
                for bins, gap in zip(bands, (distance, days))
            )
        )
    )
    table = build_near_repeat_table(
        make_df(spark, rows, f"id bigint, primary_type string, {EVENT_SCHEMA}")
    )
    assert_same_rows(table, [("T", *band, count) for band, count in pairs.items()])


def test_top_risk_cells_capture_disproportionate_share_of_next_week_incidents(
    spark, large
):
    ranking = risk.self_exciting_forecast(
        load_table(spark, large.path, "incidents"), as_of="06/01/2020"
    ).collect()
    top_cells = {
        (cell.cell_x, cell.cell_y)
        for cell in ranking
        if cell.risk_rank <= len(ranking) / 20
    }
    holdout = [
        row
        for row in large.dated_incidents()
        if dt.datetime(2020, 6, 1) <= row.at < dt.datetime(2020, 6, 8)
    ]
    assert (
        sum(
            (math.floor(row.x * 400), math.floor(row.y * 400)) in top_cells
            for row in holdout
        )
        > len(holdout) / 4
    )


@pytest.mark.parametrize(
    "job", [outbreaks.space_time_scan, risk.self_exciting_forecast]
)
def test_edge_case_rows_produce_finite_non_null_values(spark, awkward, job):
    # Assign unique IDs so duplicate rows survive deduplication and produce outbreaks to report.
    rows = job(
        load_table(spark, awkward.path, "incidents").withColumn(
            "id", monotonically_increasing_id()
        )
    ).collect()
    assert rows and all(
        value is not None and (not isinstance(value, float) or math.isfinite(value))
        for row in rows
        for value in row
    )


def test_near_repeat_ratio_is_high_only_for_type_with_injected_follow_ups(spark):
    rng = random.Random(5)
    events = [
        (rng.random() / 40, rng.random() / 40, START + dt.timedelta(rng.randrange(365)))
        for _ in range(1500)
    ]
    follow_ups = [
        (x + 0.0005, y, timestamp + dt.timedelta(2)) for x, y, timestamp in events[:300]
    ]
    labelled = [("CHANCE", *row) for row in events] + [
        ("SPREADS", *row) for row in events[:300] + follow_ups
    ]
    rows = [(row_id, *row) for row_id, row in enumerate(labelled)]
    result = compute_near_repeat_ratios(
        make_df(spark, rows, f"id bigint, primary_type string, {EVENT_SCHEMA}")
    )
    ratios = dict(result.select("primary_type", "ratio").collect())
    assert ratios["CHANCE"] == pytest.approx(1, abs=0.15) and ratios["SPREADS"] > 2.5


@pytest.mark.parametrize("size", [1000, 3000])
def test_near_repeat_ratios_stay_exact_as_partitions_scale_with_input(spark, size):
    x, y, day = np.random.default_rng(6).integers(-20, 20, (3, size))
    rows = [
        (
            n,
            "T",
            (x[n] + 0.5) / 1000,
            (y[n] + 0.5) / 1000,
            START + dt.timedelta(int(day[n])),
        )
        for n in range(size)
    ]
    with overridden(spark, {limits.ROWS_PER_TASK_KEY: "500"}):
        result = compute_near_repeat_ratios(
            make_df(spark, rows, f"id bigint, primary_type string, {EVENT_SCHEMA}")
        )
    num_partitions = max(
        map(
            int,
            re.findall(r"hashpartitioning\(.*?, (\d+)\)", get_physical_plan(result)),
        )
    )
    assert 9 * len(set(zip(x, y, day))) / num_partitions <= 500

    a, b = np.triu_indices(size, 1)
    close_in_space = (abs(x[a] - x[b]) <= 1) & (abs(y[a] - y[b]) <= 1)
    close_in_time = abs(day[a] - day[b]) <= 7
    pairs = result.select(
        "incidents", "close_in_time", "close_in_space", "close_in_both"
    )
    assert_same_rows(
        pairs,
        [
            (
                size,
                close_in_time.sum(),
                close_in_space.sum(),
                (close_in_space & close_in_time).sum(),
            )
        ],
    )


def test_hotspot_trends_detect_local_but_not_uniform_growth(spark):
    def compute_trends(yearly_count, outlier_years=()):
        cells_and_years = [(cell, year) for cell in range(3) for year in range(10)]
        rows = [
            (cell + 0.001, 0.001, dt.datetime(2021 + year, 6, 1))
            for cell, year in cells_and_years
            for _ in range(yearly_count(cell, year))
        ]
        rows += [(0.001, 0.001, dt.datetime(year, 6, 1)) for year in outlier_years]
        cells = (
            compute_hotspot_trends(make_df(spark, rows, EVENT_SCHEMA))
            .sort("cell_x")
            .collect()
        )
        assert sum(cell.incidents for cell in cells) == len(rows)
        return [cell.trend for cell in cells]

    assert compute_trends(lambda cell, year: (5 + year, 10, 15 - year)[cell]) == [
        "rising",
        "steady",
        "falling",
    ]
    assert compute_trends(lambda cell, year: (1 + cell) * (5 + year)) == ["steady"] * 3
    assert (
        compute_trends(lambda cell, year: 100, outlier_years=range(1990, 1998))
        == ["steady"] * 3
    )


def test_cluster_outlines_match_brute_force(spark, awkward):
    def compute_hull(rows):
        return plain.convex_hull([row[:2] for row in rows])

    members = [
        row
        for row in awkward.query(load_statement("density_clusters"))
        if row[3] != "noise"
    ]
    expected = [
        (
            *cluster_key,
            len(rows),
            sum(row[2] for row in rows),
            abs(plain.area([compute_hull(rows)])),
        )
        for cluster_key, rows in group_rows(members, lambda row: row[4:]).items()
    ]
    assert any(row[-1] > 0 for row in expected)
    assert_same_rows(clusters.run_cluster_outlines(spark, awkward.path), expected)


def test_intervention_effect_detects_displacement_from_bbox_to_buffer(spark):
    yearly_counts = {0.5: (100, 120), 1.005: (50, 180), 5.0: (1000, 2000)}
    rows = [
        (x, 0.5, dt.datetime(year, 6, 1), "THEFT")
        for x, counts in yearly_counts.items()
        for year, count in zip((2017, 2018), counts)
        for _ in range(count)
    ]
    incidents = make_df(spark, rows, f"{EVENT_SCHEMA}, primary_type string")
    box, buffer = (
        estimate_intervention_effect(incidents, BoundingBox(0, 0, 1, 1), "01/01/2018")
        .sort("place")
        .collect()
    )
    assert (box.effect, buffer.effect) == (
        -80,
        80,
    ) and box.z_score < -1.96 < 1.96 < buffer.z_score
