"""Tests for polygon jobs that cannot be expressed in SQL."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from blotter.plans.geography import districts, outlines, tagging, zone_statistics
from blotter.schema import RINGS_TYPE
from blotter.sources.parquet import load_table
from tests.support import plain_geometry as plain
from tests.support.tables import assert_same_rows, make_df, group_rows


def test_ward_overlay_matches_brute_force(spark, awkward):
    counts = Counter(row.zip_code for row in awkward.rows("incidents"))
    zones = [
        (zone, plain.as_tuples(zone.rings))
        for zone in awkward.rows("zones")
        if zone.rings
    ]
    expected = []
    for zone, shape in zones:
        zip_area = sum(
            plain.area(rings)
            for other_zone, rings in zones
            if other_zone.zcta5ce10 == zone.zcta5ce10
        )
        for ward in (
            area
            for area in awkward.rows("areas")
            if area.layer == "ward" and area.rings
        ):
            overlap = plain.intersection_area(shape, plain.as_tuples(ward.rings))
            metrics = (
                overlap,
                overlap / plain.area(shape),
                counts[zone.zcta5ce10] * overlap / zip_area,
            )
            expected += [
                (zone.zone_id, ward.area_id, zone.zcta5ce10, ward.area_code, *metrics)
            ] * (metrics[1] >= 0.001)
    assert_same_rows(
        zone_statistics.run_zone_ward_overlay(spark, awkward.path), expected
    )


def test_zone_overlaps_match_brute_force(spark, awkward):
    points = Counter(
        (row.x, row.y)
        for row in awkward.rows("incidents")
        if math.isfinite(row.x + row.y)
    )
    shapes = {
        zone.zone_id: plain.as_tuples(zone.rings) for zone in awkward.rows("zones")
    }
    covered = {
        zone: {point for point in points if plain.covers(shape, *point)}
        for zone, shape in shapes.items()
    }
    expected = [
        (a, b, overlap, sum(points[point] for point in covered[a] & covered[b]))
        for a, b in combinations(shapes, 2)
        if (overlap := plain.intersection_area(shapes[a], shapes[b])) >= 1e-10
    ]
    assert any(incident_count for *_, incident_count in expected)
    assert_same_rows(tagging.run_zone_overlaps(spark, awkward.path), expected)


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_beat_hulls_match_brute_force(spark, request, name):
    tables = request.getfixturevalue(name)
    valid_rows = [
        row
        for row in tables.dated_incidents()
        if row.beat is not None and abs(row.x) <= 180 and abs(row.y) <= 90
    ]
    expected = []
    for key, rows in group_rows(
        valid_rows, lambda row: (row.beat, row.at.year)
    ).items():
        points = [(row.x, row.y) for row in rows]
        hull = [plain.convex_hull(points)]
        perimeter = math.fsum(math.dist(*edge) for edge in plain.edges(hull))
        expected.append(
            (
                *key,
                len(rows),
                *map(statistics.fmean, zip(*points)),
                abs(plain.area(hull)),
                perimeter,
            )
        )
    assert_same_rows(outlines.run_beat_hulls(spark, tables.path), expected)


@pytest.mark.parametrize("name", ["small", "awkward"])
def test_simplification_preserves_rings_and_shared_boundaries(spark, request, name):
    tables = request.getfixturevalue(name)
    before = {
        zone.zone_id: plain.as_tuples(zone.rings) for zone in tables.rows("zones")
    }
    simplified = outlines.simplify_zones(
        load_table(spark, tables.path, "zones")
    ).collect()
    after = {zone.zone_id: plain.as_tuples(zone.rings) for zone in simplified}
    assert after.keys() == before.keys()

    retention_flags = defaultdict(set)
    for zone, shape in before.items():
        for old, new in zip(shape, after[zone], strict=True):
            retained = set(new)
            assert (
                new == [vertex for vertex in old if vertex in retained]
                and len(new) >= 4
                and new[0] == new[-1]
            )
            assert plain.area([new]) == pytest.approx(plain.area([old]), rel=0.3)
            for vertex in old:
                retention_flags[vertex].add(vertex in retained)
    assert all(len(flags) == 1 for flags in retention_flags.values())
    assert (
        sum(flags == {False} for flags in retention_flags.values())
        > len(retention_flags) / 4
    )


def test_simplification_report_includes_every_zone(spark, awkward, as_if_huge):
    report = outlines.run_simplify_zones(spark, awkward.path).collect()
    assert len(report) == len(awkward.rows("zones"))
    assert all(
        4 * zone.ring_count <= zone.vertices_after <= zone.vertices_before
        for zone in report
    )


def test_proposed_districts_are_more_balanced_than_current_districts(spark, medium):
    beats = (
        districts.run_balanced_districts(spark, medium.path)
        .where("load_ratio IS NOT NULL")
        .collect()
    )
    current = [
        sum(beat.incidents for beat in members)
        for members in group_rows(beats, lambda beat: beat.beat[:-1]).values()
    ]
    proposed = [
        members[0].district_incidents
        for members in group_rows(beats, lambda beat: beat.district_id).values()
    ]
    assert sum(proposed) == sum(current) and len(proposed) == len(current)
    assert statistics.pstdev(proposed) < statistics.pstdev(current) / 2


def build_and_check_districts(spark, loads):
    """Build districts from unit-square beats with the given incident counts and assert that each is contiguous."""
    squares = list(loads)
    beats = [
        (n, "beat", str(n), [plain.rectangle(x, y, x + 1, y + 1)])
        for n, (x, y) in enumerate(squares)
    ]
    schema = f"area_id bigint, layer string, area_code string, rings {RINGS_TYPE}"
    points = [
        (x + 0.5, y + 0.5, None) for (x, y), load in loads.items() for _ in range(load)
    ]
    points[0] = (1.0, 1.0, None)
    incidents = make_df(spark, points, "x double, y double, arrest string")
    result = districts.build_balanced_districts(
        incidents, make_df(spark, [*beats, (-1, "beat", "", None)], schema)
    ).collect()

    assert sorted((beat.area_id, beat.incidents) for beat in result) == list(
        enumerate(loads.values())
    )
    for members in group_rows(result, lambda beat: beat.district_id).values():
        cells = [squares[beat.area_id] for beat in members]
        assert (
            len(
                set(
                    plain.find_components(
                        (a, b) for a in cells for b in cells if math.dist(a, b) <= 1
                    ).values()
                )
            )
            == 1
        )
    return result


def test_workloads_are_balanced_within_each_disconnected_territory(spark):
    city = {(x, y): 30 if x < 11 else 10 for x in range(22) for y in range(20)}
    town = {(30 + x, y): 1 + x for x in range(8) for y in range(4)}
    territories = group_rows(
        build_and_check_districts(spark, city | town | {(50, 50): 21}),
        lambda beat: beat.territory_id,
    )
    district_counts = {
        key: len({beat.district_id for beat in beats})
        for key, beats in territories.items()
    }
    assert district_counts == {0: 110, 440: 8, 472: 1}
    # With 30 incidents per beat, the district totals closest to the target of 80 are 60 and 90.
    assert all(60 <= beat.district_incidents <= 90 for beat in territories[0])
    assert all(
        beat.load_ratio == beat.district_incidents / 80 for beat in territories[0]
    )
    assert all(
        0.6 < beat.load_ratio < 1.4 for beat in territories[440] + territories[472]
    )


def test_simplification_preserves_topology_around_holes_and_islands(spark):
    convex = [
        (0.0, 0.0),
        (0.0, 0.1),
        (0.05, 0.1018),
        (0.1, 0.1),
        (0.1001, 0.05),
        (0.1, 0.0),
        (0.0, 0.0),
    ]
    concave = [
        (1.0, 0.0),
        (1.0, 0.1),
        (1.05, 0.0982),
        (1.1, 0.1),
        (1.1, 0.0),
        (1.0, 0.0),
    ]
    hole = plain.rectangle(0.045, 0.095, 0.055, 0.101)[::-1]
    island = plain.rectangle(1.049, 0.099, 1.051, 0.0995)
    zones = make_df(
        spark,
        enumerate([[convex, hole], [concave], [island]]),
        f"zone_id bigint, rings {RINGS_TYPE}",
    )
    simplified = [
        plain.as_tuples(zone.rings)
        for zone in outlines.simplify_zones(zones).orderBy("zone_id").collect()
    ]
    assert simplified == [[convex[:4] + convex[5:], hole], [concave], [island]]
