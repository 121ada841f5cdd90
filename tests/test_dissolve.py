"""Tests for the dissolve (polygon union) operator and the postal region map."""

import math
import random
from collections import Counter

import pytest

from blotter import cli
from blotter.operators.dissolve import dissolve
from blotter.plans.geography import postal_regions
from blotter.schema import RINGS_TYPE
from blotter.sources.parquet import table_path
from blotter.sources.shapefile import shapefile_scan, shapefile_sink
from tests.support import plain_geometry as plain
from tests.support.plain_geometry import rectangle
from tests.support.tables import assert_same_rows, make_df, group_rows

SQUARE_WITH_HOLE = [rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)[::-1]]

# Each case is (input shapes, signed ring areas of the union, union perimeter). Expected values are hand-computed.
UNION_CASES = {
    "neighbours": ([[rectangle(0, 0, 1, 1)], [rectangle(1, 0, 2, 1)]], [2], 6),
    "part of a border": ([[rectangle(0, 0, 1, 3)], [rectangle(1, 1, 2, 2)]], [4], 10),
    "overlap": ([[rectangle(0, 0, 2, 2)], [rectangle(1, 1, 3, 3)]], [7], 12),
    "copies": ([[rectangle(0, 0, 1, 1)]] * 3, [1], 4),
    "one within another": (
        [[rectangle(0, 0, 4, 4)], [rectangle(1, 1, 2, 2)]],
        [16],
        16,
    ),
    "filled hole": ([SQUARE_WITH_HOLE, [rectangle(1, 1, 3, 3)]], [16], 16),
    "half-filled hole": ([SQUARE_WITH_HOLE, [rectangle(1, 1, 2, 3)]], [-2, 16], 22),
    "island in a hole": (
        [SQUARE_WITH_HOLE, [rectangle(1.5, 1.5, 2.5, 2.5)]],
        [-4, 1, 16],
        28,
    ),
    "corners touch": ([[rectangle(0, 0, 1, 1)], [rectangle(1, 1, 2, 2)]], [1, 1], 8),
    "hole touches shell": (
        [
            [rectangle(*box)]
            for box in [(0, 0, 3, 1), (0, 1, 1, 3), (1, 2, 2, 3), (2, 1, 3, 2)]
        ],
        [-1, 8],
        16,
    ),
    "repeated vertex and no shape": (
        [[[(0, 0), *rectangle(0, 0, 1, 1)]], None, []],
        [1],
        4,
    ),
}


def collect_unions(spark, groups):
    rows = [(name, shape) for name, shapes in groups.items() for shape in shapes]
    dissolved = dissolve(
        make_df(spark, rows, f"name string, rings {RINGS_TYPE}"), "name"
    )
    return {row.name: plain.as_tuples(row.rings) for row in dissolved.collect()}


def perimeter(shape):
    return sum(math.dist(*edge) for edge in plain.edges(shape))


def test_unions_match_hand_computed_values(spark, any_size):
    dropped_groups = {
        "no shape": [None],
        "flat": [[[(0, 0), (0, 1), (0, 2), (0, 0)]]],
        None: [SQUARE_WITH_HOLE],
    }
    unions = collect_unions(
        spark,
        {name: shapes for name, (shapes, *_) in UNION_CASES.items()} | dropped_groups,
    )
    actual = {
        key: [sorted(plain.area([ring]) for ring in shape), perimeter(shape)]
        for key, shape in unions.items()
    }
    assert actual == {name: expected for name, (_, *expected) in UNION_CASES.items()}
    assert unions["neighbours"] == [
        [(0, 0), (0, 1), (1, 1), (2, 1), (2, 0), (1, 0), (0, 0)]
    ]


def test_unions_of_random_shapes_match_exact_arithmetic(spark):
    rng, groups = random.Random(1), {}

    def make_triangle():
        ring = [(rng.randint(0, 5), rng.randint(0, 5)) for _ in range(3)]
        ring.append(ring[0])
        return (
            [ring if area > 0 else ring[::-1]]
            if (area := plain.area([ring]))
            else make_triangle()
        )

    def make_star():
        radii = [rng.uniform(0.01, 0.1) for _ in range(9)]
        return [plain.star(rng.uniform(-87.7, -87.6), rng.uniform(41.8, 41.9), radii)]

    for index in range(60):
        groups[f"triangles {index}"] = [make_triangle() for _ in range(6)]
        groups[f"stars {index}"] = [make_star() for _ in range(3)]
    unions = collect_unions(spark, groups)
    for name, shapes in groups.items():
        shape = unions[name]
        assert (plain.area(shape), perimeter(shape)) == pytest.approx(
            plain.union_area_and_perimeter(shapes), rel=1e-9
        ), name
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
            for ring in shape
        )


@pytest.mark.parametrize("name", ["small", "awkward"])
def test_postal_regions_match_brute_force(spark, request, name):
    tables = request.getfixturevalue(name)
    counts = Counter(row.zip_code for row in tables.rows("incidents"))
    regions = group_rows(tables.rows("zones"), lambda zone: zone.zcta5ce10[:3])
    rows = postal_regions.run_dissolve_zones(spark, tables.path).collect()
    assert sorted(row.region_code for row in rows) == sorted(regions)
    for row in rows:
        zones = regions[row.region_code]
        assert row.zone_records == len(zones)
        assert row.total_crimes == sum(
            counts[code] for code in {zone.zcta5ce10 for zone in zones}
        )
    # Check only the 30 regions with the fewest edges: exact arithmetic would take minutes on the most detailed ones.
    shapes = {
        code: [plain.as_tuples(zone.rings) for zone in zones]
        for code, zones in regions.items()
    }
    for row in sorted(
        rows,
        key=lambda row: sum(
            len(plain.edges(shape)) for shape in shapes[row.region_code]
        ),
    )[:30]:
        expected = plain.union_area_and_perimeter(shapes[row.region_code])
        assert (row.area, row.perimeter) == pytest.approx(
            expected, rel=1e-9
        ), row.region_code


def test_region_codes_match_exactly_and_duplicate_zip_codes_count_once(spark, tmp_path):
    square = [rectangle(0, 0, 1, 1)]
    records = [
        ("00801", square),
        ("00801", [rectangle(1, 0, 2, 1)]),
        ("12", square),
        ("12 45", None),
        ("", []),
    ]
    zones = make_df(spark, records, f"zcta5ce10 string, rings {RINGS_TYPE}")
    incidents = make_df(
        spark,
        [("00801",), ("00801",), ("00899",), ("12 45",), (None,)],
        "zip_code string",
    )
    expected = [
        ("008", 2, 2, 2.0, 6.0),
        ("12", 1, 0, 1.0, 4.0),
        ("12 ", 1, 1, 0.0, 0.0),
        ("", 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        postal_regions.write_region_map(incidents, zones, str(tmp_path)), expected
    )
    assert postal_regions.write_region_map(
        incidents, zones.limit(0), str(tmp_path)
    ).isEmpty()


def test_region_map_command_writes_one_record_per_region(spark, small, tmp_path):
    records = [
        ("A1", [rectangle(0, 0, 1, 1)]),
        ("A2", [rectangle(1, 0, 2, 1)]),
        ("B1", None),
    ]
    zones_path = shapefile_sink(
        make_df(spark, records, f"ZCTA5CE10 string, rings {RINGS_TYPE}"),
        str(tmp_path / "zones"),
    )
    cli.main(
        [
            "region-map",
            table_path(small.path, "incidents"),
            zones_path,
            str(tmp_path / "map"),
            "--characters",
            "1",
        ]
    )
    written = shapefile_scan(spark, str(tmp_path / "map")).selectExpr(
        "RegionCode", "TotalCrime", "array_size(rings)"
    )
    assert_same_rows(written, [("A", 0, 1), ("B", 0, None)])
