"""Tests that compare estimates with exact results and forecasts with actuals."""

import math
from collections import Counter

import numpy as np
import pytest

from blotter.plans.estimates import range_counts, sketches
from blotter.plans.trends import forecast, mix
from blotter.sources.parquet import load_table
from blotter.statements import load_statement
from tests.support.tables import assert_same_rows, make_df, group_rows

TIMED_INCIDENTS_SQL = f"({load_statement('timed_incidents')})"


@pytest.fixture(params=["large", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_at_all_rollup_levels(spark, tables):
    exact = tables.query(
        f"""SELECT zip_code, occurred_year, count(*), count(DISTINCT case_number), count(DISTINCT block)
        FROM {TIMED_INCIDENTS_SQL} WHERE occurred_at IS NOT NULL GROUP BY ROLLUP (zip_code, occurred_year)"""
    )
    estimates = {
        row[:2]: row
        for row in sketches.run_approx_distinct_cases(spark, tables.path).collect()
    }
    assert len(estimates) == len(exact)
    for zone, year, incidents, cases, blocks in exact:
        assert estimates[zone, year].incidents == incidents
        assert estimates[zone, year][3:] == pytest.approx((cases, blocks), rel=0.03)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact = dict(
        tables.query(
            f"""SELECT primary_type, list_sort(list(epoch(received_at - occurred_at) / 3600))
            FROM ({load_statement("first_deliveries")}) WHERE received_at >= occurred_at GROUP BY primary_type"""
        )
    )
    estimates = sketches.run_approx_reporting_delay(spark, tables.path).collect()
    assert {row.primary_type: row.incidents for row in estimates} == {
        key: len(delays) for key, delays in exact.items()
    }
    for primary_type, n, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            low = max(1, math.floor((probability - 0.005) * n))
            high = min(n, math.ceil((probability + 0.005) * n) + 1)
            assert (
                exact[primary_type][low - 1] - 1e-9
                <= value
                <= exact[primary_type][high - 1] + 1e-9
            )


def check_busiest_blocks(reported, exact):
    totals = Counter()
    for (year, _), count in exact.items():
        totals[year] += count
    assert (
        {key for key, count in exact.items() if count >= 0.002 * totals[key[0]]}
        <= {row[:2] for row in reported}
        != set()
    )
    for year, block, estimate, total in reported:
        assert total == totals[year] and exact[year, block] >= 0.001 * total >= abs(
            estimate - exact[year, block]
        )


def test_busiest_blocks_include_all_heavy_hitters_and_no_infrequent_blocks(
    spark, tables
):
    exact = Counter(
        (row.at.year, row.block)
        for row in tables.dated_incidents()
        if row.block is not None
    )
    check_busiest_blocks(
        sketches.run_approx_busiest_blocks(spark, tables.path).collect(), exact
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_expr = "concat('busy', int(sqrt(id % 997)))"
    block_expr = f"CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN {frequent_expr} ELSE string(id) END AS block"
    incidents = spark.range(0, 400_000, numPartitions=4).selectExpr(
        block_expr, "TIMESTAMP_NTZ '2019-01-01' AS occurred_at"
    )
    exact = Counter((2019, name) for name in incidents.toArrow()["block"].to_pylist())
    check_busiest_blocks(sketches.approx_busiest_blocks(incidents).collect(), exact)


def test_range_bounds_contain_exact_count_and_are_tight(spark, tables):
    def count_with_margin(sign):
        bbox_filter = " AND ".join(
            f"{axis} BETWEEN {axis}_min - {sign} * 0.01 AND {axis}_max + {sign} * 0.01"
            for axis in "xy"
        )
        time_filter = f"occurred_at BETWEEN start_at - {sign} * INTERVAL 31 DAY AND end_at + {sign} * INTERVAL 31 DAY"
        return dict(tables.query(f"""SELECT request_id,
                    count(occurred_at) FILTER (x_min <= x_max AND y_min <= y_max AND start_at <= end_at)
                FROM ({load_statement("read_requests")}) LEFT JOIN {TIMED_INCIDENTS_SQL} ON {bbox_filter} AND {time_filter}
                WHERE is_valid GROUP BY request_id"""))

    shrunk = count_with_margin(-1)
    exact = count_with_margin(0)
    expanded = count_with_margin(1)
    estimates = range_counts.run_approx_range_counts(spark, tables.path).collect()
    assert sorted(row.request_id for row in estimates) == sorted(exact)
    for request_id, lower_bound, estimate, upper_bound in estimates:
        assert (
            shrunk[request_id]
            <= lower_bound
            <= exact[request_id]
            <= upper_bound
            <= expanded[request_id]
        )
        assert lower_bound <= estimate <= upper_bound


@pytest.mark.parametrize("name", ["medium", "large"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, name):
    tables = request.getfixturevalue(name)
    counts = Counter(
        (row.zip_code, row.at.year, row.at.month) for row in tables.dated_incidents()
    )
    rows = forecast.run_zone_forecast(spark, tables.path).collect()
    assert len(rows) == 12 * len({zone for zone, year, _ in counts if year < 2020})
    for zone, month_start, predicted, actual, year_before in rows:
        assert predicted >= 0 and (actual, year_before) == (
            counts[zone, 2020, month_start.month],
            counts[zone, 2019, month_start.month],
        )
    assert sum((row.forecast - row.actual) ** 2 for row in rows) < 0.75 * sum(
        (row.year_before - row.actual) ** 2 for row in rows
    )


def test_forecast_does_not_leak_future_data(spark, awkward):
    incidents = load_table(spark, awkward.path, "incidents")
    with_future, without_future = (
        forecast.forecast_zone_incidents(df, 2019).drop("actual")
        for df in (incidents, incidents.where("date_text NOT LIKE '%/2019 %'"))
    )
    assert_same_rows(with_future, without_future.collect())


def test_every_zone_is_assigned_to_nearest_cluster_centroid(spark, tables):
    typed_rows = [
        row for row in tables.rows("incidents") if row.primary_type is not None
    ]
    type_counts = {
        zone: Counter(row.primary_type for row in rows)
        for zone, rows in group_rows(typed_rows, lambda row: row.zip_code).items()
        if len(rows) >= 10
    }
    types = sorted({row.primary_type for row in typed_rows})
    profiles = {
        zone: np.array([counts[key] for key in types]) / counts.total()
        for zone, counts in type_counts.items()
    }

    zones = mix.run_zone_profiles(spark, tables.path).collect()
    assert {zone.zip_code: zone.incidents for zone in zones} == {
        zone: counts.total() for zone, counts in type_counts.items()
    }
    clusters = group_rows(zones, lambda zone: zone.profile_group)
    assert len(clusters) == 5 and all(
        name == min(zone.zip_code for zone in members)
        for name, members in clusters.items()
    )
    centroids = {
        name: np.mean([profiles[zone.zip_code] for zone in members], axis=0)
        for name, members in clusters.items()
    }
    for zone in zones:
        distances = {
            name: math.dist(profiles[zone.zip_code], centroid)
            for name, centroid in centroids.items()
        }
        assert zone.distance == pytest.approx(distances[zone.profile_group], abs=1e-9)
        assert zone.distance <= min(distances.values()) + 1e-9


def test_distinct_counts_return_grand_total_row_when_no_timestamp_parses(spark):
    schema = "zip_code string, case_number string, block string, date_text string"
    incidents = make_df(spark, [("a", "b", "c", "junk")], schema)
    assert sketches.estimate_distinct_counts(
        sketches.distinct_summaries(incidents)
    ).collect() == [(None, None, 0, 0, 0)]
