"""Small test cases with hand-computed results for jobs otherwise checked only against their reference SQL."""

import datetime as dt

from blotter.ml.features import index_labels
from blotter.plans.estimates.recent_counts import compute_delay_adjusted_counts
from blotter.plans.geography.tagging import count_border_incidents
from blotter.plans.geography.zone_statistics import compute_smoothed_zone_rates
from blotter.plans.hotspots.premises import compute_premises_risk_ratios
from blotter.plans.prediction.drift import compute_feed_drift
from blotter.plans.prediction.outcome import preview_predictions
from blotter.plans.quality.audits import audit_time_rounding
from blotter.plans.quality.duplicates import find_duplicate_groups
from blotter.plans.quality.history import (
    get_current_incidents,
    count_type_reclassifications,
)
from blotter.plans.quality.locations import impute_missing_points, find_outlier_points
from blotter.plans.trends.clearance import compute_time_to_arrest
from blotter.schema import RINGS_TYPE
from tests.support.plain_geometry import rectangle
from tests.support.tables import assert_same_rows, make_df


def march_timestamp(day, time_of_day="09:00:00 AM"):
    return f"03/{day:02}/2021 {time_of_day}"


def make_feed_df(spark, records, columns):
    """Build a feed from (id, March arrival day, *values) records, received at noon, with string ``columns``."""
    rows = [
        (n, dt.datetime(2021, 3, day, 12), incident_id, *values)
        for n, (incident_id, day, *values) in enumerate(records)
    ]
    columns_ddl = "".join(f", {name} string" for name in columns.split())
    return make_df(
        spark, rows, f"row_id bigint, received_at timestamp_ntz, id bigint{columns_ddl}"
    )


def test_duplicates_are_grouped_transitively_by_case_number_and_scene(spark):
    rows = [
        (1, " hx1", 0.0, "THEFT", march_timestamp(1)),
        (2, "HX1", 5.0, "THEFT", march_timestamp(2, "09:10:00 AM")),
        (3, "HX3", 5.0, "THEFT", march_timestamp(2, "09:40:00 AM")),
        (4, "HX4", 5.0, "THEFT", march_timestamp(2, "10:10:01 AM")),
        (5, " ", 5.0, "ARSON", march_timestamp(2, "09:10:00 AM")),
        (6, " ", 7.0, "ARSON", march_timestamp(2, "09:10:00 AM")),
    ]
    df = make_df(
        spark,
        rows,
        "id bigint, case_number string, x double, primary_type string, date_text string",
    )
    assert_same_rows(
        find_duplicate_groups(df.selectExpr("*", "0D AS y")),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)],
    )


def test_current_incidents_keep_latest_per_id_and_merge_null_ids_only_if_identical(
    spark,
):
    rows = [
        (1, "12/31/2020 09:00:00 AM", "z"),
        (1, march_timestamp(1), "a"),
        (1, "junk", "z"),
        (2, None, "a"),
        (2, None, "b"),
    ]
    rows += [(None, None, "a"), (None, None, "a"), (None, None, "b")]
    current_df = get_current_incidents(
        make_df(spark, rows, "id bigint, updated_on string, zip_code string")
    )
    assert_same_rows(
        current_df,
        [
            (1, march_timestamp(1), "a", 3),
            (2, None, "b", 2),
            (None, None, "a", 2),
            (None, None, "b", 1),
        ],
    )


def test_time_rounding_audit_assigns_coarsest_aligned_unit(spark):
    midnight = "12:00:00 AM"
    times = [f"01/01/2020 {midnight}"] * 3 + [
        march_timestamp(1, midnight),
        f"01/02/2020 {midnight}",
        "01/01/2020 12:00:00 PM",
    ]
    times += ["01/01/2020 12:00:01 AM", "yesterday"]
    audit_df = audit_time_rounding(
        make_df(
            spark,
            [("T", time) for time in times],
            "primary_type string, date_text string",
        )
    )
    single_count_rows = [
        ("T", unit, 1, 0.125)
        for unit in ("month", "day", "hour", "finer", "unreadable")
    ]
    assert_same_rows(audit_df, [("T", "year", 3, 0.375), *single_count_rows])


def test_points_far_from_their_reported_district_are_outliers(spark):
    shapes = [
        ("district", "1", [rectangle(0, 0, 1, 1)]),
        ("district", "2", [rectangle(2, 0, 3, 1)]),
    ]
    shapes.append(("ward", "1", [rectangle(0, 0, 9, 9)]))
    areas_df = make_df(
        spark, shapes, f"layer string, area_code string, rings {RINGS_TYPE}"
    )
    points = [
        ("1", 5.0, 0.5),
        ("1", 5.0, 0.5),
        ("2", 5.0, 0.5),
        ("9", 5.0, 0.5),
        ("1", 1.25, 0.5),
        ("1", 0.5, -0.5),
    ]
    outliers_df = find_outlier_points(
        make_df(spark, points, "district string, x double, y double"), areas_df
    )
    assert_same_rows(outliers_df, [(5.0, 0.5, 3, 2, 2.0), (0.5, -0.5, 1, 1, 0.5)])


def test_missing_point_is_imputed_from_most_frequent_point_in_block(spark):
    history = [("ELM", 1.0, 2.0, None)] * 3 + [
        ("ELM", 3.0, 4.0, None),
        ("OAK", 5.0, 6.0, None),
    ]
    records = [
        (1, 1, "ELM", "abc", "2"),
        (2, 1, "OAK", "0", "0"),
        (3, 1, "ELM", "0", "7"),
        (4, 1, "ASH", None, "1"),
    ]
    incidents_df = make_df(
        spark, history, "block string, x double, y double, arrest string"
    )
    assert_same_rows(
        impute_missing_points(make_feed_df(spark, records, "block x y"), incidents_df),
        [
            (0, 1, "ELM", 1.0, 2.0, 0.75),
            (1, 2, "OAK", 5.0, 6.0, 1.0),
            (3, 4, "ASH", None, None, None),
        ],
    )


def test_recent_counts_are_adjusted_for_reporting_delay(spark):
    # Of the four incidents on 1 March, one arrived that day, one a day later and two after two days.
    arrivals = [(1, 1), (1, 2), (1, 3), (1, 3), (4, 4), (4, 5), (4, 5), (5, 5), (5, 5)]
    records = [
        (n, arrival_day, march_timestamp(event_day), "T")
        for n, (event_day, arrival_day) in enumerate(arrivals)
    ]
    feed_df = make_feed_df(
        spark, [*records, (0, 5, march_timestamp(5), "T")], "date_text primary_type"
    )
    expected = [
        ("T", dt.date(2021, 3, 4), 3, 0.5, 6.0),
        ("T", dt.date(2021, 3, 5), 2, 0.25, 8.0),
    ]
    assert_same_rows(compute_delay_adjusted_counts(feed_df, horizon_days=2), expected)


def test_risk_ratios_control_for_colocated_premises(spark):
    # Bars triple the incident count and stations have no effect, but three of four stations share a cell with a bar.
    cells = [
        (["home"], 2),
        (["bar"], 6),
        (["station"], 2),
        *[(["bar", "station"], 6)] * 3,
    ]
    premises = [
        (kind, 10.0 * n + 0.5, 0.5)
        for n, (kinds, _) in enumerate(cells)
        for kind in kinds
    ]
    incidents = [
        (10.0 * n + 0.5, 0.5)
        for n, (_, count) in enumerate(cells)
        for _ in range(count)
    ] + [(99.0, 9.0)]
    input_dfs = make_df(spark, incidents, "x double, y double"), make_df(
        spark, premises, "kind string, x double, y double"
    )
    ratios_df = compute_premises_risk_ratios(
        *input_dfs, kinds=["bar", "station"], cells_per_degree=1
    )
    assert_same_rows(ratios_df, [("bar", 36, 24, 3.0), ("station", 36, 20, 1.0)])


def test_smoothing_shrinks_low_population_zones_more_towards_overall_rate(spark):
    # Rates of 0.5 and 0.1 have a weighted variance of 0.03 around the overall 0.2; sampling variance is 0.2 / 20.
    incidents_df = make_df(
        spark, [("a",)] * 5 + [("b",)] * 3 + [("c",)], "zip_code string"
    )
    zones_df = make_df(
        spark,
        [("a", 10), ("b", 20), ("b", 10), ("c", 0)],
        "zcta5ce10 string, population int",
    )
    expected = [("a", 5, 10, 500.0, 0.5, 350.0), ("b", 3, 30, 100.0, 0.75, 125.0)]
    assert_same_rows(compute_smoothed_zone_rates(incidents_df, zones_df), expected)


def test_time_to_arrest_right_censors_open_incidents(spark):
    # Four incidents are at risk: two are cleared (after 1 and 4 days) and two are censored (after 2 and 4 days).
    records = [
        (1, 1, "false"),
        (1, 2, "true"),
        (2, 3, "false"),
        (3, 1, "false"),
        (3, 5, "true"),
        (4, 1, "false"),
    ]
    feed_df = make_feed_df(
        spark,
        [(*row, "T") for row in [*records, (5, 1, "true")]],
        "arrest primary_type",
    )
    assert_same_rows(
        compute_time_to_arrest(feed_df), [("T", 1, 4, 1, 0.25), ("T", 4, 2, 1, 0.625)]
    )


def test_reclassification_compares_first_arrival_with_latest_update(spark):
    records = [
        (1, 1, march_timestamp(1), "ROBBERY"),
        (1, 2, march_timestamp(5), "THEFT"),
        (1, 3, march_timestamp(2), "ARSON"),
    ]
    records += [(n, 1, march_timestamp(1), "ROBBERY") for n in (2, 3, 4)] + [
        (5, 1, None, "THEFT")
    ]
    transitions_df = count_type_reclassifications(
        make_feed_df(spark, records, "updated_on primary_type")
    )
    expected = [
        ("ROBBERY", "THEFT", 1, 0.25),
        ("ROBBERY", "ROBBERY", 3, 0.75),
        ("THEFT", "THEFT", 1, 1.0),
    ]
    assert_same_rows(transitions_df, expected)


def test_feed_drift_equals_total_variation_distance(spark):
    # Relative to a 50/50 baseline of A and B, the share of A rises by 0.2 and that of the unseen C by 0.1.
    baseline_df = make_df(spark, [("A",), ("B",)], "primary_type string")
    feed_df = make_feed_df(
        spark,
        [(n, 1, category) for n, category in enumerate("AAAAAAABBC")],
        "primary_type",
    )
    drift_df = compute_feed_drift(feed_df, baseline_df, ["primary_type"])
    assert_same_rows(
        drift_df, [(dt.date(2021, 3, 1), "primary_type", 10, 0.3, 0.1, "A")]
    )


def test_border_incident_near_two_zones_is_counted_once(spark):
    zones_df = make_df(
        spark,
        [([rectangle(0, 0, 4, 4)],), ([rectangle(4, 0, 8, 4)],)],
        f"rings {RINGS_TYPE}",
    )
    points = [
        ("a", 3.8, 2.0),
        ("a", 3.8, 2.0),
        ("a", 2.0, -0.5),
        ("a", 2.0, 2.0),
        ("b", 8.4, 4.4),
    ]
    incidents_df = make_df(
        spark, points, "zip_code string, x double, y double"
    ).selectExpr("*", "'true' AS arrest")
    assert_same_rows(
        count_border_incidents(incidents_df, zones_df, reach=0.5),
        [("a", 4, 3, 0.75), ("b", 1, 0, 0.0)],
    )


def test_preview_predictions_returns_first_ten_rows_ordered_by_id(spark):
    rows = [
        (n, f"T{n}", f"D{n}", str(n % 2 == 1).lower(), float(n % 2), float(n % 3 == 0))
        for n in range(30, 0, -1)
    ]
    schema = "id bigint, primary_type string, description string, arrest string, label double, prediction double"
    assert preview_predictions(
        make_df(spark, rows, schema).repartition(4)
    ).collect() == [row[1:] for row in rows[:-11:-1]]


def test_index_labels_preserves_explicit_order_regardless_of_frequency(spark):
    df = make_df(
        spark, [("true",), ("true",), ("false",), ("Y",), (None,)], "arrest string"
    )
    indexed_df = index_labels(df, {"arrest": "label"}, labels=["false", "true"])
    assert_same_rows(
        indexed_df, [("true", 1), ("true", 1), ("false", 0), ("Y", 2), (None, 2)]
    )
