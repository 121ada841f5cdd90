"""Tests for column functions, filters and projections."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col

from blotter.functions import geometry, sphere, times
from blotter.functions.casts import lenient_cast
from blotter.functions.sql import register_spatial_sql
from blotter.operators import filters
from blotter.operators.incidents import filter_between_midnights, filter_by_days
from blotter.operators.projection import derive_columns, normalize_columns
from blotter.session import overridden
from tests.support.plain_geometry import rectangle
from tests.support.tables import make_df

SQUARE_WITH_HOLE = [rectangle(0.0, 0.0, 4.0, 4.0), rectangle(1.0, 1.0, 2.0, 2.0)[::-1]]
RINGS_SCHEMA = "rings array<array<struct<x:double,y:double>>>"


def evaluate(spark, texts, expression):
    return dict(
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_int_cast_truncates_fraction_and_returns_null_for_invalid_input(
    spark, any_ansi_mode
):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "+7": 7,
        "007": 7,
        " 8 ": 8,
        "5.": 5,
        "-2147483648.9": -(2**31),
    }
    expected |= dict.fromkeys(
        ["1e3", "abc", "", ".", "-", "2147483648", "\t9", "9\n", "٣", None]
    )
    assert evaluate(spark, expected, lenient_cast("text", "int")) == expected


def test_bigint_cast_preserves_precision(spark):
    expected = {
        "9007199254740993.9": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    assert evaluate(spark, expected, lenient_cast("text", "bigint")) == expected


def test_double_cast_accepts_only_finite_decimal_strings(spark, any_ansi_mode):
    expected = {" -87.5 ": -87.5, "+4.15E1": 41.5, "3": 3.0, "1e-999": 0.0}
    expected |= dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "-inf",
            "1e999",
            "41,8",
            "1d",
            "1f",
            "0x1p3",
            "1 2",
            "",
            None,
        ]
    )
    assert evaluate(spark, expected, lenient_cast("text", "double")) == expected


def test_cast_rejects_unsupported_type():
    with pytest.raises(ValueError, match="date"):
        lenient_cast("text", "date")


def test_timestamp_parsing_is_strict(spark, any_ansi_mode):
    expected = {
        "01/02/2019 12:00:01 AM": dt.datetime(2019, 1, 2, 0, 0, 1),
        "02/29/2020 12:30:00 pm": dt.datetime(2020, 2, 29, 12, 30),
        "12/31/9999 11:59:59 Pm": dt.datetime(9999, 12, 31, 23, 59, 59),
        "03/11/2018 02:30:00 AM": dt.datetime(2018, 3, 11, 2, 30),
    }
    malformed = [
        "1/2/2019 1:00:00 PM",
        "02/29/2019 01:00:00 AM",
        "01/02/2019 13:00:00 PM",
        "01/02/2019 00:10:00 AM",
    ]
    malformed += [
        "01/02/2019 01:00:60 PM",
        "01/02/0000 01:00:00 PM",
        " 01/02/2019 01:00:00 PM",
        "01/02/2019 01:00:00 PM\n",
    ]
    expected |= dict.fromkeys([*malformed, "01/02/2019", "junk", None])
    assert evaluate(spark, expected, times.parse_timestamp("text")) == expected


def test_timestamp_formatting_and_epoch_seconds_ignore_dst_gaps(spark):
    texts = [
        "03/11/2018 02:30:00 AM",
        "01/01/0001 12:00:00 AM",
        "07/04/2019 12:05:09 PM",
    ]
    parsed = make_df(spark, [(text,) for text in texts], "text string").withColumn(
        "at", times.parse_timestamp("text")
    )
    converted = parsed.select(
        "*", times.format_timestamp("at"), times.epoch_seconds("at")
    )
    for text, timestamp, formatted, seconds in converted.collect():
        assert (formatted, seconds) == (
            text,
            (timestamp - dt.datetime(1970, 1, 1)).total_seconds(),
        )


@pytest.mark.parametrize(
    "value", [None, "", "3/15/2019", "02/30/2019", "2019-03-15", "03/15/2019\n"]
)
def test_parse_date_arg_rejects_invalid_dates(value):
    with pytest.raises(ValueError):
        times.parse_date_arg(value)


def test_day_filter_includes_full_end_date_and_midnight_filter_only_its_start(spark):
    times_of_day = ["12:00:00 AM", "12:00:01 AM", "11:59:59 PM"]
    df = make_df(
        spark,
        [(f"03/15/2019 {time}",) for time in times_of_day]
        + [("03/16/2019 12:00:00 AM",)],
        "date_text string",
    )
    date_range = filters.DateRange.of("03/15/2018", "03/15/2019")
    assert (
        filter_by_days(df, date_range).count(),
        filter_between_midnights(df, date_range).count(),
    ) == (3, 1)
    assert filter_by_days(
        df, filters.DateRange(date_range.end, date_range.start)
    ).isEmpty()


def test_bbox_includes_boundary_and_inverted_bbox_is_empty(spark):
    points = make_df(
        spark,
        [(0.0, 0.0), (1.0, 1.0), (1.0, 1.1), (math.nan, 0.5), (None, 0.5)],
        "x double, y double",
    )
    assert (
        filters.filter_by_bbox(points, filters.BoundingBox.of("0", 0, 1, 1)).count()
        == 2
    )
    assert filters.filter_by_bbox(points, filters.BoundingBox(1, 0, 0, 1)).isEmpty()
    assert filters.filter_valid_coordinates(points).count() == 3


def test_normalize_columns_maps_header_variants_to_canonical_names(spark):
    df = make_df(
        spark,
        [],
        "`Case Number` string, PrimaryType string, Date string, ZIPCode string, X double, `Other one` string",
    )
    assert normalize_columns(df).columns == [
        "case_number",
        "primary_type",
        "date_text",
        "zip_code",
        "x",
        "Other one",
    ]


def test_columns_are_added_renamed_and_dropped(spark):
    derived = derive_columns(
        spark.range(1),
        add={"next": col("id") + 1},
        keep={"next": "n", "id": "helper"},
        drop=["helper"],
    )
    assert derived.first().asDict() == {"n": 1}


def test_covers_includes_boundary_and_excludes_hole_interior(spark):
    expected = {
        (3, 3): True,
        (0, 2): True,
        (4, 4): True,
        (1, 1.5): True,
        (2, 4): True,
        (1.5, 1.5): False,
        (5, 4): False,
        (-1, 4): False,
    }
    points = make_df(
        spark,
        [(x, y, SQUARE_WITH_HOLE) for x, y in expected],
        f"x double, y double, {RINGS_SCHEMA}",
    )
    assert {
        (x, y): covered
        for x, y, covered in points.select("x", "y", geometry.covers()).collect()
    } == expected


def test_polygon_metrics_account_for_holes(spark):
    shapes = make_df(spark, [(SQUARE_WITH_HOLE,), (None,), ([],)], RINGS_SCHEMA)
    columns = (
        geometry.area(),
        geometry.ring_count(),
        geometry.vertex_count(),
        sphere.area_km2() > 0,
    )
    metrics = shapes.select(*columns).collect()
    assert list(map(tuple, metrics)) == [
        (15.0, 2, 10, True),
        (0.0, 0, 0, False),
        (0.0, 0, 0, False),
    ]


def test_sql_functions_register_idempotently_and_handle_nulls(spark):
    register_spatial_sql(spark)
    register_spatial_sql(spark)
    df = make_df(
        spark,
        [
            (3.0, SQUARE_WITH_HOLE),
            (math.inf, SQUARE_WITH_HOLE),
            (None, SQUARE_WITH_HOLE),
            (3.0, None),
        ],
        f"x double, {RINGS_SCHEMA}",
    )
    results = df.selectExpr(
        "ST_CreatePoint(x, 3).y", "ST_Covers(rings, ST_CreatePoint(x, 3))"
    ).collect()
    assert list(map(tuple, results)) == [
        (3.0, True),
        (None, False),
        (None, False),
        (3.0, False),
    ]
