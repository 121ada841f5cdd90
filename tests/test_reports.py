"""Test report output files, input handling and the CLI."""

import csv
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter import cli
from blotter.functions.sql import register_spatial_sql
from blotter.operators.filters import BoundingBox, DateRange
from blotter.operators.spatial_join import ShapeIndex
from blotter.plans.reports import categories, own_sql, ranges
from blotter.plans.reports.public import mask_incidents
from blotter.schema import RINGS_TYPE
from blotter.sources.parquet import load_table, table_path
from blotter.sources.replay import replay_archives, replay_exports
from blotter.statements import load_statement
from tests.support import plain_shapefiles
from tests.support.plain_geometry import haversine_metres, rectangle
from tests.support.tables import (
    assert_same_rows,
    make_df,
    group_rows,
    get_physical_plan,
)

BOX = ["-87.64", "41.87", "-87.61", "41.90"]


def read_report_rows(report_dir):
    (csv_path,) = report_dir.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_range_report_writes_single_csv_matching_reference_sql(
    spark, awkward, tmp_path
):
    cli.main(
        [
            "range-report",
            table_path(awkward.path, "incidents"),
            str(tmp_path),
            "01/01/2000",
            "01/01/2010",
            *BOX,
        ]
    )
    header, *rows = read_report_rows(tmp_path)
    assert header == ["X", "Y", "CaseNumber", "CrimeTimestamp"]
    assert_same_rows(
        [
            (float(x), float(y), case_number or None, timestamp)
            for x, y, case_number, timestamp in rows
        ],
        awkward.query(load_statement("range_report")),
    )


def test_category_counts_accept_pascal_case_column_names(spark, small, tmp_path):
    incidents = load_table(spark, small.path, "incidents").selectExpr(
        "primary_type AS PrimaryType", "date_text AS Date"
    )
    incidents.write.parquet(str(tmp_path / "table"))
    cli.main(
        [
            "category-counts",
            str(tmp_path / "table"),
            str(tmp_path / "report"),
            "03/15/2018",
            "03/15/2019",
        ]
    )
    header, *rows = read_report_rows(tmp_path / "report")
    assert header == ["PrimaryType", "count"]
    assert_same_rows(
        [(category or None, int(count)) for category, count in rows],
        small.query(load_statement("category_counts")),
    )


def test_empty_reports_include_header(spark, small, tmp_path):
    incidents_path = table_path(small.path, "incidents")
    categories.write_category_counts(
        spark, incidents_path, str(tmp_path / "types"), "01/01/1900", "01/02/1900"
    )
    ranges.write_range_report(
        spark,
        incidents_path,
        str(tmp_path / "range"),
        "01/01/2000",
        "01/01/2010",
        BOX[::-1],
    )
    assert read_report_rows(tmp_path / "types") == [["PrimaryType", "count"]]
    assert read_report_rows(tmp_path / "range") == [
        ["X", "Y", "CaseNumber", "CrimeTimestamp"]
    ]


@pytest.mark.parametrize(
    "start, bounds",
    [
        ("1/1/2000", BOX),
        (None, BOX),
        ("01/01/2000", BOX[:3]),
        ("01/01/2000", ["nan", *BOX[1:]]),
    ],
)
def test_rejects_invalid_arguments_before_reading_data(start, bounds):
    with pytest.raises(ValueError):
        ranges.write_range_report(
            None, "missing", "unused", start, "01/01/2010", bounds
        )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["category-counts", "in", "out", "03/15/2018"],
        ["category-counts", "in", "out", "x", "y"],
        ["run", "nothing", "in"],
    ],
)
def test_cli_rejects_incomplete_or_invalid_commands(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_core_commands_run_end_to_end_from_raw_files(spark, small, tmp_path, capsys):
    exports = replay_exports(load_table(spark, small.path, "incident_lines"))
    zone_archives = replay_archives(load_table(spark, small.path, "zone_files"))
    cli.main(["prepare", exports, zone_archives, str(tmp_path / "incidents.parquet")])
    cli.main(
        [
            "zone-counts",
            str(tmp_path / "incidents.parquet"),
            zone_archives,
            str(tmp_path / "map"),
        ]
    )
    cli.main(
        ["run", "count_by_zone", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    (files,) = plain_shapefiles.read_file_sets(str(tmp_path / "map" / "version=0"))
    shapefile_counts = {
        (record.ZIPCode, int(record.TotalCrime))
        for record in plain_shapefiles.records(files)
    }
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), shapefile_counts)

    cli.main(["predict-arrests", str(tmp_path / "incidents.parquet")])
    stdout = capsys.readouterr().out
    assert len(re.findall(r"\|[01]\.0 *\|[01]\.0 *\|", stdout)) == 10
    assert re.search(r"Trained in .* precision 0\.\d+, recall 0\.\d+", stdout)


def test_range_report_pushes_down_bbox_filter_and_parses_timestamps_once(spark, small):
    report = ranges.range_report(
        load_table(spark, small.path, "incidents"),
        DateRange.of("01/01/2000", "01/01/2010"),
        BoundingBox.of(*BOX),
    )
    plan = get_physical_plan(report)
    assert "GreaterThanOrEqual(x,-87.64)" in plan
    assert (
        "ReadSchema: struct<x:double,y:double,case_number:string,date_text:string>"
        in plan
    )
    assert plan.count("RLIKE") == 1 and "Exchange" not in plan


def test_batch_reports_list_every_match(spark, awkward, tmp_path):
    incidents, requests = (
        load_table(spark, awkward.path, name)
        for name in ("incidents", "report_requests")
    )
    summary = ranges.batch_range_reports(incidents, requests, f"{tmp_path}/new")
    written_counts = (
        spark.read.csv(f"{tmp_path}/new", header=True)
        .groupBy(col("RequestId").cast("bigint"))
        .count()
    )
    assert_same_rows(
        written_counts,
        summary.where("matches > 0").select("request_id", "matches").collect(),
    )
    assert not any("incidents.parquet" in file for file in summary.inputFiles())


def test_spatial_sql_scans_premises_once_and_salts_hot_cell(spark, as_if_huge):
    premises = spark.range(3000).selectExpr(
        "id AS premises_id", "if(id = 0, 9D, 0.5 + id / 1e6) AS x", "0.5D AS y"
    )
    square = [(7, "D7", [rectangle(0.0, 0.0, 0.9, 0.9)])]
    register_spatial_sql(spark)
    index = ShapeIndex.build(
        make_df(spark, square, f"area_id bigint, area_code string, rings {RINGS_TYPE}")
    )
    index.register("districts", premises)
    result = own_sql.sql_over_views(
        spark, own_sql.PREMISES_AREAS_SQL, {"premises": premises}
    )
    assert get_physical_plan(result).count("Range (0, 3000") == 1
    assert_same_rows(result.groupBy("area_code").count(), [("D7", 2999), (None, 1)])
    join_keys = premises.selectExpr(
        "districts_cells(ST_CreatePoint(x, y), xxhash64(premises_id)) AS cells"
    )
    assert join_keys.groupBy("cells").count().agg(F.max("count")).first()[0] < 400


def test_query_parameters_prevent_sql_injection(spark):
    query = "SELECT id, :text AS text FROM numbers WHERE string(id) != :text"
    tables = {"numbers": spark.range(1)}
    for payload in ("0' OR '1'='1", "'; DROP VIEW numbers; --", "${spark.app.name}"):
        assert own_sql.sql_over_views(
            spark, query, tables, {"text": payload}
        ).collect() == [(0, payload)]
    with pytest.raises(TypeError):
        own_sql.sql_over_views(spark, query, tables, {"text": expr("id")})


@pytest.mark.parametrize("addresses", [7, 8, 100])
def test_masked_points_satisfy_k_anonymity(spark, addresses):
    # Give each address a unique primary_type so masked rows can be traced back to it.
    rows = [
        (i / 1000, i % 7 / 1000, str(i), None, None)
        for i in range(addresses)
        for _ in range(3)
    ]
    incidents = make_df(
        spark,
        rows,
        "x double, y double, primary_type string, arrest string, date_text string",
    )
    rows_by_point = group_rows(
        mask_incidents(incidents).collect(), lambda row: (row.x, row.y)
    )
    address_counts = {
        point: len({row.primary_type for row in group})
        for point, group in rows_by_point.items()
    }
    assert (
        sum(map(len, rows_by_point.values())) == len(rows)
        and sum(address_counts.values()) == addresses
    )
    assert (
        list(address_counts) == [(None, None)]
        if addresses < 8
        else min(address_counts.values()) >= 8
    )


def test_masked_points_stay_within_reported_distance_of_address(spark):
    # Addresses are grouped in eights: one group per town, and a third that would span the remainder of both.
    points = [(town_x + i / 1000, 0.001) for town_x in (1.0, 50.0) for i in range(12)]
    rows = [(*point, str(i), None, None) for i, point in enumerate(points)]
    incidents = make_df(
        spark,
        rows,
        "x double, y double, primary_type string, arrest string, date_text string",
    )
    masked_rows = mask_incidents(incidents).collect()
    rows_with_coords = [row for row in masked_rows if row.x is not None]
    assert (len(masked_rows), len(rows_with_coords)) == (24, 16)
    assert all(
        haversine_metres(points[int(row.primary_type)], (row.x, row.y))
        <= row.within_m
        == 400
        for row in rows_with_coords
    )
