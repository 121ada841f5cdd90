"""Tests for CSV and shapefile I/O, versioned tables and the shared working directory."""

import bz2
import datetime as dt
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from blotter import workspace
from blotter.schema import POINT_TYPE, RINGS_TYPE
from blotter.session import overridden
from blotter.sources.csv import csv_scan, csv_sink, read_report
from blotter.sources.parquet import verify_schema
from blotter.sources.shapefile import dbf, shapefile_scan, shapefile_sink
from blotter.sources.versions import SnapshotTable
from tests.support import plain_shapefiles as plain
from tests.support.plain_geometry import rectangle
from tests.support.tables import assert_same_rows, make_df

# Synthetic data: three valid records among deliberately malformed lines.
CSV_TEXT = (
    "a,b c,d\n"
    '1,"say ""hi"", ok", x \n'
    "short,2\n"
    "1,2,3,4\n"
    '1,2,"open\n'
    '1,b"c,3\n'
    "\n"
    "a,b c,d\n"
    ',"",#\\\r\n'
    '"""",\\",3\n'
    '#é,"\\",""""\n'
)
CSV_RECORDS = [("1", 'say "hi", ok', " x "), (None, None, "#\\"), ("#é", "\\", '"')]

FIELDS = [("CODE", "C", 5), ("NAME", "C", 12), ("POP", "N", 9)]
SHAPES = [
    [rectangle(0.0, 0.0, 4.0, 4.0), rectangle(1.0, 1.0, 2.0, 2.0)[::-1]],
    [rectangle(5.0, 5.0, 6.0, 6.0)],
    None,
]
RECORDS = [("00601", " Süd", "1200"), ("00602", "Deleted", "1"), ("00603", "", "")]
ROWS = [(1, "00601", " Süd", 1200, SHAPES[0]), (3, "00603", None, None, None)]


def inject_failure(df, column):
    return df.withColumn(
        column, expr(f"if({column} = 7, raise_error('stopped'), {column})")
    )


@pytest.mark.parametrize(
    "suffix, pack", [("", bytes), (".bz2", bz2.compress), (".gz", gzip.compress)]
)
def test_csv_scan_drops_malformed_records_regardless_of_column_pruning(
    spark, tmp_path, suffix, pack
):
    (tmp_path / f"records.csv{suffix}").write_bytes(pack(CSV_TEXT.encode()))
    df = csv_scan(spark, str(tmp_path))
    assert df.columns == ["a", "b c", "d"]
    assert_same_rows(df, CSV_RECORDS)
    assert df.count() == len(df.select("a").collect()) == len(CSV_RECORDS)


def test_csv_scan_supports_backslash_escape(spark, tmp_path):
    (tmp_path / "records.csv").write_text(
        'a,b\n1,"say \\"hi\\", \\\\"\n2,"open\\"\n3,plain\n'
    )
    assert_same_rows(
        csv_scan(spark, str(tmp_path), escape="\\"),
        [("1", 'say "hi", \\'), ("3", "plain")],
    )


@pytest.mark.parametrize(("single_file", "files"), [(True, 1), (False, 4)])
def test_csv_sink_respects_single_file_without_reducing_parallelism(
    spark, as_if_huge, tmp_path, single_file, files
):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id % 25 + 25 * spark_partition_id() AS id"
    )
    csv_sink(df, str(tmp_path), single_file)
    assert len(list(tmp_path.glob("*.csv"))) == files
    assert_same_rows(
        read_report(spark, str(tmp_path), "id bigint"), [(i,) for i in range(100)]
    )


def test_csv_sink_overwrites_output_and_preserves_spaces_and_quotes(spark, tmp_path):
    df = make_df(spark, [(' a "b", c ',), (" d ",)], "text string")
    csv_sink(df.repartition(2), str(tmp_path))
    (report_path,) = tmp_path.glob("*.csv")
    assert sorted(report_path.read_text().splitlines()) == [
        " d ",
        '" a ""b"", c "',
        "text",
    ]
    csv_sink(df.where("text = 'absent'"), str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["text\n"]


@pytest.mark.parametrize("range_bytes", [1, 1 << 20])
@pytest.mark.parametrize(
    "code_page, encoding", [(None, "latin-1"), (b"UTF-8\r\n", "utf-8")]
)
def test_shapefile_scan_uses_archive_encoding_for_any_range_size(
    spark, tmp_path, code_page, encoding, range_bytes
):
    files = plain.members(SHAPES, RECORDS, FIELDS, encoding=encoding, deleted=[2]) | (
        {"cpg": code_page} if code_page else {}
    )
    (tmp_path / "a b%.zip").write_bytes(
        plain.zipped({**files, "shp.xml": b"unrelated"}, "sub/folder/zones")
    )
    df = shapefile_scan(spark, str(tmp_path), range_bytes=range_bytes)
    assert df.columns == ["file_name", "record_no", "CODE", "NAME", "POP", "rings"]
    assert sorted(map(tuple, df.collect())) == [("a b%.zip", *row) for row in ROWS]


def test_shapefile_scan_reads_unzipped_files_with_uppercase_extensions(spark, tmp_path):
    for suffix, content in plain.members(SHAPES, RECORDS, FIELDS, deleted=[2]).items():
        (tmp_path / f"ZONES.{suffix.upper()}").write_bytes(content)
    assert (
        sorted(
            map(
                tuple,
                shapefile_scan(spark, str(tmp_path / "ZONES.SHP"))
                .drop("file_name")
                .collect(),
            )
        )
        == ROWS
    )


@pytest.mark.parametrize(
    "name, codec",
    [
        ("", "iso8859-1"),
        ("88591", "iso8859-1"),
        ("ANSI 1252", "cp1252"),
        ("65001", "utf-8"),
    ],
)
def test_resolve_encoding_maps_code_pages_to_codecs(name, codec):
    assert dbf.resolve_encoding(name) == codec


def test_shapefile_scan_rejects_unsupported_and_corrupt_archives(spark, tmp_path):
    valid_files = plain.members(SHAPES, RECORDS, FIELDS)
    archives = {
        "unsupported shape type 3": plain.members(
            SHAPES, RECORDS, FIELDS, shape_type=3
        ),
        "cut short": {**valid_files, "shp": valid_files["shp"][:-30]},
        "lacks zones.shx": {"shp": valid_files["shp"], "dbf": valid_files["dbf"]},
    }
    for i, (expected_error, files) in enumerate(archives.items()):
        (tmp_path / f"{i}.zip").write_bytes(plain.zipped(files))
        with pytest.raises(PySparkException, match=expected_error):
            shapefile_scan(
                spark, str(tmp_path / f"{i}.zip"), f"rings {RINGS_TYPE}"
            ).collect()


def test_shapefile_scan_raises_when_no_shapefiles_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        shapefile_scan(spark, str(tmp_path))


def test_shapefile_sink_orients_rings_by_nesting_and_truncates_field_names(
    spark, tmp_path
):
    shell = rectangle(0.0, 0.0, 9.0, 9.0)
    island = rectangle(3.0, 3.0, 3.5, 3.5)
    hole = [(0.0, 0.0), (8.0, 2.0), (2.0, 8.0), (0.0, 0.0)]
    rows = [
        ("00601", [hole[::-1], shell[::-1], island[::-1]], 2**62 + 1),
        ("00602", None, None),
    ]
    output_dir = shapefile_sink(
        make_df(spark, rows, f"ZIPCode string, rings {RINGS_TYPE}, TotalCrimes bigint"),
        str(tmp_path),
    )
    (files,) = plain.read_file_sets(output_dir)
    actual = sorted(
        (record.ZIPCode, record.shape, record.TotalCrime)
        for record in plain.records(files)
    )
    assert actual == [
        ("00601", [hole, shell, island], str(2**62 + 1)),
        ("00602", None, None),
    ]


def test_shapefile_round_trip_preserves_all_attribute_types(spark, tmp_path):
    rows = [
        ((1.5, -2.25), " é\t", -(2**63), 0.1 + 0.2, True, dt.date(2019, 3, 15)),
        ((0.0, 0.0), "b", 0, -1.2345678901234567e-300, False, None),
        (None,) * 6,
    ]
    df = make_df(
        spark,
        rows,
        f"point {POINT_TYPE}, text string, whole bigint, real double, flag boolean, day date",
    )
    result_df = shapefile_scan(spark, shapefile_sink(df, str(tmp_path))).select(
        df.columns
    )
    assert result_df.dtypes == df.dtypes
    assert set(map(tuple, result_df.collect())) == set(rows)


def test_shapefile_sink_rejects_field_names_that_collide_after_truncation(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="collide"):
        shapefile_sink(
            make_df(spark, [], f"point {POINT_TYPE}, TotalCrimes int, totalcrime2 int"),
            str(tmp_path),
        )


def test_shapefile_sink_splits_large_output_by_part_size(spark, tmp_path):
    df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "named_struct('x', double(id), 'y', 0D) AS point", "id"
    )
    file_sets = plain.read_file_sets(
        shapefile_sink(df, str(tmp_path), single_file=False, part_bytes=20_000)
    )
    assert len(file_sets) == 8 and all(
        len(content) <= 20_100 for files in file_sets for content in files.values()
    )
    assert sorted(
        int(record.id) for files in file_sets for record in plain.records(files)
    ) == list(range(5000))


def test_shapefile_scan_reads_large_text_range_without_data_loss(spark, tmp_path):
    text_expr = (
        "lpad(string(id), 240, if(id % 1000 = 0, 'é' || repeat('x', 240), 'x')) AS text"
    )
    df = spark.range(100_000).selectExpr(
        "named_struct('x', 1D, 'y', 2D) AS point", text_expr
    )
    result_df = shapefile_scan(spark, shapefile_sink(df, str(tmp_path)))
    assert_same_rows(result_df.select("text"), df.select("text").collect())


def test_shapefile_sink_replaces_previous_export_only_on_success(spark, tmp_path):
    df = spark.range(0, 8, numPartitions=4).selectExpr(
        "named_struct('x', 0D, 'y', 0D) AS point", "id"
    )
    shapefile_sink(df, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        shapefile_sink(inject_failure(df, "id"), str(tmp_path), single_file=False)
    assert shapefile_scan(spark, str(tmp_path)).count() == 8
    (empty_file_set,) = plain.read_file_sets(
        shapefile_sink(df.where("id < 0"), str(tmp_path))
    )
    assert (
        plain.records(empty_file_set) == []
        and shapefile_scan(spark, str(tmp_path)).isEmpty()
    )


def test_shapefile_sink_exposes_only_latest_version_and_preserves_unrelated_files(
    spark, tmp_path
):
    df = spark.range(8).selectExpr("named_struct('x', 0D, 'y', 0D) AS point", "id")
    (tmp_path / "notes.txt").write_text("mine")
    for export_df in (df, df.where("id < 5"), df.where("id < 3")):
        output_dir = shapefile_sink(export_df, str(tmp_path))
    assert sorted(entry.name for entry in tmp_path.glob("[!.]*")) == [
        "notes.txt",
        "version=2",
    ]
    assert [
        len(plain.records(files)) for files in plain.read_file_sets(output_dir)
    ] == [3]


def test_shapefile_sink_output_is_independent_of_arrow_batch_size(spark, tmp_path):
    rows = [
        ("x" * n, None if n == 3 else [rectangle(-n, 0.0, 1.0, n + 1.0)] * (n % 2 + 1))
        for n in range(9)
    ]
    df = make_df(spark, rows, f"name string, rings {RINGS_TYPE}").coalesce(1)
    expected = plain.read_file_sets(shapefile_sink(df, str(tmp_path)))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert plain.read_file_sets(shapefile_sink(df, str(tmp_path))) == expected
    assert (
        sorted(expected[0]) == ["cpg", "dbf", "shp", "shx"]
        and len(plain.records(expected[0])) == 9
    )


def test_shapefile_scan_extracts_multi_range_archive_once(spark, tmp_path):
    files = plain.members(SHAPES, RECORDS, FIELDS)
    (tmp_path / "zones.zip").write_bytes(plain.zipped(files))
    shared_dir = Path(workspace.get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("unpacked-*/*.shp"))
    df = shapefile_scan(spark, str(tmp_path / "zones.zip"), range_bytes=1)
    assert df.count() == 3
    (shp_path,) = set(shared_dir.glob("unpacked-*/*.shp")) - existing_paths
    mtime_ns = shp_path.stat().st_mtime_ns
    assert (
        df.count() == 3
        and shp_path.stat().st_mtime_ns == mtime_ns
        and shp_path.read_bytes() == files["shp"]
    )


def test_shapefile_sink_does_not_commit_output_of_lost_task_attempt(spark, tmp_path):
    def write_partial_output(batches):
        (next(tmp_path.glob("_pending-*")) / "part-00000-lost.shp").write_bytes(
            b"cut short"
        )
        yield from batches

    df = spark.range(0, 8, numPartitions=2).selectExpr(
        "named_struct('x', 0D, 'y', 0D) AS point", "id"
    )
    output_dir = shapefile_sink(
        df.mapInArrow(write_partial_output, df.schema), str(tmp_path), single_file=False
    )
    assert [
        len(plain.records(files)) for files in plain.read_file_sets(output_dir)
    ] == [4, 4]


def test_snapshot_table_keeps_previous_version_when_replace_fails(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(8))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(table.read(), "id"))
    assert table.read().count() == 8
    table.replace(table.read().where("id < 3"))
    assert table.read().count() == 3


def test_verify_schema_rejects_wrong_column_order(spark):
    with pytest.raises(ValueError, match="expected the columns"):
        verify_schema(
            make_df(spark, [], "y double, x double"), {"x": "double", "y": "double"}
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_paths = set(Path(checkpoint_dir).glob("*/rdd-*"))
    workspace.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_paths
    assert workspace.scratch_path(spark, "label").startswith(checkpoint_dir)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
