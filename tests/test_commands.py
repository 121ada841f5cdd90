"""Tests for the CLI commands that maintain tables, models and streams."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit

from blotter import cli
from blotter.schema import EXPORT_HEADER
from blotter.sources.parquet import load_table, read_prepared, table_path
from blotter.sources.shapefile import shapefile_sink
from blotter.statements import load_statement
from blotter.workspace import scratch_path
from tests.support.tables import assert_same_rows
from tests.test_ingest import RECORD


@pytest.fixture(scope="module")
def release(spark, small):
    """Write the zones table as a shapefile so that CLI commands assign the same ZIP codes as the SQL statements."""
    zones = load_table(spark, small.path, "zones").select("zcta5ce10", "rings")
    return shapefile_sink(zones, scratch_path(spark, "release"))


def test_reports_read_only_current_version_of_upserted_table(
    spark, small, release, tmp_path
):
    incidents_path, feed_path = (
        table_path(small.path, name) for name in ("incidents", "incident_feed")
    )
    table_dir = str(tmp_path / "table")
    for _ in range(2):
        cli.main(
            ["upsert", table_dir, feed_path, release, "--start-from", incidents_path]
        )
    cli.main(["by-year", table_dir, str(tmp_path / "yearly"), "--by-place"])

    expected = small.db.sql(load_statement("upsert_incidents"))
    assert len(list((tmp_path / "table").glob("version=*"))) == 3
    assert_same_rows(
        read_prepared(spark, str(tmp_path / "yearly")).select(expected.columns),
        expected.fetchall(),
    )


def test_prepare_supports_backslash_escapes_and_joined_column_names(
    spark, release, tmp_path
):
    (tmp_path / "a.csv").write_text(RECORD.replace("OVER $100", r'"A \"B\", C"'))
    output = str(tmp_path / "table")
    cli.main(
        [
            "prepare",
            str(tmp_path / "a.csv"),
            release,
            output,
            "--escape",
            "\\",
            "--joined-names",
        ]
    )
    stored = spark.read.parquet(output)
    assert stored.columns[:5] + stored.columns[-2:] == [
        "x",
        "y",
        "ID",
        "CaseNumber",
        "Date",
        "UpdatedOn",
        "ZIPCode",
    ]
    assert read_prepared(spark, output).first().description == 'A "B", C'


def test_saved_model_batch_and_streaming_scores_match(spark, small, tmp_path):
    model_path = str(tmp_path / "model")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(table_path(small.path, "incident_feed"), landing_dir)
    cli.main(["train", table_path(small.path, "incidents"), model_path])
    cli.main(["score", str(landing_dir), model_path, str(tmp_path / "batch")])
    for _ in range(2):
        cli.main(
            [
                "stream",
                "arrest-scores",
                str(landing_dir),
                model_path,
                str(tmp_path / "live"),
            ]
        )

    batch_scores, stream_scores = (
        spark.read.parquet(str(tmp_path / name)) for name in ("batch", "live/scores")
    )
    assert batch_scores.count() == len(small.rows("incident_feed"))
    assert_same_rows(stream_scores.select(batch_scores.columns), batch_scores.collect())


def test_running_stream_fails_on_export_field_order_mismatch(spark, release, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "reversed.csv").write_text(
        ",".join(reversed(EXPORT_HEADER.split(",")))
    )
    command = [
        "stream",
        "prepare",
        str(tmp_path / "landing"),
        release,
        str(tmp_path / "job"),
        "--every",
        "1 second",
    ]
    with pytest.raises(StreamingQueryException, match="differ in field order"):
        cli.main(command)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "output", ["data", "data/incidents", "data/incidents/", "data/incidents/inner"]
)
def test_report_rejects_output_path_overlapping_input(spark, small, tmp_path, output):
    incidents_dir = tmp_path / "data" / "incidents"
    incidents_dir.mkdir(parents=True)
    shutil.copy(table_path(small.path, "incidents"), incidents_dir)
    with pytest.raises(ValueError, match="overlaps the input"):
        cli.main(
            [
                "category-counts",
                str(incidents_dir),
                f"{tmp_path}/{output}",
                "03/15/2018",
                "03/15/2019",
            ]
        )
    assert [file.name for file in incidents_dir.iterdir()] == ["incidents.parquet"]


@pytest.mark.parametrize(
    "command", [[], ["stream"], ["stream", "zone-counts"], ["all"], ["run"]]
)
def test_help_is_printed(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and capsys.readouterr().out.startswith(
        "usage: blotter"
    )


def test_legacy_export_nulls_overflowing_ids_and_overwrites_previous_output(
    spark, small, tmp_path
):
    ids = [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**32 + 7, None, 5, 5]
    single_incident = load_table(spark, small.path, "incidents").limit(1)
    single_incident.withColumn("id", explode(lit(ids))).write.parquet(
        str(tmp_path / "odd")
    )
    output = tmp_path / "legacy"
    for incidents_path in (table_path(small.path, "incidents"), str(tmp_path / "odd")):
        cli.main(["export-legacy", incidents_path, str(output)])

    stored = pq.read_table(output)
    assert stored["ID"].type == "int32"
    assert stored["ID"].to_pylist() == [
        2**31 - 1,
        None,
        -(2**31),
        None,
        None,
        None,
        5,
        5,
    ]
    assert {
        pq.read_metadata(part).row_group(0).column(0).compression
        for part in output.glob("part-*")
    } == {"SNAPPY"}
