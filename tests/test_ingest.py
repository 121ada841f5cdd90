"""Tests for ingestion, upserts, zone retagging, exports and the workflow that orchestrates the core jobs."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from blotter.operators.filters import DateRange
from blotter.plans import workflow
from blotter.plans.ingest import (
    export,
    incremental,
    partitioning,
    prepare,
    quarantine,
    releases,
    upsert,
)
from blotter.plans.quality.feed import validate_feed
from blotter.plans.reports.categories import category_counts
from blotter.plans.reports.zone_maps import run_zone_counts
from blotter.schema import EXPORT_HEADER, PREPARED_TYPES
from blotter.session import overridden
from blotter.sources.csv import parse_records
from blotter.sources.parquet import load_table
from blotter.sources.replay import replay_archives, replay_exports
from blotter.sources.versions import SnapshotTable
from blotter.statements import load_statement
from tests.support import plain_geometry, plain_shapefiles
from tests.support.tables import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    parse_time_or_none,
)

# Synthetic test record.
RECORD = (
    "1,C1,01/02/2019 01:00:00 PM,1 MAIN ST,0100,THEFT,OVER $100,STREET,true,false,"
    "1,1,1,1,06,1,1,2019,,41.88,-87.63,desk"
)


@pytest.fixture(params=["small", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def zone_records(tables):
    archives = tables.rows("zone_files")
    return [
        (file.file_name, record)
        for file in archives
        for record in plain_shapefiles.records(
            plain_shapefiles.unzip_by_suffix(file.zip_bytes)
        )
    ]


def make_zone_code_lookup(tables):
    bboxes = [
        (plain_geometry.box(record.shape), record)
        for _, record in zone_records(tables)
        if record.shape
    ]

    def lookup_codes(x, y):
        candidates = (
            zone
            for (west, south, east, north), zone in bboxes
            if west <= x <= east and south <= y <= north
        )
        return [
            zone.ZCTA5CE10
            for zone in candidates
            if plain_geometry.covers(zone.shape, x, y)
        ]

    return lookup_codes


def parse_int_or_none(text, bits):
    int_part, _, fraction = (text or "").strip(" ").partition(".")
    is_valid = (int_part[1:] if int_part[:1] in "+-" else int_part).isdigit() and (
        not fraction or fraction.isdigit()
    )
    return (
        int(int_part)
        if is_valid and -(2 ** (bits - 1)) <= int(int_part) < 2 ** (bits - 1)
        else None
    )


def expected_prepared_rows(tables):
    lookup_codes = make_zone_code_lookup(tables)
    for fields, x, y in tables.query(
        f"SELECT f, x, y FROM ({load_statement('split_lines')}) WHERE x + y IS NOT NULL"
    ):
        typed_row = (
            x,
            y,
            parse_int_or_none(fields[0], 64),
            *fields[1:13],
            parse_int_or_none(fields[13], 32),
            fields[14],
            parse_int_or_none(fields[15], 32),
            *fields[16:19],
        )
        yield from ((*typed_row, code) for code in lookup_codes(x, y))


def test_prepare_incidents_matches_brute_force(spark, tables):
    prepared = prepare.run_prepare_incidents(spark, tables.path)
    assert prepared.dtypes == list(PREPARED_TYPES.items())
    assert_same_rows(prepared, expected_prepared_rows(tables))


def test_read_exports_maps_columns_by_name_and_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "reversed.csv").write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in (EXPORT_HEADER, RECORD))
    )
    parsed = prepare.parse_incidents(prepare.read_exports(spark, str(tmp_path)))
    assert parsed.select("x", "y", "id", "primary_type").collect() == [
        (-87.63, 41.88, 1, "THEFT")
    ]
    (tmp_path / "standard.csv").write_text(f"{EXPORT_HEADER}\n{RECORD}")
    with pytest.raises(PySparkException, match="differ in field order"):
        prepare.read_exports(spark, str(tmp_path)).collect()


def test_headerless_export_uses_default_column_order(spark, tmp_path):
    (tmp_path / "bare.csv").write_text(RECORD)
    assert prepare.read_exports(spark, str(tmp_path)).first()["Case Number"] == "C1"


def test_shapefile_scan_imports_every_ring(spark, tables):
    expected = []
    for name, record in zone_records(tables):
        fields = (record.ZCTA5CE10, record.NAME, record.POP and int(record.POP))
        rings = [
            (ring_number, *fields, len(ring), *ring[0], plain_geometry.area([ring]))
            for ring_number, ring in enumerate(record.shape or [], start=1)
        ]
        expected += [
            (name, record.number, *ring)
            for ring in rings or [(0, *fields, 0, None, None, None)]
        ]
    assert_same_rows(releases.run_shapefile_scan(spark, tables.path), expected)


def test_retagging_matches_brute_force(spark, tables):
    lookup_codes = make_zone_code_lookup(tables)
    pairs = [
        (row.zip_code, code)
        for row in tables.rows("incidents")
        for code in lookup_codes(row.x, row.y) or [None]
    ]
    totals = Counter(old for old, _ in pairs)
    expected = [
        (old, new, {None: "lost", old: "kept"}.get(new, "moved"), n, n / totals[old])
        for (old, new), n in Counter(pairs).items()
    ]
    assert_same_rows(releases.run_retag_zones(spark, tables.path), expected)


def test_zone_counts_include_count_and_full_geometry_per_record(spark, tables):
    counts = Counter(row.zip_code for row in tables.rows("incidents"))
    shapes = [
        (record.ZCTA5CE10, record.shape or [])
        for _, record in zone_records(tables)
        if record.ZCTA5CE10 in counts
    ]
    expected = [
        (
            code,
            counts[code],
            len(shape),
            sum(map(len, shape)),
            plain_geometry.area(shape),
        )
        for code, shape in shapes
    ]
    assert_same_rows(run_zone_counts(spark, tables.path), expected)


def test_point_export_round_trips_with_text_truncated_to_dbf_limit(spark, tables):
    def truncate(text):
        return (text or "").encode()[:254].decode(errors="ignore").rstrip(" ") or None

    finite = [row for row in tables.rows("incidents") if math.isfinite(row.x + row.y)]
    expected = [
        (
            row.x,
            row.y,
            row.id,
            *(truncate(getattr(row, name)) for name in export.EXPORT_COLUMNS[1:]),
        )
        for row in finite
    ]
    assert Counter(
        map(tuple, export.run_point_shapefile_export(spark, tables.path).collect())
    ) == Counter(expected)


def test_every_record_line_is_accepted_or_quarantined(spark, awkward, tmp_path):
    quarantined = quarantine.quarantine_lines(
        load_table(spark, awkward.path, "incident_lines"), f"{tmp_path}/new"
    )
    accepted = spark.read.parquet(f"{tmp_path}/new/outcome=accepted")
    expected_line_ids = [
        (line.line_id,)
        for line in awkward.rows("incident_lines")
        if line.line_text.strip(" ") not in ("", EXPORT_HEADER)
    ]
    assert_same_rows(
        accepted.select("line_id").union(quarantined.select("line_id")),
        expected_line_ids,
    )
    assert accepted.select("Channel").distinct().collect() == [("desk, walk-in",)]


def test_every_feed_record_is_clean_or_quarantined(spark, medium, tmp_path):
    feed = load_table(spark, medium.path, "incident_feed")
    violations = validate_feed(
        feed, load_table(spark, medium.path, "offense_codes"), str(tmp_path)
    )
    clean, quarantined = (
        spark.read.parquet(f"{tmp_path}/rows/outcome={outcome}")
        for outcome in ("clean", "quarantined")
    )
    assert_same_rows(clean.union(quarantined).drop("broken_rules"), feed.collect())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/failures").where("failures > 0"),
        violations.groupBy("rule").count().collect(),
    )


def test_incremental_load_recovers_from_failure_before_commit_and_loads_each_file_once(
    spark, awkward, tmp_path, monkeypatch
):
    landing = tmp_path / "land ing"
    (landing / "2019").mkdir(parents=True)
    (landing / "2019" / "a+b%[1].csv").write_text(
        f"{EXPORT_HEADER}\n{RECORD}\n{RECORD}\nshort\n"
    )
    table = incremental.IncrementalTable(
        str(tmp_path / "table"), load_table(spark, awkward.path, "zones")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_account", lambda *_: 1 / 0)
        table.load_new_exports(str(landing))
    assert table.rows().isEmpty() and table.ledger().isEmpty()

    (landing / "b.csv").write_text(RECORD)
    assert table.load_new_exports(str(landing), exports_per_load=1) == 2
    assert table.load_new_exports(str(landing)) == 0
    assert_same_rows(
        table.ledger(),
        [("2019/a+b%[1].csv", 3, 1, 0, 0, 2, 2), ("b.csv", 1, 0, 0, 0, 1, 1)],
    )
    assert (
        table.rows().count() == spark.read.parquet(str(tmp_path / "table")).count() == 3
    )


def test_incremental_load_rejects_unexpected_column_order(spark, awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    swapped_header = EXPORT_HEADER.replace("Arrest,Domestic", "Domestic,Arrest")
    (tmp_path / "landing" / "a.csv").write_text(f"{swapped_header}\n{RECORD}\n")
    table = incremental.IncrementalTable(
        str(tmp_path / "table"), load_table(spark, awkward.path, "zones")
    )
    with pytest.raises(PySparkException, match="field order"):
        table.load_new_exports(str(tmp_path / "landing"))
    assert table.rows().isEmpty() and table.ledger().isEmpty()


def test_raw_lines_are_scanned_once_regardless_of_zone_layer_size(
    spark, awkward, request
):
    lines, zones = (
        load_table(spark, awkward.path, name) for name in ("incident_lines", "zones")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    records = parse_records(
        lines.select("line_text").mapInArrow(count_rows, "line_text string"),
        EXPORT_HEADER,
    )
    expected = prepare.prepare_incidents(records, zones).collect()
    assert expected and rows_read.value == lines.count()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(prepare.prepare_incidents(records, zones), expected)
    assert rows_read.value == 2 * lines.count()


def test_small_upsert_rewrites_only_files_with_matching_ids(spark, small, tmp_path):
    incidents, feed, zones = (
        load_table(spark, small.path, name)
        for name in ("incidents", "incident_feed", "zones")
    )
    table = SnapshotTable(spark, str(tmp_path / "a table"))
    table.replace(incidents.repartitionByRange(5, "id"))
    expected, original_files = incidents.collect(), set(table.read().inputFiles())
    for step, deleted_id in enumerate(
        incidents.selectExpr("min(id)", "max(id)").first(), 1
    ):
        delete = {
            "id": lit(deleted_id).cast("bigint"),
            "x": lit(""),
            "updated_on": lit("01/01/2099 01:00:00 AM"),
        }
        merged = upsert.upsert_incidents(
            table, feed.limit(1).withColumns(delete), zones
        )
        expected = [row for row in expected if row.id != deleted_id]
        assert_same_rows(merged, expected)
        assert len(original_files & set(merged.inputFiles())) == 5 - step


def test_upsert_is_idempotent(spark, awkward, tmp_path):
    incidents, feed, zones = (
        load_table(spark, awkward.path, name)
        for name in ("incidents", "incident_feed", "zones")
    )
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(incidents)
    first_result = upsert.upsert_incidents(table, feed, zones)
    assert first_result.dtypes == list(PREPARED_TYPES.items())
    assert_same_rows(
        upsert.upsert_incidents(table, feed, zones), first_result.collect()
    )


def test_reports_prune_year_partitions_and_skip_timestamp_parsing(
    spark, small, tmp_path
):
    incidents = load_table(spark, small.path, "incidents")
    date_range = DateRange.of("03/15/2018", "03/15/2019")
    partitioning.write_year_partitions(incidents, str(tmp_path))
    files_2017 = set(tmp_path.glob("occurred_year=2017/*"))
    partitioning.write_year_partitions(
        partitioning.filter_by_years(incidents, 2018, 2018), str(tmp_path)
    )
    assert files_2017 == set(tmp_path.glob("occurred_year=2017/*")) != set()

    counts = category_counts(
        partitioning.read_year_partitions(spark, str(tmp_path)), date_range
    )
    assert "PartitionFilters: [isnotnull(occurred_year" in get_physical_plan(
        counts
    ) and "RLIKE" not in get_physical_plan(counts)
    assert_same_rows(counts, category_counts(incidents, date_range).collect())


def test_spatial_layout_enables_file_skipping_and_splits_skewed_points(spark, tmp_path):
    rng = random.Random(3)
    time = "01/01/2018 12:00:00 AM"
    rows = [(rng.uniform(-88, -87), rng.uniform(41, 42), time) for _ in range(8000)] + [
        (10.0, 10.0, time)
    ] * 4000
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.enabled": "false"},
    ):
        incidents = make_df(spark, rows, "x double, y double, date_text string")
        partitioning.write_year_partitions(incidents, str(tmp_path), by_place=True)

    files = [pq.read_table(file).to_pydict() for file in tmp_path.glob("*/*.parquet")]
    extents = [
        (min(file["x"]), max(file["x"]), min(file["y"]), max(file["y"]))
        for file in files
    ]
    matches = [
        west <= -87.61 and east >= -87.64 and low <= 41.9 and high >= 41.87
        for west, east, low, high in extents
    ]
    assert 0 < sum(matches) <= len(files) / 8
    assert max(len(file["x"]) for file in files) < 4000
    assert_same_rows(spark.read.parquet(str(tmp_path)).select(incidents.columns), rows)


def test_workflow_resumes_after_job_failure_and_reconciles_row_counts(
    spark, small, tmp_path, monkeypatch
):
    exports = replay_exports(load_table(spark, small.path, "incident_lines"))
    release = replay_archives(load_table(spark, small.path, "zone_files"))
    pipeline = workflow.Workflow(exports, release, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(workflow, "write_range_report", lambda *_: 1 / 0)
        pipeline.run(spark)
    for completed_job in (
        "write_prepared",
        "write_zone_counts",
        "write_category_counts",
    ):
        monkeypatch.setattr(
            workflow, completed_job, lambda *_: pytest.fail("a finished job ran again")
        )

    rows = [
        dict(zip(PREPARED_TYPES, row), at=str(parse_time_or_none(row[4])))
        for row in expected_prepared_rows(small)
    ]
    zip_counts = Counter(row["zip_code"] for row in rows)
    zone_counts = [
        zip_counts[record.ZCTA5CE10]
        for _, record in zone_records(small)
        if record.ZCTA5CE10 in zip_counts
    ]
    types = [
        row["primary_type"] for row in rows if "2018-03-15" < row["at"] < "2019-03-16"
    ]
    downtown = [
        row
        for row in rows
        if -87.64 <= row["x"] <= -87.61 and 41.87 <= row["y"] <= 41.9
    ]
    range_count = sum("2000" < row["at"] <= "2010-01-01 00:00:00" for row in downtown)
    expected = [
        ("prepare_incidents", len(rows), len(rows)),
        ("zone_counts", sum(zone_counts), len(zone_counts)),
        ("category_counts", len(types), len(set(types))),
        ("range_report", range_count, range_count),
        (
            "outcome_prediction",
            sum(row["arrest"] in ("true", "false") for row in rows),
            1,
        ),
    ]
    assert_same_rows(pipeline.run(spark), expected)
    with pytest.raises(ValueError, match="other arguments"):
        workflow.Workflow(
            exports, release, str(tmp_path), category_dates=("01/01/2010", "01/01/2011")
        ).run(spark)


def test_backslash_escapes_parse_consistently_under_column_pruning(spark, tmp_path):
    # Synthetic descriptions, mapping raw CSV fields to parsed values. The last two lines of the CSV are malformed.
    valid = {
        r'"A \"B\", C"': 'A "B", C',
        r'"C:\\"': "C:\\",
        r'"\\\""': '\\"',
        r" a\\b ": r" a\\b ",
        '""': None,
    }
    lines = [
        RECORD.replace("OVER $100", field)
        for field in (*valid, r'"open\"', '"doubled "" quote"')
    ]
    (tmp_path / "a.csv").write_text("\n".join([EXPORT_HEADER, *lines]))
    records = prepare.read_raw_records(spark, str(tmp_path), escape="\\")
    expected = [(text, "0100", "desk") for text in valid.values()]
    assert_same_rows(records.select("description", "iucr", "channel"), expected)
    assert records.select("id").count() == len(valid)
