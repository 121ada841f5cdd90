"""Tests for streaming jobs across restarts, batch replays and different micro-batch boundaries."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from blotter.ml.classifier import load_model, predict
from blotter.plans.prediction.outcome import train_and_save
from blotter.schema import RINGS_TYPE
from blotter.sources.parquet import load_table, load_tables
from blotter.sources.replay import replay_feed
from blotter.statements import load_statement
from blotter.streaming.alerts import RangeAlerts
from blotter.streaming.arrests import ArrestFollowups, ArrestScores
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.job import feed_stream
from blotter.streaming.records import Deduplicate, LatestVersions
from blotter.streaming.tables import BatchTable, KeyedTable, TotalsTable
from blotter.streaming.windows import CategoryWindows
from blotter.streaming.zone_counts import ZoneCounts
from tests.support.plain_geometry import rectangle
from tests.support.tables import (
    assert_same_rows,
    make_df,
    group_rows,
    parse_time_or_none,
)

JOBS = {
    "stream_deduplicate": (Deduplicate, []),
    "stream_latest_versions": (LatestVersions, []),
    "stream_block_bursts": (BlockBursts, []),
    "stream_arrest_followups": (ArrestFollowups, []),
    "stream_zone_counts": (ZoneCounts, ["zones"]),
    "stream_range_alerts": (RangeAlerts, ["report_requests"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_despite_crash_before_or_after_write(
    spark, awkward, tmp_path, monkeypatch, name
):
    original_write = BatchTable.write
    crashed_batches = set()

    def crash_once_per_batch(table, df, batch_id):
        if batch_id in crashed_batches:
            return original_write(table, df, batch_id)
        crashed_batches.add(batch_id)
        if batch_id % 2:
            original_write(table, df, batch_id)
        else:
            df.count()
        raise OSError("crashed")

    monkeypatch.setattr(BatchTable, "write", crash_once_per_batch)
    job_cls, table_names = JOBS[name]
    replay = replay_feed(load_table(spark, awkward.path, "incident_feed"), 4)
    job = job_cls(
        feed_stream(spark, replay.landing),
        str(tmp_path),
        *load_tables(spark, awkward.path, *table_names),
    )
    for _ in replay:
        with pytest.raises(StreamingQueryException, match="crashed"):
            job.catch_up()
        job.catch_up()
    expected = awkward.db.sql(load_statement(name))
    assert crashed_batches == {0, 1, 2, 3}
    assert_same_rows(job.result().select(expected.columns), expected.fetchall())


def test_late_future_and_unparseable_records_are_quarantined_with_reason(
    spark, awkward, tmp_path
):
    def get_reject_reason(row):
        delay = (
            parse_time_or_none(row.date_text)
            and (row.received_at - parse_time_or_none(row.date_text)).total_seconds()
        )
        return (
            "unreadable"
            if delay is None
            else "future" if delay < 0 else "late" if delay > 7 * 86400 else None
        )

    replay = replay_feed(load_table(spark, awkward.path, "incident_feed"), 7)
    job = CategoryWindows(feed_stream(spark, replay.landing), str(tmp_path))
    assert_same_rows(
        job.replay(replay), awkward.query(load_statement("stream_category_windows"))
    )
    expected = [
        (row.row_id, get_reject_reason(row))
        for row in awkward.rows("incident_feed")
        if get_reject_reason(row)
    ]
    assert_same_rows(job.set_aside.read().select("row_id", "reason"), expected)


def test_streaming_scores_and_daily_counts_match_batch_scoring(spark, small, tmp_path):
    feed_df = load_table(spark, small.path, "incident_feed")
    model_path = str(tmp_path / "model")
    train_and_save(load_table(spark, small.path, "incidents"), model_path)
    replay = replay_feed(feed_df, 4)
    job = ArrestScores(
        feed_stream(spark, replay.landing), str(tmp_path / "job"), model_path
    )
    daily_counts_df = job.replay(replay)
    batch_scores = predict(load_model(model_path), feed_df).collect()

    assert_same_rows(
        job.scores.read().select("row_id", "probability"),
        [(row.row_id, row.probability) for row in batch_scores],
    )
    expected = []
    for day, rows in group_rows(
        batch_scores, lambda row: row.received_at.date()
    ).items():
        labels = Counter(row.arrest for row in rows)
        positives = Counter(row.arrest for row in rows if row.prediction)
        expected.append(
            (
                day,
                len(rows),
                labels["true"] + labels["false"],
                labels["true"],
                positives["true"],
                positives["false"],
            )
        )
    assert_same_rows(daily_counts_df, expected)


def test_keyed_table_compaction_preserves_read_results(spark, tmp_path):
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    table.write(make_df(spark, [("a", 1), (None, 1), ("b", 1)], schema), 0)
    table.write(make_df(spark, [("a", None), (None, 2)], schema), 1)
    table.compact()
    table.write(make_df(spark, [("replayed", 9)], schema), 1)
    table.write(make_df(spark, [("b", 3)], schema), 2)
    assert_same_rows(table.read(), [("a", None), (None, 2), ("b", 3)])
    assert_same_rows(table.read(before=1), [("a", 1), (None, 1), ("b", 1)])
    assert not any("/batch=0/" in file for file in table.read().inputFiles())


def test_cleanup_removes_superseded_batches_from_current_run_only(
    spark, tmp_path, monkeypatch
):
    def open_tables():
        keyed_table = KeyedTable(
            spark, str(tmp_path / "keyed"), "key bigint, amount bigint", ["key"]
        )
        return keyed_table, TotalsTable(
            spark, str(tmp_path / "totals"), {"key": "bigint"}, ["amount"]
        )

    def list_batches(subdir):
        return sorted(
            int(batch_dir.name[-1]) for batch_dir in (tmp_path / subdir).glob("batch=*")
        )

    monkeypatch.setattr("blotter.streaming.tables._BATCHES_PER_COMPACTION", 2)
    for batch_id, (keyed_table, totals_table) in enumerate(
        [open_tables(), *[open_tables()] * 5]
    ):
        df = make_df(spark, [(batch_id % 5, batch_id + 1)], "key bigint, amount bigint")
        keyed_table.write(df, batch_id)
        totals_table.add(df, batch_id)
    assert (
        list_batches("keyed"),
        list_batches("keyed/compacted"),
        list_batches("totals"),
    ) == ([0, 4, 5], [3, 5], [0, 3, 4, 5])
    assert_same_rows(keyed_table.read(), [(0, 6), (1, 2), (2, 3), (3, 4), (4, 5)])
    assert_same_rows(totals_table.read(), [(0, 7), (1, 2), (2, 3), (3, 4), (4, 5)])


def test_correction_reassigns_incident_zone_without_scanning_history(spark, tmp_path):
    squares = [
        (code, [rectangle(x_min, 0, x_min + 1, 1)])
        for code, x_min in (("a", 0), ("b", 2))
    ]
    zones_df = make_df(spark, squares, f"zcta5ce10 string, rings {RINGS_TYPE}")
    landing_dir = str(tmp_path / "landing")
    for rows in (
        [(n, n, "0.5", "0.5", "false") for n in range(1000)],
        [(1000, 7, "2.5", "0.5", "true")],
    ):
        feed_df = make_df(
            spark, rows, "row_id bigint, id bigint, x string, y string, arrest string"
        )
        feed_df.write.parquet(landing_dir, "append")
        job = ZoneCounts(
            feed_stream(spark, landing_dir), str(tmp_path / "job"), zones_df
        )
        (query,) = job.start(availableNow=True)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert sorted(entry.name for entry in (tmp_path / "job").iterdir()) == [
        "checkpoints",
        "counts",
    ]
    assert_same_rows(job.result(), [("a", 999, 0), ("b", 1, 1)])


def test_totals_table_is_idempotent_and_drops_zero_totals(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), {"key": "string"}, ["amount"])
    batches = [
        (0, [("a", 1), ("a", 2), (None, 5), ("b", 1)]),
        (1, [("b", -1), (None, 1)]),
        (1, [("b", -1), (None, 1)]),
    ]
    for batch_id, deltas in batches:
        table.add(make_df(spark, deltas, "key string, amount bigint"), batch_id)
    assert_same_rows(table.read(), [("a", 3), (None, 6)])


def test_category_windows_evicts_expired_deduplication_state(spark, small, tmp_path):
    replay = replay_feed(load_table(spark, small.path, "incident_feed"), 4)
    counts_df = CategoryWindows(
        feed_stream(spark, replay.landing), str(tmp_path)
    ).replay(replay)
    num_incidents = sum(row["count"] for row in counts_df.collect()) / 7
    assert (
        0
        < spark.read.format("statestore")
        .load(str(tmp_path / "checkpoints" / "counts"))
        .count()
        < num_incidents / 2
    )


def test_pre_epoch_backlog_is_counted_in_batches_limited_by_max_files(spark, tmp_path):
    for day in (1, 2):
        record = (
            day,
            dt.datetime(1965, 3, day, 12),
            day,
            f"03/0{day}/1965 09:00:00 AM",
        )
        df = make_df(
            spark,
            [record],
            "row_id bigint, received_at timestamp_ntz, id bigint, date_text string",
        )
        df.repartition(1).write.parquet(str(tmp_path / "landing"), mode="append")
    job = CategoryWindows(
        feed_stream(spark, str(tmp_path / "landing"), max_files=1),
        str(tmp_path / "job"),
        1,
    )
    job.catch_up()
    assert len(list(tmp_path.glob("job/counts/batch=*"))) == 2
    assert_same_rows(job.result(), [(dt.date(1965, 3, day), None, 1) for day in (1, 2)])
