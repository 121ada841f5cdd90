"""Incident counts per type over multi-day sliding windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.times import SECONDS_PER_DAY, epoch_seconds
from blotter.operators.incidents import with_timestamp
from blotter.schema import FEED_TYPES, to_ddl
from blotter.streaming.firsts import get_first_per_key
from blotter.streaming.job import StreamingJob, create_replay_stream
from blotter.streaming.tables import BatchTable, TotalsTable
from blotter.workspace import scratch_path

# Spark's initial watermark is the Unix epoch. Shift event times forward by this offset so that none precedes it.
_SHIFT_SECONDS = dt.date(1970, 1, 1).toordinal() * SECONDS_PER_DAY


class CategoryWindows(StreamingJob):
    """Count distinct incidents per type in sliding windows that start every day at midnight.

    Deliveries that are ``late``, ``future`` or ``unreadable`` are quarantined in the ``set_aside`` table. Lateness is
    measured against each delivery's own arrival time, so it is independent of batch boundaries. The watermark
    therefore drops no rows; it only evicts state for incidents that can no longer have an on-time duplicate.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        window_days: int = 7,
        allowed_lateness_days: int = 7,
    ):
        super().__init__(feed, folder)
        self._window_days = int(window_days)
        self._late_days = int(allowed_lateness_days)
        keys = {"window_start": "date", "primary_type": "string"}
        self.counts = TotalsTable(self.spark, f"{folder}/counts", keys, ["count"])
        self.set_aside = BatchTable(
            self.spark,
            f"{folder}/set_aside",
            to_ddl({**FEED_TYPES, "reason": "string"}),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        occurred_at = col("occurred_at")
        received_at = col("received_at")
        rejection_reason = (
            when(occurred_at.isNull(), "unreadable")
            .when(occurred_at > received_at, "future")
            .when(
                received_at > occurred_at + expr(f"INTERVAL {self._late_days} DAYS"),
                "late",
            )
        )
        flagged = with_timestamp(self.source).withColumn("reason", rejection_reason)
        rejected = flagged.where("reason IS NOT NULL").drop("occurred_at")

        # Watermarks require a time-zone-aware timestamp, so interpret the local time as UTC.
        event_time = timestamp_seconds(
            epoch_seconds("occurred_at") + _SHIFT_SECONDS
        ).alias("instant")
        valid = flagged.where("reason IS NULL").select(
            "row_id", "received_at", "id", "primary_type", event_time
        )
        watermarked = valid.withWatermark("instant", f"{self._late_days} days 1 second")
        incidents = get_first_per_key(watermarked, ["id", "primary_type", "instant"])
        return {
            "counts": incidents.writeStream.outputMode("update").foreachBatch(
                self._count
            ),
            "set_aside": rejected.writeStream.foreachBatch(self.set_aside.write),
        }

    def result(self) -> DataFrame:
        """Return the count per window and type, including open windows."""
        return self.counts.read()

    def _count(self, incidents: DataFrame, batch_id: int) -> None:
        """Count a batch's new incidents per day and add each count to every window containing that day."""
        day = floor((unix_seconds("instant") - _SHIFT_SECONDS) / SECONDS_PER_DAY).cast(
            "int"
        )
        daily_counts = incidents.groupBy(day.alias("day"), "primary_type").count()
        windows = daily_counts.withColumn(
            "start", explode(sequence(col("day") - self._window_days + 1, "day"))
        )
        deltas = windows.select(
            date_from_unix_date("start").alias("window_start"), "primary_type", "count"
        )
        self.counts.add(deltas, batch_id)


def run_stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the seven-day window counts, including open windows."""
    feed, waves = create_replay_stream(spark, data_dir)
    return CategoryWindows(feed, scratch_path(spark, "stream")).replay(waves)
