"""Detect bursts of new incidents reported on the same block in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    floor,
    lag,
    size,
)
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.times import SECONDS_PER_HOUR, epoch_seconds
from blotter.operators.projection import with_totals
from blotter.streaming.firsts import get_first_per_key
from blotter.streaming.job import StreamingJob, create_replay_stream
from blotter.streaming.tables import BatchTable
from blotter.workspace import materialize, scratch_path

_BURST_SCHEMA = (
    "block string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "incidents bigint, types array<string>, is_open boolean"
)


class BlockBursts(StreamingJob):
    """Sessionize each block's new incidents into bursts separated by more than ``gap_hours``.

    Spark's session windows emit a session only after it closes, and sort all rows of a block in one task. This job
    instead pre-aggregates each batch into one span per block and ``gap_hours`` bucket, then merges those with the
    open spans from the previous batch. Each batch writes both the spans it closed and those still open.
    """

    def __init__(self, feed: DataFrame, folder: str, gap_hours: int = 48):
        super().__init__(feed, folder)
        self._gap_hours = int(gap_hours)
        self.spans = BatchTable(self.spark, f"{folder}/spans", _BURST_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        new_incidents = get_first_per_key(
            self.source.select("id", "row_id", "received_at", "block", "primary_type"),
            ["id"],
        )
        return {
            "bursts": new_incidents.writeStream.outputMode("update").foreachBatch(
                self._extend
            )
        }

    def result(self) -> DataFrame:
        """Return all closed and open bursts with at least two incidents."""
        spans = (
            self.spans.read()
            .where("NOT is_open")
            .union(self.spans.read_last().where("is_open"))
        )
        bursts = spans.where("incidents >= 2")
        return bursts.select(
            "block",
            "started_at",
            "ended_at",
            "incidents",
            size("types").alias("type_count"),
        )

    @property
    def _gap(self) -> Column:
        return expr(f"INTERVAL {self._gap_hours} HOURS")

    def _extend(self, new_incidents: DataFrame, batch_id: int) -> None:
        open_spans = (
            self.spans.read_last(before=batch_id).where("is_open").drop("is_open")
        )
        spans = materialize(self._spans_of(new_incidents)).union(open_spans)
        bursts = with_totals(self._merged(spans), spans, now=F.max("ended_at"))
        is_open = col("ended_at") + self._gap >= col("now")
        self.spans.write(bursts.withColumn("is_open", is_open).drop("now"), batch_id)

    def _spans_of(self, new_incidents: DataFrame) -> DataFrame:
        """Aggregate into one span per block and time bucket. Buckets are one gap wide, so none holds two bursts."""
        time_bucket = floor(
            epoch_seconds("received_at") / (self._gap_hours * SECONDS_PER_HOUR)
        )
        grouped = new_incidents.where("block IS NOT NULL").groupBy(
            "block", time_bucket.alias("slot")
        )
        spans = grouped.agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("incidents"),
            collect_set("primary_type").alias("types"),
        )
        return spans.drop("slot")

    def _merged(self, spans: DataFrame) -> DataFrame:
        """Merge consecutive spans of a block that are at most ``gap_hours`` apart."""
        block_window = Window.partitionBy("block").orderBy("started_at", "ended_at")
        flagged = spans.withColumn(
            "after_break",
            col("started_at") > lag("ended_at").over(block_window) + self._gap,
        )
        with_burst_id = flagged.withColumn(
            "burst", count_if("after_break").over(block_window)
        )
        bursts = with_burst_id.groupBy("block", "burst").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("incidents").alias("incidents"),
            array_distinct(flatten(collect_list("types"))).alias("types"),
        )
        return bursts.drop("burst")


def run_stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the detected bursts."""
    feed, waves = create_replay_stream(spark, data_dir)
    return BlockBursts(feed, scratch_path(spark, "stream")).replay(waves)
