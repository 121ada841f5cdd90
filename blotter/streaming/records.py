"""Streaming jobs that deduplicate deliveries and track the latest version of each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.deliveries import latest_delivery, with_update_time
from blotter.schema import FEED_TEXT_COLUMNS, FEED_TYPES, to_ddl
from blotter.streaming.firsts import get_first_per_key
from blotter.streaming.job import StreamingJob, create_replay_stream
from blotter.streaming.tables import BatchTable, KeyedTable
from blotter.workspace import scratch_path


class Deduplicate(StreamingJob):
    """Emit each distinct record once, no matter how late a duplicate arrives. Corrections count as new records."""

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder)
        self.table = BatchTable(self.spark, f"{folder}/records", to_ddl(FEED_TYPES))

    def writers(self) -> dict[str, DataStreamWriter]:
        records = get_first_per_key(self.source, ["id", *FEED_TEXT_COLUMNS])
        return {
            "records": records.writeStream.outputMode("update").foreachBatch(
                self.table.write
            )
        }

    def result(self) -> DataFrame:
        """Return the first delivery of every record seen so far."""
        return self.table.read()


class LatestVersions(StreamingJob):
    """Upsert the latest version of each incident. A late-arriving older version never overwrites a newer one."""

    _FIELDS = ("date_text", "primary_type", "arrest", "updated_on")
    _TYPES = {
        "id": "bigint",
        "row_id": "bigint",
        **dict.fromkeys(_FIELDS, "string"),
        "deliveries": "bigint",
        "first_received_at": "timestamp_ntz",
    }

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder)
        self.table = KeyedTable(
            self.spark, f"{folder}/versions", to_ddl(self._TYPES), ["id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        deliveries = with_update_time(self.source)
        aggregated = deliveries.groupBy("id").agg(
            latest_delivery(*self._FIELDS).alias("newest"),
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
        versions = aggregated.select("*", "newest.*").select(*self._TYPES)
        return {
            "versions": versions.writeStream.outputMode("update").foreachBatch(
                self.table.write
            )
        }

    def result(self) -> DataFrame:
        """Return the latest version of every incident."""
        return self.table.read()


def run_stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the deduplicated records."""
    feed, waves = create_replay_stream(spark, data_dir)
    records = Deduplicate(feed, scratch_path(spark, "stream")).replay(waves)
    return records.select("row_id", "received_at", "id", "case_number", "updated_on")


def run_stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the latest version of each incident."""
    feed, waves = create_replay_stream(spark, data_dir)
    return LatestVersions(feed, scratch_path(spark, "stream")).replay(waves)
