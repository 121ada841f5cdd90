"""Streaming alerts that evaluate range requests as continuous queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.incidents import filter_valid_timestamps, parse_coordinates
from blotter.operators.requests import RequestIndex
from blotter.schema import to_ddl
from blotter.sources.parquet import load_table
from blotter.streaming.firsts import get_first_per_key
from blotter.streaming.job import StreamingJob, create_replay_stream
from blotter.streaming.tables import BatchTable
from blotter.workspace import scratch_path

_ALERT_TYPES = {
    "request_id": "bigint",
    "id": "bigint",
    "row_id": "bigint",
    "received_at": "timestamp_ntz",
    "case_number": "string",
}


class RangeAlerts(StreamingJob):
    """Emits one alert per request and incident, on the first delivery in the request's bounding box and time range."""

    def __init__(self, feed: DataFrame, folder: str, requests: DataFrame):
        super().__init__(feed, folder)
        self._requests = RequestIndex(requests)
        self.table = BatchTable(self.spark, f"{folder}/alerts", to_ddl(_ALERT_TYPES))

    def writers(self) -> dict[str, DataStreamWriter]:
        matched_df = self._requests.match(
            filter_valid_timestamps(parse_coordinates(self.source))
        )
        alerts_df = get_first_per_key(
            matched_df.select(*_ALERT_TYPES), ["request_id", "id"]
        )
        return {
            "alerts": alerts_df.writeStream.outputMode("update").foreachBatch(
                self.table.write
            )
        }

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.table.read()


def run_stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the alerts raised for the stored requests."""
    feed, replay_batches = create_replay_stream(spark, data_dir)
    requests_df = load_table(spark, data_dir, "report_requests")
    return RangeAlerts(feed, scratch_path(spark, "stream"), requests_df).replay(
        replay_batches
    )
