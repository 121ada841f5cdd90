"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.spatial_join import build_zone_index
from blotter.plans.ingest.prepare import parse_incidents
from blotter.schema import EXPORT_HEADER, PREPARED_TYPES, to_ddl
from blotter.sources.csv import LINE_COLUMN, parse_records, require_same_field_order
from blotter.sources.parquet import load_tables
from blotter.sources.replay import replay_exports_in_waves
from blotter.streaming.job import REPLAY_WAVES, StreamingJob, create_landing_reader
from blotter.streaming.tables import BatchTable
from blotter.workspace import scratch_path


def export_stream(
    spark: SparkSession,
    landing_path: str,
    max_files: int | None = None,
    header: str = EXPORT_HEADER,
) -> DataFrame:
    """Stream well-formed records from the CSV files under ``landing_path``, with all fields as strings.

    The stream fails if a file's field order differs from ``header``.
    """
    lines = create_landing_reader(spark, f"{LINE_COLUMN} string", max_files).text(
        landing_path
    )
    return parse_records(lines.where(require_same_field_order(header)), header)


class PrepareIncidents(StreamingJob):
    """Append incoming records to the prepared table, with the same parsing and zone enrichment as a batch load."""

    def __init__(self, records: DataFrame, folder: str, zones: DataFrame):
        super().__init__(records, folder)
        self._zones = build_zone_index(zones)
        self.table = BatchTable(
            self.spark, f"{folder}/prepared", to_ddl(PREPARED_TYPES)
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "prepared": parse_incidents(self.source).writeStream.foreachBatch(
                self._append
            )
        }

    def result(self) -> DataFrame:
        """Return the prepared rows from all files processed so far."""
        return self.table.read()

    def _append(self, incidents: DataFrame, batch_id: int) -> None:
        self.table.write(self._zones.join(incidents), batch_id)


def run_stream_prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived exports in waves, stopping after each, and return the prepared incidents."""
    lines, zones = load_tables(spark, data_dir, "incident_lines", "zones")
    waves = replay_exports_in_waves(lines, REPLAY_WAVES)
    job = PrepareIncidents(
        export_stream(spark, waves.landing), scratch_path(spark, "stream"), zones
    )
    output_columns = (
        "id",
        "case_number",
        "date_text",
        "primary_type",
        "description",
        "arrest",
        "x",
        "y",
        "zip_code",
    )
    return job.replay(waves).select(*output_columns)
