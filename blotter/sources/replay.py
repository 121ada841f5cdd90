"""Replay archived inputs in their original file formats.

Raw exports, boundary releases and feed records are archived as tables. To rerun file-based or streaming jobs,
the contents of those tables are written unchanged to a landing directory.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, url_decode, xxhash64

from blotter.functions.times import epoch_seconds
from blotter.operators.projection import with_totals
from blotter.schema import FEED_TYPES
from blotter.sources.csv import LINE_COLUMN
from blotter.sources.files import Folder, resolve_arrow_file_system
from blotter.workspace import scratch_path


class ReplayWaves:
    """Staged batches of files (waves). Each iteration moves the next wave into the ``landing`` directory."""

    def __init__(self, staging: Folder, landing: Folder):
        self._held, self._landing = staging, landing
        self.landing = landing.path
        landing.create()

    def __iter__(self) -> Iterator[int]:
        wave_ids = sorted(
            int(name.removeprefix("wave=")) for name in self._held.names("wave=")
        )
        for wave_id in wave_ids:
            self._landing.adopt(
                self._held.child(f"wave={wave_id}"), f"wave-{wave_id:04d}"
            )
            yield wave_id


def replay_archives(zone_files: DataFrame) -> str:
    """Write each ``zip_bytes`` value to a file named after ``file_name`` and return the output directory."""
    folder = Folder(
        zone_files.sparkSession, scratch_path(zone_files.sparkSession, "archives")
    )
    folder.create()
    write_files = functools.partial(_write_files, folder.path)
    file_counts = zone_files.select("file_name", "zip_bytes").mapInArrow(
        write_files, "files long"
    )
    file_counts.write.save(format="noop", mode="append")
    return folder.path


def replay_exports(lines: DataFrame) -> str:
    """Write the lines as a mix of uncompressed and bzip2 CSV exports and return the output directory.

    Each export is a ``file_name=NAME`` partition of part files, so large exports can be written in parallel.
    """
    output_dir = scratch_path(lines.sparkSession, "exports")
    for bucket, codec in enumerate(("none", "bzip2")):
        bucket_df = lines.where(_file_group(2) == bucket).select(
            "file_name", LINE_COLUMN
        )
        bucket_df.write.partitionBy("file_name").text(
            f"{output_dir}/{codec}", compression=codec
        )
    return output_dir


def replay_exports_in_waves(lines: DataFrame, num_waves: int) -> ReplayWaves:
    """Stage the lines as CSV exports in up to ``num_waves`` waves, keeping each export within a single wave."""
    waves_df = lines.select(
        _file_group(num_waves).alias("wave"), "file_name", LINE_COLUMN
    )
    return _stage_waves(waves_df, "text", "wave", "file_name")


def replay_feed(feed: DataFrame, num_waves: int) -> ReplayWaves:
    """Stage feed records as Parquet for replay in arrival order, in waves covering equal time intervals."""
    timestamped_df = feed.withColumn("_at", epoch_seconds("received_at"))
    df_with_bounds = with_totals(
        timestamped_df, timestamped_df, _first=F.min("_at"), _last=F.max("_at")
    )
    waves_df = df_with_bounds.selectExpr(
        f"(_at - _first) * {int(num_waves)} div (_last - _first + 1) AS wave",
        *FEED_TYPES,
    )
    return _stage_waves(waves_df, "parquet", "wave")


def _file_group(num_buckets: int) -> Column:
    return pmod(xxhash64("file_name"), lit(num_buckets))


def _stage_waves(df: DataFrame, file_format: str, *partition_by: str) -> ReplayWaves:
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    df.write.save(f"{root}/held", format=file_format, partitionBy=list(partition_by))
    return ReplayWaves(Folder(spark, f"{root}/held"), Folder(spark, f"{root}/landing"))


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_file_system(folder)
    for batch in batches:
        for name, content in zip(*batch.columns):
            staging_path = f"{root}/_pending-{uuid.uuid4().hex}"
            with fs.open_output_stream(staging_path) as stream:
                stream.write(content.as_buffer())
            fs.move(staging_path, f"{root}/{archive_file_name(name.as_py())}")
        yield pa.record_batch({"files": [batch.num_rows]})


def archive_file_name(name: str) -> str:
    """Build a non-hidden ``.zip`` file name for a replayed archive, URL-encoded to prevent path traversal."""
    return f"archive-{quote(name, safe='')}.zip"


def decode_archive_name(file_name_col: str = "file_name") -> Column:
    """Recover the original name of a replayed archive. Inverse of :func:`archive_file_name`."""
    return url_decode(regexp_extract(file_name_col, r"^archive-(.*)\.zip$", 1))
