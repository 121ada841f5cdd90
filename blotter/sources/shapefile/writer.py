"""Write a DataFrame as shapefiles. Each task writes its own file sets, and one atomic rename commits them all."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.schema import POINT_TYPE, RINGS_TYPE
from blotter.sources.files import Folder, resolve_arrow_file_system
from blotter.sources.shapefile import dbf, shp
from blotter.sources.versions import NumberedPartitions

# The format is limited to 2 GB per file; leave room for the headers.
MAX_FILE_BYTES = 2_000_000_000 - (1 << 16)
PART_BYTES = 512 << 20

_SHAPE_TYPES = {POINT_TYPE: shp.POINT, RINGS_TYPE: shp.POLYGON}
_ATTRIBUTE_TYPES = {
    "string",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "boolean",
    "date",
}


def shapefile_sink(
    df: DataFrame, path: str, single_file: bool = True, part_bytes: int = PART_BYTES
) -> str:
    """Export ``df`` as shapefiles, with its single point or rings column as geometry and the rest as attributes.

    Commits the file sets atomically to the next ``version=N`` subfolder of ``path`` and returns that subfolder.
    Earlier exports are then archived in a hidden folder; nothing else under ``path`` is modified. A failed run
    publishes nothing. Field names are truncated to ten characters and strings to 254 bytes. ``single_file``
    writes exactly one file set and fails above the format's 2 GB limit; otherwise tasks write in parallel,
    rolling over to a new file set whenever a file could exceed ``part_bytes``.
    """
    geom_cols = [name for name, dtype in df.dtypes if dtype in _SHAPE_TYPES]
    attr_types = {name: dtype for name, dtype in df.dtypes if dtype not in _SHAPE_TYPES}
    if len(geom_cols) != 1:
        raise ValueError(
            f"expected exactly one point or rings column, found {geom_cols}"
        )
    if unsupported := {
        name: dtype
        for name, dtype in attr_types.items()
        if dtype not in _ATTRIBUTE_TYPES
    }:
        raise ValueError(f"shapefiles can't hold the columns {unsupported}")
    dbf.truncate_field_names(list(attr_types))

    geom_type = _SHAPE_TYPES[dict(df.dtypes)[geom_cols[0]]]
    max_dbf_bytes = 1 + sum(
        dbf.MAX_TEXT_BYTES if dtype == "string" else dbf.MAX_NUMBER_BYTES
        for dtype in attr_types.values()
    )
    sized_df = df.selectExpr(
        "*",
        f"bigint(greatest({shp.record_bytes_sql(geom_cols[0], geom_type)}, {max_dbf_bytes})) AS _bytes",
    )
    size_limit = MAX_FILE_BYTES if single_file else min(part_bytes, MAX_FILE_BYTES)

    versions = NumberedPartitions(df.sparkSession, path, "version")
    with versions.publishing() as staging_path:
        Folder(df.sparkSession, staging_path).create()
        writer = _FileSetWriter(
            staging_path, geom_cols[0], geom_type, size_limit, single_file
        )
        stems_df = (sized_df.repartition(1) if single_file else sized_df).mapInArrow(
            writer.write_partition, "stem string"
        )
        stems = {row.stem for row in stems_df.collect()}
        if not stems:
            stems.add(
                writer.write_set(
                    [pa.RecordBatch.from_pylist([], to_arrow_schema(df.schema))],
                    partition=0,
                )
            )
        writer.discard_all_but(stems)
    versions.retire_earlier()
    return versions.latest_path()


@dataclass(frozen=True)
class _FileSetWriter:
    """Writes file sets to the hidden staging folder of one export."""

    folder: str
    geometry: str
    shape_type: int
    limit: int
    single_file: bool

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write one partition and yield the stem of each file set written."""
        for _, group in itertools.groupby(
            self._numbered_by_set(batches), key=lambda pair: pair[0]
        ):
            stem = self.write_set(
                (batch for _, batch in group), TaskContext.get().partitionId()
            )
            yield pa.record_batch({"stem": [stem]})

    def write_set(self, batches: Iterable[pa.RecordBatch], partition: int) -> str:
        """Write one file set batch by batch and return its stem, which is unique across task attempts.

        The headers need sizes that are only known at the end, so rows are first spooled to a file in the same folder.
        """
        stem = f"part-{partition:05d}-{uuid.uuid4().hex[:12]}"
        batches = iter(batches)
        fs, folder = resolve_arrow_file_system(self.folder)

        def create(suffix: str) -> pa.NativeFile:
            return fs.open_output_stream(f"{folder}/{stem}.{suffix}")

        def read_spool() -> Iterator[pa.RecordBatch]:
            with fs.open_input_stream(f"{folder}/{stem}.spool") as source:
                yield from pa.ipc.open_stream(source)

        first_batch = next(batches)
        with create("spool") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as spool:
            for batch in itertools.chain([first_batch], batches):
                spool.write_batch(batch)
        with create("cpg") as cpg_file, create("dbf") as dbf_file, create(
            "shx"
        ) as shx_file, create("shp") as shp_file:
            cpg_file.write(b"UTF-8")
            dbf.write(
                lambda: (batch.drop_columns(self.geometry) for batch in read_spool()),
                dbf_file,
            )
            shp.write(
                lambda: (batch[self.geometry] for batch in read_spool()),
                self.shape_type,
                shp_file,
                shx_file,
            )
        fs.delete_file(f"{folder}/{stem}.spool")
        return stem

    def discard_all_but(self, stems: set[str]) -> None:
        """Delete orphan files left in this export's staging folder by failed or duplicate task attempts."""
        fs, folder = resolve_arrow_file_system(self.folder)
        for file in fs.get_file_info(FileSelector(folder)):
            if file.base_name.split(".")[0] not in stems:
                fs.delete_file(file.path)

    def _numbered_by_set(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Split a partition into file sets within the size limit, yielding ``(set_idx, batch)`` pairs."""
        set_idx, used_bytes = 0, 0
        for batch in batches:
            while batch.num_rows:
                cumulative_bytes = used_bytes + np.cumsum(batch["_bytes"].to_numpy())
                num_rows = max(
                    int(np.searchsorted(cumulative_bytes, self.limit, side="right")),
                    0 if used_bytes else 1,
                )
                if num_rows:
                    yield set_idx, batch.slice(0, num_rows).drop_columns("_bytes")
                    used_bytes = cumulative_bytes[num_rows - 1]
                batch = batch.slice(num_rows)
                if batch.num_rows and self.single_file:
                    raise ValueError(
                        "the rows don't fit one shapefile; export them with single_file=False"
                    )
                if batch.num_rows:
                    set_idx, used_bytes = set_idx + 1, 0
