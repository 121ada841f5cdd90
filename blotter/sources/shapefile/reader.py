"""Read zipped or unzipped shapefiles into a DataFrame.

Spark lists the files. The first stage reads their headers and splits each file into record ranges, and the second
decodes those ranges, so even a single nationwide file is read in parallel. Zip members don't support random
access, so the first stage extracts any zipped shapefile with multiple ranges to the shared folder once.
"""

from __future__ import annotations

import functools
import posixpath
import shutil
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.operators.joins import repartition_evenly
from blotter.schema import POINT_TYPE, RINGS_TYPE, to_ddl
from blotter.sources.files import Folder, resolve_arrow_file_system
from blotter.sources.shapefile import dbf, shp
from blotter.sources.versions import resolve_current_version
from blotter.workspace import scratch_path

RANGE_BYTES = 32 << 20

# Schema of a published zone release.
_ZONE_SCHEMA = f"ZCTA5CE10 string, NAME string, POP int, rings {RINGS_TYPE}"

_GEOMETRY_COLUMNS = {"point": shp.POINT, "rings": shp.POLYGON}
_RANGE_SCHEMA = "file_name string, path string, stem string, first long, count long"


def shapefile_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read every ``.zip`` archive and unzipped ``.shp`` file set at or under ``path``.

    Each non-deleted record produces a row with ``file_name``, ``record_no`` (1-based, counting deleted records)
    and the columns of ``schema``: attributes by field name, and the geometry as ``rings`` or ``point``.
    If ``schema`` is omitted, it is inferred from one of the files. If ``path`` was written by
    :func:`shapefile_sink`, only the current version is read.
    """
    listing_df = spark.read.format("binaryFile").load(
        resolve_current_version(spark, path),
        recursiveFileLookup=True,
        pathGlobFilter="*.{[zZ][iI][pP],[sS][hH][pP]}",
    )
    paths_df = listing_df.select("path")
    sample_file = paths_df.first()
    if sample_file is None:
        raise FileNotFoundError(f"no shapefiles in {path}")
    full_schema = StructType.fromDDL(
        f"file_name string, record_no int, {schema or _infer_schema(sample_file.path)}"
    )
    extract_dir = Folder(spark, scratch_path(spark, "unpacked")).path
    ranges_df = paths_df.mapInArrow(
        functools.partial(_plan_ranges, range_bytes, extract_dir), _RANGE_SCHEMA
    )
    decode = functools.partial(_decode_ranges, to_arrow_schema(full_schema))
    return repartition_evenly(ranges_df, "path", "stem", "first").mapInArrow(
        decode, full_schema
    )


def read_zone_release(
    spark: SparkSession, path: str, with_details: bool = False
) -> DataFrame:
    """Read the postal zones published under ``path`` as ``zcta5ce10`` and ``rings`` columns.

    ``with_details`` adds ``zone_name`` and ``population``, which are not available in every release.
    """
    zones_df = shapefile_scan(
        spark,
        path,
        _ZONE_SCHEMA if with_details else f"ZCTA5CE10 string, rings {RINGS_TYPE}",
    )
    return zones_df.withColumnsRenamed(
        {"ZCTA5CE10": "zcta5ce10", "NAME": "zone_name", "POP": "population"}
    )


class _ShapefileSource(ExitStack):
    """Provides access to the component files in a zip archive, or to an unzipped ``.shp`` file and its sidecars."""

    def __init__(self, path: str):
        super().__init__()
        self._fs, self._path = resolve_arrow_file_system(path)
        self._archive = None
        self.is_zipped = path.lower().endswith(".zip")
        if self.is_zipped:
            stream = self.enter_context(self._fs.open_input_file(self._path))
            self._archive = self.enter_context(zipfile.ZipFile(stream))

    def stems(self) -> list[str]:
        """List the shapefile names without their extension, skipping hidden files."""
        names = self._archive.namelist() if self._archive else [self._path]
        visible_names = (
            name for name in names if not posixpath.basename(name).startswith(".")
        )
        return [name[:-4] for name in visible_names if name.lower().endswith(".shp")]

    def find(self, stem: str, suffix: str) -> BinaryIO | None:
        """Open a component file, or return ``None`` if it doesn't exist."""
        for name in (f"{stem}.{suffix}", f"{stem}.{suffix.upper()}"):
            if self._archive and name in self._archive.namelist():
                return self.enter_context(self._archive.open(name))
            if not self._archive and self._fs.get_file_info(name).is_file:
                return self.enter_context(self._fs.open_input_file(name))
        return None

    def open(self, stem: str, suffix: str) -> BinaryIO:
        """Open a required component file; raise ``FileNotFoundError`` if it is missing."""
        stream = self.find(stem, suffix)
        if stream is None:
            raise FileNotFoundError(f"{self._path} lacks {stem}.{suffix}")
        return stream

    def read(self, stem: str, suffix: str, offset: int, length: int) -> bytes:
        """Read exactly ``length`` bytes from a component file, starting at ``offset``."""
        stream = self.open(stem, suffix)
        stream.seek(offset)
        data = stream.read(length)
        if len(data) < length:
            raise ValueError(f"{stem}.{suffix} in {self._path} is cut short")
        return data

    def unpack(self, stem: str, folder: str) -> tuple[str, str]:
        """Extract a shapefile into ``folder``, skipping existing files, and return its new path and stem."""
        base_path = (
            f"{folder}/{uuid.uuid5(uuid.NAMESPACE_URL, f'{self._path}/{stem}').hex}"
        )
        fs, target_stem = resolve_arrow_file_system(base_path)
        fs.create_dir(posixpath.dirname(target_stem))
        for suffix in ("shp", "shx", "dbf", "cpg"):
            source = (
                self.find(stem, suffix) if suffix == "cpg" else self.open(stem, suffix)
            )
            if source and not fs.get_file_info(f"{target_stem}.{suffix}").is_file:
                temp_path = f"{target_stem}.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as target:
                    shutil.copyfileobj(source, target)
                fs.move(temp_path, f"{target_stem}.{suffix}")
        return f"{base_path}.shp", target_stem


def _infer_schema(path: str) -> str:
    with _ShapefileSource(path) as source:
        stems = source.stems()
        if not stems:
            raise ValueError(f"no .shp member in {path}")
        geom_type = shp.shape_type(source.read(stems[0], "shp", 0, shp.HEADER_BYTES))
        fields = dbf.DbfLayout.read(source.open(stems[0], "dbf")).fields
    geom_schema = (
        {"point": POINT_TYPE} if geom_type == shp.POINT else {"rings": RINGS_TYPE}
    )
    return to_ddl({**{field.name: field.spark_type for field in fields}, **geom_schema})


def _plan_ranges(
    range_bytes: int, unpacked: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _ShapefileSource(path) as source:
            for stem in source.stems():
                header = source.read(stem, "shp", 0, shp.HEADER_BYTES)
                shp.shape_type(header)
                layout = dbf.DbfLayout.read(source.open(stem, "dbf"))
                total_bytes = (
                    shp.parse_file_length(header) + layout.records * layout.record_bytes
                )
                step = max(1, layout.records * range_bytes // total_bytes)
                location = (
                    source.unpack(stem, unpacked)
                    if source.is_zipped and step < layout.records
                    else (path, stem)
                )
                for first in range(0, layout.records, step):
                    row = (
                        posixpath.basename(path),
                        *location,
                        first,
                        min(step, layout.records - first),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [
                            dict(
                                zip(
                                    ("file_name", "path", "stem", "first", "count"), row
                                )
                            )
                        ]
                    )


def _decode_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record_range in batch.to_pylist():
            yield _decode_range(schema, **record_range)


def _decode_range(
    schema: pa.Schema, file_name: str, path: str, stem: str, first: int, count: int
) -> pa.RecordBatch:
    with _ShapefileSource(path) as source:
        cpg_file = source.find(stem, "cpg")
        encoding = dbf.resolve_encoding(
            cpg_file.read().decode("utf-8-sig") if cpg_file else ""
        )
        layout = dbf.DbfLayout.read(source.open(stem, "dbf"))
        dbf_data = source.read(
            stem,
            "dbf",
            layout.header_bytes + first * layout.record_bytes,
            count * layout.record_bytes,
        )
        shx_data = source.read(
            stem,
            "shx",
            shp.HEADER_BYTES + first * shp.INDEX_ENTRY_BYTES,
            count * shp.INDEX_ENTRY_BYTES,
        )
        starts, ends = shp.parse_record_spans(shx_data)
        offset = int(starts.min())
        shp_data = source.read(stem, "shp", offset, int(ends.max()) - offset)
    records = np.frombuffer(dbf_data, np.uint8).reshape(count, layout.record_bytes)
    active_idx = np.flatnonzero(dbf.is_not_deleted(records))
    columns = [
        pa.repeat(file_name, len(active_idx)),
        pa.array(first + 1 + active_idx, pa.int32()),
    ]
    for field in list(schema)[len(columns) :]:
        if field.name in _GEOMETRY_COLUMNS:
            columns.append(
                shp.decode(
                    shp_data, starts[active_idx] - offset, _GEOMETRY_COLUMNS[field.name]
                ).cast(field.type)
            )
        else:
            columns.append(
                dbf.decode(
                    records, layout.field(field.name), encoding, field.type
                ).take(active_idx)
            )
    return pa.record_batch(columns, schema=schema)
