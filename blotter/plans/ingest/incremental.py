"""Incrementally load new exports into the prepared table, with an audit ledger that accounts for every line.

Each load is a ``load=N`` partition directory containing its rows and, under ``_ledger``, its ledger entries.
It is committed with a single rename, so data and ledger stay consistent if a run fails at any point.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from blotter.operators.filters import filter_valid_coordinates
from blotter.operators.projection import select_typed_columns
from blotter.operators.spatial_join import ShapeIndex, build_zone_index
from blotter.plans.ingest.quarantine import split_export_lines
from blotter.schema import EXPORT_HEADER, INCIDENT_TYPES, PREPARED_TYPES, to_ddl
from blotter.sources.csv import LINE_COLUMN, read_lines
from blotter.sources.files import Folder, literal_path
from blotter.sources.parquet import load_table
from blotter.sources.replay import replay_exports_in_waves
from blotter.sources.versions import NumberedPartitions, create_empty_df
from blotter.workspace import materialize, scratch_path

EXPORTS_PER_LOAD = 10_000

# Maps each ledger counter to its per-record increment. ``zones`` is the number of zones covering the record's point.
_LEDGER_COUNT_EXPRS = {
    "records": "1",
    "malformed": "int(NOT well_formed)",
    "no_point": "int(well_formed AND (x IS NULL OR y IS NULL))",
    "no_zone": "int(x IS NOT NULL AND y IS NOT NULL AND zones = 0)",
    "loaded": "int(zones > 0)",
    "rows_written": "zones",
}
_LEDGER_SCHEMA = to_ddl(
    {"file_name": "string", **dict.fromkeys(_LEDGER_COUNT_EXPRS, "bigint")}
)
_RECORD_TYPES = {"file_name": "string", "well_formed": "boolean", **INCIDENT_TYPES}


class IncrementalTable:
    """A prepared table that is loaded incrementally by appending complete exports.

    An export is either a file, identified by its path relative to the landing directory, or a ``file_name=NAME``
    directory of part files.
    """

    def __init__(self, path: str, zones: DataFrame, header: str = EXPORT_HEADER):
        self._spark = zones.sparkSession
        self._loads = NumberedPartitions(self._spark, path, "load")
        self._zones = zones
        self._header = header

    def rows(self) -> DataFrame:
        """Return the prepared rows from all loads."""
        return self._loads.read(to_ddl(PREPARED_TYPES)).drop("load")

    def ledger(self) -> DataFrame:
        """Return one row per loaded export.

        ``records`` is broken down into ``malformed``, ``no_point``, ``no_zone`` and ``loaded``.
        """
        paths = [
            f"{self._loads.path_of(load_id)}/_ledger/entries"
            for load_id in self._loads.numbers()
        ]
        if not paths:
            return create_empty_df(self._spark, _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *map(literal_path, paths)
        )

    def load_new_exports(
        self, landing_path: str, exports_per_load: int = EXPORTS_PER_LOAD
    ) -> int:
        """Load exports not yet in the ledger in batches of up to ``exports_per_load``, and return the number loaded."""
        landing_dir = Folder(self._spark, landing_path).path
        files = self._list_files([landing_dir], landing_dir)
        loaded_count = 0
        while True:
            new_files_by_export = files.join(
                self.ledger(), "file_name", "left_anti"
            ).groupBy("file_name")
            batch = (
                new_files_by_export.agg(collect_list("path").alias("paths"))
                .orderBy("file_name")
                .take(exports_per_load)
            )
            if batch:
                self._load(
                    [path for export in batch for path in export.paths], landing_dir
                )
            loaded_count += len(batch)
            if len(batch) < exports_per_load:
                return loaded_count

    @cached_property
    def _index(self) -> ShapeIndex:
        return build_zone_index(self._zones)

    def _list_files(self, paths: list[str], landing_dir: str) -> DataFrame:
        """List ``paths`` recursively, returning each file's ``path`` and the ``file_name`` of its export."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load([literal_path(path) for path in paths])
        return listing.select("path", _export_name(col("path"), landing_dir))

    def _load(self, paths: list[str], landing_dir: str) -> None:
        """Publish the rows and ledger entries for ``paths``, reading the files once to keep the two consistent."""
        raw_lines = read_lines(self._spark, [literal_path(path) for path in paths])
        lines = raw_lines.select(
            _export_name(_percent_decode(col("_metadata.file_path")), landing_dir),
            LINE_COLUMN,
        )
        records = materialize(
            select_typed_columns(split_export_lines(lines, self._header), _RECORD_TYPES)
        )
        prepared_rows = self._index.join(
            filter_valid_coordinates(records.select(*INCIDENT_TYPES))
        )
        ledger_entries = self._account(
            records, self._list_files(paths, landing_dir).select("file_name")
        )
        with self._loads.publishing() as staging_path:
            prepared_rows.write.parquet(staging_path, compression="snappy")
            ledger_entries.write.parquet(f"{staging_path}/_ledger/entries")

    def _account(self, records: DataFrame, exports: DataFrame) -> DataFrame:
        """Build the ledger entries for one load. Empty exports also get an entry so they are not reprocessed."""
        location_counts = records.groupBy("file_name", "well_formed", "x", "y").agg(
            count("*").alias("lines")
        )
        zone_match_counts = (
            self._index.left_join(location_counts)
            .groupBy(*location_counts.columns)
            .agg(count("zip_code").alias("zones"))
        )
        agg_exprs = (
            expr(f"coalesce(sum(lines * {increment_sql}), 0) AS {name}")
            for name, increment_sql in _LEDGER_COUNT_EXPRS.items()
        )
        return (
            zone_match_counts.unionByName(exports, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(*agg_exprs)
        )


def run_incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived exports in two batches, rerun with no new files, and return the ledger."""
    batches = replay_exports_in_waves(load_table(spark, data_dir, "incident_lines"), 2)
    table = IncrementalTable(
        scratch_path(spark, "prepared"), load_table(spark, data_dir, "zones")
    )
    for _ in batches:
        table.load_new_exports(batches.landing)
    table.load_new_exports(batches.landing)
    return table.ledger()


def _export_name(path: Column, landing_dir: str) -> Column:
    relative_path = substr(path, lit(len(landing_dir) + 2))
    partition_value = regexp_extract(relative_path, "(?:^|/)file_name=([^/]+)/", 1)
    return (
        when(partition_value == "", relative_path)
        .otherwise(_percent_decode(partition_value))
        .alias("file_name")
    )


def _percent_decode(text: Column) -> Column:
    """Percent-decode a path, preserving plus signs, which ``url_decode`` would treat as form-encoded spaces."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
