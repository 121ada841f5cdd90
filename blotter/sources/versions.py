"""Versioned outputs, stored as numbered subfolders that are each committed with a single rename.

Published data is immutable, so the table stays readable if a job is interrupted at any point.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.joins import LookupTable
from blotter.sources.files import Folder, literal_path

SUPERSEDED = ".superseded"

_MANIFEST = "_manifest/carried"


class NumberedPartitions:
    """Manages the partitions ``LABEL=0``, ``LABEL=1`` and so on under one folder."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.spark = spark
        self.label = label
        self.folder = Folder(spark, path)

    def numbers(self) -> list[int]:
        """List the published partition numbers in ascending order."""
        matches = (
            re.fullmatch(rf"{self.label}=(\d+)", name)
            for name in self.folder.names(self.label)
        )
        return sorted(int(match[1]) for match in matches if match)

    def has(self, number: int) -> bool:
        """Return whether a partition is published. Unlike :meth:`numbers`, this avoids a directory listing."""
        return self.folder.has(f"{self.label}={number}")

    def path_of(self, number: int) -> str:
        """Return the path of a partition."""
        return self.folder.child(f"{self.label}={number}")

    def latest_path(self) -> str | None:
        """Return the path of the highest-numbered partition, or ``None`` if there are no partitions."""
        numbers = self.numbers()
        return self.path_of(numbers[-1]) if numbers else None

    def publishing(self, number: int | None = None) -> AbstractContextManager[str]:
        """Provide a staging path, committed as partition ``number`` (default: the next) if the block succeeds."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        return self.folder.publishing(f"{self.label}={number}")

    def withdraw_own(self, before: int) -> None:
        """Remove partitions numbered below ``before`` that this instance published. Keep those from earlier runs."""
        for name in list(self.folder.published):
            if int(name.removeprefix(f"{self.label}=")) < before:
                self.folder.withdraw(name)

    def retire_earlier(self) -> None:
        """Archive all but the latest partition in a hidden subfolder. Cleanup is left to the data owner."""
        archive = Folder(self.spark, self.folder.child(SUPERSEDED))
        for number in self.numbers()[:-1]:
            archive.adopt(
                self.path_of(number), f"{self.label}={number}-{uuid.uuid4().hex[:8]}"
            )

    def read(self, schema: str, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given Parquet partitions (default: all), including a partition column named after the label."""
        full_schema = f"{schema}, `{self.label}` bigint"
        paths = [
            literal_path(self.path_of(number))
            for number in (self.numbers() if numbers is None else numbers)
        ]
        if not paths:
            return create_empty_df(self.spark, full_schema)
        return (
            self.spark.read.schema(full_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class SnapshotTable:
    """A versioned Parquet table with snapshot isolation: readers see the old rows or the new, never a mix.

    Each version contains its own data files and a manifest of the files carried over from earlier versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = NumberedPartitions(spark, path, "version")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._versions.numbers())

    def read(self) -> DataFrame:
        """Read the current version."""
        current_path = self._versions.latest_path()
        if current_path is None:
            raise FileNotFoundError(
                f"no version was published in {self._versions.folder.path}"
            )
        paths = [literal_path(current_path)]
        if Folder(self._spark, current_path).has(_MANIFEST):
            paths += self._paths(
                row.file
                for row in self._spark.read.parquet(f"{paths[0]}/{_MANIFEST}").collect()
            )
        return self._spark.read.parquet(*paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by publishing ``df`` as the next version. ``df`` may derive from the current one."""
        with self._versions.publishing() as staging_path:
            df.write.parquet(staging_path, compression="snappy")

    def replace_keys(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Publish a version that deletes all rows matching ``keys_df`` and inserts ``updates_df``.

        Only files containing matching rows are rewritten (copy-on-write), which is cheap if the table is
        clustered by key.
        """
        delete_keys = LookupTable.of(keys_df)
        current_df = self.read()
        key_cols = keys_df.columns
        matched_df = delete_keys.join(
            current_df.select(*key_cols, "_metadata.file_path"), key_cols, "left_semi"
        )
        touched_files = {
            _relative_file_path(row.file_path)
            for row in matched_df.select("file_path").distinct().collect()
        }
        retained_files = pa.array(
            sorted(
                set(map(_relative_file_path, current_df.inputFiles())) - touched_files
            ),
            pa.string(),
        )
        output_df = updates_df.select(current_df.columns).repartitionByRange(*key_cols)
        if touched_files:
            output_df = delete_keys.join(
                self._spark.read.parquet(*self._paths(touched_files)),
                key_cols,
                "left_anti",
            ).union(output_df)
        with self._versions.publishing() as staging_path:
            output_df.write.parquet(staging_path, compression="snappy")
            self._spark.createDataFrame(pa.table({"file": retained_files})).coalesce(
                1
            ).write.parquet(f"{staging_path}/{_MANIFEST}")

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [literal_path(self._versions.folder.child(name)) for name in names]


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest version's path if ``path`` stores full snapshots, otherwise ``path`` itself."""
    latest_path = NumberedPartitions(spark, path, "version").latest_path()
    return literal_path(latest_path) if latest_path else path


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).where("false")


def _relative_file_path(path: str) -> str:
    """Return a data file's path relative to the table root, so it stays valid if the table is moved."""
    return "/".join(path.split("/")[-2:])
