"""Directory listings, renames and marker files on any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()
        self.published: set[str] = set()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or an empty list if the directory does not exist."""
        pattern = self._new_path(f"{literal_path(self.child(prefix))}*")
        return sorted(
            status.getPath().getName() for status in self._fs.globStatus(pattern) or ()
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile(self._entry(name))

    def adopt(self, source_path: str, name: str) -> None:
        """Move ``source_path`` into this directory as the new entry ``name``, using a single rename."""
        self.create()
        if self.has(name) or not self._fs.rename(
            self._new_path(source_path), self._entry(name)
        ):
            raise OSError(f"could not rename {source_path} to {self.child(name)}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` when the block succeeds.

        Readers never see a partially written entry. On failure, only the staging path is deleted.
        """
        staging_name = f"_pending-{uuid.uuid4().hex}"
        try:
            yield self.child(staging_name)
            self.adopt(self.child(staging_name), name)
            self.published.add(name)
        except BaseException:
            self._fs.delete(self._entry(staging_name), True)
            raise

    def withdraw(self, name: str) -> None:
        """Delete an entry published by this instance. Raise ``KeyError`` for any other entry without deleting it."""
        self.published.remove(name)
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._new_path(self.child(name))


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if the output path overlaps an input path, since overwriting would destroy input data."""
    output_prefix = Folder(spark, output_path).path.rstrip("/") + "/"
    for path in input_paths:
        input_prefix = Folder(spark, path).path.rstrip("/") + "/"
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(f"the output {output_path} overlaps the input {path}")


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_arrow_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path for use on executors."""
    scheme, authority, fs_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), fs_path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(fs_path)}"
    )
