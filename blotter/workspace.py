"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing lives on an executor's disk, so jobs survive the loss of any executor.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory for local sessions, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="blotter-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_folder(df.sparkSession)
    if shared_dir.removeprefix("file://") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which gives readers column pruning and accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative self-joins.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute global aggregates over the result."""
    materialized = materialize(df)
    return materialized, dict(
        zip(aggregates, materialized.agg(*aggregates.values()).collect()[0])
    )
