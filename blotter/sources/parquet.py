"""Readers and writers for Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.projection import normalize_columns
from blotter.sources.versions import SnapshotTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory with its stored schema."""
    return spark.read.parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return parquet_scan(spark, table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [load_table(spark, data_dir, name) for name in names]


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared incident table, using the current snapshot if the table is versioned.

    Column names are normalized, so both ``case_number`` and ``CaseNumber`` are accepted.
    """
    snapshot_table = SnapshotTable(spark, path)
    return normalize_columns(
        snapshot_table.read() if snapshot_table.exists() else parquet_scan(spark, path)
    )


def parquet_sink(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` to ``path`` as Snappy Parquet, overwriting by default, and return the data read back from it."""
    df.write.parquet(
        path, mode=mode, partitionBy=list(partition_by) or None, compression="snappy"
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def create_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`parquet_sink`, but fail if ``path`` exists."""
    return parquet_sink(df, path, partition_by, mode="errorifexists")


def verify_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Return ``df`` if its column names, types and order match ``expected_types``; otherwise raise ``ValueError``."""
    if df.dtypes != list(expected_types.items()):
        raise ValueError(
            f"expected the columns {list(expected_types.items())}, found {df.dtypes}"
        )
    return df
