"""Partition incidents by year, cluster them by location and store the parsed timestamp, to enable data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from blotter.functions.sphere import z_order
from blotter.operators.filters import BoundingBox, DateRange
from blotter.operators.incidents import filter_by_years, with_year
from blotter.plans.reports.ranges import DOWNTOWN_BBOX, RANGE_DATES, range_report
from blotter.schema import PREPARED_TYPES, to_ddl
from blotter.sources.parquet import load_table
from blotter.workspace import scratch_path

_YEARLY_TYPES = {
    **PREPARED_TYPES,
    "occurred_at": "timestamp_ntz",
    "occurred_year": "int",
}


def write_year_partitions(
    incidents: DataFrame, path: str, by_place: bool = False
) -> None:
    """Overwrite only the year partitions present in ``incidents`` (dynamic partition overwrite).

    Rows with an unparseable timestamp go to a separate partition. The number of files per year scales with its
    size. ``by_place`` adds the cost of a Z-order sort, after which each file covers a small region, so bounding
    box queries can skip most files using Parquet statistics.
    """
    incidents_with_year = with_year(incidents)
    repartitioned = (
        _sort_by_z_order(incidents_with_year)
        if by_place
        else incidents_with_year.hint("rebalance", "occurred_year")
    )
    writer = repartitioned.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        path, mode="overwrite", partitionBy="occurred_year", compression="snappy"
    )


def read_year_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`write_year_partitions`."""
    return spark.read.schema(to_ddl(_YEARLY_TYPES)).parquet(path)


def summarize_partitions(table: DataFrame) -> DataFrame:
    """Return the row count, distinct id and zone counts, and time range of each partition."""
    return table.groupBy("occurred_year").agg(
        count("*").alias("incidents"),
        count_distinct("id").alias("distinct_ids"),
        count_distinct("zip_code").alias("zones"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def run_partition_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored incidents by year, overwrite the 2018 partition, and return a partition summary."""
    incidents = load_table(spark, data_dir, "incidents")
    path = scratch_path(spark, "yearly")
    write_year_partitions(incidents, path)
    write_year_partitions(filter_by_years(incidents, 2018, 2018), path)
    return summarize_partitions(read_year_partitions(spark, path))


def run_clustered_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored incidents by year, cluster them by location, and run the standard range report on the result."""
    path = scratch_path(spark, "clustered")
    write_year_partitions(load_table(spark, data_dir, "incidents"), path, by_place=True)
    return range_report(
        read_year_partitions(spark, path),
        DateRange.of(*RANGE_DATES),
        BoundingBox.of(*DOWNTOWN_BBOX),
    )


def _sort_by_z_order(incidents: DataFrame) -> DataFrame:
    """Sort by year and Z-order. Timestamp and input partition id break ties, so skewed locations are also split."""
    keyed_incidents = incidents.withColumns(
        {"_place": z_order(), "_origin": spark_partition_id()}
    )
    sort_keys = ("occurred_year", "_place", "occurred_at", "_origin")
    return (
        keyed_incidents.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_place", "_origin")
    )
