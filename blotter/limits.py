"""Size thresholds for choosing an execution strategy. They never affect which rows are returned."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.blotter.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.blotter.rowsPerTask"

_TASKS_PER_CORE = 4


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is worth splitting across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def num_tasks_for_cores(spark: SparkSession) -> int:
    """Return a task count that keeps every core busy.

    With dynamic allocation the cluster may not have scaled up yet, so the shuffle partition count is used.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return min(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def num_tasks_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a task count that keeps every core busy and averages at most :func:`get_rows_per_task` rows per task."""
    return max(
        num_tasks_for_cores(spark), math.ceil(num_rows / get_rows_per_task(spark))
    )
