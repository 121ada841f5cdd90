"""Parquet tables with exactly-once micro-batch writes for streaming jobs.

A running job deletes only superseded partitions that it wrote itself, after a delay that lets readers finish.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from blotter.functions.aggregates import sum_columns
from blotter.schema import to_ddl
from blotter.sources.versions import NumberedPartitions

_BATCHES_PER_COMPACTION = 32


class BatchTable:
    """A table with one ``batch=N`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._batches = NumberedPartitions(spark, path, "batch")
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: replaying it after a restart leaves the table unchanged.

        A replayed batch is still evaluated, because Spark would not commit the query's state otherwise.
        """
        if self._batches.has(batch_id):
            df.write.save(format="noop", mode="append")
            return
        with self._batches.publishing(batch_id) as staging_path:
            df.write.parquet(staging_path)

    def forget(self, before: int) -> None:
        """Delete the batches written by this instance whose IDs are less than ``before``."""
        self._batches.withdraw_own(before)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._batches.read(self._schema).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, optionally limited to batch IDs less than ``before``."""
        batch_ids = (
            [before - 1]
            if before and self._batches.has(before - 1)
            else _list_batch_ids_before(self._batches, before)[-1:]
        )
        return self._batches.read(self._schema, batch_ids).drop("batch")


class KeyedTable(BatchTable):
    """A merge-on-read table whose batches are upserts: a row replaces earlier rows with the same ``keys``.

    Writes only append the batch. Reads merge the batches since the last :meth:`compact`, which runs periodically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._compacted = NumberedPartitions(spark, f"{path}/compacted", "batch")
        self._keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        super().write(df, batch_id)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            self.compact()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally limited to batch IDs less than ``before``."""
        snapshot_ids = _list_batch_ids_before(self._compacted, before)[-1:]
        uncompacted_ids = [
            batch_id
            for batch_id in _list_batch_ids_before(self._batches, before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        df = self._batches.read(self._schema, uncompacted_ids)
        if snapshot_ids:
            df = df.union(self._compacted.read(self._schema, snapshot_ids))
        value_columns = [
            name for name in df.columns if name not in (*self._keys, "batch")
        ]
        latest = df.groupBy(*self._keys).agg(
            max_by(struct(*value_columns), "batch").alias("row")
        )
        return latest.select(*self._keys, "row.*")

    def compact(self) -> None:
        """Merge all batches into a snapshot for later reads, and delete data superseded by the previous compaction."""
        batch_ids = self._batches.numbers()
        last_snapshot_id = max(self._compacted.numbers(), default=-1)
        if batch_ids and batch_ids[-1] > last_snapshot_id:
            with self._compacted.publishing(batch_ids[-1]) as staging_path:
                self.read(before=batch_ids[-1] + 1).write.parquet(staging_path)
            self._compacted.withdraw_own(last_snapshot_id)
            self.forget(last_snapshot_id + 1)


class TotalsTable:
    """Running totals per key. Each batch rewrites all totals, which suits low-cardinality keys like zones or days."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, str],
        measure_columns: Sequence[str],
    ):
        self._keys = list(keys)
        self._amounts = list(measure_columns)
        self._totals = BatchTable(
            spark, path, to_ddl({**keys, **dict.fromkeys(measure_columns, "bigint")})
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a batch of deltas, which may be negative. Keys whose totals are all zero are dropped."""
        totals = (
            deltas.unionByName(self._totals.read_last(batch_id))
            .groupBy(*self._keys)
            .agg(*sum_columns(*self._amounts))
        )
        self._totals.write(
            totals.where(" OR ".join(f"{column} != 0" for column in self._amounts)),
            batch_id,
        )
        self._totals.forget(batch_id - _BATCHES_PER_COMPACTION)

    def read(self) -> DataFrame:
        """Read the totals as of the latest batch."""
        return self._totals.read_last()


def _list_batch_ids_before(
    partitions: NumberedPartitions, before: int | None
) -> list[int]:
    return [
        batch_id
        for batch_id in partitions.numbers()
        if before is None or batch_id < before
    ]
