"""Skew-aware equi-joins that use broadcasting or key salting to balance tasks."""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, greatest, lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from blotter import limits
from blotter.operators.projection import quoted, with_totals
from blotter.workspace import materialize, materialize_with_totals

log = logging.getLogger(__name__)

_WORD_BYTES = 8

# Hot key detection samples about this many rows per task's worth of input.
_COUNTED_ROWS_PER_TASK = 5000


@dataclass(frozen=True)
class LookupTable:
    """The materialized smaller side of a join and its estimated size in bytes."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Materialize ``table`` and estimate its size."""
        row_size_sql = " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in table.schema
        )
        materialized, totals = materialize_with_totals(
            table, size=expr(f"sum({_WORD_BYTES}L + {row_size_sql})")
        )
        return cls(materialized, totals["size"] or 0)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size_bytes <= limits.get_broadcast_threshold(
            self.table.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on ``keys`` and an optional extra ``condition``.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Non-key column names must differ
        between the two sides. A table within the broadcast threshold is broadcast to avoid shuffling ``df``.
        A larger one uses a shuffle join, with hot keys salted across several tasks unless ``df`` is streaming.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"unsupported join type {how!r}")
        if self.fits_broadcast:
            return _equi_join(df, broadcast(self.table), keys, how, condition)
        self._log_shuffle(keys)
        if df.isStreaming:
            return _shuffle_join(df, self.table, keys, how, condition, hot=None)
        return _shuffle_join(
            df, self.table, keys, how, condition, self._estimate_hot_keys(df, keys, how)
        )

    def join_used_part(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`join`, for a large ``df`` that matches few keys, e.g. one city joined to a national layer.

        A table too large to broadcast is first filtered to the keys in ``df``, which often avoids shuffling ``df``.
        This costs an extra scan of ``df``, unless ``key_counts`` supplies its keys with a ``count`` column.
        """
        if self.fits_broadcast or df.isStreaming:
            return self.join(df, keys, how, condition)
        if key_counts is None:
            key_counts = _sample_key_counts(df, keys, share=1.0)
        key_stats = materialize(
            _combine_key_counts(
                key_counts, _sample_key_counts(self.table, keys, share=1.0), keys
            ).where("_rows > 0")
        )
        pruned = LookupTable.of(
            lookup_join(self.table, key_stats.select(*keys), keys, "left_semi")
        )
        if pruned.fits_broadcast:
            return pruned.join(df, keys, how, condition)
        pruned._log_shuffle(keys)
        return _shuffle_join(
            df, pruned.table, keys, how, condition, _find_hot_keys(key_stats, how)
        )

    def hot_key_parts(self, df: DataFrame, key: str) -> dict:
        """Return the salt bucket count per hot key in ``df``, for custom joins. Hot keys are few enough to collect."""
        hot = (
            None if self.fits_broadcast else self._estimate_hot_keys(df, [key], "left")
        )
        return {} if hot is None else dict(hot.select(key, "_row_parts").collect())

    def _estimate_hot_keys(
        self, df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame | None:
        fraction = min(
            1.0, _COUNTED_ROWS_PER_TASK / limits.get_rows_per_task(df.sparkSession)
        )
        key_stats = _combine_key_counts(
            _sample_key_counts(df, keys, fraction),
            _sample_key_counts(self.table, keys, fraction),
            keys,
        )
        return _find_hot_keys(key_stats, how)

    def _log_shuffle(self, keys: Sequence[str]) -> None:
        log.info(
            "joining on %s by shuffle: %d bytes exceed %s",
            list(keys),
            self.size_bytes,
            limits.BROADCAST_BYTES_KEY,
        )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``table``; see :meth:`LookupTable.join`."""
    return LookupTable.of(table).join(df, keys, how, condition)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key's row count exceeds the skew threshold."""
    key_counts = df.groupBy(*keys).count()
    is_skewed = F.max("count") > _skew_threshold(df, F.sum("count"))
    return bool(key_counts.agg(is_skewed).first()[0])


def repartition_evenly(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` across all cores before a compute-heavy step.

    Adaptive query execution sizes partitions by bytes, so it would run a small but expensive input in one task.
    """
    return df.repartition(limits.num_tasks_for_cores(df.sparkSession), *columns)


def _skew_threshold(df: DataFrame, total: Column) -> Column:
    """Return the load above which a key is hot.

    It is at least half the mean load per task, so there are at most twice as many hot keys as tasks.
    """
    spark = df.sparkSession
    return greatest(
        lit(limits.get_rows_per_task(spark)),
        total / (2 * limits.get_shuffle_partitions(spark)),
    )


def _sample_key_counts(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Sample the keys of a fraction ``share`` of the rows, with each row's sampling weight as ``count``.

    The counts only affect how work is distributed across tasks. The join itself always processes every row.
    """
    return df.select(*keys).sample(share, seed=0).withColumn("count", lit(1 / share))


def _combine_key_counts(
    row_counts: DataFrame, table_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``count`` per key into ``_rows`` for the input and ``_entries`` (at least 1) for the lookup table."""
    left = row_counts.selectExpr(*keys, "double(count) AS _rows", "0D AS _entries")
    right = table_counts.selectExpr(*keys, "0D AS _rows", "double(count) AS _entries")
    entry_count = greatest(F.sum("_entries"), lit(1.0))
    return (
        left.union(right)
        .groupBy(*keys)
        .agg(F.sum("_rows").alias("_rows"), entry_count.alias("_entries"))
    )


def _find_hot_keys(key_stats: DataFrame, how: str) -> DataFrame | None:
    """Return keys whose pair count exceeds the skew threshold, with salt bucket counts per side, or ``None``.

    Only an inner join can also split the lookup side. Other join types need all matches of a row in one task.
    """
    with_threshold = with_totals(
        key_stats,
        key_stats,
        _fair=_skew_threshold(key_stats, expr("sum(_rows * _entries)")),
    )
    table_buckets_sql = (
        "least(_tasks, ceil(sqrt(_tasks * _entries / _rows)))"
        if how == "inner"
        else "1L"
    )
    hot = (
        with_threshold.selectExpr("*", "ceil(_rows * _entries / _fair) AS _tasks")
        .where("_tasks > 1")
        .selectExpr(
            "*",
            f"{table_buckets_sql} AS _table_parts",
            f"ceil(_tasks / {table_buckets_sql}) AS _row_parts",
        )
        .drop("_rows", "_entries", "_fair", "_tasks")
    )
    materialized, totals = materialize_with_totals(hot, keys=count("*"))
    log.info("splitting %d hot keys over several tasks", totals["keys"])
    return materialized if totals["keys"] else None


def _shuffle_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    hot: DataFrame | None,
) -> DataFrame:
    """Run a sort-merge join, salting ``hot`` keys so that their pairs of salt buckets are spread across tasks."""
    if hot is None:
        return _equi_join(df, table.hint("merge"), keys, how, condition)
    salt_cols = ["_row_part", "_table_part"]
    df = _add_salt(df, hot, keys, *salt_cols)
    table = _add_salt(table, hot, keys, *reversed(salt_cols))
    return _equi_join(
        df, table.hint("merge"), [*keys, *salt_cols], how, condition
    ).drop(*salt_cols)


def _add_salt(
    df: DataFrame,
    hot: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row a salt bucket, and replicate it for every salt bucket on the other side of the join.

    The size of ``hot`` is bounded by :func:`_skew_threshold`. Hashing the partition id also spreads duplicate rows
    and, unlike a random salt, is deterministic across task retries.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_sql = (
        f"pmod(xxhash64({', '.join(hashable_cols)}, spark_partition_id()), {salt_col}s)"
    )
    return (
        _equi_join(df, broadcast(hot), keys, "left", equals="<=>")
        .selectExpr("*", f"if({salt_col}s > 1, {salt_sql}, 0) AS {salt_col}")
        .selectExpr(
            "*",
            f"explode(sequence(0, coalesce({other_salt_col}s - 1, 0))) AS {other_salt_col}",
        )
        .drop("_row_parts", "_table_parts")
    )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
    equals: str = "=",
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        expr(f"{key} {equals} {alias}") for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    on = functools.reduce(operator.and_, predicates)
    return left.join(right.withColumnsRenamed(right_aliases), on, how).drop(
        *right_aliases.values()
    )


def _size_in_bytes_sql(value: str, dtype: DataType, depth: int = 0) -> str:
    """Build SQL that estimates a value's size in bytes. Fixed-width types yield an integer literal."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(dtype, StructType):
        sizes = [str(2 * _WORD_BYTES)]
        sizes += [
            _size_in_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType, depth)
            for field in dtype
        ]
        return (
            str(sum(map(int, sizes)))
            if all(map(str.isdigit, sizes))
            else " + ".join(sizes)
        )
    if isinstance(dtype, ArrayType):
        item_size = _size_in_bytes_sql(f"item{depth}", dtype.elementType, depth + 1)
        sum_sql = f"aggregate({value}, 0L, (sum{depth}, item{depth}) -> sum{depth} + {item_size})"
        total_size = (
            f"{item_size}L * array_size({value})" if item_size.isdigit() else sum_sql
        )
        return f"{3 * _WORD_BYTES} + coalesce({total_size}, 0)"
    if isinstance(dtype, AtomicType):
        return str(_WORD_BYTES)
    raise TypeError(f"can't measure a column of type {dtype.simpleString()}")
