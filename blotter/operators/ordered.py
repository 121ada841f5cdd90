"""Ranks, running totals and lagged values within groups of any size.

A plain window processes a whole group in one task. If a group is too large for that, the rows are
range-partitioned into slices by sort order instead. Windows then run within each slice, and the state at the
end of each slice is carried over to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
)

from blotter.operators.joins import has_hot_key
from blotter.workspace import materialize

SortOrder = Sequence[str | Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over rows grouped by ``keys``. Each method's ``order`` must have no ties within a group."""

    keys: tuple[str, ...]
    sliced: bool = True

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> OrderedGroups:
        """Create an instance for groups no larger than those in ``df``, enabling slicing if it has a hot key."""
        return cls(keys, has_hot_key(df, keys))

    def with_running_totals(
        self, df: DataFrame, order: SortOrder, **amounts: Column
    ) -> DataFrame:
        """Add the cumulative sum of each amount within its group. An amount of 1 gives the rank."""
        if not self.sliced:
            window = _cumulative_window(Window.partitionBy(*self.keys).orderBy(*order))
            return df.withColumns(
                {name: F.sum(amount).over(window) for name, amount in amounts.items()}
            )
        slices = self._slices(df, order)
        slice_window = _cumulative_window(
            Window.partitionBy("_slice", "_group").orderBy(*order)
        )
        local_totals = slices.withColumns(
            {name: F.sum(amount).over(slice_window) for name, amount in amounts.items()}
        )

        # Only the last group in a slice can continue into the next slice.
        last_groups = slices.groupBy("_slice").agg(F.max("_group").alias("_group"))
        subtotals = (
            slices.join(broadcast(last_groups), ["_slice", "_group"])
            .groupBy("_slice", "_group")
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        )
        carry_window = _cumulative_window(
            Window.partitionBy("_group").orderBy("_slice")
        )
        carry = struct(
            *(F.sum(name).over(carry_window).alias(name) for name in amounts)
        )
        joined = _with_carry(
            local_totals, slices, subtotals.withColumn("_carry", carry)
        )
        totals = {
            name: expr(f"{name} + coalesce(_carry.{name}, 0)") for name in amounts
        }
        return joined.withColumns(totals).select(*df.columns, *amounts)

    def with_previous(
        self, df: DataFrame, order: Sequence[str], **values: Column
    ) -> DataFrame:
        """Add each value from the previous row in the group, or null for the first row."""
        if not self.sliced:
            window = Window.partitionBy(*self.keys).orderBy(*order)
            return df.withColumns(
                {name: lag(value).over(window) for name, value in values.items()}
            )
        values_struct = struct(*(value.alias(name) for name, value in values.items()))
        slices = self._slices(df, order).withColumn("_values", values_struct)
        slice_window = Window.partitionBy("_slice", "_group").orderBy(*order)
        lagged = slices.withColumn("_before", lag("_values").over(slice_window))
        last_rows = slices.groupBy("_slice").agg(
            F.max(struct("_group", *order, "_values")).alias("_last")
        )
        joined = _with_carry(
            lagged,
            slices,
            last_rows.selectExpr("_slice", "_last._group", "_last._values AS _carry"),
        )
        previous = {name: expr(f"coalesce(_before, _carry).{name}") for name in values}
        return joined.withColumns(previous).select(*df.columns, *values)

    def _slices(self, df: DataFrame, order: SortOrder) -> DataFrame:
        """Range-partition ``df`` into numbered slices, materialized because recomputing may sample other boundaries."""
        group = struct(*self.keys) if self.keys else lit(0)
        partitioned = df.repartitionByRange(*self.keys, *order)
        return materialize(
            partitioned.withColumns({"_slice": spark_partition_id(), "_group": group})
        )


WHOLE_TABLE = OrderedGroups(())


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_carry(df: DataFrame, slices: DataFrame, carries: DataFrame) -> DataFrame:
    """Add ``_carry`` to each slice's first group, taken from the closest preceding slice that ends in that group.

    There is one carry per slice, so the broadcast size is bounded by the number of shuffle partitions.
    """
    first_groups = slices.groupBy("_slice").agg(F.min("_group").alias("_group"))
    boundaries = carries.select("_slice", "_group", "_carry").unionByName(
        first_groups, allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = boundaries.withColumn(
        "_handed", last("_carry", ignorenulls=True).over(preceding_window)
    ).where("_carry IS NULL")
    carry_by_slice = forward_filled.selectExpr("_slice", "_group", "_handed AS _carry")
    return df.join(broadcast(carry_by_slice), ["_slice", "_group"], "left")
