"""Aggregate expressions over pre-aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def top_value(value_col: str, amount_col: str) -> Column:
    """Return the non-null value with the largest amount, or null if there is none. Ties go to the smallest value."""
    return expr(
        f"min(if({value_col} IS NULL, NULL, struct(-{amount_col}, {value_col} AS value))).value"
    )


def top_amount(value_col: str, amount_col: str) -> Column:
    """Return the amount for :func:`top_value`, or 0 if all values are null."""
    return expr(f"max(if({value_col} IS NULL, 0, {amount_col}))")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def sum_where(condition: Column, column: str | Column) -> Column:
    """Sum ``column`` over the rows matching ``condition``. Groups with no matching rows return 0."""
    return F.sum(
        when(condition, col(column) if isinstance(column, str) else column).otherwise(0)
    )
