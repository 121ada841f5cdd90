"""Deduplicate incidents by selecting their earliest or latest delivery.

Both selections are aggregates, so a heavily skewed id is partially aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from blotter.functions.times import parse_timestamp
from blotter.operators.projection import with_computed_columns


def with_update_time(df: DataFrame) -> DataFrame:
    """Add ``updated_at``, which is null where ``updated_on`` cannot be parsed."""
    return with_computed_columns(df, updated_at=parse_timestamp("updated_on"))


def earliest_delivery(*columns: str, where: str = "true") -> Column:
    """Return a struct of ``received_at``, ``row_id`` and ``columns`` from the earliest delivery matching ``where``."""
    return F.min(when(expr(where), struct("received_at", "row_id", *columns)))


def first_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id``, with ``received_at``, ``row_id`` and ``columns`` from its earliest delivery."""
    return (
        feed.groupBy("id")
        .agg(earliest_delivery(*columns).alias("first"))
        .select("id", "first.*")
    )


def latest_delivery(*columns: str) -> Column:
    """Like :func:`earliest_delivery`, but select the latest ``updated_at``, breaking ties by latest arrival.

    A null ``updated_at`` counts as earliest.
    """
    return expr(
        f"max(struct({', '.join(['updated_at', 'received_at', 'row_id', *columns])}))"
    )
