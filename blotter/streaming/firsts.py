"""Streaming deduplication that keeps the first delivery per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from blotter.operators.deliveries import earliest_delivery


def get_first_per_key(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key's earliest delivery once, in the batch where the key first appears. Requires update output mode.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary row from the batch and shuffles all duplicates
    of a key to one task. ``current_timestamp`` is constant within a batch, even on replay, so a key is new if and
    only if its minimum and maximum batch timestamps are equal.
    """
    value_columns = [
        name
        for name in deliveries.columns
        if name not in (*keys, "received_at", "row_id")
    ]
    with_batch_time = deliveries.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    aggregated = with_batch_time.groupBy(*keys).agg(
        earliest_delivery(*value_columns).alias("_first"), is_new.alias("_is_new")
    )
    return (
        aggregated.where("_is_new")
        .select(*keys, "_first.*")
        .select(*deliveries.columns)
    )
