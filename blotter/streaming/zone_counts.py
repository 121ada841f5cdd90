"""Streaming incident counts per zone, updated incrementally as corrections arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.aggregates import sum_columns
from blotter.operators.deliveries import with_update_time
from blotter.operators.incidents import parse_coordinates
from blotter.operators.spatial_join import build_zone_index
from blotter.sources.parquet import load_table
from blotter.streaming.job import StreamingJob, create_replay_stream
from blotter.streaming.tables import TotalsTable
from blotter.workspace import materialize, scratch_path

# IDs that differ only in this many low bits share a state key. New IDs are mostly sequential, so they touch few keys.
_BLOCK_BITS = 8

# State layout for each ID's latest delivery. The sort keys come first, with nulls encoded as the minimum value.
_ORDER_FIELDS = [
    ("slot", "<i8"),
    ("updated", "<i8"),
    ("received", "<i8"),
    ("row_id", "<i8"),
]
_DELIVERY_DTYPE = np.dtype(
    [*_ORDER_FIELDS, ("x", "<f8"), ("y", "<f8"), ("arrested", "i1")]
)
_DELTA_SCHEMA = "x double, y double, total_crimes bigint, arrests bigint"
_MEASURE_COLUMNS = ("total_crimes", "arrests")


class ZoneCounts(StreamingJob):
    """Count incidents per zone, using the location in each incident's latest delivery.

    The state store tracks each incident's current location. A newer delivery retracts the incident from that location
    and adds it at the new one, so each batch processes only its own rows. This requires ``zones`` to stay the same
    across all runs that share the job's ``folder``.
    """

    def __init__(self, feed: DataFrame, folder: str, zones: DataFrame):
        super().__init__(feed, folder)
        self._zones = build_zone_index(zones)
        self.counts = TotalsTable(
            self.spark, f"{folder}/counts", {"zip_code": "string"}, _MEASURE_COLUMNS
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        to_epoch_micros = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {})".format
        )
        sort_keys = {
            "updated": to_epoch_micros("updated_at"),
            "received": to_epoch_micros("received_at"),
            "row_id": "row_id",
        }
        deliveries = parse_coordinates(with_update_time(self.source)).selectExpr(
            f"coalesce(shiftright(id, {_BLOCK_BITS}), {-(2**63)}L) AS block",
            f"coalesce(pmod(id, {1 << _BLOCK_BITS}), 0) AS slot",
            *(
                f"coalesce({expr}, {-(2**63)}L) AS {name}"
                for name, expr in sort_keys.items()
            ),
            *("x", "y", "tinyint(arrest <=> 'true') AS arrested"),
        )
        grouped = deliveries.mapInPandas(_drop_superseded, deliveries.schema).groupBy(
            "block"
        )
        deltas = grouped.applyInPandasWithState(
            _moves,
            _DELTA_SCHEMA,
            "newest binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return {
            "counts": deltas.writeStream.outputMode("update").foreachBatch(self._count)
        }

    def result(self) -> DataFrame:
        """Return the current counts for every ZIP code that has incidents."""
        return self.counts.read()

    def _count(self, deltas: DataFrame, batch_id: int) -> None:
        deltas_by_point = materialize(
            deltas.groupBy("x", "y").agg(*sum_columns(*_MEASURE_COLUMNS))
        )
        self.counts.add(
            self._zones.join(deltas_by_point).distinct().drop("x", "y"), batch_id
        )


def run_stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final counts per zone."""
    feed, waves = create_replay_stream(spark, data_dir)
    return ZoneCounts(
        feed, scratch_path(spark, "stream"), load_table(spark, data_dir, "zones")
    ).replay(waves)


def _drop_superseded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest delivery per ID in each frame before the shuffle, to limit skew from hot keys."""
    for frame in frames:
        yield frame.sort_values(["updated", "received", "row_id"]).drop_duplicates(
            ["block", "slot"], keep="last"
        )


def _moves(
    block: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state for a block of IDs and emit deltas: -1 per superseded delivery, +1 per new latest delivery."""
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", _DELIVERY_DTYPE
    )
    for frame in frames:
        incoming = np.rec.fromarrays(
            [frame[name] for name in _DELIVERY_DTYPE.names], _DELIVERY_DTYPE
        )
        sorted_deliveries = np.sort(np.concatenate([current, incoming]))
        current = sorted_deliveries[np.diff(sorted_deliveries["slot"], append=-1) != 0]
    state.update((current.tobytes(),))
    retracted, added = (
        left[~np.isin(_as_bytes(left), _as_bytes(right))]
        for left, right in ((previous, current), (current, previous))
    )
    changed = np.concatenate([retracted, added])
    signs = np.repeat([-1, 1], [len(retracted), len(added)])
    yield pd.DataFrame(
        dict(
            x=changed["x"],
            y=changed["y"],
            total_crimes=signs,
            arrests=signs * changed["arrested"],
        )
    )


def _as_bytes(deliveries: np.ndarray) -> np.ndarray:
    """Convert each delivery to bytes so that identical records with NaN coordinates compare equal."""
    return np.frombuffer(deliveries.tobytes(), f"S{_DELIVERY_DTYPE.itemsize}")
