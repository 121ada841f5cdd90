"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about ``target_rows`` rows, exceeding it by less than one batch."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def points_to_numpy(points: pa.StructArray) -> np.ndarray:
    """Convert a struct array of points to an ``(n, 2)`` array of x and y coordinates."""
    return np.column_stack(
        [points.field(axis).to_numpy(zero_copy_only=False) for axis in ("x", "y")]
    )


def numpy_to_points(xy: np.ndarray, missing: pa.Array | None = None) -> pa.StructArray:
    """Convert an ``(n, 2)`` array to a struct array of points. Inverse of :func:`points_to_numpy`."""
    return pa.StructArray.from_arrays(
        [pa.array(xy[:, 0]), pa.array(xy[:, 1])], ["x", "y"], mask=missing
    )


def make_list_array(
    lengths: np.ndarray, values: pa.Array, missing: pa.Array | None = None
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=missing)
