"""Convex hulls of arbitrarily large groups of points.

The hull of a group equals the hull of its partial hulls. Each task therefore reduces its own points to hull
vertices first, and only those vertices are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, collect_set, struct

from blotter import limits
from blotter.operators.batches import (
    iter_bounded_tables,
    points_to_numpy,
    make_list_array,
    numpy_to_points,
)
from blotter.schema import POINT_TYPE


def convex_hulls(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group of ``keys``, with its convex hull as a single clockwise ring in ``rings``.

    A single point or collinear points produce a degenerate, zero-area ring that retraces itself.
    """
    projected = points.select(*keys, "x", "y")
    filter_partition = functools.partial(
        _filter_hull_vertices, list(keys), limits.get_rows_per_task(points.sparkSession)
    )
    partial_hulls = projected.mapInArrow(filter_partition, projected.schema)
    vertices = partial_hulls.groupBy(*keys).agg(
        collect_set(struct("x", "y")).alias("corners")
    )
    hull_udf = arrow_udf(_build_hull_rings, f"array<{POINT_TYPE}>")
    return vertices.select(*keys, array(hull_udf("corners")).alias("rings"))


def _filter_hull_vertices(
    keys: list[str], task_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in iter_bounded_tables(batches, task_rows):
        codes = [
            table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for key in keys
        ]
        group_ids = np.ravel_multi_index(codes, [code.max() + 1 for code in codes])
        xy = np.column_stack([table["x"].to_numpy(), table["y"].to_numpy()])
        yield from table.take(
            np.union1d(*_compute_monotone_chains(group_ids, xy))
        ).to_batches()


def _build_hull_rings(corners: pa.Array) -> pa.Array:
    xy = points_to_numpy(corners.flatten())
    group_ids = np.repeat(np.arange(len(corners)), corners.value_lengths().to_numpy())
    upper, lower = _compute_monotone_chains(group_ids, xy)
    indices = np.concatenate([upper, lower[::-1]])
    indices = indices[np.argsort(group_ids[indices], kind="stable")]
    return make_list_array(
        np.bincount(group_ids[indices], minlength=len(corners)),
        numpy_to_points(xy[indices]),
    )


def _compute_monotone_chains(
    group_ids: np.ndarray, xy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of every group's upper and lower hull, each ordered from left to right."""
    order = np.lexsort((xy[:, 1], xy[:, 0], group_ids))
    is_duplicate = (np.diff(group_ids[order]) == 0) & (
        np.diff(xy[order], axis=0) == 0
    ).all(axis=1)
    distinct = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    return _prune_non_convex_points(
        distinct, group_ids, xy, -1
    ), _prune_non_convex_points(distinct, group_ids, xy, 1)


def _prune_non_convex_points(
    indices: np.ndarray, group_ids: np.ndarray, xy: np.ndarray, sign: int
) -> np.ndarray:
    """Repeatedly drop interior chain points whose turn direction doesn't match ``sign``, across all groups at once."""
    while len(indices) > 2:
        deltas = np.diff(xy[indices], axis=0)
        cross_product = deltas[:-1, 0] * deltas[1:, 1] - deltas[:-1, 1] * deltas[1:, 0]
        non_convex = np.flatnonzero(
            (sign * cross_product <= 0)
            & (group_ids[indices[:-2]] == group_ids[indices[2:]])
        )
        if not len(non_convex):
            break
        indices = np.delete(indices, non_convex + 1)
    return indices
