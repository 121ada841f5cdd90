"""Rasterization of shapes into grid cells and small square patches, for :mod:`blotter.operators.spatial_join`.

A patch with no nearby edges is entirely inside the shape (an empty list) or outside it (null). Any other patch
lists the edges whose bounding boxes intersect it. The rest of the boundary affects only the crossing parity of a
ray cast to the right, where consecutive edges cancel out. It is therefore replaced by a few synthetic vertical
edges: one per endpoint of a listed edge to the right of the patch, and one more if the remaining parity is odd.
All side lengths are powers of two, which makes every comparison here exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.operators.batches import points_to_numpy, make_list_array

# ``_patches`` holds a cell's patches in row-major order: patch row r, column c is at index r * _width + c - _origin.
PIECE_SCHEMA = (
    "_column long, _row long, _side double, _width long, _origin long, "
    "_patches array<array<struct<x1:double,y1:double,x2:double,y2:double>>>"
)

_VERTICES_PER_BATCH = 200_000
_SHAPES_PER_BATCH = 4_000
_MIN_PATCH_SIDE = 2.0**-30


def cut_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split shapes (``rings``, bounding box and cell ``_size``) into one row per cell in which they may cover a point."""
    for batch in batches:
        rings = batch["rings"]
        cumulative_vertices = np.cumsum(rings.flatten().value_lengths())[
            np.cumsum(rings.value_lengths()) - 1
        ]
        chunk_ids = (
            cumulative_vertices // _VERTICES_PER_BATCH
            + np.arange(len(rings)) // _SHAPES_PER_BATCH
        )
        for start, count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield _rasterize_shapes(batch.slice(start, count))


@dataclass(frozen=True)
class _Raster:
    """Patches covering the bounding boxes of several shapes, indexed by shape and then in row-major order.

    For each shape, ``side`` is the patch size, and ``first`` and ``last`` are the (column, row) of its corner patches.
    """

    side: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def number(self, shape_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the flat indices of the patches at the given (column, row) positions."""
        spans = self.last - self.first + 1
        counts = spans.prod(axis=1)
        offset = positions - self.first[shape_ids]
        return (
            (np.cumsum(counts) - counts)[shape_ids]
            + offset[:, 1] * spans[shape_ids, 0]
            + offset[:, 0]
        )


def _rasterize_shapes(shapes: pa.RecordBatch) -> pa.RecordBatch:
    edge_shape_ids, edges = _extract_upward_edges(shapes["rings"])
    bbox_min, bbox_max = (
        np.column_stack([shapes[f"x_{bound}"], shapes[f"y_{bound}"]])
        for bound in ("min", "max")
    )
    cell_sizes = shapes["_size"].to_numpy()
    patch_sizes = np.minimum(
        _choose_patch_sides(edge_shape_ids, edges, (bbox_max - bbox_min).max(axis=1)),
        cell_sizes,
    )
    raster = _Raster(
        patch_sizes,
        _to_grid_indices(bbox_min, patch_sizes),
        _to_grid_indices(bbox_max, patch_sizes),
    )
    patches = _build_patch_edge_lists(raster, edge_shape_ids, edges)

    # A piece is the intersection of one shape's bounding box with one cell.
    shape_ids, cells = _enumerate_grid_positions(
        _to_grid_indices(bbox_min, cell_sizes), _to_grid_indices(bbox_max, cell_sizes)
    )
    patches_per_side = (cell_sizes / patch_sizes).astype(np.int64)[shape_ids, None]
    first = np.maximum(cells * patches_per_side, raster.first[shape_ids])
    last = np.minimum((cells + 1) * patches_per_side - 1, raster.last[shape_ids])
    piece_ids, positions = _enumerate_grid_positions(first, last)
    patches_by_cell = patches.take(raster.number(shape_ids[piece_ids], positions))
    width = last[:, 0] - first[:, 0] + 1
    columns = {
        "_column": cells[:, 0],
        "_row": cells[:, 1],
        "_side": patch_sizes[shape_ids],
        "_width": width,
        "_origin": first[:, 1] * width + first[:, 0],
        "_patches": make_list_array(np.bincount(piece_ids), patches_by_cell),
    }
    attributes = shapes.drop_columns("rings").take(shape_ids)
    pieces = pa.record_batch(
        {**dict(zip(attributes.column_names, attributes.columns)), **columns}
    )
    touches_shape = (
        np.bincount(
            piece_ids, patches_by_cell.is_valid().to_numpy(zero_copy_only=False)
        )
        > 0
    )
    return pieces.filter(touches_shape)


def _extract_upward_edges(shapes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's shape index and its endpoints, ordered by ascending y."""
    ring_lengths = shapes.flatten().value_lengths().to_numpy()
    xy = points_to_numpy(shapes.flatten().flatten())
    edge_starts = np.delete(np.arange(len(xy)), np.cumsum(ring_lengths) - 1)
    is_downward = xy[edge_starts, 1] > xy[edge_starts + 1, 1]
    edge_shape_ids = np.repeat(
        np.repeat(np.arange(len(shapes)), shapes.value_lengths()), ring_lengths - 1
    )
    return edge_shape_ids, np.stack(
        [xy[edge_starts + is_downward], xy[edge_starts + 1 - is_downward]], axis=1
    )


def _choose_patch_sides(
    edge_shape_ids: np.ndarray, edges: np.ndarray, extent: np.ndarray
) -> np.ndarray:
    """Size patches so detailed shapes get a few per edge, or fewer where long edges would be duplicated in many."""
    edge_counts = np.bincount(edge_shape_ids)
    edge_spans = np.abs(edges[:, 1] - edges[:, 0])
    size_by_detail = extent / np.minimum(edge_counts / 8, 2 * np.sqrt(edge_counts))
    size_by_length = np.bincount(edge_shape_ids, edge_spans.sum(axis=1)) / (
        4 * edge_counts
    )
    size_by_area = np.sqrt(
        np.bincount(edge_shape_ids, edge_spans.prod(axis=1)) / (2 * edge_counts)
    )
    return 2 ** np.rint(
        np.log2(
            np.maximum.reduce([size_by_detail, size_by_length, size_by_area]).clip(
                _MIN_PATCH_SIDE
            )
        )
    )


def _build_patch_edge_lists(
    raster: _Raster, edge_shape_ids: np.ndarray, edges: np.ndarray
) -> pa.ListArray:
    """Return the edge list of every patch, ordered by flat patch index."""
    num_patches = (raster.last - raster.first + 1).prod(axis=1).sum()
    endpoint_positions = np.stack(
        [
            _to_grid_indices(edges[:, endpoint], raster.side[edge_shape_ids])
            for endpoint in (0, 1)
        ],
        axis=1,
    )
    edge_ids, positions = _enumerate_grid_positions(
        endpoint_positions.min(axis=1), endpoint_positions.max(axis=1)
    )
    patch_ids = raster.number(edge_shape_ids[edge_ids], positions)
    patch_sizes = raster.side[edge_shape_ids[edge_ids]]
    endpoint_positions = endpoint_positions[edge_ids]

    # An even number of edges cross the top of a row, so a running count gives the parity of those to the right.
    crosses_top = (positions[:, 0] == endpoint_positions[:, :, 0].min(axis=1)) & (
        positions[:, 1] < endpoint_positions[:, 1, 1]
    )
    has_odd_parity = (
        np.cumsum(np.bincount(patch_ids[crosses_top], minlength=num_patches)) % 2 == 1
    )

    # Synthetic edges run from the patch's bottom to each endpoint on its right, and to its top if the parity is odd.
    right_entries, endpoint = np.nonzero(
        (endpoint_positions[:, :, 0] > positions[:, :1])
        & (endpoint_positions[:, :, 1] == positions[:, 1:])
    )
    boundary_patch_ids, first_entries = np.unique(patch_ids, return_index=True)
    odd_entries = first_entries[has_odd_parity[boundary_patch_ids]]
    upper_endpoints = np.concatenate(
        [
            edges[edge_ids[right_entries], endpoint],
            (positions[odd_entries] + 1) * patch_sizes[odd_entries, None],
        ]
    )
    source_entries = np.concatenate([right_entries, odd_entries])
    synthetic_edges = np.column_stack(
        [
            upper_endpoints[:, 0],
            positions[source_entries, 1] * patch_sizes[source_entries],
            upper_endpoints,
        ]
    )

    all_patch_ids = np.concatenate([patch_ids, patch_ids[source_entries]])
    values = np.concatenate([edges[edge_ids].reshape(-1, 4), synthetic_edges])[
        np.argsort(all_patch_ids, kind="stable")
    ]
    lengths = np.bincount(all_patch_ids, minlength=num_patches)
    structs = pa.StructArray.from_arrays(list(values.T), ["x1", "y1", "x2", "y2"])
    return make_list_array(
        lengths, structs, missing=pa.array((lengths == 0) & ~has_odd_parity)
    )


def _to_grid_indices(xy: np.ndarray, grid_spacing: np.ndarray) -> np.ndarray:
    return np.floor(xy / grid_spacing[:, None]).astype(np.int64)


def _enumerate_grid_positions(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rectangle index and (column, row) of every position in each rectangle, in row-major order."""
    spans = last - first + 1
    counts = spans.prod(axis=1)
    rectangle_ids = np.repeat(np.arange(len(first)), counts)
    row, column = np.divmod(
        np.arange(counts.sum()) - (np.cumsum(counts) - counts)[rectangle_ids],
        spans[rectangle_ids, 0],
    )
    return rectangle_ids, first[rectangle_ids] + np.column_stack([column, row])
