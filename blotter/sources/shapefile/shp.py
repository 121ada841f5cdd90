"""Encode and decode Arrow geometry columns as ``.shp`` and ``.shx`` records."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from blotter.operators.batches import points_to_numpy, make_list_array, numpy_to_points

HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
RECORD_HEADER_BYTES = 8

# Shape type codes, file code and version from the shapefile specification.
NULL_SHAPE, POINT, POLYGON = 0, 1, 5
_FILE_CODE, _VERSION = 9994, 1000

_POINT_RECORD = np.dtype(
    [("number", ">i4"), ("words", ">i4"), ("type", "<i4"), ("xy", "<f8", 2)]
)
_NULL_RECORD_BYTES = RECORD_HEADER_BYTES + 4
_POLYGON_HEAD, _POLYGON_HEAD_BYTES = "<i4d2i", 44


def shape_type(header: bytes) -> int:
    """Parse the shape type from a ``.shp`` header; raise ``ValueError`` if it isn't supported."""
    if len(header) < HEADER_BYTES or struct.unpack_from(">i", header)[0] != _FILE_CODE:
        raise ValueError("not a shapefile")
    geom_type = struct.unpack_from("<i", header, 32)[0]
    if geom_type not in (NULL_SHAPE, POINT, POLYGON):
        raise ValueError(
            f"unsupported shape type {geom_type}: only points, polygons and null shapes can be read"
        )
    return geom_type


def parse_file_length(header: bytes) -> int:
    """Return the total file length in bytes, as declared in the header."""
    return 2 * struct.unpack_from(">i", header, 24)[0]


def parse_record_spans(shx_data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Parse ``.shx`` entries into the start and end byte offsets of each record's content in the ``.shp`` file."""
    entries = np.frombuffer(shx_data, ">i4").reshape(-1, 2).astype(np.int64) * 2
    starts = entries[:, 0] + RECORD_HEADER_BYTES
    return starts, starts + entries[:, 1]


def decode(data: bytes, offsets: np.ndarray, geom_type: int) -> pa.Array:
    """Decode the shapes of type ``geom_type`` whose contents start at ``offsets``. Null shapes become null."""
    raw = np.frombuffer(data, np.uint8)
    record_types = raw[offsets[:, None] + np.arange(4)].view("<i4").ravel()
    if unexpected := set(np.unique(record_types).tolist()) - {geom_type, NULL_SHAPE}:
        raise ValueError(
            f"unsupported shape type {min(unexpected)} where type {geom_type} was expected"
        )
    is_null = record_types == NULL_SHAPE
    if geom_type == POLYGON:
        return _decode_polygons(data, offsets, is_null)
    xy = np.zeros((len(offsets), 2))
    xy[~is_null] = raw[offsets[~is_null, None] + np.arange(4, 20)].view("<f8")
    return numpy_to_points(xy, pa.array(is_null))


def write(
    get_batches: Callable[[], Iterable[pa.Array]],
    geom_type: int,
    shp_file: BinaryIO,
    shx_file: BinaryIO,
) -> None:
    """Write a geometry column to ``.shp`` and ``.shx`` files.

    ``get_batches`` is called twice: once to compute the file sizes and bounding box, and once to write.
    """
    num_records, total_bytes, bounds = 0, 0, []
    for shapes in get_batches():
        sizes, vertices = _get_sizes_and_vertices(shapes, geom_type)
        num_records = num_records + len(sizes)
        total_bytes = total_bytes + int(sizes.sum())
        bounds += [vertices.min(axis=0), vertices.max(axis=0)] if len(vertices) else []
    bbox = (*np.min(bounds, axis=0), *np.max(bounds, axis=0)) if bounds else (0.0,) * 4
    for file, size in (
        (shp_file, total_bytes),
        (shx_file, num_records * INDEX_ENTRY_BYTES),
    ):
        file.write(struct.pack(">i20xi", _FILE_CODE, (HEADER_BYTES + size) // 2))
        file.write(struct.pack("<2i4d32x", _VERSION, geom_type, *bbox))
    record_no, offset = 1, HEADER_BYTES
    for shapes in get_batches():
        sizes, _ = _get_sizes_and_vertices(shapes, geom_type)
        shp_file.write(
            _encode_points(shapes, sizes, record_no)
            if geom_type == POINT
            else _encode_polygons(shapes, record_no)
        )
        entries = np.column_stack(
            [offset + np.cumsum(sizes) - sizes, sizes - RECORD_HEADER_BYTES]
        )
        shx_file.write((entries // 2).astype(">i4").tobytes())
        record_no = record_no + len(sizes)
        offset = offset + int(sizes.sum())


def record_bytes_sql(column: str, geom_type: int) -> str:
    """Build a SQL expression for an upper bound on a shape's ``.shp`` record size in bytes."""
    if geom_type == POINT:
        return str(_POINT_RECORD.itemsize)
    ring_bytes_sql = f"4L * array_size({column}) + 16L * array_size(flatten({column}))"
    return (
        f"{RECORD_HEADER_BYTES + _POLYGON_HEAD_BYTES} + coalesce({ring_bytes_sql}, 0)"
    )


def _decode_polygons(
    data: bytes, offsets: np.ndarray, is_null: np.ndarray
) -> pa.ListArray:
    ring_counts = np.zeros(len(offsets), np.int32)
    ring_offsets = []
    coords = [np.empty(0)]
    total_vertices = 0
    for record_idx in np.flatnonzero(~is_null):
        *_, num_rings, num_vertices = struct.unpack_from(
            _POLYGON_HEAD, data, offsets[record_idx]
        )
        parts_offset = offsets[record_idx] + _POLYGON_HEAD_BYTES
        ring_offsets.append(
            np.frombuffer(data, "<i4", num_rings, parts_offset) + total_vertices
        )
        coords.append(
            np.frombuffer(data, "<f8", 2 * num_vertices, parts_offset + 4 * num_rings)
        )
        ring_counts[record_idx] = num_rings
        total_vertices += num_vertices
    points = numpy_to_points(np.concatenate(coords).reshape(-1, 2))
    all_rings = pa.ListArray.from_arrays(
        np.concatenate([*ring_offsets, [total_vertices]]).astype(np.int32), points
    )
    return make_list_array(ring_counts, all_rings, pa.array(is_null))


def _get_sizes_and_vertices(
    shapes: pa.Array, geom_type: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shape's record size in bytes, and the vertices of all shapes."""
    if geom_type == POINT:
        xy = points_to_numpy(shapes)
        is_valid = shapes.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(
            xy
        ).all(axis=1)
        return (
            np.where(is_valid, _POINT_RECORD.itemsize, _NULL_RECORD_BYTES),
            xy[is_valid],
        )
    ring_counts = shapes.value_lengths().fill_null(0).to_numpy()
    rings = shapes.flatten()
    parent_indices = np.repeat(np.arange(len(ring_counts)), ring_counts)
    ring_bytes = np.bincount(
        parent_indices, 4 + 16 * rings.value_lengths().to_numpy(), len(ring_counts)
    )
    sizes = RECORD_HEADER_BYTES + _POLYGON_HEAD_BYTES + ring_bytes.astype(np.int64)
    return np.where(ring_counts > 0, sizes, _NULL_RECORD_BYTES), points_to_numpy(
        rings.flatten()
    )


def _encode_points(
    points: pa.StructArray, sizes: np.ndarray, first_record_no: int
) -> bytes:
    records = np.zeros(len(points), _POINT_RECORD)
    records["number"] = first_record_no + np.arange(len(points))
    records["words"] = (sizes - RECORD_HEADER_BYTES) // 2
    records["type"] = np.where(sizes > _NULL_RECORD_BYTES, POINT, NULL_SHAPE)
    records["xy"] = points_to_numpy(points)
    raw = records.view(np.uint8).reshape(-1, _POINT_RECORD.itemsize)
    return raw[np.arange(_POINT_RECORD.itemsize) < sizes[:, None]].tobytes()


def _encode_polygons(shapes: pa.ListArray, first_record_no: int) -> bytes:
    records = []
    for record_no, rings in enumerate(_iter_shape_rings(shapes), first_record_no):
        content = struct.pack("<i", NULL_SHAPE)
        if rings:
            xy = np.concatenate(_orient_rings(rings))
            ring_offsets = np.cumsum([0] + [len(ring) for ring in rings[:-1]]).astype(
                "<i4"
            )
            header = struct.pack(
                _POLYGON_HEAD,
                POLYGON,
                *xy.min(axis=0),
                *xy.max(axis=0),
                len(rings),
                len(xy),
            )
            content = header + ring_offsets.tobytes() + xy.astype("<f8").tobytes()
        records.append(struct.pack(">2i", record_no, len(content) // 2) + content)
    return b"".join(records)


def _iter_shape_rings(shapes: pa.ListArray) -> Iterator[list[np.ndarray]]:
    flat_rings = shapes.flatten()
    rings = np.split(
        points_to_numpy(flat_rings.flatten()),
        np.cumsum(flat_rings.value_lengths().to_numpy()),
    )
    ring_counts = shapes.value_lengths().fill_null(0).to_numpy()
    for end, count in zip(np.cumsum(ring_counts), ring_counts):
        yield rings[end - count : end]


def _orient_rings(rings: list[np.ndarray]) -> list[np.ndarray]:
    """Orient exterior rings clockwise and holes counterclockwise. A hole lies inside an odd number of rings."""
    mins = np.array([ring.min(axis=0) for ring in rings])
    maxs = np.array([ring.max(axis=0) for ring in rings])
    oriented = []
    for i, ring in enumerate(rings):
        candidates = np.flatnonzero(((mins <= mins[i]) & (maxs >= maxs[i])).all(axis=1))
        is_hole = sum(_encloses(rings[j], ring) for j in candidates if j != i) % 2 == 1
        x, y = (ring - ring[0]).T
        signed_area = np.dot(x[1:], y[:-1]) - np.dot(x[:-1], y[1:])
        oriented.append(
            ring[::-1] if (signed_area > 0 if is_hole else signed_area < 0) else ring
        )
    return oriented


def _encloses(outer: np.ndarray, inner: np.ndarray) -> bool:
    """Return whether ``outer`` contains ``inner``, using ray casting.

    Rings may touch but never cross, so it is enough to test one point of ``inner`` not on the boundary of ``outer``.
    """
    for point in np.concatenate([inner, (inner[:-1] + inner[1:]) / 2]):
        start, end = outer[:-1] - point, outer[1:] - point
        cross_product = start[:, 0] * end[:, 1] - start[:, 1] * end[:, 0]
        if not ((cross_product == 0) & ((start * end).sum(axis=1) <= 0)).any():
            crosses_ray = ((start[:, 1] > 0) != (end[:, 1] > 0)) & (
                (cross_product > 0) == (end[:, 1] > 0)
            )
            return bool(crosses_ray.sum() % 2)
    return False
