"""Hamming distance similarity join on 64-bit fingerprints (Qin and Xiao, "Pigeonring", 2018).

The bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there is
a segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing bits. With
``m = 2 * d + 1``, the two-segment chain matches exactly, so its bits serve as the shuffle key. Longer chains prune
the candidate pairs that share a key before the full Hamming distance check.

Fingerprints in an oversized bucket share the key bits, so matching pairs differ in at most ``d`` of the remaining
bits. Those bits form a smaller ring that splits the bucket again. Buckets are never truncated, so no match is lost.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from blotter.llm.frames import iter_chunks
from blotter.llm.words import ragged_indices
from blotter.operators.components import find_component_roots
from blotter.operators.joins import LookupTable
from blotter.workspace import materialize

BUCKET_SIZE = 2048

_PAIR_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class Ring:
    """Segment layout of an integer's low ``bits`` bits, for matching within Hamming distance ``distance``."""

    bits: int
    distance: int

    @property
    def segments(self) -> int:
        """The number of segments."""
        return 2 * self.distance + 1

    @property
    def key_bits(self) -> int:
        """The number of bits at the start of a viable chain that are guaranteed to match."""
        return min(2 * self.bits // self.segments, self.bits)

    def offset(self, segment: int | np.ndarray) -> int | np.ndarray:
        """Return the starting bit offset of a segment, without wrapping around the ring."""
        return segment * self.bits // self.segments

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of pairs that pass the chain filter. ``diff_bits`` must be rotated to begin at ``starts``."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.segments):
            width = self.offset(starts[candidates] + length) - self.offset(
                starts[candidates]
            )
            chain_distances = np.bitwise_count(
                diff_bits[candidates] << (64 - width).astype(np.uint64)
            )
            candidates = candidates[
                chain_distances <= length * self.distance // self.segments
            ]
        return candidates


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct bigint values of ``fingerprint``.

    The edges give the same connected components as all pairs within ``distance`` bits, but a dense cluster yields
    a spanning forest instead of every pair. Buckets larger than ``bucket_size`` are split, which does not affect
    the components.
    """
    if not 0 <= distance < 32 or bucket_size < 1:
        raise ValueError("distance must be from 0 to 31 and bucket_size positive")
    if distance == 0:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b").limit(0)
    ring, edge_dfs = Ring(64, distance), []
    pending = fingerprints.selectExpr(
        "0L AS bucket", "fingerprint", "fingerprint AS free_bits"
    )
    while True:
        entries = _assign_buckets(pending, ring)
        next_ring = Ring(ring.bits - ring.key_bits, distance)
        oversized = LookupTable.of(
            entries.groupBy("bucket")
            .count()
            .where(col("count") > bucket_size)
            .drop("count")
        )
        # With fewer free bits than segments, a bucket holds fewer than 2 ** segments fingerprints.
        if oversized.is_empty or next_ring.bits < next_ring.segments:
            return functools.reduce(
                DataFrame.union, edge_dfs, _compare_within_buckets(entries, ring)
            )
        edge_dfs.append(
            _compare_within_buckets(
                oversized.join(entries, ["bucket"], "left_anti"), ring
            )
        )
        free_bits = shiftrightunsigned("turned", ring.key_bits).alias("free_bits")
        pending = materialize(
            oversized.join(entries, ["bucket"], "left_semi").select(
                "bucket", "fingerprint", free_bits
            )
        )
        ring = next_ring


def _assign_buckets(pending: DataFrame, ring: Ring) -> DataFrame:
    """Rotate the free bits to start at each segment, and assign each rotation a sub-bucket from its key bits."""
    ring_mask = shiftrightunsigned(lit(-1).cast("long"), 64 - ring.bits)
    rotations = [
        shiftrightunsigned("free_bits", n)
        .bitwiseOR(shiftleft("free_bits", ring.bits - n))
        .bitwiseAND(ring_mask)
        for n in map(ring.offset, range(ring.segments))
    ]
    rotated = pending.select(
        "bucket", "fingerprint", posexplode(array(rotations)).alias("start", "turned")
    )
    key = col("turned").bitwiseAND((1 << ring.key_bits) - 1)
    return rotated.withColumn("bucket", xxhash64("bucket", "start", key))


def _compare_within_buckets(entries: DataFrame, ring: Ring) -> DataFrame:
    members = collect_list(struct("fingerprint", "start", "turned")).alias("members")
    buckets = (
        entries.groupBy("bucket")
        .agg(members)
        .where(size("members") > 1)
        .select("members")
    )
    return buckets.mapInArrow(
        functools.partial(_build_bucket_edges, ring), "a long, b long"
    )


def _build_bucket_edges(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets in iter_chunks(batch["members"] for batch in batches):
        fingerprints = buckets.flatten().field("fingerprint").to_numpy()
        roots = np.arange(len(fingerprints))
        for a, b in _find_similar_pairs(ring, buckets):
            roots = find_component_roots(roots[a], roots[b], len(roots))[roots]
        non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
        )


def _find_similar_pairs(
    ring: Ring, buckets: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket index pairs that pass the chain filter and the Hamming distance check."""
    fingerprints, starts, rotated = (
        field.to_numpy() for field in buckets.flatten().flatten()
    )
    sizes = buckets.value_lengths().to_numpy()
    bucket, position = ragged_indices(sizes)
    pair_counts = sizes[bucket] - position - 1
    batch_starts = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for members in np.split(np.arange(len(pair_counts)), batch_starts):
        member, offset = ragged_indices(pair_counts[members])
        a = members[member]
        b = members[member] + offset + 1
        viable = ring.viable((rotated[a] ^ rotated[b]).view(np.uint64), starts[a])
        a, b = a[viable], b[viable]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= ring.distance
        )
        yield a[is_match], b[is_match]
