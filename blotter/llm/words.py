"""Vectorized tokenization that represents words as UTF-8 byte ranges. Intended for use on executors."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MODULUS = 1 << 64

# Odd multipliers from the SplitMix64 generator (Steele, Lea and Flood, 2014).
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> TokenizedTexts:
        """Tokenize each text into maximal runs of ``word_bytes``. A null text has no words."""
        data, offsets = get_text_buffers(texts)
        in_word = word_bytes[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        """Return the same texts with only the words selected by ``mask``."""
        return TokenizedTexts(
            self.data,
            self.starts[mask],
            self.ends[mask],
            prefix_sums(mask)[self.bounds],
        )

    def strings(self) -> pa.LargeStringArray:
        """Return all words as a flat string array."""
        if not len(self):
            return pa.array([], pa.large_string())
        offsets = pa.py_buffer(np.column_stack([self.starts, self.ends]).ravel())
        with_gaps = pa.LargeStringArray.from_buffers(
            2 * len(self) - 1, offsets, pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def joined(self) -> pa.LargeStringArray:
        """Join the words of each text with single spaces."""
        words_by_text = pa.LargeListArray.from_arrays(self.bounds, self.strings())
        return pc.binary_join(words_by_text, pa.scalar(" ", pa.large_string()))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        word_indices, chunk_indices = ragged_indices(chunk_counts)
        offsets = self.starts[word_indices] + 8 * chunk_indices
        bytes_left = self.ends[word_indices] - offsets
        chunk_hashes = mix_hash(
            mix_hash(self.packed(offsets, np.minimum(bytes_left, 8)))
            + bytes_left.view(np.uint64)
        )
        return np.add.reduceat(chunk_hashes, prefix_sums(chunk_counts)[:-1])

    def packed(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack the ``sizes`` bytes (1 to 8) starting at each offset into a uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return strided_view[offsets] << (64 - 8 * sizes).astype(np.uint64)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + size <= np.repeat(self.bounds[1:], self.counts)
        )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(HASH_MULTIPLIERS[1])
    values = (values ^ (values >> 27)) * np.uint64(HASH_MULTIPLIERS[2])
    return values ^ (values >> 31)


def hash_to_slots(values: np.ndarray, salt: int, num_slots: int) -> np.ndarray:
    """Hash each value to a slot in a weight table. Equal values hash differently under different salts."""
    salted = values.astype(np.uint64) + np.uint64(salt * HASH_MULTIPLIERS[0] % _MODULUS)
    return (mix_hash(salted) % np.uint64(num_slots)).view(np.int64)


def rabin_karp(
    symbols: np.ndarray, starts: np.ndarray, size: int, base: int = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Hash each window as the sum of ``symbols[start + k] * base ** k`` over ``k < size``, modulo 2 ** 64.

    The rolling hash uses prefix sums, so the cost per window does not depend on ``size``. ``base`` must be odd.
    """
    sums = prefix_sums(symbols * _powers(base, len(symbols)))
    return (sums[starts + size] - sums[starts]) * _powers(
        pow(base, -1, _MODULUS), len(symbols)
    )[starts]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    sums = np.cumsum(values)
    return np.concatenate([np.zeros(1, sums.dtype), sums])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the list lengths of a ragged array, return each element's list index and position within that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - prefix_sums(counts)[list_indices],
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the non-negative ``keys``.

    When they fit, the indices are packed into the low bits of the keys, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def sum_ranges(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive ``bounds``. Empty ranges sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
