"""Vectorized local alignment for batches of word sequence pairs (Smith and Waterman, 1981)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blotter.llm.words import ragged_indices, prefix_sums

MATCH, MISMATCH, GAP = 2, -1, -1


def smith_waterman(
    queries: pa.ListArray, passages: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment score and its start and end offsets in the passage for each query-passage pair.

    Passages must be non-empty. They are concatenated into one dynamic programming row, updated once per query word.
    Each cell packs the score and start offset as ``score * scale + start``, so no traceback is needed.
    """
    order = np.argsort(-queries.value_lengths().to_numpy(), kind="stable")
    queries, passages = queries.take(order), passages.take(order)
    query_lengths, passage_lengths = (
        lists.value_lengths().to_numpy().astype(np.int64)
        for lists in (queries, passages)
    )
    query_words = queries.flatten().to_numpy()
    passage_words = passages.flatten().to_numpy()
    (pair_idx, position), offsets, scale = (
        ragged_indices(passage_lengths),
        prefix_sums(passage_lengths),
        passage_lengths.max() + 1,
    )
    query_starts = prefix_sums(query_lengths)[pair_idx]
    # This bias lets a cumulative max apply the gap penalty per skipped passage word without leaking across passages.
    gap_bias = (
        -GAP * np.arange(len(passage_words)) + pair_idx * (MATCH * query_lengths[0] + 1)
    ) * scale
    zero_cells = position + 1
    cells, best_cells = zero_cells, zero_cells.copy()
    for step in range(query_lengths[0]):
        active = slice(offsets[np.count_nonzero(query_lengths > step)])
        is_match = passage_words[active] == query_words[query_starts[active] + step]
        diagonal = (
            np.where(position[active] > 0, np.roll(cells[active], 1), 0)
            + np.where(is_match, MATCH, MISMATCH) * scale
        )
        cells = np.maximum(
            np.maximum(diagonal, cells[active] + GAP * scale), zero_cells[active]
        )
        cells = np.maximum.accumulate(cells + gap_bias[active]) - gap_bias[active]
        best_cells[active] = np.maximum(best_cells[active], cells)
    best_idx = np.lexsort((-(best_cells // scale), pair_idx))[offsets[:-1]][
        np.argsort(order)
    ]
    return (
        best_cells[best_idx] // scale,
        best_cells[best_idx] % scale,
        position[best_idx] + 1,
    )
