"""Subword segmentation lattice with N-best decoding by forward Viterbi and backward A* (Nagata, 1994)."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blotter.llm.learning import PackedSequences
from blotter.llm.piece_model import PieceModel
from blotter.llm.words import prefix_sums, stable_argsort, get_text_buffers
from blotter.operators.batches import make_list_array

NO_ALTERNATIVE = np.iinfo(np.int64).max

# Start node shared by all words. As an index it selects the last Viterbi score, which is always zero.
_START = -1


class Lattice:
    """Segmentation lattices for a batch of non-empty words, decoded together.

    Nodes are byte end positions and edges are pieces. Edges are sorted by target node, longest piece first.
    For each word, ``ids`` is the best path, ``scores`` its score and ``margins`` its lead over the second-best path.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = get_text_buffers(words)
        packed = PackedSequences.of(np.diff(offsets))
        layer_offsets = self._connect(model, data, offsets, packed)
        self._viterbi(layer_offsets)
        self.scores: np.ndarray = self._best[self._ends]
        self.ids, self.margins = self._trace_back()

    def paths(self, word_index: int) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and piece ids of each path for a word, best first, using backward A* search.

        Viterbi scores are an exact heuristic and ties are broken in LIFO order, so the search follows each
        yielded path without backtracking. The first path matches ``ids``.
        """
        end_node = int(self._ends[word_index])
        tiebreaker = itertools.count(0, -1)
        frontier = [(-int(self._best[end_node]), next(tiebreaker), end_node, 0, None)]
        while frontier:
            _, _, node, score, suffix = heapq.heappop(frontier)
            if node == _START:
                yield score, _flatten_linked_list(suffix)
                continue
            for edge in reversed(
                range(self._first_edges[node], self._first_edges[node + 1])
            ):
                source = int(self._sources[edge])
                new_score = score + int(self._gains[edge])
                estimate = int(self._best[source]) + new_score
                heapq.heappush(
                    frontier,
                    (
                        -estimate,
                        next(tiebreaker),
                        source,
                        new_score,
                        (int(self._pieces[edge]), suffix),
                    ),
                )

    def _connect(
        self,
        model: PieceModel,
        data: np.ndarray,
        offsets: np.ndarray,
        packed: PackedSequences,
    ) -> list[int]:
        """Build the edges and return the layer offsets. Nodes are numbered in layers by distance from the start."""
        packed_positions = np.empty(len(data), np.int64)
        packed_positions[packed.order[0]] = np.arange(len(data))
        matches = list(model.occurrences(data, offsets))[::-1]
        targets = np.concatenate(
            [packed_positions[starts + size - 1] for starts, size, _ in matches]
        )
        order = stable_argsort(targets)
        in_degrees = np.bincount(targets, minlength=len(data))
        node_ids = prefix_sums(in_degrees > 0)
        prev_nodes = np.roll(node_ids[packed_positions], 1)
        prev_nodes[offsets[:-1]] = _START
        self._sources = np.concatenate(
            [prev_nodes[starts] for starts, _, _ in matches]
        )[order]
        self._pieces = np.concatenate([ids for _, _, ids in matches], dtype=np.int32)[
            order
        ]
        self._gains = model.scores[self._pieces]
        self._first_edges = prefix_sums(in_degrees[in_degrees > 0])
        self._ends = node_ids[packed_positions[offsets[1:] - 1]]
        return node_ids[prefix_sums(packed.widths)].tolist()

    def _viterbi(self, layer_offsets: list[int]) -> None:
        """Compute the best score from the start node to every node."""
        self._best = np.zeros(len(self._first_edges), np.int64)
        for low, high in itertools.pairwise(layer_offsets):
            edges = slice(self._first_edges[low], self._first_edges[high])
            path_scores = self._best[self._sources[edges]] + self._gains[edges]
            self._best[low:high] = np.maximum.reduceat(
                path_scores, self._first_edges[low:high] - edges.start
            )

    def _trace_back(self) -> tuple[pa.ListArray, np.ndarray]:
        """Return the best paths and margins. The second-best path deviates once, where the score gap is smallest."""
        first_edges = self._first_edges[:-1]
        score_gaps = (
            np.repeat(self._best[:-1], np.diff(self._first_edges))
            - self._best[self._sources]
            - self._gains
        )
        optimal_edges = np.flatnonzero(score_gaps == 0)
        best_edges = optimal_edges[np.searchsorted(optimal_edges, first_edges)]
        score_gaps[best_edges] = NO_ALTERNATIVE
        node_margins = np.minimum.reduceat(score_gaps, first_edges)
        words = np.arange(len(self._ends))
        nodes = self._ends
        margins = np.full(len(words), NO_ALTERNATIVE)
        word_indices = [words[:0]]
        path_edges = [words[:0]]
        while len(words):
            margins[words] = np.minimum(margins[words], node_margins[nodes])
            word_indices.append(words)
            path_edges.append(best_edges[nodes])
            nodes = self._sources[path_edges[-1]]
            words = words[nodes != _START]
            nodes = nodes[nodes != _START]
        word_indices = np.concatenate(word_indices[::-1])
        path_edges = np.concatenate(path_edges[::-1])
        ids = self._pieces[path_edges[stable_argsort(word_indices)]]
        return (
            make_list_array(
                np.bincount(word_indices, minlength=len(margins)), pa.array(ids)
            ),
            margins,
        )


def _flatten_linked_list(node: tuple | None) -> list[int]:
    ids = []
    while node:
        piece_id, node = node
        ids.append(piece_id)
    return ids
