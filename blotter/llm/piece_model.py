"""SentencePiece vocabulary stored as a trie over UTF-8 bytes."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from blotter.llm.words import ragged_indices
from blotter.operators.batches import make_list_array

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Scores are integer multiples of this unit, so sums are exact and ties don't depend on summation order.
SCORE_UNIT = 2.0**-20

_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with its scores and byte trie.

    ``surfaces`` (bytes) and ``scores`` (in ``SCORE_UNIT``) are indexed by piece id. ``byte_ids`` maps each byte to
    its fallback id. ``bridged[a, b]`` is true if byte ``b`` can follow byte ``a`` within a piece or character.
    Trie node ``k + 1`` is reached by the transition ``branches[k]``, encoded as ``256 * parent + byte``.
    ``spelled[k]`` is the id of the piece that ends at that node, or negative if there is none.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    bridged: np.ndarray
    branches: pa.Array
    spelled: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

        Unigram scores are already log-probabilities. BPE models store merge ranks instead, so their pieces are
        assigned Zipfian log-probabilities based on vocabulary position.
        """
        sp = SentencePieceProcessor(
            model_file=path
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        ids = list(range(sp.get_piece_size()))
        byte_ids = sp.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(sp.is_byte(byte_ids)):
            raise ValueError(
                "the model has no byte fallback, so it can't encode every text"
            )
        special = {i: _UNKNOWN_TEXT.encode() for i in ids if sp.is_unknown(i)}
        special |= {i: b"" for i in ids if sp.is_control(i) or sp.is_unused(i)}
        special |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        normal = {
            i: sp.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for i in ids
            if i not in special
        }
        can_follow = np.zeros((256, 256), bool)
        can_follow[:, 0x80:0xC0] = True
        can_follow[
            *zip(
                *{
                    pair
                    for surface in normal.values()
                    for pair in itertools.pairwise(surface)
                }
            )
        ] = True
        scores = np.array(sp.get_score(ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (np.array(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights[list(normal)].sum())
        scores[byte_ids] = scores[list(normal)].min() - 10
        surfaces = pa.array(
            [surface for _, surface in sorted((special | normal).items())],
            pa.large_binary(),
        )
        quantized_scores = np.round(scores / SCORE_UNIT).astype(np.int64)
        return cls(
            surfaces,
            quantized_scores,
            np.array(byte_ids),
            can_follow,
            *_build_trie(normal),
        )

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield ``(starts, size, ids)`` for all piece matches between consecutive ``offsets`` of UTF-8 ``data``.

        Out-of-vocabulary characters fall back to one piece per byte.
        """
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_sizes = np.diff(char_starts, append=len(data))
        in_vocab = np.zeros(len(char_starts), bool)
        remaining_bytes = (
            np.repeat(offsets[1:], np.diff(offsets))[char_starts] - char_starts
        )
        active = np.arange(len(char_starts))
        nodes = np.zeros(len(char_starts), np.int64)
        size = 0
        while len(active):
            branch = (
                pc.index_in(
                    256 * nodes + data[char_starts[active] + size], self.branches
                )
                .fill_null(-1)
                .to_numpy()
            )
            active = active[branch >= 0]
            branch = branch[branch >= 0].astype(np.int64)
            size = size + 1
            ids = self.spelled[branch]
            matched = active[ids >= 0]
            in_vocab[matched] |= char_sizes[matched] == size
            yield char_starts[matched], size, ids[ids >= 0]
            can_extend = remaining_bytes[active] > size
            active = active[can_extend]
            nodes = branch[can_extend] + 1
        char_indices, byte_offsets = ragged_indices(char_sizes[~in_vocab])
        starts = char_starts[~in_vocab][char_indices] + byte_offsets
        yield starts, 1, self.byte_ids[data[starts]]

    def decode(self, ids: pa.ListArray) -> Sequence[str]:
        """Decode each list of ids to text, removing the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces))
        )
        surfaces = self.surfaces.take(indices).fill_null(_UNKNOWN_TEXT.encode())
        pieces = make_list_array(ids.value_lengths().fill_null(0).to_numpy(), surfaces)
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in joined]


def _build_trie(pieces: dict[int, bytes]) -> tuple[pa.Array, np.ndarray]:
    nodes, piece_by_node = {}, {}
    for piece_id, surface in pieces.items():
        node = 0
        for byte in surface:
            node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
        piece_by_node[node] = piece_id
    return pa.array(list(nodes), pa.int64()), np.array(
        [piece_by_node.get(node, -1) for node in nodes.values()]
    )
