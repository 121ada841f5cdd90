"""Encode texts as their N-best sequences of SentencePiece ids for subword regularisation (Kudo, 2018).

Texts are pretokenised into words at boundaries that no piece can span. A text's lattice is then the concatenation of
its word lattices, and each distinct word in a chunk is segmented once. The N-best paths differ from the best path only
in the N - 1 words with the smallest margin between their top two scores. Those words are searched with A*, so the
result is exact for any text length.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    concat,
    reverse,
    size,
    transform,
)

from blotter.llm.frames import annotate, column, sanitize_text
from blotter.llm.piece_lattice import NO_ALTERNATIVE, Lattice
from blotter.llm.piece_model import SCORE_UNIT, PieceModel
from blotter.llm.words import (
    ragged_indices,
    stable_argsort,
    sum_ranges,
    get_text_buffers,
)
from blotter.operators.batches import make_list_array
from blotter.sources.parquet import load_table

N_BEST = 4

_EDITS_SCHEMA = "array<struct<start:int,end:int,ids:array<int>>>"
_ENCODED_SCHEMA = f"ids array<int>, score double, alternatives array<struct<score:double,edits:{_EDITS_SCHEMA}>>, round_trip boolean"


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    n_best: int = N_BEST,
    text_column: str = "text",
    chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """Add the best segmentation as ``ids``, its log-probability as ``score``, and ``n_best - 1`` ``alternatives``.

    Alternatives are stored as ``edits`` that replace ``ids[start:end]``; :func:`expand_segmentations` applies them.
    Texts with too few segmentations have fewer alternatives. ``round_trip`` is true if ``ids`` decodes to the input.
    This holds for every valid text, since texts are not normalised and unknown characters use byte fallback.
    With a BPE model, the best path is a valid encoding but may differ from the one its merge rules produce.

    Ties are broken in favour of the path with the longer last piece. Null and empty texts have no ids and score 0.
    Each text is encoded in full and independently, so row ids and duplicate rows have no effect. Existing columns
    with the output names are overwritten. Empty input gives empty output.

    Lattice memory per task is about 100 times ``chunk_bytes``. Smaller chunks are slower but give the same results.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    return annotate(
        docs,
        sanitize_text(text_column),
        _ENCODED_SCHEMA,
        functools.partial(_encode, model, n_best),
        chunk_bytes,
    )


def expand_segmentations() -> Column:
    """Expand the output of :func:`encode_pieces` into the full id sequence of each segmentation, best first."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    alt_ids = transform(
        "alternatives",
        lambda alt: aggregate(reverse(alt["edits"]), col("ids"), apply_edit),
    )
    return array_prepend(alt_ids, col("ids"))


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of ids into the column ``decoded``, overwriting any existing column of that name.

    Null lists, empty lists and control ids decode to the empty string. A null or unknown id decodes to a double
    question mark, and invalid UTF-8 bytes to the replacement character.
    """
    return annotate(
        df, column(ids_column), "decoded string", lambda ids: (model.decode(ids),)
    )


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one decodes to the original text."""
    encoded_df = encode_pieces(
        load_table(spark, data_dir, "documents"), PieceModel.load()
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_pieces",
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def _encode(model: PieceModel, n_best: int, texts: pa.Array) -> tuple:
    words, bounds = _pretokenize(model, texts)
    lattice = Lattice(model, words.dictionary)
    word_ids = words.indices.to_numpy()
    pieces = lattice.ids.take(word_ids)
    offsets = pieces.offsets.to_numpy()
    ids = make_list_array(np.diff(offsets[bounds]), pieces.values)
    scores = sum_ranges(lattice.scores[word_ids], bounds)

    @functools.cache
    def get_alternative_paths(word_id: int) -> list[tuple[int, list[int]]]:
        (best_score, _), *alt_paths = itertools.islice(lattice.paths(word_id), n_best)
        return [(best_score - score, path) for score, path in alt_paths]

    top_paths = [[(0, ())] for _ in range(len(texts))]
    for text_idx, position in _find_lowest_margin_words(
        lattice.margins, word_ids, bounds, n_best - 1
    ):
        start, end = (
            offsets[position : position + 2] - offsets[bounds[text_idx]]
        ).tolist()
        combinations = itertools.product(
            top_paths[text_idx], get_alternative_paths(word_ids[position])
        )
        candidates = [
            (loss + edit_loss, (*edits, (start, end, path)))
            for (loss, edits), (edit_loss, path) in combinations
        ]
        top_paths[text_idx] = sorted(top_paths[text_idx] + candidates)[:n_best]
    alternatives = [
        [((score - loss) * SCORE_UNIT, edits) for loss, edits in paths[1:]]
        for score, paths in zip(scores, top_paths)
    ]
    return (
        ids,
        scores * SCORE_UNIT,
        alternatives,
        pc.equal(pa.array(model.decode(ids), texts.type), texts),
    )


def _pretokenize(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and each text's word offsets. Non-empty texts are prefixed with a space."""
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = get_text_buffers(prefixed_texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.bridged.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, offsets)


def _find_lowest_margin_words(
    margins: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray, k: int
) -> list[tuple[int, int]]:
    """Return (text index, word position) pairs for each text's ``k`` lowest-margin words, sorted by position."""
    text_idx, position_in_text = ragged_indices(np.diff(bounds))
    _, ranks = np.unique(margins, return_inverse=True)
    positions = np.sort(
        stable_argsort(text_idx * len(margins) + ranks[word_ids])[position_in_text < k]
    )
    positions = positions[margins[word_ids[positions]] != NO_ALTERNATIVE]
    return list(zip(text_idx[positions].tolist(), positions.tolist()))
