"""Word-level language identification with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

Emission features are a word's affixes, byte n-grams, identity and lexicon membership. Learned transition weights
model language switches, and forward-backward computes the marginal probabilities of each word.
Labels are only available per document, so the CRF is trained on word spans spliced into code-switched sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from blotter.llm.frames import annotate, column, sanitize_text
from blotter.llm.learning import Adam, PackedSequences, bounded_sample
from blotter.llm.words import (
    TokenizedTexts,
    byte_class,
    hash_to_slots,
    ragged_indices,
    prefix_sums,
    sum_ranges,
)
from blotter.operators.batches import make_list_array
from blotter.sources.parquet import load_table

UNDETERMINED = "und"

_FEATURE_SLOTS = 1 << 17
_AFFIX_BYTES = (1, 2, 3, 4, 6)
_NGRAM_BYTES = (2, 3)
_MIN_LEXICON_COUNT = 3
_LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}]"

# Number of training steps, sequences per batch (two spans each), and maximum words per span.
_STEPS, _SEQUENCES, _RUN_WORDS = 150, 200, 24

# Forward-backward runs one step per word of the longest text in a chunk, so larger chunks amortise that cost.
_CHUNK_BYTES = 4 << 20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with parameters ``weights[language, slot]`` and ``transitions[language, next language]``.

    ``lexicon`` holds the frequent words, and ``listings`` a hash of the set of languages in which each is frequent.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed features as parallel arrays of ``vocabulary`` indices and feature slots."""
        words = TokenizedTexts.of(vocabulary, _LETTERS)
        all_word_idx = np.arange(len(words))
        lengths = words.ends - words.starts
        lexicon_hashes = (
            pa.array(self.listings + 1)
            .take(pc.index_in(vocabulary, self.lexicon))
            .fill_null(0)
            .to_numpy()
        )
        families = [(all_word_idx, words.hashes()), (all_word_idx, lexicon_hashes)]
        for size in _AFFIX_BYTES:
            word_idx = all_word_idx[lengths >= size]
            families += [
                (word_idx, words.packed(offsets[word_idx], np.array(size)))
                for offsets in (words.starts, words.ends - size)
            ]
        for size in _NGRAM_BYTES:
            word_idx, position = ragged_indices(np.maximum(lengths - size + 1, 0))
            families.append(
                (
                    word_idx,
                    words.packed(words.starts[word_idx] + position, np.array(size)),
                )
            )
        slots = [
            hash_to_slots(values, family, _FEATURE_SLOTS)
            for family, (_, values) in enumerate(families, 1)
        ]
        return np.concatenate([word_idx for word_idx, _ in families]), np.concatenate(
            slots
        )

    def potentials(self, word_idx: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Compute a positive emission potential for each word and language from the given features."""
        scores = np.column_stack(
            [np.bincount(word_idx, weights[slots]) for weights in self.weights]
        )
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -30)
        ).astype(np.float32)

    def label(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
        """Predict each text's dominant language, the expected fraction of words in it, and the language spans."""
        words = _words(texts if self.languages else pa.nulls(len(texts), pa.string()))
        if not len(words):
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                [[]] * len(texts),
            )
        tokens = words.strings().dictionary_encode()
        names = pa.array([*self.languages, UNDETERMINED])
        potentials = self.potentials(*self.features(tokens.dictionary))[
            tokens.indices.to_numpy()
        ]
        marginals, _ = forward_backward(
            potentials, np.exp(self.transitions), words.counts
        )
        fractions = (
            sum_ranges(marginals, words.bounds, np.float64)
            / np.maximum(words.counts, 1)[:, None]
        )
        dominant_idx = np.where(
            words.counts > 0, fractions.argmax(axis=1), len(self.languages)
        )
        return (
            names.take(dominant_idx),
            fractions.max(axis=1).round(5),
            _build_language_spans(words, marginals.argmax(axis=1), names),
        )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_rows: int = 4000,
    max_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit the CRF on a sample of at most ``max_rows`` whole texts and ``max_bytes``, split evenly across languages.

    Rows with a null label or no letters are ignored, and the sample is deduplicated.
    """
    labelled_df = docs.select(
        sanitize_text(text_column).alias("text"),
        column(label_column).cast("string").alias("lang"),
    )
    sample = bounded_sample(
        labelled_df.dropna().where(col("text").rlike(r"\p{L}")),
        max_rows,
        max_bytes,
        by="lang",
    )
    sample = sample.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    words = _words(sample["text"].combine_chunks())
    labels = sample["lang"].combine_chunks().take(words.owners).dictionary_encode()
    tokens = words.strings().dictionary_encode()
    n_languages = len(labels.dictionary)
    parameters = np.zeros((n_languages, _FEATURE_SLOTS), np.float32), np.zeros(
        (n_languages, n_languages), np.float32
    )
    model = LanguageModel(
        tuple(labels.dictionary.to_pylist()),
        *_build_lexicon(tokens, labels),
        *parameters,
    )
    if n_languages > 1:
        _train(model, tokens, labels.indices.to_numpy())
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest expected fraction of words, and that fraction as ``score``.

    ``spans`` groups consecutive words (letters only, zero-based, end exclusive) by their most likely language. Ties
    are broken by the code point order of the languages. A prediction depends only on the row's full text, so ids and
    duplicate rows have no effect. Null, empty and letterless texts get ``und`` with score 0, as do all texts if the
    model has no languages. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    return annotate(
        docs, sanitize_text(text_column), _RESULT_SCHEMA, model.label, _CHUNK_BYTES
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and language switch count, holding out 20% from training."""
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = load_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    switch_count_expr = "greatest(size(spans) - 1L, 0) AS n_switches"
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", switch_count_expr
    )


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item label marginals and expected transition counts for concatenated sequences.

    A label sequence's weight is the product of its ``potentials[item, label]`` and ``transitions[label, next label]``.
    """
    packed = PackedSequences.of(lengths)
    bidir_transitions = np.stack([transitions, transitions.T])
    emissions = potentials[packed.order]
    beliefs = packed.states(len(transitions), 0.0)
    for curr, prev in packed.steps():
        belief = (
            emissions[:, curr] * (beliefs[:, prev] @ bidir_transitions)
            if curr.start
            else emissions[:, curr]
        )
        beliefs[:, curr] = belief / belief.sum(axis=2, keepdims=True)
    forward, backward = packed.restore(beliefs)
    prev_forward = np.roll(forward, 1, axis=0)
    sequence_starts = prefix_sums(lengths)[:-1][lengths > 0]
    incoming = prev_forward @ transitions
    prev_forward[sequence_starts], incoming[sequence_starts] = 0, 1
    backward /= np.einsum("ij,ij->i", incoming, backward)[:, None]
    return incoming * backward, transitions * (prev_forward.T @ backward)


def _words(texts: pa.Array) -> TokenizedTexts:
    valid_texts = pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), texts, "")
    return TokenizedTexts.of(
        pc.utf8_lower(
            pc.replace_substring_regex(valid_texts, _NON_ASCII_SEPARATORS, " ")
        ),
        _LETTERS,
    )


def _build_lexicon(
    tokens: pa.DictionaryArray, labels: pa.DictionaryArray
) -> tuple[pa.Array, np.ndarray]:
    """Build the lexicon, excluding rare words so that training sees out-of-vocabulary words as often as inference."""
    n_languages = max(len(labels.dictionary), 1)
    pairs = (
        tokens.indices.to_numpy().astype(np.int64) * n_languages
        + labels.indices.to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    word_idx, language_idx = np.divmod(pairs[counts >= _MIN_LEXICON_COUNT], n_languages)
    frequent_word_idx, entry_idx = np.unique(word_idx, return_inverse=True)
    language_set_hashes = np.bincount(
        entry_idx, hash_to_slots(language_idx, 1, 1 << 32)
    ).astype(np.int64)
    return tokens.dictionary.take(frequent_word_idx), language_set_hashes


def _train(
    model: LanguageModel, tokens: pa.DictionaryArray, labels: np.ndarray
) -> None:
    """Maximise the conditional likelihood of spliced sequences with mini-batch gradient updates."""
    n_languages = len(model.languages)
    weight_optimizer = Adam([model.weights], 0.03, _STEPS)
    transition_optimizer = Adam([model.transitions], 0.1, _STEPS)
    for positions, lengths in _iter_spliced_batches(np.bincount(labels)):
        vocabulary, token_idx = np.unique(
            tokens.indices.to_numpy()[positions], return_inverse=True
        )
        word_idx, slots = model.features(tokens.dictionary.take(vocabulary))
        emission_grad, transition_grad = forward_backward(
            model.potentials(word_idx, slots)[token_idx],
            np.exp(model.transitions),
            lengths,
        )
        targets = labels[positions]
        non_start_idx = np.flatnonzero(ragged_indices(lengths)[1])
        emission_grad[np.arange(len(targets)), targets] -= 1
        np.subtract.at(
            transition_grad, (targets[non_start_idx - 1], targets[non_start_idx]), 1
        )
        word_grads = (
            np.bincount(token_idx, emission_grad[:, language_idx])
            for language_idx in range(n_languages)
        )
        weight_optimizer.step(
            [
                np.array(
                    [
                        np.bincount(slots, grad[word_idx], _FEATURE_SLOTS)
                        for grad in word_grads
                    ],
                    np.float32,
                )
            ]
        )
        transition_optimizer.step([transition_grad])


def _iter_spliced_batches(
    word_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and lengths for sequences of two random spans. Words must be sorted by language."""
    rng = np.random.default_rng(0)
    language_offsets = prefix_sums(word_counts)
    for _ in range(_STEPS):
        language_idx = rng.integers(len(word_counts), size=2 * _SEQUENCES)
        lengths = np.minimum(
            rng.integers(1, _RUN_WORDS + 1, len(language_idx)),
            word_counts[language_idx],
        )
        span_starts = language_offsets[language_idx] + rng.integers(
            word_counts[language_idx] - lengths + 1
        )
        span_idx, position = ragged_indices(lengths)
        yield span_starts[span_idx] + position, lengths[::2] + lengths[1::2]


def _build_language_spans(
    words: TokenizedTexts, labels: np.ndarray, names: pa.Array
) -> pa.ListArray:
    text_idx = words.owners
    starts = np.flatnonzero(np.diff(text_idx * len(names) + labels, prepend=-1))
    ends = np.append(starts[1:], len(labels))
    text_offsets = words.bounds[text_idx[starts]]
    fields = [
        pa.array(starts - text_offsets),
        pa.array(ends - text_offsets),
        names.take(labels[starts]),
    ]
    counts = np.bincount(text_idx[starts], minlength=len(words.counts))
    return make_list_array(
        counts, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
