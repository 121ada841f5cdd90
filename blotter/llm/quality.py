"""Grade text quality by ordinal regression on ratings (McCullagh, "Regression Models for Ordinal Data", 1980).

A linear model over hashed features scores each text, and ordered thresholds map the score to grades:
``P(grade >= k) = sigmoid(score - threshold[k])``. The features are words and stems, bucketed by term frequency, and
ratios such as those of uppercase letters, symbols and repeated words, binned in steps of 0.1.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode_outer, expr, when, xxhash64

from blotter.llm.frames import PositionalFrame, annotate, column, sanitize_text
from blotter.llm.learning import bounded_sample, minimize, sigmoid
from blotter.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_class,
    hash_to_slots,
    rabin_karp,
    ragged_indices,
    prefix_sums,
    sum_ranges,
    get_text_buffers,
)
from blotter.operators.batches import make_list_array
from blotter.operators.joins import lookup_join
from blotter.sources.parquet import load_table, load_tables

JUNK, TOXIC, CLEAN = 0, 1, 2

# Each hashed term has one slot per frequency level: present, frequent relative to text length, and frequent with
# more than one occurrence.
_TERMS = 1 << 23
_LEVELS = 3
_PROMINENT_SHARE = 0.004
_STEM_BYTES = (4, 6)
_L1, _L2 = 0.5, 0.01
_TEXTS_PER_BLOCK = 1000
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (rb"[A-Z]", rb"[0-9]", rb"[^\s\w.,\x80-\xFF]", rb"\n")
]
_WORD_ENDS = byte_class(rb"[\w.,\x80-\xFF]")


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, ``thresholds`` between them, and ``weights`` for the sorted ``slots``."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` for each text and grade ``k``. Blank texts get the lowest grade."""
        (features,) = _extract_features(self.slots, texts)
        scores = sum_ranges(
            self.weights[features.values.to_numpy()], features.offsets.to_numpy()
        )
        is_blank = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() == 0
        tail_probs = np.where(
            is_blank[:, None], 0.0, sigmoid(scores[:, None] - self.thresholds)
        )
        return np.column_stack([np.ones(len(texts)), tail_probs])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 40_000,
    max_bytes: int = 128 << 20,
    max_features: int = 2048,
) -> QualityModel:
    """Fit a model on ``ratings``, which map ids to an integer ``grade`` on a short scale; higher is better.

    Training uses a sample of rated texts limited by ``max_rows`` and ``max_bytes``. Spark hashes the features and
    selects the ``max_features`` most informative ones, and only those are collected for the optimiser. Ratings with
    a null id or grade, or for a missing or empty text, are ignored. Identical ratings of a text are deduplicated;
    conflicting ratings each count.
    """
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    valid_ratings = ratings.select(
        column(id_column).alias("id"), col("grade").cast("long")
    ).dropna()
    sampled_ratings = bounded_sample(
        valid_ratings.join(texts.select("id").distinct(), "id"), max_rows
    )
    rated_texts = lookup_join(
        texts.where("text != ''"), sampled_ratings, ["id"]
    ).select("text", "grade")
    sample = bounded_sample(rated_texts, max_rows, max_bytes)
    slots = _select_feature_slots(_with_features(sample, None), max_features)
    examples = (
        _with_features(sample, slots)
        .select("grade", "features", xxhash64("text").alias("draw"))
        .toArrow()
    )
    examples = examples.sort_by([("draw", "ascending"), ("grade", "ascending")])
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), slots[:0], np.zeros(0))
    thresholds, weights = _fit_ordinal_regression(
        examples["features"].combine_chunks(), labels, len(slots)
    )
    return QualityModel(grades, thresholds, slots[weights != 0], weights[weights != 0])


def grade_texts(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``keep`` columns.

    ``keep`` is true when ``tail_probability >= min_probability``. Each text is scored independently and in full, so
    ids and duplicate rows have no effect. Null, empty and blank texts get the lowest grade seen in training. A model
    fitted on no ratings returns a null expected grade and keeps every row. Existing columns with the same names are
    overwritten, and empty input gives empty output.
    """

    def grade_batch(texts: pa.Array) -> tuple:
        if not len(model.grades):
            return pa.nulls(len(texts)), np.ones(len(texts)), np.ones(len(texts), bool)
        tail_probs = np.column_stack([model.tails(texts), np.zeros(len(texts))])
        min_grade_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        return (
            -np.diff(tail_probs) @ model.grades,
            min_grade_prob,
            min_grade_prob >= min_probability,
        )

    return annotate(
        docs,
        sanitize_text(text_column),
        "expected_grade double, tail_probability double, keep boolean",
        grade_batch,
    )


def drop_low_quality_texts(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`grade_texts` flags as ``keep``, with their original columns unchanged."""
    frame = PositionalFrame.of(docs, text=sanitize_text(text_column))
    return frame.restore(
        grade_texts(frame.rows, model, min_grade, min_probability).where("keep")
    )


def ratings_from_flags(labels: DataFrame) -> DataFrame:
    """Derive ``grade`` from the 0/1 ``quality`` and ``toxic`` flags, or null if they are inconclusive."""
    grade = when(col("quality") == 0, JUNK).when(col("toxic") == 1, TOXIC)
    return labels.withColumn(
        "grade", grade.when(expr("quality = 1 AND toxic = 0"), CLEAN)
    )


def fit_on_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the ``documents`` and ``labels`` tables in ``data_dir``."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    return fit_quality_model(docs, ratings_from_flags(labels))


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk < toxic < clean) and whether it is likely to be clean."""
    graded = grade_texts(
        load_table(spark, data_dir, "documents"), fit_on_labels(spark, data_dir), CLEAN
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def _with_features(sample: DataFrame, slots: np.ndarray | None) -> DataFrame:
    return annotate(
        sample,
        col("text"),
        "features array<int>",
        functools.partial(_extract_features, slots),
    )


def _extract_features(
    chosen: np.ndarray | None, texts: pa.Array
) -> tuple[pa.ListArray]:
    """Return each text's distinct feature slots, or their indices in the sorted ``chosen`` slots if provided."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    word_rows = words.owners
    sizes = words.ends - words.starts
    families = [(word_rows, hashes)]
    families += [
        (word_rows[sizes > n], words.packed(words.starts[sizes > n], np.array(n)))
        for n in _STEM_BYTES
    ]
    families += [
        ragged_indices((10 * ratio).astype(int))
        for ratio in _compute_text_ratios(texts, words, hashes)
    ]
    rows = np.concatenate([family_rows for family_rows, _ in families])
    terms = np.concatenate(
        [
            hash_to_slots(values, family, _TERMS)
            for family, (_, values) in enumerate(families, 1)
        ]
    )
    if chosen is not None:
        is_selected = np.isin(terms, chosen // _LEVELS, kind="table")
        rows = rows[is_selected]
        terms = terms[is_selected]
    keys, counts = np.unique(rows * _TERMS + terms, return_counts=True)
    rows, terms = np.divmod(keys, _TERMS)
    is_frequent = counts >= _PROMINENT_SHARE * words.counts[rows]
    entries, levels = ragged_indices(1 + is_frequent + (is_frequent & (counts > 1)))
    rows = rows[entries]
    slots = terms[entries] * _LEVELS + levels
    if chosen is not None:
        is_selected = np.isin(slots, chosen, kind="table")
        rows = rows[is_selected]
        slots = np.searchsorted(chosen, slots[is_selected])
    return (make_list_array(np.bincount(rows, minlength=len(texts)), pa.array(slots)),)


def _compute_text_ratios(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-text ratios in [0, 1]: byte classes, tokens ending in symbols, doubled words and duplicate trigrams."""
    data, offsets = get_text_buffers(texts)
    for class_mask in _BYTE_CLASSES:
        yield np.diff(np.searchsorted(np.flatnonzero(class_mask[data]), offsets)) / (
            np.diff(offsets) + 10
        )
    tokens = TokenizedTexts.of(texts)
    yield tokens.where(~_WORD_ENDS[tokens.data[tokens.ends - 1]]).counts / (
        tokens.counts + 2
    )
    word_rows = words.owners
    bigrams = words.window_starts(2)
    trigrams = words.window_starts(3)
    repeat_counts = np.bincount(
        word_rows[bigrams[hashes[bigrams] == hashes[bigrams + 1]]], minlength=len(texts)
    )
    yield repeat_counts / (words.counts + 2)
    keys = np.sort(
        word_rows[trigrams] << 32
        | hash_to_slots(rabin_karp(hashes, trigrams, 3), 0, 1 << 32)
    )
    yield np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts)) / (
        words.counts + 2
    )


def _select_feature_slots(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the slots most associated with the grade by the G statistic, and return them sorted."""
    priors = examples.groupBy("grade").agg(
        (count("*") / max(examples.count(), 1)).alias("prior")
    )
    observed = (
        examples.select("grade", explode_outer("features").alias("slot"))
        .groupBy("slot", "grade")
        .count()
    )
    g_statistic = expr(
        "round(sum(count * ln(count / prior)) - sum(count) * ln(sum(count)), 6) AS surprise"
    )
    slot_scores = (
        lookup_join(observed.dropna(), priors, ["grade"])
        .groupBy("slot")
        .agg(g_statistic)
    )
    return np.sort(
        slot_scores.orderBy(desc("surprise"), "slot")
        .limit(max_features)
        .toArrow()["slot"]
        .to_numpy()
    )


def _fit_ordinal_regression(
    features: pa.ListArray, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. Optimising log gaps keeps the thresholds ordered."""
    blocks = [
        (
            features[rows].flatten().to_numpy(),
            features[rows].value_lengths().to_numpy(),
            labels[rows],
        )
        for rows in (
            slice(start, start + _TEXTS_PER_BLOCK)
            for start in range(0, len(labels), _TEXTS_PER_BLOCK)
        )
    ]
    n_thresholds = labels.max()
    doc_freqs = sum(
        np.bincount(columns, minlength=n_features) for columns, _, _ in blocks
    )
    # Precondition so that an optimiser step affects rare and frequent features similarly.
    scale = 1 / np.sqrt(
        1 + np.concatenate([np.full(n_thresholds, len(labels)), doc_freqs])
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_threshold, log_gaps, weights = np.split(params * scale, [1, n_thresholds])
        return (
            np.concatenate([first_threshold, np.exp(np.clip(log_gaps, -20, 20))]),
            weights,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        increments, weights = unpack(params)
        loss = _L2 * (weights @ weights) / 2
        grad_weights = _L2 * weights
        grad_thresholds = np.zeros(n_thresholds)
        for columns, counts, block_labels in blocks:
            scores = sum_ranges(weights[columns], prefix_sums(counts))
            block_loss, grad_scores, block_grad_thresholds = _ordinal_loss(
                scores, np.cumsum(increments), block_labels
            )
            loss = loss + block_loss
            grad_thresholds = grad_thresholds + block_grad_thresholds
            grad_weights += np.bincount(
                columns, np.repeat(grad_scores, counts), n_features
            )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], increments[1:]]
        )
        return loss, np.concatenate([grad_increments, grad_weights]) * scale

    l1_penalties = _L1 * scale * (np.arange(len(scale)) >= n_thresholds)
    increments, weights = unpack(
        minimize(objective, np.zeros(len(scale)), l1_penalties, steps=400)
    )
    return np.cumsum(increments), weights


def _ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the negative log-likelihood of ``labels`` and its gradients with respect to scores and thresholds.

    Uses ``sigmoid(u) - sigmoid(l) = sigmoid(u) * sigmoid(-l) * (1 - exp(l - u))`` to avoid catastrophic cancellation.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[labels] - scores
    upper = edges[labels + 1] - scores
    gap_term = -np.expm1(-np.diff(edges))[labels]
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_term))
    grad_lower = sigmoid(lower) + (1 - gap_term) / gap_term
    grad_upper = -sigmoid(-upper) - (1 - gap_term) / gap_term
    grad_edges = np.bincount(labels, grad_lower, len(edges)) + np.bincount(
        labels + 1, grad_upper, len(edges)
    )
    return loss, -grad_lower - grad_upper, grad_edges[1:-1]
