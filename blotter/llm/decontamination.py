"""Detect benchmark contamination in training texts, including edited copies, using seed-and-extend alignment.

1. Count the benchmark's words over the whole corpus. An item's n-gram becomes a seed if those frequencies make it
   unlikely to occur by chance. The rarest n-gram in each sliding window is also a seed, so every copied span has one.
   The frequency of the n-gram itself is not used, so an item that leaked a million times still has seeds.
2. Join the corpus n-grams to the seeds. A size-bounded bitmap filter drops nearly all non-matches before the join.
3. Align the passage around each seed with its item, tolerating word substitutions, insertions and deletions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from blotter.llm.alignment import MATCH, smith_waterman
from blotter.llm.frames import PositionalFrame, annotate, iter_chunks
from blotter.llm.words import ALPHANUMERIC, TokenizedTexts, rabin_karp, ragged_indices
from blotter.operators.batches import make_list_array
from blotter.operators.joins import lookup_join, repartition_evenly
from blotter.sources.parquet import load_tables
from blotter.workspace import materialize, materialize_with_totals

# Cap each bitmap at 2 ** 28 bits (32 MB), regardless of benchmark size.
_MAX_BITMAP_ORDER = 28
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for seed selection and contamination detection.

    An alignment scores +2 per matching word and -1 per mismatch or gap. It counts as contamination if it reaches the
    score of a verbatim copy of ``min_share`` of the item. That required length is clamped between ``min_words`` and
    ``enough_words``, and never exceeds the item's length. Items shorter than ``seed_words`` words never match.
    """

    seed_words: int = 3
    seed_chance: float = 1e-8
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words <= self.enough_words:
            raise ValueError("expected 1 <= seed_words <= min_words <= enough_words")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the matching ``benchmark`` items (``item_id``, ``text``), best first.

    Each match holds the ``similarity`` of its best alignment (1 for a verbatim copy), its ``score``, the ``item_id``,
    and the word offsets ``start`` and ``end`` (zero-based, end exclusive). Ties go to the earliest span. Matching
    ignores case and punctuation, and never truncates texts or items. Null and empty values never match. Rows and
    items with null or duplicate ids are evaluated independently. An empty benchmark flags nothing, and empty input
    gives empty output. Existing columns with the same names as the added ones are overwritten.
    """
    frame = PositionalFrame.of_documents(docs, id_column, text_column)
    sorted_matches = sort_array(
        collect_list(struct("similarity", "score", "item_id", "start", "end")),
        asc=False,
    )
    matches_df = (
        _find_contamination(frame.rows.select("row", "text"), benchmark, rule)
        .groupBy("row")
        .agg(sorted_matches.alias("leaks"))
    )
    joined_df = lookup_join(frame.rows, matches_df, ["row"], "left")
    return frame.restore(
        joined_df,
        contaminated=col("leaks").isNotNull(),
        leaks=coalesce("leaks", array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` would not flag, with all columns unchanged."""
    frame = PositionalFrame.of_documents(docs, id_column, text_column)
    contaminated_df = (
        _find_contamination(frame.rows.select("row", "text"), benchmark, rule)
        .select("row")
        .distinct()
    )
    return frame.restore(lookup_join(frame.rows, contaminated_df, ["row"], "left_anti"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched items, and best match with its word span."""
    flagged_df = flag_contaminated(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).withColumn("best", get("leaks", 0))
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(best.similarity, 0) AS similarity",
        "best.item_id",
        "best.start AS start_word",
        "best.end AS end_word",
    )


def _find_contamination(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the best alignment for each pair of ``row`` and benchmark item that meets the score threshold."""
    items_df = PositionalFrame.of_documents(benchmark, "item_id", "text").rows
    items_df = annotate(
        items_df,
        col("text"),
        "words array<long>, grams array<long>",
        functools.partial(_hash_benchmark_items, rule),
    )
    items_df = materialize(
        items_df.selectExpr(
            "row AS item", "id AS item_id", "words", "grams", "size(words) AS size"
        )
    )
    passages_df = _seeded_passages(
        texts, materialize(_select_rare_seeds(items_df, texts, rule)), rule
    )
    # Repartition to avoid skew, so a text that quotes the whole benchmark is aligned across many tasks.
    pairs_df = lookup_join(
        repartition_evenly(passages_df, "row", "item", "offset"),
        items_df.drop("grams"),
        ["item"],
    )
    aligned_df = annotate(
        pairs_df,
        struct("words", "passage"),
        "score long, start long, end long",
        _align_pairs,
    )
    best_alignment = expr(
        "min(struct(-score AS rank, offset + start AS start, offset + end AS end, score)) AS best"
    )
    required_words_sql = f"least(size, greatest({rule.min_words}, least({rule.enough_words}, {rule.min_share} * size)))"
    return (
        aligned_df.groupBy("row", "item", "item_id", "size")
        .agg(best_alignment)
        .where(f"best.score >= {MATCH} * {required_words_sql}")
        .selectExpr(
            "row", "item_id", "best.*", f"best.score / ({MATCH} * size) AS similarity"
        )
    )


def _select_rare_seeds(
    items_df: DataFrame, texts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select rare n-grams as seeds, returning the hash (``gram``), ``item``, word offset (``place``) and item ``size``."""
    words_df = items_df.select(
        "item", "size", posexplode(arrays_zip("words", "grams")).alias("place", "at")
    )
    words_df = words_df.selectExpr(
        "item", "size", "place", "at.words AS word", "at.grams AS gram"
    )
    count_words = functools.partial(_count_words, _BitmapFilter.of(words_df, "word"))
    by_word = (
        texts.select("text")
        .mapInArrow(count_words, "word long, count long")
        .groupBy("word")
    )
    counts_df, totals = materialize_with_totals(
        by_word.agg(F.sum("count").alias("count")), all=F.sum("count")
    )

    item_window = Window.partitionBy("item").orderBy("place")
    ngrams_per_span = rule.min_words - rule.seed_words + 1
    # An n-gram with a word missing from the corpus can't match, so it must not be chosen as the rarest in its span.
    word_log_prob = coalesce(log(col("count") / (totals["all"] or 1)), lit(math.inf))
    ngram_log_prob = F.sum(word_log_prob).over(
        item_window.rowsBetween(0, rule.seed_words - 1)
    )
    ngrams_df = (
        lookup_join(words_df, counts_df, ["word"], "left")
        .withColumn("chance", ngram_log_prob)
        .where("gram IS NOT NULL")
    )
    is_span_start = expr(f"place = 0 OR place + {rule.min_words} <= size")
    span_min_log_prob = F.min("chance").over(
        item_window.rowsBetween(0, ngrams_per_span - 1)
    )
    ngrams_df = ngrams_df.withColumn("least", when(is_span_start, span_min_log_prob))
    threshold = greatest(
        F.max("least").over(item_window.rowsBetween(1 - ngrams_per_span, 0)),
        lit(math.log(rule.seed_chance)),
    )
    return (
        ngrams_df.withColumn("limit", threshold)
        .where("chance <= least(limit, 0)")
        .select("gram", "item", "place", "size")
    )


def _seeded_passages(
    texts: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return a candidate ``passage`` and its word ``offset`` wherever a ``row`` matches the seeds of an ``item``.

    Estimated start offsets are bucketed by item length, so the seeds of one copy yield only one or two passages.
    Each passage is padded by at least the item's length on both sides.
    """
    find_ngrams = functools.partial(
        _find_matching_ngrams, _BitmapFilter.of(seeds, "gram"), rule
    )
    hits_df = annotate(
        texts, col("text"), "hits array<struct<position:long,gram:long>>", find_ngrams
    )
    seed_matches_df = lookup_join(
        hits_df.select("row", inline_outer("hits")), seeds, ["gram"]
    )
    buckets_df = seed_matches_df.selectExpr(
        "row", "item", "size", "floor((position - place) / size) AS cell"
    ).distinct()
    span = expr(
        "struct(item, greatest(0, (cell - 1) * size) AS offset, (cell + 3) * size AS end)"
    )
    candidates_df = lookup_join(
        texts,
        buckets_df.groupBy("row").agg(collect_list(span).alias("wanted")),
        ["row"],
    )
    extracted_df = annotate(
        candidates_df,
        struct("text", "wanted"),
        "passage array<array<long>>",
        _extract_passages,
    )
    passages_df = extracted_df.select(
        "row", inline_outer(arrays_zip("wanted", "passage"))
    )
    return passages_df.select("row", "wanted.item", "wanted.offset", "passage")


@dataclass(frozen=True)
class _BitmapFilter:
    """Membership filter indexed by a hash's top ``order`` bits. Allows false positives but no false negatives."""

    order: int
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_column: str) -> _BitmapFilter:
        order = min(df.count().bit_length() + 10, _MAX_BITMAP_ORDER)
        slots_df = df.select(shiftrightunsigned(hash_column, 64 - order).alias("slot"))
        bitmasks = (
            slots_df.groupBy(shiftright("slot", 6))
            .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (order - 6), np.int64)
        bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(order, bitmap)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes.view(np.uint64) >> (64 - self.order)).view(np.int64)
        return (self.words[slots >> 6] >> (slots & 63)) & 1 == 1


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    tokens = TokenizedTexts.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")),
        ALPHANUMERIC,
    )
    return tokens, tokens.hashes().view(np.int64)


def _hash_ngrams(
    tokens: TokenizedTexts, hashes: np.ndarray, rule: ContaminationRule
) -> tuple[np.ndarray, np.ndarray]:
    starts = tokens.window_starts(rule.seed_words)
    return starts, rabin_karp(hashes.view(np.uint64), starts, rule.seed_words).view(
        np.int64
    )


def _hash_benchmark_items(
    rule: ContaminationRule, texts: pa.Array
) -> tuple[pa.ListArray, pa.ListArray]:
    tokens, hashes = _tokenize_and_hash(texts)
    _, ngram_hashes = _hash_ngrams(tokens, hashes, rule)
    ngram_counts = np.maximum(tokens.counts - rule.seed_words + 1, 0)
    return make_list_array(tokens.counts, pa.array(hashes)), make_list_array(
        ngram_counts, pa.array(ngram_hashes)
    )


def _count_words(
    wanted: _BitmapFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the words that pass the ``wanted`` filter, counting all other words under hash 0."""
    for texts in iter_chunks(batch["text"] for batch in batches):
        _, hashes = _tokenize_and_hash(texts)
        unique_hashes, counts = np.unique(
            np.where(wanted.may_hold(hashes), hashes, 0), return_counts=True
        )
        yield pa.record_batch({"word": unique_hashes, "count": counts})


def _find_matching_ngrams(
    wanted: _BitmapFilter, rule: ContaminationRule, texts: pa.Array
) -> tuple[pa.ListArray]:
    tokens, hashes = _tokenize_and_hash(texts)
    starts, ngram_hashes = _hash_ngrams(tokens, hashes, rule)
    is_hit = wanted.may_hold(ngram_hashes)
    text_indices = np.searchsorted(tokens.bounds, starts[is_hit], side="right") - 1
    hits = pa.StructArray.from_arrays(
        [starts[is_hit] - tokens.bounds[text_indices], ngram_hashes[is_hit]],
        ["position", "gram"],
    )
    return (make_list_array(np.bincount(text_indices, minlength=len(texts)), hits),)


def _extract_passages(rows: pa.StructArray) -> tuple[pa.ListArray]:
    tokens, hashes = _tokenize_and_hash(rows.field("text"))
    span_counts = rows.field("wanted").value_lengths().to_numpy()
    spans = rows.field("wanted").flatten()
    text_indices = ragged_indices(span_counts)[0]
    offsets = spans.field("offset").to_numpy()
    lengths = (
        np.minimum(spans.field("end").to_numpy(), tokens.counts[text_indices]) - offsets
    )
    passage_indices, positions = ragged_indices(lengths)
    passage_hashes = hashes[
        (tokens.bounds[text_indices] + offsets)[passage_indices] + positions
    ]
    return (
        make_list_array(
            span_counts, make_list_array(lengths, pa.array(passage_hashes))
        ),
    )


def _align_pairs(pairs: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return smith_waterman(pairs.field("words"), pairs.field("passage"))
