"""Remove passages that occur more than once in a corpus (Lee et al., "Deduplicating Training Data", 2022).

Each fixed-size sliding window of words gets two Rabin-Karp hashes. One assigns a shuffle bucket, which co-locates
identical windows, and the other detects duplicates within that bucket. The bucket count scales with the corpus, so
each 64-bit hash is compared with about a million others, for a false positive rate of about 1e-13 per window.

Shuffling one row per window would take several times the corpus size. Instead, tasks process blocks of texts and
emit one packed shuffle record per block and bucket, at 12 bytes per window. Hashes are deduplicated within each
block before the shuffle, which prevents bucket skew even if one passage makes up a third of the corpus.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.frames import PositionalFrame, annotate, iter_chunks, sanitize_text
from blotter.llm.words import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    hash_to_slots,
    rabin_karp,
    ragged_indices,
    prefix_sums,
)
from blotter.operators.batches import make_list_array
from blotter.operators.joins import lookup_join
from blotter.sources.parquet import load_table

WINDOW_WORDS = 35
BLOCK_WORDS = 1_000_000

_AVG_WORD_BYTES = 6
_INTERVALS_SCHEMA = "array<struct<start:long,end:long>>"

# ``hashes`` holds packed uint64 hashes and ``places`` holds packed uint32 word offsets within the block. Each block also
# emits one manifest record, which has no hashes but lists its ``texts`` and the offsets of within-block duplicates.
_MANIFEST_TYPE = pa.list_(pa.struct({"digest": pa.binary(), "n_words": pa.int64()}))
_REPEATS_SCHEMA = pa.schema(
    {"block": pa.int64(), "places": pa.binary(), "texts": _MANIFEST_TYPE}
)
_SHUFFLE_SCHEMA = pa.schema(
    [*_REPEATS_SCHEMA, ("bucket", pa.int64()), ("hashes", pa.binary())]
)

KEPT_WORDS_SQL = r"""
WITH split AS (
  SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (SELECT n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
  SELECT *, count(*) OVER ahead = 35 AS whole, string_agg(word, ' ') OVER ahead AS passage
  FROM words WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY n ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (n) GROUP BY n, doc_id
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    the first, and duplicate rows count as occurrences. Adds ``n_words``, ``n_removed``, ``removed`` (maximal intervals
    of removed words, zero-based, end-exclusive) and ``kept_text`` (the remaining words, joined by single spaces).
    Null and empty texts have no words, texts shorter than a window keep all words, and long texts are not truncated.
    IDs are not used. Existing columns with the same names are replaced, and empty input produces empty output.

    Each task holds about ``block_words`` windows in memory, at roughly 100 bytes each. This does not affect results.
    Increase it for corpora over a few terabytes, since a shuffle record holds ``block_words ** 2 / total words`` windows.
    """
    if window < 1 or block_words < 1:
        raise ValueError("window and block_words must be positive")
    text = sanitize_text(text_column)
    frame = PositionalFrame.of(docs, text=text, digest=unhex(sha2(text, 256)))
    intervals_df = _find_repeated_intervals(
        frame.rows.select("digest", "text"), window, block_words
    )
    df = lookup_join(frame.rows, intervals_df, ["digest"], "left")
    df = df.withColumn("removed", coalesce("removed", array().cast(_INTERVALS_SCHEMA)))
    df = annotate(
        df,
        struct("text", "removed"),
        "n_words long, n_removed long, kept_text string",
        _remove_intervals,
    )
    return frame.restore(
        df,
        **{
            name: col(name) for name in ("n_words", "n_removed", "removed", "kept_text")
        },
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and the SHA-256 digest of its remaining text."""
    cleaned_df = remove_repeated_passages(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _find_repeated_intervals(
    texts_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return the ``removed`` intervals for each distinct text with repeated passages, keyed by ``digest``."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    buckets = math.ceil(total_bytes / _AVG_WORD_BYTES / block_words)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    shuffle_df = texts_df.sortWithinPartitions("digest").mapInArrow(
        functools.partial(_emit_shuffle_records, window, block_words, buckets),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    repeats_df = shuffle_df.groupBy("bucket").applyInArrow(
        _find_cross_block_duplicates, from_arrow_schema(_REPEATS_SCHEMA)
    )

    def merge(block: pa.Table) -> pa.Table:
        return _merge_windows(block, window)

    return (
        repeats_df.groupBy("block")
        .applyInArrow(merge, f"digest binary, removed {_INTERVALS_SCHEMA}")
        .distinct()
    )


def _emit_shuffle_records(
    window: int, block_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the manifest and per-bucket shuffle records for each block in the partition."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (texts, word_hashes) in enumerate(
        _iter_blocks(batches, block_words), first_block_id
    ):
        word_counts = texts.field("n_words").to_numpy()
        text_indices, positions = ragged_indices(
            np.maximum(word_counts - window + 1, 0)
        )
        offsets = (prefix_sums(word_counts)[text_indices] + positions).astype(np.uint32)
        hashes = rabin_karp(word_hashes, offsets, window)
        distinct_indices, is_repeated = _find_distinct_and_repeated(hashes)
        manifest = {
            "block": block_id,
            "places": offsets[is_repeated].tobytes(),
            "texts": texts.to_pylist(),
        }
        yield pa.RecordBatch.from_pylist(
            [{**manifest, "bucket": -1 - block_id}], _SHUFFLE_SCHEMA
        )

        offsets = offsets[distinct_indices]
        hashes = hashes[distinct_indices]
        bucket_ids = hash_to_slots(
            rabin_karp(word_hashes, offsets, window, HASH_MULTIPLIERS[1]), 0, buckets
        )
        bucket_ids, offsets, hashes = _pack_by_key(bucket_ids, offsets, hashes)
        block_ids = np.full(len(bucket_ids), block_id)
        null_texts = pa.nulls(len(bucket_ids), _MANIFEST_TYPE)
        yield pa.record_batch(
            [block_ids, offsets, null_texts, bucket_ids, hashes], _SHUFFLE_SCHEMA
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    """Group whole texts into blocks, yielding each block's text metadata (digest, word count) and word hashes."""
    texts, word_hashes, block_size = [], [], 0
    for chunk in iter_chunks(batches, min(1 << 20, _AVG_WORD_BYTES * block_words)):
        words = TokenizedTexts.of(chunk["text"])
        texts.append(
            pa.StructArray.from_arrays(
                [chunk["digest"], pa.array(words.counts)], ["digest", "n_words"]
            )
        )
        word_hashes.append(words.hashes())
        block_size += len(words) + len(chunk)
        if block_size >= block_words:
            yield pa.concat_arrays(texts), np.concatenate(word_hashes)
            texts, word_hashes, block_size = [], [], 0
    if texts:
        yield pa.concat_arrays(texts), np.concatenate(word_hashes)


def _find_cross_block_duplicates(parcels: pa.Table) -> pa.Table:
    """Return, per block, the offsets of windows that also occur in another block.

    ``parcels`` holds one bucket's shuffle records. Each manifest has its own bucket and is passed through.
    """
    if parcels["hashes"].null_count:
        return parcels.select(_REPEATS_SCHEMA.names)
    hashes = _unpack(parcels["hashes"], np.uint64)
    offsets = _unpack(parcels["places"], np.uint32)
    block_ids = np.repeat(
        parcels["block"].to_numpy(),
        pc.binary_length(parcels["places"]).to_numpy() // offsets.itemsize,
    )
    _, is_repeated = _find_distinct_and_repeated(hashes)
    block_ids, offsets = _pack_by_key(block_ids[is_repeated], offsets[is_repeated])
    return pa.table(
        [block_ids, offsets, pa.nulls(len(block_ids), _MANIFEST_TYPE)],
        schema=_REPEATS_SCHEMA,
    )


def _merge_windows(repeats: pa.Table, window: int) -> pa.Table:
    """Merge one block's repeated windows into maximal intervals per text."""
    texts = repeats["texts"].drop_null()[0].values
    bounds = prefix_sums(texts.field("n_words").to_numpy())
    offsets = np.sort(_unpack(repeats["places"], np.uint32)).astype(np.int64)
    text_indices = np.searchsorted(bounds, offsets, side="right") - 1
    is_start = np.ones(len(offsets), bool)
    is_start[1:] = (np.diff(offsets) > window) | (np.diff(text_indices) > 0)
    positions = offsets - bounds[text_indices]
    intervals = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)] + window],
        ["start", "end"],
    )
    affected_indices, counts = np.unique(text_indices[is_start], return_counts=True)
    return pa.table(
        {
            "digest": texts.field("digest").take(affected_indices),
            "removed": make_list_array(counts, intervals),
        }
    )


def _remove_intervals(rows: pa.StructArray) -> tuple:
    words = TokenizedTexts.of(rows.field("text"))
    intervals = rows.field("removed")
    text_offsets = np.repeat(words.bounds[:-1], intervals.value_lengths().to_numpy())
    coverage_deltas = np.zeros(len(words) + 1, np.int8)
    coverage_deltas[text_offsets + intervals.flatten().field("start").to_numpy()] += 1
    coverage_deltas[text_offsets + intervals.flatten().field("end").to_numpy()] -= 1
    remaining_words = words.where(np.cumsum(coverage_deltas[:-1]) == 0)
    return words.counts, words.counts - remaining_words.counts, remaining_words.joined()


def _find_distinct_and_repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash and a mask of the hashes that occur more than once."""
    order = np.argsort(hashes)
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = np.diff(hashes[order]) != 0
    is_repeated = np.empty(len(hashes), bool)
    is_repeated[order] = ~(is_new & np.roll(is_new, -1))
    return order[is_new], is_repeated


def _pack_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct keys, followed by each column's values packed as bytes per key. Keys must be non-negative."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    packed = [pa.array(keys[order[group_starts]])]
    for values in columns:
        offsets = (np.append(group_starts, len(keys)) * values.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        packed.append(pa.Array.from_buffers(pa.binary(), len(group_starts), buffers))
    return packed


def _unpack(parcels: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parcels.to_pylist()), dtype)
