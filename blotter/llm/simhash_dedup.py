"""Cluster near-duplicate texts with SimHash (Manku, Jain and Das Sarma, "Detecting Near-Duplicates", 2007)."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lower, lpad
from xxhash import xxh64_intdigest

from blotter.llm.frames import PositionalFrame, annotate
from blotter.llm.pigeonring import BUCKET_SIZE, find_hamming_edges
from blotter.llm.words import TokenizedTexts, ragged_indices, prefix_sums, sum_ranges
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ID, bigint ``fingerprint`` and ``component_id`` (the smallest ID in its cluster).

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64
    hash of more than half of all the text's shingles, including duplicates. A text shorter than ``shingle_words``
    forms a single shingle, and a null or empty text has fingerprint zero.

    Clusters are the connected components of the graph linking fingerprints within Hamming distance
    ``max_distance``. Duplicate input rows are preserved. ``component_id`` is null only if every ID in the cluster
    is null. Other columns are ignored regardless of their names, and empty input produces no rows.
    """
    rows = PositionalFrame.of_documents(docs, id_column, text_column).rows
    clustered = _with_cluster_representatives(
        rows, shingle_words, max_distance, bucket_size
    )
    return clustered.select(
        col("id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per :func:`cluster_by_simhash` cluster: lowest ID (nulls last), then input order."""
    frame = PositionalFrame.of_documents(docs, id_column, text_column)
    duplicates = _with_cluster_representatives(
        frame.rows, shingle_words, max_distance, BUCKET_SIZE
    ).where("row != leader.row")
    return frame.restore(
        lookup_join(frame.rows, duplicates.select("row"), ["row"], "left_anti")
    )


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster ID."""
    clusters = cluster_by_simhash(load_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _with_cluster_representatives(
    df: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return ``row``, ``id`` and ``fingerprint`` with the cluster representative as ``leader``.

    Fingerprints are deduplicated before the similarity search.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    hashed = annotate(
        df,
        col("text"),
        "fingerprint long",
        functools.partial(_compute_fingerprints, shingle_words),
    )
    hashed = materialize(hashed.select("row", "id", "fingerprint"))
    edges = find_hamming_edges(
        materialize(hashed.select("fingerprint").distinct()), max_distance, bucket_size
    )
    # Materialize the edges to separate two Python steps, which would otherwise each need a worker in every task.
    components = connected_components(materialize(edges)).toDF(
        "fingerprint", "component"
    )
    members = lookup_join(hashed, components, ["fingerprint"], "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    sort_key = expr("struct(id IS NULL AS nameless, id, row)")
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("size")
    )
    joined = lookup_join(
        members, clusters.where("size > 1").drop("size"), ["component"], "left"
    )
    return joined.withColumn("leader", coalesce("leader", sort_key))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray]:
    # Normalize whitespace to single spaces so that each shingle is a slice of the text.
    words = TokenizedTexts.of(TokenizedTexts.of(pc.ascii_lower(texts)).joined())
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices, positions = ragged_indices(shingle_counts)
    first = words.bounds[text_indices] + positions
    last = np.minimum(first + shingle_words, words.bounds[text_indices + 1]) - 1
    data = words.data.tobytes()
    ranges = zip(words.starts[first].tolist(), words.ends[last].tolist())
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in ranges),
        np.uint64,
        len(first),
    )
    bounds = prefix_sums(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = sum_ranges((hashes >> bit) & 1, bounds)
        fingerprints[2 * bit_counts > shingle_counts] |= np.uint64(1 << bit)
    return (fingerprints.view(np.int64),)
