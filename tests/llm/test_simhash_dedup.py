"""Tests for SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from blotter.llm.pigeonring import Ring, find_hamming_edges
from blotter.llm.simhash_dedup import run_simhash_dedup, cluster_by_simhash
from blotter.sources.parquet import load_table
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def cluster_brute_force(rows):
    doc_hashes = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = find_components(
        [fingerprint for _, fingerprint in doc_hashes],
        find_pairs_within_distance([fingerprint for _, fingerprint in doc_hashes], 2),
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_hashes
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_hashes
    ]


def test_job_matches_brute_force(spark, medium):
    docs = (
        load_table(spark, medium.path, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in cluster_brute_force(docs)
    ]
    assert sorted(
        map(tuple, run_simhash_dedup(spark, medium.path).collect())
    ) == sorted(expected)


def test_clusters_near_duplicates_transitively(spark, as_if_huge):
    words = generate_words(1, 2200)
    rows = [(n, " ".join(words[2 * n : 2 * n + 2000])) for n in range(100)]
    clustered_rows = cluster_by_simhash(make_docs_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    ]
    expected = cluster_brute_force(rows)
    assert sorted(actual) == expected
    assert any(
        (fingerprint ^ expected[component][1]).bit_count() > 2
        for _, fingerprint, component in expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 2048), (1, 1), (2, 2048), (2, 12), (3, 60)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 6)))
        for c in centres * 200
    }
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, bucket_size).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("bits", [64, 39, 9])
def test_every_difference_within_hamming_distance_has_viable_chain(bits):
    ring = Ring(bits, 2)
    for a, b in itertools.combinations_with_replacement(range(bits), 2):
        rotated_diffs = [
            1 << (a - ring.offset(s)) % bits | 1 << (b - ring.offset(s)) % bits
            for s in range(ring.segments)
        ]
        viable_starts = ring.viable(
            np.array(rotated_diffs, np.uint64), np.arange(ring.segments)
        )
        assert len(viable_starts) and all(
            rotated_diffs[start] % 2**ring.key_bits == 0 for start in viable_starts
        )


def test_prunes_pair_with_same_key_when_chain_exceeds_threshold():
    same_segment_diff = 0b11 << 30
    cross_segment_diff = 1 << 30 | 1 << 60
    assert Ring(64, 2).viable(
        np.array([same_segment_diff, cross_segment_diff], np.uint64), np.zeros(2, int)
    ).tolist() == [1]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = cluster_by_simhash(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())).selectExpr(
            "*", "1 AS fingerprint"
        )
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert sorted(actual, key=str) == sorted(
        cluster_brute_force(make_edge_case_rows()), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(make_docs_df(spark, [])).collect() == []
