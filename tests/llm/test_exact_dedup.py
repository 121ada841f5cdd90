"""Tests for exact deduplication and the hash index."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import input_file_name

from blotter.llm.exact_dedup import (
    EXACT_DEDUP_SQL,
    drop_exact_duplicates,
    drop_indexed_duplicates,
    flag_exact_duplicates,
    run_exact_dedup,
)
from blotter.llm.hash_index import HashIndex
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    query_duckdb,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan


def assert_matches_brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")].append(row)
    for text, group in groups.items():
        sort_keys = [
            (-len(row["text"] or ""), row.doc_id is None, row.doc_id or 0)
            for row in group
        ]
        assert [sort_key for sort_key, row in zip(sort_keys, group) if row.kept] == [
            min(sort_keys)
        ]
        keep_id = group[sort_keys.index(min(sort_keys))].doc_id
        assert {
            (row.keep_id, row.group_size, row.normalised_text) for row in group
        } == {(keep_id, len(group), text)}


def test_job_matches_reference_sql_without_python_udfs(spark, medium):
    result_df = run_exact_dedup(spark, medium.path)
    assert sorted(map(tuple, result_df.collect())) == query_duckdb(
        medium.path, EXACT_DEDUP_SQL
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_resolves_hash_collisions_by_content_on_skewed_data(
    spark, as_if_huge, tmp_path
):
    texts = [f"text {n % 70}" + " " * (n % 3) for n in range(100)] + ["hot text"] * 150
    rows = flag_exact_duplicates(
        make_docs_df(spark, enumerate(texts)),
        index_path=str(tmp_path),
        bucket_hashes=2,
        hash_bits=4,
    ).collect()
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows)
    chains = defaultdict(list)
    for entry in HashIndex.open(spark, str(tmp_path)).entries.collect():
        chains[entry.hash].append((entry.link, entry.chain_length))
    assert sum(map(len, chains.values())) == 71 and len(chains) <= 16
    assert all(
        sorted(chain) == [(n + 1, len(chain)) for n in range(len(chain))]
        for chain in chains.values()
    )

    new_docs_df = make_docs_df(
        spark, enumerate(["te xt 5", "text 70", "hottext", None])
    )
    assert sorted(
        row.doc_id
        for row in drop_indexed_duplicates(new_docs_df, str(tmp_path)).collect()
    ) == [1, 3]


def test_index_splits_only_overflowing_buckets_and_range_partitions_files_by_bucket(
    spark, tmp_path
):
    records_df = spark.range(1000).selectExpr("string(id) AS key", "id AS value")
    index = HashIndex.build(records_df, str(tmp_path), bucket_hashes=32)
    slots = index.directory.collect()
    entries = index.entries.withColumn("file", input_file_name()).collect()
    assert sorted(slot.slot for slot in slots) == list(range(2**index.depth))
    spans = {slot.bucket: 2 ** (index.depth - slot.local_depth) for slot in slots}
    assert (
        Counter(slot.bucket for slot in slots) == spans and len(set(spans.values())) > 1
    )
    assert all(
        0 <= (entry.hash >> 63 - index.depth) - entry.bucket < spans[entry.bucket]
        for entry in entries
    )
    bucket_sizes = Counter(entry.bucket for entry in entries)
    for bucket, span in spans.items():
        size_before_split = sum(
            size
            for other, size in bucket_sizes.items()
            if other // (2 * span) == bucket // (2 * span)
        )
        assert bucket_sizes[bucket] <= 32 < size_before_split
    buckets_in_file_order = [
        bucket
        for _, bucket in sorted({(entry.file, entry.bucket) for entry in entries})
    ]
    assert buckets_in_file_order == sorted(bucket_sizes)


def test_existing_index_is_not_overwritten(spark, tmp_path):
    (tmp_path / "directory").mkdir()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        flag_exact_duplicates(make_docs_df(spark, [(1, "a")]), index_path=str(tmp_path))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = flag_exact_duplicates(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_rows())).selectExpr(
            "*", "'old' AS kept"
        )
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_columns_preserved(rows)
    assert_matches_brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_docs_df(spark, [])).collect() == []
