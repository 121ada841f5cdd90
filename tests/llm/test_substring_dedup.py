"""Tests for substring deduplication against brute-force n-gram counting."""

import random
import re
from collections import Counter

import pytest

from blotter.llm.substring_dedup import (
    KEPT_WORDS_SQL,
    remove_repeated_passages,
    run_substring_dedup,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    query_duckdb,
    with_conflicting_columns,
)


def assert_matches_brute_force(rows, window_size):
    words_per_doc = [
        re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") for row in rows
    ]
    ngrams_per_doc = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window_size)
        }
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        assert (row.n_words, row.n_removed, row.removed) == (
            len(words),
            len(removed),
            list(zip(starts, ends)),
        )
        assert row.kept_text == " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_job_matches_reference_sql(spark, medium):
    assert sorted(run_substring_dedup(spark, medium.path).collect()) == query_duckdb(
        medium.path, KEPT_WORDS_SQL
    )


def test_removes_only_case_sensitive_repeats_of_at_least_35_words(spark):
    long = generate_words(1, 35)
    short = generate_words(2, 34)
    cased = generate_words(3, 35)
    repeated = generate_words(4, 35)
    texts = [
        ["a", *long, "b"],
        long,
        ["c", *short],
        [*short, "d"],
        cased,
        [cased[0].upper(), *cased[1:]],
        repeated + repeated,
    ]
    rows = (
        remove_repeated_passages(make_docs_df(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in rows] == [35, 35, 0, 0, 0, 0, 70]
    assert rows[0].kept_text == "a b" and rows[6].removed == [(0, 70)]


@pytest.mark.parametrize("block_words", [40, 1_000_000])
def test_overlapping_repeats_on_skewed_data_match_brute_force_across_block_sizes(
    spark, as_if_huge, block_words
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(120)] + [
        "h o t t e x t"
    ] * 200
    result_df = remove_repeated_passages(
        make_docs_df(spark, enumerate(texts)), window=6, block_words=block_words
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows, 6)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows())
    ).selectExpr("*", "'old' AS N_WORDS")
    rows = remove_repeated_passages(docs_df).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_columns_preserved(rows)
    assert_matches_brute_force(rows, 35)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
