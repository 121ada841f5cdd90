"""Tests for language identification on held-out and code-switched text, and for the forward-backward algorithm."""

import itertools
import re
import zlib

import numpy as np
import pytest

from blotter.llm.language_id import (
    fit_language_model,
    forward_backward,
    identify_languages,
    run_language_id,
)
from blotter.sources.parquet import load_table
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, medium):
    return fit_language_model(
        load_table(spark, medium.path, "documents").where("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen_words(spark, medium):
    """Map each language to the words of its held-out line with the most distinct words."""
    docs = load_table(spark, medium.path, "documents").where("doc_id >= 700").collect()
    lines = [
        (doc.lang, re.findall(r"[^\W\d_]+", line))
        for doc in docs
        for line in doc.text.splitlines()
    ]
    return dict(sorted(lines, key=lambda line: len(set(line[1]))))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    potentials, transitions = (
        rng.uniform(0.1, 2, shape).astype(np.float32) for shape in ((11, 3), (3, 3))
    )
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths[lengths > 0])[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        weights = potentials[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        np.add.at(marginals, (positions, paths), (weights / weights.sum())[:, None])
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    actual = forward_backward(potentials, transitions, lengths)
    assert actual[0] == pytest.approx(marginals, abs=1e-5) and actual[
        1
    ] == pytest.approx(transition_counts, abs=1e-5)


def test_classifies_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    docs_df = load_table(spark, medium.path, "documents")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang) AS lang"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = run_language_id(spark, str(tmp_path)).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_locates_language_switches_within_two_words(spark, model, unseen_words):
    assert (np.diag(model.transitions) > np.sort(model.transitions)[:, -2] + 2).all()
    language_pairs = list(itertools.permutations(model.languages, 2))
    texts = [
        " ".join(unseen_words[a][:20] + unseen_words[b][:10] + unseen_words[a][20:30])
        for a, b in language_pairs
    ]
    for (a, b), row in zip(
        language_pairs,
        sorted(
            identify_languages(make_docs_df(spark, enumerate(texts)), model).collect()
        ),
    ):
        assert [span.lang for span in row.spans] == [a, b, a] and row.spans[1][
            :2
        ] == pytest.approx((20, 30), abs=2)
        assert row.lang_pred == a and row.score == pytest.approx(0.75, abs=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, unseen_words):
    mostly_german_text = " ".join(
        unseen_words["en"][:30] * 500 + unseen_words["de"][:30] * 700
    )
    docs_df = make_docs_df(
        spark,
        [
            *make_edge_case_rows(),
            (10, mostly_german_text),
            (11, "12 € — 😀 ́ _"),
            (12, "数据"),
        ],
    )
    rows = identify_languages(
        with_conflicting_columns(docs_df).selectExpr("*", "'old' AS score"), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 3
    assert_columns_preserved(rows)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row.lang_pred in (["de"] if row.doc_id == 10 else model.languages)
                and 0.25 <= row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])
    assert identify_languages(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], ("und", 0.0)),
        (
            [("a b", "xx"), ("a b", "xx"), (None, "yy"), ("12", "yy"), ("c", None)],
            ("xx", 1.0),
        ),
    ],
)
def test_fits_model_with_zero_or_one_language(spark, labelled, expected):
    model = fit_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    assert (
        identify_languages(make_docs_df(spark, [(1, "some words")]), model).first()[2:4]
        == expected
    )
