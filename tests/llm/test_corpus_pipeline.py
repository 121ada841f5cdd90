"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from blotter.llm import decontamination, exact_dedup, simhash_dedup, substring_dedup
from blotter.llm.piece_encoding import decode_pieces
from blotter.llm.piece_model import PieceModel
from blotter.sources.parquet import load_tables
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.test_lost_executors import losing_executors

STAGES = dict(corpus_pipeline.STAGES)
ALL_IDS = [doc_id for doc_id, _ in make_edge_case_rows()]


def test_pipeline_drops_injected_bad_documents_and_encodes_the_rest(
    spark, medium, tmp_path
):
    docs, labels, benchmark = load_tables(
        spark, medium.path, "documents", "labels", "benchmark"
    )
    short_text, long_text, clean_text = (
        " ".join(generate_words(seed, size))
        for seed, size in enumerate([80, 20_000, 90])
    )
    # The toxic and junk texts are synthetic test data.
    injected_texts = {
        "copy": short_text,
        "longer copy": short_text.replace(" ", "\n\n", 1),
        "original": long_text,
        "near copy": f"{long_text} postscript",
        "junk": "!! ".join(generate_words(5, 20) * 5).upper(),
        "toxic": f"{' '.join(generate_words(6, 80))} you stupid worthless idiot",
        "leak": f"{clean_text} {benchmark.first().text}",
        "clean": clean_text,
    }
    rows = [
        (5000 + i, text, "en", name, len(text))
        for i, (name, text) in enumerate(injected_texts.items())
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    for name, table in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    result = (
        decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), PieceModel.load())
        .drop("ids")
        .collect()
    )
    retained_texts = {row.source: row.decoded for row in result if row.doc_id >= 5000}
    assert retained_texts == {
        name: injected_texts[name] for name in ("longer copy", "original", "clean")
    }
    assert 650 < len(result) == len({row.decoded for row in result})


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [4, 5, 5, 6, 5, None, None, -7, 8, 9]),
        ("exact_dedup", [3, 4, 5, None, None, -7, 8, 9]),
        ("simhash_dedup", [1, 4, 5, 5, None, -7, 8, 9]),
        ("decontamination", ALL_IDS),
        ("piece_encoding", ALL_IDS),
    ],
)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, small, stage, kept
):
    docs = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows())
    ).selectExpr("*", "1 AS keep", "2 AS kept", "3 AS fingerprint")
    result = STAGES[stage](spark, docs, small.path)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    assert_columns_preserved(rows)
    assert stage == "piece_encoding" or result.dtypes == docs.dtypes
    assert STAGES[stage](spark, docs.limit(0), small.path).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        substring_dedup.run_substring_dedup,
        exact_dedup.run_exact_dedup,
        simhash_dedup.run_simhash_dedup,
        decontamination.run_decontamination,
    ],
)
def test_jobs_with_shuffles_tolerate_executor_loss(spark, small, job):
    expected = sorted(job(spark, small.path).collect())
    with losing_executors(spark):
        assert sorted(job(spark, small.path).collect()) == expected
