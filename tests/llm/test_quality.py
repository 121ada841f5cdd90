"""Tests for the ordinal quality model on held-out documents and synthetic ratings."""

import random

import numpy as np
import pytest

from blotter.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_texts,
    ratings_from_flags,
)
from blotter.sources.parquet import load_tables
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

GRADES = (1, 2, 5, 9)
QUALITY_WORDS = ("lucid", "sourced", "thorough")


def make_rated_text(seed, level):
    """Return synthetic text containing `level` words from QUALITY_WORDS."""
    return " ".join(
        generate_words(seed, 30) + random.Random(seed).sample(QUALITY_WORDS, level)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_docs_df(
        spark,
        [
            *((n + 100, make_rated_text(n, n % 4)) for n in range(200)),
            *make_edge_case_rows(),
        ],
    )
    ratings = [(n + 100, GRADES[n % 4]) for n in range(200)] + [
        (None, 9),
        (100, None),
        (100, 1),
        (1, 3),
        (77, 4),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df),
        spark.createDataFrame(ratings, "doc_id long, grade int"),
    )


def test_keeps_clean_and_rejects_junk_and_toxic_held_out_documents(spark, large):
    docs_df, labels_df = load_tables(spark, large.path, "documents", "labels")
    ratings_df = ratings_from_flags(labels_df)
    held_out_filter = "pmod(hash(text), 4) = 0"
    graded_df = grade_texts(
        docs_df.where(held_out_filter),
        fit_quality_model(docs_df.where(f"NOT {held_out_filter}"), ratings_df),
        CLEAN,
    )
    means = (
        graded_df.join(ratings_df, "doc_id")
        .toPandas()
        .groupby("grade")[["keep", "expected_grade"]]
        .mean()
    )
    assert (
        means.keep[CLEAN] > 0.99
        and means.keep[TOXIC] < 0.15
        and means.keep[JUNK] < 0.02
    )
    assert means.expected_grade.tolist() == pytest.approx(
        [JUNK, TOXIC, CLEAN], abs=0.25
    )


def test_learns_custom_scale_with_ordered_thresholds_and_decreasing_tail_probabilities(
    spark, model
):
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    held_out_df = make_docs_df(
        spark, [(level, make_rated_text(1000 + level, level)) for level in range(4)]
    )
    results = [
        grade_texts(held_out_df, model, grade).orderBy("doc_id").toPandas()
        for grade in (1, 2, 4, 9, 10)
    ]
    assert [result.keep.sum() for result in results] == [4, 3, 2, 1, 0]
    tail_probabilities = np.array([result.tail_probability for result in results])
    assert results[0].expected_grade.tolist() == pytest.approx(
        GRADES @ -np.diff(tail_probabilities, axis=0)
    )
    assert results[0].expected_grade.tolist() == pytest.approx(GRADES, abs=0.4)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    text_with_quality_suffix = " ".join(
        [*generate_words(1, 100_000), *QUALITY_WORDS * 1000]
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*make_edge_case_rows(), (10, text_with_quality_suffix)])
    ).selectExpr("*", "'old' AS keep")
    rows = grade_texts(docs_df, model, 9).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 and [
        row.doc_id for row in rows if row.keep
    ] == [10]
    assert_columns_preserved(rows)
    assert {
        (row.expected_grade, row.tail_probability)
        for row in rows
        if row.doc_id in (1, 2, 3)
    } == {(1.0, 0.0)}
    assert grade_texts(make_docs_df(spark, []), model, 9).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, 1.0, True)), ([(1, 2)], (2.0, 1.0, True))]
)
def test_keeps_documents_when_no_rating_is_below_threshold(spark, ratings, expected):
    docs_df = make_docs_df(spark, [(1, "some text")])
    model = fit_quality_model(
        docs_df, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    assert grade_texts(docs_df, model, 2).first()[2:] == expected


def test_flags_map_to_grade_only_when_unambiguous(spark):
    flags = [(0, 0), (0, None), (1, 1), (None, 1), (1, 0), (1, None), (None, 0)]
    grades = [
        row.grade
        for row in ratings_from_flags(
            spark.createDataFrame(flags, "quality int, toxic int")
        ).collect()
    ]
    assert grades == [JUNK, JUNK, TOXIC, TOXIC, CLEAN, None, None]
