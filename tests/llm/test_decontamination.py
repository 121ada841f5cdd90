"""Tests for benchmark contamination detection, and for Smith-Waterman alignment against a reference implementation."""

import itertools
import random
import re
from unittest import mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import decontamination
from blotter.llm.alignment import smith_waterman
from blotter.llm.decontamination import flag_contaminated, run_decontamination
from blotter.sources.parquet import load_tables
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def best_local_alignment_score(query, passage):
    scores = {}
    for (i, a), (j, b) in itertools.product(enumerate(query), enumerate(passage)):
        diagonal_score = scores.get((i - 1, j - 1), 0) + (2 if a == b else -1)
        scores[i, j] = max(
            0,
            diagonal_score,
            scores.get((i - 1, j), 0) - 1,
            scores.get((i, j - 1), 0) - 1,
        )
    return max(scores.values(), default=0)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=5))
@settings(deadline=None, max_examples=200)
def test_alignment_scores_and_spans_match_reference(pairs):
    for (query, passage), score, start, end in zip(
        pairs, *smith_waterman(*map(pa.array, zip(*pairs)))
    ):
        assert (
            score
            == best_local_alignment_score(query, passage)
            == best_local_alignment_score(query, passage[start:end])
        )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    docs, items = (
        table.collect()
        for table in load_tables(spark, medium.path, "documents", "benchmark")
    )
    item_texts = [normalize(item.text) for item in items]
    doc_texts = {doc.doc_id: normalize(doc.text) for doc in docs}
    expected = {
        doc_id: sum(item_text in text for item_text in item_texts)
        for doc_id, text in doc_texts.items()
    }
    rows = run_decontamination(spark, medium.path).collect()
    assert {row.doc_id: row.n_items for row in rows} == expected and sum(
        row.contaminated for row in rows
    ) > 20


def test_detects_edited_partial_and_repeated_copies_but_ignores_incidental_overlap(
    spark, any_size
):
    item = generate_words(1, 40)
    repeated_item = generate_words(2, 20)
    prefix = generate_words(3, 100)
    suffix = generate_words(4, 100)
    passages = {
        "verbatim": [f"“{word.upper()}”," for word in item],
        "replaced": ["new" if i % 4 == 3 else word for i, word in enumerate(item)],
        "padded": [
            f"{word} very much" if i % 5 == 2 else word for i, word in enumerate(item)
        ],
        "thinned": [word for i, word in enumerate(item) if i % 5 != 2],
        "excerpt": item[20:33],
        "phrase": item[20:32],
        "scrambled": item[::2] + item[1::2],
    }
    texts = [" ".join(prefix + passage + suffix) for passage in passages.values()] + [
        " ".join(repeated_item)
    ] * 300
    benchmark = make_benchmark_df(
        spark, [(7, " ".join(item)), (8, " ".join(repeated_item))]
    )
    flagged = flag_contaminated(make_docs_df(spark, enumerate(texts)), benchmark)
    leaks = [row.leaks for row in flagged.orderBy("doc_id").collect()]
    assert dict(zip(passages, leaks)) == {
        "verbatim": [(1.0, 80, 7, 100, 140)],
        "replaced": [(51 / 80, 51, 7, 100, 139)],
        "padded": [(64 / 80, 64, 7, 100, 156)],
        "thinned": [(56 / 80, 56, 7, 100, 132)],
        "excerpt": [(26 / 80, 26, 7, 100, 113)],
        "phrase": [],
        "scrambled": [],
    }
    assert leaks[len(passages) :] == [[(1.0, 40, 8, 0, 20)]] * 300


def test_excludes_common_phrases_from_seeds_but_detects_common_word_items(spark):
    rng = random.Random(0)
    common_words = generate_words("common", 12)
    texts = [" ".join(rng.choices(common_words, k=200)) for _ in range(100)]
    common_item = " ".join(texts[0].split()[50:80])
    mixed_item = " ".join(
        [*generate_words(1, 6), *common_words[:4], *generate_words(2, 6)]
    )
    docs = make_docs_df(spark, enumerate([*texts, mixed_item]))
    with mock.patch.object(
        decontamination, "_seeded_passages", wraps=decontamination._seeded_passages
    ) as seeded_passages_spy:
        flagged = flag_contaminated(
            docs, make_benchmark_df(spark, [(1, common_item), (2, mixed_item)])
        )
    seeds = seeded_passages_spy.call_args.args[1].collect()
    assert (
        not {6, 7} & {seed.place for seed in seeds if seed.item == 2}
        and sum(seed.item == 1 for seed in seeds) < 14
    )
    assert sorted(
        (row.doc_id, row.leaks[0].item_id) for row in flagged.collect() if row.leaks
    ) == [(0, 1), (100, 2)]


def test_handles_edge_cases_and_conflicting_columns(spark):
    duplicate_text = " ".join(generate_words("twin", 60))
    other_text = " ".join(generate_words("other", 50))
    items = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, other_text),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows())
    ).selectExpr("*", "'old' AS leaks")
    rows = flag_contaminated(
        docs, with_conflicting_columns(make_benchmark_df(spark, items))
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_columns_preserved(rows)
    for row in rows:
        text = " ".join((row["text"] or "").split())
        assert [leak.item_id for leak in row.leaks] == (
            [1, 1] if duplicate_text in text else [None] if other_text in text else []
        )
        assert row.contaminated == bool(row.leaks)
    assert [row.leaks[0].start for row in rows if row.doc_id == 8] == [40_000]


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert flag_contaminated(
        make_docs_df(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
    ).collect() == [(1, "a b c", False, [])]
