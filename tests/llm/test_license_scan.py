"""Tests for license scanning and the suffix automaton."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.license_scan import LICENSE_NAMES_SQL, run_license_scan, scan_licenses
from blotter.llm.license_templates import TEMPLATES, Template
from blotter.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    query_duckdb,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan

NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.exact
}
TOKENS = st.lists(st.integers(0, 2), min_size=2, max_size=14)


def collect_licenses(spark, texts, **options):
    return [
        row.licenses
        for row in sorted(
            scan_licenses(make_docs_df(spark, enumerate(texts)), **options).collect()
        )
    ]


@given(
    st.lists(TOKENS, min_size=1, max_size=3), st.lists(st.integers(0, 3), max_size=25)
)
@settings(deadline=None, max_examples=300)
def test_suffix_automaton_matches_brute_force(sources, tokens):
    longest_match_lengths = [0] * len(tokens)
    maximal_matches = []
    for (index, source), end in itertools.product(
        enumerate(sources), range(1, len(tokens) + 1)
    ):
        for source_end in range(1, len(source) + 1):
            pairs = zip(tokens[:end][::-1], source[:source_end][::-1])
            length = len(
                list(itertools.takewhile(lambda pair: pair[0] == pair[1], pairs))
            )
            longest_match_lengths[end - 1] = max(longest_match_lengths[end - 1], length)
            can_extend = (
                end < len(tokens)
                and source_end < len(source)
                and tokens[end] == source[source_end]
            )
            if length >= min(3, len(source)) and not can_extend:
                maximal_matches.append((end, length, index, source_end))
    automaton = SuffixAutomaton(sources, 3)
    assert [
        length for _, length in automaton.matching_statistics(tokens)
    ] == longest_match_lengths
    assert sorted(automaton.matches(tokens)) == sorted(maximal_matches)


def test_job_name_counts_match_reference_sql_without_shuffle(spark, medium, tmp_path):
    edge_case_texts = [
        "MIT_License, mit\nlicense; mit licenses",
        "general public",
        "license",
        "émit license mit mit license",
    ]
    make_docs_df(
        spark, enumerate([*edge_case_texts, None, *NOTICES.values()])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (medium.path, str(tmp_path)):
        result_df = run_license_scan(spark, data_dir)
        rows = result_df.collect()
        assert sorted(row[:6] for row in rows) == query_duckdb(
            data_dir, LICENSE_NAMES_SQL
        )
        assert all(
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            for row in rows
        )
        assert all(
            0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
            for row in rows
        )
        assert "Exchange" not in get_physical_plan(result_df)


def test_edited_notices_match_only_their_own_template(spark):
    def edit_notice(notice):
        return " ".join(
            "Acme Tools" if n % 12 == 11 else word
            for n, word in enumerate(notice.split())
        )

    for label, spans in zip(
        NOTICES,
        collect_licenses(
            spark, [f"code {edit_notice(notice)} code" for notice in NOTICES.values()]
        ),
    ):
        notice_spans = [span for span in spans if not TEMPLATES[span.template].exact]
        assert [span.label for span in notice_spans] == [label] and 0.75 < notice_spans[
            0
        ].coverage < 1


def test_matches_are_chained_only_in_order_and_across_short_gaps(spark):
    words = generate_words(1, 30)
    first = words[:10]
    second = words[10:20]
    third = words[20:]
    texts = [
        ["x", *first, *generate_words(2, 30), *third],
        first + generate_words(2, 31) + third,
        third + second + first,
        words * 2,
    ]
    actual = collect_licenses(
        spark, map(" ".join, texts), templates=[Template("own", " ".join(words))]
    )
    assert actual == [
        [(1, 51, 0, "own", 20 / 30)],
        [],
        [],
        [(0, 30, 0, "own", 1.0), (30, 60, 0, "own", 1.0)],
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = make_docs_df(
        spark, [*make_edge_case_rows(), (10, "word " * 200_000 + "MIT License")]
    )
    rows = scan_licenses(
        with_conflicting_columns(docs_df).selectExpr("*", "'old' AS licenses")
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert_columns_preserved(rows)
    assert [row.licenses for row in rows if row.licenses] == [
        [(200_000, 200_002, 0, "mit", 1.0)]
    ]
    assert {row.n_words for row in rows if row.doc_id in (1, 2, 3)} == {0}


def test_handles_empty_and_all_null_input(spark):
    assert collect_licenses(spark, []) == [] and collect_licenses(spark, [None]) == [[]]
