"""Tests for PII detection using reference regexes and hand-written cases. All names, numbers and secrets are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from blotter.llm import weak_supervision
from blotter.llm.pii import detect_pii, redact_pii, run_personal_data
from blotter.llm.pii_labelers import LABELING_FUNCTIONS, LabelingFunction
from blotter.sources.parquet import load_table
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan

REDACTION_CASES = {
    "Call me on (555) 867-5309 tonight.": "Call me on <TELEPHONE> tonight.",
    "😀 Write to jo.doe@example.org or +1 (415) 555-0132.": "😀 Write to <EMAIL> or <PHONE>.",
    "She is jo [at] example [dot] org.": "She is <MAILBOX>.",
    "His SSN is 078-05-1120.": "His SSN is <SSN>.",
    "Pay to DE89 3704 0044 0532 0130 00 soon.": "Pay to <IBAN> soon.",
    "We met Dr. Okonkwo and Maria Lindqvist there.": "We met Dr. <PERSON> and <PERSON> there.",
    "He was born on 03/14/1971 and lives at 12 Elm Street.": "He was born on <BIRTHDAY> and lives at <ADDRESS>.",
    'password = "tr0ub4dor3xyz"': 'password = "<SECRET>"',
    "My card 4111 1111 1111 1112 was refused.": "My card <NUMBER> was refused.",
}
NON_PII_TEXTS = [
    "Your order 555-867-5309 and part 078-05-1120 have shipped.",
    "The meeting of 03/14/1971 took 3 Long Hours.",
    "See the General Public License and the John Hopkins University.",
    "commit: 3f2a9c81d07b, value=configuration, 4111111111111112",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    matches = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, span in sorted(matches, key=lambda pair: pair[0])]


def test_rule_based_spans_match_reference_on_documents_and_random_text(
    spark, medium, tmp_path
):
    rng = random.Random(0)
    fragments = [
        *"a@.-+ ()é😀\n_019",
        "a@b.c",
        "1.2.3",
        "256",
        "0255.",
        "4111 1111 1111 1111",
        "+49 30 ",
        "000000",
        "55501",
    ]
    texts = [
        row.text for row in load_table(spark, medium.path, "documents").collect()
    ] + [None, "1.2.3.4@a.b_c@d.e"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    make_docs_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = run_personal_data(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        expected_spans = find_rule_based_spans(text)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected_spans


def test_labeling_functions_detect_additional_pii_without_false_positives(spark):
    expected = (
        REDACTION_CASES
        | {text: text for text in NON_PII_TEXTS}
        | {"suspect Zed Quux fled": "suspect <PERSON> fled"}
    )
    custom_labeler = LabelingFunction(
        "context_suspect", 0.9, "if(endswith(before, 'suspect '), true, NULL)"
    )
    detected_df = detect_pii(
        make_docs_df(spark, enumerate(expected)),
        labelers=[*LABELING_FUNCTIONS, custom_labeler],
    )
    assert dict(detected_df.select("text", redact_pii()).collect()) == expected


def test_recovers_reliabilities_and_classifies_rows_where_all_labelers_abstain(spark):
    rng = np.random.default_rng(0)
    true_reliabilities = [0.95, 0.85, 0.75, 0.55]
    true_labels = rng.choice([-1, 1], (6000, 1))
    votes = np.where(
        rng.random((6000, 4)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((6000, 4)) < 0.7)
    rows = [
        (row_votes, [10 + label, 100 + n % 50])
        for n, (row_votes, (label,)) in enumerate(
            zip(votes.tolist(), true_labels.tolist())
        )
    ]
    votes_df = spark.createDataFrame(rows, "votes array<int>, features array<int>")
    reliabilities = weak_supervision.estimate_reliabilities(votes_df, [0.8] * 4)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.07)
    assert reliabilities == sorted(reliabilities, reverse=True)
    weights = weak_supervision.fit_classifier(votes_df, reliabilities, 5000)
    abstained_df = votes_df.where("votes = array(0, 0, 0, 0)")
    predictions = abstained_df.select(
        "features", weak_supervision.probability(weights)
    ).collect()
    assert predictions and all(
        (probability > 0.5) == (features[0] == 11)
        for features, probability in predictions
    )


def test_handles_edge_case_rows_pathological_text_and_conflicting_columns(spark):
    pathological_text = " x ".join(
        [
            "a" * 200_000,
            "7" * 200_000,
            "1-" * 50_000,
            "+1" + "(" * 50_000,
            "Aa " * 3000,
            "[=",
        ]
    )
    extra_rows = [
        (5, "a@b.cd"),
        (None, "1.2.3.4"),
        (10, f"{pathological_text} late@example.org"),
        (11, "a@b" + ".c" * 50_000),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows() + extra_rows)
    ).selectExpr("*", "'old' AS spans")
    rows = detect_pii(docs_df).collect()
    assert len(rows) == len(make_edge_case_rows() + extra_rows)
    assert_columns_preserved(rows)
    assert {
        row.doc_id: [span[:3] for span in row.spans] for row in rows if row.spans
    } == {
        5: [("email", 0, 6)],
        None: [("ip", 0, 7)],
        10: [("email", len(pathological_text) + 1, len(pathological_text) + 17)],
        11: [("email", 0, 100_003)],
    }
    assert sum(bool(row.spans) for row in rows) == 4


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_docs_df(spark, [])).collect() == []
