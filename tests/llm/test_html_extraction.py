"""Tests for main text extraction on dataset and hand-written pages, the block parser and BiLSTM gradients."""

import html
import re
import time

import numpy as np
import pytest

from blotter.llm.bilstm import BiLstm
from blotter.llm.html_blocks import parse_leaf_blocks
from blotter.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    run_html_extraction,
)
from blotter.sources.parquet import load_table
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)

# The pages below are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town stood in a metre of brown water."
SECOND_PARAGRAPH = "Engineers say that the old sluice gates, which were built in 1911, had not been opened for over a decade."
THIRD_PARAGRAPH = "Work on a new barrier is to begin in spring, once the council has agreed on who is going to pay for it."
ARTICLE_TEXT = f"Flood in town {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("World", "Sport", "Culture", "Weather")
)
PAGES = {
    "semantic": f"""<body class="has-sidebar"><header><h1>The Daily Paper</h1><nav><ul>{LINKS}</ul></nav></header>
        <div id="cookieBanner"><p>This site stores cookies on your device.</p><button>OK</button></div><main><article>
        <header><h1>Flood in town</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{THIRD_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}
        <form><label>Your name</label><input></form><footer>Filed under weather</footer><section id="comments">
        <article><p>{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</p></article></section></article><aside><p>{FIRST_PARAGRAPH}</p></aside></main>
        <footer><p>Printed and published by the paper.</p></footer>""",
    "classes": f"""<div class="menu"><ul>{LINKS}</ul></div><div class="sidebar"><p>{SECOND_PARAGRAPH}</p></div>
        <div class="post"><h2>Flood in town</h2><div>{FIRST_PARAGRAPH}</div><ul><li>{SECOND_PARAGRAPH}</li></ul><blockquote>{THIRD_PARAGRAPH}
        </blockquote></div><div class="comment-list"><p>{FIRST_PARAGRAPH} {THIRD_PARAGRAPH}</p></div><div id="footer">Imprint</div>""",
    "nameless": f"""<div class="k1"><ul>{LINKS}</ul></div><div class="k2">We use cookies. <a href="/c">Accept</a></div>
        <div class="k3"><h1>Flood in town</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div>
        <div class="k4"><h3>Most read</h3><ul>{LINKS}</ul></div><div class="k5">&copy; 2020 The Daily Paper</div>""",
    "tables": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Flood in town</h1><p>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}
        </table><div>Copyright 1999. All rights reserved.</div>""",
    "rows": f"""<table><tr><td><ul>{LINKS}</ul><tr><td><a name="top"><h1>Flood in town</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <p>{THIRD_PARAGRAPH}<tr><td><p>&copy; 2003 The Daily Paper, all rights reserved</table>""",
    "wrapped": f"""<form id="page"><nav><ul>{LINKS}</ul></nav><div id="content"><h1>Flood in town</h1><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div><footer>Printed and published by the paper.</footer></form>""",
    "bare": f"<h1>Flood in town</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>",
}


@pytest.fixture(scope="module")
def labeller(spark, small):
    return fit_block_labeller(load_table(spark, small.path, "pages"))


def extract_page_texts(spark, labeller, pages):
    result_df = extract_main_text(
        make_docs_df(spark, enumerate(pages)), labeller, html_column="text"
    )
    return [row.text for row in sorted(result_df.collect())]


def test_extracts_exact_article_text_from_unseen_pages(spark, large, labeller):
    for row in extract_main_text(
        load_table(spark, large.path, "pages"), labeller
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_extracts_same_text_across_layouts(spark, labeller):
    assert dict(
        zip(PAGES, extract_page_texts(spark, labeller, PAGES.values()))
    ) == dict.fromkeys(PAGES, ARTICLE_TEXT)


def test_short_block_is_classified_by_context(spark, labeller):
    short_block = "<p>Most of it.</p>"
    page = f"<div>{short_block}<ul>{LINKS}</ul></div><div><h1>Flood in town</h1><p>{FIRST_PARAGRAPH}</p>{short_block}<p>{SECOND_PARAGRAPH}</p></div>"
    assert extract_page_texts(spark, labeller, [page]) == [
        f"Flood in town {FIRST_PARAGRAPH} Most of it. {SECOND_PARAGRAPH}"
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, labeller):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000
    pages = [
        (1, None),
        (2, ""),
        (None, PAGES["bare"]),
        (3, long_page),
        (3, long_page),
        (4, f"<nav><ul>{LINKS}</ul></nav>"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    rows = extract_main_text(docs_df, labeller).collect()
    assert_columns_preserved(rows)
    assert [row["text"] for row in rows] == [
        "",
        "",
        ARTICLE_TEXT,
        *[" ".join([FIRST_PARAGRAPH] * 5000)] * 2,
        "",
    ]


def test_job_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = run_html_extraction(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.dtypes[2:] == [
        ("text", "string"),
        ("n_chars", "bigint"),
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P>un<b>broken</b> a<br/>b &amp;lt; &#x41;&nbsp;&eacute;\n\tc",
            ["unbroken a b &lt; A é c"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<div>a<p>b</p>c</div></div></span>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg><noscript><p>e</p></noscript>",
            ["c"],
        ),
        ("<p>cut <a href='x", ["cut"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>x", "<b>x", '<a b="', "</p>", "<script ", "<"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_leaf_blocks(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 0, 3])
    network = BiLstm(*(6 * weights for weights in BiLstm.untrained(5, 4, 3, rng)))
    features = rng.normal(size=(8, 5)).astype(np.float32)
    targets = np.array([1, 0, np.nan, 1, 0, 0, 1, 1], np.float32)

    def compute_loss(name, delta):
        logits = (
            network._replace(**{name: getattr(network, name) + delta})
            .logits(features, lengths)
            .astype(float)
        )
        return np.nansum(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in (
        network.gradients(features, lengths, targets)._asdict().items()
    ):
        delta = 1e-3 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), 0.02, 2e-6
        )
