"""Extract the main text of web pages by sequence labelling of their blocks (Leonhardt, Anand and Khosla, 2020).

Each block is encoded as a vector of its tag path, hashed words and a few numeric features. A bidirectional LSTM
labels each block in the context of the whole page, so a short line is kept in an article but dropped in a footer.
Input pages are unlabelled. The model is trained on weak labels inferred from the markup of a sample, and on
synthetic pages that place the sample's words in other layouts.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, char_length

from blotter.llm.bilstm import BiLstm
from blotter.llm.frames import annotate, sanitize_text
from blotter.llm.html_blocks import (
    NAME_SLOTS,
    PATH_TAGS,
    Block,
    Element,
    Role,
    parse_leaf_blocks,
)
from blotter.llm.learning import Adam, bounded_sample
from blotter.llm.page_layouts import generate_synthetic_pages
from blotter.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_to_slots,
    ragged_indices,
)
from blotter.sources.parquet import load_table

_WORD_SLOTS = 128
_STRUCTURE_BITS = len(Role) + 2 * len(PATH_TAGS)
_PATH_BITS = _STRUCTURE_BITS + NAME_SLOTS
_EMBEDDED, _HIDDEN = 48, 24

# Synthetic page count, batch size and maximum sequence length. Longer pages are split to bound the cost of a step.
_COMPOSED_PAGES = 1500
_STEP_PAGES = 24
_RUN_BLOCKS = 64


def fit_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    max_rows: int = 200,
    max_bytes: int = 16 << 20,
    steps: int = 600,
) -> BiLstm:
    """Train a block labeller on a sample capped at ``max_rows`` whole pages and ``max_bytes``. The input may be empty."""
    sample_df = bounded_sample(
        pages.select(sanitize_text(html_column).alias("text")), max_rows, max_bytes
    )
    parsed_pages = [
        parse_leaf_blocks(page)
        for page in sorted(row.text for row in sample_df.collect())
    ]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ]
    labelled_pages = itertools.chain(
        zip(parsed_pages, map(_infer_labels_from_markup, parsed_pages)),
        generate_synthetic_pages(words, _COMPOSED_PAGES),
    )
    examples = []
    for batch in itertools.batched(labelled_pages, 20):
        blocks, labels = zip(*batch)
        labelled_features = np.hstack(
            [featurize_blocks(blocks), np.concatenate(labels)[:, None]],
            dtype=np.float16,
        )
        _, positions = ragged_indices(np.array([len(page) for page in blocks]))
        examples += np.split(
            labelled_features, np.flatnonzero(positions % _RUN_BLOCKS == 0)
        )[1:]
    return _train(examples, steps)


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html_column: str = "html"
) -> DataFrame:
    """Add ``blocks``, each page's main content blocks in order, and ``text``, those blocks joined by single spaces.

    Removes hidden content and boilerplate: menus, headers, footers, sidebars, notices, ads, forms and user comments.
    The article's headline is kept. Entities are decoded and whitespace is collapsed. Each page is parsed in full
    and independently, however long or malformed, so ids and duplicate rows have no effect. Null or empty pages, and
    pages without an article, yield an empty string. Existing columns with the same names as the added ones are
    overwritten, and empty input gives empty output.
    """
    extracted_df = annotate(
        pages,
        sanitize_text(html_column),
        "blocks array<string>",
        functools.partial(_extract_main_blocks, labeller),
    )
    return extracted_df.withColumn("text", array_join("blocks", " "))


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = load_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block: DOM path bits, a hashed bag of words and numeric features."""
    blocks = list(itertools.chain.from_iterable(pages))
    encoded_paths = np.frombuffer(
        b"".join(_encode_path(block.element) for block in blocks), np.uint8
    )
    path_features = np.unpackbits(
        encoded_paths.reshape(-1, _PATH_BITS // 8 + 1),
        axis=1,
        count=_PATH_BITS,
        bitorder="little",
    )
    tokens = TokenizedTexts.of(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.large_string())),
        ALPHANUMERIC,
    )
    flat_indices = tokens.owners * _WORD_SLOTS + hash_to_slots(
        tokens.hashes(), 0, _WORD_SLOTS
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    word_features = np.zeros((len(blocks), _WORD_SLOTS), np.float32)
    word_features.flat[flat_indices] = np.sqrt(
        counts / tokens.counts[flat_indices // _WORD_SLOTS]
    )
    return np.hstack(
        [path_features, word_features, _compute_numeric_features(pages, blocks)],
        dtype=np.float32,
    )


def _encode_path(element: Element) -> bytes:
    tag_bits = element.tags | element.block_tag << len(PATH_TAGS)
    path_bits = element.roles | tag_bits << len(Role) | element.names << _STRUCTURE_BITS
    return path_bits.to_bytes(_PATH_BITS // 8 + 1, "little")


def _compute_numeric_features(
    pages: Sequence[Sequence[Block]], blocks: Sequence[Block]
) -> np.ndarray:
    """Compute length, link density, punctuation, DOM distance from the previous block, and shares of non-link text."""
    raw_features = [
        (
            len(text),
            link_share,
            text.endswith((".", "!", "?")),
            element.depth,
            ancestor_depth,
            element.container,
        )
        for text, link_share, element, ancestor_depth in blocks
    ]
    length, link_density, is_sentence, depth, ancestor_depth, container_id = (
        np.array(raw_features, float).reshape(-1, 6).T
    )
    page_indices, positions = ragged_indices(
        np.array([len(page_blocks) for page_blocks in pages])
    )
    non_link_chars = length * (1 - link_density)
    _, container_indices = np.unique(
        container_id * len(pages) + page_indices, return_inverse=True
    )
    container_chars = np.bincount(container_indices, non_link_chars)[container_indices]
    page_chars = np.bincount(page_indices, non_link_chars)[page_indices] + 1
    distance_features = [
        np.minimum(levels, 4) / 2
        for levels in (
            (np.roll(depth, 1) - ancestor_depth) * (positions > 0),
            depth - ancestor_depth,
        )
    ]
    length_features = [
        np.minimum(np.log1p(num_chars), 7) / 3
        for num_chars in (length, container_chars)
    ]
    return np.column_stack(
        [
            *length_features,
            link_density,
            is_sentence,
            *distance_features,
            non_link_chars / page_chars,
            container_chars / page_chars,
        ]
    )


def _infer_labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Infer a weak label for each block from its markup: 1 for main content, 0 for boilerplate, NaN if unknown."""
    roles = np.array([block.element.roles for block in blocks], int)
    is_link_heavy = np.array([block.link_share > 0.5 for block in blocks], bool)
    is_boilerplate = roles & ~(Role.ARTICLE | Role.MAIN).value > 0
    is_article = ~is_boilerplate & (roles & Role.ARTICLE.value > 0)
    is_main = is_article if is_article.any() else ~is_boilerplate & (roles > 0)
    return np.select(
        [is_main & ~is_link_heavy, is_boilerplate | (roles == 0) & is_main.any()],
        [1.0, 0.0],
        np.nan,
    )


def _train(examples: Sequence[np.ndarray], steps: int) -> BiLstm:
    """Train the BiLSTM. Each example is a sequence of block feature vectors, with the label in the last column."""
    rng = np.random.default_rng(0)
    labeller = BiLstm.untrained(examples[0].shape[1] - 1, _EMBEDDED, _HIDDEN, rng)
    optimiser = Adam(labeller, 0.01, steps)
    for _ in range(steps):
        sequences = [
            examples[index] for index in rng.integers(len(examples), size=_STEP_PAGES)
        ]
        batch = np.concatenate(sequences, dtype=np.float32)
        optimiser.step(
            labeller.gradients(
                batch[:, :-1],
                np.array([len(sequence) for sequence in sequences]),
                batch[:, -1],
            )
        )
        # Attribute keywords and words are site-specific, so apply weight decay to retain only consistently useful ones.
        labeller.embedding[_STRUCTURE_BITS : _PATH_BITS + _WORD_SLOTS] *= 0.98
    return labeller


def _extract_main_blocks(labeller: BiLstm, html: pa.Array) -> tuple[list[list[str]]]:
    pages = [parse_leaf_blocks(page) for page in html.to_pylist()]
    is_main = iter(
        labeller.logits(
            featurize_blocks(pages), np.array([len(blocks) for blocks in pages])
        )
        > 0
    )
    return ([[block.text for block in blocks if next(is_main)] for blocks in pages],)
