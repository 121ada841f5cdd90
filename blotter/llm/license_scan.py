"""Detect licence names and notices in texts, including notices that were filled in, reflowed or partly reworded.

Each text is scanned with a single suffix automaton built from all templates. Long matches against a template are
chained in order, and chains with enough template coverage are reported as licence spans. No shuffle is required.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sort_array,
)

from blotter.llm.frames import annotate, sanitize_text
from blotter.llm.license_templates import BASE_NAMES, TEMPLATES, Template
from blotter.llm.suffix_automaton import Match, SuffixAutomaton
from blotter.llm.words import ALPHANUMERIC, TokenizedTexts
from blotter.sources.parquet import load_table

_UNKNOWN = -1
_SPANS_SCHEMA = (
    "array<struct<start:long,end:long,template:int,label:string,coverage:double>>"
)

LICENSE_NAMES_SQL = r"""
WITH split AS (
  SELECT row_number() OVER () AS n, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
words AS (SELECT n, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split),
places AS (
  SELECT n, place, CASE
    WHEN word IN ('mit', 'apache') AND lead(word) OVER ahead = 'license' THEN word
    WHEN word = 'general' AND lead(word) OVER ahead = 'public' AND lead(word, 2) OVER ahead = 'license' THEN 'gpl'
    END AS label
  FROM words WINDOW ahead AS (PARTITION BY n ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (n) GROUP BY n, doc_id
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_column: str = "text",
    min_match: int = 4,
    max_gap: int = 30,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an ordered array of the word spans that match a licence template.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A span has ``start``
    and ``end`` (zero-based, end exclusive), the index and ``label`` of its ``template``, and its template coverage.
    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words, and chains must reach
    ``min_coverage``. Where similar notices overlap, the best match is kept; exact templates are always reported.

    Each row is scanned in full and independently, so ids and duplicate rows have no effect. Null and empty texts have
    no words or spans. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return annotate(
        docs,
        sanitize_text(text_column),
        f"n_words long, licenses {_SPANS_SCHEMA}",
        scanner.scan,
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's mentions of the three most common licences, all its labels and its best coverage."""
    scanned_df = scan_licenses(load_table(spark, data_dir, "documents"))
    base_spans = F.filter("licenses", lambda span: span["template"] < len(BASE_NAMES))
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        _format_labels(base_spans).alias("base_labels"),
        _format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


def _format_labels(spans: Column) -> Column:
    return array_join(sort_array(array_distinct(spans["label"])), ",")


class _MatchChain(NamedTuple):
    """In-order matches against one template that span words ``start`` to ``end`` and match ``covered`` of its words."""

    covered: int
    start: int
    end: int
    template: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = _words(pa.array([template.text for template in templates], pa.string()))
        if not templates or min(min_match, words.counts.min()) < 2:
            raise ValueError(
                "there must be templates, and they and min_match need at least two words"
            )
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._vocabulary = words.strings().unique()
        tokens = self._tokens(words)
        self._known_pairs = np.setdiff1d(self._pairs(tokens, words), [_UNKNOWN])
        self._automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(tokens, words.bounds[1:-1])], min_match
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        words = _words(texts)
        spans = [[] for _ in range(len(texts))]
        for text_idx, text_matches in itertools.groupby(
            self._matches(words), key=lambda pair: pair[0]
        ):
            spans[text_idx] = self._spans([match for _, match in text_matches])
        return words.counts, spans

    def _tokens(self, words: TokenizedTexts) -> np.ndarray:
        return (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
            .astype(np.int64)
        )

    def _pairs(self, tokens: np.ndarray, words: TokenizedTexts) -> np.ndarray:
        """Encode each bigram as an integer, or ``_UNKNOWN`` if it has an unknown token or crosses a text boundary."""
        next_tokens = np.roll(tokens, -1)
        next_tokens[words.bounds[1:][words.counts > 0] - 1] = _UNKNOWN
        return np.where(
            np.minimum(tokens, next_tokens) == _UNKNOWN,
            _UNKNOWN,
            tokens * len(self._vocabulary) + next_tokens,
        )

    def _matches(self, words: TokenizedTexts) -> Iterator[tuple[int, Match]]:
        """Yield (text index, match) pairs, prefiltering on template bigrams to reduce the automaton's input."""
        tokens = self._tokens(words)
        is_known_bigram = np.isin(self._pairs(tokens, words), self._known_pairs)
        positions = np.flatnonzero(is_known_bigram | np.roll(is_known_bigram, 1))
        breaks = np.flatnonzero(~is_known_bigram[positions]) + 1
        stream = np.insert(tokens[positions], breaks, _UNKNOWN)
        positions = np.insert(positions, breaks, 0)
        text_idx = words.owners
        for match in self._automaton.matches(stream.tolist()):
            last_pos = positions[match.end - 1]
            yield text_idx[last_pos], match._replace(
                end=int(last_pos + 1 - words.bounds[text_idx[last_pos]])
            )

    def _spans(self, matches: list[Match]) -> list[tuple]:
        matches_by_template = defaultdict(list)
        for match in matches:
            matches_by_template[match.source].append(match)
        exact_chains, fuzzy_chains = [], []
        for template_idx, template_matches in matches_by_template.items():
            exact = self._templates[template_idx].exact
            size = self._sizes[template_idx]
            min_covered = size if exact else self._min_coverage * size
            (exact_chains if exact else fuzzy_chains).extend(
                c
                for c in _chain_matches(template_matches, self._max_gap)
                if c.covered >= min_covered
            )
        contiguous_chains = [
            chain for chain in exact_chains if chain.end - chain.start == chain.covered
        ]
        return sorted(
            (
                start,
                end,
                template_idx,
                self._templates[template_idx].label,
                covered / self._sizes[template_idx],
            )
            for covered, start, end, template_idx in [
                *contiguous_chains,
                *self._best_fits(fuzzy_chains, matches[-1].end),
            ]
        )

    def _best_fits(
        self, chains: list[_MatchChain], n_words: int
    ) -> Iterator[_MatchChain]:
        """Rank chains by matched minus missing words, and drop those that overlap better ones by 50% or more."""
        selected_mask = np.zeros(n_words, bool)
        for chain in sorted(
            chains, key=lambda chain: self._sizes[chain.template] - 2 * chain.covered
        ):
            if selected_mask[chain.start : chain.end].mean() < 0.5:
                selected_mask[chain.start : chain.end] = True
                yield chain


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _chain_matches(matches: list[Match], max_gap: int) -> list[_MatchChain]:
    """Return the best chain ending at each match. Matches must share a template and be sorted by end position."""
    chains: list[_MatchChain] = []
    for match in matches:
        start = match.end - match.length
        best = _MatchChain(match.length, start, match.end, match.source)
        for index in reversed(range(len(chains))):
            prev_match, chain = matches[index], chains[index]
            if start - prev_match.end > max_gap:
                break
            gain = min(
                match.length,
                match.end - prev_match.end,
                match.source_end - prev_match.source_end,
            )
            if gain > 0:
                best = max(
                    best,
                    _MatchChain(
                        chain.covered + gain, chain.start, match.end, match.source
                    ),
                )
        chains.append(best)
    return chains
