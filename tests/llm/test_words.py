"""Tests for word tokenization and hashing against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.frames import iter_chunks
from blotter.llm.words import ALPHANUMERIC, HASH_MULTIPLIERS, TokenizedTexts, rabin_karp

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n\x0b\x00\x1c\xa0é😀-", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_on_sliced_array(texts):
    sliced_array = pa.array(["left out", *texts], pa.string())[1:]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    tokenized = TokenizedTexts.of(sliced_array)
    assert tokenized.joined().to_pylist() == [" ".join(words) for words in expected]
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, tokenized.hashes())))
        == len(set(all_words))
        == len(set(tokenized.hashes()))
    )
    expected_alphanumeric = [
        re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "") for text in texts
    ]
    assert TokenizedTexts.of(sliced_array, ALPHANUMERIC).strings().to_pylist() == sum(
        expected_alphanumeric, []
    )


@given(st.lists(st.integers(0, 2**64 - 1), min_size=4, max_size=20))
@settings(deadline=None)
def test_rolling_hashes_match_polynomial_hash_of_each_window(symbols):
    starts = np.arange(len(symbols) - 3)
    expected = [
        sum(symbols[start + k] * HASH_MULTIPLIERS[0] ** k for k in range(4)) % 2**64
        for start in starts
    ]
    assert rabin_karp(np.array(symbols, np.uint64), starts, 4).tolist() == expected


def test_chunks_respect_size_limit_except_for_single_oversized_text():
    texts = ["a" * size for size in (10, 5000, 30, 400, 400, 400, 1)]
    chunks = list(iter_chunks([pa.array(texts), pa.array([], pa.string())], 1000))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 1000 for chunk in chunks)
