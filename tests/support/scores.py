"""Reference tokenization, hashing, metrics and baselines for testing the classifier."""

import re
import struct
from collections import Counter
from statistics import fmean

import numpy as np

from tests.support.tables import group_rows


def tokens(row):
    text = " ".join(
        part for part in (row.primary_type, row.description) if part is not None
    ).lower()
    terms = re.split(r"[ \t\n\x0b\f\r]", text)
    while text and terms and not terms[-1]:
        terms.pop()
    return terms


def murmur3(data, seed=42):
    """Return the signed 32-bit x86 MurmurHash3 of ``data``."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    def scramble(word):
        return rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593 % 2**32

    aligned_length, state = len(data) // 4 * 4, seed
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ scramble(word), 13) * 5 + 0xE6546B64) % 2**32
    state ^= scramble(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def labelled(rows):
    return [row for row in rows if row.arrest in ("true", "false")]


def labels(rows):
    return np.array([row.arrest == "true" for row in rows])


def score_by_type_rate(train, test):
    """Score each test row with the training arrest rate of its primary type, or the overall rate for unseen types."""
    rates = {
        key: labels(rows).mean()
        for key, rows in group_rows(train, lambda row: row.primary_type).items()
    }
    overall_rate = labels(train).mean()
    return np.array([rates.get(row.primary_type, overall_rate) for row in test])


def majority_accuracy(train, test):
    return fmean((score_by_type_rate(train, test) > 0.5) == labels(test))


def roc_auc(scores, true_labels):
    positives, negatives = (
        Counter(
            score
            for score, label in zip(scores, true_labels, strict=True)
            if label == target
        )
        for target in (1, 0)
    )
    negatives_below = concordant_pairs = 0
    for score in sorted(positives | negatives):
        concordant_pairs += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    return concordant_pairs / positives.total() / negatives.total()
