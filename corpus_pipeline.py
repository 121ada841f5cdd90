"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages except the last only filter rows and preserve every column, regardless of its name. Texts are
never truncated, any column may contain nulls, and every stage accepts empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import (
    decontamination,
    exact_dedup,
    piece_encoding,
    quality,
    simhash_dedup,
)
from blotter.llm.piece_model import PieceModel
from blotter.session import build_session
from blotter.sources.parquet import create_table, load_table
from blotter.workspace import scratch_path

# By the last stage the executors' heaps have grown to their full size, which leaves little memory for Python.
_ENCODING_CHUNK_BYTES = 512 << 10


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on the labels. Null and blank texts score worst."""
    return quality.drop_low_quality_texts(
        docs, quality.fit_on_labels(spark, sf_dir), quality.CLEAN
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace. Keep one row: the longest text, then the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per SimHash cluster (three-word shingles, Hamming distance <= 2)."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item or a long excerpt of one, even if edited. Keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its highest-scoring subword segmentations. Null and empty texts produce no tokens.

    Existing columns named ``ids``, ``score``, ``alternatives`` or ``round_trip`` are overwritten.
    """
    return piece_encoding.encode_pieces(
        docs, PieceModel.load(), chunk_bytes=_ENCODING_CHUNK_BYTES
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory for the next stage to read."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = create_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds each input table as NAME.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    given = parser.parse_args()
    create_table(run(build_session("corpus pipeline"), given.tables), given.output)
