"""Exact text deduplication, ignoring whitespace, backed by an extendible hash index. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, sha2

from blotter.llm.frames import PositionalFrame, sanitize_text
from blotter.llm.hash_index import BUCKET_HASHES, HASH_BITS, HashIndex
from blotter.sources.parquet import load_table
from blotter.workspace import scratch_path

_WHITESPACE = " \t\n\x0b\x0c\r"

EXACT_DEDUP_SQL = r"""
WITH squeezed AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(normalised) AS text_sha256
FROM squeezed WINDOW best AS (PARTITION BY normalised ORDER BY size DESC, doc_id NULLS LAST)
"""


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace from ``text``. Literal replacement works on bytes, avoiding the decoding a regex needs."""
    for character in _WHITESPACE:
        text = replace(text, lit(character))
    return text


def flag_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    index_path: str | None = None,
    bucket_hashes: int = BUCKET_HASHES,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Group rows whose texts are identical after removing whitespace, and select a canonical row for each group.

    Adds ``normalised_text``, ``group_size``, ``kept`` and ``keep_id``, the id of the canonical row. That row has the
    most code points, then the smallest id (nulls last). Remaining ties, including fully identical rows, go to the
    first row read. Null, empty and blank texts form one group, and long texts are compared in full. Existing
    columns with the same names as the added ones are overwritten, and empty input gives empty output.

    The index is written to the new directory ``index_path`` for :func:`drop_indexed_duplicates` to reuse, or to the
    shared scratch directory by default.
    """
    path = index_path or scratch_path(docs.sparkSession, "hash-index")
    frame = PositionalFrame.of_documents(docs, id_column, text_column)
    flagged_df = _with_canonical_ids(frame.rows, path, bucket_hashes, hash_bits)
    added_columns = {name: col(name) for name in ("keep_id", "group_size", "kept")}
    return frame.restore(flagged_df, normalised_text=col("key"), **added_columns)


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the canonical rows selected by :func:`flag_exact_duplicates`, with all columns unchanged."""
    frame = PositionalFrame.of_documents(docs, id_column, text_column)
    flagged_df = _with_canonical_ids(
        frame.rows,
        scratch_path(docs.sparkSession, "hash-index"),
        BUCKET_HASHES,
        HASH_BITS,
    )
    return frame.restore(flagged_df.where("kept"))


def drop_indexed_duplicates(
    docs: DataFrame, index_path: str, text_column: str = "text"
) -> DataFrame:
    """Return the rows of a new batch, unchanged, whose text is not in the index from :func:`flag_exact_duplicates`."""
    frame = PositionalFrame.of(docs, key=remove_whitespace(sanitize_text(text_column)))
    return frame.restore(
        HashIndex.open(docs.sparkSession, index_path)
        .find(frame.rows)
        .where("copies IS NULL")
    )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and whether it is the canonical row."""
    flagged_df = flag_exact_duplicates(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return flagged_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("normalised_text", 256).alias("text_sha256"),
    )


def _with_canonical_ids(
    df: DataFrame, index_path: str, bucket_hashes: int, hash_bits: int
) -> DataFrame:
    sort_key = expr(
        "struct(-char_length(text) AS shortness, id IS NULL AS nameless, id, row)"
    )
    records_df = df.withColumns(
        {"key": remove_whitespace(col("text")), "value": sort_key}
    )
    joined_df = HashIndex.build(
        records_df, index_path, bucket_hashes, hash_bits
    ).find_repeated(records_df)
    return joined_df.selectExpr(
        "*",
        "if(copies IS NULL, id, least.id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "copies IS NULL OR least.row = row AS kept",
    )
