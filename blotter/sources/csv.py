"""CSV reading and writing with RFC 4180 quoting, one record per line.

Spark's built-in CSV reader accepts unclosed quotes, and column pruning affects which records it drops.
This module validates each full line before parsing it, so batch loads, streams and the quarantine all
use the same definition of a malformed record.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    from_csv,
    lit,
    octet_length,
    raise_error,
    sort_array,
    split,
    when,
)

from blotter.functions.text import is_blank
from blotter.operators.projection import quoted, with_computed_columns
from blotter.workspace import materialize

LINE_COLUMN = "line_text"
QUOTE = '"'
BACKSLASH = "\\"


def parse_header(header: str) -> list[str]:
    """Parse a header line into field names."""
    return next(csv.reader([header]), [])


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read plain or compressed text files into a ``line_text`` column. Uncompressed and bzip2 files are splittable."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(f"{LINE_COLUMN} string").text(
        paths, recursiveFileLookup=True
    )


def get_first_line(lines: DataFrame) -> str | None:
    """Return the first line of an arbitrary input file, or ``None`` if all files are empty."""
    row = lines.first()
    return row[LINE_COLUMN] if row else None


def filter_record_lines(lines: DataFrame, header: str) -> DataFrame:
    """Drop blank lines and header lines."""
    return lines.where((col(LINE_COLUMN) != header) & ~is_blank(LINE_COLUMN))


def require_same_field_order(header: str) -> Column:
    """Return a predicate that fails the job on a header with reordered fields and is true for all other lines."""
    line = col(LINE_COLUMN)
    has_same_fields = array_join(sort_array(split(line, ",")), ",") == ",".join(
        sorted(header.split(","))
    )
    is_reordered = (
        (octet_length(line) == len(header.encode()))
        & (line != header)
        & has_same_fields
    )
    error_message = concat(lit("the exports differ in field order: "), line)
    return when(is_reordered, raise_error(error_message)).otherwise(True)


def split_fields(
    lines: DataFrame, field_names: Sequence[str], escape: str = QUOTE
) -> DataFrame:
    """Add ``well_formed`` and a string column per field. Empty fields and all fields of malformed lines are null."""
    record = from_csv(
        LINE_COLUMN,
        ", ".join(f"{quoted(name)} string" for name in field_names),
        {"escape": escape},
    )
    parsed_df = with_computed_columns(
        lines, _record=when(_has_field_count(len(field_names), escape), record)
    )
    return parsed_df.selectExpr(
        "*", "_record IS NOT NULL AS well_formed", "_record.*"
    ).drop("_record")


def parse_records(lines: DataFrame, header: str, escape: str = QUOTE) -> DataFrame:
    """Parse ``lines`` into string columns named by ``header``, dropping malformed records."""
    parsed_df = split_fields(
        filter_record_lines(lines, header), parse_header(header), escape
    )
    return parsed_df.where("well_formed").drop(LINE_COLUMN, "well_formed")


def csv_scan(
    spark: SparkSession, path: str, header: str | None = None, escape: str = QUOTE
) -> DataFrame:
    """Read CSV files with a common header into string columns, dropping malformed records.

    ``header`` defaults to the first line of the input. ``escape`` is the escape character for quotes in quoted fields.
    """
    lines = read_lines(spark, path)
    header = header or get_first_line(lines)
    if not header:
        raise ValueError(f"no CSV header found in {path}")
    return parse_records(lines, header, escape)


def csv_sink(
    df: DataFrame, path: str, single_file: bool = True, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as CSV to the directory ``path``, overwriting by default, and return the written rows.

    ``single_file`` produces one file regardless of size: rows are materialized in parallel, then written by one task.
    Otherwise each task writes its own file. Every file has a header, even if the result is empty.
    """
    output_df = df
    if single_file:
        df = materialize(df)
        output_df = df.coalesce(1)
    output_df.write.csv(
        path,
        mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`csv_sink`, including multiline values. Empty strings are read as null."""
    return spark.read.csv(path, schema=schema, header=True, escape='"', multiLine=True)


def _has_field_count(count: int, escape: str) -> Column:
    """Check that a line has exactly ``count`` correctly quoted fields. Lines without quotes only need a comma count."""
    escape_pattern = re.escape(escape)
    content_pattern = (
        '[^"]++|""' if escape == QUOTE else f'[^"{escape_pattern}]++|{escape_pattern}.'
    )
    field_pattern = f'(?:"(?:{content_pattern})*+"|[^",]*+)'
    return expr(
        rf"""if(contains({LINE_COLUMN}, '"'),
            {LINE_COLUMN} RLIKE r'^{field_pattern}(?:,{field_pattern}){{{count - 1}}}\z',
            octet_length({LINE_COLUMN}) - octet_length(replace({LINE_COLUMN}, ',')) = {count - 1})"""
    )
