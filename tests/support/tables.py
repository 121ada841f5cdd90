"""Helpers for reading input tables without Spark, building small DataFrames, and comparing results."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Tables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, directory: Path):
        self.path = str(directory)
        self.db = duckdb.connect()
        for file in directory.glob("*.parquet"):
            self.db.sql(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}', can_have_nan = true)"
            )

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        ]

    def dated_incidents(self):
        """Return incidents with a parseable timestamp, adding the parsed value as ``at``."""
        parsed = (
            SimpleNamespace(**vars(row), at=parse_time_or_none(row.date_text))
            for row in self.rows("incidents")
        )
        return [row for row in parsed if row.at]

    def query(self, sql):
        return self.db.sql(sql).fetchall()


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def parse_time_or_none(text):
    if text is None or not re.fullmatch(
        r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AP]M", text, re.I | re.A
    ):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match, ignoring order and floating-point rounding."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        Counter(
            tuple("NaN" if value != value else value for value in row) for row in rows
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted((left - right).elements(), key=_sort_key)
        for left, right in ((actual, expected), (expected, actual))
    )
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        float(f"{value:.12g}") for value in row if isinstance(value, float)
    ]


def _is_close(a, b):
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    )
