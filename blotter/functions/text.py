"""String column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, translate, trim


def combine_text(*columns: str | Column) -> Column:
    """Concatenate columns with a single space, skipping nulls. Returns an empty string if all are null."""
    return concat_ws(" ", *columns)


def is_blank(column: str | Column) -> Column:
    """Check whether a string is empty or contains only spaces. Returns null for null input."""
    return trim(column) == ""


def ascii_upper(column: str | Column) -> Column:
    """Uppercase the ASCII letters ``a`` to ``z``, leaving all other characters unchanged."""
    return translate(column, string.ascii_lowercase, string.ascii_uppercase)
