"""Safe casts from raw strings to numbers. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PART_PATTERN = r"^ *([+-]?\d++)(?:\.\d*+)? *\z"


def is_finite(*columns: str) -> Column:
    """Check that none of the given double columns is null, NaN or infinite."""
    condition = " AND ".join(
        f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in columns
    )
    return expr(condition)


def parse_decimal(column: str) -> Column:
    """Parse a decimal string as a finite double. A sign, an exponent and surrounding spaces are allowed."""
    parsed = f"try_cast({column} AS DOUBLE)"
    return expr(
        f"CASE WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' AND abs({parsed}) < double('inf') THEN {parsed} END"
    )


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse an optionally signed numeric string as the integer type ``data_type``, truncating any fraction.

    There is no intermediate cast to double, so 64-bit IDs stay exact. Exponents and overflow return null.
    """
    return expr(
        f"try_cast(nullif(regexp_extract({column}, r'{_INTEGER_PART_PATTERN}'), '') AS {data_type})"
    )


def lenient_cast(column: str, data_type: str) -> Column:
    """Cast a string column to ``string``, ``double``, ``int`` or ``bigint``. Unparseable values become null."""
    if data_type == "string":
        return expr(column)
    if data_type == "double":
        return parse_decimal(column)
    if data_type in ("int", "bigint"):
        return parse_integer(column, data_type)
    raise ValueError(f"no lenient cast from text to {data_type}")
