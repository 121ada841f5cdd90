"""Helpers for wall-clock timestamps formatted as ``MM/dd/yyyy hh:mm:ss AM`` without a time zone.

Values are parsed as ``timestamp_ntz``, so they are unaffected by the session time zone and daylight saving time.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"
_TIME_PATTERN = r"(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _part(column: str, start: int, length: int) -> str:
    """Build SQL for a substring of an ASCII-only string. Slicing bytes avoids scanning for character boundaries."""
    return f"string(substr(binary({column}), {start}, {length}))"


def _iso_date_sql(column: str) -> str:
    return f"concat({_part(column, 7, 4)}, '-', {_part(column, 1, 2)}, '-', {_part(column, 4, 2)})"


def timestamp_sql(column: str) -> str:
    """Build SQL for :func:`parse_timestamp`."""
    hour = f"int({_part(column, 12, 2)}) % 12 + if({_part(column, 21, 1)} IN ('P', 'p'), 12, 0)"
    iso = (
        f"concat({_iso_date_sql(column)}, ' ', string({hour}), {_part(column, 14, 6)})"
    )
    return rf"CASE WHEN {column} RLIKE r'^{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def parse_timestamp(column: str) -> Column:
    """Parse a timestamp string. Returns null unless it matches the fixed-width format and has a valid date."""
    return expr(timestamp_sql(column))


def parse_date(column: str) -> Column:
    """Parse an ``MM/dd/yyyy`` string as a date, with the same strict validation as :func:`parse_timestamp`."""
    return expr(
        rf"CASE WHEN {column} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({_iso_date_sql(column)} AS DATE) END"
    )


def timestamp_to_date(column: str) -> Column:
    """Cast a timestamp to a date."""
    return expr(f"CAST({column} AS DATE)")


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``MM/dd/yyyy hh:mm:ss AM``.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a daylight saving gap.
    """
    fields = (
        f"month({column})",
        f"day({column})",
        f"(hour({column}) + 11) % 12 + 1",
        f"minute({column})",
        f"second({column})",
    )
    month, day, hour, minute, second = (
        f"lpad(string({field}), 2, '0')" for field in fields
    )
    year = f"lpad(string(year({column})), 4, '0')"
    am_pm = f"if(hour({column}) < 12, 'AM', 'PM')"
    return expr(
        f"concat({month}, '/', {day}, '/', {year}, ' ', {hour}, ':', {minute}, ':', {second}, ' ', {am_pm})"
    )


def epoch_seconds(column: str) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return expr(f"CAST({column} - {_EPOCH} AS BIGINT)")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return expr(f"double(CAST({end} - {start} AS DECIMAL(18, 6))) / {SECONDS_PER_HOUR}")


def start_of_day(day: dt.date) -> Column:
    """Return a timestamp literal for midnight at the start of ``day``."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def parse_date_arg(value: str | dt.date) -> dt.date:
    """Parse a job argument given as a date or an ``MM/dd/yyyy`` string. Anything else raises ``ValueError``."""
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(_DATE_PATTERN, value, re.ASCII):
        raise ValueError(f"expected a date as MM/dd/yyyy, got {value!r}")
    return dt.datetime.strptime(value, "%m/%d/%Y").date()
