"""Row filters by location, time and label. All compare stored columns with literals to allow predicate pushdown."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from blotter.functions.casts import is_finite
from blotter.functions.times import parse_date_arg, start_of_day


@dataclass(frozen=True)
class DateRange:
    """A range of calendar dates. The range is empty if ``end`` is before ``start``."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> DateRange:
        """Parse two dates in ``MM/dd/yyyy`` format; raise ``ValueError`` if either is invalid."""
        return cls(parse_date_arg(start), parse_date_arg(end))


@dataclass(frozen=True)
class BoundingBox:
    """A rectangle with inclusive bounds. The box is empty if its bounds are inverted."""

    x_min: float
    y_min: float
    x_max: float
    y_max: float

    @classmethod
    def of(cls, *bounds: str | float) -> BoundingBox:
        """Parse four bounds; raise ``ValueError`` unless all are finite numbers."""
        if len(bounds) != 4 or not all(
            bound is not None and math.isfinite(float(bound)) for bound in bounds
        ):
            raise ValueError(
                f"expected x_min, y_min, x_max and y_max as finite numbers, got {bounds}"
            )
        return cls(*map(float, bounds))

    def holds(self, x: str = "x", y: str = "y") -> Column:
        """Return a predicate that is true when the box contains the row's point."""
        return col(x).between(self.x_min, self.x_max) & col(y).between(
            self.y_min, self.y_max
        )

    def grown(self, margin: float) -> BoundingBox:
        """Return the box expanded by ``margin`` on every side."""
        return BoundingBox(
            self.x_min - margin,
            self.y_min - margin,
            self.x_max + margin,
            self.y_max + margin,
        )


def filter_valid_coordinates(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Keep rows where both coordinates are finite numbers."""
    return df.where(is_finite(x, y))


def filter_by_bbox(
    df: DataFrame, bbox: BoundingBox, x: str = "x", y: str = "y"
) -> DataFrame:
    """Keep rows whose point is inside ``bbox``."""
    return df.where(bbox.holds(x, y))


def filter_by_date_range(
    df: DataFrame, date_range: DateRange, time_col: str = "occurred_at"
) -> DataFrame:
    """Keep rows whose timestamp is within ``date_range``, including the whole end date."""
    end_exclusive = start_of_day(date_range.end) + expr("INTERVAL 1 DAY")
    return df.where(
        (col(time_col) >= start_of_day(date_range.start))
        & (col(time_col) < end_exclusive)
    )


def filter_by_timestamp_range(
    df: DataFrame, date_range: DateRange, time_col: str = "occurred_at"
) -> DataFrame:
    """Keep rows whose timestamp is between 00:00 on the start date and 00:00 on the end date, inclusive."""
    return df.where(
        col(time_col).between(
            start_of_day(date_range.start), start_of_day(date_range.end)
        )
    )


def filter_valid_labels(
    df: DataFrame, column: str = "arrest", values: Sequence[str] = ("true", "false")
) -> DataFrame:
    """Keep rows whose label exactly matches one of ``values``."""
    return df.where(col(column).isin(*values))
