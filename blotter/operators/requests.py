"""Parsing and indexing of report requests, each with a bounding box and a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from blotter.functions.casts import is_finite
from blotter.functions.times import parse_date
from blotter.operators.grid import BOX_COLUMNS, BoxIndex
from blotter.operators.projection import with_computed_columns


def read_requests(requests: DataFrame) -> DataFrame:
    """Add the dates ``start_on`` and ``end_on``, their midnight timestamps ``start_at`` and ``end_at``, and ``is_valid``.

    A request is valid if both dates parse and all bounds are finite, even if a range is inverted.
    """
    parsed = with_computed_columns(
        requests, start_on=parse_date("start_date"), end_on=parse_date("end_date")
    )
    timestamps = {
        f"{bound}_at": col(f"{bound}_on").cast("timestamp_ntz")
        for bound in ("start", "end")
    }
    is_valid = (
        col("start_on").isNotNull()
        & col("end_on").isNotNull()
        & is_finite(*BOX_COLUMNS)
    )
    return parsed.withColumns({**timestamps, "is_valid": is_valid})


class RequestIndex:
    """A grid index of valid requests, so that each incident is compared only with nearby bounding boxes."""

    def __init__(self, requests: DataFrame):
        valid_requests = read_requests(requests).where("is_valid")
        self._boxes = BoxIndex.build(
            valid_requests.selectExpr("request_id", "start_at", "end_at", *BOX_COLUMNS)
        )

    def match(self, incidents: DataFrame) -> DataFrame:
        """Return one row per incident and ``request_id`` whose bounding box and time range contain the incident."""
        matches = self._boxes.join(
            incidents, expr("occurred_at >= start_at AND occurred_at <= end_at")
        )
        return matches.drop("start_at", "end_at", *BOX_COLUMNS)
