"""Estimate whether an intervention, such as patrols or lighting, reduced or displaced incidents in a bounding box."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, try_divide, when

from blotter.functions.aggregates import sum_where
from blotter.functions.sphere import is_valid_lon_lat
from blotter.functions.times import parse_date_arg, start_of_day
from blotter.operators.filters import BoundingBox, DateRange
from blotter.operators.incidents import filter_by_days
from blotter.plans.reports.ranges import DOWNTOWN_BBOX
from blotter.sources.parquet import load_table


def estimate_intervention_effect(
    incidents: DataFrame,
    bbox: BoundingBox,
    start: str | dt.date,
    days: int = 364,
    buffer: float = 0.01,
) -> DataFrame:
    """Compare incident counts per type in the ``days`` before and from ``start``, in ``bbox`` and its buffer zone.

    The area outside the buffer is the control. ``expected`` is the pre-period count scaled by the type's growth in
    the control area, and ``effect`` is the post-period count minus ``expected``. A decrease in the box offset by an
    increase in the buffer indicates displacement. ``z_score`` standardises the effect using the sampling variance
    of all four counts. All three columns are null if the control area has no pre-period incidents.
    """
    start_date = parse_date_arg(start)
    study_period = DateRange(
        start_date - dt.timedelta(days), start_date + dt.timedelta(days - 1)
    )
    area = (
        when(bbox.holds(), "box")
        .when(bbox.grown(buffer).holds(), "buffer")
        .otherwise("outside")
    )
    is_after = col("occurred_at") >= start_of_day(start_date)
    grouped_by_area = filter_by_days(
        incidents.where(is_valid_lon_lat()), study_period
    ).groupBy("primary_type", area.alias("place"))
    counts = grouped_by_area.agg(
        count_if(~is_after).alias("before"), count_if(is_after).alias("after")
    )

    before = col("before")
    after = col("after")
    is_outside = col("place") == "outside"
    type_window = Window.partitionBy("primary_type")
    control_before = sum_where(is_outside, before).over(type_window)
    control_growth = try_divide(
        sum_where(is_outside, after).over(type_window), control_before
    )
    counts_with_control = counts.withColumns(
        {"growth": control_growth, "control": control_before}
    ).where(~is_outside)
    variance_sql = "after + before * growth * growth + pow(before, 2) * try_divide(growth * (1 + growth), control)"
    return counts_with_control.selectExpr(
        *counts.columns,
        "before * growth AS expected",
        "after - before * growth AS effect",
        f"try_divide(after - before * growth, sqrt({variance_sql})) AS z_score",
    )


def run_intervention_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in downtown incidents from 2017 to 2018."""
    return estimate_intervention_effect(
        load_table(spark, data_dir, "incidents"),
        BoundingBox(*DOWNTOWN_BBOX),
        "01/01/2018",
    )
