"""Public incident listing with locations masked so that no point identifies a single address.

Addresses are sorted along a space-filling curve and split into consecutive groups, and all incidents in a group are
published at one point (spatial k-anonymity, after Kalnis et al., 2007). Unlike random noise, this masking can't be
reversed by averaging many incidents at the same address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, lit, median, trunc

from blotter.functions.sphere import great_circle_m, z_order
from blotter.functions.times import timestamp_to_date
from blotter.operators.incidents import aggregate_by_location, with_timestamp
from blotter.operators.joins import lookup_join
from blotter.operators.ordered import WHOLE_TABLE
from blotter.sources.parquet import load_table
from blotter.workspace import materialize_with_totals


def mask_incidents(
    incidents: DataFrame, min_addresses: int = 8, max_shift_m: int = 5000
) -> DataFrame:
    """Return each incident's month, type, arrest flag and a masked point shared by at least ``min_addresses`` addresses.

    The point is the group's median, ``addresses`` its size and ``within_m`` its radius, rounded up to a multiple of 100 m.
    These columns are null if the radius exceeds ``max_shift_m``, as happens where the curve jumps between towns.
    They are also null for invalid coordinates or if the table has too few addresses. Combining listings built from
    different tables may reveal more than either does alone.
    """
    masked_points = _compute_masked_points(incidents, min_addresses).where(
        col("stand_in.within_m") <= max_shift_m
    )
    joined = lookup_join(with_timestamp(incidents), masked_points, ["x", "y"], "left")
    month = trunc(timestamp_to_date("occurred_at"), "month")
    return joined.select(
        month.alias("month_start"), "primary_type", "arrest", "stand_in.*"
    )


def run_masked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the masked public listing from the incidents table."""
    return mask_incidents(load_table(spark, data_dir, "incidents"))


def _compute_masked_points(incidents: DataFrame, min_addresses: int) -> DataFrame:
    """Map each address to its group's masked point (``stand_in``). The last group includes the remainder."""
    addresses = aggregate_by_location(incidents).select(
        "x", "y", z_order().alias("place")
    )
    ranked = WHOLE_TABLE.with_running_totals(
        addresses, ["place", "x", "y"], rank=lit(1)
    )
    ranked, totals = materialize_with_totals(ranked, addresses=count("*"))
    last_group_id = totals["addresses"] // min_addresses - 1
    group_members = ranked.withColumn(
        "run", least(floor((col("rank") - 1) / min_addresses), lit(last_group_id))
    )
    group_window = Window.partitionBy("run")
    with_medians = group_members.withColumns(
        {f"mid_{axis}": median(axis).over(group_window) for axis in "xy"}
    )
    radius_m = 100 * ceil(
        F.max(great_circle_m("x", "y", "mid_x", "mid_y")).over(group_window) / 100
    )
    with_group_stats = with_medians.withColumns(
        {"addresses": count("*").over(group_window), "within_m": radius_m}
    )
    masked_point_sql = "struct(mid_x AS x, mid_y AS y, addresses, within_m) AS stand_in"
    return with_group_stats.where(col("addresses") >= min_addresses).selectExpr(
        "x", "y", masked_point_sql
    )
