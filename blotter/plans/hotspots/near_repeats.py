"""Near-repeat analysis of same-type incidents that are close in space and time.

These jobs never enumerate incident pairs. Rows are pre-aggregated by location and day (or week) before the
distance join, so a location with a million incidents produces no more join pairs than one with a single
incident per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct, try_divide

from blotter.functions.aggregates import sum_where
from blotter.functions.sphere import is_valid_lon_lat
from blotter.functions.times import SECONDS_PER_DAY, epoch_seconds
from blotter.operators.components import connected_components_with_size
from blotter.operators.incidents import (
    TILED_CELL_COLUMNS,
    count_incidents,
    filter_valid_timestamps,
    explode_neighbours_for_grouping,
    with_grid_cell,
)
from blotter.operators.joins import lookup_join
from blotter.operators.linkage import ProximityRule
from blotter.operators.pair_counts import count_pairs
from blotter.sources.parquet import load_table
from blotter.workspace import materialize


def build_near_repeat_table(
    incidents: DataFrame,
    distance_bands: Sequence[int] = (100, 200, 400),
    day_bands: Sequence[int] = (1, 3, 7, 14),
) -> DataFrame:
    """Build a Knox table of same-type incident pair counts by distance (metres) and time (days) band.

    Bands are ascending upper bounds; distance band 0 means identical coordinates. Pairs that share an id are
    excluded by counting all pairs and then subtracting the pairs within each id.
    """
    events = materialize(_prepare_events(incidents).distinct())
    duplicate_ids = (
        events.groupBy("id", "primary_type").count().where("count > 1").drop("count")
    )
    all_events = events.selectExpr("*", "1 AS sign", "0L AS scope")
    duplicate_events = lookup_join(
        events, duplicate_ids, ["id", "primary_type"]
    ).selectExpr("*", "-1 AS sign", "id AS scope")

    pair_counts = count_pairs(
        all_events.unionByName(duplicate_events),
        ["primary_type", "sign", "scope"],
        distance_bands,
        day_bands,
    )
    knox_table = pair_counts.groupBy("primary_type", "distance_band", "day_band").agg(
        expr("sum(sign * pairs) AS pairs")
    )
    return knox_table.where("pairs > 0")


def compute_near_repeat_ratios(
    incidents: DataFrame, cells_per_degree: int = 1000, days: int = 7
) -> DataFrame:
    """Compute the observed-to-expected ratio of incident pairs close in both space and time, per type (Knox, 1964).

    A pair is close if it is in the same or adjacent grid cells and within ``days`` calendar days. ``expected``
    assumes that location and time are independent, so a ``ratio`` well above 1 indicates space-time clustering.
    Rows are deduplicated by id and type, keeping the earliest. Pair counts use doubles to avoid 64-bit overflow.
    """
    earliest_events = (
        _prepare_events(incidents)
        .groupBy("id", "primary_type")
        .agg(F.min(struct("second", "x", "y")).alias("first"))
    )
    gridded_events = with_grid_cell(
        earliest_events.select("primary_type", "first.*"), cells_per_degree
    )
    day = floor(col("second") / SECONDS_PER_DAY).alias("day")
    counts = materialize(
        count_incidents(gridded_events, "primary_type", "cell_x", "cell_y", day)
    )

    def sum_pairs(neighbour_count_col: str) -> Column:
        # Subtract 1 to exclude self-pairs, and halve because each pair is counted twice.
        return F.sum(col("own").cast("double") * (col(neighbour_count_col) - 1)) / 2

    cell_keys = ["primary_type", *TILED_CELL_COLUMNS]
    own_count = sum_where(col("is_own"), "incidents").alias("own")
    nearby_sum = F.sum("nearby")
    neighbourhood_counts = (
        explode_neighbours_for_grouping(counts, "primary_type")
        .groupBy(*cell_keys, "day")
        .agg(own_count, F.sum("incidents").alias("nearby"))
    )
    cell_window = Window.partitionBy(*cell_keys).orderBy("day")
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_counts = neighbourhood_counts.withColumns(
        {
            "ever": nearby_sum.over(unbounded_window),
            "soon": nearby_sum.over(cell_window.rangeBetween(-days, days)),
        }
    )
    spatial_pairs = windowed_counts.groupBy("primary_type").agg(
        sum_pairs("ever").alias("close_in_space"),
        sum_pairs("soon").alias("close_in_both"),
    )

    daily_counts = counts.groupBy("primary_type", "day").agg(
        F.sum("incidents").alias("own")
    )
    rolling_total = F.sum("own").over(
        Window.partitionBy("primary_type").orderBy("day").rangeBetween(-days, days)
    )
    grouped_by_type = daily_counts.withColumn("soon", rolling_total).groupBy(
        "primary_type"
    )
    temporal_pairs = grouped_by_type.agg(
        F.sum("own").alias("incidents"), sum_pairs("soon").alias("close_in_time")
    )

    expected = expr(
        "try_divide(close_in_space * close_in_time, incidents / 2 * (incidents - 1))"
    )
    ratio = try_divide("close_in_both", expected)
    return temporal_pairs.join(spatial_pairs, "primary_type").withColumns(
        {"expected": expected, "ratio": ratio}
    )


def find_near_repeat_chains(
    incidents: DataFrame, radius_m: float = 200, days: int = 7
) -> DataFrame:
    """Find chains (connected components) of same-type incidents, linking those within ``radius_m`` and ``days``.

    Returns one row per linked id, with the minimum id and the size of its chain.
    """
    period_seconds = days * SECONDS_PER_DAY
    events = _prepare_events(incidents).selectExpr(
        "*", f"floor(second / {period_seconds}) AS period"
    )
    keys = ["primary_type", "x", "y", "period"]
    # Incidents that share a location and period are all linked, so collapse them into one ``node``, their minimum id.
    agg_exprs = (
        "min(id) AS node",
        "max(id) AS last_id",
        "min(second) AS first",
        "max(second) AS last",
    )
    nodes = materialize(events.groupBy(*keys).agg(*map(expr, agg_exprs)))
    intra_node_edges = lookup_join(
        events, nodes.where("node < last_id").select(*keys, "node"), keys
    ).select("node", "id")
    inter_node_edges = ProximityRule(radius_m, ["primary_type"], period_seconds).links(
        nodes.drop("last_id")
    )
    return connected_components_with_size(
        inter_node_edges.union(intra_node_edges).where("a != b")
    ).toDF("id", "chain_id", "chain_size")


def run_near_repeat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the near-repeat table for all incidents."""
    return build_near_repeat_table(load_table(spark, data_dir, "incidents"))


def run_near_repeat_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute near-repeat ratios for all incident types."""
    return compute_near_repeat_ratios(load_table(spark, data_dir, "incidents"))


def run_near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-repeat chains across all incidents."""
    return find_near_repeat_chains(load_table(spark, data_dir, "incidents"))


def _prepare_events(incidents: DataFrame) -> DataFrame:
    valid_incidents = filter_valid_timestamps(
        incidents.where(is_valid_lon_lat()).where(
            "id IS NOT NULL AND primary_type IS NOT NULL"
        )
    )
    return valid_incidents.select(
        "id", "primary_type", "x", "y", epoch_seconds("occurred_at").alias("second")
    )
