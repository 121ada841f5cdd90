"""Proximity analysis of incidents around bars, schools, stations and other premises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)

from blotter.functions.aggregates import sum_where, sum_columns
from blotter.functions.sphere import is_valid_lon_lat
from blotter.operators.incidents import (
    TILED_CELL_COLUMNS,
    count_incidents,
    explode_neighbours_for_grouping,
    aggregate_by_location,
    with_grid_cell,
)
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import find_nearest_neighbours
from blotter.operators.proximity import PointIndex, within_distance_sql
from blotter.sources.parquet import load_tables
from blotter.workspace import materialize

PUBLIC_KINDS = ("bar", "school", "station")


def count_incidents_near_premises(
    incidents: DataFrame, premises: DataFrame, inner_m: int = 50, outer_m: int = 200
) -> DataFrame:
    """Count incidents within both radii, and arrests within the outer one, per premises with valid entrance coordinates."""
    valid_premises = premises.where(is_valid_lon_lat()).select(
        "premises_id", "kind", "x", "y"
    )
    matches = PointIndex.build(
        valid_premises.select("x", "y").distinct(), outer_m
    ).search(aggregate_by_location(incidents))
    counts = matches.groupBy(col("near_x").alias("x"), col("near_y").alias("y")).agg(
        sum_where(expr(within_distance_sql(inner_m)), "incidents").alias(
            f"within_{inner_m}"
        ),
        F.sum("incidents").alias(f"within_{outer_m}"),
        F.sum("arrests").alias(f"arrests_{outer_m}"),
    )
    return (
        lookup_join(valid_premises, counts, ["x", "y"], "left").drop("x", "y").fillna(0)
    )


def find_nearest_premises(
    incidents: DataFrame,
    premises: DataFrame,
    kinds: Sequence[str] = PUBLIC_KINDS,
    k: int = 3,
) -> DataFrame:
    """Find the ``k`` nearest premises of the given kinds for each incident location, with no distance limit."""
    candidates = premises.where(is_valid_lon_lat() & col("kind").isin(*kinds)).select(
        "premises_id", "kind", "x", "y"
    )
    nearest = find_nearest_neighbours(
        aggregate_by_location(incidents).drop("arrests"), candidates, k, "premises_id"
    )
    return nearest.selectExpr(
        "x",
        "y",
        "nearness",
        "near_premises_id AS premises_id",
        "near_kind AS kind",
        "distance_m",
        "incidents",
    )


def compute_premises_risk_ratios(
    incidents: DataFrame,
    premises: DataFrame,
    kinds: Sequence[str] = PUBLIC_KINDS,
    cells_per_degree: int = 1000,
) -> DataFrame:
    """Compute the incident rate ratio of grid cells at or adjacent to each kind of premises versus other cells.

    Kinds such as bars and stations are often co-located, so cells are stratified by the other ``kinds`` nearby and
    the strata are pooled into ``risk_ratio`` (Mantel and Haenszel, 1959). Only built-up cells, meaning those with
    premises of any kind nearby, are included. ``cells`` and ``incidents`` are totals for the cells near each kind.
    """
    cell_keys = ["cell_x", "cell_y"]
    neighbour_cells = explode_neighbours_for_grouping(
        materialize(
            with_grid_cell(premises, cells_per_degree)
            .select(*cell_keys, "kind")
            .distinct()
        )
    )
    selected_kind = when(col("kind").isin(*kinds), col("kind"))
    built_up_cells = neighbour_cells.groupBy(*TILED_CELL_COLUMNS).agg(
        sort_array(collect_set(selected_kind)).alias("nearby")
    )
    cell_counts = built_up_cells.join(
        count_incidents(with_grid_cell(incidents, cells_per_degree), *cell_keys),
        cell_keys,
        "left",
    ).fillna(0)
    totals_by_kind_set = cell_counts.groupBy("nearby").agg(
        count("*").alias("cells"), *sum_columns("incidents")
    )

    is_near = array_contains("nearby", col("kind"))
    exposure_aggs = (
        sum_where(condition, metric).alias(f"{prefix}_{metric}")
        for prefix, condition in (("near", is_near), ("far", ~is_near))
        for metric in ("cells", "incidents")
    )
    exploded_kinds = totals_by_kind_set.withColumn("kind", explode(lit(list(kinds))))
    strata = exploded_kinds.groupBy("kind", array_remove("nearby", col("kind"))).agg(
        *exposure_aggs
    )
    near_rate = expr("sum(near_incidents / (near_cells + far_cells) * far_cells)")
    far_rate = expr("sum(far_incidents / (near_cells + far_cells) * near_cells)")
    return strata.groupBy("kind").agg(
        F.sum("near_cells").alias("cells"),
        F.sum("near_incidents").alias("incidents"),
        try_divide(near_rate, far_rate).alias("risk_ratio"),
    )


def run_premises_radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents within 50 and 200 metres of each premises."""
    return count_incidents_near_premises(
        *load_tables(spark, data_dir, "incidents", "premises")
    )


def run_nearest_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest bars, schools or stations for each incident location."""
    return find_nearest_premises(*load_tables(spark, data_dir, "incidents", "premises"))


def run_premises_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk ratios for bars, schools and stations."""
    return compute_premises_risk_ratios(
        *load_tables(spark, data_dir, "incidents", "premises")
    )
