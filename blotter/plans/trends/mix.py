"""Distribution of incident types and arrests by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
)

from blotter.functions.aggregates import sum_columns
from blotter.operators.filters import filter_valid_labels
from blotter.operators.incidents import count_incidents, count_with_arrests, with_year
from blotter.operators.joins import lookup_join
from blotter.operators.kmeans import kmeans
from blotter.operators.ordered import WHOLE_TABLE
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table
from blotter.workspace import materialize, materialize_with_totals

# K-means tolerance. At convergence, no zone is closer to another centroid than to its own by more than twice this.
_PROFILE_TOLERANCE = 0.0005


def build_zone_type_year_cube(incidents: DataFrame) -> DataFrame:
    """Build a cube of incident, arrest and distinct case counts by zone, type and year, with all subtotals.

    ``totalled`` is the grouping ID bitmask of rolled-up dimensions (zone = 4, type = 2, year = 1). Most cases fall
    in one cell and are additive; only multi-cell cases need a distinct count across the eight grouping sets.
    """
    dimensions = ["zip_code", "primary_type", "occurred_year"]
    case_counts = materialize(
        count_with_arrests(with_year(incidents), *dimensions, "case_number")
    )
    multi_cell_cases = case_counts.groupBy("case_number").count().where("count > 1")
    multi_cell_lookup = multi_cell_cases.select(
        "case_number", col("case_number").alias("spanning_case")
    )
    flagged_df = lookup_join(case_counts, multi_cell_lookup, ["case_number"], "left")
    single_cell_count = (count("case_number") - count("spanning_case")).alias(
        "single_cases"
    )
    partial_counts = flagged_df.groupBy(*dimensions, "spanning_case").agg(
        *sum_columns("incidents", "arrests"), single_cell_count
    )
    cube = partial_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled"),
        *sum_columns("incidents", "arrests"),
        (F.sum("single_cases") + count_distinct("spanning_case")).alias("cases"),
    )
    return cube.select("totalled", *dimensions, "incidents", "arrests", "cases")


def get_top_types_per_zone(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each zone's most frequent types with their zone share and location quotient (zone / global share)."""
    counts = materialize(
        count_incidents(
            incidents.where("primary_type IS NOT NULL"), "zip_code", "primary_type"
        )
    )
    type_rank = row_number().over(
        Window.partitionBy("zip_code").orderBy(desc("incidents"), "primary_type")
    )
    top_types = counts.withColumn("type_rank", type_rank).where(
        col("type_rank") <= top_n
    )
    zone_totals = counts.groupBy("zip_code").agg(F.sum("incidents").alias("in_zone"))
    type_totals = counts.groupBy("primary_type").agg(
        F.sum("incidents").alias("of_type")
    )
    joined_df = lookup_join(
        top_types.join(zone_totals, "zip_code"), type_totals, ["primary_type"]
    )
    return with_totals(joined_df, counts, total=F.sum("incidents")).selectExpr(
        "zip_code",
        "type_rank",
        "primary_type",
        "incidents",
        "incidents / in_zone AS zone_share",
        "incidents / in_zone / (of_type / total) AS location_quotient",
    )


def compute_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Compare each zone's actual arrests with those expected from the global arrest rate of each incident type."""
    # Wrap the join key in a struct to make the join null-safe.
    type_key = struct("primary_type").alias("type")
    counts = materialize(
        count_with_arrests(filter_valid_labels(incidents), "zip_code", type_key)
    )
    arrest_rate = F.sum("arrests") / F.sum("incidents")
    counts_with_rates = lookup_join(
        counts, counts.groupBy("type").agg(arrest_rate.alias("type_rate")), ["type"]
    )
    zone_stats = counts_with_rates.groupBy("zip_code").agg(
        *sum_columns("incidents", "arrests"),
        arrest_rate.alias("arrest_rate"),
        F.sum(col("incidents") * col("type_rate")).alias("expected_arrests"),
    )
    return zone_stats.withColumn("ratio", try_divide("arrests", "expected_arrests"))


def cluster_zone_profiles(
    incidents: DataFrame, num_clusters: int = 5, min_incidents: int = 10
) -> DataFrame:
    """Cluster zones by their incident type shares using k-means.

    Each cluster is labelled with its lowest ZIP code. ``distance`` is from the zone's share vector to its centroid.
    """
    profiles = materialize(
        _compute_type_shares(incidents).where(col("incidents") >= min_incidents)
    )
    points = profiles.groupBy("vector").agg(
        count("*").alias("weight"), F.min("zip_code").alias("least_zone")
    )
    clustered_df = kmeans(points, [], num_clusters, _PROFILE_TOLERANCE)
    cluster_labels = broadcast(
        clustered_df.groupBy("cluster").agg(F.min("least_zone").alias("profile_group"))
    )
    labelled_df = clustered_df.join(cluster_labels, "cluster")
    assignments = labelled_df.select(
        "vector", "profile_group", col("distance_to_mean").alias("distance")
    )
    return lookup_join(profiles, assignments, ["vector"]).drop("vector")


def run_zone_type_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and build the zone, type and year cube."""
    return build_zone_type_year_cube(load_table(spark, data_dir, "incidents"))


def run_top_types_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and return the five most frequent types per zone."""
    return get_top_types_per_zone(load_table(spark, data_dir, "incidents"))


def run_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and compute actual and expected arrests per zone."""
    return compute_arrest_rates(load_table(spark, data_dir, "incidents"))


def run_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and group zones with at least ten incidents into five clusters."""
    return cluster_zone_profiles(load_table(spark, data_dir, "incidents"))


def _compute_type_shares(incidents: DataFrame) -> DataFrame:
    """Compute each zone's ``incidents`` count and ``vector`` of type shares, ordered by type. Ignores null types."""
    counts = materialize(
        count_incidents(
            incidents.where("primary_type IS NOT NULL"), "zip_code", "primary_type"
        )
    )
    types = counts.select("primary_type").distinct()
    indexed_types = WHOLE_TABLE.with_running_totals(
        types, ["primary_type"], axis=lit(1)
    )
    axis_lookup, totals = materialize_with_totals(indexed_types, types=count("*"))
    counts_by_axis = map_from_entries(collect_list(struct("axis", "incidents"))).alias(
        "by_axis"
    )
    zone_counts = (
        lookup_join(counts, axis_lookup, ["primary_type"])
        .groupBy("zip_code")
        .agg(*sum_columns("incidents"), counts_by_axis)
    )
    shares_expr = f"transform(sequence(1L, {totals['types']}L), axis -> coalesce(by_axis[axis], 0) / incidents) AS vector"
    return zone_counts.selectExpr("zip_code", "incidents", shares_expr)
