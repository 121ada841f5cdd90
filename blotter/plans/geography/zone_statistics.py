"""Zone counts relative to population, area, neighbours and wards, since raw counts are misleading on a map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
)

from blotter.functions import geometry
from blotter.functions.aggregates import sum_columns
from blotter.functions.sphere import area_km2
from blotter.operators.borders import symmetrize_pairs, find_shared_borders
from blotter.operators.incidents import count_incidents
from blotter.operators.ordered import WHOLE_TABLE
from blotter.operators.overlay import compute_overlap_areas
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table, load_tables
from blotter.workspace import materialize, materialize_with_totals


def classify_zone_rates(
    incidents: DataFrame, zones: DataFrame, num_classes: int = 5
) -> DataFrame:
    """Compute each ZIP code's incidents per 1,000 residents and per square kilometre, and its choropleth class.

    Positive per-capita rates are binned into ``num_classes`` quantile classes numbered from 1, with ties in the
    same class. All other ZIP codes get class 0.
    """
    zip_totals = zones.groupBy(col("zcta5ce10").alias("zip_code")).agg(
        F.sum("population").alias("population"), F.sum(area_km2()).alias("area_km2")
    )
    zip_counts = zip_totals.join(
        count_incidents(incidents, "zip_code"), "zip_code", "left"
    ).fillna({"incidents": 0})
    rates = zip_counts.selectExpr(
        "zip_code",
        "incidents",
        "population",
        "area_km2",
        "if(population > 0, 1000 * incidents / population, NULL) AS per_1000",
        "if(area_km2 > 0, incidents / area_km2, NULL) AS per_km2",
    )
    rates, totals = materialize_with_totals(rates, rated=expr("count_if(per_1000 > 0)"))
    rate_counts = rates.where("per_1000 > 0").groupBy("per_1000").count()
    cumulative_counts = WHOLE_TABLE.with_running_totals(
        rate_counts, ["per_1000"], up_to=col("count")
    )
    rate_class = f"int(coalesce(1 + {int(num_classes)} * (up_to - count) div {max(totals['rated'], 1)}, 0)) AS rate_class"
    return rates.join(cumulative_counts, "per_1000", "left").selectExpr(
        *rates.columns, rate_class
    )


def compute_smoothed_zone_rates(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute rates per 1,000 residents, shrinking noisy small-population rates towards the overall rate.

    Return one row per ZIP code with incidents and residents. ``own_weight`` is the weight of its observed rate in
    the empirical Bayes estimator of Marshall (1991). Without smoothing, the least populated zones dominate both
    ends of a map's colour scale.
    """
    residents = (
        zones.groupBy(col("zcta5ce10").alias("zip_code"))
        .agg(*sum_columns("population"))
        .where("population > 0")
    )
    zip_counts = count_incidents(incidents, "zip_code").join(residents, "zip_code")
    rates = materialize(
        zip_counts.withColumn("rate", col("incidents") / col("population"))
    )
    rate = col("rate")
    population = col("population")
    overall_rate = F.sum("incidents") / F.sum(population)
    # Estimate the variance of the true rates as the observed variance minus the expected sampling variance.
    variance = (
        F.sum(population * rate**2) / F.sum(population)
        - overall_rate**2
        - overall_rate / avg(population)
    )
    with_prior = with_totals(
        rates, rates, overall=overall_rate, variance=greatest(variance, lit(0.0))
    )
    return with_prior.withColumn(
        "own_weight", expr("variance / (variance + overall / population)")
    ).selectExpr(
        *zip_counts.columns,
        "1000 * rate AS per_1000",
        "own_weight",
        "1000 * (overall + own_weight * (rate - overall)) AS smoothed_per_1000",
    )


def find_adjacent_zones(zones: DataFrame) -> DataFrame:
    """Return the pairs of zone records that share a vertex, with the length of their shared border."""
    return find_shared_borders(zones, "zone_id").withColumnsRenamed(
        {"a": "zone_a", "b": "zone_b"}
    )


def compute_zone_autocorrelation(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute local Moran's I (Anselin, 1995) for each ZIP code with incidents.

    The two letters of ``pattern`` show whether the ZIP code's count and its neighbours' average are above the mean
    count (``H``) or not (``L``). ``HH`` is part of a high-count cluster and ``HL`` is a high-count spatial outlier.
    """
    shapes = zones.selectExpr("zcta5ce10 AS zip_code", "rings")
    matched_counts = count_incidents(incidents, "zip_code").join(
        shapes, "zip_code", "left_semi"
    )
    counts, moments = materialize_with_totals(
        matched_counts, mean=avg("incidents"), variance=var_pop("incidents")
    )
    borders = find_shared_borders(
        shapes.join(counts, "zip_code", "left_semi"), "zip_code"
    )
    neighbours = symmetrize_pairs(borders, "own", "zip_code").join(counts, "zip_code")
    neighbour_stats = neighbours.groupBy(col("own").alias("zip_code")).agg(
        count("*").cast("int").alias("neighbours"),
        avg("incidents").alias("neighbour_mean"),
    )
    zone_deviation, neighbour_deviation = (
        col(name) - lit(moments["mean"]) for name in ("incidents", "neighbour_mean")
    )
    labels = [
        when(deviation > 0, "H").when(deviation <= 0, "L")
        for deviation in (zone_deviation, neighbour_deviation)
    ]
    return (
        counts.join(neighbour_stats, "zip_code", "left")
        .fillna({"neighbours": 0})
        .withColumns(
            {
                "local_i": try_divide(
                    zone_deviation * neighbour_deviation, lit(moments["variance"])
                ),
                "pattern": concat(*labels),
            }
        )
    )


def overlay_zones_with_wards(
    incidents: DataFrame, zones: DataFrame, areas: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Intersect zone records with wards and apportion each ZIP code's incidents by overlap area.

    Overlaps below ``min_share`` of the zone record's area are dropped as slivers caused by misaligned borders.
    """
    wards = areas.where("layer = 'ward'")
    overlaps = compute_overlap_areas(zones, "zone_id", wards, "area_id")
    zone_areas = zones.select(
        "zone_id",
        col("zcta5ce10").alias("zip_code"),
        geometry.area().alias("zone_area"),
    )
    zip_areas = zone_areas.groupBy("zip_code").agg(
        F.sum("zone_area").alias("code_area")
    )
    totals = zone_areas.join(
        zip_areas.join(count_incidents(incidents, "zip_code"), "zip_code", "left"),
        "zip_code",
    )
    enriched_overlaps = overlaps.join(totals, "zone_id").join(wards, "area_id")
    shares = enriched_overlaps.selectExpr(
        "zone_id",
        "area_id",
        "zip_code",
        "area_code AS ward",
        "overlap_area",
        "try_divide(overlap_area, zone_area) AS zone_share",
        "try_divide(coalesce(incidents, 0) * overlap_area, code_area) AS apportioned",
    )
    return shares.where(col("zone_share") >= min_share)


def run_zone_rate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident rates and quantile classes for all zones."""
    return classify_zone_rates(*load_tables(spark, data_dir, "incidents", "zones"))


def run_smoothed_zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed rates for all zones with incidents."""
    return compute_smoothed_zone_rates(
        *load_tables(spark, data_dir, "incidents", "zones")
    )


def run_zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of adjacent zones."""
    return find_adjacent_zones(load_table(spark, data_dir, "zones"))


def run_zone_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local spatial autocorrelation of incident counts for each zone."""
    return compute_zone_autocorrelation(
        *load_tables(spark, data_dir, "incidents", "zones")
    )


def run_zone_ward_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion zone incident counts to wards."""
    return overlay_zones_with_wards(
        *load_tables(spark, data_dir, "incidents", "zones", "areas")
    )
