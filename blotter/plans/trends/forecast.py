"""One-year-ahead forecast of monthly incident counts per zone.

A forecast is the product of the zone's level, the global growth factor and the month's seasonal share. Most zones
have too few incidents to estimate their own drift or seasonality, so both are shrunk toward the global estimates
unless the zone's counts deviate by more than sampling noise.
"""

from __future__ import annotations

from calendar import isleap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    make_date,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.aggregates import sum_where
from blotter.operators.projection import with_totals
from blotter.plans.trends.periods import count_by_zone_month
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

# Exponential decay factor: the weight of each year relative to the following year.
_DECAY = 0.75

# Lookback period and bounds for annual growth. Growth outside the bounds indicates a coverage change, not a trend.
_GROWTH_YEARS = 4
_SLOWEST_GROWTH, _FASTEST_GROWTH = 0.8, 1.25

# Weights of the global and uniform seasonality priors, as incident pseudo-counts.
_OVERALL_SEASON_WEIGHT = 10_000
_UNIFORM_SEASON_WEIGHT = 600


def forecast_zone_incidents(incidents: DataFrame, year: int) -> DataFrame:
    """Forecast all 12 months of ``year`` for each zone with earlier incidents, using only data before ``year``.

    ``actual`` and ``year_before`` hold the month's observed count and its prior-year count, for comparison.
    """
    zone_history = materialize(_aggregate_zone_history(incidents, year))
    global_aggs = {
        f"all_{name}": F.sum(name) for name in ("ever", "latest", "earlier", "weighted")
    }
    global_aggs["all_seasons"] = array(
        *(F.sum(col("seasons")[month]) for month in range(12))
    )
    season = col("season")
    zone_months = with_totals(zone_history, zone_history, **global_aggs).withColumn(
        "season", explode(lit(list(range(12))))
    )
    return zone_months.select(
        "zip_code",
        make_date(lit(year), season + 1, lit(1)).alias("month_start"),
        (_level() * _annual_growth_factor() * _seasonal_share(year)).alias("forecast"),
        col("actual")[season].alias("actual"),
        col("year_before")[season].alias("year_before"),
    )


def run_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and forecast 2020 for all zones."""
    return forecast_zone_incidents(load_table(spark, data_dir, "incidents"), 2020)


def _level() -> Column:
    """Estimate a zone's level as its historical share of the latest year's total, plus drift beyond sampling noise."""
    expected = zeroifnull(
        try_divide(col("all_latest") * col("weighted"), "all_weighted")
    )
    drift = col("latest") - expected
    return expected + drift * greatest(lit(0), 1 - try_divide(2 * expected, drift**2))


def _annual_growth_factor() -> Column:
    """Return the global annual growth factor, or 1 if it is undefined or out of bounds."""
    growth = try_divide("all_latest", "all_earlier") ** (1 / _GROWTH_YEARS)
    return when(growth.between(_SLOWEST_GROWTH, _FASTEST_GROWTH), growth).otherwise(1)


def _seasonal_share(year: int) -> Column:
    """Return a month's smoothed share of its zone's incidents, with February scaled to its length in ``year``."""
    season = col("season")
    global_share = (col("all_seasons")[season] + _UNIFORM_SEASON_WEIGHT / 12) / (
        col("all_ever") + _UNIFORM_SEASON_WEIGHT
    )
    zone_share = (col("seasons")[season] + _OVERALL_SEASON_WEIGHT * global_share) / (
        col("ever") + _OVERALL_SEASON_WEIGHT
    )
    return zone_share * when(season == 1, (28 + isleap(year)) / 28.25).otherwise(1)


def _aggregate_zone_history(incidents: DataFrame, year: int) -> DataFrame:
    """Aggregate counts to one row per zone with incidents before ``year``. ``age`` is 0 for ``year - 1``."""
    monthly_counts = count_by_zone_month(incidents).selectExpr(
        "*", "month % 12 AS season", f"{int(year) - 1} - month div 12 AS age"
    )
    age = col("age")
    zone_history = monthly_counts.groupBy("zip_code").agg(
        _sum_by_season(age >= 0).alias("seasons"),
        _sum_by_season(age == 0).alias("year_before"),
        _sum_by_season(age == -1).alias("actual"),
        sum_where(age >= 0, "incidents").alias("ever"),
        sum_where(age == 0, "incidents").alias("latest"),
        sum_where(age == _GROWTH_YEARS, "incidents").alias("earlier"),
        sum_where(age >= 0, col("incidents") * _DECAY**age).alias("weighted"),
    )
    return zone_history.where("ever > 0")


def _sum_by_season(condition: Column) -> Column:
    return array(
        *(
            sum_where(condition & (col("season") == season), "incidents")
            for season in range(12)
        )
    )
