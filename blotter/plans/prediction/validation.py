"""Out-of-time validation of the arrest classifier: train on earlier years and score later ones, as in production."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline_outer,
    rint,
    struct,
    when,
)

from blotter.functions.aggregates import sum_columns
from blotter.ml.classifier import (
    run_concurrently,
    fit_weighted,
    predict,
    build_weighted_examples,
)
from blotter.ml.evaluation import confusion_counts, rate, with_precision_and_recall
from blotter.ml.features import TEXT_COLUMNS, labelled
from blotter.operators.incidents import filter_valid_timestamps
from blotter.sources.parquet import load_table
from blotter.sources.versions import create_empty_df

FIRST_TEST_YEAR = 2018

_BACKTEST_SCHEMA = "test_year int, train_rows bigint, test_rows bigint, positives bigint, tp bigint, fp bigint"


def score_test_years(
    incidents: DataFrame, first_test_year: int, *columns: str
) -> DataFrame:
    """Train on the years before ``first_test_year`` and score the rest as weighted examples grouped by ``columns``."""
    df = filter_valid_timestamps(labelled(incidents)).withColumn(
        "is_test", col("occurred_year") >= first_test_year
    )
    test_only_exprs = (f"if(is_test, {name}, NULL) AS {name}" for name in columns)
    examples = build_weighted_examples(
        df.selectExpr(*TEXT_COLUMNS, "label", "is_test", *test_only_exprs),
        "is_test",
        *columns,
    )
    return predict(
        fit_weighted(examples.where("NOT is_test")), examples.where("is_test")
    )


def compute_threshold_curve(
    incidents: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Compute confusion counts, precision and recall at each decision threshold from 0% to 100%, in 1% steps."""
    # Find the highest threshold each row meets. Flooring the product could be off by one due to floating-point error.
    rounded_pct = rint(col("probability") * 100)
    max_threshold = (
        when(col("probability") < rounded_pct / 100, rounded_pct - 1)
        .otherwise(rounded_pct)
        .alias("reached")
    )
    bin_counts = (
        score_test_years(incidents, first_test_year)
        .groupBy(max_threshold, "label")
        .agg(*sum_columns("weight"))
    )
    histogram = bin_counts.agg(
        collect_list(struct("reached", "label", "weight")).alias("steps")
    )
    threshold_histograms = histogram.selectExpr(
        "steps", "explode(sequence(0, 100)) AS threshold_pct"
    )
    threshold_bins = threshold_histograms.select("threshold_pct", inline_outer("steps"))
    predictions = threshold_bins.selectExpr(
        "*", "double(reached >= threshold_pct) AS prediction"
    )
    return with_precision_and_recall(
        predictions.groupBy("threshold_pct").agg(*confusion_counts("weight"))
    )


def compute_model_errors_by_zone(
    incidents: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Compute confusion counts, recall and false positive rate per zone, to check the model for geographic bias."""
    by_zone = score_test_years(incidents, first_test_year, "zip_code").groupBy(
        "zip_code"
    )
    counts = by_zone.agg(
        *confusion_counts("weight"),
        expr("sum(weight * probability) / sum(weight) AS mean_probability"),
    )
    rates = (
        rate("tp", "positives").alias("test_recall"),
        rate("fp", "negatives").alias("false_alarm_rate"),
    )
    return counts.select(*counts.columns[:-1], *rates, "mean_probability")


def compute_model_calibration(
    incidents: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Compare the mean predicted probability with the observed arrest rate in ten equal-width probability bins.

    Where the two agree, the model is calibrated and its scores can be read as probabilities, not just as a ranking.
    """
    probability_bin = expr("10 * least(int(probability * 10), 9) AS from_pct")
    scored = score_test_years(incidents, first_test_year)
    return scored.groupBy(probability_bin).agg(
        F.sum("weight").alias("test_rows"),
        expr("sum(weight * probability) / sum(weight) AS mean_probability"),
        expr("sum(weight * label) / sum(weight) AS arrest_rate"),
    )


def backtest_by_year(
    incidents: DataFrame, test_years: Sequence[int] = range(2016, 2021)
) -> DataFrame:
    """Evaluate each test year with a model trained on all earlier years, skipping years lacking train or test rows."""
    examples = build_weighted_examples(
        filter_valid_timestamps(labelled(incidents)), "occurred_year"
    )
    counts_by_year = dict(examples.groupBy("occurred_year").sum("weight").collect())

    def evaluate_year(test_year: int) -> DataFrame:
        model = fit_weighted(examples.where(col("occurred_year") < test_year))
        counts = predict(model, examples.where(col("occurred_year") == test_year)).agg(
            *confusion_counts("weight")
        )
        train_count = sum(
            row_count for year, row_count in counts_by_year.items() if year < test_year
        )
        return counts.selectExpr(
            str(test_year),
            f"{train_count}L",
            "positives + negatives",
            "positives",
            "tp",
            "fp",
        )

    spark = incidents.sparkSession
    eligible_years = [
        year
        for year in test_years
        if year in counts_by_year and year > min(counts_by_year)
    ]
    results = run_concurrently(spark, evaluate_year, eligible_years)
    return with_precision_and_recall(
        functools.reduce(
            DataFrame.union, results, create_empty_df(spark, _BACKTEST_SCHEMA)
        )
    )


def run_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold curve for the stored incidents from 2018 onward."""
    return compute_threshold_curve(load_table(spark, data_dir, "incidents"))


def run_model_errors_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone error metrics for the stored incidents from 2018 onward."""
    return compute_model_errors_by_zone(load_table(spark, data_dir, "incidents"))


def run_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model calibration for the stored incidents from 2018 onward."""
    return compute_model_calibration(load_table(spark, data_dir, "incidents"))


def run_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each year from 2016 to 2020."""
    return backtest_by_year(load_table(spark, data_dir, "incidents"))
