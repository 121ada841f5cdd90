"""Parse, validate and profile feed records before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    when,
    zeroifnull,
)

from blotter.functions.aggregates import top_amount, top_value
from blotter.functions.casts import parse_decimal
from blotter.functions.text import is_blank
from blotter.operators.deliveries import with_update_time
from blotter.operators.incidents import with_timestamp
from blotter.operators.joins import lookup_join
from blotter.operators.projection import select_typed_columns, with_computed_columns
from blotter.schema import FEED_TEXT_COLUMNS, INCIDENT_TYPES
from blotter.sources.parquet import create_table, load_table, load_tables
from blotter.workspace import scratch_path

# Maps each rule to a SQL predicate that is true on violation. A null result is not a violation.
VALIDATION_RULES = {
    "bad_point": "lon IS NULL OR lat IS NULL OR abs(lon) > 180 OR abs(lat) > 90 OR (lon = 0 AND lat = 0)",
    "bad_time": "occurred_at IS NULL",
    "updated_before_time": "updated_at < occurred_at",
    "year_mismatch": "occurred_at IS NOT NULL AND NOT year_text <=> substr(date_text, 7, 4)",
    "bad_label": "arrest IS NULL OR arrest NOT IN ('true', 'false')",
    "unknown_code": "listed IS NULL",
}


def parse_deliveries(feed: DataFrame) -> DataFrame:
    """Parse the feed's numeric and timestamp columns. Malformed values become null instead of raising."""
    typed = with_update_time(
        with_timestamp(
            select_typed_columns(feed, {"row_id": "bigint", **INCIDENT_TYPES})
        )
    )
    return typed.selectExpr(
        "row_id",
        "id",
        "x",
        "y",
        "x IS NOT NULL AND y IS NOT NULL AS has_point",
        "community_area",
        "x_coordinate",
        "y_coordinate",
        "occurred_at",
        "date(occurred_at) AS occurred_on",
        "updated_at",
    )


def with_rule_violations(feed: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the :data:`VALIDATION_RULES` violations that make a record unfit for reports and the classifier."""
    joined = lookup_join(
        feed, offense_codes.selectExpr("iucr", "true AS listed"), ["iucr"], "left"
    )
    parsed = with_computed_columns(
        with_update_time(with_timestamp(joined)),
        lon=parse_decimal("x"),
        lat=parse_decimal("y"),
    )
    violations_sql = ", ".join(
        f"if({predicate}, array('{rule}'), array())"
        for rule, predicate in VALIDATION_RULES.items()
    )
    return parsed.selectExpr(*feed.columns, f"concat({violations_sql}) AS broken_rules")


def validate_feed(
    feed: DataFrame, offense_codes: DataFrame, output_path: str
) -> DataFrame:
    """Validate the feed in one pass and return one row per record and violated rule.

    Under ``output_path``, records are partitioned into ``rows/outcome=clean`` and ``rows/outcome=quarantined``, and
    ``failures`` holds the violation count for each rule.
    """
    validated = with_rule_violations(feed, offense_codes)
    routed = validated.selectExpr(
        "*", "if(size(broken_rules) = 0, 'clean', 'quarantined') AS outcome"
    )
    quarantined = create_table(routed, f"{output_path}/rows", ["outcome"]).where(
        "outcome = 'quarantined'"
    )
    failure_counts = quarantined.select(
        *(
            count_if(array_contains("broken_rules", rule)).alias(rule)
            for rule in VALIDATION_RULES
        )
    )
    create_table(
        failure_counts.unpivot([], list(VALIDATION_RULES), "rule", "failures"),
        f"{output_path}/failures",
    )
    return quarantined.selectExpr("row_id", "explode(broken_rules) AS rule", "id")


def profile_columns(
    df: DataFrame, columns: Sequence[str] = FEED_TEXT_COLUMNS
) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for each text column in one scan."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row (null value and count) per column so that an empty table still gets a profile.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    by_column = value_counts.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("column_name")
    return by_column.agg(
        zeroifnull(F.sum(when(col("value").isNull(), col("count")))).alias("nulls"),
        zeroifnull(F.sum(when(is_blank("value"), col("count")))).alias("blanks"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        top_value("value", "count").alias("top_value"),
        top_amount("value", "count").alias("top_count"),
    )


def run_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full feed into typed columns."""
    return parse_deliveries(load_table(spark, data_dir, "incident_feed"))


def run_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full feed and return its rule violations."""
    feed, offense_codes = load_tables(spark, data_dir, "incident_feed", "offense_codes")
    return validate_feed(feed, offense_codes, scratch_path(spark, "validated"))


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's raw text columns."""
    return profile_columns(load_table(spark, data_dir, "incident_feed"))
