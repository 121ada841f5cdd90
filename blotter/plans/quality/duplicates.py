"""Detect likely duplicate incidents recorded under different ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, trim

from blotter.functions.text import ascii_upper, is_blank
from blotter.functions.times import epoch_seconds
from blotter.operators.components import connected_components_with_size
from blotter.operators.incidents import filter_valid_timestamps
from blotter.operators.joins import LookupTable, lookup_join, repartition_evenly
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

MATCH_WINDOW_SECONDS = 30 * 60

_BLOCKING_KEYS = ("x", "y", "primary_type", "slot")


def find_duplicate_pairs(incidents: DataFrame) -> DataFrame:
    """Return id pairs with the same case number, or the same coordinates and type within 30 minutes.

    Each match is one row, so a case shared by n ids produces n(n-1)/2 rows; :func:`find_duplicate_groups` scales
    linearly. Only keys shared by multiple ids are joined, and skewed keys are distributed across tasks.
    """
    # Replicate each row into the next time bucket so that rows in adjacent buckets share a join key.
    candidates = _extract_blocking_keys(incidents).withColumn(
        "slot", expr("explode(array(slot, slot + 1))")
    )
    location_pairs = _find_matching_id_pairs(
        candidates,
        _BLOCKING_KEYS,
        f"abs(second - other_second) <= {MATCH_WINDOW_SECONDS}",
    )
    case_pairs = _find_matching_id_pairs(
        _extract_case_keys(incidents), ["case_key"], "true"
    )
    matches = case_pairs.selectExpr("*", "true AS by_case").union(
        location_pairs.selectExpr("*", "false")
    )
    return matches.groupBy("id_a", "id_b").agg(
        bool_or("by_case").alias("same_case"),
        expr("bool_or(NOT by_case) AS same_scene"),
    )


def find_duplicate_groups(incidents: DataFrame) -> DataFrame:
    """Return one row per id with a likely duplicate, with its group's minimum id (``keep_id``) and size.

    Groups are the connected components of the match graph. To avoid enumerating all pairs, each id is linked only
    to the minimum id of its case or 30-minute bucket, and adjacent buckets are linked by their closest timestamps.
    """
    case_keys = _extract_case_keys(incidents)
    case_edges = lookup_join(
        case_keys, _find_duplicate_keys(case_keys, ["case_key"]), ["case_key"]
    ).select("id", "min_id")
    edges = case_edges.union(
        _link_by_time_bucket(materialize(_extract_blocking_keys(incidents)))
    ).toDF("a", "b")
    return connected_components_with_size(edges.where("a != b")).toDF(
        "id", "keep_id", "group_size"
    )


def run_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate pairs in the incidents table."""
    return find_duplicate_pairs(load_table(spark, data_dir, "incidents"))


def run_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of likely duplicates in the incidents table."""
    return find_duplicate_groups(load_table(spark, data_dir, "incidents"))


def _extract_case_keys(incidents: DataFrame) -> DataFrame:
    valid_incidents = incidents.where(col("id").isNotNull() & ~is_blank("case_number"))
    return valid_incidents.select(
        "id", ascii_upper(trim("case_number")).alias("case_key")
    )


def _extract_blocking_keys(incidents: DataFrame) -> DataFrame:
    valid_incidents = filter_valid_timestamps(
        incidents.where("id IS NOT NULL AND primary_type IS NOT NULL")
    )
    with_epoch = valid_incidents.select(
        "id", "x", "y", "primary_type", epoch_seconds("occurred_at").alias("second")
    )
    return with_epoch.selectExpr("*", f"floor(second / {MATCH_WINDOW_SECONDS}) AS slot")


def _link_by_time_bucket(candidates: DataFrame) -> DataFrame:
    """Link each ``id`` to its bucket's ``min_id``, and link adjacent buckets with rows within the match window."""
    agg_exprs = (
        "min(id) AS min_id",
        "max(id) AS max_id",
        "min(second) AS first",
        "max(second) AS last",
    )
    buckets = materialize(
        candidates.groupBy(*_BLOCKING_KEYS).agg(*map(expr, agg_exprs))
    )
    intra_bucket_edges = lookup_join(
        candidates,
        buckets.where("min_id < max_id").select(*_BLOCKING_KEYS, "min_id"),
        _BLOCKING_KEYS,
    )
    next_buckets = buckets.selectExpr(
        "x",
        "y",
        "primary_type",
        "slot - 1 AS slot",
        "min_id AS id",
        "first AS next_first",
    )
    inter_bucket_edges = buckets.join(next_buckets, list(_BLOCKING_KEYS)).where(
        f"next_first - last <= {MATCH_WINDOW_SECONDS}"
    )
    return intra_bucket_edges.select("id", "min_id").union(
        inter_bucket_edges.select("id", "min_id")
    )


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys shared by multiple ids, each with its ``min_id``."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return id_ranges.where("min_id < max_id").drop("max_id")


def _find_matching_id_pairs(
    df: DataFrame, keys: Sequence[str], predicate: str
) -> DataFrame:
    """Self-join on ``keys`` and return id pairs satisfying ``predicate``. Right-side columns are prefixed ``other_``."""
    candidates = LookupTable.of(
        lookup_join(df, _find_duplicate_keys(df, keys), keys, "left_semi").distinct()
    )
    right = candidates.table.toDF(
        *(name if name in keys else f"other_{name}" for name in df.columns)
    )
    pairs = candidates.join(
        repartition_evenly(right, "other_id"),
        keys,
        condition=expr(f"id < other_id AND {predicate}"),
    )
    return pairs.selectExpr("id AS id_a", "other_id AS id_b")
