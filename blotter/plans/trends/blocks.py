"""Block-level incident analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    median,
    month,
    sort_array,
)

from blotter.functions.times import hours_between
from blotter.operators.incidents import count_incidents, filter_valid_timestamps
from blotter.operators.joins import LookupTable
from blotter.operators.ordered import WHOLE_TABLE, OrderedGroups
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table
from blotter.workspace import materialize_with_totals


def find_repeat_blocks(incidents: DataFrame, max_gap_hours: int = 720) -> DataFrame:
    """Count repeats within ``max_gap_hours`` and compute the median gap per block and type with multiple incidents.

    The exact median stores one counter per distinct gap. Gaps are whole seconds that sum to the group's time span,
    so a group has fewer than 80,000 distinct gaps even over a century.
    """
    keys = ["block", "primary_type"]
    valid_df = incidents.where(
        "id IS NOT NULL AND block IS NOT NULL AND primary_type IS NOT NULL"
    )
    deduped_df = (
        filter_valid_timestamps(valid_df)
        .groupBy(*keys, "id")
        .agg(F.min("occurred_at").alias("occurred_at"))
    )
    lagged_df = OrderedGroups.of(valid_df, *keys).with_previous(
        deduped_df, ["occurred_at", "id"], before=col("occurred_at")
    )
    gaps = lagged_df.withColumn("gap", hours_between("before", "occurred_at"))
    block_stats = gaps.groupBy(*keys).agg(
        count("*").alias("incidents"),
        count_if(col("gap") <= max_gap_hours).alias("quick_repeats"),
        median("gap").alias("median_gap_hours"),
        F.max("occurred_at").alias("last_at"),
    )
    return block_stats.where("incidents >= 2")


def compute_block_concentration(incidents: DataFrame) -> DataFrame:
    """Rank blocks by incident count, add their cumulative share, and flag those covering the first 50% of incidents."""
    valid_df = incidents.where("block IS NOT NULL")
    ranked_df = WHOLE_TABLE.with_running_totals(
        count_incidents(valid_df, "block"),
        [desc("incidents"), "block"],
        block_rank=lit(1),
        so_far=col("incidents"),
    )
    return with_totals(ranked_df, valid_df, total=count("*")).selectExpr(
        "block",
        "incidents",
        "block_rank",
        "so_far / total AS cumulative_share",
        "2 * (so_far - incidents) < total AS in_top_half",
    )


def compute_type_associations(incidents: DataFrame) -> DataFrame:
    """Compute co-occurrence count, confidence and lift for ordered type pairs, using block-months as baskets.

    Types are deduplicated within a basket, so its size is bounded by the number of types, not the block's incident
    count. Identical baskets are aggregated before pairs are generated.
    """
    valid_df = filter_valid_timestamps(
        incidents.where("block IS NOT NULL AND primary_type IS NOT NULL")
    )
    types = sort_array(collect_set("primary_type")).alias("types")
    baskets = valid_df.groupBy("block", "occurred_year", month("occurred_at")).agg(
        types
    )
    basket_counts, totals = materialize_with_totals(
        baskets.groupBy("types").count(), baskets=F.sum("count")
    )
    basket_items = basket_counts.withColumn("type_a", explode("types"))
    type_support = LookupTable.of(
        basket_items.groupBy(col("type_a").alias("type")).agg(
            F.sum("count").alias("holding")
        )
    )
    cooccurrences = basket_items.withColumn("type_b", explode("types")).where(
        "type_a != type_b"
    )
    pairs = cooccurrences.groupBy("type_a", "type_b").agg(
        F.sum("count").alias("baskets")
    )
    for side in ("a", "b"):
        keyed_pairs = pairs.withColumn("type", col(f"type_{side}"))
        pairs = type_support.join(keyed_pairs, ["type"]).withColumnRenamed(
            "holding", f"holding_{side}"
        )
    confidence = col("baskets") / col("holding_a")
    lift = confidence * lit(totals["baskets"]) / col("holding_b")
    return pairs.select(
        "type_a",
        "type_b",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def run_repeat_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and find blocks with repeat incidents."""
    return find_repeat_blocks(load_table(spark, data_dir, "incidents"))


def run_block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and rank all blocks by incident count."""
    return compute_block_concentration(load_table(spark, data_dir, "incidents"))


def run_type_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and compute association rules between incident types."""
    return compute_type_associations(load_table(spark, data_dir, "incidents"))
