"""Grid-based hotspot analysis: Getis-Ord scores, year-over-year persistence and connected regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    stddev_pop,
    zeroifnull,
)

from blotter.functions.aggregates import sum_where
from blotter.operators.components import connected_components
from blotter.operators.incidents import (
    TILED_CELL_COLUMNS,
    count_incidents,
    filter_valid_timestamps,
    explode_neighbours_for_grouping,
    explode_to_neighbour_cells,
    with_grid_cell,
)
from blotter.operators.joins import LookupTable
from blotter.operators.ordered import OrderedGroups
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

_CELL_KEYS = ["cell_x", "cell_y"]

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def compute_hotspot_scores(
    incidents: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Compute the Getis-Ord statistic over a 3x3 neighbourhood for each occupied cell and its neighbours."""
    cell_counts = materialize(
        count_incidents(with_grid_cell(incidents, cells_per_degree), *_CELL_KEYS)
    )
    own_count = sum_where(col("is_own"), "incidents").alias("incidents")
    study_area = materialize(
        explode_neighbours_for_grouping(cell_counts)
        .groupBy(*TILED_CELL_COLUMNS)
        .agg(own_count)
        .drop("tile")
    )
    grouped_by_cell = explode_neighbours_for_grouping(study_area).groupBy(
        *TILED_CELL_COLUMNS
    )
    neighbourhoods = grouped_by_cell.agg(
        own_count,
        F.sum("incidents").alias("nearby"),
        count("*").alias("w"),
        bool_or("is_own").alias("is_studied"),
    )
    global_stats = {
        "n": count("*"),
        "m": avg("incidents"),
        "s": stddev_pop("incidents"),
    }
    cells_with_stats = with_totals(
        neighbourhoods.where("is_studied"), study_area, **global_stats
    )
    z_score = expr("try_divide(nearby - m * w, s * sqrt(w * (n - w) / (n - 1)))")
    is_hot = coalesce(z_score >= SIGNIFICANT_Z, lit(False))
    return cells_with_stats.select(
        *_CELL_KEYS,
        "incidents",
        "nearby",
        z_score.alias("z_score"),
        is_hot.alias("is_hot"),
    )


def compute_hotspot_persistence(
    incidents: DataFrame, cells_per_degree: int = 200, num_quantiles: int = 20
) -> DataFrame:
    """Compute the share of incidents in the previous year's top ``1 / num_quantiles`` of cells, per type and year.

    This is the hit rate that patrolling the previous year's hotspots would have achieved.
    """
    keys = ["primary_type", "occurred_year"]
    gridded_incidents = with_grid_cell(
        filter_valid_timestamps(incidents.where("primary_type IS NOT NULL")),
        cells_per_degree,
    )
    cell_counts = materialize(gridded_incidents.groupBy(*keys, *_CELL_KEYS).count())
    hot_cell_count = ceil(count("*") / num_quantiles).alias("hot_cells")
    yearly_totals = LookupTable.of(
        cell_counts.groupBy(*keys).agg(
            hot_cell_count, F.sum("count").alias("incidents")
        )
    )

    ranked_cells = OrderedGroups.of(cell_counts, *keys).with_running_totals(
        cell_counts, [desc("count"), *_CELL_KEYS], place=lit(1)
    )
    hotspots = (
        yearly_totals.join(ranked_cells, keys)
        .where("place <= hot_cells")
        .select(*keys, *_CELL_KEYS, "hot_cells")
    )
    next_year_counts = hotspots.withColumn(
        "occurred_year", col("occurred_year") + 1
    ).join(cell_counts, [*keys, *_CELL_KEYS], "left")
    hits = next_year_counts.groupBy(*keys, "hot_cells").agg(
        zeroifnull(F.sum("count")).alias("hits")
    )
    hits_with_totals = hits.join(yearly_totals.table.drop("hot_cells"), keys)
    return hits_with_totals.selectExpr(
        *keys, "hot_cells", "incidents", "hits", "hits / incidents AS hit_rate"
    )


def find_hotspot_regions(
    incidents: DataFrame, cells_per_degree: int = 400, mean_multiplier: int = 2
) -> DataFrame:
    """Group adjacent cells with at least ``mean_multiplier`` times the mean count into regions keyed by minimum cell."""
    cell_counts = count_incidents(
        with_grid_cell(incidents, cells_per_degree), *_CELL_KEYS
    )
    cells_with_totals = with_totals(
        cell_counts, cell_counts, occupied=count("*"), total=F.sum("incidents")
    )
    hotspots = cells_with_totals.where(
        f"incidents >= {int(mean_multiplier)} * total / occupied"
    )
    hotspots_with_ids = materialize(
        hotspots.selectExpr(
            *cell_counts.columns, "shiftleft(bigint(cell_x), 32) + cell_y AS node"
        )
    )
    nodes = hotspots_with_ids.select(*_CELL_KEYS, "node")
    edges = explode_to_neighbour_cells(nodes.withColumnRenamed("node", "a")).join(
        nodes.withColumnRenamed("node", "b"), _CELL_KEYS
    )
    region_cells = hotspots_with_ids.join(
        connected_components(edges.where("a <= b")), "node"
    )
    regions = region_cells.groupBy("component").agg(
        min_by("cell_x", "node").alias("region_x"),
        min_by("cell_y", "node").alias("region_y"),
        count("*").alias("cells"),
        F.sum("incidents").alias("incidents"),
        F.max("incidents").alias("peak"),
    )
    return regions.drop("component")


def run_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hotspot scores for all incidents."""
    return compute_hotspot_scores(load_table(spark, data_dir, "incidents"))


def run_hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year hotspot persistence for all incidents."""
    return compute_hotspot_persistence(load_table(spark, data_dir, "incidents"))


def run_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspot regions across all incidents."""
    return find_hotspot_regions(load_table(spark, data_dir, "incidents"))
