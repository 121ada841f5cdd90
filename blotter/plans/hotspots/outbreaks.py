"""Detect space-time clusters with more incidents than expected.

Implements the space-time permutation scan (Kulldorff et al., 2005) on a grid. A scan window is one cell or a
3x3 block over a few weeks. Its expected count is the location's share of all incidents times the period total,
which controls for locations with consistently high counts and weeks with high counts everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from blotter.functions.aggregates import sum_columns
from blotter.functions.sphere import is_valid_lon_lat
from blotter.operators.incidents import (
    TILED_CELL_COLUMNS,
    count_incidents,
    filter_valid_timestamps,
    explode_neighbours_for_grouping,
    explode_to_neighbour_cells,
    with_grid_cell,
)
from blotter.operators.joins import lookup_join
from blotter.operators.projection import with_totals
from blotter.sources.parquet import load_table
from blotter.workspace import materialize

_MIN_INCIDENTS = 3
_WINDOW_KEYS = ["cell_x", "cell_y", "radius", "week", "weeks"]

# Weeks are numbered from Monday, 29 December 1969.
_FIRST_MONDAY = "DATE '1969-12-29'"

# Upper bound on the Poisson tail probability: Stirling's approximation of the first term times a geometric series.
_POISSON_TAIL_BOUND_SQL = """exp(incidents - expected - incidents * ln(incidents / expected))
    / sqrt(2 * pi() * incidents) / (1 - expected / (incidents + 1))"""


def space_time_scan(
    incidents: DataFrame,
    cells_per_degree: int = 200,
    lengths: Sequence[int] = (1, 2, 4),
    signal_p: float = 1e-4,
    alpha: float = 0.05,
) -> DataFrame:
    """Return the scan windows with a p-value of at most ``signal_p`` and no stronger overlapping window.

    ``p_value`` is the unadjusted value for one window. ``adjusted_p_value`` applies a Bonferroni correction over all
    scanned windows, which is conservative and needs no simulation; ``is_significant`` compares it with ``alpha``.
    Duplicates are not independent events, so only the earliest row per id is kept. Rows with a null id are
    deduplicated by timestamp and location.
    """
    week = expr(f"int(floor(datediff(occurred_at, {_FIRST_MONDAY}) / 7)) AS week")
    event = struct("occurred_at", "x", "y")
    grouped_by_id = filter_valid_timestamps(
        incidents.where(is_valid_lon_lat())
    ).groupBy("id", when(col("id").isNull(), event))
    earliest_events = grouped_by_id.agg(F.min(event).alias("first")).select("first.*")
    counts = materialize(
        count_incidents(
            with_grid_cell(earliest_events, cells_per_degree), "cell_x", "cell_y", week
        )
    )
    windows = lookup_join(
        _build_candidate_windows(counts, lengths),
        _compute_period_totals(counts, lengths),
        ["week", "weeks"],
    )
    # Each occupied cell belongs to one single-cell window and nine 3x3 blocks.
    num_tests = (
        10.0
        * count_distinct("cell_x", "cell_y")
        * (F.max("week") - F.min("week") + 1)
        * len(lengths)
    )
    windows_with_totals = with_totals(
        windows, counts, total=F.sum("incidents"), scanned=num_tests
    )
    windows_with_expected = windows_with_totals.selectExpr(
        "*", "double(place_total) * period_total / total AS expected"
    )
    scored_windows = windows_with_expected.selectExpr(
        "*",
        f"if(incidents > expected, least(1D, {_POISSON_TAIL_BOUND_SQL}), 1D) AS p_value",
    )
    signals = scored_windows.where(col("p_value") <= signal_p).selectExpr(
        *_WINDOW_KEYS,
        "incidents",
        "expected",
        "p_value",
        "least(1D, p_value * scanned) AS adjusted_p_value",
    )
    return _select_strongest_signals(signals).selectExpr(
        f"(cell_x + 0.5D) / {int(cells_per_degree)} AS x",
        f"(cell_y + 0.5D) / {int(cells_per_degree)} AS y",
        f"(radius + 0.5D) / {int(cells_per_degree)} AS half_width",
        f"date_add({_FIRST_MONDAY}, 7 * (week - weeks + 1)) AS first_day",
        f"date_add({_FIRST_MONDAY}, 7 * week + 6) AS last_day",
        "incidents",
        "expected",
        "p_value",
        "adjusted_p_value",
        f"adjusted_p_value <= {alpha!r}D AS is_significant",
    )


def run_space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outbreaks across all incidents."""
    return space_time_scan(load_table(spark, data_dir, "incidents"))


def _build_candidate_windows(counts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build scan windows ending in a week with incidents. One row per location and week keeps partitions small."""
    blocks = explode_neighbours_for_grouping(counts).selectExpr(
        "*", "explode(if(is_own, array(0, 1), array(1))) AS radius"
    )
    weekly_counts = blocks.groupBy(*TILED_CELL_COLUMNS, "radius", "week").agg(
        F.sum("incidents").alias("n")
    )
    location_window = Window.partitionBy(*TILED_CELL_COLUMNS, "radius").orderBy("week")
    unbounded_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_sums = {
        f"last_{length}": F.sum("n").over(location_window.rangeBetween(1 - length, 0))
        for length in lengths
    }
    windowed_counts = weekly_counts.withColumns(
        {"place_total": F.sum("n").over(unbounded_window), **rolling_sums}
    )
    stack_args = ", ".join(f"{length}, last_{length}" for length in lengths)
    unpivot_expr = f"stack({len(lengths)}, {stack_args}) AS (weeks, incidents)"
    return windowed_counts.selectExpr(
        *_WINDOW_KEYS[:-1], "place_total", unpivot_expr
    ).where(col("incidents") >= _MIN_INCIDENTS)


def _compute_period_totals(counts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Sum incidents across all locations for each period of length ``weeks`` ending in ``week``."""
    weekly_totals = (
        counts.groupBy("week")
        .agg(*sum_columns("incidents"))
        .withColumn("weeks", explode(lit(list(lengths))))
    )
    exploded_periods = weekly_totals.selectExpr(
        "incidents", "weeks", "explode(sequence(week, week + weeks - 1)) AS week"
    )
    return exploded_periods.groupBy("week", "weeks").agg(
        F.sum("incidents").alias("period_total")
    )


def _select_strongest_signals(signals: DataFrame) -> DataFrame:
    """Keep the signals that have the lowest p-value in every cell and week they cover."""
    sort_key = struct("p_value", *_WINDOW_KEYS).alias("strength")
    keyed_signals = signals.select(
        struct("*").alias("signal"), sort_key, "cell_x", "cell_y"
    )
    signal_cells = explode_to_neighbour_cells(keyed_signals).where(
        "is_own OR signal.radius = 1"
    )
    signal_cell_weeks = signal_cells.selectExpr(
        "*", "explode(sequence(signal.week - signal.weeks + 1, signal.week)) AS week"
    )
    is_strongest = col("strength") == F.min("strength").over(
        Window.partitionBy("cell_x", "cell_y", "week")
    )
    flagged_signals = signal_cell_weeks.select("signal", is_strongest.alias("wins"))
    return (
        flagged_signals.groupBy("signal")
        .agg(bool_and("wins").alias("wins"))
        .where("wins")
        .select("signal.*")
    )
