"""Exact counts of event pairs by distance band and time band, without enumerating the pairs.

Events are aggregated by address and day, so an address with a million events costs no more than one with an event a day.
Addresses in dense areas are also aggregated per day, by snapping them to the centre of a small patch. This misclassifies
a pair only if the distance between its patches is near a band limit, so only those pairs are enumerated and corrected.
Patches shrink as density grows, so ``n`` addresses within range of each other take about ``n ** 1.6`` operations.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    struct,
    when,
)

from blotter.functions.aggregates import sum_columns
from blotter.functions.sphere import AXES, EARTH_RADIUS_M, chord_length
from blotter.functions.times import SECONDS_PER_DAY
from blotter.operators.joins import LookupTable
from blotter.operators.proximity import (
    LagCondition,
    PointIndex,
    prefix_neighbour_columns,
    squared_distance_sql,
    with_ecef_coordinates,
    within_distance_sql,
)
from blotter.workspace import materialize

_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Cells across the narrowest band, and the daily thresholds for a dense cell: min addresses, max mean timestamps per address.
_CELLS_PER_BAND, _CROWD, _FEW_EVENTS = 8, 8, 4

# Count pairs across two days where the second day's incident has an equal or earlier time of day, in one sorted pass.
_TIME_OF_DAY_PAIRS_SQL = """aggregate(
    sort_array(concat(
        transform(second_day.clock, t -> named_struct('second', t.second, 'is_first', false, 'n', t.n)),
        transform(first_day.clock, t -> named_struct('second', t.second, 'is_first', true, 'n', t.n)))),
    named_struct('passed', 0L, 'pairs', 0L),
    (so_far, t) -> named_struct(
        'passed', so_far.passed + if(t.is_first, 0, t.n),
        'pairs', so_far.pairs + if(t.is_first, t.n * so_far.passed, 0))
    ).pairs"""


def count_pairs(
    events: DataFrame,
    keys: Sequence[str],
    distance_bands: Sequence[int],
    day_bands: Sequence[int],
) -> DataFrame:
    """Count unordered ``pairs`` of events (``x``, ``y``, ``second``) by ``keys``, ``distance_band`` and ``day_band``.

    Bands are ascending upper limits in metres and days. Distance band 0 holds pairs with identical coordinates.
    """
    events_with_day = events.selectExpr(
        "*", f"floor(second / {SECONDS_PER_DAY}) AS day"
    )
    event_counts = materialize(
        events_with_day.groupBy(*keys, "x", "y", "day", "second").agg(
            count("*").alias("n")
        )
    )
    with_patches = _assign_patches(
        event_counts, keys, distance_bands[0] / _CELLS_PER_BAND / _METRES_PER_DEGREE
    )
    if with_patches is None:
        partial_counts = _count_pairs_by_location(
            event_counts, keys, distance_bands, day_bands
        )
    else:
        partial_counts = _count_pairs_by_patch(
            with_patches, keys, distance_bands, day_bands
        )
    counts = functools.reduce(
        DataFrame.union,
        (
            df.select(*keys, "distance_band", "days_apart", "pairs")
            for df in partial_counts
        ),
    )
    day_band = coalesce(
        *(when(col("days_apart") <= limit, limit) for limit in day_bands)
    ).alias("day_band")
    band_counts = counts.groupBy(*keys, "distance_band", day_band).agg(
        *sum_columns("pairs")
    )
    return band_counts.where(
        "distance_band IS NOT NULL AND day_band IS NOT NULL AND pairs > 0"
    )


def _assign_patches(
    event_counts: DataFrame, keys: Sequence[str], cell_size: float
) -> DataFrame | None:
    """Add a ``patch`` struct holding the day, the patch centre and ``slack``, the maximum snapping error in metres.

    Outside dense cells, each address is its own patch. Return ``None`` if there are no dense cells.
    """
    with_cells = event_counts.selectExpr(
        "*", *(f"floor({axis} / {cell_size!r}D) AS cell_{axis}" for axis in "xy")
    )
    cell_day_keys = [*keys, "day", "cell_x", "cell_y"]
    cell_stats = with_cells.groupBy(*cell_day_keys).agg(
        count_distinct("x", "y").alias("addresses"), count("*").alias("moments")
    )
    dense_cells = cell_stats.where(
        f"addresses >= {_CROWD} AND moments <= {_FEW_EVENTS} * addresses"
    )
    patch_sizes = LookupTable.of(
        dense_cells.selectExpr(
            *cell_day_keys,
            f"{cell_size!r}D / floor(pow(addresses / {_CROWD}, 0.4)) AS side",
        )
    )
    if patch_sizes.is_empty:
        return None
    centre_exprs = (
        f"coalesce((floor({axis} / side) + 0.5D) * side, {axis}) AS {axis}"
        for axis in "xy"
    )
    patch_sql = f"struct(day, {', '.join(centre_exprs)}, coalesce(0.71 * {_METRES_PER_DEGREE}D * side, 0) AS slack) AS patch"
    return materialize(
        patch_sizes.join(with_cells, cell_day_keys, "left").selectExpr(
            *event_counts.columns, patch_sql
        )
    )


def _count_pairs_by_location(
    event_counts: DataFrame,
    keys: Sequence[str],
    distance_bands: Sequence[int],
    day_bands: Sequence[int],
) -> list[DataFrame]:
    """Return partial counts whose ``pairs`` sum to the totals per ``distance_band`` and ``days_apart``."""
    address_day_index = PointIndex.build(
        _aggregate_by_address_day(event_counts, keys), distance_bands[-1], keys
    )
    partial_counts = (
        _count_pairs_by_day_gap(address_day_index, day_bands[-1]),
        _compute_time_of_day_corrections(address_day_index, day_bands),
    )
    return [_with_distance_band(pairs, distance_bands) for pairs in partial_counts]


def _count_pairs_by_patch(
    event_counts: DataFrame,
    keys: Sequence[str],
    distance_bands: Sequence[int],
    day_bands: Sequence[int],
) -> list[DataFrame]:
    """Run :func:`_count_pairs_by_location` on patch centres, correcting for same-point pairs and pairs near band limits."""
    min_band = distance_bands[0]
    centres = event_counts.select(*keys, "patch.x", "patch.y", "day", "second", "n")
    clamped_band = expr(f"greatest(distance_band, {min_band})")
    centre_counts = [
        df.withColumn("distance_band", clamped_band)
        for df in _count_pairs_by_location(centres, keys, distance_bands, day_bands)
    ]
    same_point_counts = _count_pairs_by_location(
        event_counts.withColumn("point", struct("x", "y")),
        [*keys, "point"],
        [min_band],
        day_bands,
    )
    correction_sql = f"stack(2, 0, pairs, {min_band}, -pairs) AS (distance_band, pairs)"
    same_point_corrections = [
        df.selectExpr(*keys, "days_apart", correction_sql) for df in same_point_counts
    ]
    return [
        *centre_counts,
        *same_point_corrections,
        _compute_distance_band_corrections(
            event_counts, keys, distance_bands, day_bands[-1]
        ),
    ]


def _compute_distance_band_corrections(
    event_counts: DataFrame,
    keys: Sequence[str],
    distance_bands: Sequence[int],
    max_days: int,
) -> DataFrame:
    """For patches about a band limit apart, reassign ``pairs`` from the band of their centres to their exact band."""
    patches = event_counts.select(*keys, "patch").distinct().select("*", "patch.*")
    index = PointIndex.build(
        patches, distance_bands[-1] + 2 * distance_bands[0] / _CELLS_PER_BAND, keys
    )
    near_limit_exprs = (
        f"abs(sqrt({squared_distance_sql()}) - {chord_length(limit)!r}D) <= slack + near_slack"
        for limit in distance_bands
    )
    join_condition = expr(
        f"({' OR '.join(near_limit_exprs)}) AND (near_slack = 0 OR patch < near_patch)"
    )
    patch_pairs = index.search(
        index.table.where("slack > 0"),
        join_condition,
        LagCondition("day", -max_days, max_days),
    )
    ambiguous_pairs = _with_distance_band(patch_pairs, distance_bands).selectExpr(
        *keys, "patch", "near_patch", "distance_band AS assumed"
    )

    members = LookupTable.of(
        with_ecef_coordinates(event_counts).select(
            *keys, "patch", "x", "y", *AXES, "second", "n"
        )
    )
    neighbours = replace(members, table=prefix_neighbour_columns(members.table, keys))
    pairs = neighbours.join(
        members.join(materialize(ambiguous_pairs), [*keys, "patch"]),
        [*keys, "near_patch"],
    )
    return (
        _with_distance_band(pairs, distance_bands)
        .where("NOT distance_band <=> assumed")
        .selectExpr(
            *keys,
            f"ceil(abs(second - near_second) / {SECONDS_PER_DAY}) AS days_apart",
            "stack(2, assumed, -n * near_n, distance_band, n * near_n) AS (distance_band, pairs)",
        )
    )


def _aggregate_by_address_day(
    event_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate by address and day into an event count ``n`` and ``clock``, a sparse histogram by second of the day."""
    address_day_keys = [*keys, "x", "y", "day"]
    counts_by_second = event_counts.groupBy(
        *address_day_keys, expr(f"int(pmod(second, {SECONDS_PER_DAY})) AS second")
    ).agg(*sum_columns("n"))
    return counts_by_second.groupBy(*address_day_keys).agg(
        *sum_columns("n"),
        collect_list(struct("second", "n")).alias("clock"),
        F.min("second").alias("earliest"),
        F.max("second").alias("latest"),
    )


def _with_distance_band(pairs: DataFrame, distance_bands: Sequence[int]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {within_distance_sql(metres)} THEN {metres}" for metres in distance_bands
    )
    return pairs.selectExpr(
        "*",
        f"CASE WHEN x = near_x AND y = near_y THEN 0 {when_clauses} END AS distance_band",
    )


def _count_pairs_by_day_gap(address_day_index: PointIndex, max_days: int) -> DataFrame:
    """Count incident ``pairs`` for each pair of nearby address-days, with ``days_apart`` as an upper bound on their gap.

    This step dominates the runtime, so it avoids the ``clock`` arrays to allow whole-stage code generation.
    """
    dedup_condition = expr(
        "day < near_day OR x < near_x OR (x = near_x AND y <= near_y)"
    )
    return address_day_index.search(
        address_day_index.table.drop("clock"),
        dedup_condition,
        LagCondition("day", 0, max_days),
    ).selectExpr(
        "*",
        "near_day - day + int(near_latest > earliest) AS days_apart",
        "if(day = near_day AND x = near_x AND y = near_y, n * (n - 1) div 2, n * near_n) AS pairs",
    )


def _compute_time_of_day_corrections(
    address_day_index: PointIndex, day_bands: Sequence[int]
) -> DataFrame:
    """Correct ``pairs`` counted one day too far apart, for address-days a band limit apart whose time ranges overlap.

    This requires multiple distinct times on at least one side, which is rare, so only those address-days are indexed.
    """
    multi_time_index = PointIndex.build(
        address_day_index.table.where("earliest < latest"),
        address_day_index.radius_m,
        address_day_index.keys,
    )
    day_gap = F.abs(col("near_day") - col("day"))
    join_condition = day_gap.isin(*day_bands) & expr(
        "day < near_day OR earliest = latest"
    )
    times = struct("earliest", "latest", "clock")
    neighbour_times = expr(
        "struct(near_earliest AS earliest, near_latest AS latest, near_clock AS clock)"
    )
    is_first_day = col("day") < col("near_day")
    return (
        multi_time_index.search(
            address_day_index.table,
            join_condition,
            LagCondition("day", -day_bands[-1], day_bands[-1]),
        )
        .withColumn("first_day", when(is_first_day, times).otherwise(neighbour_times))
        .withColumn("second_day", when(is_first_day, neighbour_times).otherwise(times))
        .where(
            "second_day.latest > first_day.earliest AND second_day.earliest <= first_day.latest"
        )
        .withColumns({"gap": day_gap, "sooner": expr(_TIME_OF_DAY_PAIRS_SQL)})
        .selectExpr(
            "*", "stack(2, gap, sooner, gap + 1, -sooner) AS (days_apart, pairs)"
        )
    )
