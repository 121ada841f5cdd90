"""Distributed weighted k-means over many groups of any size.

Each iteration is a join and an aggregation over all points. Several trials are initialized and refined in parallel,
then each group continues with its lowest-cost trial until every centre converges to the mean of its cluster.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    lit,
    min_by,
    sequence,
    struct,
)

from blotter.operators.joins import LookupTable, repartition_evenly
from blotter.workspace import materialize

_RANDOM_STARTS = 4
_TRIAL_PASSES = 3


def kmeans(
    points: DataFrame, keys: Sequence[str], k: int, tolerance: float
) -> DataFrame:
    """Cluster each group's distinct ``vector`` values (arrays of doubles), weighted by ``weight``.

    A group gets ``k`` non-empty clusters, or one per point if it has fewer; without ``keys`` all points are one group.
    Returns the points with ``cluster`` (1-based, in ascending centre order), ``centre``, ``squared_distance`` to the
    centre and ``distance_to_mean``. Each point is assigned to its nearest centre, and each centre is within
    ``tolerance`` of its cluster's weighted mean. The result is independent of partitioning and size limits.
    """
    points = materialize(repartition_evenly(points, *keys, "vector"))
    trial_keys = [*keys, "_start"]
    trial_points = points.withColumn(
        "_start", explode(sequence(lit(0), lit(_RANDOM_STARTS)))
    )
    seeds = _init_kmeans_plus_plus(trial_points.where("_start > 0"), trial_keys, k)
    seeds = seeds.union(
        _init_orthant_centres(trial_points.where("_start = 0"), trial_keys, k)
    )
    trials = LookupTable.of(
        _evaluate_trials(
            trial_points,
            LookupTable.of(seeds.withColumn("_earlier_cost", lit(float("inf")))),
            trial_keys,
        )
    )
    is_active = col("_shift") > tolerance
    for iteration in itertools.count():
        if iteration == _TRIAL_PASSES:
            trials = _select_best_trials(trials, keys)
        next_centres = trials.table.where(is_active).selectExpr(
            *trial_keys, "_next AS _centres", "_cost AS _earlier_cost"
        )
        if not next_centres.isEmpty():
            # The table never grows, so its initial size estimate remains valid.
            updated = _evaluate_trials(
                trial_points, replace(trials, table=next_centres), trial_keys
            )
            trials = replace(
                trials, table=materialize(updated.union(trials.table.where(~is_active)))
            )
        elif iteration >= _TRIAL_PASSES:
            break
    cluster_mean_sql = "_means[array_position(_used, cluster) - 1]"
    distance_to_mean_sql = (
        f"sqrt({_squared_distance_sql('vector', cluster_mean_sql)}) AS distance_to_mean"
    )
    return _assign_clusters(trial_points, trials, trial_keys).selectExpr(
        *points.columns, "cluster", "centre", "squared_distance", distance_to_mean_sql
    )


def _squared_distance_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (p, q) -> (p - q) * (p - q)), 0D, (total, term) -> total + term)"


def _weighted_mean() -> Column:
    return vector_to_array(
        Summarizer.mean(array_to_vector("vector"), col("weight").cast("double"))
    ).alias("mean")


def _assign_clusters(
    trial_points: DataFrame, centres: LookupTable, trial_keys: Sequence[str]
) -> DataFrame:
    distances_sql = f"transform(_centres, c -> {_squared_distance_sql('vector', 'c')})"
    with_distances = centres.join(trial_points, trial_keys).selectExpr(
        "*", f"{distances_sql} AS _distances"
    )
    assigned = with_distances.selectExpr(
        "*", "int(array_position(_distances, array_min(_distances))) AS cluster"
    )
    return assigned.selectExpr(
        "*",
        "_centres[cluster - 1] AS centre",
        "_distances[cluster - 1] AS squared_distance",
    )


def _init_orthant_centres(
    trial_points: DataFrame, trial_keys: Sequence[str], k: int
) -> DataFrame:
    """Initialize one centre per orthant around the mean, if ``k`` equals the number of orthants.

    This ensures the result is no worse than splitting the points at their mean along every axis.
    """
    groups = (
        trial_points.where(f"pow(2, size(vector)) = {k}")
        .groupBy(*trial_keys)
        .agg(_weighted_mean(), count("*").alias("points"))
    )
    centre_sql = (
        "transform(mean, (middle, axis) -> middle + shiftright(corner, axis) % 2 - 0.5)"
    )
    centres_sql = f"sort_array(transform(sequence(0, {k - 1}), corner -> {centre_sql})) AS _centres"
    return groups.where(f"points >= {k}").selectExpr(*trial_keys, centres_sql)


def _init_kmeans_plus_plus(
    trial_points: DataFrame, trial_keys: Sequence[str], k: int
) -> DataFrame:
    """Sample up to ``k`` centres in proportion to their current cost (Arthur and Vassilvitskii, "k-means++", 2007).

    Each point gets a hash-derived exponential variate with its cost as the rate, and the smallest is selected.
    """
    with_distances = trial_points.selectExpr(
        "*",
        "CAST(array() AS array<array<double>>) AS _centres",
        "1D AS squared_distance",
    )
    for step in range(k):
        uniform_sql = f"(shiftrightunsigned(xxhash64(vector, _start, {step}), 12) + 0.5D) / {1 << 52}"
        sample_key_sql = f"if(squared_distance > 0, struct(-ln({uniform_sql}) / weight / squared_distance AS wait, vector), NULL)"
        centres_sql = f"sort_array(array_compact(array_append(first(_centres), min({sample_key_sql}).vector))) AS _centres"
        seeds = with_distances.groupBy(*trial_keys).agg(expr(centres_sql))
        if step < k - 1:
            with_distances = _assign_clusters(
                trial_points, LookupTable.of(seeds), trial_keys
            )
    return seeds


def _evaluate_trials(
    trial_points: DataFrame, centres: LookupTable, trial_keys: Sequence[str]
) -> DataFrame:
    """Compute each trial's ``_cost``, the ``_means`` of its non-empty (``_used``) clusters and its ``_next`` centres.

    ``_shift`` is the largest centre movement. It is 0 once the cost stops decreasing, which guarantees termination
    for any tolerance. An empty cluster is reinitialized at a point that is far from its assigned centre.
    """
    by_cluster = _assign_clusters(trial_points, centres, trial_keys).groupBy(
        *trial_keys, "cluster"
    )
    clusters = by_cluster.agg(
        _weighted_mean(),
        expr("sum(weight * squared_distance) AS cost"),
        expr("max(struct(squared_distance, vector)) AS outlier"),
        *(first(name).alias(name) for name in ("centre", "_centres", "_earlier_cost")),
    )
    trials = clusters.groupBy(*trial_keys, "_centres", "_earlier_cost").agg(
        expr("sort_array(collect_list(struct(cluster, mean))) AS used"),
        expr("sort_array(collect_list(outlier), false).vector AS outliers"),
        expr(f"sqrt(max({_squared_distance_sql('centre', 'mean')})) AS shift"),
        expr("sum(cost) AS _cost"),
    )
    next_centres_sql = "slice(concat(used.mean, flatten(array_repeat(outliers, size(_centres)))), 1, size(_centres))"
    shift_sql = "CASE WHEN _cost >= _earlier_cost THEN 0 WHEN size(used) < size(_centres) THEN double('inf') ELSE shift END"
    output_exprs = (
        "used.cluster AS _used",
        "used.mean AS _means",
        f"sort_array({next_centres_sql}) AS _next",
        f"{shift_sql} AS _shift",
    )
    return trials.selectExpr(*trial_keys, "_centres", "_cost", *output_exprs)


def _select_best_trials(trials: LookupTable, keys: Sequence[str]) -> LookupTable:
    """Select each group's lowest-cost trial. Costs are cast to float so summation order doesn't affect the choice."""
    best = min_by(
        struct(*trials.table.columns), struct(col("_cost").cast("float"), "_start")
    ).alias("best")
    return replace(
        trials,
        table=materialize(trials.table.groupBy(*keys).agg(best).select("best.*")),
    )
