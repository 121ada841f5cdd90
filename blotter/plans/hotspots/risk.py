"""Forecast next week's risk per grid cell with a self-exciting model (based on Mohler et al., 2011 and 2015).

A cell's expected daily incident count is a weighted sum of its background rate, its neighbours' background rate,
and recent incidents in and around it. The weights are fitted by maximum likelihood; each iteration runs one
aggregation over the cell-days with incidents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    expr,
    lit,
    zeroifnull,
)

from blotter.functions.aggregates import sum_columns
from blotter.functions.times import parse_date_arg, start_of_day
from blotter.operators.incidents import (
    TILED_CELL_COLUMNS,
    count_incidents,
    filter_valid_timestamps,
    explode_neighbours_for_grouping,
    with_grid_cell,
)
from blotter.operators.ordered import WHOLE_TABLE
from blotter.sources.parquet import load_table
from blotter.workspace import materialize, materialize_with_totals

HORIZON_DAYS = 7

# An incident's effect is constant within each lag interval (in days), in its own cell and in the eight neighbours.
_LAGS = ((1, 7), (8, 28))
_NEIGHBOURHOOD_SIZES = {"own": 1, "around": 8}
_TRIGGERS = [
    (scope, min_lag, max_lag)
    for scope in _NEIGHBOURHOOD_SIZES
    for min_lag, max_lag in _LAGS
]
_BACKGROUND_TERMS = ("usual_anywhere", "usual_own", "usual_around")
_EXCITATION_TERMS = tuple(f"{scope}_{min_lag}" for scope, min_lag, _ in _TRIGGERS)
_TERMS = _BACKGROUND_TERMS + _EXCITATION_TERMS

_CELL_KEYS = ["cell_x", "cell_y"]
_MAX_STEPS, _SETTLED = 50, 1e-3

# A gap longer than this multiple of the median gap is an outage. A segment between outages is an outlier if it has
# fewer incidents than this multiple of the median daily count.
_OUTAGE_GAP_FACTOR = 10


def self_exciting_forecast(
    incidents: DataFrame,
    cells_per_degree: int = 400,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Rank occupied cells and their neighbours by ``expected`` incidents in the week starting at ``week_start``.

    ``expected`` is ``background`` plus the ``triggered`` contribution of recent incidents, and ``converged`` reports
    whether the fit converged. If ``as_of`` is given, the week starts on that date and incidents on or after it are
    excluded; otherwise it starts where the data ends. Incidents with outlier dates are counted, but do not extend
    the observation period or shift the forecast week.
    """
    history = filter_valid_timestamps(incidents)
    start = None
    if as_of is not None:
        history = history.where(
            col("occurred_at") < start_of_day(parse_date_arg(as_of))
        )
        start = (parse_date_arg(as_of) - dt.date(1970, 1, 1)).days
    daily_counts = count_incidents(
        with_grid_cell(history, cells_per_degree),
        *_CELL_KEYS,
        expr("unix_date(date(occurred_at)) AS day"),
    )
    counts = materialize(daily_counts)
    daily_totals = np.array(
        sorted(counts.groupBy("day").sum("incidents").collect()) or [(0, 0)]
    )
    start, days = _compute_coverage(*daily_totals.T, start)

    neighbour_counts = explode_neighbours_for_grouping(counts).selectExpr(
        *TILED_CELL_COLUMNS,
        "day",
        "if(is_own, incidents, 0) AS own",
        "if(is_own, 0, incidents) AS around",
    )
    forecast_features, grid_stats = materialize_with_totals(
        _build_forecast_features(neighbour_counts, start, days), cells=count("*")
    )
    total = int(daily_totals[:, 1].sum())
    uniform_rate = total / max(grid_stats["cells"], 1) / days
    weights, converged = _fit_weights(
        materialize(_build_training_features(neighbour_counts, uniform_rate, days)),
        total,
    )

    risk_components = forecast_features.withColumn(
        "usual_anywhere", lit(HORIZON_DAYS * uniform_rate)
    ).select(
        *_CELL_KEYS,
        date_from_unix_date(lit(start)).alias("week_start"),
        _weighted_sum(weights, _BACKGROUND_TERMS).alias("background"),
        _weighted_sum(weights, _EXCITATION_TERMS).alias("triggered"),
        lit(converged).alias("converged"),
    )
    forecast = risk_components.withColumn(
        "expected", col("background") + col("triggered")
    )
    return WHOLE_TABLE.with_running_totals(
        forecast, [desc("expected"), *_CELL_KEYS], risk_rank=lit(1)
    )


def run_self_exciting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by forecast risk for the week after the stored data ends."""
    return self_exciting_forecast(load_table(spark, data_dir, "incidents"))


def _compute_coverage(
    days: np.ndarray, incidents: np.ndarray, start: int | None
) -> tuple[int, int]:
    """Return the forecast start day and the number of days covered by the data.

    Gaps far longer than the median gap between ``days`` with incidents are outages: they are excluded from coverage
    and split the data into segments. If ``start`` is None, the forecast starts after the last non-outlier segment.
    """
    median_gap = int(np.median(np.diff(days))) if len(days) > 2 else 1
    if start is None:
        segment_ends = np.flatnonzero(
            np.diff(days, append=np.inf) > _OUTAGE_GAP_FACTOR * median_gap
        )
        segment_sizes = np.diff(np.cumsum(incidents)[segment_ends], prepend=0)
        min_segment_size = min(
            _OUTAGE_GAP_FACTOR * np.median(incidents), segment_sizes.max()
        )
        start = int(days[segment_ends[segment_sizes >= min_segment_size][-1]]) + 1
    gaps = np.diff(days, append=max(start, days[-1] + 1))
    return start, int(
        np.where(gaps > _OUTAGE_GAP_FACTOR * median_gap, median_gap, gaps).sum()
    )


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    """Return the contribution of ``terms`` to the model's rate."""
    return sum(
        float(weight) * col(term)
        for weight, term in zip(weights, _TERMS)
        if term in terms
    )


def _build_training_features(
    neighbour_counts: DataFrame, uniform_rate: float, days: int
) -> DataFrame:
    """Compute the model terms for each cell-day with ``own`` incidents, excluding those from its background rate.

    Each term is normalised to sum to roughly the total incident count over all cells and days.
    """
    daily_counts = neighbour_counts.groupBy(*TILED_CELL_COLUMNS, "day").agg(
        *sum_columns(*_NEIGHBOURHOOD_SIZES)
    )
    cell_window = Window.partitionBy(*TILED_CELL_COLUMNS).orderBy("day")
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms = {
        "usual_anywhere": lit(uniform_rate),
        "usual_own": (F.sum("own").over(unbounded_window) - col("own")) / days,
        "usual_around": F.sum("around").over(unbounded_window)
        / (_NEIGHBOURHOOD_SIZES["around"] * days),
    }
    for scope, min_lag, max_lag in _TRIGGERS:
        lagged_count = zeroifnull(
            F.sum(scope).over(cell_window.rangeBetween(-max_lag, -min_lag))
        )
        terms[f"{scope}_{min_lag}"] = lagged_count / (
            _NEIGHBOURHOOD_SIZES[scope] * (max_lag - min_lag + 1)
        )
    return daily_counts.withColumns(terms).where("own > 0").select("own", *terms)


def _build_forecast_features(
    neighbour_counts: DataFrame, start: int, days: int
) -> DataFrame:
    """Sum the model terms over the forecast horizon for each cell."""
    end = start + HORIZON_DAYS - 1
    background_exprs = (
        f"{HORIZON_DAYS} * sum({scope}) / {num_cells * days} AS usual_{scope}"
        for scope, num_cells in _NEIGHBOURHOOD_SIZES.items()
    )
    excitation_exprs = (
        f"sum({scope} * greatest(0, least(day + {max_lag}, {end}) - greatest(day + {min_lag}, {start}) + 1))"
        f" / {_NEIGHBOURHOOD_SIZES[scope] * (max_lag - min_lag + 1)} AS {scope}_{min_lag}"
        for scope, min_lag, max_lag in _TRIGGERS
    )
    return (
        neighbour_counts.groupBy(*TILED_CELL_COLUMNS)
        .agg(*map(expr, (*background_exprs, *excitation_exprs)))
        .drop("tile")
    )


def _fit_weights(occupied: DataFrame, total: int) -> tuple[np.ndarray, bool]:
    """Fit each term's share of the incidents using Newton's method and return ``(weights, converged)``."""
    weights = np.full(len(_TERMS), 1 / len(_TERMS))
    max_delta = 0.0
    for _ in range(_MAX_STEPS if total else 0):
        new_weights = _newton_step(
            weights, *_compute_likelihood_derivatives(occupied, weights, total)
        )
        weights, max_delta = new_weights, float(np.abs(new_weights - weights).max())
        if max_delta < _SETTLED:
            break
    return weights, max_delta < _SETTLED


def _compute_likelihood_derivatives(
    occupied: DataFrame, weights: np.ndarray, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and negative Hessian of the per-incident log-likelihood at ``weights`` in one aggregation."""
    features_with_rate = occupied.withColumn("rate", _weighted_sum(weights, _TERMS))
    scaled_features = features_with_rate.selectExpr(
        "own", *(f"{term} / rate AS {term}" for term in _TERMS)
    )
    gradient_sql = ", ".join(f"sum(own * {term})" for term in _TERMS)
    neg_hessian_sql = ", ".join(
        f"sum(own * {min(a, b)} * {max(a, b)})" for a in _TERMS for b in _TERMS
    )
    gradient, neg_hessian = scaled_features.selectExpr(
        f"array({gradient_sql})", f"array({neg_hessian_sql})"
    ).first()
    return (
        np.array(gradient) / total - 1,
        np.reshape(neg_hessian, (len(_TERMS), -1)) / total,
    )


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, neg_hessian: np.ndarray
) -> np.ndarray:
    """Maximise the log-likelihood's quadratic approximation, with each weight floored at 1/20 of its current value."""
    new_weights = weights.copy()
    for i in list(range(len(weights))) * 200:
        partial_derivative = gradient[i] - neg_hessian[i] @ (new_weights - weights)
        new_weights[i] = np.clip(
            new_weights[i] + partial_derivative / max(neg_hessian[i, i], 1e-12),
            weights[i] / 20,
            1,
        )
    return new_weights / new_weights.sum()
