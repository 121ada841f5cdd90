"""Shared training utilities for the corpus models: bounded sampling, two optimisers and sequence packing."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from blotter.llm.words import ragged_indices, prefix_sums
from blotter.operators.joins import lookup_join
from blotter.workspace import materialize, materialize_with_totals

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int | None = None, by: str | None = None
) -> DataFrame:
    """Return a materialised sample of at most ``max_rows`` distinct rows and ``max_bytes`` of untruncated ``text``.

    Both limits are split evenly across the strata of column ``by``, and texts larger than an eighth of ``max_bytes``
    are excluded. Rows are sampled by content hash, so the result is independent of row order and partitioning. The
    shuffle is limited to roughly the sampled rows.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    text_bytes = lit(0) if max_bytes is None else octet_length("text")
    sample_key = shiftrightunsigned(xxhash64(*df.columns), 11) / (1 << 53)
    keyed_df = df.withColumns(
        {
            "_stratum": xxhash64(by) if by else lit(0),
            "_size": text_bytes,
            "_draw": sample_key,
        }
    )
    keyed_df = keyed_df.where(8 * col("_size").cast("long") <= (max_bytes or 0))
    strata_df = keyed_df.groupBy("_stratum").agg(
        count("*").alias("_rows"), F.sum("_size").alias("_bytes")
    )
    strata_df, totals = materialize_with_totals(strata_df, strata=count("*"))
    row_quota, byte_quota = (
        limit // max(totals["strata"], 1) for limit in (max_rows, max_bytes or 0)
    )
    fraction = least(
        row_quota / col("_rows"), try_divide(lit(byte_quota), "_bytes")
    ).alias("_share")
    candidates_df = lookup_join(
        keyed_df.where(col("_size") <= byte_quota),
        strata_df.select("_stratum", fraction),
        ["_stratum"],
    )
    running_window = Window.partitionBy("_stratum").orderBy("_draw")
    within_quota = (count("*").over(running_window) <= row_quota) & (
        F.sum("_size").over(running_window) <= byte_quota
    )
    sample_df = (
        candidates_df.where("_draw < _share")
        .distinct()
        .withColumn("_fits", within_quota)
        .where("_fits")
    )
    return materialize(sample_df.select(df.columns).repartition(*df.columns))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Objective,
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective`` plus the L1 penalty ``sum(l1 * abs(x))``. ``objective`` returns a loss and its gradient.

    Uses L-BFGS with orthant projection for penalised coordinates (OWL-QN; Andrew and Gao, 2007). Stops when the
    relative improvement is at most ``tolerance``, or after ``steps`` iterations.
    """
    x, history = x0, deque(maxlen=10)
    loss, gradient = objective(x)
    loss += np.sum(l1 * np.abs(x))
    for _ in range(steps):
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + l1 * np.sign(x)
        )
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        orthant = np.sign(np.where(x == 0, -pseudo_gradient, x))
        for step_size in 0.5 ** np.arange(30):
            trial_x = x + step_size * direction
            trial_x[(l1 > 0) & (trial_x * orthant <= 0)] = 0
            trial_loss, trial_gradient = objective(trial_x)
            trial_loss += np.sum(l1 * np.abs(trial_x))
            if trial_loss <= loss + 1e-4 * min(pseudo_gradient @ (trial_x - x), 0):
                break
        else:
            return x
        if (trial_x - x) @ (trial_gradient - gradient) > 0:
            history.append((trial_x - x, trial_gradient - gradient))
        if loss - trial_loss <= tolerance * abs(loss):
            return trial_x
        x = trial_x
        loss = trial_loss
        gradient = trial_gradient
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over a history of (parameter delta, gradient delta) pairs."""
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ vector / (delta_x @ delta_grad))
        vector = vector - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    vector = vector * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - delta_grad @ vector / (delta_x @ delta_grad)) * delta_x
        )
    return vector


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place, given one gradient per parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


@dataclass(frozen=True)
class PackedSequences:
    """Variable-length sequences packed by time step, so that one array operation advances all in both directions.

    ``order[0]`` indexes the first items of all sequences, then the second items, and so on, longest sequence first.
    ``order[1]`` does the same for the reversed sequences.
    """

    order: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> PackedSequences:
        """Build the packed layout for concatenated sequences with the given lengths."""
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, rank = ragged_indices(batch_sizes)
        sequence_idx = np.argsort(-lengths, kind="stable")[rank]
        offsets = prefix_sums(lengths)
        return cls(
            np.stack(
                [offsets[sequence_idx] + step, offsets[sequence_idx + 1] - 1 - step]
            ),
            batch_sizes,
        )

    def states(self, state_size: int, initial_value: float) -> np.ndarray:
        """Allocate a buffer with one output state per item, followed by the initial states of the sequences."""
        return np.full(
            (2, self.order.shape[1] + self.widths[:1].sum(), state_size),
            initial_value,
            np.float32,
        )

    def steps(self) -> Iterator[tuple[slice, slice]]:
        """Yield the slices of the current items and their previous states for each time step."""
        start, prev_start = 0, self.order.shape[1]
        for batch_size in self.widths.tolist():
            yield slice(start, start + batch_size), slice(
                prev_start, prev_start + batch_size
            )
            start, prev_start = start + batch_size, start

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Unpack the values of both directions into the original item order."""
        values = values[:, : self.order.shape[1]]
        restored = np.empty_like(values)
        restored[[[0], [1]], self.order] = values
        return restored
