"""Tests for training data sampling and the optimiser."""

from collections import Counter

import numpy as np
import pytest

from blotter.llm.learning import bounded_sample, minimize


def test_bounded_sample_respects_limits_includes_rare_groups_and_ignores_partitioning(
    spark,
):
    rows = (
        [(f"{n:020}", "common") for n in range(2000)]
        + [("rare text", "rare")] * 3
        + [("x" * 9000, "rare")]
    )
    df = spark.createDataFrame(rows, "text string, lang string")
    sample, repartitioned_sample = (
        sorted(bounded_sample(df.repartition(n), 200, 3000, by="lang").collect())
        for n in (1, 7)
    )
    group_sizes = Counter(row.lang for row in sample)
    assert (
        sample == repartitioned_sample
        and group_sizes["rare"] == 1
        and 50 <= group_sizes["common"] <= 1500 // 20
    )
    assert 70 <= bounded_sample(df, 100).count() <= 100


def test_minimize_finds_sparse_solution_with_l1_penalty():
    curvature = np.array([1.0, 30.0, 0.5, 4.0])
    centre = np.array([3.0, -2.0, 1.0, 0.1])

    def quadratic_objective(point):
        return curvature @ (point - centre) ** 2 / 2, curvature * (point - centre)

    solution = minimize(quadratic_objective, np.zeros(4), l1=1.0, tolerance=1e-12)
    assert solution[:2] == pytest.approx([2.0, -2 + 1 / 30], abs=1e-4) and solution[
        2:
    ].tolist() == [0, 0]
    assert minimize(quadratic_objective, np.zeros(4), tolerance=1e-12) == pytest.approx(
        centre, abs=1e-4
    )
