"""Learn from labeler votes without ground truth (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016).

Each pass over the examples is a Spark aggregation. Only model parameters are collected to the driver between passes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, posexplode, when

from blotter.llm.learning import bounded_sample, minimize
from blotter.workspace import materialize

FEATURE_SLOTS = 4096

# Strength of each labeler's reliability prior: a fixed pseudo-count or a fraction of its votes, whichever is larger.
_PRIOR_VOTES, _PRIOR_SHARE = 20, 0.05
_TOLERANCE = 2e-3
_L2_PENALTY = 0.1


def posterior(reliabilities: Sequence[float]) -> Column:
    """Return the positive-class probability given ``votes``, assuming independent labelers.

    Each vote is 1 (positive), -1 (negative) or 0 (abstain).
    """
    log_odds = np.log(reliabilities) - np.log1p(-np.array(reliabilities))
    return _sigmoid(
        f"aggregate(zip_with(votes, {_array_literal_sql(log_odds)}, (vote, odds) -> vote * odds), 0D, (a, b) -> a + b)"
    )


def estimate_reliabilities(votes_df: DataFrame, priors: Sequence[float]) -> list[float]:
    """Estimate each labeler's accuracy by expectation-maximization over all ``votes``, starting from ``priors``.

    Rows are first aggregated by vote pattern; ``n`` labelers produce at most ``3 ** n`` patterns.
    Rows with a single vote are ignored because they carry no information about labeler agreement.
    """
    patterns = (
        votes_df.where("size(array_remove(votes, 0)) > 1").groupBy("votes").count()
    )
    patterns = materialize(patterns.repartition(1)).coalesce(1)
    votes = patterns.select("*", posexplode("votes").alias("labeler", "vote")).where(
        "vote != 0"
    )
    reliabilities = list(priors)
    while True:
        positive_prob = posterior(reliabilities)
        previous = list(reliabilities)
        correct = col("count") * when(col("vote") > 0, positive_prob).otherwise(
            1 - positive_prob
        )
        for labeler, expected_correct, num_votes in (
            votes.groupBy("labeler").agg(F.sum(correct), F.sum("count")).collect()
        ):
            prior_weight = max(_PRIOR_VOTES, _PRIOR_SHARE * num_votes)
            reliabilities[labeler] = (
                expected_correct + prior_weight * priors[labeler]
            ) / (num_votes + prior_weight)
        if np.allclose(reliabilities, previous, rtol=0, atol=_TOLERANCE):
            return reliabilities


def fit_classifier(
    votes_df: DataFrame, reliabilities: Sequence[float], max_examples: int
) -> list[float]:
    """Fit a logistic regression on hashed ``features``, using the posterior given ``votes`` as soft labels.

    Trains on at most ``max_examples`` distinct examples, allocated equally across vote patterns.
    Returns one weight per feature slot.
    """
    sample = bounded_sample(
        votes_df.select("votes", "features").distinct(), max_examples, by="votes"
    )
    examples = sample.select("features", posterior(reliabilities).alias("target"))
    examples = materialize(
        examples.repartition(1).sortWithinPartitions("features", "target")
    ).coalesce(1)
    scale = np.zeros(FEATURE_SLOTS)
    for slot, count in (
        examples.select(explode("features").alias("slot"))
        .groupBy("slot")
        .count()
        .collect()
    ):
        scale[slot] = (1 + count) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        terms = examples.selectExpr("*", f"{_logit_sql(weights)} AS logit").selectExpr(
            "explode(features) AS slot",
            "(greatest(logit, 0) + log1p(exp(-abs(logit))) - target * logit) / size(features) AS loss",
            "1 / (1 + exp(-logit)) - target AS error",
        )
        loss = _L2_PENALTY * (weights @ weights) / 2
        gradient = _L2_PENALTY * weights
        for slot, slot_loss, error in (
            terms.groupBy("slot").sum("loss", "error").collect()
        ):
            loss += slot_loss
            gradient[slot] += error
        return loss, gradient * scale

    return (
        minimize(objective, np.zeros(FEATURE_SLOTS), steps=25, tolerance=1e-3) * scale
    ).tolist()


def probability(weights: Sequence[float]) -> Column:
    """Return the positive-class probability predicted from a row's ``features`` with the given weights."""
    return _sigmoid(_logit_sql(weights))


def _logit_sql(weights: Sequence[float]) -> str:
    return f"aggregate(features, 0D, (sum, slot) -> sum + {_array_literal_sql(weights)}[slot])"


def _sigmoid(logit: str) -> Column:
    return expr(f"1 / (1 + exp(-{logit}))")


def _array_literal_sql(values: Sequence[float]) -> str:
    """Encode ``values`` as a single SQL literal so Spark can reuse its generated code when they change."""
    return f"from_json('{json.dumps(list(map(float, values)))}', 'array<double>')"
