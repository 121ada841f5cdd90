"""Reproducible train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

SEED = 12345
SPLIT_WEIGHTS = (0.8, 0.2)

_NUM_HASH_BUCKETS = 1 << 30


def assign_split(
    key: str = "id", weights: tuple[float, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Assign ``train`` or ``test`` deterministically by hashing the key and seed. Null keys go to ``train``."""
    is_test = f"pmod(xxhash64({int(seed)}L, {key}), {_NUM_HASH_BUCKETS}) < {int(_NUM_HASH_BUCKETS * weights[1] / sum(weights))}"
    return expr(f"if({key} IS NOT NULL AND {is_test}, 'test', 'train')")


def assign_fold(num_folds: int, key: str = "id", seed: int = SEED) -> Column:
    """Assign a zero-based fold by hashing the key and seed. Rows with a null key are hashed by location and time."""
    hash_expr = f"if({key} IS NULL, xxhash64({int(seed)}L, x, y, date_text), xxhash64({int(seed)}L, {key}))"
    return expr(f"int(pmod({hash_expr}, {int(num_folds)}))")


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = "id",
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets without stratification.

    Rows with the same ``key`` go to the same split regardless of partitioning. If ``key`` is None, rows are sampled
    independently, and the split is reproducible only with the same partitioning.
    """
    if key is None:
        train_df, test_df = df.randomSplit(list(weights), seed)
        return train_df, test_df
    split = assign_split(key, weights, seed)
    return df.where(split == "train"), df.where(split == "test")
