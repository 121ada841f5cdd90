"""Text feature extraction and label encoding for incidents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    when,
)

from blotter.functions.text import combine_text
from blotter.operators.filters import filter_valid_labels
from blotter.operators.joins import LookupTable
from blotter.operators.ordered import OrderedGroups
from blotter.workspace import materialize_with_totals

TEXT_COLUMNS = ("primary_type", "description")
NUM_FEATURES = 1000


def labelled(incidents: DataFrame) -> DataFrame:
    """Keep rows whose arrest flag is exactly ``true`` or ``false`` and add ``label``.

    The label is always 1 for ``true`` and 0 for ``false``, regardless of class frequency.
    """
    return filter_valid_labels(incidents).selectExpr(
        "*", "double(arrest = 'true') AS label"
    )


def with_text(incidents: DataFrame) -> DataFrame:
    """Add a ``text`` column with the type and description joined by a space."""
    return incidents.withColumn("text", combine_text(*TEXT_COLUMNS))


def build_tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Build a stage that lowercases text and splits it on every ASCII whitespace character."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def build_hashing_tf(
    input_col: str = "tokens", output_col: str = "features", buckets: int = NUM_FEATURES
) -> HashingTF:
    """Build a stage that converts tokens into hashed term frequencies."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=buckets)


def tokenize(
    df: DataFrame, input_col: str = "text", output_col: str = "tokens"
) -> DataFrame:
    """Tokenize a text column. Leading and interior empty tokens are kept; trailing ones are dropped."""
    return build_tokenizer(input_col, output_col).transform(df)


def hash_features(
    df: DataFrame,
    input_col: str = "tokens",
    output_col: str = "features",
    buckets: int = NUM_FEATURES,
) -> DataFrame:
    """Add a sparse vector of hashed term frequencies."""
    return build_hashing_tf(input_col, output_col, buckets).transform(df)


def index_labels(
    df: DataFrame,
    output_cols: Mapping[str, str],
    learn_from: DataFrame | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Encode string columns as label indices. ``output_cols`` maps each input column to its output column.

    Labels are indexed from 0 by descending frequency in ``learn_from`` (default ``df``), with ties broken in code
    point order. Null and unseen labels share the next index. Unlike ``StringIndexer``, this keeps the labels in a
    table, so it supports any cardinality. If ``labels`` is given, its order is used and no frequencies are computed.
    """
    if labels:
        positions = {
            name: array_position(lit(list(labels)), col(column))
            for column, name in output_cols.items()
        }
        indices = {
            name: when(pos > 0, pos - 1).otherwise(len(labels))
            for name, pos in positions.items()
        }
        return df.withColumns(
            {name: index.cast("int") for name, index in indices.items()}
        )
    source = df if learn_from is None else learn_from
    values = source.unpivot([], list(output_cols), "_field", "_label").where(
        "_label IS NOT NULL"
    )
    count_exprs = {column: count_if(col("_field") == column) for column in output_cols}
    counts, num_labels = materialize_with_totals(
        values.groupBy("_field", "_label").count(), **count_exprs
    )
    ranked = OrderedGroups.of(counts, "_field").with_running_totals(
        counts, [desc("count"), "_label"], _rank=lit(1)
    )
    indices = LookupTable.of(ranked.drop("count"))
    for column, output_col in output_cols.items():
        keyed = df.withColumns({"_field": lit(column), "_label": col(column)})
        index = coalesce(col("_rank") - 1, lit(num_labels[column])).cast("int")
        df = indices.join(keyed, ["_field", "_label"], "left").select(
            *df.columns, index.alias(output_col)
        )
    return df
