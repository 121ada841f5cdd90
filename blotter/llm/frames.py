"""Helpers for reading and adding DataFrame columns while preserving the other input columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from blotter.operators.projection import quoted, with_computed_columns
from blotter.workspace import materialize

CHUNK_BYTES = 1 << 20

# Spark's default suits small rows. With long texts, each task would hold several 64 MB batches off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], size_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Split batches on row boundaries into chunks of at most ``size_bytes``. An oversized row gets its own chunk."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > size_bytes:
            n_rows = math.ceil(len(batch) / math.ceil(batch.nbytes / size_bytes))
            yield from iter_chunks(
                (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)),
                size_bytes,
            )
        elif len(batch):
            yield batch


def annotate(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``source`` and add the returned columns, which must be in ``schema`` order.

    Only ``source`` is serialized to Python, and only once, even if the result is filtered. Task memory scales with
    ``chunk_bytes`` or the largest single value. Sets a small Arrow batch size on the session if none is configured.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches, chunk_bytes):
            results = [
                _to_arrow_array(values, field.type)
                for values, field in zip(compute(chunk), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(results, fields=fields)
        # The Python worker is reused across tasks and would otherwise retain its peak memory while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)
    frame = PositionalFrame.of(df, source=source)
    computed_df = with_computed_columns(
        frame.rows, result=arrow_udf(compute_chunks, result_type)("source")
    )
    return frame.restore(
        computed_df, **{name: col("result")[name] for name in result_type.names}
    )


@dataclass(frozen=True)
class PositionalFrame:
    """A DataFrame whose input columns have positional aliases, to avoid collisions with an operator's own columns."""

    rows: DataFrame
    names: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, **working_columns: Column) -> PositionalFrame:
        """Alias the columns of ``df`` by position and append ``working_columns``."""
        names = {f"_given_{position}": name for position, name in enumerate(df.columns)}
        return cls(
            df.select("*", *working_columns.values()).toDF(*names, *working_columns),
            names,
        )

    @classmethod
    def of_documents(
        cls, df: DataFrame, id_column: str, text_column: str
    ) -> PositionalFrame:
        """Build a frame with the working columns ``id``, ``text`` (never null) and ``row`` (a unique key).

        The ID is used as the key if it is unique and non-null. Otherwise, rows get a surrogate key in read order
        and are materialized to shared storage, so that the keys are stable across task retries.
        """
        frame = cls.of(df, id=column(id_column), text=sanitize_text(text_column))
        if (
            not frame.rows.groupBy("id")
            .count()
            .where("count > 1 OR id IS NULL")
            .count()
        ):
            return cls(frame.rows.withColumn("row", col("id")), frame.names)
        keyed_df = materialize(
            frame.rows.select(*frame.names, monotonically_increasing_id().alias("row"))
        )
        aliases = {name.lower(): alias for alias, name in frame.names.items()}
        working_columns = {
            "id": column(aliases[id_column.lower()]),
            "text": sanitize_text(aliases[text_column.lower()]),
        }
        return cls(keyed_df.withColumns(working_columns), frame.names)

    def restore(self, rows: DataFrame, **new_columns: Column) -> DataFrame:
        """Select the input columns under their original names and append ``new_columns``, replacing same-named ones."""
        input_columns = [
            col(alias).alias(name)
            for alias, name in self.names.items()
            if name.lower() not in new_columns
        ]
        return rows.select(
            *input_columns, *(value.alias(name) for name, value in new_columns.items())
        )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
