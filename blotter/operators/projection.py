"""Helpers for renaming, casting and deriving columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from blotter.functions.casts import lenient_cast
from blotter.schema import EXPORT_HEADER, INCIDENT_TYPES, PREPARED_TYPES

# Maps normalized headers (lowercase, no spaces or underscores) to stored column names.
_STORED_NAMES = {
    **{name.replace("_", ""): name for name in PREPARED_TYPES},
    "date": "date_text",
    "year": "year_text",
}


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def stored_name(name: str) -> str:
    """Return the stored name for a header such as ``Case Number`` or ``CaseNumber``; unknown names are unchanged."""
    return _STORED_NAMES.get(re.sub(r"[ _]", "", name).lower(), name)


def to_compact_header(column_name: str) -> str:
    """Return the export header for a stored column with spaces removed, such as ``CaseNumber``."""
    headers = [*EXPORT_HEADER.split(","), "ZIP Code"]
    return next(
        header.replace(" ", "")
        for header in headers
        if stored_name(header) == column_name
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename any incident columns in ``df`` to their stored names."""
    names = [stored_name(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def with_computed_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns with expensive expressions, such as text parsing.

    Catalyst inlines a projected expression into every filter that uses it. Wrapping it in a single-row generator
    evaluates it only once, while filters on other columns are still pushed down to the scan.
    """
    temp_names = {name: f"_new_{name}" for name in exprs if name in df.columns}
    fields = [expr.alias(temp_names.get(name, name)) for name, expr in exprs.items()]
    generated = df.select("*", inline(array(struct(*fields))))
    if not temp_names:
        return generated
    names = dict.fromkeys([*df.columns, *exprs])
    return generated.selectExpr(
        *(f"{quoted(temp_names.get(name, name))} AS {quoted(name)}" for name in names)
    )


def select_typed_columns(
    df: DataFrame, types: Mapping[str, str] = INCIDENT_TYPES
) -> DataFrame:
    """Select the columns of ``types`` in order, leniently casting those whose data type differs."""
    current_types = dict(df.dtypes)
    casts = {
        name: lenient_cast(name, dtype)
        for name, dtype in types.items()
        if current_types.get(name) != dtype
    }
    return (with_computed_columns(df, **casts) if casts else df).selectExpr(*types)


def derive_columns(
    df: DataFrame,
    add: Mapping[str, Column] | None = None,
    keep: Sequence[str] | Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``add``, select those in ``keep`` (a mapping also renames them) and drop those in ``drop``."""
    derived = df.withColumns(dict(add)) if add else df
    if keep is not None:
        aliases = keep if isinstance(keep, Mapping) else {name: name for name in keep}
        derived = derived.selectExpr(
            *(f"{quoted(name)} AS {quoted(alias)}" for name, alias in aliases.items())
        )
    return derived.drop(*drop) if drop else derived


def with_totals(df: DataFrame, source: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates of ``source`` to every row of ``df`` using a single scalar subquery."""
    summary = source.agg(
        struct(*(total.alias(name) for name, total in totals.items()))
    ).scalar()
    return (
        df.withColumn("_totals", summary).selectExpr("*", "_totals.*").drop("_totals")
    )
