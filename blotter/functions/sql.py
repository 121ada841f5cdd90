"""Geometry and timestamp parsing functions for Spark SQL.

These are SQL UDFs, which Spark inlines into the calling query, so they add no Python overhead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.functions import geometry
from blotter.functions.times import timestamp_sql
from blotter.schema import POINT_TYPE, RINGS_TYPE


def register_spatial_sql(spark: SparkSession) -> None:
    """Register the spatial SQL functions for the session. Registration is idempotent.

    - ``ST_CreatePoint(x, y)``: a point, or null unless both coordinates are finite.
    - ``ST_Covers(rings, point)``: whether the point lies on a ring or inside an odd number of rings.
    - ``ST_Envelope(rings)``: the shape's ``x_min``, ``y_min``, ``x_max`` and ``y_max``.

    To join points to an entire layer without a nested loop join, see ``ShapeIndex.register``.
    """
    bbox_fields = ", ".join(
        f"'{name}', {expr}"
        for name, expr in geometry.bounds_sql("flatten(shape)").items()
    )
    definitions = {
        "ST_CreatePoint(px DOUBLE, py DOUBLE)": geometry.point_sql("px", "py"),
        f"ST_Covers(shape {RINGS_TYPE}, place {POINT_TYPE})": geometry.covers_sql(
            "shape", "place.x", "place.y"
        ),
        f"ST_Envelope(shape {RINGS_TYPE})": f"named_struct({bbox_fields})",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_time_sql(spark: SparkSession) -> None:
    """Register ``incident_time(text)``, a strict timestamp parser that returns null for invalid input."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION incident_time(text STRING) RETURN {timestamp_sql('text')}"
    )
