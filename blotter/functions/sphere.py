"""Distances and areas on a spherical earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, expr, floor, when

from blotter.functions.geometry import area_sql

EARTH_RADIUS_M = 6_371_000.0

# Earth-centred (ECEF) coordinates in metres. Grids on these axes have no discontinuity at the poles or antimeridian.
AXES = ("sx", "sy", "sz")

# Gives the Z-order curve a resolution of about half a metre.
_Z_ORDER_BITS = 26


def is_valid_lon_lat(x: str = "x", y: str = "y") -> Column:
    """Check whether the columns contain a valid longitude and latitude."""
    return expr(f"{x} >= -180 AND {x} <= 180 AND {y} >= -90 AND {y} <= 90")


def to_ecef_coordinates(x: str = "x", y: str = "y") -> dict[str, Column]:
    """Return a point's three ECEF coordinates as a mapping for ``withColumns``."""
    unit_vector = (
        f"cos(radians({y})) * cos(radians({x}))",
        f"cos(radians({y})) * sin(radians({x}))",
        f"sin(radians({y}))",
    )
    return {
        axis: expr(f"{EARTH_RADIUS_M}D * {component}")
        for axis, component in zip(AXES, unit_vector)
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def great_circle_m(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the haversine distance between two points, in metres."""
    haversine = (
        f"pow(sin(radians({y2} - {y1}) / 2), 2)"
        f" + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)"
    )
    return expr(f"{2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def area_km2(rings: str = "rings") -> Column:
    """Return the area in square kilometres using the cylindrical equal-area projection, or 0 for a null shape."""
    radius_km = EARTH_RADIUS_M / 1000
    projected_vertex = f"named_struct('x', {radius_km}D * radians(v.x), 'y', {radius_km}D * sin(radians(v.y)))"
    projected_rings = (
        f"transform({rings}, outline -> transform(outline, v -> {projected_vertex}))"
    )
    return expr(f"transform(array({projected_rings}), flat -> {area_sql('flat')})[0]")


def z_order(x: str = "x", y: str = "y") -> Column:
    """Return a point's Z-order (Morton) code, which roughly preserves spatial locality. Invalid points return null."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 moves them to the even bit positions, ready for interleaving.
        return conv(F.bin(floor(fraction * 2**_Z_ORDER_BITS)), 4, 10).cast("bigint")

    x_bits = spread_bits((col(x) + 180) / 360)
    y_bits = spread_bits((col(y) + 90) / 360)
    return when(is_valid_lon_lat(x, y), x_bits + 2 * y_bits)
