"""Distance joins between points on the earth's surface."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from blotter.functions.sphere import AXES, chord_length, to_ecef_coordinates
from blotter.operators.joins import LookupTable, repartition_evenly

# Column name templates for the min and max corners, with an axis placeholder. Neighbour columns are prefixed ``near_``.
Corners = tuple[str, str]
POINT = ("{0}", "{0}")
NEAR_POINT = ("near_{0}", "near_{0}")
BOX = ("low_{0}", "high_{0}")
NEAR_BOX = ("near_low_{0}", "near_high_{0}")

_TILE_KEY = "_tile"

# Tile sizes as multiples of the radius. Smaller tiles hold fewer candidates, but each probe is replicated to more tiles.
_BROADCAST_TILE, _SHUFFLED_TILE = 1, 3


def squared_distance_sql(left: Corners = POINT, right: Corners = NEAR_POINT) -> str:
    """Return SQL for the squared Euclidean distance, in square metres, between two 3D points or bounding boxes."""
    if left[0] == left[1] and right[0] == right[1]:
        delta = f"({left[0]} - {right[0]})"
    else:
        delta = f"greatest(0D, {left[0]} - {right[1]}, {right[0]} - {left[1]})"
    return "(" + " + ".join(f"{delta} * {delta}".format(axis) for axis in AXES) + ")"


def within_distance_sql(
    metres: float, left: Corners = POINT, right: Corners = NEAR_POINT
) -> str:
    """Return SQL testing whether the minimum great-circle distance between two points or boxes is at most ``metres``."""
    return f"{squared_distance_sql(left, right)} <= {chord_length(metres) ** 2!r}D"


def bbox_aggregates() -> list[Column]:
    """Return aggregates for the bounding box of a group of points, named ``low_sx`` to ``high_sz``."""
    return [
        expr(f"{agg_func}({axis}) AS {prefix}_{axis}")
        for agg_func, prefix in (("min", "low"), ("max", "high"))
        for axis in AXES
    ]


def with_ecef_coordinates(points: DataFrame) -> DataFrame:
    """Add earth-centred (ECEF) coordinates for ``x`` and ``y`` unless already present."""
    return (
        points
        if AXES[0] in points.columns
        else points.withColumns(to_ecef_coordinates())
    )


def explode_to_cells_in_radius(
    points: DataFrame, axes: Sequence[str], radius: str, cell_size: str
) -> DataFrame:
    """Explode each point to the grid cells within ``radius`` along every axis; ``_a`` is the cell index on axis ``a``."""
    for axis in axes:
        cell_range_sql = f"sequence(floor(({axis} - {radius}) / {cell_size}), floor(({axis} + {radius}) / {cell_size}))"
        points = points.selectExpr("*", f"explode({cell_range_sql}) AS _{axis}")
    return points


def prefix_neighbour_columns(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except the join keys with ``near_``."""
    return points.toDF(
        *(name if name in keys else f"near_{name}" for name in points.columns)
    )


@dataclass(frozen=True)
class LagCondition:
    """A range join condition: the neighbour's integer ``column`` minus the centre's is between ``least`` and ``most``."""

    column: str
    least: int
    most: int

    def era_sql(self, offset: int) -> str:
        """Return SQL for the bucket containing the column plus ``offset``. Buckets are twice as wide as the lag range."""
        return f"int(floor(({self.column} + {offset}) / {max(1, 2 * (self.most - self.least))}))"


@dataclass(frozen=True)
class PointIndex:
    """A spatial index for radius searches, implemented as an equi-join on square tiles.

    The tiles lie on the faces of a cube around the earth: a point's largest coordinate selects the face, and the
    other two determine its tile. Dropping a coordinate never increases a distance, so no pair is missed.
    """

    radius_m: float
    keys: tuple[str, ...]
    points: LookupTable

    @classmethod
    def build(
        cls, points: DataFrame, radius_m: float, keys: Sequence[str] = ()
    ) -> PointIndex:
        """Index valid points for radius searches, with ``keys`` as additional join keys.

        Deduplicate or aggregate rows by location first: searches return every pair, so duplicates multiply the output.
        """
        return cls(radius_m, tuple(keys), LookupTable.of(with_ecef_coordinates(points)))

    @property
    def table(self) -> DataFrame:
        """The indexed points, with their ECEF coordinates."""
        return self.points.table

    def search(
        self,
        centres: DataFrame,
        condition: Column | None = None,
        lag: LagCondition | None = None,
    ) -> DataFrame:
        """Join each centre to the indexed points within the radius, prefixing their columns with ``near_``."""
        chord_radius = chord_length(self.radius_m)
        tile_size = chord_radius * (
            _BROADCAST_TILE if self.points.fits_broadcast else _SHUFFLED_TILE
        )
        if self.points.fits_broadcast:
            centres = repartition_evenly(centres, *centres.columns)
        join_keys = [_TILE_KEY, *self.keys]
        predicate_sql = within_distance_sql(self.radius_m)
        tiles = _with_tile_key(self.table, tile_size)
        probes = _explode_to_tiles_in_radius(
            with_ecef_coordinates(centres), chord_radius, tile_size
        )
        if lag:
            buckets_sql = f"sequence({lag.era_sql(lag.least)}, {lag.era_sql(lag.most)})"
            tiles = tiles.selectExpr("*", f"{lag.era_sql(0)} AS _era")
            probes = probes.selectExpr("*", f"explode({buckets_sql}) AS _era")
            join_keys.append("_era")
            predicate_sql = f"near_{lag.column} - {lag.column} BETWEEN {lag.least} AND {lag.most} AND {predicate_sql}"
        join_condition = (
            expr(predicate_sql)
            if condition is None
            else expr(predicate_sql) & condition
        )
        neighbours = replace(
            self.points, table=prefix_neighbour_columns(tiles, join_keys)
        )
        return neighbours.join(probes, join_keys, condition=join_condition).drop(
            _TILE_KEY, "_era"
        )


def _with_tile_key(points: DataFrame, tile_size: float) -> DataFrame:
    face_sql = "CASE WHEN abs(sx) >= greatest(abs(sy), abs(sz)) THEN 0 WHEN abs(sy) >= abs(sz) THEN 1 ELSE 2 END"
    tile_key_sql = f"xxhash64(_face, floor(_u / {tile_size!r}D), floor(_v / {tile_size!r}D)) AS {_TILE_KEY}"
    return (
        _project_to_cube_faces(points)
        .where(f"_face = {face_sql}")
        .selectExpr(*points.columns, tile_key_sql)
    )


def _explode_to_tiles_in_radius(
    points: DataFrame, radius: float, tile_size: float
) -> DataFrame:
    """Explode each point to the tiles that may contain a neighbour, including adjacent faces near a cube edge."""
    faces = _project_to_cube_faces(points).where(
        f"_height + {2 * radius!r}D >= greatest(abs(sx), abs(sy), abs(sz))"
    )
    tiles = explode_to_cells_in_radius(
        faces, ("_u", "_v"), f"{radius!r}D", f"{tile_size!r}D"
    )
    return tiles.selectExpr(
        *points.columns, f"xxhash64(_face, __u, __v) AS {_TILE_KEY}"
    )


def _project_to_cube_faces(points: DataFrame) -> DataFrame:
    """Return one row per point and ``_face``, with ``_height`` along the face normal and face coordinates ``_u``, ``_v``."""
    face_template = "named_struct('_face', {}, '_height', abs({}), '_u', {}, '_v', {})"
    face_exprs = (
        face_template.format(0, "sx", "sy", "sz"),
        face_template.format(1, "sy", "sx", "sz"),
        face_template.format(2, "sz", "sx", "sy"),
    )
    return points.selectExpr("*", f"inline(array({', '.join(face_exprs)}))")
