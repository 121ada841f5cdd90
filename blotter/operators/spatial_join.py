"""Point-in-polygon join.

Shapes are indexed by grid cell and split into small patches within each cell. Each point finds candidate shapes by an
equi-join on the cell and is then tested against a single patch, which is usually entirely inside or outside and otherwise
holds a few edges. A shape with thousands of vertices thus costs no more per point than a rectangle. Points never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64
from pyspark.sql.types import StructType

from blotter import limits
from blotter.functions import geometry
from blotter.operators.grid import (
    BOX_COLUMNS,
    CELL,
    EXTENT_BITS,
    Grid,
    in_box,
    with_cell_key,
)
from blotter.operators.joins import LookupTable, lookup_join
from blotter.operators.patches import PIECE_SCHEMA, cut_shapes
from blotter.operators.projection import with_computed_columns
from blotter.schema import POINT_TYPE
from blotter.workspace import materialize_with_totals, store

_INDEX_COLUMNS = (CELL, *BOX_COLUMNS, "_side", "_width", "_origin", "_patches")

# Estimated index size per vertex.
_BYTES_PER_VERTEX = 100


@dataclass(frozen=True)
class ShapeIndex:
    """A spatial index over a polygon layer. Build it once and reuse it across tables or streaming micro-batches."""

    grid: Grid
    cells: LookupTable
    occupied: DataFrame | None = None
    """Cells that contain points. Set only when a large layer is indexed for specific points."""

    @classmethod
    def build(
        cls,
        shapes: DataFrame,
        cell_size: float | None = None,
        for_points: DataFrame | None = None,
    ) -> ShapeIndex:
        """Index the ``rings`` column. All other columns are attributes that joins add to the matching points.

        An index built with ``for_points`` is valid only for those points. For a large layer it prunes shapes that are
        far from them, so joining one city's incidents doesn't require indexing a whole country's boundaries.
        """
        return _ShapeLayer.measure(shapes, cell_size).index(for_points)

    def join(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Return one row per point and covering shape, with the columns of both.

        Points on edges and vertices count as covered; points inside a hole don't. Duplicate points are preserved.
        """
        # The edge test doesn't support codegen. Putting it in the join condition would disable codegen for the
        # join too, and every output row would then carry a copy of all patches in its cell.
        patch = expr(_patch_sql(x, y))
        candidates = self._probe(points, x, y, "inner", patch.isNotNull())
        matches = with_computed_columns(candidates, _patch=patch).where(
            _patch_covers_sql("_patch", x, y)
        )
        return matches.drop("_patch", *_INDEX_COLUMNS)

    def left_join(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Like :meth:`join`, but keep one row with null attributes for each unmatched point."""
        if len(self.grid.sizes) == 1:
            covers = expr(_patch_covers_sql(_patch_sql(x, y), x, y))
            return self._probe(points, x, y, "left", covers).drop(*_INDEX_COLUMNS)
        # In a multi-level grid each point probes several cells, so compute the matches per distinct location first.
        return lookup_join(
            points, self.join(points.select(x, y).distinct(), x, y), [x, y], "left"
        )

    def register(self, name: str, points: DataFrame) -> None:
        """Register the index as a temporary view and three SQL functions, for joins with ``points`` (``x``, ``y``).

        The view ``NAME`` has the attributes, a ``cell`` and the shape's ``piece`` in that cell. Join it on the exploded
        ``NAME_cells(point, salt)`` and test ``ST_PatchCovers(ST_Patch(piece, point), point)``. The salt is any number
        that varies between rows. If the index is too large to broadcast, salting spreads skewed cells over several tasks.
        """
        salt_counts = self.cells.hot_key_parts(self.grid.point_cells(points), CELL) or {
            0: 1
        }
        salt_count_sql = f"coalesce(map({', '.join(f'{cell}L, {count}' for cell, count in salt_counts.items())})[{{}}], 1)".format
        replicated = self.cells.table.selectExpr(
            "*", f"explode(sequence(0L, {salt_count_sql(CELL)} - 1)) AS _part"
        )
        piece = struct(*_INDEX_COLUMNS[1:]).alias("piece")
        view = replicated.select(
            *self.cells.table.drop(*_INDEX_COLUMNS),
            xxhash64(CELL, "_part").alias("cell"),
            piece,
        )
        view.hint(
            "broadcast" if self.cells.fits_broadcast else "merge"
        ).createOrReplaceTempView(name)

        salted_key_exprs = (
            f"xxhash64({cell}, pmod(salt, {salt_count_sql(cell)}))"
            for cell in self.grid.point_cells_sql("at.x", "at.y")
        )
        in_bbox_sql = "at.x BETWEEN piece.x_min AND piece.x_max AND at.y BETWEEN piece.y_min AND piece.y_max"
        piece_type = view.schema["piece"].dataType
        patch_type = piece_type["_patches"].dataType.elementType
        definitions = {
            f"{name}_cells(at {POINT_TYPE}, salt BIGINT)": f"array({', '.join(salted_key_exprs)})",
            f"ST_Patch(piece {piece_type.simpleString()}, at {POINT_TYPE})": (
                f"if({in_bbox_sql}, {_patch_sql('at.x', 'at.y', 'piece.')}, NULL)"
            ),
            f"ST_PatchCovers(patch {patch_type.simpleString()}, at {POINT_TYPE})": (
                f"coalesce({_patch_covers_sql('patch', 'at.x', 'at.y')}, false)"
            ),
        }
        for signature, body in definitions.items():
            points.sparkSession.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
            )

    def _probe(
        self, points: DataFrame, x: str, y: str, how: str, condition: Column
    ) -> DataFrame:
        """Join each point to the shapes in its cell whose bounding box contains it and that satisfy ``condition``."""
        probes = self.grid.point_cells(points, x, y)
        cell_counts = (
            None if self.occupied is None else self.grid.point_cells(self.occupied)
        )
        return self.cells.join_used_part(
            probes, [CELL], how, when(in_box(x, y), condition), cell_counts
        )


@dataclass(frozen=True)
class _ShapeLayer:
    """Shapes with their bounding boxes, a histogram of their extents, and a grid sized to match."""

    boxed: DataFrame
    histogram: dict[int, int]
    grid: Grid
    is_large: bool

    @classmethod
    def measure(cls, shapes: DataFrame, cell_size: float | None) -> _ShapeLayer:
        shapes_with_bbox = shapes.where(geometry.has_shape()).withColumns(
            geometry.bounds()
        )
        extent_stats = (
            shapes_with_bbox.groupBy(expr(EXTENT_BITS))
            .agg(F.count("*"), F.sum(geometry.vertex_count()))
            .collect()
        )
        histogram = {bits: count for bits, count, _ in extent_stats}
        estimated_bytes = _BYTES_PER_VERTEX * sum(
            vertex_count for *_, vertex_count in extent_stats
        )
        is_large = estimated_bytes > limits.get_broadcast_threshold(shapes.sparkSession)
        return cls(
            shapes_with_bbox,
            histogram,
            Grid.for_extents(histogram, cell_size),
            is_large,
        )

    def index(self, for_points: DataFrame | None) -> ShapeIndex:
        if for_points is None or not self.is_large:
            return ShapeIndex(self.grid, _split_into_cells(self.boxed, self.grid))
        occupied, totals = materialize_with_totals(
            self.grid.occupied(for_points), cells=F.count("*")
        )
        is_sparse = totals["cells"] < sum(self.histogram.values())
        candidate_shapes = (
            self.grid.boxes_near(self.boxed, occupied, self.histogram)
            if is_sparse
            else self.boxed
        )
        return ShapeIndex(
            self.grid, _split_into_cells(candidate_shapes, self.grid), occupied
        )


def spatial_join(
    points: DataFrame,
    shapes: DataFrame,
    cell_size: float | None = None,
    compute_once: bool = False,
) -> DataFrame:
    """Join each point (``x``, ``y``) to every shape (``rings``) that covers it. Either table may be large.

    With a large layer, the coordinates are scanned twice. Set ``compute_once`` to materialize the points first in
    that case if they are expensive to compute, for example when they are parsed from text.
    """
    layer = _ShapeLayer.measure(shapes, cell_size)
    full_index = None if layer.is_large else layer.index(None)
    if compute_once and not (full_index and full_index.cells.fits_broadcast):
        points = store(points, "points")
    return (full_index or layer.index(points)).join(points)


def build_zone_index(
    zones: DataFrame, code_col: str = "zcta5ce10", output_col: str = "zip_code"
) -> ShapeIndex:
    """Build an index whose joins add the zone's ``code_col`` as ``output_col``."""
    return ShapeIndex.build(zones.select(col(code_col).alias(output_col), "rings"))


def tag_with_zone(
    points: DataFrame,
    zones: DataFrame,
    code_col: str = "zcta5ce10",
    output_col: str = "zip_code",
) -> DataFrame:
    """Add the covering zone's code to each point, with one row per matching zone. Unmatched points are dropped."""
    return spatial_join(points, zones.select(col(code_col).alias(output_col), "rings"))


def attach_geometry(
    metrics: DataFrame,
    zones: DataFrame,
    join_key: str = "zip_code",
    code_col: str = "zcta5ce10",
) -> DataFrame:
    """Inner-join per-zone metrics to the zone records on the zone code.

    The metrics are the lookup side. Otherwise Spark may broadcast the shapes, underestimating their size from the archive.
    """
    return lookup_join(zones.withColumnRenamed(code_col, join_key), metrics, [join_key])


def _split_into_cells(shapes_with_bbox: DataFrame, grid: Grid) -> LookupTable:
    shapes_with_cell_size = grid.with_cell_size(shapes_with_bbox)
    attribute_fields = [
        field for field in shapes_with_cell_size.schema if field.name != "rings"
    ]
    pieces = shapes_with_cell_size.mapInArrow(
        cut_shapes, StructType([*attribute_fields, *StructType.fromDDL(PIECE_SCHEMA)])
    )
    return LookupTable.of(with_cell_key(pieces).drop("_size"))


def _patch_sql(x: str, y: str, prefix: str = "") -> str:
    """Return SQL that looks up a point's patch in an index row. The point must be inside the row's bounding box."""
    return f"{prefix}_patches[floor({y} / {prefix}_side) * {prefix}_width + floor({x} / {prefix}_side) - {prefix}_origin]"


def _patch_covers_sql(patch: str, x: str, y: str) -> str:
    return f"array_size({patch}) = 0 OR {geometry.edges_cover_sql(patch, x, y)}"
