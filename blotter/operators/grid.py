"""A spatial grid index that turns point-in-box tests into an equi-join.

Each box is indexed under every cell it touches and each point looks up only its own cell, so a pair matches at most
once and needs no deduplication (Patel and DeWitt, "Partition Based Spatial-Merge Join", 1996).
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from blotter.operators.joins import LookupTable, lookup_join

CELL = "_cell"
BOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")

# Cell sizes are powers of two, so dividing by them is exact. A box spans at most 2**5 cells per axis.
_SPAN_BITS = 5
_FINEST_BITS, _COARSEST_BITS = -20, 1023
_EXTENT = "greatest(x_max - x_min, y_max - y_min)"

# The smallest n for which a box fits into a square of side 2**n.
EXTENT_BITS = (
    f"ceil(least(log2(greatest({_EXTENT}, pow(2, {_FINEST_BITS}))), {_COARSEST_BITS}))"
)


def cell_key_sql(size: str, column: str, row: str) -> str:
    """Build SQL that hashes a cell's size, column and row into a single join key."""
    return f"xxhash64({size}, {column}, {row})"


def cell_span_sql(low: str, high: str, size: str) -> str:
    """Build SQL for the grid column or row indices covering coordinates ``low`` to ``high``."""
    return f"sequence(floor({low} / {size}), floor({high} / {size}))"


def cell_size_sql(extent: str, sizes: str) -> str:
    """Build SQL for the first of the ascending ``sizes`` that keeps ``extent`` within the span limit, else the last."""
    eligible_sizes = f"filter({sizes}, side -> {extent} <= side * {2**_SPAN_BITS})"
    return f"coalesce(get({eligible_sizes}, 0), array_max({sizes}))"


def in_box(x: str = "x", y: str = "y") -> Column:
    """Return a predicate that is true when the point lies in the row's box, bounds included."""
    return F.expr(f"{x} >= x_min AND {x} <= x_max AND {y} >= y_min AND {y} <= y_max")


@dataclass(frozen=True)
class Grid:
    """A grid of square cells sized to the typical box, with coarser levels if some boxes are much larger."""

    sizes: tuple[float, ...]

    @classmethod
    def fit(cls, boxes: DataFrame, cell_size: float | None = None) -> Grid:
        """Fit a grid to the extents of ``boxes``. ``cell_size`` overrides the finest cell size."""
        return cls.for_extents(
            dict(boxes.groupBy(F.expr(EXTENT_BITS)).count().collect()), cell_size
        )

    @classmethod
    def for_extents(
        cls, histogram: Mapping[int, int], cell_size: float | None = None
    ) -> Grid:
        """Choose the grid levels from a histogram of box counts by :data:`EXTENT_BITS`.

        Each level is sized to the median of the boxes too large for the finer levels. It is biased towards small
        boxes when there are many, since every point in a cell is tested against every box in that cell.
        """
        levels = [math.ceil(math.log2(cell_size))] if cell_size else []
        while oversized := {
            bits: n
            for bits, n in histogram.items()
            if not levels or bits > levels[-1] + _SPAN_BITS
        }:
            levels.append(min(_quantile(oversized, 0.5), _quantile(oversized, 0.1) + 2))
        return cls(tuple(2.0**level for level in levels or [0]))

    @property
    def sizes_sql(self) -> str:
        """The cell sizes as an SQL array."""
        return "array(" + ", ".join(f"{size!r}D" for size in self.sizes) + ")"

    def with_cell_size(self, boxes: DataFrame) -> DataFrame:
        """Add ``_size``, the cell size of the level at which each box is indexed."""
        size = (
            f"{self.sizes[0]!r}D"
            if len(self.sizes) == 1
            else cell_size_sql(_EXTENT, self.sizes_sql)
        )
        return boxes.selectExpr("*", f"{size} AS _size")

    def point_cells(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Return one row per point and level, with the point's ``_cell`` at that level."""
        return points.selectExpr(
            "*", f"explode(array({', '.join(self.point_cells_sql(x, y))})) AS {CELL}"
        )

    def point_cells_sql(self, x: str, y: str) -> list[str]:
        """Build SQL for a point's cell key at each level."""
        return [
            cell_key_sql(f"{s!r}D", f"floor({x} / {s!r}D)", f"floor({y} / {s!r}D)")
            for s in self.sizes
        ]

    def occupied(self, points: DataFrame) -> DataFrame:
        """Return a representative ``x``, ``y`` and the point ``count`` for each non-empty cell at the finest level."""
        by_cell = points.groupBy(*(floor(col(axis) / self.sizes[0]) for axis in "xy"))
        cell_counts = by_cell.agg(
            F.min("x").alias("x"), F.min("y").alias("y"), count("*").alias("count")
        )
        return cell_counts.select("x", "y", "count")

    def boxes_near(
        self, boxes: DataFrame, occupied: DataFrame, extent_bits: Iterable[int]
    ) -> DataFrame:
        """Keep the boxes that may touch an :meth:`occupied` cell, without exploding them to their cells.

        In a grid whose cells are larger than the box, its lower left corner is in the same cell as any point it
        contains, or at most one cell to the left and one below.
        """
        cell_sizes = {max(2.0 ** (bits + 1), self.sizes[0]) for bits in extent_bits}
        corner_keys = [
            cell_key_sql(
                f"{s!r}D",
                f"try_add(floor(x / {s!r}D), {dx})",
                f"try_add(floor(y / {s!r}D), {dy})",
            )
            for s, dx, dy in itertools.product(cell_sizes, (0, -1), (0, -1))
        ]
        candidate_cells = occupied.selectExpr(
            f"explode(array({', '.join(corner_keys)})) AS {CELL}"
        ).distinct()
        size_sql = f"greatest(pow(2, {EXTENT_BITS} + 1), {self.sizes[0]!r}D)"
        corner_key = F.expr(
            cell_key_sql(
                size_sql, f"floor(x_min / {size_sql})", f"floor(y_min / {size_sql})"
            )
        )
        return lookup_join(
            boxes.withColumn(CELL, corner_key), candidate_cells, [CELL], "left_semi"
        ).drop(CELL)


@dataclass(frozen=True)
class BoxIndex:
    """An index of boxes by grid cell, reusable across joins with multiple point tables."""

    grid: Grid
    cells: LookupTable

    @classmethod
    def build(cls, boxes: DataFrame) -> BoxIndex:
        """Index rows with finite ``x_min``, ``y_min``, ``x_max`` and ``y_max``. Inverted boxes are dropped."""
        boxes = boxes.where("x_min <= x_max AND y_min <= y_max")
        grid = Grid.fit(boxes)
        return cls(
            grid,
            LookupTable.of(_explode_to_cells(grid.with_cell_size(boxes)).drop("_size")),
        )

    def join(
        self,
        points: DataFrame,
        condition: Column | None = None,
        x: str = "x",
        y: str = "y",
    ) -> DataFrame:
        """Join each point to every box that contains it and satisfies ``condition``."""
        predicate = in_box(x, y) if condition is None else in_box(x, y) & condition
        return self.cells.join_used_part(
            self.grid.point_cells(points, x, y), [CELL], condition=predicate
        ).drop(CELL)


def join_overlapping_boxes(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join touching or overlapping boxes with equal ``keys``, returning their other columns and their intersection.

    A pair matches at the level of its larger box, and only in the cell of the intersection's lower left corner. Smaller
    boxes are replicated to that level, and the ``_guest`` join key prevents two such replicas from matching, however
    many share a cell.
    """
    grid = Grid.fit(left.select(*BOX_COLUMNS).unionByName(right.select(*BOX_COLUMNS)))

    def explode_boxes(boxes: DataFrame, prefix: str) -> DataFrame:
        sized = grid.with_cell_size(boxes).withColumnRenamed("_size", f"{prefix}_size")
        levels = sized.selectExpr("*", f"explode({grid.sizes_sql}) AS _size").where(
            f"_size >= {prefix}_size"
        )
        return _explode_to_cells(levels).withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in BOX_COLUMNS}
        )

    overlap = {
        name: f"{'greatest' if name.endswith('min') else 'least'}(_a_{name}, _b_{name})"
        for name in BOX_COLUMNS
    }
    corner_key = cell_key_sql(
        "_size",
        f"floor({overlap['x_min']} / _size)",
        f"floor({overlap['y_min']} / _size)",
    )
    predicate = f"{overlap['x_min']} <= {overlap['x_max']} AND {overlap['y_min']} <= {overlap['y_max']} AND {CELL} = {corner_key}"
    left_cells = explode_boxes(left, "_a").selectExpr("*", "_size > _a_size AS _guest")
    right_cells = explode_boxes(right, "_b").selectExpr(
        "*", "explode(if(_size > _b_size, array(false), array(false, true))) _guest"
    )
    pairs = LookupTable.of(right_cells.drop("_size")).join(
        left_cells, [*keys, CELL, "_guest"], condition=F.expr(predicate)
    )
    attributes = [
        name
        for name in (*left.columns, *right.drop(*keys).columns)
        if name not in BOX_COLUMNS
    ]
    return pairs.selectExpr(
        *attributes, *(f"{expr} AS {name}" for name, expr in overlap.items())
    )


def with_cell_key(cells: DataFrame) -> DataFrame:
    """Replace ``_column`` and ``_row`` with the ``_cell`` join key for the level given by ``_size``."""
    return cells.selectExpr(
        "* EXCEPT (_column, _row)",
        f"{cell_key_sql('_size', '_column', '_row')} AS {CELL}",
    )


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    for axis, index_col in (("x", "_column"), ("y", "_row")):
        boxes = boxes.selectExpr(
            "*",
            f"explode({cell_span_sql(f'{axis}_min', f'{axis}_max', '_size')}) AS {index_col}",
        )
    return with_cell_key(boxes)


def _quantile(histogram: dict[int, int], q: float) -> int:
    values = sorted(histogram)
    cumulative_counts = list(itertools.accumulate(histogram[value] for value in values))
    return values[bisect.bisect_left(cumulative_counts, q * cumulative_counts[-1])]
