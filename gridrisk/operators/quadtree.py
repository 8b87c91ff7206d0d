"""Quadtrees for finding the parts of a square tile that no polygon edge intersects.

A tile is subdivided three times into 64 cells, so any set of quadrants fits in a 64-bit mask.
Subdivision stops at quadrants with no nearby edge. Such a leaf lies entirely inside or entirely
outside the polygon, so it can be classified by testing its centre.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

TREE_DEPTH = 3
CELLS_PER_SIDE = 2**TREE_DEPTH
TILE_KEY = ("feature_id", "part", "tile_x", "tile_y")

# Edges are buffered by this fraction of a cell, which far exceeds any rounding error.
CLEARANCE = 2.0**-10


def _cell_bit_sql(cell_x: str, cell_y: str) -> str:
    return f"int(pmod({cell_y}, {CELLS_PER_SIDE}) * {CELLS_PER_SIDE} + pmod({cell_x}, {CELLS_PER_SIDE}))"


def mask_contains_point(mask: str) -> str:
    """Return SQL that tests whether a tile's mask includes the cell at ``lon`` and ``lat``."""
    cell_coords = (
        f"floor({axis} / tile_size * {CELLS_PER_SIDE})" for axis in ("lon", "lat")
    )
    return f"getbit({mask}, {_cell_bit_sql(*cell_coords)}) = 1"


def compute_border_masks(edges: DataFrame) -> DataFrame:
    """Compute ``border``, the bitmask of cells touched by an edge, per polygon and tile.

    Each edge is rasterized row by row, so its cell count is proportional to its length.
    """
    endpoints = (
        f"{coord} / tile_size * {CELLS_PER_SIDE} AS {coord}"
        for coord in ("x1", "y1", "x2", "y2")
    )

    def cell_range_sql(start: str, end: str) -> str:
        low = f"least({start}, {end})"
        high = f"greatest({start}, {end})"
        return f"explode(sequence(floor({low} - {CLEARANCE}D), floor({high} + {CLEARANCE}D)))"

    def interpolate_x(y: str, horizontal_default: int) -> str:
        fraction = f"nvl(try_divide({y} - y1, y2 - y1), {horizontal_default})"
        return f"x1 + (x2 - x1) * least(greatest({fraction}, 0), 1)"

    entry_x = interpolate_x(f"cell_y - {CLEARANCE}D", 0)
    exit_x = interpolate_x(f"cell_y + 1 + {CLEARANCE}D", 1)
    return (
        edges.selectExpr("feature_id", "part", *endpoints)
        .selectExpr("*", f"{cell_range_sql('y1', 'y2')} AS cell_y")
        .selectExpr("*", f"{cell_range_sql(entry_x, exit_x)} AS cell_x")
        .withColumns(
            {f"tile_{axis}": shiftright(f"cell_{axis}", TREE_DEPTH) for axis in "xy"}
        )
        .groupBy(*TILE_KEY)
        .agg(
            expr(
                f"bit_or(shiftleft(1L, {_cell_bit_sql('cell_x', 'cell_y')})) AS border"
            )
        )
    )


def _quadrant_mask_sql(level: int, x: int, y: int) -> str:
    """Return SQL for the bitmask of a quadrant's cells; level 0 is the whole tile."""
    width = CELLS_PER_SIDE >> level
    cells = product(
        range(x * width, (x + 1) * width), range(y * width, (y + 1) * width)
    )
    mask = sum(1 << (row * CELLS_PER_SIDE + column) for column, row in cells)
    return f"bigint('{mask - (mask >> 63 << 64)}')"


def find_non_border_leaves(tiles: DataFrame) -> DataFrame:
    """Return the ``leaf`` mask and centre of each maximal quadrant with no ``border`` cells."""
    quadrants = (
        f"""struct({_quadrant_mask_sql(level, x, y)} AS leaf,
                   {_quadrant_mask_sql(level - 1, x // 2, y // 2) if level else "bigint(NULL)"} AS parent,
                   {(x + 0.5) / 2**level}D AS x, {(y + 0.5) / 2**level}D AS y)"""
        for level in range(TREE_DEPTH + 1)
        for x, y in product(range(2**level), repeat=2)
    )
    centre_exprs = (
        "(tile_x + x) * tile_size AS lon",
        "(tile_y + y) * tile_size AS lat",
    )
    return (
        tiles.selectExpr("*", f"inline(array({', '.join(quadrants)}))")
        .filter("(border & leaf) = 0 AND (parent IS NULL OR (border & parent) != 0)")
        .selectExpr(*tiles.columns, "leaf", *centre_exprs)
    )
