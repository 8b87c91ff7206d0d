"""Exact nearest-site search for every pixel, without a cross join of pixels and sites.

The raster is recursively subdivided into square cells, each inheriting its parent's candidate
sites. The candidate nearest to the cell's centre is its anchor; a candidate that is farther than
the anchor from every point in the cell is pruned (the filtering step of Kanungo et al., 2002). Each
tile is left with the sites in and just around it or, in a large empty region, a few sites on the
region's nearest edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridrisk.operators.joins import lookup, spread
from gridrisk.workspace import materialized

CELL_KEY = ["cell_row", "cell_column"]
SITE_COLUMNS = ["site_id", "site_row", "site_column", "site_code"]

# Cells shrink by this factor per side from one level to the next.
REFINEMENT_FACTOR = 4
SITES_PER_STEP = 64


def find_nearest_sites(
    pixels: DataFrame, sites: DataFrame, tile: int = 32
) -> DataFrame:
    """Add the nearest ``site_id``, ``dist2`` and ``site_code`` to ``(row_idx, col_idx, code)`` pixels.

    ``dist2`` is the squared distance in pixels, and ties go to the lowest ``site_id``. Sites
    with a null code are ignored; if no sites remain, the three columns are null.
    """
    valid_sites = (
        sites.filter("code IS NOT NULL")
        .groupBy(expr("row_idx AS site_row"), expr("col_idx AS site_column"))
        .agg(
            expr("min(site_id) AS site_id"), expr("min_by(code, site_id) AS site_code")
        )
    )
    tiled_pixels = pixels.selectExpr(
        "row_idx",
        "col_idx",
        "code",
        f"row_idx DIV {tile} AS cell_row",
        f"col_idx DIV {tile} AS cell_column",
    )
    tiles = materialized(tiled_pixels.select(*CELL_KEY).distinct())
    max_tile_idx = (
        tiles.selectExpr("max(greatest(cell_row, cell_column))").first()[0] or 0
    )
    tiles_per_cell = REFINEMENT_FACTOR
    while tiles_per_cell <= max_tile_idx:
        tiles_per_cell *= REFINEMENT_FACTOR

    candidates = valid_sites.selectExpr(
        *SITE_COLUMNS, "0L AS cell_row", "0L AS cell_column"
    )
    while tiles_per_cell > 1:
        tiles_per_cell //= REFINEMENT_FACTOR
        cells = tiles.selectExpr(
            *(f"{c} DIV {tiles_per_cell} AS {c}" for c in CELL_KEY)
        ).distinct()
        candidates = materialized(
            _refine_candidates(candidates, cells, tiles_per_cell * tile)
        )

    schema = "row_idx BIGINT, col_idx BIGINT, code INT, site_id BIGINT, dist2 BIGINT, site_code INT"
    by_tile = tiled_pixels.groupBy(*CELL_KEY).cogroup(candidates.groupBy(*CELL_KEY))
    return by_tile.applyInArrow(_find_nearest_in_tile, schema)


def _refine_candidates(
    candidates: DataFrame, cells: DataFrame, cell_size: int
) -> DataFrame:
    """Propagate candidates to child ``cells``, ``cell_size`` pixels wide, where they can be nearest."""
    children = (
        spread(candidates, "site_id", REFINEMENT_FACTOR**2)
        .selectExpr("*", f"explode(sequence(0, {REFINEMENT_FACTOR**2 - 1})) AS child")
        .selectExpr(
            *SITE_COLUMNS,
            f"(cell_row * {REFINEMENT_FACTOR} + child DIV {REFINEMENT_FACTOR}) * {cell_size} AS top",
            f"(cell_column * {REFINEMENT_FACTOR} + child % {REFINEMENT_FACTOR}) * {cell_size} AS left",
        )
    )
    occupied_cells = cells.selectExpr(
        f"cell_row * {cell_size} AS top", f"cell_column * {cell_size} AS left"
    )
    cell_candidates = lookup(
        children, occupied_cells, ["top", "left"], ["site_id"], "inner"
    )
    centre_offset = (cell_size - 1) / 2
    centre_distance = f"hypot(site_row - top - {centre_offset}D, site_column - left - {centre_offset}D)"
    anchors = cell_candidates.groupBy("top", "left").agg(
        expr(f"min_by(site_row, {centre_distance}) AS anchor_row"),
        expr(f"min_by(site_column, {centre_distance}) AS anchor_column"),
    )
    # A site's margin over the anchor is largest at the cell corner farthest in the site's direction.
    corner_row = f"IF(site_row > anchor_row, top + {cell_size - 1}, top)"
    corner_column = f"IF(site_column > anchor_column, left + {cell_size - 1}, left)"
    dist2_margin = (
        f"(site_row - anchor_row) * (2 * {corner_row} - site_row - anchor_row)"
        f" + (site_column - anchor_column) * (2 * {corner_column} - site_column - anchor_column)"
    )
    return (
        lookup(
            cell_candidates,
            materialized(anchors),
            ["top", "left"],
            ["site_id"],
            "inner",
        )
        .filter(f"{dist2_margin} >= 0")
        .selectExpr(
            *SITE_COLUMNS,
            f"top DIV {cell_size} AS cell_row",
            f"left DIV {cell_size} AS cell_column",
        )
    )


def _find_nearest_in_tile(pixels: pa.Table, sites: pa.Table) -> pa.Table:
    sites = sites.sort_by("site_id")
    rows, columns = (
        pixels[name].to_numpy()[:, None] for name in ("row_idx", "col_idx")
    )
    nearest_idx = np.full(len(pixels), -1)
    min_dist2 = np.full(len(pixels), np.iinfo(np.int64).max)
    for start in range(0, len(sites), SITES_PER_STEP):
        batch = sites.slice(start, SITES_PER_STEP)
        dist2 = (rows - batch["site_row"].to_numpy()) ** 2
        dist2 += (columns - batch["site_column"].to_numpy()) ** 2
        batch_min = dist2.min(axis=1)
        nearest_idx = np.where(
            batch_min < min_dist2, start + dist2.argmin(axis=1), nearest_idx
        )
        min_dist2 = np.minimum(batch_min, min_dist2)
    nearest_sites = sites.take(pa.array(nearest_idx, mask=nearest_idx < 0))
    return (
        pixels.select(["row_idx", "col_idx", "code"])
        .append_column("site_id", nearest_sites["site_id"])
        .append_column("dist2", pa.array(min_dist2, mask=nearest_idx < 0))
        .append_column("site_code", nearest_sites["site_code"])
    )
