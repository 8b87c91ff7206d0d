"""Categorical rasters stored as one row per pixel or one row per square tile."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    floor,
    get,
    sort_array,
    struct,
    when,
)

from gridrisk.functions.numeric import clip
from gridrisk.functions.sql import double_literal
from gridrisk.functions.text import land_use_label
from gridrisk.operators.joins import fits_broadcast, lookup

DEFAULT_TILE_SIZE = 32


@dataclass(frozen=True)
class RasterHeader:
    """Georeferencing for a north-up raster: the outer corner of pixel (0, 0) and the pixel size."""

    west: float
    north: float
    res_x: float
    res_y: float
    epsg: int | None
    dtype: str
    classes: str | None = None

    @property
    def legend(self) -> dict[int, str]:
        """Valid ``code=label`` pairs parsed from ``classes``, keeping the last label per code."""
        matches = (
            re.fullmatch(r"(-?[0-9]+)=(.+)", pair)
            for pair in (self.classes or "").split()
        )
        labels = {int(match[1]): match[2] for match in matches if match}
        return {
            code: label for code, label in labels.items() if -(2**31) <= code < 2**31
        }


class Raster:
    """Pixels ``(row_idx, col_idx, code)`` with their header; row 0 is the northernmost."""

    def __init__(self, pixels: DataFrame, header: RasterHeader):
        self.pixels = pixels
        self.header = header

    @cached_property
    def _measured(self) -> tuple[int, int, int]:
        """Height, width and DataFrame row count."""
        size_exprs = (
            f"coalesce(max({index}) + 1, 0)" for index in ("row_idx", "col_idx")
        )
        return self.pixels.selectExpr(*size_exprs, "count(*) AS pixels").first()

    @property
    def shape(self) -> tuple[int, int]:
        """Height and width in pixels."""
        return self._measured[:2]

    @property
    def bounds(self) -> tuple[float, float, float, float]:
        """Bounding box as ``(west, south, east, north)``."""
        (height, width), header = self.shape, self.header
        return (
            header.west,
            header.north - height * header.res_y,
            header.west + width * header.res_x,
            header.north,
        )

    def centres(self) -> DataFrame:
        """Return the pixels with the ``lat`` and ``lon`` of their centres."""
        west, north, res_x, res_y = self._placement()
        return self.pixels.selectExpr(
            "*",
            f"{north} - (row_idx + 0.5D) * {res_y} AS lat",
            f"{west} + (col_idx + 0.5D) * {res_x} AS lon",
        )

    def with_land_use(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the pixel indices, ``code`` and ``land_use`` for each point.

        Points outside the raster are clamped to an edge pixel; those without coordinates get nulls.
        """
        (height, width), (west, north, res_x, res_y) = self.shape, self._placement()
        has_coords = expr("lat IS NOT NULL AND lon IS NOT NULL")
        row_idx = floor(clip(f"({north} - lat) / {res_y}", 0, max(height - 1, 0)))
        col_idx = floor(clip(f"(lon - {west}) / {res_x}", 0, max(width - 1, 0)))
        indexed = points.withColumns(
            {"row_idx": when(has_coords, row_idx), "col_idx": when(has_coords, col_idx)}
        )
        joined = self._with_codes(indexed, key)
        return joined.withColumn("land_use", when(has_coords, land_use_label("code")))

    def _with_codes(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        return lookup(
            points, self.pixels, ["row_idx", "col_idx"], key, size=self._measured[2]
        )

    def _placement(self) -> tuple[str, ...]:
        header = self.header
        return tuple(
            map(double_literal, (header.west, header.north, header.res_x, header.res_y))
        )


class TiledRaster(Raster):
    """A raster tiled by ``pixels_to_tiles``; ``extent`` is its height, width and tile count.

    Each point is joined to its tile's row and reads its code from the array by offset.
    """

    def __init__(
        self,
        tiles: DataFrame,
        header: RasterHeader,
        side: int,
        extent: tuple[int, int, int],
    ):
        self.tiles = tiles.select("tile_row", "tile_col", "codes")
        self.side = side
        exploded = self.tiles.selectExpr(
            "*", "posexplode(codes) AS (place, code)"
        ).selectExpr(
            f"tile_row * {side} + place DIV {side} AS row_idx",
            f"tile_col * {side} + place % {side} AS col_idx",
            "code",
        )
        super().__init__(exploded.filter("code IS NOT NULL"), header)
        self._measured = extent

    def _with_codes(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        tile_key = _tile_key_columns(self.side)
        tiles = self.tiles
        tiled_points = points.withColumns(tile_key)
        # Spark estimates 20 bytes per row regardless of array length; adjust for 4 bytes per code.
        effective_rows = self._measured[2] * (self.side**2 // 5 + 1)
        distinct_keys = tiled_points.select(*tile_key).distinct()
        if not fits_broadcast(tiles, effective_rows) and fits_broadcast(
            distinct_keys, distinct_keys.count()
        ):
            tiles = tiles.join(broadcast(distinct_keys), list(tile_key), "semi")
        joined = lookup(tiled_points, tiles, list(tile_key), key, size=effective_rows)
        return joined.select(
            *points.columns, get("codes", _offset_in_tile(self.side)).alias("code")
        )


def _tile_key_columns(side: int) -> dict[str, Column]:
    return {f"tile_{axis}": expr(f"{axis}_idx DIV {side}") for axis in ("row", "col")}


def _offset_in_tile(side: int) -> Column:
    return expr(f"int(row_idx % {side} * {side} + col_idx % {side})")


def pixels_to_tiles(pixels: DataFrame, side: int = DEFAULT_TILE_SIZE) -> DataFrame:
    """Pack each non-empty square tile into a row-major ``codes`` array; missing pixels are null.

    The array ends at the tile's last pixel. ``height`` and ``width`` are the dimensions of the
    smallest raster, starting at pixel (0, 0), that includes all of the tile's pixels.
    """
    if side < 1:
        raise ValueError(f"a tile must be at least one pixel wide, not {side}")
    sorted_pixels = sort_array(
        collect_list(struct(_offset_in_tile(side).alias("place"), "code"))
    )
    null_padding = (
        "array_repeat(int(NULL), pixel.place - nvl(get(found, i - 1).place, -1) - 1)"
    )
    codes = f"flatten(transform(found, (pixel, i) -> concat({null_padding}, array(pixel.code))))"
    extent_aggs = expr("max(row_idx) + 1 AS height"), expr("max(col_idx) + 1 AS width")
    return (
        pixels.withColumns(_tile_key_columns(side))
        .groupBy("tile_row", "tile_col")
        .agg(sorted_pixels.alias("found"), *extent_aggs)
        .withColumn("codes", expr(f"IF(size(found) = {side**2}, found.code, {codes})"))
        .drop("found")
    )
