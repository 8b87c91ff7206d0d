"""Gaussian smoothing of daily weather fields.

The cube is partitioned into blocks by date range and square tile. Each tile also receives a halo of
neighbouring readings, so it can be smoothed independently. Block size is bounded for any grid size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridrisk.domain import VARIABLES
from gridrisk.functions.dates import EPOCH
from gridrisk.functions.sql import array_literal
from gridrisk.operators.cube import Cube
from gridrisk.operators.grid import Grid
from gridrisk.operators.joins import spread
from gridrisk.session import create_local_df

# The kernel is truncated at this many standard deviations.
KERNEL_TRUNCATE = 4

# Target number of cells and maximum number of days per block.
BLOCK_CELLS = 250_000
MAX_BLOCK_DAYS = 64

_SCHEMA = (
    f"node_id BIGINT, date DATE, {', '.join(f'{name} DOUBLE' for name in VARIABLES)}"
)


@dataclass(frozen=True)
class _TiledAxis:
    """An axis of ``size`` positions, split into tiles, with reflect padding at both ends."""

    size: int
    tile: int
    sigma: float

    @property
    def radius(self) -> int:
        return int(KERNEL_TRUNCATE * self.sigma + 0.5)

    @property
    def tiles(self) -> int:
        return math.ceil(self.size / self.tile)

    def tiles_within_reach(self, index_col: str) -> str:
        """Return SQL that emits one row per tile within the kernel radius of ``index_col``."""
        first_tile = f"greatest({index_col} - {self.radius}, 0) DIV {self.tile}"
        last_tile = (
            f"least({index_col} + {self.radius}, {self.size - 1}) DIV {self.tile}"
        )
        return f"explode(sequence({first_tile}, {last_tile}))"

    def kernel(self, tile_idx: int) -> tuple[int, np.ndarray]:
        """Return a tile's first input index and its ``weights[output offset, input offset]``."""
        targets = np.arange(
            tile_idx * self.tile, min((tile_idx + 1) * self.tile, self.size)
        )
        offsets = np.arange(-self.radius, self.radius + 1)
        wrapped = (targets[:, None] + offsets) % (2 * self.size)
        sources = np.minimum(wrapped, 2 * self.size - 1 - wrapped)
        weights = np.zeros((len(targets), np.ptp(sources) + 1))
        weight_idx = np.arange(len(targets))[:, None], sources - sources.min()
        np.add.at(weights, weight_idx, np.exp(-(offsets**2) / (2 * self.sigma**2)))
        return sources.min(), weights


def gaussian_smooth(
    cube: Cube, grid: Grid, sigma: float = 2.0, tile: int = 128
) -> DataFrame:
    """Compute the Gaussian-weighted mean of nearby non-missing values per stored day and node.

    ``sigma`` is measured in grid cells. Positions beyond an edge are reflected back into the grid.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")
    lats, lons = (
        _TiledAxis(size, tile, sigma)
        for size in (grid.extent.height, grid.extent.width)
    )
    stored_days = np.array([(day - EPOCH).days for day in cube.calendar.days], np.int32)
    if not len(stored_days) or not lats.size:
        return create_local_df(cube.current.sparkSession, [], _SCHEMA)
    tile_cells = min(tile, lats.size) * min(tile, lons.size)
    block_days = min(math.ceil(BLOCK_CELLS / tile_cells), MAX_BLOCK_DAYS)

    def smooth_block(key: tuple, nodes: pa.Table, readings: pa.Table) -> pa.Table:
        quotient, tile_column = divmod(key[0].as_py(), lons.tiles)
        period, tile_row = divmod(quotient, lats.tiles)
        days = stored_days[stored_days // block_days == period]
        (top, lat_kernel), (left, lon_kernel) = lats.kernel(tile_row), lons.kernel(
            tile_column
        )
        day, row, column = (
            readings[name].to_numpy() for name in ("day", "lat_idx", "lon_idx")
        )
        input_idx = np.searchsorted(days, day), row - top, column - left
        output_idx = (
            ...,
            nodes["row_in_tile"].to_numpy(),
            nodes["column_in_tile"].to_numpy(),
        )
        result = {
            "node_id": np.tile(nodes["node_id"].to_numpy(), len(days)),
            "date": pa.array(np.repeat(days, len(nodes)), pa.date32()),
        }
        for name in VARIABLES:
            values = readings[name].to_numpy()
            fields = np.zeros((2, len(days), lat_kernel.shape[1], lon_kernel.shape[1]))
            fields[0][input_idx], fields[1][input_idx] = np.nan_to_num(
                values
            ), ~np.isnan(values)
            sums, weights = (lat_kernel @ fields @ lon_kernel.T)[output_idx].reshape(
                2, -1
            )
            null_mask = weights == 0
            result[name] = pa.array(
                sums / np.where(null_mask, 1, weights), mask=null_mask
            )
        return pa.table(result)

    # Spark sorts by a single numeric key several times faster than by three columns.
    block_key = (
        f"(period * {lats.tiles} + tile_row) * {lons.tiles} + tile_column AS block"
    )
    indexed_nodes = grid.indexed_nodes.select("node_id", "lat_idx", "lon_idx")
    periods = np.unique(stored_days // block_days)
    nodes = (
        spread(indexed_nodes, "node_id", len(periods))
        .selectExpr(
            "node_id",
            f"explode({array_literal(periods, 'BIGINT')}) AS period",
            f"lat_idx DIV {tile} AS tile_row",
            f"lon_idx DIV {tile} AS tile_column",
            f"lat_idx % {tile} AS row_in_tile",
            f"lon_idx % {tile} AS column_in_tile",
        )
        .selectExpr(block_key, "node_id", "row_in_tile", "column_in_tile")
    )
    readings = (
        cube.current.join(indexed_nodes, "node_id")
        .selectExpr("*", f"floor(unix_date(date) / {block_days}) AS period")
        .selectExpr("*", f"{lats.tiles_within_reach('lat_idx')} AS tile_row")
        .selectExpr("*", f"{lons.tiles_within_reach('lon_idx')} AS tile_column")
        .selectExpr(
            block_key, "unix_date(date) AS day", "lat_idx", "lon_idx", *VARIABLES
        )
    )
    blocks = nodes.groupBy("block").cogroup(readings.groupBy("block"))
    return blocks.applyInArrow(smooth_block, _SCHEMA)
