"""Store and load an output folder's land-use raster and boundaries, preprocessed for lookups."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from gridrisk.operators.polygons import Boundaries
from gridrisk.operators.raster import (
    DEFAULT_TILE_SIZE,
    Raster,
    RasterHeader,
    TiledRaster,
    pixels_to_tiles,
)
from gridrisk.sources import files
from gridrisk.sources.outputs import VersionedOutput, Table

TILES, COVER = "land_use_tiles", "boundary_cover"

_EXTENT_AGGS = {
    "height": "nvl(max(height), 0)",
    "width": "nvl(max(width), 0)",
    "tiles": "count(*)",
}


def store_tiles(raster: Raster, folder: str, side: int = DEFAULT_TILE_SIZE) -> None:
    """Store a raster as square tiles, together with its header and shape."""
    table = Table(
        raster.pixels.sparkSession, folder, TILES, sort_by=["tile_row", "tile_col"]
    )
    table.write(
        pixels_to_tiles(raster.pixels, side),
        _EXTENT_AGGS,
        header=asdict(raster.header),
        side=side,
    )


def load_tiles(spark: SparkSession, folder: str) -> TiledRaster | None:
    """Load the raster written by ``store_tiles``, or return ``None`` if it does not exist."""
    table = Table(spark, folder, TILES)
    if not table.exists:
        return None
    properties = table.properties
    extent = tuple(properties["summary"][name] for name in _EXTENT_AGGS)
    return TiledRaster(
        table.read(), RasterHeader(**properties["header"]), properties["side"], extent
    )


def store_cover(boundaries: Boundaries, folder: str) -> None:
    """Store prepared boundaries, committing their tiles and edges atomically."""

    def write_tables(version_path: str) -> None:
        boundaries.tiles.write.parquet(files.join(version_path, "tiles"))
        boundaries.edges.write.parquet(files.join(version_path, "edges"))

    VersionedOutput(boundaries.tiles.sparkSession, folder, COVER).publish(
        write_tables,
        tile_sizes=boundaries.tile_sizes,
        rows=[boundaries.max_tile_rows, boundaries.max_edge_rows],
    )


def load_cover(spark: SparkSession, folder: str) -> Boundaries | None:
    """Load the boundaries written by ``store_cover``, or return ``None`` if they do not exist."""
    output = VersionedOutput(spark, folder, COVER)
    if not output.exists:
        return None
    dfs = (
        spark.read.parquet(files.join(output.folder, name))
        for name in ("tiles", "edges")
    )
    return Boundaries(
        *dfs, tuple(output.properties["tile_sizes"]), *output.properties["rows"]
    )
