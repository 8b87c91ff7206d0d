"""Validate and ingest delivered weather files and land-use sheets, and build risk maps."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit

from gridrisk.domain import NO_DATA_CODE, VARIABLES, WGS84
from gridrisk.operators.cube import Cube
from gridrisk.operators.grid import Grid, build_grid_nodes
from gridrisk.operators.joins import lookup, spread
from gridrisk.operators.raster import Raster, RasterHeader
from gridrisk.operators.regions import with_regions
from gridrisk.plans.ingest import read_cube
from gridrisk.progress import Progress
from gridrisk.schemas import SOURCE_SCHEMAS
from gridrisk.sources import binary, geotiff, netcdf
from gridrisk.sources.catalog import Catalog
from gridrisk.sources.outputs import PARTITION_BY_DAY, Table
from gridrisk.stored_cube import StoredCube
from gridrisk.stored_places import store_tiles
from gridrisk.territory import STORED_STATIC_NODES, Territory
from gridrisk.workspace import briefly_materialized, resolve_output_folder

SHEET_DTYPE = "uint8"

# Maximum offset of any sheet pixel from the reference grid, as a fraction of a pixel.
MAX_MISALIGNMENT = 0.01


def _filter_valid_files(
    catalog: Catalog, name: str, validator: Callable, out_dir: str
) -> DataFrame:
    """Return the files that pass ``validator`` and record the rejected files with their errors."""
    files = spread(
        catalog.read_verbatim(name), "file_id", binary.DECODE_EXPANSION_FACTOR
    )
    invalid = (
        binary.with_validation_error(files, validator)
        .filter("problem IS NOT NULL")
        .drop("content")
    )
    table = Table(catalog.spark, out_dir, f"refused_{name}").write(
        invalid, {"files": "count(*)"}
    )
    return files.join(table.read(), "file_id", "anti")


def grid_mesh_from_axes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store a complete node grid from the Cartesian product of the delivered weather files' axes.

    Files that are corrupt or use unexpected units are rejected. ``days`` counts the distinct dates
    on which any file has a value at the node.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    files = _filter_valid_files(
        Catalog(spark, data_dir), "netcdf_files", netcdf.decode_weather, out_dir
    )
    nodes = build_grid_nodes(netcdf.coordinates(files))
    Table(spark, out_dir, "grid_nodes", SOURCE_SCHEMAS["grid_nodes"]).write(nodes)
    non_empty_readings = netcdf.readings(files).dropna(
        how="all", subset=list(VARIABLES)
    )
    days = non_empty_readings.groupBy("lat", "lon").agg(
        count_distinct("date").alias("days")
    )
    return (
        nodes.join(days, ["lat", "lon"], "left")
        .select(*nodes.columns, "days")
        .fillna(0, "days")
    )


def store_delivered_weather(catalog: Catalog, out_dir: str) -> None:
    """Write the cube and nodes from the valid files, using ``file_id`` as ``reading_id``."""
    stored_cube = StoredCube(catalog.spark, out_dir)
    files = _filter_valid_files(catalog, "netcdf_files", netcdf.decode_weather, out_dir)
    grid = Grid(
        stored_cube.nodes.write(build_grid_nodes(netcdf.coordinates(files))).read()
    )
    cells = grid.with_indices(netcdf.readings(files, carried=["file_id"]))
    node_id_expr = f"bigint(lat_idx) * {grid.extent.width} + lon_idx AS node_id"
    readings = cells.selectExpr(
        node_id_expr, "date", "file_id AS reading_id", *VARIABLES
    )
    with briefly_materialized(readings) as decoded:
        stored_cube.replace(Cube(decoded))


def netcdf_file_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered weather files into a stored cube for downstream grid jobs.

    For each node and day, keeps the entire row from the latest file, including missing values.
    Files that are corrupt or use unexpected units are recorded in ``refused_netcdf_files``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store_delivered_weather(Catalog(spark, data_dir), out_dir)
    return read_cube(spark, out_dir).withColumnRenamed("reading_id", "file_id")


def examine_sheet(content: bytes, lattice: RasterHeader) -> None:
    """Raise if a GeoTIFF is corrupt, has the wrong CRS or dtype, or does not fit ``lattice``."""
    header = geotiff.decode_header(content)
    if header.epsg != WGS84:
        raise ValueError(f"the sheet is in EPSG:{header.epsg}, not in EPSG:{WGS84}")
    if header.dtype != SHEET_DTYPE:
        raise ValueError(f"the sheet holds {header.dtype}, not {SHEET_DTYPE}")
    block_ends = [
        (r + b.shape[0], c + b.shape[1]) for r, c, b in geotiff.decode_blocks(content)
    ]
    height, width = max(block_ends)
    for offset, size, res, expected_res in (
        (lattice.north - header.north, height, header.res_y, lattice.res_y),
        (header.west - lattice.west, width, header.res_x, lattice.res_x),
    ):
        if not size * abs(res / expected_res - 1) <= MAX_MISALIGNMENT:
            raise ValueError(
                f"the sheet has a resolution of {res:g}, not of {expected_res:g}"
            )
        if abs(offset / expected_res - round(offset / expected_res)) > MAX_MISALIGNMENT:
            raise ValueError("the sheet is not aligned with the raster's pixels")
        if round(offset / expected_res) < 0:
            raise ValueError(
                "the sheet reaches beyond the raster's northern or western edge"
            )


def build_mosaic(territory: Territory, out_dir: str) -> Raster:
    """Mosaic the valid sheets into one raster, preferring the latest sheet with data per pixel."""
    lattice = replace(territory.raster_header, dtype=SHEET_DTYPE)
    validator = partial(examine_sheet, lattice=lattice)
    files = _filter_valid_files(territory.tables, "geotiff_files", validator, out_dir)
    latest_value = f"max_by(value, IF(value = {NO_DATA_CODE}, -1, file_id))"
    pixels = geotiff.pixels(files, lattice, ["file_id"]).groupBy("row_idx", "col_idx")
    return Raster(pixels.agg(expr(f"int({latest_value}) AS code")), lattice)


def geotiff_sheet_mosaic(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Mosaic the delivered land-use sheets onto the reference raster grid and store the pixels.

    Sheets that are corrupt, have the wrong dtype or CRS, or do not fit the grid are recorded in
    ``refused_geotiff_files``. Where sheets overlap, the latest one with data takes precedence.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    pixels = build_mosaic(Territory(spark, data_dir), out_dir).pixels
    return Table(spark, out_dir, "land_use_pixels").write(pixels).read()


def with_region_ids(scores: DataFrame, threshold: float) -> DataFrame:
    """Add ``region_id``: the minimum node id in a row's warning region, or null below threshold."""
    is_high_risk = coalesce(col("prob") >= threshold, lit(False))
    regions = with_regions(scores.filter(is_high_risk))
    region_ids = regions.groupBy("date", "region").agg(
        F.min("node_id").alias("region_id")
    )
    labelled = lookup(regions, region_ids, ["date", "region"], ["node_id"], "inner")
    labelled = labelled.select(*scores.columns, "region_id")
    return labelled.unionByName(scores.filter(~is_high_risk), allowMissingColumns=True)


def _store_risk_maps(territory: Territory, maps_table: Table, threshold: float) -> None:
    node_cols = ["node_id", "lat", "lon", "land_use", "municipality_id"]
    nodes = territory.static_nodes.select(*node_cols, "lat_idx", "lon_idx")
    scores = territory.risk_maps(territory.cube.calendar.days, nodes)
    with briefly_materialized(scores.select("date", *nodes.columns, "prob")) as scored:
        maps_df = with_region_ids(scored, threshold).select(
            "date", *node_cols, "prob", "region_id"
        )
        maps_table.write(maps_df)


def delivered_files_to_risk_maps(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Build daily risk maps with warning regions from the delivered files, on their native grid.

    Nodes, cube, normals, land-use tiles and static features are stored as intermediate outputs, and
    the saved classifier scores maps from them. Interrupted runs resume at the first unfinished stage.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    progress = Progress(
        spark, out_dir, "delivered_files", source=data_dir, threshold=threshold
    )
    maps_table = Table(spark, out_dir, "delivered_risk_maps", layout=PARTITION_BY_DAY)
    # Each stage reloads the directory so that it picks up the outputs of earlier stages.
    load_territory = partial(Territory, spark, data_dir, out_dir)

    def store_normals() -> None:
        StoredCube(spark, out_dir).renew_normals()

    def store_static_nodes() -> None:
        Table(spark, out_dir, STORED_STATIC_NODES).write(
            load_territory().assign_nodes()
        )

    progress.run(
        "weather", lambda: store_delivered_weather(load_territory().tables, out_dir)
    )
    progress.run("normals", store_normals)
    progress.run(
        "land_use",
        lambda: store_tiles(build_mosaic(load_territory(), out_dir), out_dir),
    )
    progress.run("static_nodes", store_static_nodes)
    progress.run(
        "maps", lambda: _store_risk_maps(load_territory(), maps_table, threshold)
    )
    return maps_table.read()
