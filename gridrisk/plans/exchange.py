"""Import and export data in interchange formats: NetCDF, GeoTIFF, GeoJSON and CSV."""

import datetime as dt
from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from gridrisk.domain import VARIABLES
from gridrisk.operators.grid import build_grid_nodes
from gridrisk.operators.ordering import with_row_index
from gridrisk.operators.raster import Raster
from gridrisk.plans.risk import MAP_DATE, build_day_map, build_map_header, map_to_pixels
from gridrisk.schemas import (
    FIRE_RECORD_SCHEMA,
    SOURCE_SCHEMAS,
    STATISTICS_RECORD_SCHEMA,
)
from gridrisk.session import run_concurrently, create_local_df
from gridrisk.sources import geojson, geotiff, netcdf
from gridrisk.sources.catalog import Catalog
from gridrisk.sources.csv import read_external_csv
from gridrisk.sources.outputs import VersionedOutput
from gridrisk.territory import Territory
from gridrisk.workspace import resolve_output_folder


def netcdf_cube_exchange(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the cube as compressed NetCDF files and return their rows, with units as metadata."""
    territory = Territory(spark, data_dir)
    readings = territory.cube.current.join(territory.grid.indexed_nodes, "node_id")
    output = VersionedOutput(
        spark, resolve_output_folder(spark, out_dir), "cube_netcdf"
    )
    exported = netcdf.read_cube(
        spark, output.publish(partial(netcdf.write_cube, readings))
    )
    nodes = territory.tables.read_verbatim("grid_nodes")
    return exported.join(nodes, ["lat", "lon"]).select(
        "node_id", "date", "lat", "lon", *VARIABLES
    )


def export_land_use(raster: Raster, out_dir: str) -> str:
    """Write the land-use raster with its legend as GeoTIFF tiles and return their directory."""
    exceeds_uint8 = not raster.pixels.filter("code < 0 OR code > 255").isEmpty()
    header = replace(raster.header, dtype="int32" if exceeds_uint8 else "uint8")
    pixels = raster.pixels.withColumnRenamed("code", "value")
    output = VersionedOutput(pixels.sparkSession, out_dir, "land_use_geotiff")
    return output.publish(partial(geotiff.write_mosaic, pixels, header, raster.shape))


def import_land_use(spark: SparkSession, path: str) -> Raster:
    """Read the land-use raster from a GeoTIFF file or a directory of GeoTIFF tiles."""
    pixels, header = geotiff.read_mosaic(spark, path)
    return Raster(pixels.selectExpr("row_idx", "col_idx", "int(value) AS code"), header)


def import_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    climate: str | None = None,
    fires: str | None = None,
    land_use: str | None = None,
    boundaries: str | None = None,
    statistics: str | None = None,
) -> DataFrame:
    """Create source tables in ``data_dir`` from external files and return their row counts.

    ``climate`` is NetCDF, ``land_use`` GeoTIFF, ``fires`` and ``statistics`` are CSV, and
    ``boundaries`` is a GeoJSON collection or GeoJSON lines. Rows are numbered in file order, with
    the current time as their arrival timestamp. Nodes are the Cartesian product of the weather
    files' axes. Raises on unexpected units, a boundary without a municipality, or an existing table.
    """
    tables = {}
    now = lit(dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    if climate is not None:
        readings, tables["grid_nodes"] = _read_cube_with_ids(spark, climate)
        tables["climate_readings"] = readings.withColumn("received_at", now)
    if fires is not None:
        reports = _read_csv_with_ids(spark, fires, FIRE_RECORD_SCHEMA, "event_id")
        tables["fire_events"] = reports.withColumn("reported_at", now)
    if land_use is not None:
        raster = import_land_use(spark, land_use)
        header = [("land_use", *astuple(raster.header))]
        tables["land_use_pixels"] = raster.pixels
        tables["raster_headers"] = create_local_df(
            spark, header, SOURCE_SCHEMAS["raster_headers"]
        )
    if boundaries is not None:
        tables["municipalities"] = geojson.read_external_features(spark, boundaries)
    if statistics is not None:
        tables["socioeconomic"] = _read_csv_with_ids(
            spark, statistics, STATISTICS_RECORD_SCHEMA, "row_id"
        )
    catalog = Catalog(spark, data_dir)
    counts = run_concurrently(
        spark, *(partial(catalog.create, *item) for item in tables.items())
    )
    return create_local_df(spark, zip(tables, counts), "table STRING, n_rows BIGINT")


def _read_csv_with_ids(
    spark: SparkSession, path: str, schema: StructType, id_col: str
) -> DataFrame:
    df = with_row_index(read_external_csv(spark, path, schema), "file_order")
    return df.withColumnRenamed("position", id_col)


def _read_cube_with_ids(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the NetCDF readings with ``reading_id`` and ``node_id``, and all grid nodes."""
    readings = netcdf.read_cube(spark, path)
    nodes = build_grid_nodes(netcdf.read_coordinates(spark, path))
    reading_id = expr(f"bigint(unix_date(date)) * {nodes.count()} + node_id")
    return (
        readings.join(nodes, ["lat", "lon"]).withColumn("reading_id", reading_id),
        nodes,
    )


def geotiff_risk_map(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    land_use: str | None = None,
    date: dt.date = MAP_DATE,
    node_centred: bool = False,
) -> DataFrame:
    """Write one date's risk map as GeoTIFF tiles and return the pixels with centre coordinates.

    ``land_use`` is an optional GeoTIFF path to read land use from instead of the pixel table.
    """
    territory = Territory(spark, data_dir)
    if land_use is not None:
        territory.raster = import_land_use(spark, land_use)
    grid = territory.grid
    pixels = map_to_pixels(build_day_map(territory, date), grid)
    layout = build_map_header(grid, node_centred), (
        grid.extent.height,
        grid.extent.width,
    )
    output = VersionedOutput(
        spark, resolve_output_folder(spark, out_dir), f"risk_geotiff/{date}"
    )
    export_dir = output.publish(partial(geotiff.write_mosaic, pixels, *layout))
    exported = Raster(*geotiff.read_mosaic(spark, export_dir))
    return exported.centres().select(
        "row_idx",
        "col_idx",
        "lat",
        "lon",
        expr("float(value) AS prob"),
        lit(exported.header.epsg).alias("epsg"),
    )
