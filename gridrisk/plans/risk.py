"""Single-day and multi-day risk maps from the saved classifier, as tables, rasters and regions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gridrisk.domain import WGS84
from gridrisk.functions.dates import ONE_DAY, days_between
from gridrisk.operators.grid import Grid
from gridrisk.operators.raster import RasterHeader
from gridrisk.operators.regions import with_regions
from gridrisk.operators.risk import PROBABILITY_AGGS
from gridrisk.sources.outputs import PARTITION_BY_DAY, Table
from gridrisk.territory import STORED_STATIC_NODES, Territory
from gridrisk.workspace import resolve_output_folder

MAP_DATE = dt.date(2020, 7, 15)
WINDOW_START = dt.date(2020, 7, 1)
WINDOW_DAYS = 30


def static_node_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each node's land use, municipality and imputed statistics for reuse by all risk maps."""
    nodes = Territory(spark, data_dir).static_nodes
    return (
        Table(spark, resolve_output_folder(spark, out_dir), STORED_STATIC_NODES)
        .write(nodes)
        .read()
    )


def build_day_map(territory: Territory, date: dt.date) -> DataFrame:
    """Return each node's coordinates and fire probability on ``date``."""
    scores = territory.risk_maps([date], territory.grid.nodes)
    return scores.select("node_id", "lat", "lon", "date", "matched_date", "prob")


def get_day_map_table(spark: SparkSession, out_dir: str, date: dt.date) -> Table:
    """Return the risk map output table for ``date``."""
    return Table(spark, out_dir, f"risk_map_day/{date}")


def store_day_map(territory: Territory, out_dir: str, date: dt.date) -> DataFrame:
    """Write the risk map for ``date`` without overwriting other dates, and read it back."""
    table = get_day_map_table(territory.spark, out_dir, date)
    return table.write(build_day_map(territory, date), PROBABILITY_AGGS).read()


def risk_map_day(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    date: dt.date = MAP_DATE,
) -> DataFrame:
    """Compute and write each node's fire probability on ``date``."""
    territory = Territory(spark, data_dir, prepared_dir)
    return store_day_map(territory, resolve_output_folder(spark, out_dir), date)


def _window_dates(start: dt.date, days: int) -> list[dt.date]:
    return days_between(start, start + (days - 1) * ONE_DAY)


def store_window_maps(
    territory: Territory, out_dir: str, start: dt.date, days: int
) -> DataFrame:
    """Write risk maps for consecutive dates, partitioned by date, and read them back."""
    scores = territory.risk_maps(
        _window_dates(start, days), territory.grid.nodes.select("node_id")
    )
    frames = scores.selectExpr(
        "date",
        "node_id",
        f"datediff(date, DATE '{start}') AS frame",
        "matched_date",
        "prob",
    )
    return (
        Table(territory.spark, out_dir, "risk_map_window", layout=PARTITION_BY_DAY)
        .write(frames)
        .read()
    )


def risk_map_window(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    start: dt.date = WINDOW_START,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Score each node on consecutive dates and write the results as risk map animation frames."""
    territory = Territory(spark, data_dir, prepared_dir)
    return store_window_maps(
        territory, resolve_output_folder(spark, out_dir), start, days
    )


def build_map_header(grid: Grid, node_centred: bool = False) -> RasterHeader:
    """Build the georeferencing header for a raster with one pixel per node.

    By default the raster bounds are the outermost nodes. ``node_centred`` pads them by half a grid
    step on each side, which aligns the nodes of a regular grid with the pixel centres.
    """
    extent = grid.extent
    res_x = (extent.east - extent.west) / max(extent.width - node_centred, 1)
    res_y = (extent.north - extent.south) / max(extent.height - node_centred, 1)
    west = extent.west - node_centred * res_x / 2
    north = extent.north + node_centred * res_y / 2
    return RasterHeader(west, north, res_x, res_y, WGS84, "float32")


def map_to_pixels(scores: DataFrame, grid: Grid) -> DataFrame:
    """Convert a single-day risk map to north-up pixels ``(row_idx, col_idx, lat, value)``."""
    return grid.with_indices(scores).selectExpr(
        f"{grid.extent.height - 1} - lat_idx AS row_idx",
        "lon_idx AS col_idx",
        "lat",
        "float(prob) AS value",
    )


def store_raster_rows(
    scores: DataFrame,
    grid: Grid,
    out_dir: str,
    date: dt.date,
    node_centred: bool = False,
) -> DataFrame:
    """Write a single-day risk map as raster rows in a per-date directory, and read them back."""
    header = build_map_header(grid, node_centred)
    georeference = {
        name: getattr(header, name)
        for name in ("west", "north", "res_x", "res_y", "epsg")
    }
    sorted_values_expr = (
        "transform(sort_array(collect_list(struct(col_idx, value))), p -> p.value)"
    )
    raster_rows = (
        map_to_pixels(scores, grid)
        .groupBy("row_idx", "lat")
        .agg(expr(f"{sorted_values_expr} AS probs"))
        .withColumns({name: lit(value) for name, value in georeference.items()})
    )
    table = Table(
        scores.sparkSession, out_dir, f"risk_raster/{date}", sort_by=["row_idx"]
    )
    dimensions = {"height": grid.extent.height, "width": grid.extent.width}
    return table.write(raster_rows, **dimensions, **georeference).read()


def risk_raster_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    date: dt.date = MAP_DATE,
    node_centred: bool = False,
) -> DataFrame:
    """Export the risk map for ``date`` as georeferenced, north-up raster rows."""
    territory = Territory(spark, data_dir, prepared_dir)
    scores = build_day_map(territory, date)
    return store_raster_rows(
        scores,
        territory.grid,
        resolve_output_folder(spark, out_dir),
        date,
        node_centred,
    )


def high_risk_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    start: dt.date = WINDOW_START,
    days: int = WINDOW_DAYS,
    threshold: float = 0.5,
) -> DataFrame:
    """Find daily warning regions: connected components of nodes with ``prob >= threshold``."""
    scores = Territory(spark, data_dir, prepared_dir).risk_maps(
        _window_dates(start, days)
    )
    high_risk_nodes = scores.filter(col("prob") >= threshold).select(
        "date", "node_id", "lat_idx", "lon_idx", "lat", "lon", "prob"
    )
    agg_exprs = (
        "min(node_id) AS region_id",
        "count(*) AS nodes",
        "avg(prob) AS mean_prob",
        "max(prob) AS max_prob",
        "min(lat) AS south",
        "max(lat) AS north",
        "min(lon) AS west",
        "max(lon) AS east",
    )
    return (
        with_regions(high_risk_nodes)
        .groupBy("date", "region")
        .agg(*map(expr, agg_exprs))
        .drop("region")
    )
