"""The datasets of one territory, each read and prepared at most once per job."""

import datetime as dt
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gridrisk.domain import (
    MUNICIPALITY_ATTRIBUTES,
    FIRE_FIELDS,
    LOCATION_FEATURES,
    WEATHER_FEATURES,
)
from gridrisk.models.linear import LinearModel
from gridrisk.models.trees import TreeEnsemble
from gridrisk.operators.cube import Cube
from gridrisk.operators.enrich import (
    filter_located_points,
    with_municipality,
    with_weather,
)
from gridrisk.operators.grid import Grid
from gridrisk.operators.ordering import compute_column_medians
from gridrisk.operators.polygons import Boundaries
from gridrisk.operators.raster import Raster, RasterHeader
from gridrisk.operators.risk import map_inputs, build_static_features, with_score
from gridrisk.session import run_concurrently
from gridrisk.sources.catalog import Catalog
from gridrisk.sources.outputs import Table
from gridrisk.stored_cube import NODES_TABLE_NAME, StoredCube
from gridrisk.stored_places import load_cover, load_tiles
from gridrisk.workspace import materialized

# Names of persisted tables that downstream jobs can reuse.
STORED_FEATURES = "features"
STORED_STATIC_NODES = "static_nodes"


class Territory:
    """Lazy access to a directory of source tables. Assign to a cached property to override it.

    ``prepared_dir`` is the output directory of upstream jobs. Any of the following found there are
    reused as is: the cube with its nodes and normals, the land-use tiles, the boundary cover, the
    static node features, the feature table and the two trained models.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, prepared_dir: str | None = None
    ):
        self.spark = spark
        self.tables = Catalog(spark, data_dir)
        self.prepared_dir = prepared_dir

    @cached_property
    def cube(self) -> Cube:
        if self.prepared_dir is None:
            return Cube(self.tables.read("climate_readings"))
        stored_cube = StoredCube(self.spark, self.prepared_dir)
        if stored_cube.table.exists:
            return stored_cube.open()
        return Cube(self.tables.read("climate_readings"), stored_cube.valid_normals())

    @cached_property
    def grid(self) -> Grid:
        stored_df = self._prepared(NODES_TABLE_NAME)
        return Grid(
            self.tables.read_verbatim("grid_nodes") if stored_df is None else stored_df
        )

    @cached_property
    def fires(self) -> DataFrame:
        return self.tables.read("fire_events").select("event_id", *FIRE_FIELDS)

    @cached_property
    def no_fire_points(self) -> DataFrame:
        """The dates and locations logged as having no fire, excluding incomplete records."""
        points = self.tables.read("no_fire_points")
        return filter_located_points(points).withColumnRenamed("point_id", "sample_id")

    @cached_property
    def statistics(self) -> DataFrame:
        return self.tables.read("socioeconomic")

    @cached_property
    def raster_header(self) -> RasterHeader:
        headers = self.tables.read_verbatim("raster_headers")
        header = headers.filter("raster = 'land_use'").drop("raster").first()
        if header is None:
            raise LookupError("raster_headers has no row for land_use")
        return RasterHeader(**header.asDict())

    @cached_property
    def raster(self) -> Raster:
        stored_raster = self.prepared_dir and load_tiles(self.spark, self.prepared_dir)
        return stored_raster or Raster(
            self.tables.read_verbatim("land_use_pixels"), self.raster_header
        )

    @cached_property
    def boundaries(self) -> Boundaries:
        stored_boundaries = self.prepared_dir and load_cover(
            self.spark, self.prepared_dir
        )
        return stored_boundaries or Boundaries.of(
            self.tables.read_verbatim("municipalities")
        )

    @cached_property
    def risk_model(self) -> LinearModel:
        return LinearModel.from_frame(self.saved_model("risk_model"))

    @cached_property
    def area_model(self) -> TreeEnsemble:
        return TreeEnsemble.from_frame(self.saved_model("area_model"))

    @cached_property
    def static_nodes(self) -> DataFrame:
        stored_df = self._prepared(STORED_STATIC_NODES)
        return self.assign_nodes() if stored_df is None else stored_df

    def assign_nodes(self) -> DataFrame:
        """Recompute the static features of every node."""
        medians, _ = run_concurrently(
            self.spark,
            lambda: compute_column_medians(self.statistics, MUNICIPALITY_ATTRIBUTES),
            lambda: self.prepare("axes", "raster", "boundaries"),
        )
        return build_static_features(
            self.grid, self.raster, self.boundaries, self.statistics, medians
        )

    def keeping_static_nodes(self) -> "Territory":
        """Eagerly materialize ``static_nodes`` for jobs that use it more than once."""
        self.prepare("calendar", "static_nodes", "risk_model")
        if self._prepared(STORED_STATIC_NODES) is None:
            self.static_nodes = materialized(self.static_nodes)
        return self

    def prepare(self, *names: str) -> "Territory":
        """Concurrently prefetch the named metadata needed to build query plans."""
        run_concurrently(
            self.spark, *(partial(_METADATA_GETTERS[name], self) for name in names)
        )
        return self

    def map_inputs(
        self, dates: Sequence[dt.date], nodes: DataFrame | None = None
    ) -> DataFrame:
        """Return the grid's model inputs for ``dates``; see ``operators.risk.map_inputs``."""
        self.prepare("calendar", "static_nodes")
        return map_inputs(self.cube, self.static_nodes, dates, nodes)

    def risk_maps(
        self, dates: Sequence[dt.date], nodes: DataFrame | None = None
    ) -> DataFrame:
        """Return ``map_inputs`` scored with ``risk_model``."""
        self.prepare("calendar", "static_nodes", "risk_model")
        return with_score(self.map_inputs(dates, nodes), self.risk_model)

    def with_places(self, points: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Add land use and municipal features to points with ``lat`` and ``lon``."""
        land_use_df = self.raster.with_land_use(points, key_columns).select(
            *points.columns, "land_use"
        )
        location_df = with_municipality(
            points, key_columns, self.boundaries, self.statistics, onto=land_use_df
        )
        return location_df.select(*points.columns, *LOCATION_FEATURES)

    def with_features(self, points: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Add weather, land use and municipal features to points with ``date``, ``lat``, ``lon``.

        ``key_columns`` must form a unique key. Returns exactly one row per point, with nulls where
        a lookup finds no match.
        """
        self.prepare("calendar", "axes", "raster", "boundaries")
        location_df = self.with_places(points, key_columns)
        enriched_df = with_weather(
            points, key_columns, self.cube, self.grid, onto=location_df
        )
        return enriched_df.select(
            *points.columns, *WEATHER_FEATURES, *LOCATION_FEATURES
        )

    def saved_model(self, name: str) -> DataFrame:
        """Read the trained ``risk_model`` or ``area_model``, falling back to the source table."""
        trained_df = self._prepared(name)
        return self.tables.read_verbatim(name) if trained_df is None else trained_df

    def _prepared(self, name: str) -> DataFrame | None:
        if self.prepared_dir is None:
            return None
        table = Table(self.spark, self.prepared_dir, name)
        return table.read() if table.exists else None


_METADATA_GETTERS = {
    "calendar": lambda territory: territory.cube.calendar,
    "axes": lambda territory: territory.grid.axes,
    "raster": lambda territory: territory.raster.shape,
    "boundaries": lambda territory: territory.boundaries,
    "static_nodes": lambda territory: territory.static_nodes,
    "risk_model": lambda territory: territory.risk_model,
}
