"""Polygon geometry metrics and point-in-polygon joins.

The spatial join uses two equi-joins and never compares a point with a whole polygon:

1. Each polygon is indexed by a few square tiles sized to its extent, so large and small polygons
   cost the same. A point probes one tile per tile size in use, and the candidate polygons are
   filtered by bounding box.
2. Each polygon is split into horizontal strips with a few edges each. The point is joined only to
   the edges in its strip, regardless of the polygon's vertex count. It is inside if a ray cast
   eastward crosses an odd number of those edges and the point lies on none of them.

For large point sets, ``Boundaries.covered`` precomputes which cells of each tile lie entirely
inside the polygon, so only points in border cells need the second join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    xxhash64,
)

from gridrisk.functions.geometry import (
    area_and_centroid,
    bounding_box,
    mean_edge_lat_span,
    parse_shape,
    polygon_edges,
)
from gridrisk.functions.sql import evaluate_once
from gridrisk.operators import quadtree
from gridrisk.operators.joins import get_broadcast_threshold, fits_broadcast, lookup
from gridrisk.operators.sieve import BITMAP_WORDS, sifted
from gridrisk.workspace import materialized

# Tile sizes are powers of this number, so a few sizes cover polygons of very different extents.
TILE_SIZE_RATIO = 4

# Each bitmap row stores a 64-bit word and its index.
BYTES_PER_WORD = 16

_FIRST_FEATURE_AGGS = (
    "min(feature_id) AS feature_id",
    "min_by(municipality_id, feature_id) AS municipality_id",
)
_STRIP_INDEX_SQL = "floor(({} - south) / strip_height)".format
_IN_BBOX = "lon > west AND lon < east AND lat > south AND lat < north"


def compute_geometry_metrics(features: DataFrame) -> DataFrame:
    """Compute part counts, bounds, area and centroid from each feature's parsed ``shape``."""
    return features.select(
        "feature_id",
        "municipality_id",
        expr("size(shape) AS polygons"),
        expr(
            "aggregate(shape, 0, (n, rings) -> n + greatest(size(rings) - 1, 0)) AS holes"
        ),
        expr(
            "aggregate(flatten(shape), 0, (n, ring) -> n + size(ring) - 1) AS vertices"
        ),
        bounding_box("flatten(flatten(shape))").alias("box"),
        inline(array(area_and_centroid("shape"))),
    ).select(
        "feature_id",
        "municipality_id",
        "polygons",
        "holes",
        "vertices",
        "box.*",
        "area",
        "centroid_lon",
        "centroid_lat",
    )


def with_parsed_geometry(features: DataFrame) -> DataFrame:
    """Parse ``geometry`` into ``shape``, which is null if it is not a parseable (multi)polygon."""
    return features.withColumn("shape", evaluate_once(parse_shape("geometry")))


@dataclass(frozen=True)
class Boundaries:
    """Spatial index of boundary features, with upper bounds on its tables' row counts."""

    tiles: DataFrame
    edges: DataFrame
    tile_sizes: tuple[float, ...]
    max_tile_rows: int
    max_edge_rows: int

    @classmethod
    def of(cls, features: DataFrame) -> "Boundaries":
        """Index ``(feature_id, municipality_id, geometry)``; unparseable features never match."""
        return cls._filed(materialized(_explode_polygons(features)))

    @classmethod
    def covered(cls, features: DataFrame, subdivisions: int = 1) -> "Boundaries":
        """Build the index with a quadtree per tile. Each subdivision halves the border area."""
        tile_size = col("tile_size") / 2**subdivisions
        polygons = materialized(
            _explode_polygons(features).withColumn("tile_size", tile_size)
        )
        base_index = cls._filed(polygons)
        tile_key = list(quadtree.TILE_KEY)
        edges = polygons.select("*", inline(polygon_edges("rings")))
        tiles = base_index.tiles.join(
            quadtree.compute_border_masks(edges), tile_key, "left"
        )
        tiles = materialized(tiles.fillna(0, "border"))
        centres = quadtree.find_non_border_leaves(tiles).filter(_IN_BBOX)
        leaf_key = ["tile_x", "tile_y", "leaf"]
        crossings = (
            base_index._edges_met(centres, leaf_key).groupBy(*tile_key, "leaf").count()
        )
        interior_masks = (
            crossings.filter("count % 2 = 1")
            .groupBy(tile_key)
            .agg(expr("bit_or(leaf) interior"))
        )
        tiles = tiles.join(interior_masks, tile_key, "left").fillna(0, "interior")
        tiles = materialized(tiles.filter("border != 0 OR interior != 0"))
        return replace(base_index, tiles=tiles, max_tile_rows=tiles.count())

    @classmethod
    def _filed(cls, polygons: DataFrame) -> "Boundaries":
        stats = polygons.selectExpr(
            "sort_array(collect_set(tile_size)) AS sizes",
            "count(*) AS polygons",
            "coalesce(sum(positions), 0) AS positions",
        ).first()
        return cls(
            tiles=_index_polygons_by_tile(polygons),
            edges=_index_edges_by_strip(polygons),
            tile_sizes=tuple(stats.sizes),
            max_tile_rows=(TILE_SIZE_RATIO + 1) ** 2 * stats.polygons,
            max_edge_rows=3 * stats.positions,
        )

    def stored(self) -> "Boundaries":
        """Return a materialized copy of the index for repeated lookups."""
        return replace(
            self, tiles=materialized(self.tiles), edges=materialized(self.edges)
        )

    def containing(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, feature_id, municipality_id)`` for each point strictly inside a feature.

        If features overlap, the lowest ``feature_id`` is used. ``key`` uniquely identifies a point.
        """
        candidates = self._candidates(points, key)
        if "interior" in self.tiles.columns:
            intersections = self._met_through_cover(candidates, key)
        else:
            intersections = self._edges_met(candidates, key)
        # Repartition by point key so both aggregations and the caller's join share one shuffle.
        return (
            intersections.repartition(*key)
            .groupBy(*key, "feature_id", "municipality_id")
            .agg(expr("count(*) % 2 = 1 AND NOT bool_or(touches) AS inside"))
            .filter("inside")
            .groupBy(*key)
            .agg(*map(expr, _FIRST_FEATURE_AGGS))
        )

    def _candidates(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Join each point to its tile in every polygon whose bounding box contains it."""
        sizes = lit(list(self.tile_sizes)).cast("array<double>")
        probes = (
            points.select(
                *dict.fromkeys([*key, "lat", "lon"]), explode(sizes).alias("tile_size")
            )
            .filter("lat IS NOT NULL AND lon IS NOT NULL")
            .selectExpr(
                "*",
                "floor(lon / tile_size) AS tile_x",
                "floor(lat / tile_size) AS tile_y",
            )
        )
        tile_key = ["tile_size", "tile_x", "tile_y"]
        if len(self.tile_sizes) > 1 and not fits_broadcast(
            self.tiles, self.max_tile_rows
        ):
            probes = self._worth_sending(probes, tile_key)
        return lookup(
            probes, self.tiles, tile_key, key, "inner", self.max_tile_rows
        ).filter(_IN_BBOX)

    def _worth_sending(self, probes: DataFrame, tile: Sequence[str]) -> DataFrame:
        """Filter out most probes of empty tiles; nearly all tiles of a rare size are empty.

        Uses a Bloom filter of the indexed tiles, capped at the session's broadcast threshold.
        """
        num_words = min(get_broadcast_threshold(probes) // BYTES_PER_WORD, BITMAP_WORDS)
        if num_words < 1:
            return probes
        tile_hash = xxhash64(*tile).alias("_tile")
        filtered, _ = sifted(
            probes.select("*", tile_hash),
            self.tiles.select(tile_hash),
            "_tile",
            num_words,
        )
        return filtered.drop("_tile")

    def _edges_met(self, candidates: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per edge that a candidate ``touches`` or its eastward ray ``crosses``."""
        polygon_cols = ["feature_id", "municipality_id", "part"]
        strip_key = ["feature_id", "part", "strip"]
        point_cols = dict.fromkeys([*key, "lat", "lon"])
        probes = candidates.selectExpr(
            *point_cols, *polygon_cols, f"{_STRIP_INDEX_SQL('lat')} AS strip"
        )
        cross_product = "((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1))"
        return (
            lookup(
                probes,
                self.edges,
                strip_key,
                key,
                "inner",
                self.max_edge_rows,
                costly=True,
            )
            .selectExpr(
                *key,
                *polygon_cols,
                f"(y1 > lat) != (y2 > lat) AND ({cross_product} > 0) = (y2 > y1) AS crosses",
                f"""{cross_product} = 0 AND lon >= least(x1, x2) AND lon <= greatest(x1, x2)
                    AND lat >= least(y1, y2) AND lat <= greatest(y1, y2) AS touches""",
            )
            .filter("crosses OR touches")
        )

    def _met_through_cover(
        self, candidates: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Like ``_edges_met``, but emit one crossing per interior-cell point without a join."""
        cell_flags = {
            name: expr(quadtree.mask_contains_point(name))
            for name in ("border", "interior")
        }
        candidates = candidates.withColumns(cell_flags).filter("border OR interior")
        if not fits_broadcast(self.tiles, self.max_tile_rows):
            unused_cols = ("west", "east", "north", "tile_size", "tile_x", "tile_y")
            candidates = materialized(candidates.drop(*unused_cols))
        intersections = self._edges_met(candidates.filter("border"), key)
        interior_points = candidates.filter("interior").selectExpr(
            "*", "true crosses", "false touches"
        )
        return intersections.union(interior_points.select(*intersections.columns))


def _explode_polygons(features: DataFrame) -> DataFrame:
    """Return one row per polygon with its ``rings``, bounding box and ``tile_size``.

    The strip height is the mean edge height, so an edge spans at most three strips on average.
    """
    # Deduplicate identical geometries, since only the lowest feature_id can be returned.
    deduplicated = features.groupBy(sha2("geometry", 256)).agg(
        *map(expr, _FIRST_FEATURE_AGGS), any_value("geometry").alias("geometry")
    )
    parts = deduplicated.select(
        "feature_id",
        "municipality_id",
        posexplode(parse_shape("geometry")).alias("part", "rings"),
    )
    level = f"floor(log({TILE_SIZE_RATIO}, greatest(east - west, north - south)))"
    return (
        parts.select("*", inline(array(bounding_box("get(rings, 0)"))))
        .filter("west < east AND south < north")
        .selectExpr("*", f"pow({TILE_SIZE_RATIO}, {level}) AS tile_size")
        .withColumn("positions", size(flatten("rings")))
        .withColumn("strip_height", mean_edge_lat_span("rings"))
    )


def _index_polygons_by_tile(polygons: DataFrame) -> DataFrame:
    """Return each polygon's bounding box and strip height, once per tile the box overlaps."""
    tile_range_sql = (
        "explode(sequence(floor({} / tile_size), floor({} / tile_size)))".format
    )
    return (
        polygons.drop("rings", "positions")
        .withColumn("tile_x", expr(tile_range_sql("west", "east")))
        .withColumn("tile_y", expr(tile_range_sql("south", "north")))
    )


def _index_edges_by_strip(polygons: DataFrame) -> DataFrame:
    """Explode each polygon edge into one row per strip it overlaps."""
    edges = polygons.select(
        "feature_id", "part", "south", "strip_height", inline(polygon_edges("rings"))
    )
    strips = f"sequence({_STRIP_INDEX_SQL('least(y1, y2)')}, {_STRIP_INDEX_SQL('greatest(y1, y2)')})"
    return edges.selectExpr("*", f"explode({strips}) AS strip").drop(
        "south", "strip_height"
    )
