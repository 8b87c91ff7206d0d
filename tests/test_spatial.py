"""Check spatial operators against brute-force results, using small tiles to exercise tile borders."""

import datetime as dt
import json
import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from gridrisk.operators.grid import Grid
from gridrisk.operators.nearest_site import find_nearest_sites
from gridrisk.operators.polygons import Boundaries
from gridrisk.operators.raster import Raster, RasterHeader
from gridrisk.operators.regions import with_regions
from gridrisk.operators.smoothing import gaussian_smooth
from gridrisk.schemas import SOURCE_SCHEMAS
from gridrisk.session import create_local_df
from gridrisk.stored_places import load_tiles, store_tiles
from gridrisk.territory import Territory
from tests.support import (
    assert_same_table,
    collect_sorted,
    collect_scans,
    run_reference_sql,
)


def test_grid_rejects_non_lattice_points(spark, monkeypatch):
    monkeypatch.setattr("gridrisk.operators.grid.MAX_COORDINATES", 10)
    with pytest.raises(ValueError, match="lattice"):
        assert Grid(
            spark.range(9).selectExpr("id AS node_id", "id AS lat", "id AS lon")
        ).axes


def _is_strictly_inside(x: float, y: float, rings: list) -> bool:
    x, y, inside = Fraction(x), Fraction(y), False
    for start, end in (edge for ring in rings for edge in pairwise(ring)):
        if not min(start[1], end[1]) <= y <= max(start[1], end[1]):
            continue
        x1, y1, x2, y2 = map(Fraction, (*start, *end))
        if (x - x1) * (y2 - y1) == (y - y1) * (x2 - x1) and min(x1, x2) <= x <= max(
            x1, x2
        ):
            return False
        inside ^= (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return inside


@pytest.mark.parametrize(
    "prepared", [Boundaries.of, Boundaries.covered], ids=["plain", "covered"]
)
def test_containment_matches_exact_arithmetic(spark, prepared):
    rng = random.Random(3)

    def make_ring(x: float, y: float, radius: float) -> list:
        polar_vertices = (
            (math.tau * i / 9, radius * rng.uniform(0.6, 1)) for i in range(9)
        )
        ring = [
            [x + round(r * math.cos(a)), y + round(r * math.sin(a))]
            for a, r in polar_vertices
        ]
        return [*ring, ring[0]][:: rng.choice([1, -1])]

    centres = [(rng.randint(-15, 15), rng.randint(-15, 15)) for _ in range(6)]
    polygons = [[make_ring(*centre, 6)] for centre in centres] + [
        [make_ring(0, 0, 900), make_ring(0, 0, 14)]
    ]
    features = [
        (i, f"area {i}", json.dumps({"type": "Polygon", "coordinates": rings}))
        for i, rings in enumerate(polygons)
    ]
    points = [
        (i, y, x)
        for i, (y, x) in enumerate(product(map(float, range(-20, 21)), repeat=2))
    ]
    boundaries = prepared(
        create_local_df(spark, features, SOURCE_SCHEMAS["municipalities"])
    )
    actual_df = boundaries.containing(
        create_local_df(spark, points, "id INT, lat DOUBLE, lon DOUBLE"), ["id"]
    )
    expected = {
        point_id: feature_id
        for feature_id, rings in reversed(list(enumerate(polygons)))
        for point_id, y, x in points
        if _is_strictly_inside(x, y, rings)
    }
    assert dict(actual_df.select("id", "feature_id").collect()) == expected


def test_only_points_near_boundary_are_checked_against_edges(spark, monkeypatch):
    def make_circle(radius: float) -> list:
        angles = (math.tau * (i % 200) / 200 for i in range(201))
        return [
            [radius * math.cos(angle), radius * math.sin(angle)] for angle in angles
        ]

    annulus = json.dumps(
        {"type": "Polygon", "coordinates": [make_circle(30), make_circle(8)]}
    )
    features_df = create_local_df(
        spark, [(0, "A", annulus)], SOURCE_SCHEMAS["municipalities"]
    )
    boundaries = Boundaries.covered(features_df)
    coords = [(y + 0.3, x + 0.4) for y, x in product(range(-32, 32), repeat=2)]
    radii = {i: math.hypot(*coord) for i, coord in enumerate(coords)}
    radii = {i: r for i, r in radii.items() if min(abs(r - 30), abs(r - 8)) > 0.01}
    original_edges_met = Boundaries._edges_met
    checked_radii = []

    def spy_edges_met(self, candidates, key):
        checked_radii.extend(radii[row.id] for row in candidates.collect())
        return original_edges_met(self, candidates, key)

    monkeypatch.setattr(Boundaries, "_edges_met", spy_edges_met)
    points_df = create_local_df(
        spark, [(i, *coords[i]) for i in radii], "id INT, lat DOUBLE, lon DOUBLE"
    )
    inside_ids = {row.id for row in boundaries.containing(points_df, ["id"]).collect()}
    assert inside_ids == {i for i, radius in radii.items() if 8 < radius < 30}
    assert 0 < len(checked_radii) < len(inside_ids) / 6
    assert all(min(abs(radius - 30), abs(radius - 8)) < 1.5 for radius in checked_radii)


def test_land_use_lookup_uses_only_tiles_containing_points(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 2000)
    cells = product(range(37), range(50))
    codes = {(r, c): r * 100 - c for r, c in cells if r > 7 or c > 7 and (r + c) % 3}
    rows = [(*cell, code) for cell, code in codes.items()]
    pixels_df = create_local_df(session, rows, SOURCE_SCHEMAS["land_use_pixels"])
    store_tiles(
        Raster(pixels_df, RasterHeader(0.0, 0.0, 1.0, 1.0, 4326, "int32")),
        out_dir,
        side=8,
    )
    raster = load_tiles(session, out_dir)
    assert collect_sorted(raster.pixels) == collect_sorted(pixels_df)
    assert raster.shape == (37, 50) and raster.tiles.count() == 5 * 7 - 1

    query_cells = [
        (2, 2),
        (0, 9),
        (0, 10),
        (7, 14),
        (15, 15),
        (16, 16),
        (90, 90),
        *[(20, 31)] * 500,
    ]
    points = [(i, -r - 0.5, c + 0.5) for i, (r, c) in enumerate(query_cells)] + [
        (-1, None, 3.0)
    ]
    actual_df = raster.with_land_use(
        create_local_df(session, points, "i INT, lat DOUBLE, lon DOUBLE"), "i"
    )
    expected = {
        i: codes.get((min(r, 36), min(c, 49))) for i, (r, c) in enumerate(query_cells)
    }
    assert dict(actual_df["i", "code"].collect()) == expected | {-1: None}
    ((_, ancestors),) = collect_scans(actual_df, "land_use_tiles")
    assert ancestors.index("BroadcastHashJoin") < ancestors.index("Exchange")


@pytest.mark.parametrize("sites", [0, 1, 150])
def test_nearest_sites_match_brute_force(spark, sites):
    rng = random.Random(sites)
    clustered = [(rng.randrange(8), rng.randrange(8)) for _ in range(sites)]
    scattered = [
        (rng.randrange(-50, 90, 2), rng.randrange(-50, 90, 2))
        for _ in range(sites // 4)
    ]
    coords = rng.sample(clustered + scattered, len(clustered + scattered))
    site_rows = [
        (i, row, column, None if i % 9 == 8 else 1)
        for i, (row, column) in enumerate(coords)
    ]
    pixels = [(row, column, 1) for row, column in product(range(45), range(37))] + [
        (3, 200, 1)
    ]
    actual_df = find_nearest_sites(
        create_local_df(spark, pixels, SOURCE_SCHEMAS["land_use_pixels"]),
        create_local_df(spark, site_rows, SOURCE_SCHEMAS["land_survey_sites"]),
        tile=4,
    )

    def find_nearest(row: int, column: int) -> tuple:
        candidates = (
            ((row - r) ** 2 + (column - c) ** 2, i)
            for i, r, c, code in site_rows
            if code
        )
        return min(candidates, default=(None, None))

    assert sorted(
        actual_df.select("row_idx", "col_idx", "dist2", "site_id").collect()
    ) == sorted((row, column, *find_nearest(row, column)) for row, column, _ in pixels)


def _flood_fill(cells: set[tuple[int, int]]) -> set[frozenset]:
    regions, unvisited = set(), set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for row, column in region:
            neighbours = unvisited & {
                (row + 1, column),
                (row - 1, column),
                (row, column + 1),
                (row, column - 1),
            }
            unvisited -= neighbours
            region += neighbours
        regions.add(frozenset(region))
    return regions


def test_regions_match_flood_fill_across_tile_borders(spark):
    rng = random.Random(4)
    grid_cells = list(product(range(16), repeat=2))
    cells_by_day = {
        dt.date(2020, 7, 1): {cell for cell in grid_cells if rng.random() < 0.58},
        dt.date(2020, 7, 2): {
            (r, c) for r, c in grid_cells if r % 2 == 0 or c == (0, 15)[r // 2 % 2]
        },
        dt.date(2020, 7, 3): {(r, c) for r, c in grid_cells if (r + c) % 2},
    }
    rows = [
        (day, 16 * r + c, r, c) for day, cells in cells_by_day.items() for r, c in cells
    ]
    nodes_df = create_local_df(
        spark, rows, "date DATE, node_id LONG, lat_idx INT, lon_idx INT"
    )
    actual = {day: {} for day in cells_by_day}
    for node in with_regions(nodes_df, tile=4).collect():
        actual[node.date].setdefault(node.region, set()).add(
            (node.lat_idx, node.lon_idx)
        )
    for day, cells in cells_by_day.items():
        assert set(map(frozenset, actual[day].values())) == _flood_fill(cells)


def test_smoothing_is_independent_of_tile_size(spark, awkward_dir):
    territory = Territory(spark, awkward_dir)
    cube, grid = territory.cube, territory.grid
    assert_same_table(
        gaussian_smooth(cube, grid, tile=4),
        run_reference_sql("smoothed_climate_grid", awkward_dir),
    )
    assert_same_table(
        gaussian_smooth(cube, grid, sigma=0.3, tile=3),
        gaussian_smooth(cube, grid, sigma=0.3),
    )


def test_identical_boundaries_are_deduplicated(spark):
    square = json.dumps(
        {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}
    )
    duplicates = [(i, f"copy {i}", square) for i in range(500, 0, -1)]
    boundaries = Boundaries.of(
        create_local_df(spark, duplicates, SOURCE_SCHEMAS["municipalities"])
    )
    point_df = spark.range(1).selectExpr("id", "1D AS lat", "1D AS lon")
    assert collect_sorted(boundaries.containing(point_df, ["id"])) == [(0, 1, "copy 1")]
    assert boundaries.tiles.select("feature_id").distinct().count() == 1
