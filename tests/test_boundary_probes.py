"""Tests for the number of probe rows per point when boundaries are too large to broadcast."""

import json

from gridrisk.operators import polygons
from gridrisk.operators.polygons import Boundaries


def _make_square_geojson(corner: float, side: float) -> str:
    low, high = corner, corner + side
    ring = [[low, low], [high, low], [high, high], [low, high], [low, low]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def test_points_do_not_probe_empty_tiles(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    squares = [
        (0, "hamlet", _make_square_geojson(0.45, 0.1)),
        (1, "town", _make_square_geojson(-3, 1.75)),
    ]
    squares.append((2, "county", _make_square_geojson(-10, 20)))
    schema = "feature_id BIGINT, municipality_id STRING, geometry STRING"
    boundaries = Boundaries.of(session.createDataFrame(squares, schema))
    coordinate_exprs = "id % 20 - 9.5D AS lat", "id DIV 20 - 9.5D AS lon"
    points = session.range(400).selectExpr("id", *coordinate_exprs)
    probe_dfs, original_lookup = [], polygons.lookup
    monkeypatch.setattr(
        polygons,
        "lookup",
        lambda df, *args, **kwargs: probe_dfs.append(df)
        or original_lookup(df, *args, **kwargs),
    )
    actual = boundaries.containing(points, ["id"]).groupBy("municipality_id").count()
    assert dict(actual.collect()) == {"hamlet": 1, "town": 4, "county": 395}
    assert len(boundaries.tile_sizes) == 3
    assert probe_dfs[0].count() == 400 + 4 + 1
