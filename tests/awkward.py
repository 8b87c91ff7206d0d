"""A small synthetic territory for testing edge cases.

The malformed geometries and CSV lines are intentional.
"""

import datetime as dt
import json
import math
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridrisk.domain import CAUSE_SHARES, LAND_USE_LABELS, MODEL_INPUTS
from gridrisk.functions.dates import days_between
from gridrisk.schemas import SOURCE_SCHEMAS

NAN = math.nan
LATS = [36.0, 36.5, 38.0, 40.1, 43.0, 45.0, 46.0]
LONS = [6.0, 7.0, 9.0, 12.3, 15.0, 17.0]
NODES = [(900 - 7 * i, LATS[i % 7], LONS[i // 7]) for i in range(len(LATS) * len(LONS))]
SILENT_NODE, CONSTANT_NODE, BUSY_NODE, ONE_DAY_NODE = (
    NODES[i][0] for i in (9, 10, 16, 23)
)


def _make_stored_days() -> list[dt.date]:
    """Return short runs of dates with long gaps; the date nearest to mid-July 2020 is in June."""
    days = days_between(dt.date(2014, 1, 2), dt.date(2023, 12, 31))
    sampled_days = [day for i, day in enumerate(days) if i % 74 in (0, 1, 2, 4, 8)]
    sampled_days = [day for day in sampled_days if (day.year, day.month) != (2020, 7)]
    return sorted(
        {
            *sampled_days,
            dt.date(2020, 6, 30),
            dt.date(2020, 8, 1),
            dt.date(2019, 12, 31),
        }
    )


def _make_readings(rng: random.Random) -> list[tuple]:
    def make_values(node: int, day: dt.date) -> list:
        seasonality = math.sin(2 * math.pi * (day.timetuple().tm_yday - 80) / 365)
        values = [
            round(17 + 14 * seasonality + rng.gauss(0, 5)),
            round(55 - 20 * seasonality + rng.gauss(0, 18)),
            rng.uniform(-0.2, 9),
            max(rng.gauss(0, 3), 0),
            rng.uniform(-0.2, 1.05),
        ]
        if node == CONSTANT_NODE:
            return [21.3, 40.0, values[2], 0.0, None]
        return [
            rng.choice([None, NAN]) if rng.random() < 0.02 else value
            for value in values
        ]

    days = _make_stored_days()
    keys = [
        (node, day)
        for node, _, _ in NODES
        for day in (days[:1] if node == ONE_DAY_NODE else days)
        if node != SILENT_NODE and rng.random() < 0.96
    ]
    keys += rng.sample(keys, 600) + [
        (BUSY_NODE, rng.choice(days[-9:])) for _ in range(5000)
    ]
    rng.shuffle(keys)
    rows = []
    for reading_id, (node, day) in enumerate(keys, start=-50):
        delay = dt.timedelta(
            days=rng.choice([0, 1, 1, 1, 1, 2, 400]), hours=rng.choice([0, 23])
        )
        received_at = dt.datetime.combine(day, dt.time()) + delay
        rows.append((reading_id, node, day, *make_values(node, day), received_at))
    return rows + rng.sample(rows, 200)


def _make_box_ring(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _make_municipalities() -> list[tuple]:
    def make_polygon(*rings) -> str:
        return json.dumps({"type": "Polygon", "coordinates": rings})

    angles = (2 * math.pi * i / 1200 for i in range(1200))
    polar_coords = ((angle, 2 + 0.4 * math.sin(40 * angle)) for angle in angles)
    star = [
        [15 + r * math.cos(angle), 39 + r * math.sin(angle)]
        for angle, r in polar_coords
    ]
    parts = [
        [_make_box_ring(8.5, 37.5, 9.5, 38.5)],
        [_make_box_ring(16, 44, 17.5, 45.5)[::-1]],
    ]
    enclosing_polygon = make_polygon(_make_box_ring(0, 30, 30, 50))
    return [
        (
            7,
            "MUN_001",
            make_polygon(_make_box_ring(6, 36, 12, 41), _make_box_ring(8, 37, 10, 39)),
        ),
        (
            3,
            "MUN_002",
            json.dumps({"coordinates": parts, "type": "MultiPolygon"}, indent=1),
        ),
        (9, "MUN_003", make_polygon([*star, star[0]])),
        (5, "MUN_004", make_polygon([[6.5, 40], [6.5, 46], [12.5, 40], [6.5, 40]])),
        (
            11,
            "MUN_001",
            make_polygon(
                [[9, 46], [15.5, 46], [15.5, 42], [12, 42], [12, 44], [9, 46]]
            ),
        ),
        (2, "MUN_005", make_polygon(_make_box_ring(14.999, 42.999, 15.001, 43.001))),
        (12, "MUN_1234", make_polygon(_make_box_ring(-3, -2, -1, 0.5))),
        (13, "MUN_006", make_polygon(_make_box_ring(16, 41.5, 18, 43.5))),
        (14, "MUN_007", make_polygon(_make_box_ring(20, 41.5, 22, 43.5))),
        (0, "MUN_008", None),
        (1, "MUN_009", enclosing_polygon[:-1]),
        (4, "MUN_010", '{"type": "Point", "coordinates": [9, 40]}'),
        (-1, "MUN_011", enclosing_polygon + "}"),
        (-2, "MUN_012", enclosing_polygon.replace('"', "'")),
        (-3, "MUN_013", ""),
        (-4, "MUN_014", f"[{enclosing_polygon}]"),
    ]


def _make_points(
    rng: random.Random, num_points: int, summer_bias: float
) -> list[tuple]:
    def make_point() -> tuple:
        month = (
            rng.choice([6, 7, 8]) if rng.random() < summer_bias else rng.randint(1, 12)
        )
        day = dt.date(rng.randint(2014, 2023), month, rng.randint(1, 28))
        return day, round(rng.uniform(36, 46), 4), round(rng.uniform(6, 17), 4)

    midpoint_and_border_coords = [
        (37.25, 8),
        (44, 16),
        (36, 6),
        (41, 11),
        (39, 9),
        (37, 8),
        (43, 9.5),
    ]
    other_coords = [
        (43, 15),
        (44, 10),
        (44, 13),
        (-1, -2),
        (89, -170),
        (38, 9),
        (46, 18),
        (1e12, 9),
    ]
    missing_coords = [(None, 9), (40, None), (NAN, 9), (40, NAN)]
    edge_case_days = [
        None,
        dt.date(2011, 5, 5),
        dt.date(2024, 2, 1),
        dt.date(2014, 1, 5),
        dt.date(2020, 7, 16),
    ]
    return (
        [make_point() for _ in range(num_points)]
        + [
            (make_point()[0], *coords)
            for coords in midpoint_and_border_coords + other_coords + missing_coords
        ]
        + [(day, 40.5, 7.5) for day in edge_case_days]
    )


def _make_fires(rng: random.Random) -> list[tuple]:
    causes = [*CAUSE_SHARES] * 6 + [
        None,
        "",
        " arson",
        "Human",
        'a "b", c\\',
        "x\r\ny\n",
        "é\r",
    ]
    rows = []
    points = _make_points(rng, 420, 0.8) + [(dt.date(2022, 8, 3), 38.0, 14.0)] * 210
    for i, (day, lat, lon) in enumerate(points):
        area = (
            rng.choice([None, NAN, 0.0, -1.0])
            if i % 23 == 0
            else rng.lognormvariate(2, 1)
        )
        duration = rng.choice([None, 0, *range(1, 20)])
        reported_at = dt.datetime.combine(day or dt.date(2020, 1, 1), dt.time())
        reported_at += dt.timedelta(days=rng.choice([0, 0, 0, 500]))
        rows.append(
            (
                i * 7919 % 1009,
                day,
                lat,
                lon,
                area,
                duration,
                rng.choice(causes),
                reported_at,
            )
        )
    return rows


def _make_csv_lines() -> list[tuple]:
    fire_lines = [
        "date,lat,lon,burned_area_ha,duration_days,ignition_cause",
        "",
        " ",
        ",,,,,",
        ",,,,,,",
        "2020-02-29,36,17.0,0.1,1,human",
        "2020-02-29,36,17.0,0.1,1,human",
        '"2020-03-01","40.5","7","3","002","arson"',
        "2019-02-29,40,7,1,1,human",
        "2019-2-3,40,7,1,1,human",
        "0000-01-01,40,7,1,1,human",
        "2019-02-03 ,40,7,1,1,human",
        "2019-02-03,4e1,7,1,1,human",
        "2019-02-03,NaN,7,1,1,human",
        "2019-02-03,40.,.7,1,1,human",
        "2019-02-03,46.0001,7,1,1,human",
        '2019-02-03,40,7,"1,5",1,human',
        "2019-02-03,40,7,-1,-1,human",
        "2019-02-03,40,7,1,1.0,human",
        "2019-02-03,40,7,1,2147483648,human",
        "2019-02-03,40,7,1,2147483647,human",
        "2019-02-03,40,7,1,1, human ",
        '2019-02-03,40,7,1,1," human "',
        '2019-02-03,40,7,"",1,""',
        '2019-02-03,40,7,1,1,""""',
        '2019-02-03,40,7,1,1,"said ""no"", then \\""left"""',
        "2019-02-03,40,7,1,1,",
        "2019-02-03,40,7,1,1",
        "2019-02-03,40,7,1,1,human,",
        "#019-02-03,40,7,1,1,human",
        "2019-02-03,40,7,1,1," + "long " * 4000,
        "," * 30000,
    ]
    socioeconomic_lines = [
        "municipality_id,population,gdp_per_capita,infrastructure_density",
        "MUN_001,10,20,0.5",
        "MUN_001,11,21,1",
        "MUN_001,0,22,1",
        '"MUN,9",5,6,7.25',
        " MUN_002,5,6,7",
        ",5,6,7",
        "MUN_003,-5,6,7",
        "MUN_003,+5,6,7",
        "MUN_003,5,6,0.0",
        "MUN_003,5,,7",
        "MUN_003,9223372036854775808,6,7",
        "MUN_900,9223372036854775807,6,7",
        "MUN_004,5,6,7,8",
    ]
    lines = [("fire_events", line) for line in fire_lines] + [
        ("socioeconomic", s) for s in socioeconomic_lines
    ]
    return [
        (i, dataset, f"{dataset}.csv", line) for i, (dataset, line) in enumerate(lines)
    ]


def _make_models(rng: random.Random) -> dict[str, list[tuple]]:
    scales = dict(
        zip(
            MODEL_INPUTS,
            [(22, 7), (50, 15), (0, 3), (0, 2), (0, 2), (9e3, 8e5), (2e4, 9e3), (5, 4)],
        )
    )
    land_use_features = [f"land_use_{label}" for label in LAND_USE_LABELS.values()]
    terms = [(term, *scale, rng.uniform(-0.3, 0.6)) for term, scale in scales.items()]
    terms += [
        (term, 0.25, 2.0, rng.uniform(-1, 1))
        for term in ("intercept", *land_use_features[:-1])
    ]
    base_thresholds = {
        **{term: center for term, (center, _) in scales.items()},
        **dict.fromkeys(land_use_features, 1),
    }
    trees = []
    for tree_id in range(5):
        features = rng.choices(
            ["temperature", "humidity", "population", *land_use_features[:2]], k=7
        )
        thresholds = [
            base_thresholds[name] - (rng.randrange(6) if name in scales else 0)
            for name in features
        ]
        leaves = [rng.uniform(-1, 2) for _ in range(8)]
        trees.append(
            (tree_id, features, thresholds, leaves, rng.sample(range(1, 99), 8))
        )
    return {"risk_model": terms, "area_model": trees}


@cache
def tables() -> dict[str, list[tuple]]:
    """Return the rows of every source table, keyed by table name."""
    rng = random.Random(7)
    fires = _make_fires(rng)
    no_fire_points = _make_points(rng, 420, 0.3) + [fire[1:4] for fire in fires[::40]]
    sites = [(rng.randrange(5), rng.randrange(6)) for _ in range(40)] + [
        (70, 3),
        (-9, 300),
        (30, 9),
    ]
    return {
        "climate_readings": _make_readings(rng),
        "grid_nodes": NODES,
        "fire_events": fires,
        "no_fire_points": [
            (i, *point) for i, point in enumerate(no_fire_points + no_fire_points[:5])
        ],
        "land_use_pixels": [
            (row, column, rng.choice([0, 1, 2, 2, 3, 3, 4, 5, 300]))
            for row in range(40)
            for column in range(48)
            if rng.random() < 0.95
        ],
        "raster_headers": [
            ("height", 0.0, 0.0, 1.0, 1.0, 4326, "int16", None),
            (
                "land_use",
                5.875,
                46.125,
                0.25,
                0.25,
                None,
                "uint8",
                " 1=town\t2=a 2=b=c x=y 3= 9=ice",
            ),
        ],
        "land_survey_sites": [
            (90 - i, *site, rng.choice([None, 1, 2, 3])) for i, site in enumerate(sites)
        ],
        "municipalities": _make_municipalities(),
        "socioeconomic": [
            (5, "MUN_001", 1234567, 18200, 2.675),
            (9, "MUN_001", 1, 1, 1.0),
            (3, "MUN_002", 900, None, NAN),
            (4, "MUN_002", 901, 5, 5.0),
            (1, "MUN_003", 0, 31000, 12.5),
            (2, "MUN_004", 4100, 9000, 0.75),
            (0, "MUN_007", 77, 7000, 1234.5),
            (6, None, 50, 60, 7.0),
            (7, "mun_5 ", 50, 60, 7.0),
            (8, "MUN_0001234", None, -4, None),
            (10, "MUN_000", 3, 3, 3.0),
            (11, "MUN_٧", 3, 3, 3.0),
            (12, "MUN_006\n", 3, 3, 3.0),
        ],
        "csv_lines": _make_csv_lines(),
        **_make_models(rng),
    }


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the source schema of ``table_name``."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(data_dir: Path, **overrides: list[tuple] | None) -> str:
    """Write all source tables. An override replaces a table's rows, or omits the table if None."""
    for table_name, rows in {**tables(), **overrides}.items():
        if rows is not None:
            write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)
