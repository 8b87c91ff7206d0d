"""Tests against hand-computed expected values on a minimal synthetic territory.

Of three nodes in a row, the first two lie in municipality A and the third has no readings. The
logit is ln 3 times the temperature, so 0, 1 and 2 degrees give probabilities of 1/2, 3/4 and 9/10.
"""

import datetime as dt
import json
import math

import pytest

from gridrisk.plans import (
    climate,
    fires,
    land,
    municipalities,
    quality,
)
from tests import awkward
from tests.support import collect_sorted

# Day 80 of the year, where the seasonal sine term is 0, and day 171, near its peak.
SPRING = dt.date(2021, 3, 21)
SUMMER = dt.date(2021, 6, 20)
RECEIVED_AT = dt.datetime(2022, 1, 1)


def _write_source_tables(directory, **overrides: list[tuple]) -> str:
    temperatures = [
        (0, SPRING, 0.0),
        (0, SUMMER, 7.0),
        (0, SUMMER, 1.0),
        (1, SUMMER, 0.0),
    ]
    readings = [
        (n, *row, 50.0, 1.0, 0.0, None, RECEIVED_AT)
        for n, row in enumerate(temperatures)
    ]
    boundary = [[5, 39], [7.5, 39], [7.5, 41], [5, 41], [5, 39]]
    fire_rows = [(6.1, 3.0, 1), (5.9, 12.0, 2), (8.0, 300.0, 10)]
    tables = dict(
        grid_nodes=[(0, 40.0, 6.0), (1, 40.0, 7.0), (2, 40.0, 8.0)],
        climate_readings=[*readings, readings[1]],
        municipalities=[
            (0, "A", json.dumps({"type": "Polygon", "coordinates": [boundary]}))
        ],
        socioeconomic=[(0, "A", 100, 200, 3.0)],
        fire_events=[
            (n, SUMMER, 40.0, *fire, "human", RECEIVED_AT)
            for n, fire in enumerate(fire_rows)
        ],
        risk_model=[
            ("intercept", 0.0, 1.0, 0.0),
            ("temperature", 0.0, 2.0, 2 * math.log(3)),
            ("humidity", 50.0, 1.0, -5.0),
            ("population", 100.0, 1.0, 5.0),
            ("land_use_water", 0.0, 1.0, 0.0),
        ],
    )
    return awkward.write(directory, **tables | overrides)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return _write_source_tables(tmp_path_factory.mktemp("by_hand"))


def _approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_seasonal_fit(spark, data_dir):
    actual = collect_sorted(
        climate.seasonal_fit(spark, data_dir).filter("variable = 'temperature'")
    )
    amplitude = 1 / math.sin(2 * math.pi * 91 / 365)
    assert actual[0] == pytest.approx((0, "temperature", 2, 0, amplitude, 1))
    assert actual[1:] == [(1, "temperature", 1, None, None, None)]


def test_node_quality_profile(spark, data_dir):
    profile_df = quality.node_quality_profile(spark, data_dir).filter(
        "variable = 'temperature'"
    )
    assert collect_sorted(profile_df.drop("variable")) == [
        (0, 4, 3, 2, 0, 0, 0.0, 7.0, 3.75, 4.0),
        (1, 1, 1, 1, 1, 0, 0.0, 0.0, 0.0, 0.0),
        (2, 0, 0, 0, 2, 0, None, None, None, None),
    ]


def test_scenario_municipality_uplift(spark, data_dir):
    uplift_df = municipalities.scenario_municipality_uplift(
        spark, data_dir, temp_offsets=[1], humidity_offsets=[0]
    )
    expected = [("A", 0, 0, 2, 0.625, 0), ("A", 1, 0, 2, 0.825, 0.2)]
    assert collect_sorted(uplift_df) == [pytest.approx(row) for row in expected]


def test_municipality_profile_with_temperature_offset(spark, data_dir):
    profile_df = municipalities.municipality_profile(
        spark, data_dir, date=SUMMER, temp_offset=1
    )
    assert collect_sorted(profile_df) == [
        pytest.approx(("A", 100, 200, 3.0, 2, 2, 0.825))
    ]


def test_daily_and_weekly_fire_weather_index(spark, tmp_path):
    weather = {
        0: (60.0, 0.0, 20.0, 0.0),
        6: (0.0, 100.0, 20.0, 20.0),
        13: (-3.0, 50.0, 0.0, 0.0),
    }
    rows = [
        (n, 0, SUMMER + dt.timedelta(n), *values, None, RECEIVED_AT)
        for n, values in weather.items()
    ]
    actual = sorted(
        climate.fwi_grid(
            spark, _write_source_tables(tmp_path, climate_readings=rows)
        ).collect()
    )
    assert [row[2:] for row in actual] == _approx_rows((4, 4), (0, 1 / math.e), (0, 0))


def test_anomaly_baseline_uses_same_month_across_years(spark, tmp_path):
    temp_by_date = {SUMMER: 1.0, SUMMER.replace(year=2015, day=1): 7.0, SPRING: 30.0}
    rows = [
        (n, 0, *reading, *[None] * 4, RECEIVED_AT)
        for n, reading in enumerate(temp_by_date.items())
    ]
    data_dir = _write_source_tables(tmp_path, climate_readings=rows)
    actual = sorted(climate.anomaly_grid(spark, data_dir).collect())
    assert [row[2:4] for row in actual] == [(3, None), (0, None), (-3, None)]


def test_node_year_series(spark, data_dir):
    actual = sorted(climate.node_year_series(spark, data_dir).collect())
    assert [row[2:] for row in actual] == _approx_rows(
        *((t, 0, 0, 0, None) for t in (0, 1, 0))
    )


def test_point_year_series(spark, data_dir):
    places = {"far west": (10, -50), "midway": (40, 6.5)}
    actual = climate.point_year_series(spark, data_dir, places=places, year=2021)
    actual = sorted(actual.filter("variable = 'temperature'").collect())
    assert [row[3:] for row in actual] == _approx_rows(
        (0, 0, 0), (0, 1, 1), (1, None, None), (1, 0, 0)
    )


def test_fire_severity_index(spark, tmp_path):
    weather = [(10.0, 90.0, 0.0), (20.0, 50.0, 1.0), (30.0, 10.0, 4.0)]
    readings = [
        (n, n, SUMMER, *values, None, None, RECEIVED_AT)
        for n, values in enumerate(weather)
    ]
    fire_rows = [
        (n, SUMMER, 40.0, 6.0 + n, 1.0, 1, "human", RECEIVED_AT) for n in range(3)
    ]
    data_dir = _write_source_tables(
        tmp_path, climate_readings=readings, fire_events=fire_rows
    )
    assert collect_sorted(fires.fire_severity_index(spark, data_dir)) == _approx_rows(
        (0, 0, 1, 0, 0), (1, 0.5, 0.5, 0.25, 1.25 / 16), (2, 1, 0, 1, 2)
    )


def test_choropleth_and_id_audit_with_mismatched_ids(spark, tmp_path):
    known_ids = ["MUN_001", "MUN_002", "MUN_003", "MUN_004"]
    raw_ids = ["MUN_001", "MUN_002", "MUN_003", "MUN_001", "mun_4 "]
    populations = [100, 500, 200, 9000, 9000]
    data_dir = _write_source_tables(
        tmp_path,
        municipalities=[(n, name, None) for n, name in enumerate(known_ids)],
        socioeconomic=[
            (n, *row, 7, None) for n, row in enumerate(zip(raw_ids, populations))
        ],
    )
    choropleth_rows = collect_sorted(land.choropleth_table(spark, data_dir))
    assert [row[-3:] for row in choropleth_rows] == [
        (x, None, None) for x in (0, 1, 0.25, None)
    ]
    assert collect_sorted(land.municipality_id_audit(spark, data_dir)) == [
        *(
            (name, 1, row_count, name, False)
            for name, row_count in zip(known_ids, (2, 1, 1, 0))
        ),
        ("mun_4 ", 0, 1, "MUN_004", True),
    ]


def test_fire_history_includes_years_without_fires(spark, tmp_path):
    year_lon_pairs = [(2019, 6.0), (2019, 6.0), *[(2021, 9.0)] * 3]
    fire_rows = [
        (n, SUMMER.replace(year), 40.0, lon, 1.0, 1, "human", RECEIVED_AT)
        for n, (year, lon) in enumerate(year_lon_pairs)
    ]
    data_dir = _write_source_tables(tmp_path, fire_events=fire_rows)
    history_df = municipalities.municipality_fire_history(spark, data_dir)
    assert collect_sorted(history_df) == [
        ("A", 2019, 2, 2),
        ("A", 2020, 0, 2),
        ("A", 2021, 0, 2),
    ]


def test_daily_risk_uses_nearest_stored_date(spark, data_dir):
    rows = municipalities.municipality_daily_risk(spark, data_dir).collect()
    risk_by_date = {row.date: row[2:] for row in rows}
    # January has no climate normal, so there is no anomaly to score.
    assert len(risk_by_date) == 3652 and [
        risk_by_date[dt.date(2021, month, 1)] for month in (1, 3, 6)
    ] == _approx_rows((2, 0, None, None), (2, 1, 0.5, 0.5), (2, 2, 0.625, 0.75))
