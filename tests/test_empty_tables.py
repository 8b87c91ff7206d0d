"""Tests that jobs handle empty source tables."""

import pytest

from gridrisk.cli import discover_jobs
from tests import awkward
from tests.support import assert_same_table, run_reference_sql

WEATHER_TABLES = ("climate_readings",)
FIRE_TABLES = ("fire_events", "csv_lines")
PLACE_TABLES = ("municipalities", "socioeconomic", "land_survey_sites")


@pytest.mark.parametrize(
    ("empty", "name"),
    [
        (WEATHER_TABLES, "labelled_features"),
        (WEATHER_TABLES, "risk_map_day"),
        (FIRE_TABLES, "municipality_report"),
        (PLACE_TABLES, "static_node_features"),
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, tmp_path, empty, name):
    data_dir = awkward.write(tmp_path, **dict.fromkeys(empty, []))
    assert_same_table(
        discover_jobs()[name](spark, data_dir), run_reference_sql(name, data_dir)
    )
