"""Tests for jobs run with non-default parameters."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridrisk.plans import climate, fires, risk, scenarios
from gridrisk.territory import Territory
from tests.support import run_reference_sql


def test_rolling_window_requires_at_least_one_day(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least one day"):
        climate.rolling_climate_grid(spark, awkward_dir, window=0)


def test_scenarios_accept_custom_date_and_fractional_offsets(spark, awkward_dir):
    date = dt.date(2016, 2, 29)
    actual_df = scenarios.scenario_risk_map(
        spark, awkward_dir, date=date, temp_offsets=[0, 1.5], humidity_offsets=[-2]
    )
    assert dict(actual_df.dtypes)["temp_offset"] == "double"
    warmer_scenario = actual_df.where("temp_offset = 1.5").toArrow().sort_by("node_id")
    nodes = (
        run_reference_sql("node_day_logits", awkward_dir).sort_by("node_id").to_pandas()
    )
    logits = nodes[nodes.date == date].eval("logit + 1.5 * per_degree - 2 * per_point")
    np.testing.assert_allclose(warmer_scenario["prob"], 1 / (1 + np.exp(-logits)))


def test_node_centred_raster_has_corner_nodes_at_pixel_centres(spark, small_dir):
    grid = Territory(spark, small_dir).grid
    header = risk.build_map_header(grid, node_centred=True)
    extent = grid.extent
    assert header.west + (extent.width - 0.5) * header.res_x == pytest.approx(
        extent.east
    )
    assert header.north - 0.5 * header.res_y == pytest.approx(extent.north)
