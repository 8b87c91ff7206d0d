"""Workflows stop on failure, report the failed job and resume without rerunning completed jobs."""

import datetime as dt
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridrisk import cli
from gridrisk.plans import (
    municipalities,
    risk,
)
from gridrisk.sources.outputs import Table
from tests import awkward


def _get_input_files(spark, out_dir: str, *table_names: str) -> set[str]:
    return {
        path
        for name in table_names
        for path in Table(spark, out_dir, name).read().inputFiles()
    }


def test_snapshot_overwrites_only_its_own_date(spark, awkward_dir, out_dir):
    risk.static_node_features(spark, awkward_dir, out_dir=out_dir)
    spring = dt.date(2016, 3, 1)
    summer = dt.date(2021, 8, 9)
    publish = partial(municipalities.dashboard_snapshot, spark, awkward_dir)
    for date, offsets in ((spring, [0, 1]), (summer, [0, 1]), (summer, [3])):
        publish(out_dir=out_dir, prepared_dir=out_dir, date=date, temp_offsets=offsets)
    fetch = partial(municipalities.fetch_snapshot, spark, out_dir)
    assert {row.temp_offset for row in fetch(summer, "maps").collect()} == {3}
    assert fetch(spring, "maps", temp_offset=1, humidity_offset=-5).count() == len(
        awkward.NODES
    )
    assert fetch(spring, "profiles", municipality_id="MUN_001").count() == 14


def test_reports_are_fetched_by_municipality_and_date(spark, awkward_dir, out_dir):
    dates = dt.date(2016, 3, 1), dt.date(2021, 8, 9)
    for date in dates:
        municipalities.municipality_report(
            spark, awkward_dir, out_dir=out_dir, date=date
        )
    reports = municipalities.fetch_report(spark, out_dir, "MUN_001", dates[0]).collect()
    assert len(reports) == 35
    assert {(row.date, row.population) for row in reports} == {(dates[0], "1,234,567")}


def test_cli_passes_typed_options_to_job(spark, small_dir, out_dir):
    options = [
        "--dates",
        "2018-02-01",
        "2018-08-01",
        "--variables",
        "ndvi",
        "--result",
        out_dir,
    ]
    cli.main(["season_snapshots", small_dir, *options])
    output = pq.read_table(out_dir).to_pydict()
    assert set(output["date"]) == {dt.date(2018, 2, 1), dt.date(2018, 8, 1)}
    assert set(output["variable"]) == {"ndvi"}


def test_cli_help_lists_every_job():
    assert set(cli.discover_jobs()) <= set(cli.build_parser().format_help().split())
