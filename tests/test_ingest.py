"""Tests for idempotent table refreshes, crash recovery and validation of malformed sources."""

import datetime as dt
import logging
from pathlib import Path

import pytest
from gridrisk.operators.quality import Box, check_climate, check_fires, check_statistics
from gridrisk.plans import features, quality
from gridrisk.sources.catalog import Catalog
from gridrisk.sources.outputs import VersionedOutput, Table
from tests import awkward
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    run_reference_sql,
    crash_before_commit,
)


def test_refresh_preserves_previous_table_on_crash_and_is_idempotent(
    spark, awkward_dir, out_dir
):
    expected = run_reference_sql("fire_features_refresh", awkward_dir)
    with crash_before_commit("fire_features", 2), pytest.raises(SimulatedCrash):
        features.fire_features_refresh(spark, awkward_dir, out_dir=out_dir)
    existing_row_actions = [
        action for action in expected["action"].to_pylist() if action != "inserted"
    ]
    assert Table(spark, out_dir, "fire_features").read().count() == len(
        existing_row_actions
    )
    assert_same_table(
        features.fire_features_refresh(spark, awkward_dir, out_dir=out_dir), expected
    )
    rerun_df = features.fire_features_refresh(spark, awkward_dir, out_dir=out_dir)
    assert_same_table(rerun_df.drop("action"), expected.drop_columns("action"))


def _get_failed_checks(results) -> set[str]:
    return {row.check_name for row in results.collect() if not row.passed}


def test_missing_and_mistyped_columns_fail_checks_without_raising(spark, awkward_dir):
    read_table = Catalog(spark, awkward_dir).read
    readings = read_table("climate_readings").selectExpr(
        "reading_id", "node_id", "date", "'warm' AS temperature", "50D AS humidity"
    )
    assert _get_failed_checks(
        check_climate(readings, read_table("grid_nodes").drop("lon"))
    ) == {
        *("dimensions", "variables", "float32", "time_range", "no_missing"),
        *("wind_speed", "precipitation", "ndvi"),
    }
    fires = spark.range(1).selectExpr(
        "'today' date", "'40' lat", "7D lon", "1D burned_area_ha"
    )
    assert _get_failed_checks(check_fires(fires, Box(36, 46, 6, 18))) == {
        *("columns", "date_type", "numeric_types", "no_missing", "duration", "causes")
    }
    assert _get_failed_checks(
        check_statistics(read_table("socioeconomic").limit(0))
    ) == {"row_count"}
    assert check_climate(spark.range(5), spark.range(5)).count() == 10


def test_validation_logs_final_summary_of_failed_checks(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "gridrisk"):
        failed_count = (
            quality.validate_datasets(spark, awkward_dir).filter("NOT passed").count()
        )
    assert f"{failed_count} of 31 checks failed" in caplog.messages[-1]
    assert "land_use.crs" in caplog.messages[-1]


def _read_report(spark, out_dir: str) -> str:
    part_files = sorted(
        Path(VersionedOutput(spark, out_dir, "quality_report").folder).glob("part-*")
    )
    return "".join(path.read_text() for path in part_files)


def test_text_report_lists_all_causes_by_frequency(shuffling_spark, tmp_path, out_dir):
    causes = [*(f"cause {n}" for n in range(400)), "cause 7", "two\nlines"]
    event_date = dt.date(2020, 1, 1)
    received_at = dt.datetime(2020, 1, 2)
    fires = [
        (n, event_date, 40.0, 9.0, 1.0, 1, cause, received_at)
        for n, cause in enumerate(causes)
    ]
    data_dir = awkward.write(tmp_path / "data", fire_events=fires)
    quality.data_quality_report(shuffling_spark, data_dir, out_dir=out_dir)
    lines = _read_report(shuffling_spark, out_dir).splitlines()
    cause_lines = [line for line in lines if line.startswith("cause ")]
    assert lines[0] == "Data quality report" and len(cause_lines) == 401
    assert (cause_lines[0], cause_lines[-1]) == (
        'cause "cause 7": n 2',
        r'cause "two\nlines": n 1',
    )
    assert {f'cause "cause {n}": n 1' for n in range(400) if n != 7} < set(cause_lines)


def test_text_report_is_overwritten_on_rerun(spark, awkward_dir, small_dir, out_dir):
    for data_dir, crs_text in (
        (awkward_dir, "system: not stated"),
        (small_dir, "system: EPSG:4326"),
    ):
        quality.data_quality_report(spark, data_dir, out_dir=out_dir)
        report = _read_report(spark, out_dir)
        assert {"climate", "fire_events", "land_use", "socioeconomic"} < set(
            report.splitlines()
        )
        days = run_reference_sql("present_readings", data_dir)["date"].to_pylist()
        period = f"from {min(days)} to {max(days)}"
        assert all(
            text in report for text in (crs_text, "shape: ", "bounds: west ", period)
        )
