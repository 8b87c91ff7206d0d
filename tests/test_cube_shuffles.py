"""Tests for shuffle counts and pre-shuffle aggregation of cube readings."""

import datetime as dt

import pytest

from gridrisk.operators import quality
from gridrisk.plans import features, fires
from gridrisk.sources.outputs import Table
from gridrisk.stored_cube import StoredCube
from gridrisk.streaming import weather
from gridrisk.territory import Territory
from tests.support import _iter_scans, assert_same_table, run_reference_sql


def _operators_above_readings_scans(df) -> list[tuple[str, ...]]:
    """Return the ancestor operators, nearest first, of each scan that reads ``reading_id``."""
    scans = _iter_scans(df._jdf.queryExecution().executedPlan())
    operator_chains = [
        ancestors
        for scan, ancestors in scans
        if "reading_id" in scan.schema().catalogString()
    ]
    assert operator_chains
    return operator_chains


def _aggregates_before_shuffle(df) -> bool:
    return any(
        "HashAggregate" in ops[: ops.index("Exchange")]
        for ops in _operators_above_readings_scans(df)
    )


@pytest.fixture
def unwritten(monkeypatch) -> list:
    """Capture the DataFrames passed to ``Table.replace_partitions`` without writing them."""
    captured_dfs = []
    monkeypatch.setattr(
        Table, "replace_partitions", lambda _, rows, **__: captured_dfs.append(rows)
    )
    return captured_dfs


def test_initial_merge_does_not_aggregate_before_shuffle(
    shuffling_spark, awkward_dir, out_dir, unwritten
):
    readings = Territory(shuffling_spark, awkward_dir).cube.readings
    StoredCube(shuffling_spark, out_dir).merge(readings, "first")
    assert not _aggregates_before_shuffle(unwritten[0])


def test_snapshots_fill_gaps_with_one_readings_shuffle(shuffling_spark, awkward_dir):
    territory = Territory(shuffling_spark, awkward_dir)
    cube = territory.cube
    nodes = territory.grid.nodes.select("node_id")
    dates = [dt.date(2019, 12, 1) + dt.timedelta(n) for n in range(300)]
    monthly_df = nodes.selectExpr(
        "*", "explode(sequence(1, 12)) AS month", "-node_id AS mark"
    )
    snapshots_df = cube.snapshots(dates, nodes, monthly_df)
    assert [
        ancestors.count("Exchange")
        for ancestors in _operators_above_readings_scans(snapshots_df)
    ] == [1]
    current_readings = run_reference_sql("current_readings", awkward_dir).to_pylist()
    reading_ids = {
        (row["node_id"], row["date"]): row["reading_id"] for row in current_readings
    }
    assert sorted(
        snapshots_df["node_id", "date", "month", "mark", "reading_id"].collect()
    ) == [
        (
            node,
            day,
            day.month,
            -node,
            reading_ids.get((node, cube.calendar.nearest(day))),
        )
        for (node,) in sorted(nodes.collect())
        for day in dates
    ]


def test_validation_does_not_aggregate_before_shuffle(
    shuffling_spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(quality, "run_checks", lambda rows, checks: rows)
    territory = Territory(shuffling_spark, awkward_dir)
    check_input_df = quality.check_climate(
        territory.cube.readings, territory.grid.nodes
    )
    assert not _aggregates_before_shuffle(check_input_df)


def test_streamed_readings_are_scored_after_one_shuffle(
    shuffling_spark, awkward_dir, monkeypatch, unwritten
):
    readings = Territory(shuffling_spark, awkward_dir).cube.readings
    monkeypatch.setattr(
        weather, "follow", lambda _, apply_batch, *__: apply_batch(readings, 0)
    )
    weather.stream_risk_scores(shuffling_spark, awkward_dir)
    assert [
        ancestors.count("Exchange")
        for ancestors in _operators_above_readings_scans(unwritten[0])
    ] == [1]


def test_feature_table_is_written_without_repartitioning(spark, awkward_dir, out_dir):
    features_df = spark.createDataFrame(
        run_reference_sql("labelled_features", awkward_dir)
    ).repartition(3)
    table = features.get_feature_table(spark, out_dir).write(features_df)
    assert sum("year=2020" in path for path in table.scan().inputFiles()) == 3
    assert_same_table(table.read([(2020,)]), features_df.filter("year(date) = 2020"))
