"""Check that a full cube is shuffled as compact blocks without losing data."""

import datetime as dt

import pytest

from gridrisk.domain import VARIABLES
from gridrisk.operators import enrich, node_series
from gridrisk.operators.cube import Cube, monthly_normals
from gridrisk.operators.node_series import NodeSeries
from gridrisk.plans import features
from gridrisk.streaming import fires
from gridrisk.territory import Territory
from tests.support import _iter_scans, assert_same_table, run_reference_sql


def _is_packed_before_shuffle(df) -> bool:
    scans = _iter_scans(df._jdf.queryExecution().executedPlan())
    (ancestors,) = (
        path for scan, path in scans if "reading_id" in scan.schema().catalogString()
    )
    return "MapInArrow" in ancestors[: ancestors.index("Exchange")]


def test_features_shuffle_cube_in_blocks(shuffling_spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(node_series, "READINGS_AT_ONCE", 500)
    features_df = features.build_labelled_features(
        Territory(shuffling_spark, awkward_dir)
    )
    assert _is_packed_before_shuffle(features_df)
    assert_same_table(features_df, run_reference_sql("labelled_features", awkward_dir))


def test_stream_shuffles_cube_in_blocks(shuffling_spark, awkward_dir, monkeypatch):
    captured_dfs = []
    original_materialized = fires.materialized
    monkeypatch.setattr(enrich, "SIFTED_SHARE", 0)
    monkeypatch.setattr(
        fires,
        "materialized",
        lambda df: captured_dfs.append(df) or original_materialized(df),
    )
    actual_df = fires.stream_fire_features(shuffling_spark, awkward_dir)
    assert _is_packed_before_shuffle(captured_dfs[0])
    assert_same_table(actual_df, run_reference_sql("stream_fire_features", awkward_dir))


def test_blocks_are_compact_and_preserve_monthly_normals(spark, small_dir):
    territory = Territory(spark, small_dir)
    series = NodeSeries(territory.cube, territory.grid)
    assert_same_table(series.monthly_normals(), monthly_normals(territory.cube.current))
    total_bytes, reading_count = series.blocks.selectExpr(
        "sum(length(block))", "sum(size)"
    ).first()
    assert total_bytes < 14 * reading_count


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_entire_latest_record_across_partitions(
    spark, small_dir, partitions
):
    day = dt.date(1969, 12, 31)
    prev_day = day - dt.timedelta(1)
    next_day = day + dt.timedelta(1)
    reading_rows = [
        (1, -7, prev_day, 9.0),
        (3, -7, prev_day, 1.0),
        (3, -7, prev_day, 1.0),
    ]
    reading_rows += [(None, -7, prev_day, 8.0), (2, -7, day, 7.0), (4, -7, day, None)]
    reading_rows += [(5, -7, next_day, 0.1), (6, None, day, 5.0), (7, -7, None, 5.0)]
    schema = "reading_id BIGINT, node_id BIGINT, date DATE, x DOUBLE"
    readings_df = spark.createDataFrame(reading_rows, schema).repartition(partitions)
    cube = Cube(readings_df.selectExpr("*", *(f"x AS {name}" for name in VARIABLES)))
    request_rows = [(-7, day, day), (-7, day, next_day), (8, day, day)]
    requests_df = spark.createDataFrame(
        request_rows, "node_id BIGINT, date DATE, last DATE"
    )
    actual_df = NodeSeries(cube, Territory(spark, small_dir).grid).weather(
        requests_df, 3, True
    )
    assert actual_df.sort("node_id", "last")[
        "ndvi", "ndvi_3d", "ndvi_anom"
    ].collect() == [
        (None, 1.0, None),
        (0.1, 1.1 / 2, 0.1 - 1.0),
        (None, None, None),
    ]
