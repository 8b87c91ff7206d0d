"""Check how many full cube scans the fire report stream performs."""

from gridrisk.operators import node_series
from gridrisk.streaming import fires
from tests.support import assert_same_table, run_reference_sql


def test_backlog_is_processed_with_one_cube_scan(
    shuffling_spark, small_dir, monkeypatch
):
    init_calls = []
    original_init = node_series.NodeSeries.__init__
    monkeypatch.setattr(fires, "BACKLOG_REPORTS", 100)
    monkeypatch.setattr(
        node_series.NodeSeries,
        "__init__",
        lambda *args: init_calls.append(original_init(*args)),
    )
    actual_df = fires.stream_fire_features(shuffling_spark, small_dir)
    assert len(init_calls) == 1
    assert_same_table(actual_df, run_reference_sql("stream_fire_features", small_dir))
