"""Tests for how many times feature generation sorts the cube readings."""

from gridrisk.plans import features
from gridrisk.territory import Territory
from tests.support import _iter_scans, assert_same_table, run_reference_sql


def test_normals_and_windows_share_one_cube_sort(shuffling_spark, awkward_dir):
    features_df = features.build_labelled_features(
        Territory(shuffling_spark, awkward_dir)
    )
    scans = _iter_scans(features_df._jdf.queryExecution().executedPlan())
    assert sum("reading_id" in scan.schema().catalogString() for scan, _ in scans) == 1
    assert_same_table(features_df, run_reference_sql("labelled_features", awkward_dir))
