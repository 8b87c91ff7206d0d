"""Check the physical plan properties that the jobs rely on to scale."""

import datetime as dt
import re
from functools import partial

import pytest

from gridrisk.operators.joins import lookup
from gridrisk.plans import (
    climate,
    features,
    fires,
    land,
    municipalities,
    risk,
    sampling,
    scenarios,
)
from gridrisk.territory import Territory
from tests.support import assert_same_table, run_reference_sql

CUBE_SCAN_PATTERN = re.compile(r"FileScan parquet \[reading_id.*")


def _executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        fires.fire_municipality,
        fires.fire_day_context,
        land.municipality_land_use,
        sampling.weighted_node_sample,
        climate.densify_cube,
    ],
)
def test_jobs_avoid_cross_joins_single_partitions_and_python_udfs(
    shuffling_spark, small_dir, job
):
    plan = _executed_plan(job(shuffling_spark, small_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|BatchEvalPython", plan)


@pytest.mark.parametrize("job", [sampling.weighted_day_sample, fires.fire_accumulation])
def test_global_aggregates_avoid_cross_joins(spark, small_dir, job):
    assert not re.search("NestedLoop|Cartesian", _executed_plan(job(spark, small_dir)))


def test_features_scan_cube_once_without_broadcast(shuffling_spark, small_dir):
    plan = _executed_plan(
        features.build_labelled_features(Territory(shuffling_spark, small_dir))
    )
    assert len(CUBE_SCAN_PATTERN.findall(plan)) == 1
    assert "Broadcast" not in plan


def _count_shuffles(spark, build_df) -> int:
    """Count a job's hash-partitioned shuffles, including those of its intermediate queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = f"shuffles of {id(build_df)}"
    spark.sparkContext.setJobDescription(job_description)
    try:
        build_df().collect()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    plans = [
        run.physicalPlanDescription()
        for run in runs
        if run.description() == job_description
    ]
    assert 3 < len(plans) < int(spark.conf.get("spark.sql.ui.retainedExecutions"))
    final_plans = "".join(
        plan.partition("\n+- == Initial Plan ==")[0] for plan in plans
    )
    return len(
        set(
            re.findall(
                r"QueryStage \d+\n.*- Exchange hashpart.*plan_id=(\d+)", final_plans
            )
        )
    )


def test_feature_shuffle_count_is_bounded_without_broadcasts(
    shuffling_spark, awkward_dir
):
    territory = Territory(shuffling_spark, awkward_dir)
    assert (
        10
        < _count_shuffles(
            shuffling_spark, lambda: features.build_labelled_features(territory)
        )
        <= 27
    )


def test_profile_shuffle_count_is_bounded_without_broadcasts(
    shuffling_spark, awkward_dir
):
    build_profile = partial(
        municipalities.municipality_profile, shuffling_spark, awkward_dir
    )
    assert 10 < _count_shuffles(shuffling_spark, build_profile) <= 31


def test_sparse_points_filter_unneeded_months_before_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("gridrisk.operators.enrich.READINGS_PER_NORMAL", 0)
    features_df = features.build_labelled_features(Territory(spark, awkward_dir))
    plan = _executed_plan(features_df)
    assert len(CUBE_SCAN_PATTERN.findall(plan)) == 1
    assert re.search(
        r"partial_max_by.*\n(.*Project.*\n)*.*BroadcastHashJoin.*LeftSemi", plan
    )
    assert_same_table(features_df, run_reference_sql("labelled_features", awkward_dir))


def test_scenario_summary_scans_cube_once_and_prunes_ndvi(spark, small_dir):
    (scan,) = CUBE_SCAN_PATTERN.findall(
        _executed_plan(scenarios.scenario_risk_summary(spark, small_dir))
    )
    assert "ndvi" not in scan


def test_daily_map_pushes_date_filter_down_to_every_cube_scan(spark, small_dir):
    plan = _executed_plan(
        risk.build_day_map(Territory(spark, small_dir), dt.date(2020, 7, 15))
    )
    scans = CUBE_SCAN_PATTERN.findall(plan)
    assert scans and all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(date", s) for s in scans
    )


def test_known_row_count_overrides_low_size_estimate(spark):
    lookup_df = spark.range(5).selectExpr("id AS k")
    joined_df = lookup(
        lookup_df.selectExpr("k", "k AS id"), lookup_df, ["k"], ["id"], size=10**9
    )
    assert "SortMergeJoin" in _executed_plan(joined_df)
