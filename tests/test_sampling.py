"""Check sample distributions, seed determinism and the error bounds of approximate statistics."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gridrisk.domain import CAUSE_SHARES, SUMMER_MONTHS, DATE_LOCATION_COLUMNS
from gridrisk.operators.sampling import (
    to_negative_samples,
    sample_background_points,
    sample_weighted,
)
from gridrisk.plans import climate, features, fires, sampling
from gridrisk.session import create_local_df
from tests import awkward
from tests.support import assert_same_table, collect_sorted, run_reference_sql


def _is_uniform(values) -> bool:
    ordered = np.sort(np.asarray(values, float))
    return np.abs(ordered - np.linspace(0, 1, len(ordered))).max() < 2.5 / math.sqrt(
        len(ordered)
    )


def test_negative_samples_are_uniform_within_fire_bounding_box_and_seasons(
    spark, medium_dir
):
    reports = (
        run_reference_sql("fire_reports", medium_dir)
        .to_pandas()
        .dropna(subset=list(DATE_LOCATION_COLUMNS))
    )
    samples = sampling.negative_samples(spark, medium_dir).toArrow().to_pandas()
    assert sorted(samples.sample_id) == list(range(len(reports)))
    for axis in ("lat", "lon"):
        assert _is_uniform(
            (samples[axis] - reports[axis].min()) / np.ptp(reports[axis])
        )
        assert (samples[axis].round(4) == samples[axis]).all()
    period = pd.date_range(reports.date.min(), reports.date.max())
    dates = pd.DatetimeIndex(samples.date)
    assert dates.month.isin(SUMMER_MONTHS).sum() == 7 * len(reports) // 10
    for is_summer in (True, False):
        season_days, sampled_days = (
            idx[idx.month.isin(SUMMER_MONTHS) == is_summer] for idx in (period, dates)
        )
        assert _is_uniform(season_days.get_indexer(sampled_days) / len(season_days))


@pytest.mark.parametrize(("month", "draws"), [(7, 7), (1, 3)])
def test_sampling_skips_empty_seasons_and_drops_points_matching_fires(
    spark, month, draws
):
    rows = [(dt.date(2020, month, 1), 40.0, 7.0)] * 10 + [(None, 1.0, 1.0)]
    fires_df = create_local_df(spark, rows, "date DATE, lat DOUBLE, lon DOUBLE")
    sample = sample_background_points(fires_df)
    assert sample.size == sample.points.count() == draws
    assert to_negative_samples(sample.points, fires_df).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        sampling.negative_samples,
        sampling.weighted_day_sample,
        sampling.weighted_node_sample,
        sampling.ignition_cause_draw,
    ],
)
def test_samples_depend_on_seed_not_row_order_or_partitioning(
    spark, shuffling_spark, awkward_dir, tmp_path, job
):
    reordered_dir = awkward.write(
        tmp_path, **{name: rows[::-1] for name, rows in awkward.tables().items()}
    )
    baseline_df = job(spark, awkward_dir)
    assert_same_table(job(shuffling_spark, reordered_dir), baseline_df)
    assert collect_sorted(job(spark, awkward_dir, seed=1)) != collect_sorted(
        baseline_df
    )


def test_weighted_sampling_handles_extreme_weights(spark):
    weights = [
        (0, 1e-9),
        (1, 0.0),
        (2, 2.0),
        (3, 0.5),
        (4, None),
        *((i, 1e-3) for i in range(5, 505)),
    ]
    candidates_df = create_local_df(spark, weights, "item INT, weight DOUBLE")
    samples = sample_weighted(
        spark.range(30_000), "id", candidates_df, "item"
    ).toArrow()["item"]
    counts = Counter(min(item, 5) for item in samples.to_pylist())
    assert counts == pytest.approx({2: 20_000, 3: 5_000, 5: 5_000}, rel=0.05)


def test_days_are_sampled_in_proportion_to_weight(spark, medium_dir):
    days = (
        run_reference_sql("daily_risk_weights", medium_dir)
        .to_pandas()
        .set_index("date")
        .sort_index()
    )
    samples = sampling.weighted_day_sample(spark, medium_dir).toArrow().to_pandas()
    np.testing.assert_allclose(samples.weight, days.weight[samples.date])
    empirical_cdf = (
        samples.date.value_counts(normalize=True)
        .reindex(days.index, fill_value=0)
        .cumsum()
    )
    assert (samples.weight > 0).all()
    assert (empirical_cdf - days.cumulative).abs().max() < 2.5 / math.sqrt(len(samples))


def test_nodes_are_sampled_in_proportion_to_weight(spark, medium_dir):
    readings = run_reference_sql("current_readings", medium_dir).to_pandas()
    readings = readings.set_index(["date", "node_id"])[
        ["temperature", "humidity"]
    ].dropna()
    daily_min, daily_max = (
        readings.groupby("date").transform(agg) for agg in ("min", "max")
    )
    scaled = (readings - daily_min) / (daily_max - daily_min + 1e-9)
    weights = scaled.temperature + 1 - scaled.humidity
    samples = sampling.weighted_node_sample(spark, medium_dir).toArrow().to_pandas()
    np.testing.assert_allclose(
        samples.weight, weights[list(zip(samples.matched_date, samples.node_id))]
    )

    probabilities = weights / weights.groupby("date").transform("sum")
    expected = probabilities.mul(
        samples.matched_date.value_counts(), level="date"
    ).dropna()
    expected_per_node = expected.groupby("node_id").sum()
    assert (
        (samples.node_id.value_counts() - expected_per_node).abs()
        < 5 * np.sqrt(expected_per_node) + 5
    ).all()
    assert abs(samples.weight.sum() - (expected * weights).sum()) < 1.5 * math.sqrt(
        len(samples)
    )


def test_only_null_causes_are_imputed(spark):
    fires_df = spark.range(20_000).selectExpr(
        "id event_id", "IF(id < 10, '', NULL) ignition_cause"
    )
    counts = Counter(
        tuple(row[1:]) for row in sampling.impute_ignition_causes(fires_df).collect()
    )
    assert counts.pop(("", False)) == 10
    shares = {
        cause: n / 19_990 for (cause, is_imputed), n in counts.items() if is_imputed
    }
    assert shares == pytest.approx(CAUSE_SHARES, abs=0.012)


def test_sampled_and_logged_negatives_get_same_features(
    spark, awkward_dir, tmp_path, out_dir
):
    features_df = features.feature_table_build(
        spark, awkward_dir, out_dir=out_dir, seed=5, csv=True
    )
    negatives_df = sampling.negative_samples(spark, awkward_dir, seed=5).select(
        "sample_id", *DATE_LOCATION_COLUMNS
    )
    reference_dir = awkward.write(
        tmp_path / "data", no_fire_points=collect_sorted(negatives_df)
    )
    assert_same_table(
        features_df, run_reference_sql("labelled_features", reference_dir)
    )
    assert (
        features.get_feature_table(spark, out_dir).properties["summary"]["negatives"]
        == negatives_df.count()
    )
    assert list((tmp_path / "out" / "features_csv").rglob("*.csv"))


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_dir):
    values = run_reference_sql("current_values", medium_dir).to_pandas().dropna()
    groups = values.groupby(["variable", pd.DatetimeIndex(values.date).month]).value
    ordered = {key: np.sort(group) for key, group in groups}
    actual = climate.approx_climate_quantiles(spark, medium_dir).collect()
    assert len(actual) == 7 * len(ordered)
    for variable, month, percentile, n, value in actual:
        lower_rank, upper_rank = (
            ordered[variable, month].searchsorted(value, s) for s in ("left", "right")
        )
        assert n == len(ordered[variable, month]) and lower_rank < upper_rank
        assert lower_rank - 1 <= (percentile / 100 + 0.002) * n
        assert upper_rank + 1 >= (percentile / 100 - 0.002) * n


def test_approx_fire_profile_is_within_tolerance(spark, awkward_dir):
    reports = (
        run_reference_sql("fire_reports", awkward_dir).to_pandas().dropna(subset="date")
    )
    periods = {
        "all": reports,
        **dict(iter(reports.groupby(reports.date.astype(str).str[:4]))),
    }
    actual = {
        row.period: row
        for row in fires.approx_fire_profile(spark, awkward_dir).collect()
    }
    assert actual.keys() == periods.keys()
    for period, rows in periods.items():
        _, n, approx_distinct, *medians = actual[period]
        exact_distinct = len(
            rows[list(DATE_LOCATION_COLUMNS)].dropna().drop_duplicates()
        )
        assert (n, approx_distinct) == (
            len(rows),
            pytest.approx(exact_distinct, rel=0.05, abs=2),
        )
        for median, values in zip(medians, (rows.burned_area_ha, rows.duration_days)):
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.51 * values.count() + 1
            )
