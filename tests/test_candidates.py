"""Tests for classifiers saved as pipelines and for sampled versus exact Shapley values."""

import datetime as dt
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from gridrisk.models.shapley import estimate_shapley_values
from gridrisk.plans import candidates, features, risk
from gridrisk.sources.outputs import Table

NUM_TREES = 6


@pytest.fixture(scope="module")
def prepared_dir(spark, awkward_dir, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("prepared"))
    features.labelled_features(spark, awkward_dir, out_dir=directory)
    risk.static_node_features(spark, awkward_dir, out_dir=directory)
    return directory


@pytest.fixture(scope="module")
def maps(spark, awkward_dir, prepared_dir):
    return candidates.selected_classifier_risk_map(
        spark,
        awkward_dir,
        out_dir=prepared_dir,
        prepared_dir=prepared_dir,
        trees=NUM_TREES,
    )


def exact_shapley(coalition_values: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values per row and feature from ``coalition_values[row, bitmask]``."""
    num_features = coalition_values.shape[1].bit_length() - 1
    values = np.zeros((len(coalition_values), num_features))
    for mask, i in product(range(2**num_features), range(num_features)):
        if not mask >> i & 1:
            marginal_gain = (
                coalition_values[:, mask | 1 << i] - coalition_values[:, mask]
            )
            values[:, i] += marginal_gain / (
                num_features * math.comb(num_features - 1, mask.bit_count())
            )
    return values


@pytest.mark.parametrize(
    ("sql", "model", "error"),
    [
        ("a * a + sin(b) - c", lambda a, b, c, d: a * a + np.sin(b) - c, 1e-12),
        ("double(a * b > c)", lambda a, b, c, d: 1.0 * (a * b > c), 0.007),
    ],
    ids=["additive", "interacting"],
)
def test_sampled_shapley_is_within_tolerance_and_exact_for_additive_models(
    spark, sql, model, error
):
    x = np.random.default_rng(0).normal(size=(4, 40))
    coalition_inputs = (
        [v[:, None] if mask >> i & 1 else v for i, v in enumerate(x)]
        for mask in range(16)
    )
    coalition_values = np.array(
        [
            (model(*inputs) + np.zeros((40, 40))).mean(axis=1)
            for inputs in coalition_inputs
        ]
    ).T
    input_df = spark.createDataFrame(
        pa.table({"id": range(40), **dict(zip("abcd", x))})
    )

    def score(df):
        return df.withColumn("prob", expr(sql))

    def compute_attributions(df):
        shapley_df = estimate_shapley_values(df, ["id"], "abcd", score)
        return (
            shapley_df.toArrow()
            .to_pandas()
            .sort_values(["id", "feature"], ignore_index=True)
        )

    actual = compute_attributions(input_df)
    contributions = actual.contribution.to_numpy().reshape(40, 4)
    assert (
        np.sqrt(np.mean((contributions - exact_shapley(coalition_values)) ** 2)) < error
    )
    np.testing.assert_allclose(
        contributions.sum(axis=1),
        coalition_values[:, -1] - coalition_values[:, 0],
        atol=1e-12,
    )
    np.testing.assert_allclose(contributions[:, 3], 0, atol=1e-12)
    assert (
        compute_attributions(input_df.repartition(3)).equals(actual)
        and compute_attributions(input_df.limit(0)).empty
    )
