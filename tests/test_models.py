"""Check models, metrics and explanations against brute-force results on small datasets."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridrisk.models import linear
from gridrisk.models.encoding import Encoder, encode_inputs_sql
from gridrisk.session import create_local_df
from tests import awkward


@pytest.fixture(scope="module")
def steps(spark):
    """Return training data whose label is a noisy step function with an interaction term."""
    rng = np.random.default_rng(0)
    a = rng.integers(10, size=3000)
    b = rng.normal(size=3000)
    is_forest = rng.random(3000) < 0.5
    signal = 2.0 * (a > 6) + 1.5 * (is_forest & (a < 3))
    columns = {
        "id": np.arange(3000),
        "a": a,
        "b": b,
        "land_use": np.where(is_forest, "forest", "urban"),
        "y": signal + rng.normal(0, 0.3, 3000),
        "target": (rng.random(3000) < 0.1 + 0.35 * signal).astype(int),
    }
    return spark.createDataFrame(pa.table(columns))


def test_fit_logistic_raises_when_not_converged(steps, monkeypatch):
    monkeypatch.setattr(linear, "MAX_STEPS", 1)
    with pytest.raises(linear.ConvergenceError):
        linear.fit_logistic(steps, ["id"], Encoder.fit(steps, ["a", "b"]), [1.0])


def test_constant_feature_and_unseen_category_encode_as_zeros(spark):
    schema = "x DOUBLE, land_use STRING"
    encoder = Encoder.fit(
        create_local_df(spark, [(0.1, "water"), (0.1, "forest")] * 7, schema), ["x"]
    )
    df = create_local_df(spark, [(0.1, "urban"), (2.1, "water")], schema)
    actual = [
        inputs
        for (inputs,) in df.selectExpr(encode_inputs_sql(encoder.inputs)).collect()
    ]
    np.testing.assert_allclose(actual, [[0, 0, 0], [2, 0, 1]], atol=1e-12)


def _expected_prediction(known_features: dict[str, float]) -> float:
    def evaluate_subtree(tree: tuple, node: int) -> tuple[float, int]:
        _, split_features, thresholds, leaves, covers = tree
        if node >= 7:
            return leaves[node - 7], covers[node - 7]
        (left, n_left), (right, n_right) = (
            evaluate_subtree(tree, 2 * node + i) for i in (1, 2)
        )
        if split_features[node] in known_features:
            return (
                left
                if known_features[split_features[node]] < thresholds[node]
                else right
            ), n_left + n_right
        return (left * n_left + right * n_right) / (n_left + n_right), n_left + n_right

    return sum(evaluate_subtree(tree, 0)[0] for tree in awkward.tables()["area_model"])


def _exact_shapley_value(values: dict[str, float], feature: str) -> float:
    other_features = [item for item in values.items() if item[0] != feature]
    return sum(
        (
            _expected_prediction({**dict(subset), feature: values[feature]})
            - _expected_prediction(dict(subset))
        )
        / (len(values) * math.comb(len(other_features), size))
        for size in range(len(values))
        for subset in combinations(other_features, size)
    )
