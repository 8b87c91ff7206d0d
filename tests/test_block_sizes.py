"""Tests that cube blocks are lossless and stay compact when a large grid limits days per block."""

import numpy as np
import pyarrow as pa
import pytest

from gridrisk.domain import VARIABLES
from gridrisk.operators.node_series import _pack_blocks, _load_bucket_series

KEY_FIELDS = [("node", "i8"), ("day", "i4"), ("version", "i8")]
RECORD_DTYPE = np.dtype([*KEY_FIELDS, *((name, "f4") for name in VARIABLES)])


def _make_readings(n_nodes: int, n_days: int, decimals: int) -> np.ndarray:
    readings = np.empty(n_nodes * n_days, RECORD_DTYPE)
    rng = np.random.default_rng(0)
    node, day = np.divmod(np.arange(len(readings)), n_days)
    readings["node"], readings["day"], readings["version"] = (
        node,
        day,
        100_003 * day + node,
    )
    for name in VARIABLES:
        readings[name] = rng.normal(20, 3, len(readings)).round(decimals)
    return readings


def _to_packed_table(readings: np.ndarray) -> pa.Table:
    columns = {name: readings[name] for name in RECORD_DTYPE.names}
    table = pa.table(columns | {"bucket": np.zeros(len(readings), np.int32)})
    return pa.table(_pack_blocks(table, RECORD_DTYPE))


@pytest.mark.parametrize(("decimals", "most"), [(1, 9), (9, 16)])
def test_block_with_many_nodes_and_few_days_is_compact(decimals, most):
    readings = _make_readings(270, 30, decimals)
    (block,) = _to_packed_table(readings)["block"].to_pylist()
    assert len(block) < most * len(readings)


@pytest.mark.parametrize("decimals", [1, 9])
@pytest.mark.parametrize("days", [1, 500])
def test_extreme_keys_and_values_round_trip_exactly(decimals, days):
    readings = _make_readings(3, days, decimals)
    readings["node"] = np.repeat([-(2**63), 0, 2**63 - 1], days)
    readings["version"][:3] = 2**63 - 1, -(2**63), 2**63 - 1
    readings["day"] -= 700_000
    readings["ndvi"][:3] = np.nan, -0.0, np.inf
    assert (
        _load_bucket_series(_to_packed_table(readings), RECORD_DTYPE)[2].tobytes()
        == readings.tobytes()
    )
