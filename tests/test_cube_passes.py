"""Tests for stored cube shuffles and output partitioning."""

import pytest
from pyspark.sql import DataFrameWriter
from gridrisk.sources.outputs import Table
from gridrisk.stored_cube import StoredCube
from gridrisk.territory import Territory
from tests.support import SimulatedCrash, _iter_scans


def test_new_cube_is_written_with_one_shuffle(
    shuffling_spark, awkward_dir, out_dir, monkeypatch
):
    scans = []

    def capture_scans_and_crash(writer, *_, **__):
        scans.extend(_iter_scans(writer._df._jdf.queryExecution().executedPlan()))
        raise SimulatedCrash

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_scans_and_crash)
    cube = Territory(shuffling_spark, awkward_dir).cube
    with pytest.raises(SimulatedCrash):
        StoredCube(shuffling_spark, out_dir).replace(cube, 2)
    assert [ancestors.count("Exchange") for _, ancestors in scans] == [1]
