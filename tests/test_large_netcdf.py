"""A large NetCDF file is split across tasks, each of which reads only its own byte ranges."""

import datetime as dt
import gzip
import io
import struct

import numpy as np
import pytest
from hypothesis import given
from hypothesis.strategies import builds, integers, lists
from pyspark.sql.functions import spark_partition_id

from gridrisk.domain import VARIABLE_METADATA
from gridrisk.plans import exchange
from gridrisk.sources import binary, netcdf
from tests.support import collect_sorted

NAMES = ("temperature", "humidity")
DAYS, LATS, LONS = 3, 300, 400
SPLIT_BYTES = 1 << 19


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session that splits files over SPLIT_BYTES and fails if one is loaded whole."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.sources.binaryFile.maxLength", SPLIT_BYTES)
    return session


def _fields(shape: tuple[int, int, int]) -> np.ndarray:
    return np.random.default_rng(0).random((len(NAMES), *shape), "f4")


def _encode_cube(shape: tuple[int, int, int], first_day: int = 0) -> bytes:
    time_attrs = {"units": f"days since {dt.date(1970, 1, 1 + first_day)}"}
    variables = {
        axis: netcdf.Variable(
            (axis,), np.arange(size, dtype="f4"), time_attrs if axis == "time" else {}
        )
        for axis, size in zip(netcdf.DIMENSIONS, shape)
    }
    for name, values in zip(NAMES, _fields(shape)):
        variables[name] = netcdf.Variable(
            netcdf.DIMENSIONS, values, VARIABLE_METADATA[name]
        )
    return netcdf.encode(variables, {})


def _encode_record_cube(shape: tuple[int, int, int]) -> bytes:
    """Encode the same cube with an unlimited time dimension, interleaving variables by day."""
    days, lats, lons = shape
    fixed_cube = _encode_cube(shape)
    slab_size = 4 * lats * lons
    sizes = [4 * days, 4 * lats, 4 * lons, days * slab_size, days * slab_size]
    header_end = len(fixed_cube) - sum(sizes)
    records_start = header_end + 4 * (lats + lons)
    extents = [
        (4, records_start),
        (4 * lats, header_end),
        (4 * lons, header_end + 4 * lats),
    ]
    extents += [
        (slab_size, records_start + 4),
        (slab_size, records_start + 4 + slab_size),
    ]
    header = fixed_cube[8:header_end].replace(
        b"time" + days.to_bytes(4), b"time" + bytes(4), 1
    )
    for i, extent in enumerate(extents):
        old_extent = struct.pack(">IQ", sizes[i], header_end + sum(sizes[:i]))
        header = header.replace(old_extent, struct.pack(">IQ", *extent))
    records = np.c_[np.arange(days), _fields(shape).swapaxes(0, 1).reshape(days, -1)]
    values = np.r_[np.arange(lats), np.arange(lons), records.ravel()].astype(">f4")
    return fixed_cube[:4] + days.to_bytes(4) + header + values.tobytes()


def _assert_matches_full_cube(actual_df, shape: tuple[int, int, int]) -> None:
    table = actual_df.toArrow().sort_by(
        [(name, "ascending") for name in ("date", "lat", "lon")]
    )
    axes = table["date"].cast("int32"), table["lat"], table["lon"]
    columns = [*axes, *(table[name] for name in NAMES)]
    for column, expected in zip(
        columns, [*np.indices(shape), *_fields(shape)], strict=True
    ):
        np.testing.assert_array_equal(column, expected.ravel())


@given(lists(builds(slice, integers(0, 7), integers(0, 7)), min_size=1, max_size=3))
def test_file_backed_array_does_not_read_past_end_of_slice(slices):
    array = np.arange(1, 121, dtype=">i2").reshape(4, 5, 6)
    stream = io.BytesIO(bytes(10) + array.tobytes())
    actual = binary.FileBackedArray(
        array.shape, array.dtype, stream, 10, array.strides
    )[tuple(slices)]
    np.testing.assert_array_equal(actual, array[tuple(slices)])
    assert stream.tell() <= 10 + 2 * actual.max(initial=0)


@pytest.mark.parametrize(
    "shape", [(DAYS, LATS, LONS), (250, 30, 40)], ids=["wide", "long"]
)
@pytest.mark.parametrize("layout", [_encode_cube, _encode_record_cube])
def test_large_file_is_split_across_tasks(splitting_spark, tmp_path, layout, shape):
    (tmp_path / "all 100%.nc").write_bytes(layout(shape))
    actual_df = netcdf.read_cube(splitting_spark, str(tmp_path), NAMES)
    _assert_matches_full_cube(actual_df, shape)
    assert actual_df.select(spark_partition_id()).distinct().count() > 2
    assert actual_df.schema["humidity"].metadata == VARIABLE_METADATA["humidity"]


def test_large_gzipped_file_is_read_once_regardless_of_extension(
    splitting_spark, tmp_path
):
    (tmp_path / "cube.nc").write_bytes(gzip.compress(_encode_cube((1, LATS, LONS)), 1))
    _assert_matches_full_cube(
        netcdf.read_cube(splitting_spark, str(tmp_path), NAMES), (1, LATS, LONS)
    )


def test_truncated_large_file_raises(splitting_spark, tmp_path):
    (tmp_path / "cube.nc").write_bytes(_encode_cube((1, LATS, LONS))[:-4])
    with pytest.raises(Exception, match="cut off"):
        netcdf.read_cube(splitting_spark, str(tmp_path)).count()


def test_large_and_small_files_are_imported_together(
    splitting_spark, tmp_path, out_dir
):
    (source_dir := tmp_path / "weather").mkdir()
    (source_dir / "large.nc").write_bytes(_encode_cube((1, LATS, LONS)))
    (source_dir / "small.nc").write_bytes(_encode_cube((2, 1, LONS + 1), first_day=1))
    assert collect_sorted(
        exchange.import_source_files(splitting_spark, out_dir, climate=str(source_dir))
    ) == [
        ("climate_readings", LATS * LONS + 2 * (LONS + 1)),
        ("grid_nodes", LATS * (LONS + 1)),
    ]
