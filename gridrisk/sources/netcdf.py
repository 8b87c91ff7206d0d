"""Read and write the weather cube as CF-compliant NetCDF files.

Spark groups the readings by year and square tile, and each group becomes one self-describing
``(time, lat, lon)`` file in the classic NetCDF format, compressed with gzip. On read, files are
split into slabs that are distributed across tasks. A large uncompressed file is never fully loaded:
each task reads the header and then the byte ranges of its own slabs. NetCDF-4 files are HDF5-based;
convert them first with ``nccopy -k nc6``.
"""

import gzip
import io
import math
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridrisk.domain import VARIABLE_METADATA, VARIABLES
from gridrisk.sources import binary

DIMENSIONS = ("time", "lat", "lon")

# Mask of the cells that hold a reading, to distinguish a missing reading from an all-null one.
DELIVERED = "delivered"

# List tags and type codes from the classic NetCDF format specification.
DIMENSION_LIST = 10
VARIABLE_LIST = 11
ATTRIBUTE_LIST = 12
VALUE_TYPES = {"|i1": 1, "|S1": 2, ">i2": 3, ">i4": 4, ">f4": 5, ">f8": 6}

GZIP_MAGIC = b"\x1f\x8b"

CELLS_PER_BATCH = 100_000


class Variable(NamedTuple):
    dimensions: tuple[str, ...]
    values: np.ndarray | binary.FileBackedArray
    attributes: Mapping[str, str | np.ndarray]


def write_cube(readings: DataFrame, folder: str, tile: int = 64) -> None:
    """Write rows with ``date``, ``lat``, ``lon``, ``lat_idx``, ``lon_idx`` and the variables."""
    group_exprs = ["year(date)", f"lat_idx DIV {tile}", f"lon_idx DIV {tile}"]
    df = readings.select("date", "lat", "lon", "lat_idx", "lon_idx", *VARIABLES)
    binary.write_files(df, group_exprs, _encode_tile, folder)


def read_cube(
    spark: SparkSession, path: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Load the ``readings`` from a file or a folder of files, optionally gzipped."""

    def read_split(split: binary.FileSplit) -> Iterator[pa.RecordBatch]:
        for dataset, split_index, num_splits in _open_split(split):
            for slab in _iter_slabs(dataset, variables, split_index, num_splits):
                yield from _to_record_batches(slab, variables)

    return binary.read_file_splits(
        spark, path, partial(readings, variables=variables), read_split
    )


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``coordinates`` from a file or folder, skipping all other data in large files."""

    def read_split(split: binary.FileSplit) -> Iterator[pa.RecordBatch]:
        for dataset, _, _ in _open_split(split) if split.number == 0 else ():
            yield from _iter_axis_batches(dataset)

    return binary.read_file_splits(spark, path, coordinates, read_split)


def readings(
    found: DataFrame, variables: Sequence[str] = VARIABLES, carried: Sequence[str] = ()
) -> DataFrame:
    """Decode the files in the ``content`` column to ``(date, lat, lon, *variables, *carried)``.

    A variable missing from a file is null, and one whose units differ from the declared units
    raises an error. Each variable has its ``units`` and ``long_name`` as column metadata.
    """

    def split_into_slabs(content: bytes) -> Iterator[bytes]:
        return (
            encode(slab, {}) for slab in _iter_slabs(decode_weather(content), variables)
        )

    schema = ", ".join(
        ["date DATE", *(f"{name} FLOAT" for name in ("lat", "lon", *variables))]
    )
    slabs_df = binary.explode_file_parts(found, split_into_slabs, carried)
    df = binary.decoded(
        slabs_df, lambda c: _to_record_batches(decode(c), variables), schema, carried
    )
    return df.select(
        *(col(c).alias(c, metadata=VARIABLE_METADATA.get(c, {})) for c in df.columns)
    )


def coordinates(found: DataFrame) -> DataFrame:
    """Return ``(axis, value)`` rows for every lat and lon in the files, even without readings."""
    return binary.decoded(
        found,
        lambda c: _iter_axis_batches(decode_weather(c)),
        "axis STRING, value FLOAT",
    )


def decode_weather(content: bytes) -> dict[str, Variable]:
    """Decode a file's variables and validate that it is a weather cube in the declared units."""
    return _to_weather_variables(decode(content))


def _open_split(
    split: binary.FileSplit,
) -> Iterator[tuple[dict[str, Variable], int, int]]:
    """Yield ``(variables, split_index, num_splits)`` for a file split.

    Gzip is not splittable, so the first split reads the whole file and the others yield nothing.
    """
    is_gzipped = split.stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    split.stream.seek(0)
    if not is_gzipped:
        yield _to_weather_variables(
            _parse_variables(split.stream, split.length)
        ), split.number, split.of
    elif split.number == 0:
        yield decode_weather(split.stream.read()), 0, 1


def _iter_axis_batches(found: Mapping[str, Variable]) -> Iterator[pa.RecordBatch]:
    for axis in ("lat", "lon"):
        values = found[axis].values[:].astype("f4")
        yield pa.record_batch({"axis": pa.repeat(axis, len(values)), "value": values})


def _to_weather_variables(found: dict[str, Variable]) -> dict[str, Variable]:
    if missing_axes := [axis for axis in DIMENSIONS if axis not in found]:
        raise ValueError(f"the file has no coordinates for {', '.join(missing_axes)}")
    for name in (name for name in VARIABLES if name in found):
        units = found[name].attributes.get("units")
        expected_units = VARIABLE_METADATA[name]["units"]
        if units != expected_units:
            raise ValueError(f"{name} is in {units!r}, not in {expected_units!r}")
        if found[name].dimensions != DIMENSIONS:
            raise ValueError(f"{name} must have the dimensions {DIMENSIONS}")
    return found


def _encode_tile(key: tuple, readings: pa.Table) -> tuple[str, bytes]:
    coord_columns = (readings["date"].cast("int32"), readings["lat"], readings["lon"])
    axes, indices = zip(
        *(np.unique(c.to_numpy(), return_inverse=True) for c in coord_columns)
    )

    def build_variable(values, fill_value: np.generic, **attributes) -> Variable:
        cube = np.full([len(axis) for axis in axes], fill_value)
        cube[indices] = values
        return Variable(DIMENSIONS, cube, attributes)

    nan = np.float32("nan")
    variables = {
        "time": Variable(("time",), axes[0], {"units": "days since 1970-01-01"}),
        "lat": Variable(("lat",), axes[1].astype("f4"), {"units": "degrees_north"}),
        "lon": Variable(("lon",), axes[2].astype("f4"), {"units": "degrees_east"}),
        DELIVERED: build_variable(
            1, np.int8(0), long_name="Whether a reading was delivered"
        ),
    }
    for name, metadata in VARIABLE_METADATA.items():
        variables[name] = build_variable(
            readings[name].to_numpy(), nan, _FillValue=nan, **metadata
        )
    content = encode(
        variables, {"title": "Daily weather cube", "Conventions": "CF-1.8"}
    )
    return "weather_{}_{:04d}_{:04d}.nc.gz".format(*key), gzip.compress(
        content, 4, mtime=0
    )


def _iter_slabs(
    found: Mapping[str, Variable],
    variables: Sequence[str],
    split_index: int = 0,
    num_splits: int = 1,
) -> Iterator[dict[str, Variable]]:
    """Yield one split's slabs, each a range of time steps or a latitude band of a single step."""
    num_times, num_lats, num_lons = (len(found[axis].values) for axis in DIMENSIONS)
    slab_times, slab_lats = (
        max(CELLS_PER_BATCH // max(cells, 1), 1)
        for cells in (num_lats * num_lons, num_lons)
    )
    time_starts = range(0, num_times, slab_times)
    lat_starts = range(0, num_lats, slab_lats)
    num_slabs = len(time_starts) * len(lat_starts)
    for i in range(
        num_slabs * split_index // num_splits,
        num_slabs * (split_index + 1) // num_splits,
    ):
        time_start = time_starts[i // len(lat_starts)]
        lat_start = lat_starts[i % len(lat_starts)]
        time_slice, lat_slice = slice(time_start, time_start + slab_times), slice(
            lat_start, lat_start + slab_lats
        )
        slices = {"time": time_slice, "lat": lat_slice, "lon": slice(None)}
        slices |= {
            name: (time_slice, lat_slice)
            for name in (DELIVERED, *variables)
            if name in found
        }
        yield {
            name: found[name]._replace(values=found[name].values[slices[name]])
            for name in slices
        }


def _to_record_batches(
    found: Mapping[str, Variable], variables: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    unit, _, origin = found["time"].attributes["units"].partition(" since ")
    timestamps = pd.Timestamp(origin) + pd.to_timedelta(
        found["time"].values.astype(float), unit
    )
    days = timestamps.to_numpy("datetime64[s]").astype("datetime64[D]")
    lats, lons = (found[axis].values.astype("f4") for axis in ("lat", "lon"))
    default_mask = np.ones((len(days), len(lats), len(lons)))
    indices = np.nonzero(
        found[DELIVERED].values if DELIVERED in found else default_mask
    )
    columns = {
        "date": days[indices[0]],
        "lat": lats[indices[1]],
        "lon": lons[indices[2]],
    }
    for name in variables:
        nulls = pa.nulls(len(indices[0]), pa.float32())
        columns[name] = _unpack_values(found[name], indices) if name in found else nulls
    yield pa.record_batch(columns)


def _unpack_values(variable: Variable, indices: tuple) -> pa.Array:
    raw = variable.values[indices]
    attributes = variable.attributes
    values = raw.astype(float) * attributes.get("scale_factor", 1) + attributes.get(
        "add_offset", -0.0
    )
    fill_values = np.hstack(
        [attributes.get(name, []) for name in ("_FillValue", "missing_value")]
    )
    fill_values = (
        fill_values.astype(raw.dtype) if raw.dtype.kind == "f" else fill_values
    )
    return pa.array(
        values.astype("f4"), mask=np.isnan(values) | np.isin(raw, fill_values)
    )


def encode(variables: Mapping[str, Variable], attributes: Mapping[str, str]) -> bytes:
    """Encode fixed-size variables as a classic NetCDF file with 64-bit offsets."""

    def pack_uints(*values: int) -> bytes:
        return struct.pack(f">{len(values)}I", *values)

    def pack_value(value) -> tuple[int, int, bytes]:
        array = (
            np.frombuffer(value.encode(), "S1")
            if isinstance(value, str)
            else np.asarray(value)
        )
        array = array.astype(array.dtype.newbyteorder(">"))
        return (
            VALUE_TYPES[array.dtype.str],
            array.size,
            array.tobytes() + bytes(-array.nbytes % 4),
        )

    def pack_list(tag: int, entries: Mapping[str, bytes]) -> bytes:
        names = (pack_uints(size) + text for _, size, text in map(pack_value, entries))
        body = b"".join(name + entry for name, entry in zip(names, entries.values()))
        return pack_uints(tag if entries else 0, len(entries)) + body

    def pack_attributes(attrs: Mapping) -> bytes:
        values = (
            pack_uints(nc_type, size) + data
            for nc_type, size, data in map(pack_value, attrs.values())
        )
        return pack_list(ATTRIBUTE_LIST, dict(zip(attrs, values)))

    dim_sizes = {
        d: n for v in variables.values() for d, n in zip(v.dimensions, v.values.shape)
    }
    payloads = [pack_value(variable.values) for variable in variables.values()]

    def build_header(offset: int) -> bytes:
        entries = {}
        for (name, variable), (nc_type, _, data) in zip(variables.items(), payloads):
            dim_ids = pack_uints(
                len(variable.dimensions),
                *map(list(dim_sizes).index, variable.dimensions),
            )
            storage_info = struct.pack(">IIQ", nc_type, len(data), offset)
            entries[name] = (
                dim_ids + pack_attributes(variable.attributes) + storage_info
            )
            offset += len(data)
        dimensions = pack_list(
            DIMENSION_LIST, {name: pack_uints(n) for name, n in dim_sizes.items()}
        )
        lists = (
            dimensions + pack_attributes(attributes) + pack_list(VARIABLE_LIST, entries)
        )
        return b"CDF\x02" + pack_uints(0) + lists

    return b"".join(
        [build_header(len(build_header(0))), *(data for *_, data in payloads)]
    )


def decode(content: bytes) -> dict[str, Variable]:
    """Decode the variables of a classic NetCDF file, optionally gzipped."""
    if content.startswith(GZIP_MAGIC):
        content = gzip.decompress(content)
    return _parse_variables(content, len(content))


def _parse_variables(source: bytes | BinaryIO, file_size: int) -> dict[str, Variable]:
    """Parse the variables of an uncompressed file. For a stream, only the header is read."""
    in_memory = isinstance(source, bytes)
    stream, array_cls = (
        (io.BytesIO(source), np.ndarray)
        if in_memory
        else (source, binary.FileBackedArray)
    )
    if (magic := stream.read(4)) not in (b"CDF\x01", b"CDF\x02"):
        raise ValueError(
            "not a classic NetCDF file; convert NetCDF-4 with: nccopy -k nc6"
        )
    dtypes = {n: np.dtype(code) for code, n in VALUE_TYPES.items()}

    def check_bounds(end: int) -> None:
        if end > file_size:
            raise ValueError("the NetCDF file is cut off")

    def read_uint(size: int = 4) -> int:
        check_bounds(stream.tell() + size)
        return int.from_bytes(stream.read(size))

    def read_value(dtype: np.dtype = np.dtype("S1")):
        size = read_uint() * dtype.itemsize
        check_bounds(stream.tell() + size)
        data = stream.read(size + -size % 4)[:size]
        return (
            data.rstrip(b"\0").decode()
            if dtype.kind == "S"
            else np.frombuffer(data, dtype)
        )

    def read_list(read_entry) -> dict:
        _tag, num_entries = read_uint(), read_uint()
        return {read_value(): read_entry() for _ in range(num_entries)}

    def read_attributes() -> dict:
        return read_list(lambda: read_value(dtypes[read_uint()]))

    def read_variable_header() -> tuple:
        axes = tuple(list(dim_sizes)[read_uint()] for _ in range(read_uint()))
        return (
            axes,
            read_attributes(),
            dtypes[read_uint()],
            read_uint(),
            read_uint(4 * magic[3]),
        )

    num_records = read_uint()
    dim_sizes = read_list(read_uint)
    _attributes = read_attributes()
    variable_headers = read_list(read_variable_header)
    # Variables along the unlimited dimension, whose declared size is 0, are interleaved by record.
    record_sizes = [
        size
        for axes, _, _, size, _ in variable_headers.values()
        if axes and not dim_sizes[axes[0]]
    ]
    variables = {}
    for name, (axes, attributes, dtype, size, offset) in variable_headers.items():
        shape = [dim_sizes[axis] or num_records for axis in axes]
        strides = [
            dtype.itemsize * math.prod(shape[i + 1 :]) for i in range(len(shape))
        ]
        if len(record_sizes) > 1 and axes and not dim_sizes[axes[0]]:
            strides[0] = sum(record_sizes)
        if axes and not dim_sizes[axes[0]]:
            size = (num_records - 1) * strides[0] + min(size, strides[0])
        check_bounds(offset + size)
        variables[name] = Variable(
            axes, array_cls(shape, dtype, source, offset, strides), attributes
        )
    return variables
