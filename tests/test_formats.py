"""Tests for the CSV, GeoJSON, GeoTIFF and NetCDF readers and writers."""

import datetime as dt
import json
import struct
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis.extra.numpy import array_shapes, arrays
from hypothesis.strategies import sampled_from
from gridrisk.operators.polygons import with_parsed_geometry
from gridrisk.operators.raster import RasterHeader
from gridrisk.plans import exchange
from gridrisk.plans.features import fire_features
from gridrisk.session import create_local_df
from gridrisk.sources import csv, geojson, geotiff, netcdf
from gridrisk.territory import Territory
from tests.support import assert_same_table, collect_sorted, run_reference_sql

HEADER = RasterHeader(6.0, 46.0, 0.24, 0.2, 4326, "uint8", "1=urban 2=<forêt>")


def test_csv_round_trip_preserves_values(spark, out_dir):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "é",
        "null",
    ]
    numbers = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, float("nan"), None]
    df = create_local_df(
        spark,
        [(t, x, t) for t in texts for x in numbers],
        "a STRING, x DOUBLE, b STRING",
    )
    csv.write_csv(df, out_dir)
    assert repr(collect_sorted(csv.read_csv(spark, out_dir, df.schema))) == repr(
        collect_sorted(df)
    )


def test_csv_read_fails_on_schema_mismatch(spark, out_dir):
    csv.write_csv(spark.range(1).selectExpr("'many' AS id"), out_dir)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv.read_csv(spark, out_dir, spark.range(1).schema).collect()


def test_geojson_round_trip_preserves_ids_types_and_coordinates(
    spark, awkward_dir, out_dir, tmp_path
):
    features = with_parsed_geometry(
        Territory(spark, awkward_dir).tables.read("municipalities")
    )
    valid_df = features.filter("shape IS NOT NULL")
    geojson.write_features(valid_df, out_dir)

    def collect_features(df) -> list:
        return sorted((row[0], row[1], json.loads(row[2])) for row in df.collect())

    assert collect_features(geojson.read_features(spark, out_dir)) == collect_features(
        valid_df
    )
    lines = [
        line
        for path in Path(out_dir).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    written_features = sorted(map(json.loads, lines), key=lambda feature: feature["id"])
    collection_path = tmp_path / "all.geojson"
    collection_path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": written_features}, indent=1
        )
    )
    assert collect_features(
        geojson.read_external_features(spark, str(collection_path))
    ) == [
        (position, *feature[1:])
        for position, feature in enumerate(collect_features(valid_df))
    ]


@given(
    arrays(
        sampled_from(["uint8", "int32", "float32"]),
        array_shapes(min_dims=2, max_dims=2),
    )
)
def test_geotiff_round_trip_preserves_band_and_header(band):
    header = replace(HEADER, dtype=band.dtype.name)
    content = geotiff.encode(band, header)
    ((_, _, block),) = geotiff.decode_blocks(content)
    assert geotiff.decode_header(content) == header
    np.testing.assert_array_equal(block, band)


def test_geotiff_is_compatible_with_jdk_tiff_codec(spark, tmp_path):
    band = np.random.default_rng(0).integers(256, size=(40, 50), dtype="uint8")
    source_path = tmp_path / "ours.tif"
    jdk_path = tmp_path / "theirs.tif"
    source_path.write_bytes(geotiff.encode(band, HEADER))
    java_file = spark._jvm.java.io.File
    image_io = spark._jvm.javax.imageio.ImageIO
    assert image_io.write(
        image_io.read(java_file(str(source_path))), "tiff", java_file(str(jdk_path))
    )
    blocks = [block for _, _, block in geotiff.decode_blocks(jdk_path.read_bytes())]
    np.testing.assert_array_equal(np.vstack(blocks), band)


def test_multi_tile_mosaic_reads_back_as_one_raster(spark, small_dir, out_dir):
    raster = Territory(spark, small_dir).raster
    pixels = raster.pixels.withColumnRenamed("code", "value")
    geotiff.write_mosaic(pixels, raster.header, raster.shape, out_dir, tile=10)
    imported = exchange.import_land_use(spark, out_dir)
    assert len(list(Path(out_dir).glob("*.tif"))) > 4
    assert imported.header == raster.header
    assert collect_sorted(imported.pixels) == collect_sorted(raster.pixels)


def test_geotiff_risk_map_matches_reference_raster(spark, awkward_dir, out_dir):
    land_use = exchange.export_land_use(Territory(spark, awkward_dir).raster, out_dir)
    pixels = exchange.geotiff_risk_map(
        spark, awkward_dir, out_dir=out_dir, land_use=land_use
    )
    rows = (
        run_reference_sql("risk_raster_export", awkward_dir)
        .sort_by("row_idx")
        .to_pylist()
    )
    expected = [prob for row in rows for prob in row["probs"]]
    assert [pixel.prob for pixel in sorted(pixels.collect())] == pytest.approx(expected)
    (output_path,) = Path(out_dir).glob("risk_geotiff/2020-07-15/*/*.tif")
    header = vars(geotiff.decode_header(output_path.read_bytes()))
    assert all(
        header[name] == rows[0][name]
        for name in ("west", "north", "res_x", "res_y", "epsg")
    )


def _make_tiny_netcdf(version: int) -> bytes:
    """Build the five-value example file from the NetCDF classic format specification."""
    header = (
        b"CDF%c" % version
        + struct.pack(">4I4sI", 0, 10, 1, 3, b"dim", 5)
        + bytes(8)
        + struct.pack(">3I4s2I8x2I", 11, 1, 2, b"vx", 1, 0, 3, 12)
    )
    data_offset = len(header) + 4 * version
    return (
        header + data_offset.to_bytes(4 * version) + struct.pack(">5h2x", 3, 1, 4, 1, 5)
    )


def test_netcdf_codec_matches_specification():
    variables = netcdf.decode(_make_tiny_netcdf(version=1))
    assert variables["vx"].values.tolist() == [3, 1, 4, 1, 5]
    assert netcdf.encode(variables, {}) == _make_tiny_netcdf(version=2)


def test_netcdf_record_variables_are_interleaved():
    header = b"CDF\x01" + struct.pack(">4I4sI8x2I", 2, 10, 1, 4, b"time", 0, 11, 2)
    data_offset = len(header) + 2 * 36
    header += struct.pack(">I4s2I8x3I", 1, b"a", 1, 0, 3, 4, data_offset)
    header += struct.pack(">I4s2I8x3I", 1, b"b", 1, 0, 6, 8, data_offset + 4)
    variables = netcdf.decode(header + struct.pack(">h2xdh2xd", 1, 0.5, 2, 1.5))
    assert {name: v.values.tolist() for name, v in variables.items()} == {
        "a": [1, 2],
        "b": [0.5, 1.5],
    }


def test_netcdf_decodes_packed_values_and_hourly_time_units(spark, tmp_path):
    packing = {
        "scale_factor": 0.5,
        "add_offset": 10.0,
        "_FillValue": np.int16(-1),
        "units": "°C",
    }
    variables = {
        "time": netcdf.Variable(
            ("time",), np.array([12.0, 36.0]), {"units": "hours since 2020-2-28"}
        ),
        "lat": netcdf.Variable(("lat",), np.array([40.0]), {}),
        "lon": netcdf.Variable(("lon",), np.array([7.0]), {}),
        "temperature": netcdf.Variable(
            netcdf.DIMENSIONS, np.int16([[[3]], [[-1]]]), packing
        ),
    }
    (tmp_path / "packed.nc").write_bytes(netcdf.encode(variables, {}))
    assert collect_sorted(netcdf.read_cube(spark, str(tmp_path), ["temperature"])) == [
        (dt.date(2020, 2, 28), 40.0, 7.0, 11.5),
        (dt.date(2020, 2, 29), 40.0, 7.0, None),
    ]


@pytest.mark.parametrize("decode", [netcdf.decode, geotiff.decode_header])
def test_decoders_reject_other_file_formats(decode):
    with pytest.raises(ValueError, match="not a"):
        decode(b"\x89HDF\r\n\x1a\n")


def test_export_import_round_trip_preserves_fire_features(spark, small_dir, tmp_path):
    source = Territory(spark, small_dir)
    paths = {
        name: str(tmp_path / name)
        for name in ("climate", "fires", "boundaries", "statistics")
    }
    features = with_parsed_geometry(source.tables.read("municipalities")).filter(
        "shape IS NOT NULL"
    )
    netcdf.write_cube(
        source.cube.current.join(source.grid.indexed_nodes, "node_id"), paths["climate"]
    )
    geojson.write_features(features, paths["boundaries"])
    csv.write_csv(source.fires.orderBy("event_id").drop("event_id"), paths["fires"])
    csv.write_csv(
        source.statistics.orderBy("row_id").drop("row_id"), paths["statistics"]
    )
    paths["land_use"] = exchange.export_land_use(source.raster, str(tmp_path))
    exchange.import_source_files(spark, str(tmp_path / "tables"), **paths)

    actual = (
        fire_features(Territory(spark, str(tmp_path / "tables")))
        .toArrow()
        .sort_by("sample_id")
    )
    expected = run_reference_sql("fire_features", small_dir).sort_by("event_id")
    renumbered = actual.drop_columns("target").set_column(
        0, "event_id", expected["event_id"]
    )
    assert_same_table(renumbered, expected)


def test_large_netcdf_read_is_split_across_tasks(spark, tmp_path):
    field = np.arange(2 * 400 * 300, dtype="f4").reshape(2, 400, 300)
    variables = {
        "time": netcdf.Variable(
            ("time",), np.int32([0, 1]), {"units": "days since 1970-01-01"}
        ),
        "lat": netcdf.Variable(("lat",), np.arange(400, dtype="f4"), {}),
        "lon": netcdf.Variable(("lon",), np.arange(300, dtype="f4"), {}),
        "temperature": netcdf.Variable(netcdf.DIMENSIONS, field, {"units": "°C"}),
    }
    (tmp_path / "large.nc").write_bytes(netcdf.encode(variables, {}))
    cells = netcdf.read_cube(spark, str(tmp_path), ["temperature"])
    _assert_split_across_tasks(
        cells, "temperature", "(unix_date(date) * 400 + lat) * 300 + lon", field.size
    )


def test_large_geotiff_read_is_split_across_tasks(spark, tmp_path):
    band = np.arange(900 * 700, dtype="int32").reshape(900, 700)
    (tmp_path / "large.tif").write_bytes(geotiff.encode(band, HEADER))
    pixels, _ = geotiff.read_mosaic(spark, str(tmp_path))
    _assert_split_across_tasks(pixels, "value", "row_idx * 700 + col_idx", band.size)


def _assert_split_across_tasks(
    df, value_col: str, expected_expr: str, row_count: int
) -> None:
    actual = df.selectExpr(value_col, expected_expr, "spark_partition_id()").toArrow()
    values, expected_values, partition_ids = (
        column.to_numpy() for column in actual.columns
    )
    assert np.array_equal(values, expected_values) and np.array_equal(
        np.sort(values), np.arange(row_count)
    )
    assert len(set(partition_ids)) > 1
