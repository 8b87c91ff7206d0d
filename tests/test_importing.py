"""Tests that importing external files produces the expected rows or a clear error.

All files are synthetic, and the malformed ones are corrupted on purpose.
"""

import datetime as dt
import gzip
import json
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridrisk.domain import VARIABLE_METADATA
from gridrisk.operators.raster import RasterHeader
from gridrisk.plans import climate, deliveries, exchange
from gridrisk.sources import geotiff, netcdf
from gridrisk.sources.catalog import Catalog, SchemaMismatchError
from gridrisk.sources.outputs import Table
from tests import awkward
from tests.support import collect_sorted

SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
FEATURES = [
    {"type": "Feature", "properties": {"municipality_id": name}, "geometry": SQUARE}
    for name in "CAB"
]
FEATURE_LINES = "".join(f"{json.dumps(feature)}\n\n" for feature in FEATURES)
FEATURE_COLLECTION = {"type": "FeatureCollection", "features": FEATURES}
SHEET_HEADER = RasterHeader(6.0, 46.0, 0.5, 0.5, 4326, "uint8")


@pytest.fixture
def imported(spark, tmp_path):
    def import_file(source_type: str, file_name: str, content: bytes) -> Catalog:
        (tmp_path / file_name).write_bytes(content)
        tables_dir = str(tmp_path / "tables")
        exchange.import_source_files(
            spark, tables_dir, **{source_type: str(tmp_path / file_name)}
        )
        return Catalog(spark, tables_dir)

    return import_file


def _make_weather_variables(
    lats: list, lons: list, values: list, day: int = 0, **attributes
) -> dict:
    field = np.float32(values).reshape(1, len(lats), len(lons))
    return {
        "time": netcdf.Variable(
            ("time",), np.int32([day]), {"units": "days since 2020-01-01"}
        ),
        "lat": netcdf.Variable(("lat",), np.float32(lats), {}),
        "lon": netcdf.Variable(("lon",), np.float32(lons), {}),
        "temperature": netcdf.Variable(
            netcdf.DIMENSIONS, field, {"units": "°C", **attributes}
        ),
    }


def _write_delivery(directory, table: str, *contents: bytes) -> str:
    rows = [
        {"file_id": n, "file_name": "x", "content": c} for n, c in enumerate(contents)
    ]
    pq.write_table(pa.Table.from_pylist(rows), directory / f"{table}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("lines.json", FEATURE_LINES),
        ("lines.geojson", FEATURE_LINES),
        ("collection.json", json.dumps(FEATURE_COLLECTION)),
        ("indented.json", json.dumps(FEATURE_COLLECTION, indent=1)),
    ],
    ids=lambda value: value[:16],
)
def test_boundaries_are_numbered_in_file_order_regardless_of_file_name(
    imported, name, text
):
    actual = collect_sorted(
        imported("boundaries", name, text.encode()).read("municipalities")
    )
    assert [(n, label, json.loads(shape)) for n, label, shape in actual] == [
        (n, label, SQUARE) for n, label in enumerate("CAB")
    ]


def test_malformed_boundary_line_raises(imported):
    with pytest.raises(ValueError, match="neither"):
        imported("boundaries", "cut.json", FEATURE_LINES[:-20].encode())


def test_boundary_without_municipality_id_raises(imported, tmp_path):
    with pytest.raises(SchemaMismatchError, match="lack municipality_id"):
        imported(
            "boundaries",
            "other.json",
            FEATURE_LINES.replace("municipality_id", "name").encode(),
        )
    assert not (tmp_path / "tables").exists()


def test_temperature_in_kelvin_raises(imported):
    with pytest.raises(Exception, match="temperature is in 'K'"):
        imported(
            "climate",
            "k.nc",
            netcdf.encode(_make_weather_variables([40], [7], [300], units="K"), {}),
        )


def test_missing_value_is_imported_as_null(imported):
    variables = _make_weather_variables(
        [40], [7, 8], [-9999, 21], missing_value=np.float32(-9999)
    )
    readings = imported("climate", "gap.nc", netcdf.encode(variables, {})).read(
        "climate_readings"
    )
    assert collect_sorted(readings["node_id", "temperature", "ndvi"]) == [
        (0, None, None),
        (1, 21, None),
    ]


def test_grid_includes_nodes_without_readings(imported):
    variables = _make_weather_variables([41, 40], [7, 8], [1, 2, 3, 4])
    delivered_mask = netcdf.Variable(netcdf.DIMENSIONS, np.int8([[[0, 0], [0, 1]]]), {})
    content = netcdf.encode({**variables, netcdf.DELIVERED: delivered_mask}, {})
    catalog = imported("climate", "sparse.nc", content)
    assert collect_sorted(catalog.read("grid_nodes")) == [
        (0, 40, 7),
        (1, 40, 8),
        (2, 41, 7),
        (3, 41, 8),
    ]
    assert collect_sorted(
        catalog.read("climate_readings")["node_id", "temperature"]
    ) == [(1, 4)]


def test_geotiff_no_data_value_maps_to_no_data_code(imported, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(geotiff, "NO_DATA_CODE", 255)
        content = geotiff.encode(np.uint8([[255, 2]]), SHEET_HEADER)
    pixels = imported("land_use", "sheet.tif", content).read("land_use_pixels")
    assert collect_sorted(pixels) == [(0, 0, 0), (0, 1, 2)]


def test_truncated_weather_file_raises():
    content = netcdf.encode(_make_weather_variables([40], [7, 8], [1, 2]), {})
    for length in range(len(content)):
        with pytest.raises(ValueError):
            netcdf.decode_weather(content[:length])


def test_mesh_spans_axes_of_all_accepted_files(spark, tmp_path, out_dir):
    west = netcdf.encode(_make_weather_variables([41, 40], [7], [np.nan, 5]), {})
    other_datasets = (
        _make_weather_variables([40], [7, 9], [5, 6], day=1),
        _make_weather_variables([50], [20], [300], units="K"),
    )
    east, kelvin = (netcdf.encode(variables, {}) for variables in other_datasets)
    files = west, gzip.compress(west), east, kelvin, gzip.compress(east)[:-9], b""
    mesh_df = deliveries.grid_mesh_from_axes(
        spark, _write_delivery(tmp_path, "netcdf_files", *files), out_dir=out_dir
    )
    assert collect_sorted(mesh_df) == [
        (0, 0, 0, 40, 7, 2),
        (1, 0, 1, 40, 9, 1),
        (2, 1, 0, 41, 7, 0),
        (3, 1, 1, 41, 9, 0),
    ]
    assert Table(spark, out_dir, "grid_nodes").read().columns == [
        "node_id",
        "lat",
        "lon",
    ]
    rejected_df = Table(spark, out_dir, "refused_netcdf_files").read()
    assert collect_sorted(rejected_df.select("file_id")) == [(3,), (4,), (5,)]


def test_mesh_is_empty_when_all_files_are_rejected(spark, tmp_path):
    assert deliveries.grid_mesh_from_axes(
        spark, _write_delivery(tmp_path, "netcdf_files", b"")
    ).isEmpty()


def test_later_sheets_overwrite_only_where_they_have_data(spark, tmp_path):
    old_sheet = geotiff.encode(np.uint8([[1, 1, 1]]), SHEET_HEADER)
    new_sheet = geotiff.encode(np.uint8([[0, 2, 0]]), replace(SHEET_HEADER, west=6.5))
    wrong_crs_sheet = geotiff.encode(np.uint8([[3]]), replace(SHEET_HEADER, epsg=3035))
    awkward.write(
        tmp_path,
        raster_headers=[("land_use", 6.0, 46.0, 0.5, 0.5, 4326, "uint8", None)],
    )
    data_dir = _write_delivery(
        tmp_path, "geotiff_files", old_sheet, new_sheet, wrong_crs_sheet, old_sheet[:20]
    )
    mosaic_df = deliveries.geotiff_sheet_mosaic(spark, data_dir)
    assert collect_sorted(mosaic_df) == [(0, 0, 1), (0, 1, 1), (0, 2, 2), (0, 3, 0)]


def test_invalid_sheets_are_rejected_with_reason(spark, tmp_path, out_dir):
    ones = np.ones((2, 2), "uint8")
    labelled_sheet = geotiff.encode(ones, replace(SHEET_HEADER, classes="1=urban"))
    invalid_sheets = {
        "resolution": geotiff.encode(ones, replace(SHEET_HEADER, res_x=1.0, res_y=1.0)),
        "aligned": geotiff.encode(ones, replace(SHEET_HEADER, north=45.8)),
        "western edge": geotiff.encode(ones, replace(SHEET_HEADER, west=3.5)),
        "float32": geotiff.encode(np.float32([[2.7]]), replace(SHEET_HEADER, west=3.5)),
        "not well-formed": labelled_sheet.replace(b"</Item>", b"<<Item>"),
    }
    awkward.write(
        tmp_path,
        raster_headers=[("land_use", 6.0, 46.0, 0.5, 0.5, 4326, "uint8", None)],
    )
    _write_delivery(
        tmp_path,
        "geotiff_files",
        geotiff.encode(np.uint8([[4]]), SHEET_HEADER),
        *invalid_sheets.values(),
    )
    mosaic_df = deliveries.geotiff_sheet_mosaic(spark, str(tmp_path), out_dir=out_dir)
    assert collect_sorted(mosaic_df) == [(0, 0, 4)]
    rejected_rows = collect_sorted(
        Table(spark, out_dir, "refused_geotiff_files").read()
    )
    assert all(
        reason in row[-1]
        for reason, row in zip(invalid_sheets, rejected_rows, strict=True)
    )


def test_reissued_weather_file_overwrites_whole_rows_and_feeds_grid_jobs(
    spark, tmp_path, out_dir
):
    original = netcdf.encode(
        _make_weather_variables([41, 40], [7, 8], [1, 2, 3, 4]), {}
    )
    reissue = netcdf.encode(_make_weather_variables([40], [8, 9], [np.nan, 99]), {})
    kelvin = netcdf.encode(_make_weather_variables([40], [7], [300], units="K"), {})
    data_dir = _write_delivery(
        tmp_path, "netcdf_files", original, reissue, kelvin, original[:-3]
    )
    for _ in range(2):
        ingested_df = deliveries.netcdf_file_ingest(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(
        ingested_df["node_id", "lat", "lon", "file_id", "temperature"]
    ) == [
        (0, 40, 7, 0, 3),
        (1, 40, 8, 1, None),
        (2, 40, 9, 1, 99),
        (3, 41, 7, 0, 1),
        (4, 41, 8, 0, 2),
    ]
    assert ingested_df.schema["humidity"].metadata == VARIABLE_METADATA["humidity"]
    smoothed_df = climate.smoothed_climate_grid(
        spark, "no source tables", prepared_dir=out_dir
    )
    assert all(
        1 < value < 99
        for (value,) in smoothed_df.select("temperature").dropna().collect()
    )


@pytest.fixture
def delivered(tmp_path):
    """Write source tables with municipality A and a model whose odds are ``3 ** temperature``."""
    boundary = [[5, 39], [7.5, 39], [7.5, 47], [5, 47], [5, 39]]
    awkward.write(
        tmp_path,
        **dict.fromkeys(("climate_readings", "grid_nodes", "land_use_pixels")),
        raster_headers=[("land_use", 6.0, 46.0, 0.5, 0.5, 4326, "uint8", None)],
        municipalities=[
            (0, "A", json.dumps({"type": "Polygon", "coordinates": [boundary]}))
        ],
        risk_model=[("temperature", 0.0, 1.0, math.log(3))],
    )
    _write_delivery(
        tmp_path,
        "geotiff_files",
        geotiff.encode(np.uint8([[2, 2, 0, 0, 5]]), SHEET_HEADER),
        b"",
    )
    return tmp_path


def _encode_full_weather(*args, **kwargs) -> bytes:
    variables = _make_weather_variables(*args, **kwargs)
    for name in ("humidity", "wind_speed", "precipitation"):
        variables[name] = variables["temperature"]._replace(
            attributes=VARIABLE_METADATA[name]
        )
    return netcdf.encode(variables, {})


def test_risk_maps_are_empty_when_all_weather_files_are_rejected(spark, delivered):
    data_dir = _write_delivery(delivered, "netcdf_files", b"")
    assert deliveries.delivered_files_to_risk_maps(spark, data_dir).isEmpty()
