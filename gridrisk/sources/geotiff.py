"""Read and write single-band rasters as a mosaic of GeoTIFF files.

Writing groups the pixels into square tiles and saves each as a compressed, georeferenced file that
GIS software can open alone or as part of the mosaic. Reading distributes the files' strips across
tasks and aligns their pixels to a common grid.
"""

import io
import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gridrisk.domain import NO_DATA_CODE
from gridrisk.operators.raster import RasterHeader
from gridrisk.schemas import RASTER_HEADER_SCHEMA
from gridrisk.sources import binary

# Tag and key IDs from the TIFF 6.0 and GeoTIFF 1.0 specifications, plus GDAL's two public tags.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
BANDS = 277
STRIP_ROWS = 278
STRIP_SIZES = 279
PREDICTOR = 317
TILE_WIDTH = 322
TILE_ROWS = 323
TILE_OFFSETS = 324
TILE_SIZES = 325
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
METADATA = 42112
NO_DATA = 42113
MODEL_TYPE_KEY = 1024
RASTER_TYPE_KEY = 1025
GEOGRAPHIC_KEY = 2048
PROJECTED_KEY = 3072
UNCOMPRESSED, DEFLATE, OLD_DEFLATE = 1, 8, 32946
FIELD_TYPES = {"s": 2, "H": 3, "I": 4, "d": 12}
SAMPLE_FORMATS = {"u": 1, "i": 2, "f": 3}

PIXELS_PER_STRIP = 100_000


def write_mosaic(
    pixels: DataFrame,
    header: RasterHeader,
    shape: tuple[int, int],
    folder: str,
    tile: int = 1024,
) -> None:
    """Write ``(row_idx, col_idx, value)`` as tiles; null and missing pixels become nodata."""

    def encode_tile(key: tuple[int, int], group: pa.Table) -> tuple[str, bytes]:
        top, left = key[0] * tile, key[1] * tile
        tile_shape = min(tile, shape[0] - top), min(tile, shape[1] - left)
        band = np.full(tile_shape, _nodata_value(header.dtype), header.dtype)
        group = group.drop_null()
        values = group["value"].cast(pa.from_numpy_dtype(band.dtype)).to_numpy()
        band[group["row_idx"].to_numpy() - top, group["col_idx"].to_numpy() - left] = (
            values
        )
        west = header.west + left * header.res_x
        north = header.north - top * header.res_y
        content = encode(band, replace(header, west=west, north=north))
        return "tile_{:05d}_{:05d}.tif".format(*key), content

    tile_keys = [f"row_idx DIV {tile}", f"col_idx DIV {tile}"]
    binary.write_files(
        pixels.select("row_idx", "col_idx", "value"), tile_keys, encode_tile, folder
    )


def read_mosaic(spark: SparkSession, path: str) -> tuple[DataFrame, RasterHeader]:
    """Read the pixels ``(row_idx, col_idx, value)`` and header from a file or a folder of tiles.

    Nodata becomes ``NO_DATA_CODE`` in integer rasters and null in floating-point rasters.
    """

    def read_header(content: bytes) -> Iterator[pa.RecordBatch]:
        record = asdict(decode_header(content))
        yield pa.RecordBatch.from_pylist(
            [record], to_arrow_schema(RASTER_HEADER_SCHEMA)
        )

    files_df = binary.load(spark, path)
    header_rows = (
        binary.decoded(files_df, read_header, RASTER_HEADER_SCHEMA)
        .groupBy("res_x", "res_y", "epsg", "dtype", "classes")
        .agg({"west": "min", "north": "max"})
        .withColumnsRenamed({"min(west)": "west", "max(north)": "north"})
        .take(2)
    )
    if len(header_rows) != 1:
        raise ValueError(
            f"{path} must hold GeoTIFF files of one resolution, type and legend"
        )
    header = RasterHeader(**header_rows[0].asDict())
    return pixels(files_df, header), header


def pixels(
    files_df: DataFrame, header: RasterHeader, carried: Sequence[str] = ()
) -> DataFrame:
    """Decode ``content`` into ``(row_idx, col_idx, value, *carried)`` on the grid of ``header``."""
    is_integer = np.dtype(header.dtype).kind != "f"

    def split_into_strips(content: bytes) -> Iterator[bytes]:
        file_header = decode_header(content)
        top = round((header.north - file_header.north) / (header.res_y or 1))
        left = round((file_header.west - header.west) / (header.res_x or 1))
        for row, column, block in decode_blocks(content):
            height = max(PIXELS_PER_STRIP // block.shape[1], 1)
            for row_offset in range(0, len(block), height):
                strip = io.BytesIO()
                np.save(strip, [top + row + row_offset, left + column])
                np.save(strip, block[row_offset : row_offset + height])
                yield strip.getvalue()

    def decode_strip(content: bytes) -> Iterator[pa.RecordBatch]:
        strip = io.BytesIO(content)
        (top, left), block = np.load(strip), np.load(strip)
        rows, columns = np.indices(block.shape).reshape(2, -1)
        values = pa.array(
            block.ravel().astype(int if is_integer else float), from_pandas=True
        )
        yield pa.record_batch(
            {"row_idx": rows + top, "col_idx": columns + left, "value": values}
        )

    schema = (
        f"row_idx BIGINT, col_idx BIGINT, value {'BIGINT' if is_integer else 'DOUBLE'}"
    )
    return binary.decoded(
        binary.explode_file_parts(files_df, split_into_strips, carried),
        decode_strip,
        schema,
        carried,
    )


def encode(band: np.ndarray, header: RasterHeader) -> bytes:
    """Encode one band in geographic coordinates as a deflate-compressed GeoTIFF file."""
    strip = zlib.compress(band.astype(band.dtype.newbyteorder("<")).tobytes())
    geo_keys = {MODEL_TYPE_KEY: 2, RASTER_TYPE_KEY: 1, GEOGRAPHIC_KEY: header.epsg}
    geo_keys = [
        (key, 0, 1, value) for key, value in geo_keys.items() if value is not None
    ]
    tags = {
        WIDTH: ("I", [band.shape[1]]),
        HEIGHT: ("I", [band.shape[0]]),
        BITS: ("H", [8 * band.itemsize]),
        COMPRESSION: ("H", [DEFLATE]),
        PHOTOMETRIC: ("H", [1]),
        STRIP_OFFSETS: ("I", [8]),
        BANDS: ("H", [1]),
        STRIP_ROWS: ("I", [band.shape[0]]),
        STRIP_SIZES: ("I", [len(strip)]),
        SAMPLE_FORMAT: ("H", [SAMPLE_FORMATS[band.dtype.kind]]),
        PIXEL_SCALE: ("d", [header.res_x, header.res_y, 0]),
        TIE_POINT: ("d", [0, 0, 0, header.west, header.north, 0]),
        GEO_KEYS: ("H", sum(geo_keys, (1, 1, 0, len(geo_keys)))),
        NO_DATA: ("s", f"{_nodata_value(band.dtype)}\0".encode()),
    }
    if header.classes is not None:
        metadata = ElementTree.Element("GDALMetadata")
        ElementTree.SubElement(metadata, "Item", name="classes").text = header.classes
        tags[METADATA] = ("s", ElementTree.tostring(metadata) + b"\0")
    body = strip + bytes(len(strip) % 2)
    directory = struct.pack("<H", len(tags))
    for tag, (fmt, values) in sorted(tags.items()):
        packed = values if fmt == "s" else struct.pack(f"<{len(values)}{fmt}", *values)
        if len(packed) > 4:
            packed, body = struct.pack("<I", 8 + len(body)), body + packed + bytes(
                len(packed) % 2
            )
        directory += struct.pack("<HHI4s", tag, FIELD_TYPES[fmt], len(values), packed)
    return b"II*\0" + struct.pack("<I", 8 + len(body)) + body + directory + bytes(4)


def decode_header(content: bytes) -> RasterHeader:
    tags, dtype = _read_tags(content)
    if PIXEL_SCALE not in tags or TIE_POINT not in tags:
        raise ValueError("the TIFF file has no north-up georeference")
    entries = np.reshape(tags.get(GEO_KEYS, ()), (-1, 4))[1:].tolist()
    geo_keys = {
        key: value for key, tag_location, _, value in entries if not tag_location
    }
    (res_x, res_y, _), (column, row, _, lon, lat, *_) = (
        tags[PIXEL_SCALE],
        tags[TIE_POINT],
    )
    corner_offset = 0.5 if geo_keys.get(RASTER_TYPE_KEY) == 2 else 0
    classes = ElementTree.fromstring(tags.get(METADATA, "<none/>")).findtext(
        "*[@name='classes']"
    )
    return RasterHeader(
        west=lon - (column + corner_offset) * res_x,
        north=lat + (row + corner_offset) * res_y,
        res_x=res_x,
        res_y=res_y,
        epsg=geo_keys.get(PROJECTED_KEY, geo_keys.get(GEOGRAPHIC_KEY)),
        dtype=dtype.name,
        classes=classes,
    )


def decode_blocks(content: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the row offset, column offset and pixel array of each strip or tile."""
    tags, dtype = _read_tags(content)
    (height,), (width,) = tags[HEIGHT], tags[WIDTH]
    compression, predictor, bands = (
        tags.get(t, [1])[0] for t in (COMPRESSION, PREDICTOR, BANDS)
    )
    if (
        compression not in (UNCOMPRESSED, DEFLATE, OLD_DEFLATE)
        or predictor > 2
        or bands != 1
    ):
        raise ValueError(
            "only single-band TIFF files, uncompressed or deflated, can be read"
        )
    (block_rows,) = tags.get(TILE_ROWS, tags.get(STRIP_ROWS, [height]))
    (block_width,) = tags.get(TILE_WIDTH, [width])
    origins = (
        (r, c)
        for r in range(0, height, block_rows)
        for c in range(0, width, block_width)
    )
    range_tags = (
        (TILE_OFFSETS, TILE_SIZES)
        if TILE_WIDTH in tags
        else (STRIP_OFFSETS, STRIP_SIZES)
    )
    for (row, column), start, size in zip(
        origins, *(tags[tag] for tag in range_tags), strict=True
    ):
        if len(encoded := content[start : start + size]) < size:
            raise ValueError("the TIFF file is cut off")
        raw = encoded if compression == UNCOMPRESSED else zlib.decompress(encoded)
        block = np.frombuffer(raw, dtype).astype(dtype.name).reshape(-1, block_width)
        if predictor == 2:
            uint_dtype = f"u{dtype.itemsize}"
            block = (
                block.view(uint_dtype)
                .cumsum(axis=1, dtype=uint_dtype)
                .view(block.dtype)
            )
        block[block == float(tags.get(NO_DATA, "nan"))] = _nodata_value(dtype)
        yield row, column, block[: height - row, : width - column]


def _read_tags(content: bytes) -> tuple[dict, np.dtype]:
    """Return the tags and pixel dtype of the first image in a TIFF file."""
    byte_order = {b"II*\0": "<", b"MM\0*": ">"}.get(content[:4])
    if byte_order is None:
        raise ValueError("not a TIFF file")
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
    (num_entries,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
    formats = {field_type: fmt for fmt, field_type in FIELD_TYPES.items()}
    tags = {}
    for entry in range(ifd_offset + 2, ifd_offset + 2 + 12 * num_entries, 12):
        tag, field_type, count, offset = struct.unpack_from(
            f"{byte_order}HHII", content, entry
        )
        if fmt := formats.get(field_type):
            layout = struct.Struct(f"{byte_order}{count}{fmt}")
            values = layout.unpack_from(
                content, entry + 8 if layout.size <= 4 else offset
            )
            tags[tag] = (
                values[0].rstrip(b"\0").decode(errors="replace")
                if fmt == "s"
                else values
            )
    fmt = list(SAMPLE_FORMATS)[tags.get(SAMPLE_FORMAT, [1])[0] - 1]
    return tags, np.dtype(f"{byte_order}{fmt}{tags[BITS][0] // 8}")


def _nodata_value(dtype) -> float:
    return np.nan if np.dtype(dtype).kind == "f" else NO_DATA_CODE
