"""Encode and decode binary files on executors, splitting large uncompressed files across tasks."""

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import ParseError

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from gridrisk.operators.joins import spread
from gridrisk.sources import files

# Compressed arrays hold several times as many rows per byte as a Parquet table does.
DECODE_EXPANSION_FACTOR = 4

# Exceptions that decoders raise for truncated, corrupt or wrong-format files.
DECODE_ERRORS = (
    *(ValueError, TypeError, LookupError, ArithmeticError, EOFError),
    *(struct.error, zlib.error, gzip.BadGzipFile, ParseError),
)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_file_writer(spark: SparkSession, folder: str) -> Callable[[str, bytes], None]:
    """Return a function that tasks can call to write a named file to ``folder``.

    Each file is written to a temporary path and renamed once complete, so retried or speculative
    tasks are safe.
    """
    files.make_folder(spark, folder)
    uri = files.to_uri(spark, folder)

    def write_file(name: str, content: bytes) -> None:
        fs, folder_path = _resolve_filesystem(uri)
        temp_path = files.join(folder_path, f".{uuid.uuid4().hex}.draft")
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, files.join(folder_path, name))

    return write_file


def write_files(
    df: DataFrame,
    group_by: Sequence[str],
    encode: Callable[[tuple, pa.Table], tuple[str, bytes]],
    folder: str,
) -> None:
    """Write one file per group; ``encode`` maps a group's key and rows to a file name and content.

    ``group_by`` lists SQL expressions, which must keep the size of each group bounded.
    """
    write_file = make_file_writer(df.sparkSession, folder)

    def write_group(key: tuple, group: pa.Table) -> pa.Table:
        name, content = encode(tuple(part.as_py() for part in key), group)
        write_file(name, content)
        return pa.table({"name": [name]})

    key_exprs = {f"_key{index}": expr for index, expr in enumerate(group_by)}
    keyed_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    )
    keyed_df.groupBy(*key_exprs).applyInArrow(write_group, "name STRING").count()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load each file at ``path`` as a row with a binary ``content`` column."""
    return spread(
        spark.read.format("binaryFile").load(path), "path", DECODE_EXPANSION_FACTOR
    )


class FileSplit(NamedTuple):
    """One task's split of an open ``length``-byte file: index ``number`` among ``of`` splits."""

    stream: BinaryIO
    length: int
    number: int
    of: int


@dataclass(frozen=True)
class FileBackedArray:
    """A lazily loaded array. Slicing reads only the byte range that the slice spans."""

    shape: Sequence[int]
    dtype: np.dtype
    stream: BinaryIO
    start: int
    strides: Sequence[int]

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, key: slice | tuple[slice, ...]) -> np.ndarray:
        axis_slices = zip_longest(self.shape, np.index_exp[key], fillvalue=slice(None))
        spans = [range(size)[axis_slice] for size, axis_slice in axis_slices]
        shape = tuple(map(len, spans))
        if 0 in shape:
            return np.empty(shape, self.dtype)
        first, last = (
            int(np.dot([span[end] for span in spans], self.strides)) for end in (0, -1)
        )
        self.stream.seek(self.start + first)
        buffer = self.stream.read(last - first + self.dtype.itemsize)
        return np.ndarray(shape, self.dtype, buffer, strides=self.strides)


def read_file_splits(
    spark: SparkSession,
    path: str,
    decode_files: Callable[[DataFrame], DataFrame],
    decode_split: Callable[[FileSplit], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Decode the files at ``path`` into rows, splitting large files across tasks.

    Small and ``.gz`` files are loaded whole and passed to ``decode_files``. Other files get one
    task per ``spark.sql.files.maxPartitionBytes``; each task opens the file through PyArrow and
    calls ``decode_split``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, file_path = _resolve_filesystem(split.pop("uri"))
            with io.BufferedReader(fs.open_input_file(file_path)) as stream:
                yield from decode_split(FileSplit(stream, **split))

    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    # Metadata filters are pushed down to the file listing, so Spark never loads a split file.
    should_split = F.expr(
        f"_metadata.file_size > {max_bytes} AND NOT endswith(_metadata.file_name, '.gz')"
    )
    files_df = spark.read.format("binaryFile").load(path)
    decoded_df = decode_files(
        spread(files_df.filter(~should_split), "path", DECODE_EXPANSION_FACTOR)
    )
    splits_df = (
        files_df.filter(should_split)
        .selectExpr(
            "_metadata.file_path AS uri", "length", f"ceil(length / {max_bytes}) AS of"
        )
        .selectExpr("*", "explode(sequence(0L, of - 1)) AS number")
    )
    if not (num_splits := splits_df.count()):
        return decoded_df
    return decoded_df.union(
        splits_df.repartition(num_splits).mapInArrow(
            decode_partition, decoded_df.schema
        )
    )


def decoded(
    files_df: DataFrame,
    decode: Callable[[bytes], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Decode each file's ``content`` into rows and append that file's ``passthrough_cols``."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, *values in zip(*batch.columns):
                for out_batch in decode(content.as_py()):
                    for name, value in zip(passthrough_cols, values):
                        out_batch = out_batch.append_column(
                            name, pa.repeat(value, len(out_batch))
                        )
                    yield out_batch

    decoded_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType(
        [*decoded_schema, *(files_df.schema[name] for name in passthrough_cols)]
    )
    return files_df.select("content", *passthrough_cols).mapInArrow(
        decode_partition, output_schema
    )


def explode_file_parts(
    files_df: DataFrame,
    split: Callable[[bytes], Iterator[bytes]],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Split each ``content`` into one row per part, so a file can be processed in parallel."""

    def split_into_batches(content: bytes) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"content": [part]}) for part in split(content))

    parts_df = decoded(files_df, split_into_batches, "content BINARY", passthrough_cols)
    return spread(parts_df, "content", DECODE_EXPANSION_FACTOR, like=files_df)


def with_validation_error(
    files_df: DataFrame, validate: Callable[[bytes], object]
) -> DataFrame:
    """Add ``problem``: the decode error that ``validate`` raises on ``content``, or null."""

    def get_error(content: bytes) -> str | None:
        try:
            validate(content)
        except DECODE_ERRORS as error:
            return str(error)
        return None

    def get_errors(contents: pa.Array) -> pa.Array:
        return pa.array(
            [get_error(content.as_py()) for content in contents], pa.string()
        )

    return files_df.withColumn("problem", arrow_udf(get_errors, "STRING")("content"))
