"""Embedding utilities for the vector operators: validation, matrix conversion and aggregation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType

from gridrisk.sources import files


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, "embeddings.parquet"))


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for non-null vectors whose elements are all finite."""
    vectors = embeddings.select("vec_id", "embedding")
    field = embeddings.schema["embedding"]
    if not field.nullable and field.dataType == ArrayType(
        LongType(), containsNull=False
    ):
        return vectors
    # Unlike a higher-order function, this predicate supports codegen. It evaluates to null if an
    # element is null, so those rows are dropped too.
    non_finite = "array(double('NaN'), double('Infinity'), double('-Infinity'))"
    return vectors.filter(
        f"NOT arrays_overlap(CAST(embedding AS ARRAY<DOUBLE>), {non_finite})"
    )


def quantize_embeddings(
    embeddings: DataFrame, scale: int, offset: int = 0
) -> DataFrame:
    """Keep the finite vectors and quantise each element ``c`` to ``floor(scale * c) + offset``."""
    # No nulls remain here. nvl makes the schema non-nullable, so later passes can skip the check.
    quantized = f"transform(embedding, entry -> nvl(floor({scale} * double(entry)), 0) + {offset})"
    return filter_finite_vectors(embeddings).selectExpr(
        "vec_id", f"nvl({quantized}, array()) AS embedding"
    )


def vectors_to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``batch_fn`` to every Arrow batch and sum the resulting arrays of 64-bit numbers.

    Each task computes a partial sum and Spark aggregates those element-wise, so the driver collects
    a single array regardless of the number of rows and tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(map(batch_fn, batches), np.zeros(shape, dtype)).ravel()
        indices = np.flatnonzero(partial_sums)
        yield pa.record_batch({"cell": indices, "amount": partial_sums[indices]})

    total = np.zeros(shape, dtype)
    schema = f"cell BIGINT, amount {'DOUBLE' if total.dtype.kind == 'f' else 'BIGINT'}"
    indices, sums = (
        df.mapInArrow(sum_partition, schema).groupBy("cell").sum("amount").toArrow()
    )
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total
