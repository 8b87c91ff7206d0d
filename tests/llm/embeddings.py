"""Small synthetic embedding datasets for tests."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridrisk.session import create_local_df

# Column names that the vector operators use internally.
COLLIDING_COLUMN_NAMES = "cluster former scan nearest ticket distance entry whitened width count x total".split()


def make_invalid_rows(dim: int) -> list[tuple]:
    invalid_values = (None, math.nan, math.inf, -math.inf)
    return [
        (-1, None),
        *(
            (-2 - i, [value] + [0.5] * (dim - 1))
            for i, value in enumerate(invalid_values)
        ),
    ]


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: str = "DOUBLE"
) -> DataFrame:
    """Build a ``(vec_id, embedding)`` DataFrame plus columns that collide with internal names."""
    df = create_local_df(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    ).coalesce(3)
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit(7)))


def write_embeddings(data_dir, rows: list[tuple]) -> str:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / "embeddings.parquet")
    return str(data_dir)


def read_quantized(data_dir: str, scale: int) -> list[tuple]:
    """Read the valid embeddings in ``data_dir``, scaling and flooring each element."""
    return [
        (row["vec_id"], [math.floor(scale * element) for element in row["embedding"]])
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
