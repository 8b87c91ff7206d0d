"""Size-bounded sharding using extendible hashing.

A shard holds the documents whose ID hashes share a bit prefix. Only buckets over the size limit are
split, on the next bit, so as a corpus grows, shards that still fit keep their names and documents.
The shard directory is a table of these prefixes, built from the row sizes.
"""

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StructType

from gridrisk.llm.scratch import ScratchSpace, releasing_shuffles, stored
from gridrisk.operators.joins import lookup
from gridrisk.sources import files

HASH_BITS = 64

# Each pass aggregates sizes this many bits deeper, so it can split a bucket by that many levels.
BITS_PER_PASS = 8

_HASH_SQL = "xxhash64(bigint(doc_id)) AS hash"

BUCKETS = "depth INT, prefix BIGINT, n_docs BIGINT, n_bytes BIGINT, open BOOLEAN"


def _hash_prefix_sql(depth: int | str) -> str:
    return f"IF({depth} = 0, 0, shiftrightunsigned(hash, {HASH_BITS} - {depth}))"


def estimate_row_bytes(docs: DataFrame) -> Column:
    """Estimate a row's uncompressed size in bytes across all columns except ``shard``.

    Nulls count as 0 bytes and numbers as 8. Binary and string values use their byte length, nested
    values the length of their JSON, and all other types the length of their string form.
    """

    def estimate_column_bytes(name: str) -> Column:
        column = col(f"`{name.replace('`', '``')}`")
        data_type = docs.schema[name].dataType
        if isinstance(data_type, NumericType):
            return when(column.isNotNull(), 8)
        if isinstance(data_type, ArrayType | MapType | StructType):
            return octet_length(to_json(column))
        return octet_length(
            column if isinstance(data_type, BinaryType) else column.cast("string")
        )

    sizes = (
        coalesce(estimate_column_bytes(name), lit(0))
        for name in docs.drop("shard").columns
    )
    return sum(sizes, lit(0).cast("long"))


def _split_buckets(sizes_df: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Run one split pass on the buckets at ``depth``, marking those that need another as ``open``."""
    max_depth = depth + BITS_PER_PASS

    def split_cells(cells: list[dict], depth: int) -> Iterator[dict]:
        n_bytes = sum(cell["n_bytes"] for cell in cells)
        needs_split = n_bytes > max_bytes and (len(cells) > 1 or cells[0]["divisible"])
        if needs_split and depth < max_depth:
            for bit in (0, 1):
                if child_cells := [
                    c
                    for c in cells
                    if (c["cell"] >> (max_depth - depth - 1)) & 1 == bit
                ]:
                    yield from split_cells(child_cells, depth + 1)
            return
        cell_prefix = cells[0]["cell"]
        unused_bits = max_depth - depth
        yield {
            "depth": depth,
            "prefix": (
                (cell_prefix % 2**HASH_BITS) >> unused_bits
                if unused_bits
                else cell_prefix
            ),
            "n_docs": sum(cell["n_docs"] for cell in cells),
            "n_bytes": n_bytes,
            "open": needs_split,
        }

    def split_bucket(cells: pa.Table) -> pa.Table:
        buckets = pa.Table.from_pylist(list(split_cells(cells.to_pylist(), depth)))
        return buckets.set_column(0, "depth", buckets["depth"].cast(pa.int32()))

    bucket_col = expr(f"{_hash_prefix_sql(depth)} AS bucket")
    cell_col = expr(f"{_hash_prefix_sql(max_depth)} AS cell")
    cells_df = sizes_df.groupBy(bucket_col, cell_col).agg(
        count("*").alias("n_docs"),
        F.sum("size").alias("n_bytes"),
        (F.min("hash") != F.max("hash")).alias("divisible"),
    )
    return cells_df.groupBy("bucket").applyInArrow(split_bucket, BUCKETS)


def build_shard_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per non-empty shard with its name, hash prefix, size and ``oversized`` flag.

    The columns are ``shard``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``oversized``.
    Sizes come from ``estimate_row_bytes``. Rows with the same ID, including null, always share a
    shard, so a shard is oversized only if the rows of a single ID exceed ``max_bytes``.
    """
    with ScratchSpace() as scratch:
        sizes_df, pass_dfs = (
            scratch.table(
                docs.select(expr(_HASH_SQL), estimate_row_bytes(docs).alias("size"))
            ),
            [],
        )
        for depth in range(0, HASH_BITS, BITS_PER_PASS):
            pass_dfs.append(scratch.table(_split_buckets(sizes_df, depth, max_bytes)))
            open_buckets_df = pass_dfs[-1].filter("open").select("prefix")
            if not (n_open := open_buckets_df.count()):
                break
            sizes_df = sizes_df.withColumn(
                "prefix", expr(_hash_prefix_sql(depth + BITS_PER_PASS))
            )
            sizes_df = scratch.table(
                lookup(sizes_df, open_buckets_df, ["prefix"], ["hash"], "inner", n_open)
            )
        final_buckets_df = reduce(DataFrame.union, pass_dfs).filter("NOT open")
        return stored(
            final_buckets_df.selectExpr(
                "concat('h', lpad(bin(prefix), depth, '0')) AS shard",
                "* EXCEPT (open)",
                f"n_bytes > {max_bytes} AS oversized",
            )
        )


def partition_by_shard(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add a ``shard`` column and colocate each shard in one partition, using a single shuffle.

    The rows and the directory are co-partitioned on the shortest prefix length in use. Hashes are
    evenly distributed, so only a few shards share a join key, and each row is matched against those.
    """
    (min_depth,) = directory.selectExpr("nvl(min(depth), 0)").first()
    join_key = expr(
        f"int(IF({min_depth} = 0, 0, shiftrightunsigned(prefix, depth - {min_depth})))"
    )
    entries = collect_list(struct("depth", "prefix", "shard")).alias("entries")
    lookup_df = directory.groupBy(join_key.alias("stem")).agg(entries)
    keyed_df = docs.selectExpr(_HASH_SQL, "struct(*) AS row")
    keyed_df = keyed_df.withColumn("stem", expr(f"int({_hash_prefix_sql(min_depth)})"))
    keyed_df, lookup_df = (
        df.repartitionById(2**min_depth, "stem") for df in (keyed_df, lookup_df)
    )
    shard_sql = f"filter(entries, entry -> entry.prefix = {_hash_prefix_sql('entry.depth')})[0].shard AS shard"
    return keyed_df.join(lookup_df.hint("shuffle_hash"), "stem").selectExpr(
        "row.*", shard_sql
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Write one Parquet file per shard under a new ``path`` and return the shard directory.

    Shards are written to ``shards/shard=NAME``, sorted by ``doc_id``, with all columns of ``docs``
    except any existing ``shard`` column. The directory comes from ``build_shard_directory``. It is
    written last, as ``directory.parquet``, and serves as the completion marker. Duplicate rows are
    preserved, and empty input yields an empty directory. The rows are shuffled once.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard")
    directory = build_shard_directory(docs, max_bytes)
    partitioned_df = partition_by_shard(docs, directory)
    with releasing_shuffles(spark):
        writer = partitioned_df.sortWithinPartitions(
            "shard", "doc_id"
        ).write.partitionBy("shard")
        writer.parquet(files.join(path, "shards"), compression="zstd")
    files.create_text_file(
        spark, files.join(path, "schema.json"), partitioned_df.schema.json()
    )
    directory.write.parquet(files.join(path, "directory.parquet"))
    return directory


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the sharded rows with their ``shard`` column, which supports partition pruning."""
    schema_json = files.read_text(spark, files.join(path, "schema.json"))
    schema = StructType.fromJson(json.loads(schema_json))
    return spark.read.schema(schema).parquet(files.join(path, "shards"))
