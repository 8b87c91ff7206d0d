from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from gridrisk.llm import queries
from gridrisk.llm.documents import read_documents
from gridrisk.llm.sharding import (
    partition_by_shard,
    read_shards,
    build_shard_directory,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted, collect_scans


def _reference_shard_sizes(docs, max_bytes: int) -> dict[str, int]:
    """Compute the expected shard sizes in bytes using standard extendible hashing."""
    buckets = {"h": []}
    for doc_hash, size in docs.selectExpr(
        "xxhash64(doc_id)", "8 + octet_length(text)"
    ).collect():
        bits = f"h{doc_hash % 2**64:064b}"
        (prefix,) = (prefix for prefix in buckets if bits.startswith(prefix))
        buckets[prefix].append((bits, size))
        pending = [prefix]
        while pending:
            prefix = pending.pop()
            if (
                len(buckets[prefix]) > 1
                and sum(size for _, size in buckets[prefix]) > max_bytes
            ):
                members, children = buckets.pop(prefix), [prefix + "0", prefix + "1"]
                buckets |= {
                    child: [m for m in members if m[0].startswith(child)]
                    for child in children
                }
                pending += children
    return {
        prefix: sum(size for _, size in members)
        for prefix, members in buckets.items()
        if members
    }


def test_only_oversized_buckets_are_split(shuffling_spark):
    docs = documents(shuffling_spark, [(n, "é" * (n % 53)) for n in range(1500)])
    actual = build_shard_directory(docs["doc_id", "text"], 108).collect()
    assert {row.shard: row.n_bytes for row in actual} == _reference_shard_sizes(
        docs, 108
    )
    assert max(row.depth for row in actual) > 16
    assert {(row.n_docs, row.n_bytes) for row in actual if row.oversized} == {
        (1, 110),
        (1, 112),
    }


def test_writes_all_rows_with_one_file_per_shard(spark, odd_docs, out_dir):
    directory = write_shards(
        odd_docs.withColumn("shard", lit("earlier")), out_dir, max_bytes=400
    )
    written_df = read_shards(spark, out_dir)
    assert collect_sorted(written_df.drop("shard")) == collect_sorted(odd_docs)
    assert collect_sorted(written_df.groupBy("shard").count()) == collect_sorted(
        directory["shard", "n_docs"]
    )
    assert len(list(Path(out_dir).glob("shards/*/*.parquet"))) == directory.count() > 3


def test_empty_input_writes_no_shards(spark, no_docs, out_dir):
    assert (
        write_shards(no_docs, out_dir).isEmpty()
        and read_shards(spark, out_dir).isEmpty()
    )


def test_shard_size_includes_all_columns(spark):
    wide_df = spark.range(20).selectExpr(
        "id doc_id",
        "'é' text",
        "binary(space(900)) html",
        "array(10, 20) tags",
        "int(NULL) year",
    )
    actual = build_shard_directory(wide_df, 2000).collect()
    assert {(row.n_docs, row.n_bytes) for row in actual} == {(1, 917), (2, 1834)}


def test_partition_by_shard_shuffles_once_without_broadcast(
    shuffling_spark, small_dir, out_dir
):
    read_documents(shuffling_spark, small_dir).write.parquet(f"{out_dir}/input")
    docs = shuffling_spark.read.parquet(f"{out_dir}/input")
    ((_, ancestors),) = collect_scans(
        partition_by_shard(docs, build_shard_directory(docs, 60_000)), "input"
    )
    assert ancestors.count("Exchange") == 1 and "Generate" not in ancestors


def test_hashed_shards_assigns_every_document_and_reports_full_row_size(
    spark, small_dir
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] + doc["lang"] + doc["source"] for doc in docs}
    expected = (
        (doc_id, "h", 16 + len(text.encode())) for doc_id, text in texts.items()
    )
    assert collect_sorted(queries.hashed_shards(spark, small_dir)) == sorted(
        expected, key=repr
    )
