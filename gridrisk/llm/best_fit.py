"""Pack token ids into fixed-length sequences with best-fit decreasing and save them as matrices.

Only documents longer than a sequence are split into chunks. Chunks are placed longest first, each
in the sequence with the smallest remaining capacity that fits it. A segment tree over remaining
capacities finds that sequence in logarithmic time (based on Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Each task packs its own partition, one bounded pool of documents
at a time, so no shuffle is needed.
"""

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridrisk.llm.byte_pairs import BytePairs
from gridrisk.llm.words import concat_aranges, iter_chunk_slices, unpack_binary
from gridrisk.sources import files
from gridrisk.sources.binary import make_file_writer

INDEX_SCHEMA = (
    "block STRING, row INT, n_tokens INT, cu_seqlens ARRAY<INT>, doc_ids ARRAY<BIGINT>, "
    "doc_starts ARRAY<BIGINT>, ids_crc32 BIGINT"
)


class CapacityTree:
    """Segment tree of open sequences by remaining capacity. Nodes store their subtree's maximum."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = {}

    def add(self, seq_id: int, remaining: int) -> None:
        self.sequences.setdefault(remaining, []).append(seq_id)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        remaining = node - self.leaves
        seq_id = self.sequences[remaining].pop()
        self._refresh(remaining)
        return seq_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self.leaves + remaining
        self.largest[node] = remaining if self.sequences[remaining] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset assigned to each chunk of 1 to ``capacity`` tokens."""
    tree, num_sequences = CapacityTree(capacity), 0
    seq_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        seq_id, remaining = tree.take(lengths[chunk_idx]) or (num_sequences, capacity)
        num_sequences = max(num_sequences, seq_id + 1)
        seq_ids[chunk_idx], offsets[chunk_idx] = seq_id, capacity - remaining
        if remaining > lengths[chunk_idx]:
            tree.add(seq_id, remaining - lengths[chunk_idx])
    return seq_ids, offsets


class PackedBlock(NamedTuple):
    """A packed pool of documents: two matrices and three list arrays, with a row per sequence."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: pa.ListArray
    doc_ids: pa.ListArray
    doc_starts: pa.ListArray


def pack_pool(
    pool: pa.RecordBatch, dtype: np.dtype, length: int, pad_id: int
) -> PackedBlock:
    """Pack a batch of documents with ``doc_id`` and binary-encoded ``ids`` into sequences."""
    ids, doc_offsets = unpack_binary(pool["ids"], dtype)
    doc_lengths = np.diff(doc_offsets)
    num_chunks = -(-doc_lengths // length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), num_chunks)
    chunk_starts = concat_aranges(num_chunks) * length
    chunk_lengths = np.minimum(doc_lengths[doc_idx] - chunk_starts, length)
    seq_ids, offsets = best_fit_decreasing(chunk_lengths.tolist(), length)

    input_ids = np.full((seq_ids.max() + 1, length), pad_id, dtype)
    position_ids = np.zeros(input_ids.shape, np.min_scalar_type(length - 1))
    for row, dst, src, size in np.c_[
        seq_ids, offsets, doc_offsets[doc_idx] + chunk_starts, chunk_lengths
    ].tolist():
        input_ids[row, dst : dst + size] = ids[src : src + size]
        position_ids[row, dst : dst + size] = np.arange(size)

    order = np.lexsort((offsets, seq_ids))
    row_idx = np.arange(len(input_ids) + 1)
    row_offsets = np.searchsorted(seq_ids[order], row_idx)
    cu_seqlens = np.insert(
        (offsets + chunk_lengths)[order], row_offsets[:-1], 0
    ).astype(np.int32)
    return PackedBlock(
        input_ids,
        position_ids,
        pa.ListArray.from_arrays(row_offsets + row_idx, cu_seqlens),
        pa.ListArray.from_arrays(row_offsets, pool["doc_id"].take(doc_idx[order])),
        pa.ListArray.from_arrays(row_offsets, chunk_starts[order]),
    )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: BytePairs, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    encode, buffer = None, []
    for batch in batches:
        encode = encode or tokenizer.encoder()
        for row_slice in iter_chunk_slices(batch["text"]):
            ids = encode(batch["text"][row_slice])
            buffer.append(
                pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})
            )
            if (
                sum(rows["ids"].nbytes for rows in buffer)
                >= pool_tokens * tokenizer.dtype.itemsize
            ):
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_block(block: PackedBlock) -> dict[str, bytes]:
    ids_buffer = io.BytesIO()
    layout_buffer = io.BytesIO()
    np.save(ids_buffer, block.input_ids)
    np.savez_compressed(
        layout_buffer,
        position_ids=block.position_ids,
        cu_seqlens=block.cu_seqlens.values.to_numpy(),
        row_starts=block.cu_seqlens.offsets.to_numpy(),
    )
    return {
        "input_ids.npy": ids_buffer.getvalue(),
        "layout.npz": layout_buffer.getvalue(),
    }


def write_packed_matrices(
    docs: DataFrame,
    tokenizer_path: str | Path,
    out_dir: str,
    eos_id: int,
    length: int = 2048,
    pool_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack all documents into a new directory ``out_dir`` and return its index.

    Each pool is written as a block of two files. ``BLOCK.input_ids.npy`` is a memory-mappable
    matrix padded with ``eos_id``. ``BLOCK.layout.npz`` contains ``position_ids``, which restart at
    0 for each chunk, and ``cu_seqlens``, the cumulative chunk lengths, where row ``i`` begins at
    ``row_starts[i]``. ``index.parquet`` has one row per sequence: its ``block`` and ``row``,
    ``n_tokens`` and ``ids_crc32`` (both excluding padding), ``cu_seqlens``, and per-chunk
    ``doc_ids`` and ``doc_starts`` (the chunk's token offset in its document). Only blocks listed
    in the index are valid. Blocks are content-addressed, so task retries cannot corrupt them.

    Every document ends with ``eos_id``, so null or empty text produces one token. Duplicate rows
    are packed separately, and chunks of equal length keep their input order.
    """
    spark = docs.sparkSession
    tokenizer = BytePairs.read(spark, tokenizer_path, eos_id)
    write_file = make_file_writer(spark, out_dir)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_token_pools(batches, tokenizer, pool_tokens):
            block = pack_pool(pool, tokenizer.dtype, length, eos_id)
            digest = hashlib.sha256(block.input_ids)
            digest.update(block.cu_seqlens.values.to_numpy())
            block_name = digest.hexdigest()[:32]
            for suffix, content in _serialize_block(block).items():
                write_file(f"{block_name}.{suffix}", content)
            seq_lengths = block.cu_seqlens.values.to_numpy()[
                block.cu_seqlens.offsets.to_numpy()[1:] - 1
            ]
            yield pa.record_batch(
                {
                    "block": [block_name] * len(seq_lengths),
                    "row": np.arange(len(seq_lengths), dtype=np.int32),
                    "n_tokens": seq_lengths,
                    "cu_seqlens": block.cu_seqlens,
                    "doc_ids": block.doc_ids,
                    "doc_starts": block.doc_starts,
                    "ids_crc32": [
                        zlib.crc32(ids[:seq_length])
                        for ids, seq_length in zip(
                            block.input_ids, seq_lengths, strict=True
                        )
                    ],
                }
            )

    index_path = files.join(out_dir, "index.parquet")
    docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        pack_partition, INDEX_SCHEMA
    ).write.parquet(index_path)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)
