"""Word-level operations on Arrow batches, computed once per distinct word, not per occurrence."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at once, which bounds its memory usage. Each text
# counts as at least MIN_TEXT_BYTES because even an empty one has overhead.
CHUNK_BYTES = 2 << 20
MIN_TEXT_BYTES = 1024

MEMO_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 32

# Buffers grow by doubling. This limit leaves room for a batch's last text within a 1 MB buffer.
BATCH_BYTES = 768 << 10
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, which can be 64 MB by
    default. The executor's copies are off-heap, where the allocator retains large freed blocks.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_freed_memory() -> None:
    """Return unused memory held by the Arrow and C library allocators to the operating system.

    Spark reuses Python workers, so memory retained after a task would otherwise add to the
    executor's footprint in all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def tidy(convert: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function so that it releases unused memory after the last batch."""

    @wraps(convert)
    def wrapper(batches: Iterator) -> Iterator:
        yield from convert(batches)
        release_freed_memory()

    return wrapper


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each at most ``max_bytes`` plus its first text."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), MIN_TEXT_BYTES)
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def plain(texts: pa.Array) -> pa.StringArray:
    """Cast to a string array with 32-bit offsets and replace nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def make_text_udf(
    spark: SparkSession,
    prepare: Callable[[], Callable[[pa.StringArray], pa.Array]],
    result_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that processes a text column in chunks.

    ``prepare`` runs once per task and returns the function to apply to each chunk.
    """

    @tidy
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = None
        for texts in batches:
            convert = convert or prepare()
            yield from (
                convert(plain(texts[chunk])) for chunk in iter_chunk_slices(texts)
            )

    limit_arrow_batch_size(spark)
    return arrow_udf(apply, result_type)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``codes[starts[i]:starts[i + 1]]``, as indices into ``distinct``.
    """

    distinct: list[str]
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, starts: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(distinct, encoded.indices.to_numpy(), starts)

    def totals(self, values: Sequence[int]) -> np.ndarray:
        """Sum ``values`` (one per distinct word) over the words of each text."""
        running_total = np.cumsum(np.asarray(values, np.int64)[self.codes])
        return np.diff(np.concatenate([[0], running_total])[self.starts])

    def joined(self, values: Sequence[str | bytes], separator: str | bytes) -> pa.Array:
        """Concatenate ``values`` (one per distinct word) over the words of each text."""
        separator = pa.scalar(separator)
        replaced = pa.array(values, separator.type).take(self.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(self.starts, replaced), separator
        )


def split_at_whitespace(texts: pa.StringArray) -> Words:
    """Split each text on whitespace, with the same semantics as ``str.split``."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    starts = np.concatenate([[0], np.cumsum(non_empty)])[word_lists.offsets.to_numpy()]
    return Words.of(words.filter(non_empty), starts)


def split_losslessly(
    texts: pa.StringArray, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts before each UTF-8 byte flagged by ``boundary_fn``.

    Concatenating the words of a text reproduces it exactly.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return Words.of(words, np.searchsorted(word_offsets, text_offsets))


class WordCache:
    """Bounded cache for a batched per-word function.

    Entries are never evicted, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self.compute = compute
        self.known: dict = {}

    def __call__(self, words: list[str]) -> list:
        results = list(map(self.known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached_words = [words[i] for i in miss_indices]
        for i, result in zip(miss_indices, self.compute(uncached_words), strict=True):
            results[i] = result
        for i in miss_indices[: MEMO_WORDS - len(self.known)]:
            if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                self.known[words[i]] = results[i]
        return results


def unpack_binary(
    binary_array: pa.BinaryArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret binary values as ``dtype``, returning a flat array and each value's offset."""
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary_array) + 1, 4 * binary_array.offset
    ).astype(np.int64)
    numbers = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return numbers, (offsets - offsets[0]) // numbers.itemsize


def packed(numbers: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Pack a flat numeric array into binary values; the inverse of ``unpack_binary``."""
    offsets_buffer = pa.array(starts * numbers.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
