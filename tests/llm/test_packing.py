"""Tests that both packers preserve every token and match their reference algorithms."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridrisk.llm import queries
from gridrisk.llm.best_fit import best_fit_decreasing, write_packed_matrices
from gridrisk.llm.documents import read_documents, resolve_tokenizer_path
from gridrisk.llm.mixture import (
    CREDIT_SCALE,
    assemble_windows,
    pack_mixture,
    split_into_turns,
)
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _count_tokens(pieces) -> Counter:
    """Count ``(doc_id, position, token_id)`` occurrences in ``(doc_id, start, ids)`` pieces."""
    return Counter(
        (doc_id, *token)
        for doc_id, start, ids in pieces
        for token in enumerate(ids, start)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    sequences, _ = best_fit_decreasing(lengths, capacity)
    assert sorted(capacity - np.bincount(sequences, lengths)) == sorted(free_space)


def test_packed_matrices_round_trip_all_documents(odd_docs, path, encode, out_dir):
    index = write_packed_matrices(
        odd_docs, path, out_dir, 1, length=500, pool_tokens=100
    ).collect()
    pieces = []
    for row in index:
        ids = np.load(f"{out_dir}/{row.block}.input_ids.npy", mmap_mode="r")[row.row]
        layout = np.load(f"{out_dir}/{row.block}.layout.npz")
        row_start, row_end = layout["row_starts"][row.row : row.row + 2]
        assert layout["cu_seqlens"][row_start:row_end].tolist() == row.cu_seqlens
        positions = [n for size in np.diff(row.cu_seqlens) for n in range(size)]
        assert layout["position_ids"][row.row].tolist() == positions + [0] * (
            500 - row.n_tokens
        )
        assert zlib.crc32(ids[: row.n_tokens]) == row.ids_crc32 and all(
            ids[row.n_tokens :] == 1
        )
        pieces += zip(row.doc_ids, row.doc_starts, np.split(ids, row.cu_seqlens[1:]))
    assert _count_tokens(pieces) == _count_tokens(
        (doc_id, 0, encode(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert all(start % 500 == 0 for _, start, _ in pieces)


def test_best_fit_leaves_little_padding(spark, small_dir):
    (avg_tokens,) = (
        queries.packed_matrices(spark, small_dir).selectExpr("avg(n_tokens)").first()
    )
    assert avg_tokens > 0.98 * 2048


def _compute_quanta(
    weights: np.ndarray, window_size: int, packet_size: int
) -> np.ndarray:
    return np.rint(
        weights / weights.sum() * window_size / packet_size * CREDIT_SCALE
    ).astype(int)


def _reference_round_robin(
    totals: np.ndarray, quanta: np.ndarray, packet_size: int
) -> list[tuple]:
    """Return ``(queue, token_index)`` pairs in sequential deficit round-robin order."""
    deficits = [0] * len(totals)
    offsets = [0] * len(totals)
    stream = []
    while len(stream) < totals.sum():
        for queue, total in enumerate(totals):
            deficits[queue] += quanta[queue]
            while deficits[queue] >= CREDIT_SCALE and offsets[queue] < total:
                stream += [
                    (queue, n)
                    for n in range(
                        offsets[queue], min(offsets[queue] + packet_size, total)
                    )
                ]
                deficits[queue], offsets[queue] = (
                    deficits[queue] - CREDIT_SCALE,
                    offsets[queue] + packet_size,
                )
    return stream


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9)), min_size=1, max_size=5),
    st.integers(1, 16),
    st.integers(1, 5),
)
def test_schedule_matches_sequential_deficit_round_robin(
    queues, window_size, packet_size
):
    totals, weights = np.array(queues).T
    quanta = _compute_quanta(weights, window_size, packet_size)
    pieces, ends = [], totals.copy()
    for queue, start, round_index in reversed(
        list(zip(*split_into_turns(quanta, 0 * totals, totals, packet_size)))
    ):
        pieces.append((round_index, queue, start, ends[queue]))
        ends[queue] = start
    stream = [
        (queue, n) for _, queue, start, end in sorted(pieces) for n in range(start, end)
    ]
    assert stream == _reference_round_robin(totals, quanta, packet_size)


def test_thousand_sources_get_equal_share_of_every_window(spark, path):
    rows = [(n, make_random_text(0, 12), f"site{n}") for n in range(1000)]
    pieces = pack_mixture(documents(spark, rows), path, 1, window=2000, packet=1)
    mix = pieces.groupBy("sequence_id", "source").sum("length").toArrow().to_pandas()
    windows = mix.groupby("sequence_id")["sum(length)"]
    assert set(windows.size()) == {1000} and set(windows.nunique()) == {1}


def test_many_uneven_sources_match_sequential_schedule(shuffling_spark, path, encode):
    sources = ["", *(f"site{n:03d}" for n in range(200)), None]
    rows = [
        (n, make_random_text(n, 1 + n % 37), source)
        for n, source in enumerate(2 * sources)
    ]
    queues = [
        [
            (doc_id, pos)
            for doc_id, text, doc_source in rows
            if doc_source == source
            for pos in range(len(encode(text)))
        ]
        for source in sources
    ]
    totals = np.array(list(map(len, queues)))
    docs = documents(shuffling_spark, rows).repartitionByRange(3, "doc_id")
    pieces = pack_mixture(
        docs.sortWithinPartitions("doc_id"), path, 1, window=500, packet=4
    )
    actual = sorted(
        (500 * piece.sequence_id + piece.offset + n, (piece.doc_id, piece.start + n))
        for piece in pieces.collect()
        for n in range(piece.length)
    )
    stream = _reference_round_robin(totals, _compute_quanta(totals, 500, 4), 4)
    assert actual == list(enumerate(queues[queue][n] for queue, n in stream))


def test_windows_are_full_and_round_trip_all_documents(odd_docs, path, encode):
    pieces = pack_mixture(odd_docs, path, 1, window=250)
    windows = sorted(assemble_windows(pieces).collect())
    assert [window.sequence_id for window in windows] == list(range(len(windows)))
    assert {window.n_tokens for window in windows[:-1]} == {250}
    actual = []
    for window in windows:
        ids = np.frombuffer(window.input_ids, "<u4")
        actual += zip(
            window.doc_ids, window.doc_starts, np.split(ids, window.cu_seqlens[1:])
        )
    assert _count_tokens(actual) == _count_tokens(
        (doc_id, 0, encode(text)) for doc_id, text, _ in make_edge_case_rows()
    )


def test_windows_match_target_mix_with_sources_in_different_partitions(
    shuffling_spark, path
):
    rows = [(n, make_random_text(n, 200), "abc"[n // 20]) for n in range(60)]
    docs = documents(shuffling_spark, rows).repartitionByRange(5, "doc_id")
    pieces = pack_mixture(docs, path, 1, {"a": 0.5, "b": 0.3}, window=256, packet=1)
    mix = pieces.groupBy("sequence_id").pivot("source", list("abc")).sum("length")
    mix = mix.toArrow().to_pandas().set_index("sequence_id").sort_index().fillna(0)
    all_active = mix[mix.a > 0][:-1]
    a_exhausted = mix[(mix.a == 0) & (mix.b > 0)][:-1]
    assert (
        len(all_active) > 40 and abs(all_active - [128, 76.8, 51.2]).max(axis=None) <= 2
    )
    assert abs((all_active - [128, 76.8, 51.2]).cumsum()).max(axis=None) <= 2
    assert (
        len(a_exhausted) > 5
        and abs(a_exhausted - [0, 153.6, 102.4]).max(axis=None) <= 2
    )


def test_pieces_cover_documents_and_sequences_contiguously(spark, small_dir, encode):
    ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in read_documents(spark, small_dir).collect()
    }
    doc_offsets, position = defaultdict(int), 0
    pieces = queries.mixture_pieces(spark, small_dir)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert (
            piece.ids_crc32 == zlib.crc32(ids) and piece.offset + piece.length <= 2048
        )
        doc_offsets[piece.doc_id] += piece.length
        position += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_packs_single_queue_without_source_column_and_encodes_added_tokens(
    spark, path, encode
):
    texts = ["one<|endoftext|>two", "three"]
    docs = documents(spark, list(enumerate(texts))).drop("source")
    (window,) = assemble_windows(pack_mixture(docs, path, 1)).collect()
    assert np.frombuffer(window.input_ids, "<u4").tolist() == encode(texts[0]) + encode(
        texts[1]
    )
    assert window.cu_seqlens == [0, 4, 6]


def test_empty_input_returns_no_sequences(no_docs, path, out_dir):
    assert write_packed_matrices(no_docs, path, out_dir, 1).isEmpty()
    assert assemble_windows(pack_mixture(no_docs, path, 1)).isEmpty()


def test_rejects_shares_summing_above_one(no_docs, path):
    with pytest.raises(ValueError, match="at most 1"):
        pack_mixture(no_docs, path, 1, {"a": 0.7, "b": 0.7})
