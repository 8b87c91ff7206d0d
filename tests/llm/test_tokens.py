"""Tests that compare token counts and IDs with the reference tokenizer libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridrisk.llm import queries, sentence_pieces, words
from gridrisk.llm.byte_pairs import BytePairs
from gridrisk.llm.documents import resolve_tokenizer_path
from gridrisk.llm.token_counts import Automaton, count_tokens, read_word_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows
from tests.support import collect_sorted

EDGE_CASE_TEXT_STRATEGY = (
    st.text(" \n\t\x1c\x85\xa0\u2003▁.,'stheéß1漢😀", max_size=40) | st.text()
)
SPECIAL_TOKEN_TEXTS = [
    "one<|endoftext|>two",
    "<|endoftext|>" * 2,
    "a  <|endoftext|>  b <|endoftext|",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def merge_encoder(model_file):
    return sentence_pieces.MergeEncoder(model_file.read_bytes())


@pytest.fixture(scope="module")
def byte_pairs(spark):
    path = resolve_tokenizer_path(queries.BYTE_PAIR_FILE)
    vocabulary = BytePairs.read(spark, path, 1, added_tokens=True)
    return vocabulary.encoder(), Tokenizer.from_file(str(path))


def _greedy_count(word: str, pieces: set[str]) -> int:
    count, prefix = 0, ""
    while word:
        match_lengths = [
            n for n in range(1, len(word) + 1) if prefix + word[:n] in pieces
        ]
        if not match_lengths:
            return 0
        word, count, prefix = word[max(match_lengths) :], count + 1, "##"
    return count


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_automaton_count_equals_greedy_longest_match(pieces, word):
    assert Automaton.of(pieces).pieces_in(word) == _greedy_count(word, pieces)


def test_token_counts_match_word_piece_tokenizer(odd_docs, no_docs, model_file):
    pieces = read_word_pieces(model_file)
    vocabulary = {piece: n for n, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoded = (
        (doc_id, tokenizer.encode(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    )
    expected = [
        (doc_id, len(set(e.word_ids)), len(e.ids), e.ids.count(0))
        for doc_id, e in encoded
    ]
    assert collect_sorted(count_tokens(odd_docs, pieces)) == sorted(expected, key=repr)
    assert any(n_unknown for *_, n_unknown in expected)
    assert count_tokens(no_docs, pieces).isEmpty()


def test_word_piece_counts_query_matches_tokenizer(spark, small_dir, model_file):
    vocabulary = {
        piece: n for n, piece in enumerate(["[UNK]", *read_word_pieces(model_file)])
    }
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: len(tokenizer.encode(doc["text"]).ids) for doc in docs}
    actual = queries.word_piece_counts(spark, small_dir).collect()
    assert {doc_id: n_pieces for doc_id, _, n_pieces, _ in actual} == expected


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_merge_encoder_matches_sentencepiece(merge_encoder, library, texts):
    assert merge_encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_round_trip_matches_sentencepiece(
    odd_docs, no_docs, model_file, library
):
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library.decode(ids) if ids else "") for doc_id, ids in encoded
    ]
    actual = sentence_pieces.encode_and_decode(odd_docs, model_file)
    assert collect_sorted(actual) == sorted(expected, key=repr)
    assert collect_sorted(sentence_pieces.decode(actual, model_file)) == collect_sorted(
        actual.drop("ids")
    )
    assert sentence_pieces.encode_and_decode(no_docs, model_file).isEmpty()


def test_encoding_mismatch_raises_error(model_file):
    encoder = sentence_pieces.MergeEncoder(model_file.read_bytes())
    del encoder.costs[" the"]
    with pytest.raises(sentence_pieces.EncodingMismatchError):
        encoder(pa.array(["on the mat"]))


def test_digests_match_sentencepiece(spark, small_dir, library):
    def compute_digests(doc: dict) -> tuple:
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = map(
        compute_digests, pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    )
    assert collect_sorted(queries.sentence_piece_digests(spark, small_dir)) == sorted(
        expected, key=repr
    )


@settings(deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.sampled_from(EDGE_CASE_TEXTS + SPECIAL_TOKEN_TEXTS),
        min_size=1,
    )
)
def test_byte_pair_ids_match_tokenizers_library(byte_pairs, texts):
    encode, tokenizer = byte_pairs
    actual = encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_added_tokens_can_be_encoded_as_plain_text(spark):
    path = resolve_tokenizer_path(queries.BYTE_PAIR_FILE)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    actual = (
        BytePairs.read(spark, path, 1)
        .encoder()(pa.array(SPECIAL_TOKEN_TEXTS))
        .to_pylist()
    )
    expected = [[*tokenizer.encode(text).ids, 1] for text in SPECIAL_TOKEN_TEXTS]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == expected


@pytest.mark.parametrize("character", ["\n", "a"])
def test_encodes_over_one_million_repeated_characters(byte_pairs, character):
    (encode, tokenizer), text = byte_pairs, character * 1_100_000 + "x"
    actual = np.frombuffer(encode(pa.array([text]))[0].as_py(), "<u2")
    np.testing.assert_array_equal(actual[:-1], tokenizer.encode(text).ids)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not byte-level"):
        BytePairs.read(spark, resolve_tokenizer_path("word_bpe_49k.json"), 1)


def test_full_word_cache_stops_growing_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 3)
    cache = words.WordCache(lambda batch: map(str.upper, batch))
    assert cache(list("abcde")) + cache(list("aefg")) == list("ABCDEAEFG")
    assert len(cache.known) == 3
