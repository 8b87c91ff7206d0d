"""SentencePiece encoding and decoding for BPE vocabularies.

The encoder keeps a priority queue of adjacent symbol pairs that form a piece, ordered by best score
and then leftmost position, and merges until the queue is empty. No merge can span two bytes that
are never adjacent in any piece, so texts are first split at those boundaries and each distinct
segment in a batch is encoded only once.
"""

from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import batched, count
from operator import neg
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridrisk.llm.words import WordCache, split_losslessly, make_text_udf, unpack_binary

WORD_BOUNDARY_MARKER = "▁"
PRIVATE_USE_START = 0xE000
SEGMENTS_PER_CHECK = 128


class EncodingMismatchError(ValueError):
    """Raised when sentencepiece encodes a segment differently, indicating an unsupported model."""


class MergeEncoder:
    """Encoder for a BPE model with byte fallback. Uses a space as the word boundary marker."""

    def __init__(self, model_proto: bytes):
        processor = self.library = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        piece_ids = list(range(processor.get_piece_size()))
        predicates = (processor.is_byte, processor.is_control, processor.is_unknown)
        special_masks = [predicate(piece_ids) for predicate in predicates]
        piece_ids = np.flatnonzero(~np.any(special_masks, axis=0)).tolist()
        pieces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ")
            for piece in processor.id_to_piece(piece_ids)
        ]
        self.ids = dict(zip(pieces, piece_ids, strict=True))
        self.costs = dict(
            zip(pieces, map(neg, processor.get_score(piece_ids)), strict=True)
        )
        self.byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        self.fence = next(
            char for char in map(chr, count(PRIVATE_USE_START)) if char not in self.ids
        )
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in pieces), np.uint8
        )
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.may_cut[:, 0x80:0xC0] = False
        self.remembered = WordCache(self._encode_segments)

    def merged(self, segment: str) -> list[str]:
        """Apply all BPE merges to ``segment`` and return the resulting symbols."""
        costs, symbols = self.costs, [*segment, ""]
        previous = list(range(-1, len(segment)))
        pairs = ((segment[pos : pos + 2], pos) for pos in range(len(segment) - 1))
        heap = [(costs[pair], pos, pair) for pair, pos in pairs if pair in costs]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = left + len(symbols[left])
            end = left + len(pair)
            if right >= end or right + len(symbols[right]) != end:
                continue  # Stale entry: one of the two symbols has already been merged.
            symbols[left], symbols[right], previous[end] = pair, "", left
            if left and (candidate := symbols[previous[left]] + pair) in costs:
                heappush(heap, (costs[candidate], previous[left], candidate))
            if symbols[end] and (candidate := pair + symbols[end]) in costs:
                heappush(heap, (costs[candidate], left, candidate))
        return list(filter(None, symbols))

    def _segment_ids(self, segment: str) -> list[int]:
        ids = []
        for symbol in self.merged(segment):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
        return ids

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        for batch in batched(segments, SEGMENTS_PER_CHECK):
            encoded = list(map(self._segment_ids, batch))
            self._check(batch, encoded)
            yield from (array("i", ids).tobytes() for ids in encoded)

    def _check(self, segments: Sequence[str], encoded: list[list[int]]) -> None:
        """Validate against sentencepiece, joining segments with a separator that never merges."""
        expected = list(self.library.encode(self.fence))
        separator_ids = self._segment_ids(self.fence)
        for ids in encoded:
            expected += ids + separator_ids
        if self.library.encode(self.fence.join(["", *segments, ""])) != expected:
            raise EncodingMismatchError(
                "the model is not a BPE model with byte fallback"
            )

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        normalized = [self.library.normalize(text) for text in texts.to_pylist()]
        segments = split_losslessly(
            pa.array(
                [text.replace(WORD_BOUNDARY_MARKER, " ") for text in normalized],
                pa.string(),
            ),
            lambda data: self.may_cut[np.roll(data, 1), data],
        )
        ids, offsets = unpack_binary(
            segments.joined(self.remembered(segments.distinct), b""), np.int32
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _decoded(
    processor: sentencepiece.SentencePieceProcessor, id_lists: pa.Array
) -> pa.StringArray:
    rows = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in id_lists
    )
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


def encode_and_decode(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id``, the token ``ids`` and the ``decoded`` text per row, without a shuffle.

    No BOS or EOS tokens are added. Null and empty texts yield no IDs and an empty string, and
    duplicate rows are preserved. Every segment is validated against the sentencepiece library, so
    a mismatch fails the job with ``EncodingMismatchError`` instead of producing incorrect IDs.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def make_round_trip():
        encoder = MergeEncoder(model_broadcast.value)

        def round_trip(texts: pa.StringArray) -> pa.StructArray:
            ids = encoder(texts)
            decoded = _decoded(encoder.library, ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return round_trip

    round_trip_udf = make_text_udf(
        docs.sparkSession, make_round_trip, "ids ARRAY<INT>, decoded STRING"
    )
    return docs.select("doc_id", round_trip_udf("text").alias("both")).select(
        "doc_id", "both.*"
    )


def decode(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids``, ignoring nulls, and return ``doc_id`` and ``text``."""
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_broadcast.value
        )
        return (_decoded(processor, id_lists) for id_lists in batches)

    return encoded_df.select(
        "doc_id", arrow_udf(decode_batches, "STRING")("ids").alias("text")
    )
