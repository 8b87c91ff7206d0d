"""Byte-level BPE tokenization that outputs token ids as packed little-endian integers.

The vocabulary is loaded from a ``tokenizer.json`` and the ids match those of the tokenizers
library. Merges are delegated to tiktoken, which applies them about four times faster.
"""

import json
import re
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from gridrisk.llm.words import (
    WordCache,
    limit_arrow_batch_size,
    plain,
    split_losslessly,
)

# Split rules of the byte-level pre-tokenizer, which leaves the last whitespace character of a run
# for the next token. That rule is applied in a separate pass first, because its lookahead overflows
# tiktoken's stack on long runs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
LAST_WHITESPACE_BOUNDARY = re.compile(
    r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the regular token ranks from a ``tokenizer.json``, which must be plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or not expected.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(
            f"{path} is not byte-level BPE without normalizer and prefix space"
        )
    vocab = config["model"]["vocab"]
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    if np.any(np.diff([vocab[token] for token in merged_tokens]) <= 0):
        raise ValueError(
            f"{path} does not number its tokens in the order of their merges"
        )
    # Printable non-space Latin-1 characters map to their own byte; other bytes start at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def read_added_tokens(path: str | Path) -> dict[str, int]:
    """Read added tokens from a ``tokenizer.json``, longest first; only literal matching is allowed."""
    added = json.loads(Path(path).read_text(encoding="utf-8"))["added_tokens"]
    if any(
        token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(f"{path} has added tokens that depend on their surroundings")
    return {
        t["content"]: t["id"]
        for t in sorted(added, key=lambda token: -len(token["content"]))
    }


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the pre-tokenizer splits regardless of context."""
    prev1, prev2, prev3 = (np.roll(data, lag) for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with 0xC2 or with 0xE1 to 0xE3.
    after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return is_space & ~after_space | is_punctuation & after_letter


class BytePairs(NamedTuple):
    """A BPE vocabulary broadcast to executors, with the narrowest dtype that fits its token ids."""

    ranks: Broadcast
    added: dict[str, int]
    end_id: int
    dtype: np.dtype

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str | Path,
        eos_id: int,
        added_tokens: bool = False,
    ) -> "BytePairs":
        """Load and broadcast the vocabulary from a ``tokenizer.json``.

        With ``added_tokens``, strings such as ``<|endoftext|>`` are encoded as that token, as in
        the tokenizers library. Otherwise they are plain text, preventing special-token injection.
        """
        limit_arrow_batch_size(spark)
        ranks = read_ranks(path)
        added = read_added_tokens(path) if added_tokens else {}
        dtype = np.dtype(
            "<u2" if max(eos_id, *ranks.values(), *added.values()) < 2**16 else "<u4"
        )
        return cls(spark.sparkContext.broadcast(ranks), added, eos_id, dtype)

    def encoder(self):
        """Build a function that encodes each text and appends ``end_id``. Call inside a task."""
        encode = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        ).encode_ordinary
        typecode = self.dtype.char

        def encode_word(word: str) -> bytes:
            ids = array(typecode)
            for segment in LAST_WHITESPACE_BOUNDARY.split(word):
                ids.fromlist(encode(segment))
            return ids.tobytes()

        word_cache = WordCache(lambda words: map(encode_word, words))
        eos_bytes = array(typecode, [self.end_id]).tobytes()
        added_regex = re.compile(f"({'|'.join(map(re.escape, self.added))})")
        added_ids = pa.array(
            [array(typecode, [token]).tobytes() for token in self.added.values()]
        )

        def encode_ordinary(texts: pa.StringArray) -> pa.BinaryArray:
            words = split_losslessly(texts, _find_word_starts)
            return words.joined(word_cache(words.distinct), b"")

        def encode_with_added_tokens(texts: pa.StringArray) -> pa.BinaryArray:
            segments = pa.array(list(map(added_regex.split, texts.to_pylist())))
            matched_ids = added_ids.take(
                pc.index_in(segments.values, pa.array(list(self.added)))
            )
            ids = pc.coalesce(matched_ids, encode_ordinary(segments.values))
            return pc.binary_join(pa.ListArray.from_arrays(segments.offsets, ids), b"")

        def encode_batch(texts: pa.Array) -> pa.BinaryArray:
            texts = plain(texts)
            has_added_tokens = (
                self.added
                and pc.match_substring_regex(texts, added_regex.pattern).true_count
            )
            ids = (
                encode_with_added_tokens(texts)
                if has_added_tokens
                else encode_ordinary(texts)
            )
            return pc.binary_join_element_wise(ids, eos_bytes, b"")

        return encode_batch
