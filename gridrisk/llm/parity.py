"""Shingle sets and their parity sketches, computed one batch of texts at a time.

Each shingle flips one bit of its set's sketch. Shingles shared by two sets flip the same bits, so
the Hamming distance between two sketches is at most the size of the sets' symmetric difference. If
that size is at most ``k`` and the sketches are split into blocks, then any ``k + 1`` blocks of one
sketch include at least one that matches the other sketch.

Sketches come in two widths. The sparse sketches used for joining have blocks wide enough that
unrelated sets rarely collide, even among billions of sets; only one join key per block is
materialized. For comparing a given pair of sets, a dense sketch of a few bits per shingle suffices.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridrisk.llm.bagminhash import STEP, mix64
from gridrisk.llm.words import Words, concat_aranges

DENSE_BITS_PER_SHINGLE = 8


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes, where set ``i`` is ``elements[starts[i]:starts[i + 1]]``."""

    elements: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.StringArray, width: int) -> "Sets":
        """Build the set of distinct ``width``-word shingles for each text.

        A shorter text yields one shingle and a blank text yields none. Only ASCII letters are
        lowercased, and words are split only on ASCII whitespace.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = Words.of(
            tokens.flatten().filter(is_nonempty),
            _lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
        )
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(w.encode()) for w in words.distinct], np.uint64
        )
        lengths = np.diff(words.starts)
        # Append zeros to each text to pad short ones and keep shingles from spanning two texts.
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.starts[1:], width), 0
        )
        rolling_hashes = padded
        for shift in range(1, width):
            rolling_hashes = rolling_hashes * STEP + np.roll(padded, -shift)
        counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
        hashes = mix64(
            rolling_hashes[
                _concat_ranges(_lengths_to_offsets(lengths + width)[:-1], counts)
            ]
        ).view(np.int64)
        starts = _lengths_to_offsets(counts)
        for start, end in pairwise(starts.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[starts[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            _lengths_to_offsets(is_first_occurrence)[starts],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Sets":
        return cls(
            lists.flatten().to_numpy(),
            _lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.starts, self.elements)

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.elements[_concat_ranges(self.starts[indices], sizes)],
            _lengths_to_offsets(sizes),
        )

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit content hash of each set, or null for an empty set."""
        bounds = pairwise(self.starts.tolist())
        digests = [
            xxhash.xxh3_128_digest(self.elements[a:b]) if a < b else None
            for a, b in bounds
        ]
        return pa.array(digests, pa.binary())

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``probe`` with each candidate; none may be empty."""
        probe_elements = self.elements[self.starts[probe] : self.starts[probe + 1]]
        candidate_sets = self.take(candidates)
        is_shared = (
            probe_elements.take(
                probe_elements.searchsorted(candidate_sets.elements), mode="clip"
            )
            == candidate_sets.elements
        )
        return np.add.reduceat(is_shared, candidate_sets.starts[:-1], dtype=np.int64)

    def dense_sketches(self) -> np.ndarray:
        """Return one row of 64-bit words per set, with the width scaled to the mean set size."""
        n_words = int(DENSE_BITS_PER_SHINGLE * self.sizes.mean()) // 64 + 1
        sketches = np.zeros((len(self.sizes), n_words), np.uint64)
        hashes = self.elements.view("u8")
        row_idx = np.repeat(np.arange(len(sketches)), self.sizes)
        flat_idx = row_idx * n_words + ((hashes >> 6) % n_words).view(np.int64)
        np.bitwise_xor.at(sketches.ravel(), flat_idx, np.uint64(1) << (hashes & 63))
        return sketches


@dataclass(frozen=True)
class PigeonholeScheme:
    """Blocking scheme in which any two sets with Jaccard similarity >= ``threshold`` share a key.

    Size band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``. A pair is matched in the band of its
    smaller set, so each set is also sketched for the lower bands in which it may have matches. A
    block has ``2 ** block_bits`` bits; narrower blocks require more comparisons but cause no false
    negatives.
    """

    threshold: Fraction
    block_bits: int = 48

    def slack(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return a similar pair's maximum symmetric difference, given its smaller set's size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_sizes * (denominator - numerator) // numerator

    def tolerated(self, size_sums: np.ndarray) -> np.ndarray:
        """Return a similar pair's maximum symmetric difference, given the sum of both set sizes.

        A pair is similar if and only if it is within this bound.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def sketches(self, sets: Sets) -> pa.ListArray:
        """Return the ``slack`` and block keys (``blocks``) per set and band, own band first.

        Each sketch has more than ``slack`` keys. Two similar sets share at least one key, and each
        has at most ``slack`` keys that the other lacks. An empty set has no bands.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = _size_band(sets.sizes)
        min_band = _size_band(-(-sets.sizes * numerator // denominator))
        n_bands = np.where(sets.sizes > 0, own_band - min_band + 1, 0)
        set_idx = np.repeat(np.arange(len(own_band)), n_bands)
        band_max_size = 1 << (own_band[set_idx] - concat_aranges(n_bands))
        slack = self.slack(np.minimum(sets.sizes[set_idx], band_max_size))
        blocks = self._block_keys(sets.take(set_idx), band_max_size, slack)
        entries = pa.StructArray.from_arrays([slack, blocks], ["slack", "blocks"])
        return pa.ListArray.from_arrays(_lengths_to_offsets(n_bands), entries)

    def _block_keys(
        self, sets: Sets, band_max_size: np.ndarray, slack: np.ndarray
    ) -> pa.ListArray:
        # Extra blocks let a set skip its empty blocks and those that contain only boilerplate.
        n_blocks = 3 * self.slack(band_max_size) // 2 + 8
        starts = _lengths_to_offsets(n_blocks)
        hashes = sets.elements.view(np.uint64)
        block_idx = (mix64(hashes) >> 32).view(np.int64) * np.repeat(
            n_blocks, sets.sizes
        ) >> 32
        # A block's hash is the XOR of its set bits' hashes, so flipping a bit twice cancels out.
        bit_hashes = mix64((hashes & np.uint64(2**self.block_bits - 1)) + STEP)
        block_hashes = np.zeros(starts[-1], np.uint64)
        np.bitwise_xor.at(
            block_hashes, np.repeat(starts[:-1], sets.sizes) + block_idx, bit_hashes
        )

        # Most sets share empty blocks, so emit keys for only the first few, and only when needed.
        is_empty = block_hashes == 0
        cumulative_empty = _lengths_to_offsets(is_empty)
        n_empty_needed = slack + 1 - (n_blocks - np.diff(cumulative_empty[starts]))
        emit_mask = ~is_empty | (
            cumulative_empty[1:]
            <= np.repeat(cumulative_empty[starts[:-1]] + n_empty_needed, n_blocks)
        )
        position_salts = np.repeat(
            mix64(band_max_size.view(np.uint64)), n_blocks
        ) + concat_aranges(n_blocks).view("u8")
        keys = mix64(block_hashes[emit_mask] + position_salts[emit_mask] * STEP)
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(emit_mask)[starts], keys.view(np.int64)
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + concat_aranges(lengths)
