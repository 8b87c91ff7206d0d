"""BagMinHash signatures of shingle multisets (based on Ertl, 2018), computed per batch of texts.

Each unit of a shingle's weight has a rate-1 Poisson process whose points are assigned to random
signature slots, and each slot keeps its earliest point. The probability that two bags match in a
slot is then exactly their weighted Jaccard similarity.

Rather than being simulated individually, units are grouped into the ranges (0, 1], (1, 2],
(2, 4], ..., each with a single process at the combined rate. A point selects a unit by bisecting
its range with one random bit per level, and is accepted if that unit is within the weight. Points
are generated in ascending order, so a process stops once it passes the signature's latest point.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridrisk.llm.words import concat_aranges, split_at_whitespace

# The increment and the two multipliers of the SplitMix64 generator.
STEP, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


class Bags(NamedTuple):
    """A batch of multisets. The sorted ``elements`` of bag ``i`` begin at offset ``starts[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.StringArray, ngram_size: int) -> "Bags":
        """Count lowercase word n-grams per text; a text shorter than one n-gram is one shingle."""
        words = split_at_whitespace(pc.utf8_lower(texts))
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(w.encode()) for w in words.distinct], np.uint64
        )
        word_counts = np.diff(words.starts)
        pad_offsets = np.arange(len(texts)) * ngram_size
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * ngram_size, np.uint64)
        padded[np.arange(len(words.codes)) + np.repeat(pad_offsets, word_counts)] = (
            hashes[words.codes]
        )
        ngram_hashes = padded[:-ngram_size]
        for shift in range(1, ngram_size):
            ngram_hashes = ngram_hashes * STEP + padded[shift : shift - ngram_size]
        counts = np.minimum(word_counts, np.maximum(word_counts - ngram_size + 1, 1))
        shingles = mix64(
            ngram_hashes[
                np.repeat(words.starts[:-1] + pad_offsets, counts)
                + concat_aranges(counts)
            ]
        )

        starts = np.concatenate([[0], np.cumsum(counts)])
        for start, end in pairwise(starts.tolist()):
            shingles[start:end].sort()
        is_run_start = np.append(shingles != np.roll(shingles, 1), True)
        is_run_start[starts] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, starts),
        )

    def totals(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.weights)])[self.starts])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per bag. Identical bags have identical digests."""
        pairs = np.c_[self.elements, self.weights.astype(np.uint64)].ravel()
        return [
            xxhash.xxh3_128_digest(pairs[2 * a : 2 * b])
            for a, b in pairwise(self.starts)
        ]

    def as_sets(self) -> pa.ListArray:
        """Expand each bag to one value per unit of weight, so overlap is a set intersection."""
        occurrence_idx = concat_aranges(self.weights).astype(np.uint64)
        units = np.repeat(self.elements, self.weights) + occurrence_idx * STEP
        return pa.ListArray.from_arrays(
            np.cumsum([0, *self.totals()]), units.view(np.int64)
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute each bag's signature: a 32-bit fingerprint of the earliest point in each slot."""
        num_ranges = np.frexp(self.weights - 1)[1].astype(np.int64) + 1
        level = concat_aranges(num_ranges).astype(np.uint64)
        bag_idx = np.repeat(
            np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), num_ranges
        )
        range_start = (np.uint64(1) << level) >> 1
        rate = np.maximum(range_start, 1)
        excess_weight = (
            np.repeat(self.weights, num_ranges).astype(np.uint64) - range_start
        )
        seed = mix64(np.repeat(self.elements, num_ranges) + level)
        last_arrival = np.zeros(len(level))

        min_points = np.full(
            (len(self.starts) - 1, num_slots), np.iinfo(np.uint64).max, np.uint64
        )
        num_draws = 0
        while len(seed):
            draw_idx = np.arange(
                num_draws, num_draws := max(2 * num_draws, 1), dtype=np.uint64
            )
            draw = mix64(seed + draw_idx[:, None] * STEP)
            arrivals = (
                last_arrival
                - np.cumsum(np.log(((draw >> 11) + 0.5) / 2**53), axis=0) / rate
            )
            # Positive floats sort like their bit patterns, so the arrival time and fingerprint can
            # be packed into one integer.
            time_bits = (
                arrivals.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            )
            random_bits = mix64(draw)
            accepted = (random_bits & (rate - 1)) < excess_weight
            slot = bag_idx * num_slots + (
                (random_bits >> 32) * np.uint64(num_slots) >> 32
            ).view(np.int64)
            np.minimum.at(
                min_points.ravel(),
                slot[accepted],
                (time_bits | draw & 0xFFFFFFFF)[accepted],
            )
            active = np.flatnonzero(time_bits[-1] <= min_points.max(axis=1)[bag_idx])
            bag_idx = bag_idx[active]
            rate = rate[active]
            excess_weight = excess_weight[active]
            seed = seed[active]
            last_arrival = arrivals[-1, active]
        return min_points & 0xFFFFFFFF


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH hash per signature and band from the band's index and slot values."""
    hashes = np.arange(num_bands, dtype=np.uint64)
    for slot_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        hashes = mix64(hashes * STEP + slot_values)
    return hashes.view(np.int64)
