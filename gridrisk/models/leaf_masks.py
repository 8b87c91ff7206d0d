"""Leaf bitmask encoding of a random forest, for scoring many feature mixes of the same two rows.

Each input value maps to a bitmask of the leaves it can reach in a tree, and the intersection of a
row's masks identifies its leaf. Each step of a permutation walk swaps in one more feature, so it
costs two bitwise ANDs per tree instead of a traversal, and the mixed rows are never materialised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridrisk.models.shapley import Walks
from gridrisk.models.trees import Tree
from gridrisk.session import create_local_df

WORD_BITS = 64
MAX_LEAVES = 512

# Sized so that the masks for one batch fit in the CPU cache.
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class LeafMasks:
    """Sorted ``thresholds`` per input, plus ``masks[input, word, bin]`` and ``leaves`` per tree.

    Each leaf value is that tree's contribution to the forest's predicted probability.
    """

    thresholds: list[np.ndarray]
    masks: list[np.ndarray]
    leaves: list[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[Tree], n_inputs: int) -> "LeafMasks":
        if any(len(tree.leaves) > MAX_LEAVES for tree in trees):
            raise ValueError(f"a tree may have at most {MAX_LEAVES} leaves")
        splits_by_input = (
            [tree.thresholds[tree.features == i] for tree in trees]
            for i in range(n_inputs)
        )
        thresholds = [np.unique(np.concatenate(splits)) for splits in splits_by_input]
        lower_bounds = np.full((n_inputs, max(map(len, thresholds)) + 1), -np.inf)
        for input_bounds, splits in zip(lower_bounds, thresholds):
            input_bounds[1 : len(splits) + 1] = splits

        def build_masks(tree: Tree) -> np.ndarray:
            reachable = np.ones((1, *lower_bounds.shape), bool)
            for level in range(tree.depth):
                child = np.arange(2 ** (level + 1))
                parent = child // 2 + 2**level - 1
                reachable = reachable.repeat(2, axis=0)
                goes_right = (
                    lower_bounds[tree.features[parent]] >= tree.thresholds[parent, None]
                )
                reachable[child, tree.features[parent]] &= (
                    goes_right == child[:, None] % 2
                )
            bits = np.pad(reachable, [(0, -len(reachable) % WORD_BITS), (0, 0), (0, 0)])
            packed_bits = np.packbits(
                bits.transpose(1, 2, 0), axis=-1, bitorder="little"
            )
            return (
                np.ascontiguousarray(packed_bits).view("<i8").transpose(0, 2, 1).copy()
            )

        return cls(
            thresholds, list(map(build_masks, trees)), [tree.leaves for tree in trees]
        )

    def step_scores(
        self, values: np.ndarray, baselines: np.ndarray, permutations: np.ndarray
    ) -> np.ndarray:
        """Return ``score[walk, step, row]`` for ``values[row, input]``, ``baselines[walk, input]``.

        Each feature in ``permutations`` maps to one input, except the last feature, which groups
        all remaining inputs.
        """
        n_walks, n_features = permutations.shape
        row_bins = self._bins(values)
        baseline_bins = self._bins(baselines)
        scores = np.zeros((n_walks, n_features - 1, len(values)))
        for masks, leaves in zip(self.masks, self.leaves):
            row_masks = _lookup_leaf_masks(masks, row_bins, n_features)
            baseline_masks = _lookup_leaf_masks(masks, baseline_bins, n_features)
            permuted_masks = np.array(baseline_masks)[
                permutations, :, np.arange(n_walks)[:, None]
            ]
            suffix_masks = np.bitwise_and.accumulate(permuted_masks[:, :0:-1], axis=1)[
                :, ::-1, :, None
            ]
            # Exactly one bit remains set. After casting to double and scaling, the low bits of the
            # exponent give the leaf index.
            scales = 2.0 ** (WORD_BITS * np.arange(masks.shape[1]) + 1)
            for permutation, walk_suffixes, walk_scores in zip(
                permutations.tolist(), suffix_masks, scores
            ):
                prefix_mask = -1
                for feature, suffix_mask, step_score in zip(
                    permutation, walk_suffixes, walk_scores
                ):
                    prefix_mask = prefix_mask & row_masks[feature]
                    leaf_bit = scales @ (prefix_mask & suffix_mask).astype(float)
                    step_score += leaves.take(
                        leaf_bit.view(np.int64) >> 52 & MAX_LEAVES - 1
                    )
        return scores

    def _bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [
            splits.searchsorted(x, "right")
            for splits, x in zip(self.thresholds, values.T)
        ]


def _lookup_leaf_masks(
    masks: np.ndarray, bins: Sequence[np.ndarray], n_features: int
) -> list[np.ndarray]:
    """Return, for each feature, the ``mask[word, row]`` of leaves reachable given a row's value."""
    input_masks = [
        mask.take(input_bins, axis=1) for mask, input_bins in zip(masks, bins)
    ]
    return [
        *input_masks[: n_features - 1],
        np.bitwise_and.reduce(input_masks[n_features - 1 :]),
    ]


def with_forest_gains(
    forest: PipelineModel, walks: Walks, rows: DataFrame
) -> DataFrame:
    """Add ``gains`` as ``Walks.with_gains`` does, for a pipeline that ends in a ``ForestStage``.

    The features of ``walks`` must match the pipeline's: numeric features in order, then land use.
    """
    encode = PipelineModel(forest.stages[:-1]).transform
    features_col = vector_to_array("features")
    baselines = encode(
        create_local_df(rows.sparkSession, walks.starts, rows.schema)
    ).select(features_col)
    baselines, permutations = (
        np.array([values for (values,) in baselines.collect()]),
        walks.orders,
    )
    masks = LeafMasks.of(forest.stages[-1].trees(), baselines.shape[1])

    def compute_chunk_gains(values: np.ndarray) -> np.ndarray:
        gains = np.zeros((permutations.shape[1], len(values)))
        for permutation, scores in zip(
            permutations, masks.step_scores(values, baselines, permutations)
        ):
            gains[permutation[:-1]] += scores
            gains[permutation[1:]] -= scores
        return gains.T

    def compute_gains(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(-1, baselines.shape[1])
        chunks = np.array_split(values, len(values) // ROWS_PER_BATCH + 1)
        gains = np.concatenate(list(map(compute_chunk_gains, chunks)))
        offsets = np.arange(0, gains.size + 1, gains.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, gains.ravel())

    gains_col = arrow_udf(compute_gains, "array<double>")(features_col)
    return encode(rows).select(*rows.columns, gains_col.alias("gains"))
