"""Additive ensembles of full binary trees: stored as a table, scored and explained with Arrow."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr

from gridrisk.functions.sql import double_literal, text_literal
from gridrisk.models.encoding import term_value_sql
from gridrisk.schemas import TREE_MODEL_SCHEMA
from gridrisk.session import create_local_df


@dataclass(frozen=True)
class Tree:
    """A full binary tree stored in level order.

    From node ``i`` a row goes to ``2i + 1`` if its value of feature ``features[i]`` is below
    ``thresholds[i]``, else to ``2i + 2``. ``covers`` is the weight of each leaf's training rows.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    covers: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.features).bit_length()

    def leaf_of(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given ``values[feature, row]``."""
        num_rows = values.shape[1]
        row_indices = np.arange(num_rows)
        node = np.zeros(num_rows, np.intp)
        for _ in range(self.depth):
            split_values = values.take(
                (self.features * num_rows).take(node) + row_indices
            )
            node = 2 * node + 1 + (split_values >= self.thresholds.take(node))
        return node - len(self.features)

    def add_shapley_values(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Add this tree's exact Shapley values to ``totals[feature, row]`` in place.

        A leaf contributes its value times one factor per feature on its path: whether the row
        satisfies that feature's splits if the feature is known, else the cover fraction that does.
        For such a product the Shapley value is the integral of a low-degree polynomial
        (Owen, 1972), which Gauss-Legendre quadrature gives exactly with a few points. It is
        computed once per bitmask of satisfied splits.
        """
        points, weights = np.polynomial.legendre.leggauss(self.depth // 2 + 1)
        goes_right = values[self.features] >= self.thresholds[:, None]
        for leaf in np.flatnonzero(self.covers):
            on_path, cover_fractions, node, child_covers = {}, {}, 0, self.covers
            for level in reversed(range(self.depth)):
                branch = leaf >> level & 1
                feature = self.features[node]
                parent_covers = child_covers
                child_covers = child_covers.reshape(2, -1)[branch]
                on_path[feature] = on_path.get(feature, True) & (
                    goes_right[node] == branch
                )
                cover_fractions[feature] = (
                    cover_fractions.get(feature, 1.0)
                    * child_covers.sum()
                    / parent_covers.sum()
                )
                node = 2 * node + 1 + branch
            fractions = np.array(list(cover_fractions.values()))
            deltas = (
                np.arange(2 ** len(fractions))[:, None] >> np.arange(len(fractions)) & 1
            ) - fractions
            factors = fractions + deltas * (points[:, None, None] + 1) / 2
            bitmask = sum(
                satisfied << bit for bit, satisfied in enumerate(on_path.values())
            )
            for bit, feature in enumerate(on_path):
                integral = weights / 2 @ np.delete(factors, bit, axis=2).prod(axis=2)
                totals[feature] += (self.leaves[leaf] * deltas[:, bit] * integral)[
                    bitmask
                ]


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees over the unscaled values of ``terms``; the prediction is the sum of leaf values."""

    terms: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_frame(cls, trees_df: DataFrame) -> "TreeEnsemble":
        """Load a saved model from rows of ``(tree_id, features, thresholds, leaves, covers)``."""
        rows = sorted(trees_df.select(*TREE_MODEL_SCHEMA.names).collect())
        terms = sorted({term for row in rows for term in row.features})
        trees = (
            Tree(
                np.array([terms.index(term) for term in features], np.intp),
                *map(np.array, rest),
            )
            for _, features, *rest in rows
        )
        return cls(tuple(terms), tuple(trees))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                tree_id,
                [self.terms[feature] for feature in tree.features],
                tree.thresholds.tolist(),
                tree.leaves.tolist(),
                np.ceil(tree.covers).astype(int).tolist(),
            )
            for tree_id, tree in enumerate(self.trees)
        ]
        return create_local_df(spark, rows, TREE_MODEL_SCHEMA)

    @property
    def base(self) -> float:
        """The mean prediction over the training rows."""
        return float(
            sum(np.average(tree.leaves, weights=tree.covers) for tree in self.trees)
        )

    def value(self) -> Column:
        """Return the prediction for a feature row, which must have no missing inputs."""

        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(self._predict(_columns_to_matrix(columns)))

        return arrow_udf(predict, "double")(*self._inputs())

    def contributions(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return exact Shapley values as ``(*key, feature, value, contribution, base, predicted)``."""

        def explain(*columns: pa.Array) -> pa.Array:
            values = _columns_to_matrix(columns)
            totals = np.zeros_like(values)
            for tree in self.trees:
                tree.add_shapley_values(values, totals)
            offsets = np.arange(0, totals.size + 1, len(totals), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, totals.T.ravel())

        explained_df = df.select(
            *key,
            array(*self._inputs()).alias("inputs"),
            arrow_udf(explain, "array<double>")(*self._inputs()).alias("shares"),
            self.value().alias("predicted"),
        )
        term_structs = (
            f"struct({text_literal(term)} AS feature, inputs[{i}] value, shares[{i}] contribution)"
            for i, term in enumerate(self.terms)
        )
        return explained_df.selectExpr(
            *key,
            f"inline(array({', '.join(term_structs)}))",
            f"{double_literal(self.base)} AS base",
            "predicted",
        )

    def _inputs(self) -> list[Column]:
        return [expr(term_value_sql(term)) for term in self.terms]

    def _predict(self, values: np.ndarray) -> np.ndarray:
        leaf_values = (tree.leaves[tree.leaf_of(values)] for tree in self.trees)
        return sum(leaf_values, np.zeros(values.shape[1]))


def _columns_to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
