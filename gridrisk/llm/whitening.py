"""Embedding whitening using shifted CholeskyQR (Fukaya et al., 2020).

Forming the covariance matrix squares the condition number and loses low-variance directions.
Instead, the centred data X is QR-factorised without materialising Q. In each pass, tasks multiply
their rows by the inverses of the triangular factors computed so far and accumulate the Gram matrix
of the result, whose Cholesky factor becomes the next factor. While the Gram matrix is
ill-conditioned, a small diagonal shift prevents the factorisation from breaking down. The product R
of the factors has the same singular values and right singular vectors as X. Tasks emit only d x d
matrices, where d is the embedding dimension.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, size

from gridrisk.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    filter_finite_vectors,
    sum_over_batches,
)

log = logging.getLogger(__name__)

MACHINE_EPSILON = np.finfo(float).eps

# A direction of Q has converged once its Gram eigenvalue exceeds this fraction of the largest.
CONVERGENCE_THRESHOLD = 0.5

# Each shifted pass cuts the condition number by several digits, and doubles have only sixteen.
MAX_PASSES = 12


@dataclass(frozen=True)
class CenteringStats:
    """Count and element-wise sum of the training vectors."""

    n: int
    total: np.ndarray

    def removed_from(self, vectors: pa.ListArray) -> np.ndarray:
        """Subtract the mean, integer part first so that integer inputs lose no precision."""
        int_mean = np.rint(self.total / self.n)
        return (
            vectors_to_matrix(vectors, len(int_mean))
            - int_mean
            - (self.total - self.n * int_mean) / self.n
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted PCA whitening transform.

    ``axes`` holds one unit vector per row, sorted by descending ``variances`` (divisor n).
    """

    centre: CenteringStats
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Whiten the finite vectors that have the fitted dimension.

        Returns ``vec_id``, ``embedding`` and ``whitened``.
        """
        stats = self.centre
        scaled_axes = self.axes.T / np.sqrt(self.variances)
        projection_bc = embeddings.sparkSession.sparkContext.broadcast(scaled_axes)

        def whiten(vectors: pa.Array) -> pa.Array:
            return matrix_to_vectors(stats.removed_from(vectors) @ projection_bc.value)

        vectors = _filter_by_dimension(embeddings, len(stats.total))
        return vectors.withColumn(
            "whitened", arrow_udf(whiten, "ARRAY<DOUBLE>")("embedding")
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        dim = len(self.variances)

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            rows = np.c_[vectors_to_matrix(batch["whitened"], dim), np.ones(len(batch))]
            return rows.T @ rows

        sums = sum_over_batches(
            self.apply(embeddings).select("whitened"),
            compute_moments,
            (dim + 1, dim + 1),
        )
        means = sums[:-1] / max(sums[-1, -1], 1)
        covariance = means[:, :-1] - np.outer(means[:, -1], means[:, -1])
        return float(np.abs(covariance - np.eye(dim)).max(initial=0))


def divided(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper = rows`` for upper triangular ``upper`` by recursive block substitution."""
    mid = len(upper) // 2
    if not mid:
        return rows / upper
    left = divided(rows[:, :mid], upper[:mid, :mid])
    right = divided(rows[:, mid:] - left @ upper[:mid, mid:], upper[mid:, mid:])
    return np.hstack([left, right])


def _filter_by_dimension(embeddings: DataFrame, dim: int) -> DataFrame:
    return filter_finite_vectors(embeddings).filter(
        f"size(embedding) = {dim} AND {dim} > 0"
    )


def _compute_gram_matrix(
    vectors: DataFrame, stats: CenteringStats, factors: list[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after applying each factor's inverse in order."""
    factors_bc = vectors.sparkSession.sparkContext.broadcast(factors)

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        rows = reduce(divided, factors_bc.value, stats.removed_from(batch["embedding"]))
        return rows.T @ rows

    return sum_over_batches(vectors, compute_batch_gram, (len(stats.total),) * 2)


def _numerical_rank(r_factor: np.ndarray, stats: CenteringStats) -> int:
    """Count the singular values that exceed the rounding error tolerance of the input data."""
    singular_values = np.linalg.svdvals(r_factor)
    uncentred_norm = math.hypot(
        singular_values[0], np.linalg.norm(stats.total) / math.sqrt(stats.n)
    )
    return int(
        np.sum(
            singular_values
            > 8 * len(singular_values) * MACHINE_EPSILON * uncentred_norm
        )
    )


def compute_r_factor(
    gram_fn: Callable[[list[np.ndarray]], np.ndarray], stats: CenteringStats
) -> tuple[np.ndarray, int]:
    """Return the R factor of the centred rows and the number of passes used.

    ``gram_fn`` runs one pass, returning the Gram matrix for the factors computed so far.

    Q cannot be orthogonalised along a zero-variance direction. The shifts instead shrink R in that
    direction until it no longer contributes to the numerical rank.
    """
    dim, factors = len(stats.total), []
    r_factor = np.eye(dim)
    # The shift from the paper, adapted to assume that rounding errors grow as sqrt(n) over n rows.
    shift = 11 * (math.sqrt(stats.n) + dim + 1) * dim * MACHINE_EPSILON * np.eye(dim)
    for passes in range(1, MAX_PASSES + 1):
        gram = gram_fn(factors)
        if not gram.any():
            return np.zeros_like(gram), passes
        eigenvalues = np.linalg.eigvalsh(gram)
        n_converged = np.sum(eigenvalues > CONVERGENCE_THRESHOLD * eigenvalues[-1])
        shifted = gram if n_converged == dim else gram + shift * eigenvalues[-1]
        factors.append(np.linalg.cholesky(shifted, upper=True))
        r_factor = factors[-1] @ r_factor
        if n_converged >= _numerical_rank(r_factor, stats):
            return r_factor, passes
    raise ArithmeticError(f"the rows are not orthogonal after {MAX_PASSES} passes")


def fit_whitening(
    embeddings: DataFrame, components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the top ``components`` principal components (all by default).

    ``embeddings`` must have ``vec_id`` and ``embedding``. Vectors are excluded if they are null or
    empty, contain a null or non-finite element, or do not have the most common dimension (ties go
    to the larger one). Rows are not deduplicated and ids are ignored.

    Zero-variance directions cannot be whitened and are dropped, so there are fewer components than
    vectors, and none for an empty table. Each axis is signed so that its largest-magnitude element
    is positive. Components with equal variance get arbitrary orthogonal axes.
    """
    if components is not None and components < 1:
        raise ValueError(f"at least one component is needed, not {components}")
    dim_counts = (
        filter_finite_vectors(embeddings)
        .groupBy(size("embedding").alias("width"))
        .count()
    )
    most_common = (
        dim_counts.filter("width > 0").orderBy(desc("count"), desc("width")).first()
    )
    if most_common is None:
        return WhiteningModel(
            CenteringStats(0, np.zeros(0)), np.zeros((0, 0)), np.zeros(0), 0.0, 0
        )
    dim, n = most_common
    vectors = _filter_by_dimension(embeddings, dim).select("embedding")

    def sum_columns(batch: pa.RecordBatch) -> np.ndarray:
        # NumPy uses pairwise summation along contiguous memory, so rounding error does not give a
        # constant column spurious variance.
        return np.asfortranarray(vectors_to_matrix(batch["embedding"], dim), float).sum(
            axis=0
        )

    stats = CenteringStats(n, sum_over_batches(vectors, sum_columns, (dim,)))
    r_factor, passes = compute_r_factor(
        lambda factors: _compute_gram_matrix(vectors, stats, factors), stats
    )
    _, singular_values, axes = np.linalg.svd(r_factor)
    n_components = min(_numerical_rank(r_factor, stats), components or dim)
    axes *= np.sign(axes[np.arange(dim), np.abs(axes).argmax(axis=1)])[:, None]
    variances = singular_values**2 / n
    log.info("%d components of %d vectors took %d Gram passes", n_components, n, passes)
    return WhiteningModel(
        stats,
        axes[:n_components],
        variances[:n_components],
        float(variances.sum()),
        passes,
    )
