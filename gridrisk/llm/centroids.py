"""Exact k-means on integer vectors, with norm-of-sum bounds (Newling and Fleuret, 2016).

A scan compares a vector with all centroids and stores the distances to the nearest two, along with
the round number. The centroids of every round are retained, so later rounds can loosen these two
bounds by each centroid's net drift since that round. The drift never exceeds the sum of the
per-round movements, and the stored bounds need no update. Vectors whose bounds still guarantee
their assignment are skipped by a filter in the JVM. Only the rest are rescanned and rewritten, and
only those that change cluster contribute to the centroid update. Vectors are never shuffled.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, expr, lit, size

from gridrisk.functions.sql import array_literal
from gridrisk.llm.scratch import ScratchSpace, stored
from gridrisk.llm.vectors import (
    vectors_to_matrix,
    filter_finite_vectors,
    sum_over_batches,
)

log = logging.getLogger(__name__)

# Bounds are rounded square roots. Require this relative margin so that ties are always rescanned.
BOUND_TOLERANCE = 1e-9

MAX_DISTANCES_PER_BATCH = 1 << 20

# Maximum number of per-round scan tables before they are compacted into one.
MAX_TABLES = 8

NO_CLUSTER = -1
_SCAN_SCHEMA = "cluster INT, nearest DOUBLE, runner_up DOUBLE"


@dataclass(frozen=True)
class ClusteringResult:
    """Result of a k-means run.

    ``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` to the cluster's centroid.
    ``scanned`` holds the number of vectors compared with all centroids in each assignment step.
    """

    centroids: np.ndarray
    members: DataFrame
    scanned: tuple[int, ...]

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster."""
        inertia_by_cluster = dict(
            self.members.groupBy("cluster").sum("distance").collect()
        )
        return [
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        ]


def _select_exact_dtype(vectors: np.ndarray, centroids: np.ndarray) -> type:
    """Return the fastest dtype that represents the squared distances of these integers exactly."""
    max_diff = sum(
        np.abs(matrix, dtype=float).max(initial=0) for matrix in (vectors, centroids)
    )
    max_sq_dist = centroids.shape[1] * max_diff**2
    if max_sq_dist >= 2**63:
        raise OverflowError(
            "squared distances may exceed 64 bits; quantise more coarsely"
        )
    return np.float64 if max_sq_dist < 2**53 else np.int64


def find_two_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest centroid (first on ties) and its two smallest distances."""
    dtype = _select_exact_dtype(vectors, centroids)
    centroids, results = centroids.astype(dtype), []
    for chunk in np.array_split(
        vectors, len(vectors) * len(centroids) // MAX_DISTANCES_PER_BATCH + 1
    ):
        chunk = chunk.astype(dtype)
        sq_dists = (
            (chunk**2).sum(axis=1)[:, None]
            - 2 * chunk @ centroids.T
            + (centroids**2).sum(1)
        )
        cluster = sq_dists.argmin(axis=1)
        nearest = sq_dists.min(axis=1)
        others = np.where(
            np.arange(len(centroids)) == cluster[:, None], np.inf, sq_dists
        )
        results.append(
            (cluster.astype(np.int32), np.sqrt(nearest), np.sqrt(others.min(axis=1)))
        )
    return tuple(map(np.concatenate, zip(*results)))


def compute_drift_bounds(history: Sequence[np.ndarray]) -> np.ndarray:
    """Bound how much a vector's margin to the runner-up can have shrunk, per past round and cluster.

    The bound is the drift of its own centroid since that round plus the largest drift of any other.
    """
    drift = np.array(
        [np.linalg.norm(history[-1] - earlier, axis=1) for earlier in history[:-1]]
    )
    second_largest, largest = np.sort(np.pad(drift, [(0, 0), (1, 0)]))[:, -2:].T[
        :, :, None
    ]
    return drift + np.where(drift == largest, second_largest, largest)


def _is_assignment_stable(history: Sequence[np.ndarray]) -> Column:
    """Return a predicate for rows whose bounds guarantee that their cluster is still the nearest."""
    drift_bounds = array_literal(
        compute_drift_bounds(history).ravel().tolist(), "DOUBLE"
    )
    row_drift = f"{drift_bounds}[scanned_in * {len(history[-1])} + cluster]"
    return expr(f"(nearest + {row_drift}) * {1 + BOUND_TOLERANCE}D < runner_up")


def _reassign_clusters(df: DataFrame, history: Sequence[np.ndarray]) -> DataFrame:
    """Recompute each row's bounds and ``cluster``, keeping the previous cluster as ``former``."""
    centroids = df.sparkSession.sparkContext.broadcast(history[-1])

    def scan(vectors: pa.Array) -> pa.Array:
        result = find_two_nearest_centroids(
            vectors_to_matrix(vectors, centroids.value.shape[1]), centroids.value
        )
        return pa.StructArray.from_arrays(result, ["cluster", "nearest", "runner_up"])

    return df.withColumn("scan", arrow_udf(scan, _SCAN_SCHEMA)("embedding")).selectExpr(
        "vec_id",
        "embedding",
        "cluster AS former",
        "scan.*",
        f"{len(history) - 1} AS scanned_in",
    )


def _compute_cluster_deltas(
    scanned_df: DataFrame, clusters: int, width: int
) -> np.ndarray:
    """Return the change to each cluster's sums and size (last column) from newly scanned rows."""

    def compute_batch_deltas(batch: pa.RecordBatch) -> np.ndarray:
        values = np.c_[
            vectors_to_matrix(batch["embedding"], width), np.ones(len(batch), np.int64)
        ]
        deltas = np.zeros((clusters + 1, width + 1), np.int64)
        np.add.at(deltas, batch["cluster"].to_numpy(), values)
        np.subtract.at(deltas, batch["former"].to_numpy(), values)
        return deltas[:NO_CLUSTER]

    reassigned_df = scanned_df.filter("cluster != former").select(
        "embedding", "cluster", "former"
    )
    return sum_over_batches(
        reassigned_df, compute_batch_deltas, (clusters, width + 1), np.int64
    )


class _BoundsStore:
    """Stores vectors and the bounds from their latest scan as tables in the shared scratch space.

    A rescanned row leaves a stale copy in its old table, excluded by the stability filter that it
    failed. Once stale rows would reach half the vector count, the current rows are compacted into
    one table and the old tables are deleted.
    """

    def __init__(
        self, vectors: DataFrame, initial_centroids: np.ndarray, scratch: ScratchSpace
    ):
        self._scratch = scratch
        self._tables = scratch.enter_context(ScratchSpace())
        unassigned_df = vectors.withColumn("cluster", lit(NO_CLUSTER))
        self.rows = self.newest = self._tables.table(
            _reassign_clusters(unassigned_df, [initial_centroids])
        )
        self.scanned = [self.rows.count()]
        self._hidden: list[int] = []

    def assign(self, history: Sequence[np.ndarray]) -> None:
        """Assign rows to the nearest of the latest centroids; ``newest`` holds those rescanned."""
        is_stable = _is_assignment_stable(history)
        stable_df = self.rows.filter(is_stable)
        unstable_df = self.rows.filter(~is_stable)
        self.scanned.append(unstable_df.count())
        self._hidden.append(self.scanned[-1])
        if 2 * sum(self._hidden) < self.scanned[0] and len(self._hidden) < MAX_TABLES:
            self.newest = self._tables.table(_reassign_clusters(unstable_df, history))
            self.rows = stable_df.union(self.newest)
            return
        with self._tables:
            self._tables, self._hidden = self._scratch.enter_context(ScratchSpace()), []
            self.rows = self._tables.table(
                stable_df.union(_reassign_clusters(unstable_df, history))
            )
        self.newest = self.rows.filter(col("scanned_in") == len(history) - 1)


def _init_centroids(
    vectors: DataFrame, clusters: int, width: int, seed: int
) -> np.ndarray:
    sort_key = expr(f"sha2('{seed}:' || vec_id, 256)")
    sorted_df = vectors.withColumn("ticket", sort_key).orderBy(
        asc_nulls_last("ticket"), "embedding"
    )
    return np.array(
        [row.embedding for row in sorted_df.take(clusters)], np.int64
    ).reshape(-1, width)


def _with_distances(df: DataFrame, final_centroids: np.ndarray) -> DataFrame:
    centroids = df.sparkSession.sparkContext.broadcast(final_centroids)

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assigned = centroids.value[batch["cluster"].to_numpy()]
            sq_dists = (
                (vectors_to_matrix(batch["embedding"], assigned.shape[1]) - assigned)
                ** 2
            ).sum(axis=1)
            yield batch.drop_columns("embedding").append_column(
                "distance", pa.array(sq_dists)
            )

    schema = df.selectExpr("vec_id", "cluster", "0L AS distance").schema
    return df.select("vec_id", "cluster", "embedding").mapInArrow(
        compute_distances, schema
    )


def cluster_vectors(
    embeddings: DataFrame, width: int, clusters: int, rounds: int = 20, seed: int = 0
) -> ClusteringResult:
    """Run Lloyd's algorithm on rows with ``vec_id`` and an integer ``embedding``.

    See ``quantize_embeddings`` for converting embeddings to integers.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; null ids
    sort last, and duplicate ids are ordered by their vectors. Each round assigns every vector to
    the nearest centroid (the first on ties) and moves each centroid to the floor of its cluster's
    mean. Centroids of empty clusters do not move. A final assignment follows, unless no centroid
    has moved.

    Vectors that are null, contain a null or are not of length ``width`` are dropped. Duplicate rows
    are all counted and returned. There are never more centroids than vectors, so empty input yields
    none. Values large enough for a squared distance to overflow 64 bits raise an error.
    """
    if min(width, clusters) < 1 or rounds < 0:
        raise ValueError("width and clusters must be positive, and rounds not negative")
    vectors = filter_finite_vectors(embeddings).filter(size("embedding") == width)
    if not dict(vectors.dtypes)["embedding"].endswith("int>"):
        raise TypeError(
            "the embeddings must be arrays of integers; quantise them first"
        )
    history = [_init_centroids(vectors, clusters, width, seed)]
    if not len(history[0]):
        empty_df = vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance")
        return ClusteringResult(history[0], empty_df, ())
    with ScratchSpace() as scratch:
        bounds, totals = _BoundsStore(vectors, history[0], scratch), 0
        for _ in range(rounds):
            totals += _compute_cluster_deltas(bounds.newest, *history[0].shape)
            sums, sizes = totals[:, :-1], totals[:, -1:]
            centroids = np.where(sizes > 0, sums // np.maximum(sizes, 1), history[-1])
            if np.array_equal(centroids, history[-1]):
                break
            history.append(centroids)
            bounds.assign(history)
        log.info("vectors scanned in each assignment: %s", bounds.scanned)
        members = stored(_with_distances(bounds.rows, history[-1]))
    return ClusteringResult(history[-1], members, tuple(bounds.scanned))
