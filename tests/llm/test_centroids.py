import hashlib
from collections import Counter

import numpy as np
import pytest

from gridrisk.llm.centroids import (
    cluster_vectors,
    compute_drift_bounds,
    find_two_nearest_centroids,
)
from gridrisk.llm.queries import embedding_clusters
from tests.llm.embeddings import (
    embeddings,
    read_quantized,
    make_invalid_rows,
    write_embeddings,
)
from tests.support import collect_sorted


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], clusters: int, rounds: int, seed: int
) -> tuple[list, list]:
    """Run Lloyd's algorithm on Python ints; return centroids and ``(vec_id, cluster, distance)``."""
    shuffled_rows = sorted(
        (vec_id is None, "" if vec_id is None else sha256(f"{seed}:{vec_id}"), vector)
        for vec_id, vector in rows
    )
    centroids = [vector for *_, vector in shuffled_rows[:clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        squared_distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return squared_distances.index(min(squared_distances)), min(squared_distances)

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, sorted(
        ((vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows), key=repr
    )


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], clusters: int, rounds: int
):
    dim = len(rows[0][1])
    result = cluster_vectors(embeddings(spark, rows, "BIGINT"), dim, clusters, rounds)
    assert (
        result.centroids.tolist(),
        collect_sorted(result.members),
    ) == reference_kmeans(rows, clusters, rounds, 0)
    return result


def test_embedding_clusters_matches_reference_kmeans(spark, small_dir):
    centroids, members = reference_kmeans(read_quantized(small_dir, 256), 40, 5, seed=2)
    inertias = sum(
        (Counter({cluster: distance}) for _, cluster, distance in members), Counter()
    )
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (vec_id, label, dist, inertias[label], inertias.total(), digests[label])
        for vec_id, label, dist in members
    ]
    result = embedding_clusters(spark, small_dir)
    assert collect_sorted(result) == sorted(expected, key=repr)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


def test_distance_bounds_prune_most_scans_without_changing_results(spark):
    points = np.random.default_rng(1).integers(-3000, 3000, (1500, 2))
    result = assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), clusters=6, rounds=9
    )
    assert result.scanned[0] == 1500 and len(result.scanned) == 10
    assert max(result.scanned[-3:]) < 1500 / 3


def test_drift_bounds_are_zero_when_centroids_return_to_start():
    initial = np.array([[0, 0], [50, 0], [90, 0]])
    moved = np.array([[3, 4], [50, 2], [90, 0]])
    assert compute_drift_bounds([initial, moved, initial]).tolist() == [
        [0, 0, 0],
        [7, 7, 5],
    ]
    assert compute_drift_bounds([initial[:1], moved[:1]]).tolist() == [[5]]


def test_handles_ties_duplicates_null_ids_and_empty_clusters(spark):
    lattice = [(i % 40 or None, [i % 3 - 1, i % 4 - 2]) for i in range(240)]
    result = assert_matches_reference_kmeans(spark, lattice, clusters=14, rounds=2)
    assert result.members.select("cluster").distinct().count() < 14


def test_results_stay_exact_beyond_double_precision(spark):
    points = 2**29 + np.random.default_rng(2).integers(-3, 3, (60, 3))
    assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), clusters=4, rounds=2
    )
    with pytest.raises(OverflowError):
        find_two_nearest_centroids(np.array([[2**32]]), np.array([[0]]))


def test_single_cluster_is_never_rescanned(spark):
    result = assert_matches_reference_kmeans(
        spark, [(1, [0]), (2, [-5]), (3, [1])], clusters=1, rounds=4
    )
    assert result.scanned == (3, 0)


@pytest.mark.parametrize("usable", [0, 3])
def test_drops_invalid_vectors_and_caps_clusters_at_vector_count(
    spark, tmp_path, usable
):
    valid_rows = [(i, [i / 4] * 64) for i in range(usable)]
    invalid_rows = [
        *make_invalid_rows(64),
        (-8, []),
        (-9, [0.5] * 63),
        (-10, [0.5] * 65),
    ]
    result = embedding_clusters(
        spark, write_embeddings(tmp_path, valid_rows + invalid_rows)
    ).collect()
    assert sorted(row.vec_id for row in result) == sorted(row.cluster for row in result)
    assert [row.inertia for row in result] == [0] * usable


def test_empty_input_has_no_centroids(spark):
    result = cluster_vectors(embeddings(spark, [], "INT"), 4, 3)
    assert (
        result.centroids.shape == (0, 4)
        and result.members.isEmpty()
        and not result.inertias()
    )


def test_rejects_float_vectors_and_zero_clusters(spark):
    with pytest.raises(TypeError):
        cluster_vectors(embeddings(spark, [(1, [0.5])]), 1, 1)
    with pytest.raises(ValueError):
        cluster_vectors(embeddings(spark, [], "INT"), 1, 0)
