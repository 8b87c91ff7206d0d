import numpy as np
import pytest

from gridrisk.llm.queries import whitened_embeddings
from gridrisk.llm.whitening import divided, fit_whitening
from tests.llm.embeddings import (
    embeddings,
    read_quantized,
    make_invalid_rows,
    write_embeddings,
)


def matrix_to_df(spark, matrix: np.ndarray):
    return embeddings(spark, list(enumerate(matrix.tolist())))


def test_query_matches_eigendecomposition_of_exact_covariance(spark, small_dir):
    x = (
        np.array([vector for _, vector in sorted(read_quantized(small_dir, 64))])
        + 1_000_000
    )
    n = len(x)
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (scaled_deviations.T @ scaled_deviations) / n**3
    )
    top_eigenvalues = eigenvalues[::-1][:32]
    axes = eigenvectors[:, ::-1][:, :32]
    expected = scaled_deviations / n @ axes / np.sqrt(top_eigenvalues)

    actual = whitened_embeddings(spark, small_dir).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    columns = {
        name: actual[name].to_numpy().reshape(n, 32) for name in actual.column_names
    }
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(columns["whitened"] * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        columns["explained"][0], top_eigenvalues / eigenvalues.sum(), rtol=1e-12
    )
    assert (columns["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == n
    ).all()
    assert (
        0 < columns["identity_error"].min() == columns["identity_error"].max() < 1e-12
    )


def test_recovers_low_variance_components_from_ill_conditioned_data(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(400, 12))
    basis, rotation = (
        np.linalg.qr(m)[0] for m in (noise - noise.mean(0), rng.normal(size=(12, 12)))
    )
    singular_values = np.logspace(0, -11, 12)
    df = matrix_to_df(spark, basis * singular_values @ rotation)
    model = fit_whitening(df)
    np.testing.assert_allclose(model.variances, singular_values**2 / 400, rtol=1e-4)
    np.testing.assert_allclose(np.abs(model.axes @ rotation.T), np.eye(12), atol=1e-4)
    assert model.passes >= 3 and model.identity_error(df) < 1e-4


def test_constant_and_collinear_dimensions_add_no_components(spark):
    a, b = np.random.default_rng(1).integers(-9, 9, (2, 300)).astype(float)
    df = matrix_to_df(
        spark, np.c_[a, np.full(300, 0.1), b, a - 2 * b + 1e6, np.zeros(300)]
    )
    model = fit_whitening(df)
    assert len(model.variances) == 2 and model.explained.sum() == pytest.approx(1)
    assert model.identity_error(df) < 1e-9


def test_handles_equal_variances_duplicate_rows_and_null_ids(spark):
    unit_vector_rows = [
        (None, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
    ]
    df = embeddings(
        spark,
        unit_vector_rows * 2 + make_invalid_rows(2) + [(8, []), (9, [1.0, 2.0, 3.0])],
    )
    model = fit_whitening(df)
    assert model.centre.n == 8 and model.variances.tolist() == pytest.approx([0.5, 0.5])
    actual = model.apply(df).collect()
    assert [row.vec_id for row in actual] == [None, 1, 1, 2] * 2
    assert [np.hypot(*row.whitened) for row in actual] == pytest.approx([2**0.5] * 8)


def test_identity_error_is_computed_on_given_rows(spark):
    model = fit_whitening(matrix_to_df(spark, np.array([[-1.0], [1.0]])))
    assert model.identity_error(
        matrix_to_df(spark, np.array([[5.0], [11.0]]))
    ) == pytest.approx(8)


@pytest.mark.parametrize(("distinct", "copies"), [(0, 0), (1, 3), (5, 1)])
def test_component_count_is_limited_by_distinct_vectors(
    spark, tmp_path, distinct, copies
):
    vectors = np.random.default_rng(2).normal(size=(distinct, 64)).tolist() * copies
    data_dir = write_embeddings(
        tmp_path, [*enumerate(vectors), *make_invalid_rows(64)[: 5 * copies]]
    )
    actual = whitened_embeddings(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, component) for n in range(len(vectors)) for component in range(1, distinct)
    ]
    assert all(row.identity_error < 1e-9 for row in actual)


def test_triangular_solve_inverts_multiplication():
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(5, 7))
    upper = np.triu(rng.normal(size=(7, 7))) + 4 * np.eye(7)
    np.testing.assert_allclose(divided(matrix @ upper, upper), matrix)
