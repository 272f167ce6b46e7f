"""Tests for whitening and eigendecomposition against a direct float64 solution. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglab.llm import queries
from loglab.llm.eigenvectors import correction_step, compute_eigenpairs
from loglab.llm.whitening import (
    Moments,
    fit_whitening,
    identity_error,
    moments,
    scaled_squared_distance,
    whiten,
)
from tests.llm.corpora import assert_clashing_columns_preserved, with_clashing_columns

SPECTRA = {
    "spread": np.linspace(1, 2, 60),
    "graded": np.logspace(0, -14, 60),
    "closer than single precision": np.array(
        [5, 3 + 2e-9, 3 + 1e-9, 3, 1 + 1e-6, 1, 0.5]
    ),
    "repeated": np.array([4, 4, 4, 2, 2, 0, 0]),
    "one cluster": 1 + 1e-10 * np.arange(40),
    "beyond single range": np.linspace(1, 2, 9) * 1e60,
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2, basis


def embedding_table(vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )


def query_rows(spark, data_dir, vectors):
    pq.write_table(embedding_table(vectors), data_dir / "embeddings.parquet")
    return queries.whitened_embeddings(spark, str(data_dir)).collect()


def assert_matches_direct_solution(rows, embeddings):
    valid_vectors = {
        vec_id: v
        for vec_id, v in embeddings
        if v and all(c is not None and math.isfinite(c) for c in v)
    }
    points = np.array(
        [
            [math.floor(1024 * c) + 100_000 for c in vector]
            for vector in valid_vectors.values()
        ]
    )
    n = len(points)
    centred = points - points.mean(axis=0)
    covariance = centred.T @ centred / n
    variances, components = (
        part[..., ::-1][..., :8] for part in np.linalg.eigh(covariance)
    )
    expected = centred @ components / np.sqrt(variances)

    rows_by_key = {(row.vec_id, row.component): row for row in rows}
    assert len(rows_by_key) == len(rows) == expected.size
    grouped_rows = [
        [rows_by_key[vec_id, i + 1] for i in range(len(variances))]
        for vec_id in valid_vectors
    ]
    whitened = np.array([[row.whitened for row in group] for group in grouped_rows])
    assert (
        np.abs(whitened - expected * np.sign((whitened * expected).sum(axis=0))).max()
        < 1e-9
    )
    assert [row.explained for row in grouped_rows[0]] == pytest.approx(
        variances / np.trace(covariance), rel=1e-12
    )
    assert [group[0].deviation for group in grouped_rows] == np.square(
        n * points - points.sum(axis=0)
    ).sum(axis=1).tolist()
    ((sample_size, error),) = {(row.n, row.identity_error) for row in rows}
    assert sample_size == n and error < 1e-12


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_refined_eigenpairs_are_accurate_to_double_precision(spectrum):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[spectrum])
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    tolerance = 2e-14 * SPECTRA[spectrum].max()
    assert np.abs(eigenvalues - np.sort(SPECTRA[spectrum])[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 2e-14
    )


def test_resolves_eigenvalue_cluster_indistinguishable_in_single_precision():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than single precision"])
    float32_eigenvectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1]
    assert np.abs(np.diag(float32_eigenvectors.T @ basis)).min() < 0.99
    assert np.abs(np.diag(compute_eigenpairs(matrix)[1].T @ basis)).min() > 1 - 1e-10


def test_correction_step_converges_quadratically():
    matrix, _ = make_matrix_with_spectrum(SPECTRA["spread"])
    corrected, clusters, initial_error = correction_step(
        matrix, np.linalg.eigh(matrix.astype(np.float32))[1].astype(float)
    )
    assert (
        not clusters
        and initial_error > 1e-7
        and correction_step(matrix, corrected)[2] < 1e-10
    )


def test_query_drops_invalid_vectors_and_counts_duplicates(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(30, 3)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 15 + [
        None,
        [],
        [1, None, 2],
        [1, math.nan, 2],
        [math.inf, 0, 0],
        [0, 0, -math.inf],
    ]
    assert_matches_direct_solution(
        query_rows(spark, tmp_path, vectors), enumerate(vectors)
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2]] * 3])
def test_input_without_variance_returns_no_components(spark, tmp_path, vectors):
    assert query_rows(spark, tmp_path, vectors) == []


def test_handles_tied_variances_mismatched_dimensions_and_clashing_columns(spark):
    vectors = [[1, 0, 5], [-1, 0, 5], [0, 1, 5], [0, -1, 5], [9, 9], [9] * 5000, None]
    df = with_clashing_columns(
        spark.createDataFrame(embedding_table(vectors))
    ).selectExpr("*", "1 AS whitened")
    model = fit_whitening(df)
    assert (
        model.moments.n == 4
        and model.variances.tolist() == model.explained.tolist() == [0.5, 0.5]
    )
    whitened_df = whiten(df, model)
    result = whitened_df.orderBy("vec_id").collect()
    assert [row.whitened is None for row in result] == [False] * 4 + [True] * 3
    assert whitened_df.columns == df.columns and identity_error(whitened_df) < 1e-15
    assert_clashing_columns_preserved(result)


def test_large_offset_preserves_precision_and_integer_sums_are_exact(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        f"array({2**52} + id % 2 * 2, {2**62}L) AS embedding"
    )
    actual = moments(df)
    assert actual.sums == (
        1000 * (2**52 + 1),
        1000 * 2**62,
    ) and actual.covariance.tolist() == [[1, 0], [0, 0]]
    overflowing_distance = scaled_squared_distance(
        "embedding", Moments(2, (0, 0), actual.covariance)
    )
    assert df.select(overflowing_distance).first()[0] is None
