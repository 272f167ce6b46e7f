"""Symmetric eigendecomposition in single precision, refined to double following Ogita and Aishima (2018, 2019).

For exact eigenvectors X of A, X'X is the identity and X'AX is diagonal. The residuals of both products
give a correction E, and X + XE has twice as many correct digits at the cost of four matrix multiplications.
Computing E divides by the eigenvalue gaps, so within a cluster of close eigenvalues it only restores orthonormality.
A cluster's eigenvectors are resolved by solving the small eigenproblem of A projected onto their span.
"""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 12
# A gap must exceed the eigenvalue error by this factor for the correction to be small enough to converge.
GAP_MARGIN = 20
# Dividing rounding errors by a smaller relative gap would lose more orthogonality than one step restores.
SMALLEST_GAP = np.sqrt(np.finfo(float).eps)


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns whose largest-magnitude entry is positive."""
    # Scale the matrix to keep its entries within single-precision range.
    scale = np.abs(matrix).max(initial=0) or 1.0
    _, initial_vectors = np.linalg.eigh((matrix / scale).astype(np.float32))
    values, vectors = refine_eigenvectors(matrix / scale, initial_vectors)
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return scale * values, vectors * np.sign(largest_entries)


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine approximate eigenvectors until only rounding error remains; return eigenpairs by descending eigenvalue."""
    vectors = vectors.astype(float)
    previous_error = np.inf
    for _ in range(MAX_ITERATIONS):
        vectors, clusters, error = correction_step(matrix, vectors)
        for members in clusters:
            vectors[:, members] = _solve_cluster(matrix, vectors[:, members])
        if error >= previous_error / 2:
            break
        previous_error = error
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def correction_step(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], float]:
    """Return the corrected vectors, each cluster's column indices, and the eigenvalue error bound before the step."""
    gram_residual = np.eye(len(vectors)) - _symmetrize(vectors.T @ vectors)
    projected = _symmetrize(vectors.T @ matrix @ vectors)
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    norm = np.abs(values).max()
    error = 2 * (
        np.linalg.norm(projected - np.diag(values))
        + norm * np.linalg.norm(gram_residual)
    )

    order = np.argsort(values)
    is_gap = np.diff(values[order]) > max(GAP_MARGIN * error, SMALLEST_GAP * norm)
    cluster_ids = np.empty(len(values), int)
    cluster_ids[order] = np.concatenate([[0], np.cumsum(is_gap)])
    is_separated = cluster_ids != cluster_ids[:, None]
    correction = np.divide(
        projected + values * gram_residual,
        values - values[:, None],
        out=gram_residual / 2,
        where=is_separated,
    )
    clusters = [
        members
        for members in np.split(order, np.flatnonzero(is_gap) + 1)
        if len(members) > 1
    ]
    return vectors + vectors @ correction, clusters, float(error)


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the eigenvectors in the span of `basis`. Centring the eigenvalues on zero widens their relative gaps."""
    transformed = matrix @ basis
    shift = np.einsum("ij,ij->j", basis, transformed).mean()
    return (
        basis @ np.linalg.eigh(_symmetrize(basis.T @ (transformed - shift * basis)))[1]
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
