"""PCA whitening: center embeddings, project them onto their principal components and scale to unit variance.

Spark computes the mean in one pass and the covariance in a second, from per-partition outer products
of the centered vectors. Only partial sums are shuffled, never the vectors. The size of the covariance
matrix is independent of the row count, so its eigenvectors are computed and refined on the driver.

A vector is valid if all its elements are finite and it has the most common length (ties go to the longer).
Null, empty and otherwise invalid vectors are excluded from fitting. Rows are not deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loglab.functions.common import quoted
from loglab.llm.arrays import sizes_to_offsets
from loglab.llm.corpus import Batches, map_arrays, map_batches
from loglab.llm.eigenvectors import compute_eigenpairs

# A covariance matrix with this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096
# Components with less than this fraction of the largest variance are only rounding error.
VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The count `n`, per-dimension `sums` (exact for integers) and `covariance` of the valid vectors."""

    n: int
    sums: tuple[int | float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


@dataclass(frozen=True)
class WhiteningModel:
    """The fitted `moments`, unit-norm `components` (as columns) and their `variances`, by descending variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance in all dimensions."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on a column's valid vectors, keeping the top `n_components` (all by default).

    Zero-variance components cannot be scaled and are dropped, so the model has no components if there are
    no valid vectors or they are all identical. Tied variances get an arbitrary orthonormal basis of their eigenspace.
    """
    stats = moments(df, column)
    if stats.n == 0:
        return WhiteningModel(stats, np.empty(0), np.empty((0, 0)))
    variances, components = compute_eigenpairs(stats.covariance)
    top_indices = np.flatnonzero(variances > VARIANCE_TOLERANCE * variances[0])[
        :n_components
    ]
    return WhiteningModel(stats, variances[top_indices], components[:, top_indices])


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the `whitened` column with each vector's scaled projection onto the model's components.

    The result is null if the vector is null, differs in length from the fitted vectors, or contains a null or
    non-finite element. No shuffle is required.
    """
    mean = model.moments.mean
    projection = model.components / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
        coordinates = (_as_matrix(vectors, len(mean)) - mean) @ projection
        offsets = sizes_to_offsets(is_valid * projection.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=pa.array(~is_valid)
        )

    vector = F.col(quoted(column))
    valid_vector = F.when(
        _is_finite(vector) & (F.size(vector) == len(mean)), vector.cast("array<double>")
    )
    return df.withColumn("whitened", map_arrays(project, "array<double>", valid_vector))


def moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the count, sums and population covariance (divisor n) of a column's valid vectors."""
    vectors_df = df.select(F.col(quoted(column)).alias("vector")).filter(
        _is_finite(F.col("vector"))
    )
    n, sums = _compute_count_and_sums(vectors_df)
    if n == 0:
        return Moments(0, (), np.empty((0, 0)))
    mean = np.array([total / n for total in sums])
    return Moments(
        n,
        sums,
        _compute_scatter_matrix(vectors_df.filter(F.size("vector") == len(sums)), mean)
        / n,
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute deviation of a column's covariance from the identity, or 0 if no vector is valid."""
    covariance = moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def to_fixed_point(vector: Column | str, scale: int, offset: int) -> Column:
    """Quantize each element x to the integer floor(scale * x) + offset.

    Elements that are null, non-finite or exceed 62 bits after scaling become null.
    """

    def quantize(value: Column) -> Column:
        scaled = scale * value.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + offset)

    return F.transform(vector, quantize)


def scaled_squared_distance(vector: Column | str, stats: Moments) -> Column:
    """Return an integer vector's exact squared distance from the mean, times n squared, or null on bigint overflow."""
    n = F.lit(stats.n).cast("bigint")
    sums = F.lit(list(map(str, stats.sums))).try_cast("array<bigint>")
    diffs = F.zip_with(
        vector, sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def _is_finite(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def _compute_count_and_sums(
    vectors_df: DataFrame,
) -> tuple[int, tuple[int | float, ...]]:
    """Return the count and per-dimension sums of the vectors with the most common length."""
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    entries_df = vectors_df.select(
        F.size("vector").alias("length"),
        F.posexplode("vector").alias("dimension", "entry"),
    )
    total = F.sum(
        F.col("entry").cast("decimal(38, 0)" if is_integral else "double")
    ).alias("total")
    totals_df = entries_df.groupBy("length", "dimension").agg(
        F.count("*").alias("n"), total
    )
    top_rows = totals_df.orderBy(F.desc("n"), F.desc("length"), "dimension").take(
        MAX_DIMENSIONS
    )
    if not top_rows:
        return 0, ()
    if top_rows[0].length > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions at most, not {top_rows[0].length}."
        )
    return top_rows[0].n, tuple(
        int(row.total) if is_integral else row.total
        for row in top_rows[: top_rows[0].length]
    )


def _compute_scatter_matrix(vectors_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centered vectors. Each task emits the upper triangle of its partial sum."""
    n_dims = len(mean)

    def sum_outer_products(batches: Batches) -> Batches:
        products = np.zeros((n_dims, n_dims))
        for batch in batches:
            centered = _as_matrix(batch["vector"], n_dims) - mean
            products += centered.T @ centered
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            [flat_indices.astype(np.int32), products.ravel()[flat_indices]],
            ["cell", "product"],
        )

    partials_df = map_batches(
        vectors_df.select(F.col("vector").cast("array<double>")),
        sum_outer_products,
        "cell INT, product DOUBLE",
    )
    flat_indices, products = (
        partials_df.groupBy("cell").agg(F.sum("product")).toArrow().columns
    )
    upper = np.zeros((n_dims, n_dims))
    upper.flat[flat_indices.to_numpy()] = products.to_numpy()
    return upper + np.triu(upper, 1).T


def _as_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Return a NumPy matrix with one row per non-null vector."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, n_dims)
    )
