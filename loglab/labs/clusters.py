"""Cluster patients by their findings, using k-means over multi-hot vectors of abnormal tests.

Plain k-means often places two centroids in one cluster and another between two clusters. To avoid
this, MLlib first fits several times more centroids than needed, the closest are merged, and Lloyd's
algorithm refines them over all patients. Only centroids (one dimension per test code) reach the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.labs.patterns import build_patient_baskets
from loglab.operators.relational import count_by
from loglab.session import truncate_lineage

FINE_CENTROIDS_PER_CLUSTER = 4
FINE_ITERATIONS = 6


def cluster_patients(
    abnormal_results: DataFrame, k: int = 8, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Return a `cluster` from 0 to `k` - 1 and `n_codes` for each patient with multiple abnormal tests.

    `tolerance` is the maximum fraction of patients that may be closer to another cluster's mean than to their own.
    """
    baskets = truncate_lineage(build_patient_baskets(abnormal_results))
    codes = sorted(
        row[0] for row in baskets.selectExpr("explode(codes)").distinct().collect()
    )
    if not codes:
        return baskets.selectExpr(
            "patient_id", "size(codes) AS n_codes", "0 AS cluster"
        )
    known_codes = _array_literal(codes, "ARRAY<STRING>")
    feature_indices = F.transform(
        "codes", lambda code: F.array_position(known_codes, code).cast("int") - 1
    )
    patterns = truncate_lineage(
        count_by(baskets, ["codes"], "patients").withColumn("axes", feature_indices)
    )

    centroids = _merge_closest_centroids(
        *_fit_fine_centroids(patterns, codes, k * FINE_CENTROIDS_PER_CLUSTER, seed), k
    )
    means, _, _ = _compute_cluster_means(
        patterns.withColumn("cluster", _nearest_centroid_index(centroids)), len(codes)
    )
    while True:
        reassigned = patterns.withColumn("cluster", _nearest_centroid_index(means))
        next_means, sizes, n_reassigned = _compute_cluster_means(
            reassigned, len(codes), former=_nearest_centroid_index(centroids)
        )
        if n_reassigned <= tolerance * sizes.sum():
            break
        centroids, means = means, next_means
    assignments = baskets.withColumn("axes", feature_indices).withColumn(
        "cluster", _nearest_centroid_index(centroids)
    )
    return assignments.selectExpr("patient_id", "size(codes) AS n_codes", "cluster")


def _fit_fine_centroids(
    patterns: DataFrame, codes: list[str], n_centroids: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to `n_centroids` initial centroids and return them with the patient count of each."""
    vectors = CountVectorizerModel.from_vocabulary(
        codes, inputCol="codes", outputCol="features"
    ).transform(patterns)
    kmeans = KMeans(
        k=n_centroids,
        weightCol="patients",
        predictionCol="cluster",
        maxIter=FINE_ITERATIONS,
        seed=seed,
    )
    return _compute_cluster_means(kmeans.fit(vectors).transform(vectors), len(codes))[
        :2
    ]


def _merge_closest_centroids(
    centroids: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Merge the pair of centroids that least increases the squared error (Ward linkage) until `k` remain."""
    while len(centroids) > k:
        squared_distances = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
        costs = squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged = np.average(centroids[pair], axis=0, weights=sizes[pair])
        centroids = np.vstack([np.delete(centroids, pair, axis=0), merged])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids


def _compute_cluster_means(
    assignments: DataFrame, n_features: int, former: Column | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each non-empty cluster's mean and size, and the number of patients reassigned from `former`."""
    is_reassigned = F.lit(False) if former is None else former != F.col("cluster")
    # Append a constant feature for every patient, so that its sum gives the cluster size.
    exploded = assignments.withColumn("moved", is_reassigned).withColumn(
        "axis", F.explode(F.array_append("axes", n_features))
    )
    totals = exploded.groupBy("cluster", "axis").agg(
        F.sum("patients"), F.expr("sum(if(moved, patients, 0))")
    )
    cluster_ids, feature_indices, patient_counts, reassigned_counts = np.array(
        totals.collect()
    ).T
    sums = np.zeros((cluster_ids.max() + 1, n_features + 1))
    sums[cluster_ids, feature_indices] = patient_counts
    sums = sums[sums[:, n_features] > 0]
    return (
        sums[:, :n_features] / sums[:, n_features:],
        sums[:, n_features],
        reassigned_counts[feature_indices == n_features].sum(),
    )


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to a row, given its nonzero feature indices in `axes`.

    For a binary vector, this is the centroid that minimizes its squared norm minus twice the sum of
    its coordinates at those indices.
    """
    squared_norms = _array_literal((centroids**2).sum(axis=1).tolist(), "ARRAY<DOUBLE>")
    feature_weights = _array_literal((2 * centroids.T).tolist(), "ARRAY<ARRAY<DOUBLE>>")
    scores = F.aggregate(
        "axes",
        squared_norms,
        lambda acc, index: F.zip_with(acc, feature_weights[index], lambda a, b: a - b),
    )
    return F.array_position(scores, F.array_min(scores)).cast("int") - 1


def _array_literal(values: list, sql_type: str) -> Column:
    """Convert a list to a single array literal; `lit` would build a separate expression for each element."""
    return F.try_variant_get(F.parse_json(F.lit(json.dumps(values))), "$", sql_type)
