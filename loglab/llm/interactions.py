"""Detect pairwise feature interactions that predict a label, among tens of thousands of irrelevant features.

The residuals of a model without interactions sum to roughly zero over the rows containing two unrelated
features. A pair is significant if the sum is far larger than expected by chance: for residuals r, if
(sum of r)^2 exceeds `significance_threshold` times half the sum of |r|, which estimates that sum's variance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

FEATURE_BATCH_SIZE = 256
# Lower bound on the feature count used to compute the significance threshold.
SMALL_FEATURE_COUNT = 20


def significance_threshold(n_features: int | np.ndarray) -> float | np.ndarray:
    """Return the critical value that yields fewer than one expected false positive across all feature pairs."""
    return 2 * np.log(np.maximum(n_features, SMALL_FEATURE_COUNT) ** 2 / 2)


def find_interaction_candidates(
    positive_sums: np.ndarray, negative_sums: np.ndarray
) -> np.ndarray:
    """Return the features that could be in a significant pair, given their absolute residual sums by sign.

    A pair's statistic is at most twice the larger sum of either feature. The remaining features cannot reach
    the threshold, so, as in Tarone's procedure, they are neither tested nor counted in the multiple-testing correction.
    """
    upper_bounds = 2 * np.maximum(positive_sums, negative_sums)
    order = np.argsort(-upper_bounds, kind="stable")
    return np.sort(
        order[
            upper_bounds[order] > significance_threshold(np.arange(1, len(order) + 1))
        ]
    )


def in_significant_pairs(
    presence: np.ndarray, residuals: Sequence[float]
) -> np.ndarray:
    """Return a mask of features in a significant pair. `presence` has a row per feature and a packed bit per residual."""
    residuals, has_interaction = np.asarray(residuals, np.float32), np.zeros(
        len(presence), bool
    )
    blocks = [
        slice(start, start + FEATURE_BATCH_SIZE)
        for start in range(0, len(presence), FEATURE_BATCH_SIZE)
    ]

    def unpack_block(block: slice) -> np.ndarray:
        return np.unpackbits(presence[block], axis=1, count=len(residuals))

    for index, left in enumerate(blocks):
        weighted = np.concatenate(
            [
                unpack_block(left) * residuals,
                unpack_block(left) * (np.abs(residuals) / 2),
            ]
        )
        for right in blocks[index:]:
            sums, variances = np.split(
                weighted @ unpack_block(right).astype(np.float32).T, 2
            )
            is_significant = (
                np.square(sums) > significance_threshold(len(presence)) * variances
            )
            if right == left:
                np.fill_diagonal(is_significant, False)
            has_interaction[left] |= is_significant.any(axis=1)
            has_interaction[right] |= is_significant.any(axis=0)
    return has_interaction
