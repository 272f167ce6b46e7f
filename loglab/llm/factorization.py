"""A second-order factorization machine for sparse features, following Rendle (2010).

Each feature has a linear weight and a latent vector. Every pair of co-occurring features contributes
the dot product of their vectors, scaled by their values. The sum over all pairs is half the difference
between the squared sum of the vectors and the sum of their squares, so it can be computed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from loglab.llm.arrays import offsets_to_segment_ids
from loglab.llm.interactions import in_significant_pairs, find_interaction_candidates

STEPS = 1200
MIN_PASSES = 4
BATCH_ROWS = 64
BIAS_LEARNING_RATE = 4.0
WEIGHT_LEARNING_RATE = 0.5
FACTOR_LEARNING_RATE = 0.03
FACTOR_INIT_SCALE = 0.05
# Critical value of the G-statistic at p = 0.001.
ASSOCIATION_THRESHOLD = 10.8
# When fitting factors, hold out one in this many minibatches and evaluate on them every STEPS_PER_VALIDATION steps.
VALIDATION_EVERY = 6
STEPS_PER_VALIDATION = 40
# Measured in standard errors.
SIGNIFICANT_GAIN_THRESHOLD = 2.0


@dataclass(frozen=True)
class SparseRows:
    """Rows in CSR format: `features` indices (unique within a row), their `values`, and the row `offsets`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global `bias`, plus one entry in `weights` and one row in `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, examples: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        features = examples.features
        values = examples.values.astype(float)
        row_ids = offsets_to_segment_ids(examples.offsets)
        n_rows = len(examples.offsets) - 1
        factors = self.factors.take(features, axis=0).astype(float)
        feature_terms = values * (
            self.weights[features] - 0.5 * values * _squared_norms(factors)
        )
        squared_sums = sum(
            np.square(np.bincount(row_ids, values * factor, n_rows))
            for factor in factors.T
        )
        return (
            self.bias + np.bincount(row_ids, feature_terms, n_rows) + 0.5 * squared_sums
        )

    def gradients(
        self, examples: SparseRows, labels: np.ndarray
    ) -> FactorizationMachine:
        """Return the gradient of the summed `logistic_losses` with respect to each parameter."""
        features = examples.features
        row_ids = offsets_to_segment_ids(examples.offsets)
        errors = sigmoid(self.logits(examples)) - labels
        weighted_errors = errors[row_ids] * examples.values
        factor_grads = np.empty(self.factors.shape)
        for column, scaled in zip(
            factor_grads.T, self.factors[features].T * examples.values
        ):
            column[:] = np.bincount(
                features,
                weighted_errors * (np.bincount(row_ids, scaled)[row_ids] - scaled),
                len(column),
            )
        return FactorizationMachine(
            errors.sum(),
            np.bincount(features, weighted_errors, len(self.weights)),
            factor_grads,
        )


@dataclass(frozen=True)
class _Minibatch:
    """Labelled rows with features remapped to indices into `present`, plus each feature's row count."""

    present: np.ndarray
    counts: np.ndarray
    rows: SparseRows
    labels: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, labels: np.ndarray) -> _Minibatch:
        present, indices, counts = np.unique(
            rows.features, return_inverse=True, return_counts=True
        )
        indices = indices.astype(np.min_scalar_type(len(present)))
        counts = counts.astype(np.min_scalar_type(len(labels)))
        return cls(
            present,
            counts,
            SparseRows(indices, rows.values.astype(np.float32), rows.offsets),
            labels,
        )

    def among(self, features: np.ndarray) -> SparseRows:
        """Return the rows restricted to the sorted `features` array and remapped to indices into it."""
        selected = np.flatnonzero(np.isin(self.present, features)[self.rows.features])
        indices = np.searchsorted(features, self.present[self.rows.features[selected]])
        return SparseRows(
            indices,
            self.rows.values[selected],
            np.searchsorted(selected, self.rows.offsets),
        )

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum, given the weights of the features in `present`."""
        terms = self.rows.values * weights.take(self.rows.features)
        return np.bincount(
            offsets_to_segment_ids(self.rows.offsets), terms, len(self.labels)
        )

    def by_feature(
        self, row_values: np.ndarray, scale: np.ndarray | int = 1
    ) -> np.ndarray:
        """For each feature in `present`, sum the scaled `row_values` over the rows that contain it."""
        return np.bincount(
            self.rows.features, row_values.repeat(np.diff(self.rows.offsets)) * scale
        )


def fit_factorization_machine(
    minibatches: Iterable[tuple[SparseRows, np.ndarray]],
    n_features: int,
    n_factors: int,
    sparsity: float = 0.02,
    noise_penalty: float = 0.3,
    factor_decay: float = 1.0,
) -> FactorizationMachine:
    """Fit a model by minimising logistic loss over pre-shuffled (rows, labels) minibatches, using a fixed seed.

    A row of 500 features has 125,000 pairs, so unconstrained factors would overfit long before finding
    a real interaction. A feature's factors are therefore fixed at zero unless it is significantly associated
    with the label, alone or in a pair. Those factors are fitted first, then all linear weights are fitted
    with the interaction logits as an offset. Factors are kept only if they significantly reduce validation loss.

    As in the adaptive lasso, a weight's L1 coefficient is `sparsity` times the square root of its feature's count,
    reduced for features with a large marginal effect on the log-odds. Up to `noise_penalty` is added to it
    when that effect could be due to chance. Factors have an L2 penalty of `factor_decay` times half their square.
    """
    batches = [_Minibatch.of(*batch) for batch in minibatches]
    bias, associated, l1_penalties = _compute_priors(
        batches, n_features, sparsity, noise_penalty
    )
    factors = np.zeros((n_features, n_factors), np.float32)
    interaction_logits = [0.0] * len(batches)
    if n_factors and len(batches) > 1:
        active_features, fitted_factors = _fit_factors(
            batches, associated, n_features, n_factors, factor_decay
        )
        interaction_model = FactorizationMachine(
            0.0, np.zeros(len(active_features)), fitted_factors
        )
        candidate_logits = [
            interaction_model.logits(batch.among(active_features)) for batch in batches
        ]
        gains = _compute_validation_losses(
            batches, interaction_logits, bias, l1_penalties
        ) - _compute_validation_losses(batches, candidate_logits, bias, l1_penalties)
        if gains.mean() > SIGNIFICANT_GAIN_THRESHOLD * gains.std() / np.sqrt(
            len(gains)
        ):
            factors[active_features], interaction_logits = (
                fitted_factors,
                candidate_logits,
            )
    return FactorizationMachine(
        *_fit_weights(batches, interaction_logits, bias, l1_penalties), factors
    )


def _fit_factors(
    batches: list[_Minibatch],
    associated: np.ndarray,
    n_features: int,
    n_factors: int,
    decay: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features with trainable factors, and return them with their fitted factors."""
    linear_model = _fit_feature_subset(batches, associated, 0, decay)
    residuals = [
        batch.labels - sigmoid(linear_model.logits(batch.among(associated)))
        for batch in batches
    ]
    active_features = np.union1d(
        associated, _select_interacting_features(batches, residuals, n_features)
    )
    return (
        active_features,
        _fit_feature_subset(batches, active_features, n_factors, decay).factors,
    )


def _compute_validation_losses(
    batches: list[_Minibatch],
    interaction_logits: Sequence[np.ndarray | float],
    bias: float,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Return the per-row validation loss after a short fit of all weights on the training split."""
    training, validation = _train_validation_split(
        list(zip(batches, interaction_logits))
    )
    bias, weights = _fit_weights(*zip(*training), bias, l1_penalties, STEPS // 3)
    logits = np.concatenate(
        [
            bias + logit_offset + batch.by_row(weights[batch.present])
            for batch, logit_offset in validation
        ]
    )
    return logistic_losses(
        logits, np.concatenate([batch.labels for batch, _ in validation])
    )


def _train_validation_split(items: list) -> tuple[list, list]:
    """Split items into training and validation lists."""
    return [
        item for index, item in enumerate(items) if index % VALIDATION_EVERY
    ], items[::VALIDATION_EVERY]


def _select_interacting_features(
    batches: list[_Minibatch], residuals: list[np.ndarray], n_features: int
) -> np.ndarray:
    """Return the features in any pair whose residuals indicate a significant interaction."""
    positive_sums, negative_sums = np.zeros((2, n_features), np.float32)
    for batch, residual in zip(batches, residuals):
        positive_sums[batch.present] += batch.by_feature(residual.clip(0))
        negative_sums[batch.present] += batch.by_feature((-residual).clip(0))
    candidates = find_interaction_candidates(positive_sums, negative_sums)
    presence = []
    padded_residuals = []
    for batch, residual in zip(batches, residuals):
        rows = batch.among(candidates)
        is_present = np.zeros((len(candidates), len(residual)), bool)
        is_present[rows.features, offsets_to_segment_ids(rows.offsets)] = True
        presence.append(np.packbits(is_present, axis=1))
        padded_residuals.extend(np.pad(residual, (0, -len(residual) % 8)))
    return candidates[in_significant_pairs(np.hstack(presence), padded_residuals)]


def _fit_feature_subset(
    batches: list[_Minibatch], features: np.ndarray, n_factors: int, decay: float
) -> FactorizationMachine:
    """Fit a model on a feature subset with Adam, and return the checkpoint with the lowest validation loss."""
    training, validation = _train_validation_split(
        [(batch.among(features), batch.labels) for batch in batches]
    )
    n_features = len(features)

    def build_model(params: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(
            params[0],
            params[1 : n_features + 1],
            params[n_features + 1 :].reshape(n_features, n_factors),
        )

    params = np.append(
        np.zeros(n_features + 1),
        np.random.default_rng(0).normal(0, FACTOR_INIT_SCALE, n_features * n_factors),
    )
    l2_penalties = np.append(0, np.full(len(params) - 1, decay / len(training)))
    (first_moment, second_moment), best_params, best_loss = (
        np.zeros((2, len(params))),
        params,
        np.inf,
    )
    steps = max(STEPS, MIN_PASSES * len(training))
    for step, train_batch in zip(range(steps), cycle(training)):
        grads = build_model(params).gradients(*train_batch)
        gradient = (
            np.concatenate([[grads.bias], grads.weights, grads.factors.ravel()])
            + l2_penalties * params
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * np.square(gradient)
        params = params - FACTOR_LEARNING_RATE * (1 - step / steps) * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )
        if step % STEPS_PER_VALIDATION == 0:
            loss = sum(
                logistic_losses(build_model(params).logits(rows), labels).sum()
                for rows, labels in validation
            )
            if loss < best_loss:
                best_params, best_loss = params, loss
    return build_model(best_params)


def _fit_weights(
    batches: Sequence[_Minibatch],
    interaction_logits: Sequence[np.ndarray | float],
    bias: float,
    l1_penalties: np.ndarray,
    min_steps: int = STEPS,
) -> tuple[float, np.ndarray]:
    """Fit the bias and all weights with FTRL-Proximal (McMahan et al., 2013), holding the interaction logits fixed.

    Each step updates only the features in its minibatch, so unseen features keep a weight of zero.
    """
    weights, linear_accum, l1_accum = np.zeros((3, len(l1_penalties)), np.float32)
    scales = np.ones(len(l1_penalties), np.float32)
    steps = max(min_steps, MIN_PASSES * len(batches))
    for step, (batch, logit_offset) in zip(
        range(steps), cycle(zip(batches, interaction_logits))
    ):
        present = batch.present.astype(np.intp)
        rows = batch.rows
        batch_weights = weights[present]
        previous_scale = scales[present]
        errors = (
            sigmoid(bias + logit_offset + batch.by_row(batch_weights)) - batch.labels
        ).astype(np.float32)
        bias -= (
            BIAS_LEARNING_RATE
            * (1 - step / steps)
            * float(errors.sum())
            / len(batches[0].labels)
        )

        gradient = batch.by_feature(errors, rows.values).astype(np.float32)
        scales[present] = scale = np.sqrt(
            np.square(previous_scale) + np.square(gradient)
        )
        linear_accum[present] = linear_term = (
            linear_accum[present]
            - gradient
            + (scale - previous_scale) / WEIGHT_LEARNING_RATE * batch_weights
        )
        l1_accum[present] = l1_threshold = (
            l1_accum[present] + batch.counts * l1_penalties[present]
        )
        weights[present] = (
            WEIGHT_LEARNING_RATE
            * np.copysign(
                np.maximum(np.abs(linear_term) - l1_threshold, 0), linear_term
            )
            / scale
        )
    return bias, weights


def _compute_priors(
    batches: list[_Minibatch], n_features: int, sparsity: float, noise_penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the prior log-odds, the features associated with the label, and each weight's L1 penalty per occurrence."""
    n_rows = sum(len(batch.labels) for batch in batches)
    n_positives = sum(batch.labels.sum() for batch in batches)
    feature_counts, positive_counts = np.zeros((2, n_features))
    for batch in batches:
        feature_counts[batch.present] += batch.counts
        positive_counts[batch.present] += batch.by_feature(batch.labels)

    bias = float(np.log((n_positives + 1) / (n_rows - n_positives + 1)))
    rates = (positive_counts + sigmoid(bias)) / (feature_counts + 1)
    association = _g_statistic(feature_counts, positive_counts, n_rows, n_positives)
    l1_penalties = (
        sparsity
        * np.sqrt(feature_counts)
        / np.square(np.log(rates / (1 - rates)) - bias).clip(1)
    )
    l1_penalties += noise_penalty * sigmoid((ASSOCIATION_THRESHOLD - association) / 2)
    return (
        bias,
        np.flatnonzero(association > ASSOCIATION_THRESHOLD),
        (l1_penalties / feature_counts.clip(1)).astype(np.float32),
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _g_statistic(
    feature_counts: np.ndarray,
    positive_counts: np.ndarray,
    n_rows: int,
    n_positives: int,
) -> np.ndarray:
    """Return the G-statistic for independence between each feature's presence and the label."""

    def log_likelihood(n: np.ndarray | int, k: np.ndarray | int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(n, 1))
            for count in (k, n - k)
        )

    split_log_likelihood = log_likelihood(
        feature_counts, positive_counts
    ) + log_likelihood(n_rows - feature_counts, n_positives - positive_counts)
    return 2 * (split_log_likelihood - log_likelihood(n_rows, n_positives))


def logistic_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood of each row's label."""
    return np.logaddexp(0, (1 - 2 * labels) * logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
