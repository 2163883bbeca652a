"""Sparse L1-regularized logistic regression, fitted by coordinate descent over a growing working set."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NEW_FEATURES_PER_SWEEP = 32
# A weight has converged when updating it would reduce the loss by at most this much. For scale, one example with
# sample weight 1 and predicted probability 0.5 has a loss of 0.69.
TOLERANCE = 1e-4


class Feature(NamedTuple):
    """A sparse feature column: its nonzero row indices, the values in those rows, and the L1 penalty on its weight."""

    rows: np.ndarray
    values: np.ndarray | float
    penalty: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Sequence[Feature], labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the feature weights and the predicted probability of every example.

    Examples with zero sample weight do not affect the fit. Sweeps continue until no weight, active or inactive, can
    reduce the penalized loss, so the number of nonzero weights is not capped. Feature values must be in [-1, 1], which
    ensures that every step reduces the loss and that the sweeps terminate.
    """
    weights = np.zeros(len(features))
    logits = np.zeros(len(labels))
    penalties = np.array([feature.penalty for feature in features])
    columns = np.repeat(
        np.arange(len(features)), [len(feature.rows) for feature in features]
    )
    all_rows = np.concatenate([feature.rows for feature in features])
    all_values = np.concatenate(
        [np.broadcast_to(feature.values, feature.rows.shape) for feature in features]
    )
    while True:
        probs = sigmoid(logits)
        residuals = sample_weights * (labels - probs)
        variances = sample_weights * probs * (1 - probs)
        grad = np.bincount(columns, residuals[all_rows] * all_values, len(features))
        kkt_violations = np.where(
            weights == 0,
            np.abs(grad) - penalties,
            np.abs(grad - np.sign(weights) * penalties),
        )
        curvatures = (
            np.bincount(columns, variances[all_rows] * all_values**2, len(features))
            + 1e-3
        )
        if not (kkt_violations > np.sqrt(2 * TOLERANCE * curvatures)).any():
            return weights, probs
        candidates = np.flatnonzero((weights == 0) & (kkt_violations > 0))
        new_features = candidates[
            np.argsort(-kkt_violations[candidates], kind="stable")[
                :NEW_FEATURES_PER_SWEEP
            ]
        ]
        for i in [*np.flatnonzero((weights != 0) | (penalties == 0)), *new_features]:
            rows, values, penalty = features[i]
            probs = sigmoid(logits[rows])
            weighted_values = sample_weights[rows] * values
            curvature = (weighted_values * values) @ (probs * (1 - probs)) + 1e-3
            newton_weight = (
                weights[i] + weighted_values @ (labels[rows] - probs) / curvature
            )
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - penalty / curvature, 0.0
            )
            # Clip the step to avoid overshooting, since the curvature is only valid locally.
            step = min(max(soft_thresholded - weights[i], -1.0), 1.0)
            weights[i] += step
            logits[rows] += step * values
