"""Multinomial logistic regression on sparse binary features, with calibrated probabilities and abstention."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_STEPS, _STEP_SIZE, _MOMENTUM = 200, 1.0, 0.95
_L1_PENALTY = 5e-6
_TEMPERATURES = np.geomspace(0.5, 8, 33)


class Classifier(NamedTuple):
    """A feature-by-class weight matrix, with intercepts in the last row, and per-class confidence thresholds."""

    weights: np.ndarray
    thresholds: list[float]


class _Examples:
    """A sparse binary design matrix in coordinate (COO) format, with an intercept column appended."""

    def __init__(self, features: Sequence[Sequence[int]], width: int):
        self.columns = np.array(
            [index for row in features for index in (*row, width)], np.int64
        )
        self.rows = np.repeat(
            np.arange(len(features)), [len(row) + 1 for row in features]
        )
        self.shape = len(features), width + 1

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self.rows, col[self.columns], self.shape[0])
                for col in weights.T
            ]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self.columns, col[self.rows], self.shape[1])
                for col in errors.T
            ]
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _fit_weights(examples: _Examples, targets: np.ndarray) -> np.ndarray:
    """Minimise L1-penalised log loss by accelerated proximal gradient descent, ignoring all-zero ``targets`` rows."""
    # Balance the classes. Featureless rows are common in any corpus, so weight them separately to avoid
    # diluting their class.
    has_features = np.bincount(examples.rows) > 1
    strata = np.hstack(
        [targets * has_features[:, None], targets * ~has_features[:, None]]
    )
    sample_weights = strata @ (1 / np.maximum(strata.sum(axis=0), 1))
    # Upweight the last class so that it outweighs any other class that a text merely mentions.
    sample_weights *= np.where(targets[:, -1] * has_features, targets.shape[1] / 2, 1)
    sample_weights /= sample_weights.sum()
    # Use larger steps for rare features; otherwise small families would need thousands of iterations.
    step_sizes = _STEP_SIZE / np.sqrt(
        examples.gradient(sample_weights[:, None]) + 1 / len(sample_weights)
    )
    weights = lookahead = np.zeros((examples.shape[1], targets.shape[1]))
    for _ in range(_STEPS):
        errors = (
            np.exp(_log_softmax(examples.logits(lookahead))) - targets
        ) * sample_weights[:, None]
        updated = lookahead - step_sizes * examples.gradient(errors)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1_PENALTY, 0
        )
        weights, lookahead = thresholded, thresholded + _MOMENTUM * (
            thresholded - weights
        )
    return weights


def fit_classifier(
    features: Sequence[Sequence[int]],
    labels: np.ndarray,
    held_out: np.ndarray,
    shape: tuple[int, int],
    n_families: int,
    false_accept_rate: float,
) -> Classifier:
    """Fit a classifier on the training examples and calibrate it on the ``held_out`` examples.

    ``shape`` is (feature count, class count); the first ``n_families`` classes are licence families. The weights
    are scaled by the temperature with the lowest held-out log loss. A family's threshold is the conformal
    quantile exceeded by at most ``false_accept_rate`` of each non-family class, with a minimum of 0.5.
    """
    examples = _Examples(features, shape[0])
    targets = np.eye(shape[1])[labels]
    weights = _fit_weights(examples, targets * ~held_out[:, None])
    logits = examples.logits(weights)[held_out]
    temperature = max(
        _TEMPERATURES,
        key=lambda t: (_log_softmax(logits / t) * targets[held_out]).sum(),
    )
    probabilities = np.exp(_log_softmax(logits / temperature))[:, :n_families]
    thresholds = np.full(shape[1], 0.5)
    for negative_class in range(n_families, shape[1]):
        if count := len(
            sorted_probs := np.sort(
                probabilities[labels[held_out] == negative_class], axis=0
            )
        ):
            quantile = sorted_probs[
                min(math.ceil((count + 1) * (1 - false_accept_rate)), count) - 1
            ]
            thresholds[:n_families] = np.maximum(thresholds[:n_families], quantile)
    return Classifier(weights / temperature, thresholds.tolist())
