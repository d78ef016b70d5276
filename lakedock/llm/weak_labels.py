"""Weak supervision: learn from labeling functions that vote 1, -1 or 0 (abstain), without ground truth labels.

Reliability estimation and model fitting both operate on a bounded table of distinct examples and their weights.
"""

from __future__ import annotations

import numpy as np

# Prior on a labeling function's reliability, and the prior's strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20.0

# Assume each labeling function is better than chance, which makes the classes identifiable, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)

_MAX_STEPS = 200
_DESCENT_STEPS, _MOMENTUM = 150, 0.9


def log_odds(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def posterior(
    votes: np.ndarray, reliabilities: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the probability that each example is positive, assuming labeling functions make independent errors."""
    return _sigmoid(log_odds(base_rate) + votes @ log_odds(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation (Dawid and Skene, 1979).

    The positive rate among examples with at least one vote is estimated jointly, starting from ``base_rate``.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    positive_rate = base_rate
    counts = counts * votes.any(axis=1)
    for _ in range(_MAX_STEPS):
        p_positive = posterior(votes, reliabilities, positive_rate)[:, None]
        positive_rate = (counts @ p_positive[:, 0] + base_rate * _PRIOR_VOTES) / (
            counts.sum() + _PRIOR_VOTES
        )
        expected_correct = counts @ (
            p_positive * (votes > 0) + (1 - p_positive) * (votes < 0)
        )
        updated = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    n_features: int,
    targets: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with fixed log-odds ``offsets`` and return its weights.

    Each row of ``features`` lists one example's active feature indices. Uses gradient descent with momentum. Each
    weight's step size is the inverse of a bound on its curvature, so rare features converge as fast as common ones.
    """
    feature_indices = features.ravel()
    features_per_row = features.shape[1]
    curvature = (
        np.bincount(feature_indices, np.repeat(counts, features_per_row), n_features)
        * features_per_row
        / 4
        + penalty
    )
    weights = np.zeros(n_features)
    velocity = np.zeros(n_features)
    for _ in range(_DESCENT_STEPS):
        errors = counts * (_sigmoid(offsets + weights[features].sum(axis=1)) - targets)
        gradient = (
            np.bincount(
                feature_indices, np.repeat(errors, features_per_row), n_features
            )
            + penalty * weights
        )
        velocity = _MOMENTUM * velocity - gradient / curvature
        weights += velocity
    return weights
