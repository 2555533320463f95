"""Weak supervision: estimate labeler accuracies by expectation-maximisation, then train a classifier."""

import numpy as np

from fareline.llm.arrays import group_indices
from fareline.llm.boosting import sigmoid


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    assumed: np.ndarray,
    prior_strength: float = 50.0,
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, without ground-truth labels.

    ``votes`` has one row of -1, 0 (abstain) and 1 per vote pattern, and ``counts`` holds each pattern's frequency.
    Labeler errors are assumed to be independent. ``assumed`` holds the prior accuracies, weighted as
    ``prior_strength`` observed votes. Patterns with fewer than two votes are uninformative and are excluded.
    """
    informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[informative]
    counts = counts[informative]
    accuracies = assumed
    for _ in range(200):
        positive_probs = soft_labels(votes, accuracies)
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        estimated = (expected_correct + prior_strength * assumed) / (
            counts @ (votes != 0) + prior_strength
        )
        previous = accuracies
        accuracies = np.clip(estimated, 0.55, 0.999)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_logistic(
    features: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l2: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels. ``counts`` is the number of hashed ``features`` per example."""
    active_features, columns = np.unique(features, return_inverse=True)
    example_idx = group_indices(counts)
    weights = np.zeros(len(active_features))
    grad_sq_sum = np.full(len(active_features), 1.0)
    for _ in range(400):
        errors = logistic_scores(weights, columns, counts) - labels
        gradient = (
            np.bincount(columns, errors[example_idx], len(active_features))
            + l2 * weights
        )
        grad_sq_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return np.bincount(active_features, weights, num_features).astype(np.float32)


def logistic_scores(
    weights: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the predicted probability of the positive class for each example."""
    return sigmoid(np.bincount(group_indices(counts), weights[features], len(counts)))
