"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Both steps take distinct rows and their counts, so a whole corpus can be aggregated beforehand.
"""

from __future__ import annotations

import numpy as np

# Prior labeler accuracy, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTE_COUNT = 20
_ACCURACY_RANGE = (0.5, 0.95)
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000

Probabilities = np.ndarray | float


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: Probabilities
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    A vote is 1, -1, or 0 to abstain. `prior` is the prior probability of the positive class, either
    global or per row. As in the Dawid-Skene model, labeler errors are assumed independent, so a
    labeler that agrees with the others gets a higher weight.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTE_COUNT
    for _ in range(_MAX_ITERATIONS):
        posteriors = combine_votes(votes, accuracies, prior)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        prev_accuracies = accuracies
        accuracies = (
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTE_COUNT) / total_votes
        ).clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def combine_votes(
    votes: np.ndarray, accuracies: np.ndarray, prior: Probabilities
) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return _sigmoid(_log_odds(prior) + votes @ _log_odds(accuracies))


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    penalty: float = 0.01,
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to soft labels using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + penalty * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _log_odds(probabilities: Probabilities) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
