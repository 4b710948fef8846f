"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and uses a heap layout: the children of node i are 2i + 1 and 2i + 2. An
unsplit node has an infinite threshold and routes all rows left. Traversal can therefore be
vectorised across all rows and trees, one level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    min_leaf_rows: int = 5
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble, with a feature and threshold per internal node and a value per leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            go_right = (
                samples[row, self.features[tree, nodes]] > self.thresholds[tree, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return _sigmoid(self.base + self.leaves[tree, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the log loss. With no samples, the model predicts 0.5."""
    n_internal = 2**config.depth - 1
    ensemble = TreeEnsemble(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, n_internal), np.int64),
        thresholds=np.full((config.trees, n_internal), np.inf),
        leaves=np.zeros((config.trees, n_internal + 1)),
    )
    if not len(labels):
        return ensemble
    edges = np.stack([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(cuts, column) for cuts, column in zip(edges, samples.T)]
    )
    margins = np.full(len(labels), ensemble.base)
    row_indices = np.arange(len(labels))
    for tree in range(config.trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in (2**level for level in range(config.depth)):
            features, bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, config
            )
            ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, w, n_internal + 1) for w in (gradients, hessians)
        )
        ensemble.leaves[tree] = (
            -config.learning_rate * grad_sum / (hess_sum + config.l2)
        )
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent distinct values."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed left for each node in a tree level."""
    n_bins = config.bins
    hist_indices = nodes * n_bins + binned

    def build_cumulative_hist(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * n_bins).reshape(-1, n_bins)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left = np.stack(
        [build_cumulative_hist(weights) for weights in (gradients, hessians, None)]
    )
    parent = left[..., -1:]
    right = parent - left
    scores = [stats[0] ** 2 / (stats[1] + config.l2) for stats in (left, right, parent)]
    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(is_valid, scores[0] + scores[1] - scores[2], -np.inf).reshape(
        n_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(
        gains.max(axis=1) > config.min_gain, split_bins, n_bins - 1
    )
