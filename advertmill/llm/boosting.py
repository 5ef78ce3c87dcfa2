"""Histogram-based gradient-boosted trees for binary classification.

Features are quantile-binned once, and all splits at a tree level are found from a single gradient
histogram. Each tree is a complete binary tree stored in heap order, so the model is three flat
arrays and prediction is vectorised over all rows and trees, with one step per level.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training gradient-boosted trees."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class BoostedTreesModel:
    """A fitted ensemble with a feature and threshold per internal node and log-odds per leaf.

    The children of node `n` are `2n + 1` and, for values above the threshold, `2n + 2`. A node that
    does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        trees = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(X), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(X, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    X: np.ndarray, y: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTreesModel:
    """Fit with Newton steps on the logistic loss. With no training rows, the model predicts 0.5."""
    base_score = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    shape = params.trees, 2**params.depth - 1
    leaves = np.zeros((params.trees, 2**params.depth))
    model = BoostedTreesModel(
        base_score, np.zeros(shape, np.int64), np.full(shape, np.inf), leaves
    )
    if not len(X):
        return model

    bin_edges = np.array([_compute_bin_edges(column, params.bins) for column in X.T])
    binned = np.array(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, X.T)]
    )
    rng = np.random.default_rng(params.seed)
    log_odds = np.full(len(X), base_score)
    for tree in range(params.trees):
        predicted = _sigmoid(log_odds)
        gradients, hessians = y - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(bin_edges))[
            : math.ceil(params.feature_share * len(bin_edges))
        ]
        nodes = np.zeros(len(X), np.int64)
        for level in range(params.depth):
            num_nodes = 2**level
            hist_indices = nodes * params.bins + binned[sampled_features]
            best_idx, split_bin = _find_best_splits(
                hist_indices, num_nodes, gradients, hessians, params
            )
            feature = sampled_features[best_idx]
            level_slice = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level_slice] = feature
            model.thresholds[tree, level_slice] = bin_edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(X))] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 2 * num_nodes)
            for weights in (gradients, hessians)
        )
        leaves[tree] = params.learning_rate * grad_sum / (hess_sum + params.ridge)
        log_odds += leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midway between each quantile and the next larger value, or inf."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[distinct.searchsorted(quantiles, "right")]) / 2


def _find_best_splits(
    hist_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    `hist_indices` holds the flattened (node, bin) histogram index for each feature and row.
    """
    hist_size = num_nodes * params.bins

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histogram = np.array(
            [np.bincount(indices, weights, hist_size) for indices in hist_indices]
        )
        left = (
            histogram.reshape(len(hist_indices), num_nodes, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.stack([left, left[..., -1:] - left])

    grad_sum, hess_sum, row_count = map(compute_child_sums, (gradients, hessians, None))
    scores = (grad_sum**2 / (hess_sum + params.ridge)).sum(axis=0)
    is_valid = row_count.min(axis=0) >= params.min_leaf_rows
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
