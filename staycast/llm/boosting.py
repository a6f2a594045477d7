"""Histogram-based gradient-boosted trees for binary (0/1) classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.1
    l2: float = 5.0
    min_leaf_rows: int = 3
    min_gain: float = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row, in heap order: the children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Minimise the logistic loss with one Newton step per tree. With no samples, the model always predicts 0.5."""
    n_leaves = 2**params.depth
    base_score = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((params.n_trees, n_leaves - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((params.n_trees, n_leaves))
    if not len(samples):
        return BoostedTrees(base_score, features, thresholds, leaves)

    edges = np.array(
        [_compute_bin_edges(column, params.n_bins) for column in samples.T]
    )
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    log_odds = np.full(len(samples), base_score)
    for tree in range(params.n_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, residuals, hessians, params
            )
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        steps = np.bincount(nodes, residuals, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + params.l2
        )
        leaves[tree] = params.learning_rate * steps
        log_odds += leaves[tree, nodes]
    return BoostedTrees(base_score, features, thresholds, leaves)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two distinct values. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin of the left child for each of the `n_nodes` nodes in a level."""
    flat_bins = nodes * params.n_bins + bins

    def sum_by_side(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(ids, weights, n_nodes * params.n_bins).reshape(n_nodes, -1)
            for ids in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    def score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return residual**2 / (hessian + params.l2)

    (g_left, g_right), (h_left, h_right) = sum_by_side(residuals), sum_by_side(hessians)
    gains = (
        score(g_left, h_left)
        + score(g_right, h_right)
        - score(g_left + g_right, h_left + h_right)
    )
    gains = np.where(
        np.minimum(*sum_by_side(None)) >= params.min_leaf_rows, gains, 0
    ).reshape(n_nodes, -1)
    best_splits = np.where(
        gains.max(axis=1) > params.min_gain, gains.argmax(axis=1), params.n_bins - 1
    )
    return np.divmod(best_splits, params.n_bins)
