"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 128


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per row of each array. The children of node i are 2i + 1 and 2i + 2.

    A value above the threshold goes right. A node that was not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-by-level traversal, vectorized over samples and trees."""
        tree_indices = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute bin edges midway between adjacent values. Per-class quantiles give a rare class its own bins."""
    distinct = np.unique(values)
    if len(distinct) > _MAX_BINS:
        quantile_levels = np.linspace(0, 1, _MAX_BINS // 2 - 1)
        quantiles = [
            np.quantile(values[labels == label], quantile_levels, method="lower")
            for label in np.unique(labels)
        ]
        lower_idx = np.unique(np.searchsorted(distinct, np.concatenate(quantiles)))
    else:
        lower_idx = np.arange(len(distinct))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return np.pad(
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
        (0, _MAX_BINS - len(lower_idx)),
        constant_values=np.inf,
    )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.12,
    l2: float = 2.0,
    min_gain: float = 4.0,
) -> FlatTrees:
    """Fit trees by Newton boosting on the log loss. With no training samples, the model always predicts 0.5.

    A split must reduce the regularized loss by ``min_gain / 2``, which prevents overfitting to noisy labels.
    """
    n_samples, n_features = samples.shape
    weights = weights / (weights.mean() if n_samples else 1)
    base_log_odds = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    splits_shape = (n_trees, 2**depth - 1)
    model = FlatTrees(
        base_log_odds,
        np.zeros(splits_shape, np.int64),
        np.full(splits_shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )
    bin_edges = np.array([_compute_bin_edges(column, labels) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], np.uint8
    )
    log_odds = np.full(n_samples, base_log_odds)
    sample_indices = np.arange(n_samples)

    for tree in range(n_trees):
        probs = _sigmoid(log_odds)
        derivatives = weights * (probs - labels), weights * probs * (1 - probs)
        nodes = np.zeros(n_samples, np.int64)
        for level in range(depth):
            n_nodes, node_offsets = 2**level, nodes * _MAX_BINS
            histograms = [
                [
                    np.bincount(node_offsets + column, d, n_nodes * _MAX_BINS)
                    for column in bins
                ]
                for d in derivatives
            ]
            gradient, hessian = (
                np.array(histograms)
                .reshape(2, n_features, n_nodes, _MAX_BINS)
                .cumsum(axis=3)
                .swapaxes(1, 2)
            )
            left = gradient**2 / (hessian + l2)
            right = (gradient[..., -1:] - gradient) ** 2 / (
                hessian[..., -1:] - hessian + l2
            )
            gains = (left + right - left[..., -1:]).reshape(n_nodes, -1)
            split_features, split_bins = np.divmod(gains.argmax(axis=1), _MAX_BINS)
            split_bins[gains.max(axis=1) <= min_gain] = _MAX_BINS - 1
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[split_features[nodes], sample_indices] > split_bins[nodes]
            )
        gradient, hessian = (np.bincount(nodes, d, 2**depth) for d in derivatives)
        model.leaves[tree] = -learning_rate * gradient / (hessian + l2)
        log_odds += model.leaves[tree, nodes]
    return model
