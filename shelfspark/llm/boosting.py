"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each feature is discretized into quantile bins. Trees grow level-wise: gradients are summed per
node and bin, and cumulative sums over the bins give the gain of every candidate split at once.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_WEIGHT = 0.25


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per row. Node n has children 2n + 1 and 2n + 2.

    Attributes:
        bias: the initial log-odds, before any tree is applied.
        features: the index of the feature that each internal node splits on.
        thresholds: split thresholds; larger values go right. Infinity if a node does not split.
        leaves: each leaf's contribution to the log-odds.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    learning_rate: float
) -> Forest:
    """Fit a forest by Newton steps on the logistic loss. With no samples, it always predicts 0.5."""
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    forest = Forest(
        float(np.log(positive_rate / (1 - positive_rate))),
        np.zeros((trees, 2**depth - 1), np.intp),
        np.full((trees, 2**depth - 1), np.inf),
        np.zeros((trees, 2**depth)),
    )
    if not len(labels):
        return forest
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )

    log_odds = np.full(len(labels), forest.bias)
    sample_idx = np.arange(len(labels))
    for tree in range(trees):
        probs = _sigmoid(log_odds)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(depth):
            features, bins = _find_best_splits(
                binned, nodes, width, gradients, hessians
            )
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], sample_idx] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        forest.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        log_odds += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: the midpoint between each quantile and the next larger value."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node in a level."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * _BINS + bins, values, width * _BINS) for bins in binned
        ]
        return np.reshape(histograms, (-1, width, _BINS)).swapaxes(0, 1).cumsum(axis=2)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left = np.array([cumulative_histograms(gradients), cumulative_histograms(hessians)])
    parent = left[..., -1:]
    right = parent - left
    is_valid = np.minimum(left[1], right[1]) >= _MIN_LEAF_WEIGHT
    gains = np.where(
        is_valid, score(*left) + score(*right) - score(*parent), 0
    ).reshape(width, -1)
    features, bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 0, bins, _BINS - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
