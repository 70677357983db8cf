"""Gradient-boosted decision trees for binary classification on small integer features.

Trees are complete binary trees stored as arrays, so scoring is vectorized across rows.
"""

from typing import NamedTuple

import numpy as np

from cardwatch.llm.calibration import sigmoid

# Feature values range from 0 to this value, inclusive.
MAX_FEATURE_VALUE = 63

_L2_PENALTY = 1.0


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    shape = (num_nodes, bins.shape[1], MAX_FEATURE_VALUE + 1)
    flat_indices = (nodes[:, None] * shape[1] * shape[2] + bins).ravel()
    left_grad, left_hess = (
        np.bincount(flat_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for values in (gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), shape[2])


class BoostedTrees(NamedTuple):
    """A tree ensemble, stored as split features, split thresholds and leaf values per tree.

    The root is node 1. From node n a row goes to 2n, or to 2n + 1 if it is above the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample by summing its leaf values across trees."""
        num_trees, num_leaves = self.leaves.shape
        tree_indices = np.arange(num_trees)
        sample_indices = np.arange(len(samples))[:, None]
        nodes = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = samples[sample_indices, self.features[tree_indices, nodes]]
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_leaves].sum(axis=1)

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 6,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Grow each tree level by level from gradient and Hessian histograms of the log loss."""
        shape = (num_trees, 2**depth)
        sample_indices = np.arange(len(samples))
        model = cls(
            np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape)
        )
        bins = samples + np.arange(samples.shape[1]) * (MAX_FEATURE_VALUE + 1)
        log_odds = np.zeros(len(samples))
        for features, thresholds, leaves in zip(*model, strict=True):
            probabilities = sigmoid(log_odds)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.ones(len(samples), np.int64)
            for num_nodes in 2 ** np.arange(depth):
                level = slice(num_nodes, 2 * num_nodes)
                splits = _find_best_splits(
                    bins, nodes - num_nodes, num_nodes, residuals, hessians
                )
                features[level], thresholds[level] = splits
                nodes = 2 * nodes + (
                    samples[sample_indices, features[nodes]] > thresholds[nodes]
                )
            leaf_indices = nodes - len(leaves)
            residual_sum, hessian_sum = (
                np.bincount(leaf_indices, x, len(leaves)) for x in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            log_odds += leaves[leaf_indices]
        return model
