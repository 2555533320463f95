"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Each tree samples a random ``feature_share`` of the features, so the model uses all predictive features
    instead of only the first that fits. ``min_gain`` prevents overfitting to isolated mislabeled samples.
    """

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    bins: int = 255
    l2: float = 1.0
    min_gain: float = 1.5
    feature_share: float = 0.35
    seed: int = 0


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, traversing all trees for all samples one level at a time."""
        num_trees, num_inner_nodes = self.features.shape
        sample_idx = np.arange(len(samples))[:, None]
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_inner_nodes.bit_length()):
            node_idx = (
                2 * node_idx
                + 1
                + (
                    samples[sample_idx, self.features[tree_idx, node_idx]]
                    > self.thresholds[tree_idx, node_idx]
                )
            )
        return sigmoid(
            self.base + self.leaves[tree_idx, node_idx - num_inner_nodes].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> FlatTrees:
    """Fit the trees by minimizing logistic loss with Newton steps. With no samples, the model always predicts 0.5."""
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    num_inner_nodes = 2**config.depth - 1
    features = np.zeros((config.trees, num_inner_nodes), np.int64)
    thresholds = np.full((config.trees, num_inner_nodes), np.inf)
    leaves = np.zeros((config.trees, num_inner_nodes + 1))
    bin_edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )

    log_odds = np.full(len(labels), base_log_odds)
    sample_idx = np.arange(len(labels))
    rng = np.random.default_rng(config.seed)
    for tree_idx in range(config.trees):
        feature_subset = rng.permutation(len(binned))[
            : int(np.ceil(config.feature_share * len(binned)))
        ]
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_idx = np.zeros(len(labels), np.int64)
        for level in range(config.depth):
            subset_idx, split_bin = _find_best_splits(
                binned[feature_subset], node_idx, 2**level, residuals, hessians, config
            )
            feature = feature_subset[subset_idx]
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree_idx, level_nodes], thresholds[tree_idx, level_nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], sample_idx] > split_bin[node_idx]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_idx, values, num_inner_nodes + 1)
            for values in (residuals, hessians)
        )
        leaves[tree_idx] = config.rate * residual_sum / (hessian_sum + config.l2)
        log_odds += leaves[tree_idx, node_idx]
    return FlatTrees(base_log_odds, features, thresholds, leaves)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values, chosen at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= bins:
        widest_gap_idx = np.argsort(np.diff(distinct), kind="stable")[
            len(midpoints) - bins // 8 :
        ]
        quantile_ranks = np.linspace(0, len(values), bins - len(widest_gap_idx) + 1)[
            1:-1
        ]
        quantile_idx = np.minimum(
            np.searchsorted(np.cumsum(counts), quantile_ranks), len(midpoints) - 1
        )
        midpoints = midpoints[np.union1d(widest_gap_idx, quantile_idx)]
    return np.concatenate([midpoints, np.full(bins - len(midpoints), np.inf)])


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    histogram_idx = binned + node_idx * config.bins

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * config.bins)
                for indices in histogram_idx
            ]
        )
        return (
            histograms.reshape(len(binned), num_nodes, config.bins)
            .cumsum(axis=2)
            .transpose(1, 0, 2)
        )

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + config.l2)

    left_resid = build_cumulative_histograms(residuals)
    left_hess = build_cumulative_histograms(hessians)
    total_resid = left_resid[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gain = (
        score_node(left_resid, left_hess)
        + score_node(total_resid - left_resid, total_hess - left_hess)
        - score_node(total_resid, total_hess)
    )
    gain = gain.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(
        gain.max(axis=1) > config.min_gain, split_bin, config.bins - 1
    )
