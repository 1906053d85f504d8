"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 32
_L2_PENALTY = 1.0
_MIN_ROWS_PER_LEAF = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row, with nodes in breadth-first order."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on logistic loss with histogram-based splits."""
        edges = np.array([_compute_bin_edges(column) for column in x.T])
        binned = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, x.T)])
        margins, trees = np.zeros(len(x)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes, splits = np.zeros(len(x), int), []
            for level in range(depth):
                features, bins = _find_best_splits(
                    binned, nodes, 2**level, residuals, hessians
                )
                nodes = 2 * nodes + (
                    binned[np.arange(len(x)), features[nodes]] > bins[nodes]
                )
                splits.append((features, edges[features, bins]))
            resid_sum, hess_sum = (
                np.bincount(nodes, w, 2**depth) for w in (residuals, hessians)
            )
            leaves = learning_rate * resid_sum / (hess_sum + _L2_PENALTY)
            margins += leaves[nodes]
            trees.append((*map(np.concatenate, zip(*splits)), leaves))
        return cls(*map(np.array, zip(*trees)))

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class."""
        tree_ids = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(x), len(tree_ids)), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(x, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class IsotonicMap:
    """Isotonic regression: the best-fit non-decreasing mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicMap:
        """Fit with the pool adjacent violators algorithm, interpolating linearly between pools."""
        values, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for value, positives, size in zip(values, np.bincount(inverse, labels), counts):
            lower_bound = value
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                lower_bound, _, prev_positives, prev_size = pools.pop()
                positives = positives + prev_positives
                size = size + prev_size
            pools.append((lower_bound, value, positives, size))
        stats = np.array(pools)
        return cls(stats[:, :2].ravel(), np.repeat(stats[:, 2] / stats[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return edges between distinct values. The first always isolates the minimum (usually 0)."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _MAX_BINS).round().astype(int)]


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""
    n_features = binned.shape[1]
    bin_ids = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _MAX_BINS + binned
    ).ravel()

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        hist = np.bincount(
            bin_ids, np.repeat(values, n_features), n_nodes * n_features * _MAX_BINS
        )
        left = hist.reshape(n_nodes, n_features, _MAX_BINS).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    gains = (sum_by_child(residuals) ** 2 / (sum_by_child(hessians) + _L2_PENALTY)).sum(
        axis=0
    )
    is_valid = (sum_by_child(np.ones(len(nodes))) >= _MIN_ROWS_PER_LEAF).all(axis=0)
    is_valid[:, :, -1] = True
    return np.divmod(
        np.where(is_valid, gains, -1).reshape(n_nodes, -1).argmax(axis=1), _MAX_BINS
    )
