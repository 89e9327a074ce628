"""Gradient-boosted decision trees for binary classification, with second-order splits on binned features."""

from dataclasses import dataclass

import numpy as np

BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        tree_idx = np.arange(len(self.leaves))
        n_splits = self.features.shape[1]
        node = np.zeros((len(rows), len(tree_idx)), int)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_idx, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree_idx, node])
        return self.leaves[tree_idx, node - n_splits].sum(axis=1)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> Forest:
    """Fit the ensemble. Each tree takes one Newton step on the logistic loss, with learning rate ``rate``."""
    edges = np.stack([_bin_edges(column) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    margins, fitted_trees = np.zeros(len(rows)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        residual = labels - probs
        hessian = probs * (1 - probs)
        features, bins, leaf = _grow_tree(binned, residual, hessian, depth)
        leaf_values = (
            rate
            * np.bincount(leaf, residual, 2**depth)
            / (np.bincount(leaf, hessian, 2**depth) + _L2_PENALTY)
        )
        margins += leaf_values[leaf]
        fitted_trees.append((features, edges[features, bins], leaf_values))
    return Forest(*map(np.stack, zip(*fitted_trees)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin: distinct values for a low-cardinality column, otherwise quantiles."""
    edges = np.unique(column)
    if len(edges) >= BINS:
        edges = np.unique(
            np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
        )
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return the feature and bin of each split, and the leaf index of each row."""
    node = np.zeros(len(residual), int)
    features = []
    bins = []
    for level in range(depth):
        hist_indices = binned + node * BINS
        left_residual, left_hessian = (
            np.stack(
                [
                    np.bincount(idx, values, BINS << level).reshape(-1, BINS)
                    for idx in hist_indices
                ],
                1,
            ).cumsum(axis=2)
            for values in (residual, hessian)
        )
        right_residual, right_hessian = (
            left[..., -1:] - left for left in (left_residual, left_hessian)
        )
        gain = left_residual**2 / (
            left_hessian + _L2_PENALTY
        ) + right_residual**2 / (right_hessian + _L2_PENALTY)
        feature, split_bin = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), BINS)
        features.append(feature)
        bins.append(split_bin)
        node = 2 * node + (
            binned[feature[node], np.arange(len(node))] > split_bin[node]
        )
    return np.concatenate(features), np.concatenate(bins), node


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map held-out margins to calibrated log-odds (Platt, 1999)."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))

    def log_loss(params: tuple[float, float]) -> float:
        log_odds = params[0] * margins + params[1]
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    return min(
        (
            (scale, shift)
            for scale in np.geomspace(0.25, 4, 25)
            for shift in np.linspace(-2, 2, 21)
        ),
        key=log_loss,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
