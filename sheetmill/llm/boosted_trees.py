"""Gradient-boosted decision trees for binary classification, with probability calibration.

Trees are fitted sequentially to the Newton step of the logistic loss, as in Chen and Guestrin,
"XGBoost" (2016). Features are small integers, so every possible split is evaluated from one
histogram per level. All trees are complete, so they are traversed by index arithmetic.
"""

from typing import NamedTuple

import numpy as np

N_BINS = 32


class Forest(NamedTuple):
    """Arrays indexed by tree and heap-ordered node. A row goes right if its feature > ``cuts``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of features."""
        n_trees, n_leaves = self.leaves.shape
        tree_idx = np.arange(n_trees)
        row_idx = np.arange(len(rows))[:, None]
        nodes = np.ones((len(rows), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = rows[row_idx, self.features[tree_idx, nodes]]
            nodes = 2 * nodes + (values > self.cuts[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - n_leaves].sum(axis=1)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_penalty: float = 2.0,
) -> Forest:
    """Fit to integer features below ``N_BINS``. ``l2_penalty`` shrinks leaves with few rows."""
    examples, weights = np.unique(
        np.column_stack([rows, labels]), axis=0, return_counts=True
    )
    rows, labels = examples[:, :-1], examples[:, -1]
    n_rows, n_features = rows.shape
    feature_bins = np.arange(n_features) * N_BINS + rows
    shape = (n_trees, 1 << depth)
    forest = Forest(np.zeros(shape, np.intp), np.zeros(shape, np.intp), np.zeros(shape))
    margins = np.zeros(n_rows)
    for features, thresholds, leaves in zip(*forest):
        probs = logistic(margins)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        node_idx = np.zeros(n_rows, np.intp)
        for width in 1 << np.arange(depth):
            bins = (node_idx[:, None] * n_features * N_BINS + feature_bins).ravel()
            grad_sum, hess_sum = (
                np.bincount(
                    bins, np.repeat(values, n_features), width * n_features * N_BINS
                )
                .reshape(width, n_features, N_BINS)
                .cumsum(axis=2)
                for values in (gradients, hessians)
            )
            gains = grad_sum**2 / (hess_sum + l2_penalty)
            gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
                hess_sum[..., -1:] - hess_sum + l2_penalty
            )
            best_features, best_bins = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), N_BINS
            )
            features[width : 2 * width], thresholds[width : 2 * width] = (
                best_features,
                best_bins,
            )
            node_idx = 2 * node_idx + (
                rows[np.arange(n_rows), best_features[node_idx]] > best_bins[node_idx]
            )
        grad_sum, hess_sum = (
            np.bincount(node_idx, values, len(leaves))
            for values in (gradients, hessians)
        )
        leaves[:] = -learning_rate * grad_sum / (hess_sum + l2_penalty)
        margins += leaves[node_idx]
    return forest


class Calibration(NamedTuple):
    """The observed positive rate (``shares``) at each of the ascending ``margins``."""

    margins: np.ndarray
    shares: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input gives probability 0."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    counts = np.bincount(inverse)
    pools = []
    for n_samples, n_positive, margin_sum in zip(
        counts, np.bincount(inverse, labels), unique_margins * counts
    ):
        pool = np.array([n_samples, n_positive, margin_sum])
        while pools and pools[-1][1] * pool[0] > pool[1] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    n_samples, n_positive, margin_sums = np.transpose(pools or [(1, 0, 0)])
    return Calibration(margin_sums / n_samples, n_positive / n_samples)


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision``.

    Returns infinity if no threshold does.
    """
    for threshold in np.unique(np.maximum(np.append(probabilities, 0), 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
