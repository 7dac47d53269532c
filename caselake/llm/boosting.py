"""Gradient-boosted trees for binary classification, fitted on a bounded sample and run in tasks.

The trees are oblivious: all nodes at a given level share the same split. Scoring a batch of rows
therefore takes only a few vectorized comparisons and one leaf lookup per tree.
"""

from dataclasses import dataclass

import numpy as np

_MAX_SPLIT_CANDIDATES = 31
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Split features and thresholds per tree and level, and log-odds values per tree and leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of the feature matrix."""
        log_odds = np.zeros(len(X))
        bit_weights = 2 ** np.arange(self.cuts.shape[1])[::-1]
        for features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.leaves
        ):
            log_odds += leaf_values[(X[:, features] > thresholds) @ bit_weights]
        return log_odds


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    X: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees that minimize logistic loss, using Newton boosting and histogram-based splits."""
    thresholds = np.array([_candidate_thresholds(column) for column in X.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, X.T)]
    )
    global_bins = bins + (_MAX_SPLIT_CANDIDATES + 1) * np.arange(len(bins))[:, None]
    margins, trees = np.zeros(len(X)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes, splits = np.zeros(len(X), np.int64), []
        for level in range(depth):
            feature, split_bin = _find_best_split(
                global_bins, nodes, 2**level, residuals, hessians
            )
            nodes = 2 * nodes + (bins[feature] > split_bin)
            splits.append((feature, thresholds[feature, split_bin]))
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        leaf_values = learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        margins += leaf_values[nodes]
        trees.append((*zip(*splits), leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that calibrate held-out margins (Platt scaling; Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs) - coefs)
    return coefs


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, evenly subsampled or repeated to a fixed count."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2 if len(values) > 1 else values
    return midpoints[
        np.linspace(0, len(midpoints) - 1, _MAX_SPLIT_CANDIDATES).round().astype(int)
    ]


def _find_best_split(
    global_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    shape = len(global_bins), _MAX_SPLIT_CANDIDATES + 1, n_nodes
    hist_idx = (global_bins * n_nodes + nodes).ravel()
    cum_residual, cum_hessian = (
        np.bincount(hist_idx, np.tile(values, len(global_bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    gains = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
    gains += (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + _L2_REGULARIZATION
    )
    return divmod(int(gains[:, :-1].sum(axis=2).argmax()), _MAX_SPLIT_CANDIDATES)
