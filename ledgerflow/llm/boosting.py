"""Gradient-boosted decision trees for binary classification, with score calibration."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of the feature matrix."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[sample_idx, self.features[tree_idx, nodes]]
                    > self.cuts[tree_idx, nodes]
                )
            )
        return self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    num_features = binned.shape[1]
    histogram_idx = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + binned
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histogram = np.bincount(
            histogram_idx,
            np.repeat(values, num_features),
            num_nodes * num_features * _BINS,
        )
        left = histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    gain = sum(
        g**2 / (h + _REGULARIZATION)
        for g, h in zip(compute_split_sums(gradient), compute_split_sums(hessian))
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _BINS)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, splitting at feature quantiles."""
    bin_edges = np.quantile(
        samples, np.arange(1, _BINS + 1) / _BINS, axis=0, method="lower"
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )
    margins = np.zeros(len(samples))
    fitted_trees = []
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        gradient, hessian = labels - probabilities, probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), np.int64)
        features, thresholds = [], []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, 2**level, gradient, hessian
            )
            nodes = 2 * nodes + (
                binned[np.arange(len(samples)), split_features[nodes]]
                > split_bins[nodes]
            )
            features.extend(split_features)
            thresholds.extend(bin_edges[split_features, split_bins])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (gradient, hessian)
        )
        leaf_values = learning_rate * gradient_sums / (hessian_sums + _REGULARIZATION)
        margins += leaf_values[nodes]
        fitted_trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds."""
    num_positives = labels.sum()
    num_negatives = len(labels) - num_positives
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design @ weights)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Find the threshold that maximizes recall subject to ``min_precision`` on held-out scores.

    Return the midpoint between the score of the last true positive and the next score, or infinity
    if no threshold reaches the required precision.
    """
    order = np.argsort(-scores, kind="stable")
    scores = np.append(scores[order], 0.0)
    labels = labels[order]
    meets_precision = labels & (
        np.cumsum(labels) >= min_precision * np.arange(1, len(labels) + 1)
    )
    if not meets_precision.any():
        return np.inf
    last_idx = np.flatnonzero(meets_precision)[-1]
    return float(scores[last_idx : last_idx + 2].mean())
