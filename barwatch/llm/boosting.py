"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are quantile-binned once. Each tree is grown level-wise from histograms of the gradient
and Hessian of the logistic loss. Trees are complete, so the children of node ``i`` are ``2i + 1``
and ``2i + 2``. Inference is vectorised across all rows and trees, one level per NumPy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as arrays, one row per tree. Samples above a split threshold go right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_hessian: float = 0.2

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to 0/1 labels. With no training samples, it always predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        base_margin = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            predicted = _sigmoid(margins)
            gradient, hessian = predicted - labels, predicted * (1 - predicted)
            features, bins, leaf = self._grow(binned, gradient, hessian)
            sums = [
                np.bincount(leaf, weights, 2**self.depth)
                for weights in (gradient, hessian)
            ]
            leaf_values = -self.learning_rate * sums[0] / (sums[1] + self.l2)
            margins += leaf_values[leaf]
            fitted_trees.append((features, edges[features, bins], leaf_values))
        return TreeEnsemble(base_margin, *map(np.array, zip(*fitted_trees)))

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges midway between each quantile and the next distinct value.

        The last edge is infinite.
        """
        sorted_values = np.append(np.sort(column), [np.inf, np.inf])
        quantiles = sorted_values[
            np.arange(1, self.bins + 1) * len(column) // self.bins
        ]
        return (
            quantiles
            + sorted_values[np.searchsorted(sorted_values[:-1], quantiles, "right")]
        ) / 2

    def _grow(
        self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple:
        """Grow a tree; return each node's split feature and bin, and each sample's leaf index."""
        node = np.zeros(len(gradient), np.intp)
        features = []
        bins = []
        for level in range(self.depth):
            hist_indices, hist_size = node * self.bins + binned, 2**level * self.bins
            left_g, left_h = (
                np.array(
                    [
                        np.bincount(indices, weights, hist_size)
                        for indices in hist_indices
                    ]
                )
                .reshape(len(binned), -1, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
                for weights in (gradient, hessian)
            )
            right_g = left_g[..., -1:] - left_g
            right_h = left_h[..., -1:] - left_h
            gain = left_g**2 / (left_h + self.l2) + right_g**2 / (right_h + self.l2)
            # The last bin sends every sample left, which represents no split.
            gain[..., :-1][
                np.minimum(left_h, right_h)[..., :-1] < self.min_leaf_hessian
            ] = -np.inf
            feature, split_bin = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), self.bins
            )
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
            features.append(feature)
            bins.append(split_bin)
        return np.concatenate(features), np.concatenate(bins), node


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
