"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays.

See Ke et al., "LightGBM: a highly efficient gradient boosting decision tree" (2017).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, in heap order: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its value for ``features[tree, n]`` exceeds ``thresholds[tree, n]``. Nodes
    with too little gain to split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all ``samples`` one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Newton boosting with log loss. Split candidates are the ``bins`` quantiles of each feature."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    rate: float = 0.2
    l2: float = 1.0
    least_gain: float = 0.01

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to ``labels`` in [0, 1]. With no samples, the model always predicts 0.5."""
        edges = np.stack([self._edges(col) for col in samples.T])
        binned = np.stack(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, samples.T, strict=True)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        shape = (self.trees, 2**self.depth - 1)
        forest = Forest(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros((self.trees, 2**self.depth)),
            prior,
        )
        margins = np.full(len(labels), prior)
        for tree in range(self.trees):
            probs = _sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for level in range(self.depth):
                num_nodes = 2**level
                features, split_bins = self._best_splits(
                    binned, nodes, num_nodes, gradients, hessians
                )
                forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
                forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    binned[features[nodes], np.arange(len(labels))] > split_bins[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, values, 2**self.depth)
                for values in (gradients, hessians)
            )
            forest.leaves[tree] = -self.rate * grad_sum / (hess_sum + self.l2)
            margins += forest.leaves[tree, nodes]
        return forest

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge, midway between a quantile and the next value. The last bin is unbounded."""
        if not len(values):
            return np.full(self.bins, np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        sorted_values = np.append(np.sort(values), np.inf)
        return (
            quantiles
            + sorted_values[np.searchsorted(sorted_values, quantiles, side="right")]
        ) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        bin_ids = binned + nodes * self.bins

        def cumulative_histograms(values: np.ndarray) -> np.ndarray:
            hists = [
                np.bincount(ids, values, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for ids in bin_ids
            ]
            return np.stack(hists, axis=1).cumsum(axis=2)

        grad_sum = cumulative_histograms(gradients)
        hess_sum = cumulative_histograms(hessians)
        left_score = grad_sum**2 / (hess_sum + self.l2)
        right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + self.l2
        )
        gains = (left_score + right_score - left_score[..., -1:]).reshape(num_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(
            gains.max(axis=1) > self.least_gain, split_bins, self.bins - 1
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
