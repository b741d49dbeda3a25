"""Sparse multinomial logistic regression with follow-the-regularised-leader (FTRL) and temperature scaling.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al., "On calibration of
modern neural networks" (2017).
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from stayledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_spans,
)


class SparseRows(NamedTuple):
    """A sparse matrix that stores its non-zero entries in row-major order."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at ``indices``, in the given order."""
        entries = expand_spans(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return type(self)(
            self.features[entries], self.values[entries], self.lengths[indices]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weights, with shape ``(n_rows, n_classes)``."""
        row_indices = lengths_to_parent_indices(self.lengths)
        n_rows = len(self.lengths)
        return np.stack(
            [
                np.bincount(row_indices, self.values * w[self.features], n_rows)
                for w in weights
            ],
            axis=1,
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rates and elastic-net regularisation.

    The learning rate is ``rate / (smoothing + sqrt(sum of squared gradients))``. ``l1`` keeps a weight at exactly
    zero until its accumulated gradient exceeds ``l1``; ``l2`` shrinks the non-zero weights.
    """

    rate: float = 2.0
    smoothing: float = 0.5
    l1: float = 0.05
    l2: float = 0.05
    epochs: int = 4
    batch_rows: int = 32

    def fit(
        self, rows: SparseRows, labels: np.ndarray, n_classes: int, n_features: int
    ) -> np.ndarray:
        """Train on zero-based ``labels`` and return weights with shape ``(n_classes, n_features)``."""
        linear_acc, sq_grad_sum = np.zeros((2, n_classes, n_features), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), self.batch_rows):
                batch_indices = order[start : start + self.batch_rows]
                self._step(
                    rows.take(batch_indices),
                    labels[batch_indices],
                    linear_acc,
                    sq_grad_sum,
                )
        return self._weights(linear_acc, sq_grad_sum)

    def _step(
        self,
        batch: SparseRows,
        labels: np.ndarray,
        linear_acc: np.ndarray,
        sq_grad_sum: np.ndarray,
    ) -> None:
        active_features, local_ids = np.unique(batch.features, return_inverse=True)
        old_sq_sum = sq_grad_sum[:, active_features]
        weights = self._weights(linear_acc[:, active_features], old_sq_sum)
        errors = softmax(batch._replace(features=local_ids).scores(weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.stack(
            [
                np.bincount(local_ids, batch.values * np.repeat(err, batch.lengths))
                for err in errors.T
            ]
        )
        new_sq_sum = old_sq_sum + gradient**2
        linear_acc[:, active_features] += (
            gradient - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
        )
        sq_grad_sum[:, active_features] = new_sq_sum

    def _weights(self, linear_acc: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out ``logits``, or 1 if there are none.

    Labels are smoothed as if there were one extra misclassified example per class. Otherwise a perfectly
    classified sample would drive the temperature to zero.
    """
    n_samples, n_classes = logits.shape
    if not n_samples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_samples + 1) / (n_samples + n_classes)

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))
