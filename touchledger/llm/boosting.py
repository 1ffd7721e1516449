"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from touchledger.llm.gru import sigmoid

_BINS = 32
_RIDGE = 10.0
_MIN_SAMPLE_PROBABILITY = 0.04


def _best_splits(
    bin_ids: np.ndarray,
    nodes: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    shape = num_nodes, bin_ids.shape[1], _BINS
    hist_indices = (bin_ids + nodes[:, None] * shape[1] * _BINS).ravel()
    left_grad, left_hess = (
        np.bincount(hist_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for values in (gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _RIDGE) + right_grad**2 / (right_hess + _RIDGE)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)


@dataclass(frozen=True)
class _Tree:
    """A complete binary decision tree stored by level. Values above a threshold go right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        flat = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.zeros(len(rows), np.int64)
        for features, thresholds in self.levels:
            nodes += nodes + (
                flat.take(row_offsets + features.take(nodes)) > thresholds.take(nodes)
            )
        return self.leaves.take(nodes)


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log odds of label 1."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.25,
    ) -> Self:
        """Fit trees by Newton boosting on the logistic loss, sampling rows by absolute residual."""
        rng = np.random.default_rng(0)
        model = cls([])
        logits = np.zeros(len(rows))
        edges = np.full((rows.shape[1], _BINS), np.inf, rows.dtype)
        for feature_edges, column in zip(edges, rows.T):
            values = np.unique(column)
            if len(values) >= _BINS:
                values = np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS))
            feature_edges[: len(values)] = values
        bins = np.stack(
            [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, rows.T)], 1
        )

        for _ in range(num_trees):
            probs = sigmoid(logits)
            residuals = labels - probs
            sample_probs = np.maximum(np.abs(residuals) / 2, _MIN_SAMPLE_PROBABILITY)
            sampled = np.flatnonzero(rng.random(len(rows)) < sample_probs)
            gradients, hessians = (residuals / sample_probs)[sampled], (
                probs * (1 - probs) / sample_probs
            )[sampled]
            bin_ids = bins[sampled] + np.arange(rows.shape[1]) * _BINS
            nodes, levels = np.zeros(len(sampled), np.int64), []
            for level in range(depth):
                features, split_bins = _best_splits(
                    bin_ids, nodes, gradients, hessians, 1 << level
                )
                levels.append((features, edges[features, split_bins]))
                nodes = 2 * nodes + (bins[sampled, features[nodes]] > split_bins[nodes])
            leaf_grad, leaf_hess = (
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            )
            model.trees.append(
                _Tree(levels, learning_rate * leaf_grad / (leaf_hess + _RIDGE))
            )
            logits += model.trees[-1].predict(rows)
        return model

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of features."""
        return sum(tree.predict(rows) for tree in self.trees)
