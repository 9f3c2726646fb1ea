"""Gradient-boosted trees for binary classification, trained on a bounded sample with vectorised scoring in tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reliefledger.llm.logistic import sigmoid

_MAX_BINS = 32
# The L2 penalty on leaf values.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree rooted at node 1. Node n routes a row to 2n + 1 if ``row[features[n]] > cuts[n]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def values(self, samples: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(samples))
        nodes = np.ones(len(samples), np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                samples[row_indices, self.features[nodes]] > self.cuts[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log odds of the positive class."""

    trees: Sequence[_Tree]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        tree_count: int = 50,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the log loss, using histogram-based split finding."""
        edges = np.stack([_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(col_edges, column)
                for col_edges, column in zip(edges, samples.T)
            ],
            axis=1,
        )
        margins, trees = np.zeros(len(samples)), []
        for _ in range(tree_count):
            probs = sigmoid(margins)
            trees.append(
                _fit_tree(
                    bins,
                    edges,
                    learning_rate * (labels - probs),
                    probs * (1 - probs),
                    depth,
                )
            )
            margins += trees[-1].values(samples)
        return cls(trees)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(tree.values(samples) for tree in self.trees)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, each the midpoint of two adjacent observed values. The last bin is unbounded."""
    values = np.unique(column).astype(np.float64)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[
        np.linspace(0, len(midpoints) - 1, _MAX_BINS).round().astype(np.intp)
    ]


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> _Tree:
    n_rows, n_cols = bins.shape
    features = np.zeros(2**depth, np.intp)
    split_bins = np.zeros(2**depth, np.intp)
    nodes, flat_bins = np.ones(n_rows, np.intp), bins + _MAX_BINS * np.arange(n_cols)
    hist_weights = [np.repeat(values, n_cols) for values in (residuals, hessians)]
    for width in (2**level for level in range(depth)):
        hist_idx = ((nodes - width)[:, None] * (n_cols * _MAX_BINS) + flat_bins).ravel()
        grad, hess = (
            np.bincount(hist_idx, values, width * n_cols * _MAX_BINS)
            .reshape(width, n_cols, _MAX_BINS)
            .cumsum(axis=2)
            for values in hist_weights
        )
        gain = grad**2 / (hess + _L2_PENALTY) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + _L2_PENALTY
        )
        features[width : 2 * width], split_bins[width : 2 * width] = divmod(
            gain.reshape(width, -1).argmax(1), _MAX_BINS
        )
        nodes = 2 * nodes + (
            bins[np.arange(n_rows), features[nodes]] > split_bins[nodes]
        )
    grad, hess = (
        np.bincount(nodes - 2**depth, values, 2**depth)
        for values in (residuals, hessians)
    )
    return _Tree(features, edges[features, split_bins], grad / (hess + _L2_PENALTY))
