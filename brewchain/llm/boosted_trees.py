"""Gradient-boosted regression trees for two classes, on numpy arrays."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting of complete binary trees over binned features."""

    def __init__(self, trees: int = 50, depth: int = 4, rate: float = 0.2, leaf_weight: float = 2.0):
        self.trees, self.depth, self.rate, self.leaf_weight = trees, depth, rate, leaf_weight

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Learn from features ``x`` (rows by columns) and classes ``y`` of 0 and 1."""
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(self.edges, x.T, strict=True)], axis=1)
        self.start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        self.splits = np.zeros((self.trees, 2**self.depth - 1), np.int64)
        self.cuts = np.full((self.trees, 2**self.depth - 1), np.inf)
        self.values = np.zeros((self.trees, 2**self.depth))
        score = np.full(len(y), self.start)
        columns = x.shape[1]
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, hessian, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(self.depth):
                width = 2**level
                place = ((node[:, None] * columns + np.arange(columns)) * BINS + binned).ravel()
                sums = [np.bincount(place, np.repeat(w, columns), width * columns * BINS).reshape(width, columns, BINS).cumsum(axis=2) for w in (gradient, hessian)]
                (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
                gain = g**2 / (h + self.leaf_weight) + (all_g - g) ** 2 / (all_h - h + self.leaf_weight) - all_g**2 / (all_h + self.leaf_weight)
                best = gain.reshape(width, -1).argmax(axis=1)
                at = width - 1 + np.arange(width)
                column, bin_ = np.divmod(best, BINS)
                self.splits[t, at] = column
                self.cuts[t, at] = [self.edges[c][b] if b < len(self.edges[c]) else np.inf for c, b in zip(column, bin_, strict=True)]
                node = 2 * node + (binned[np.arange(len(y)), column[node]] > bin_[node])
            g, h = (np.bincount(node, w, 2**self.depth) for w in (gradient, hessian))
            self.values[t] = self.rate * g / (h + self.leaf_weight)
            score += self.values[t][node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Each row's log odds of class 1."""
        rows, score = np.arange(len(x)), np.full(len(x), self.start)
        for splits, cuts, values in zip(self.splits, self.cuts, self.values, strict=True):
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (x[rows, splits[at]] > cuts[at])
            score += values[node]
        return score
