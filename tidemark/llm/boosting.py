"""Gradient-boosted trees for two classes, small enough to send to every task."""

from __future__ import annotations

import numpy as np

from tidemark.session import ship_by_value

BINS = 32


class BoostedTrees:
    """Trees of equal depth on binned features, fitted to the logistic loss."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, x.T)], axis=1)

    def _place(self, binned: np.ndarray, feature: np.ndarray, above: np.ndarray, depth: int) -> np.ndarray:
        """The node of each row after so many splits; node i has the children 2i + 1 and 2i + 2."""
        node, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(depth):
            node = 2 * node + 1 + (binned[rows, feature[node]] > above[node])
        return node

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned, score, self.model = self._binned(x), np.zeros(len(x)), []
        inner, wide = 2 ** self.depth - 1, BINS * x.shape[1]
        cell = binned + BINS * np.arange(x.shape[1])
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            feature, above = np.zeros(inner, np.int64), np.full(inner, BINS)
            for depth in range(self.depth):
                node, first = self._place(binned, feature, above, depth), 2 ** depth - 1
                at = ((node - first)[:, None] * wide + cell).ravel()
                g, h = (np.bincount(at, np.repeat(v, x.shape[1]), 2 ** depth * wide).reshape(-1, x.shape[1], BINS).cumsum(2)
                        for v in (slope, curve))
                gain = g ** 2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
                best = gain.reshape(len(gain), -1).argmax(axis=1)
                feature[first:2 * first + 1], above[first:2 * first + 1] = np.divmod(best, BINS)
            leaf = self._place(binned, feature, above, self.depth) - inner
            value = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
            score += value[leaf]
            self.model.append((feature, above, value))
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned, score = self._binned(x), np.zeros(len(x))
        for feature, above, value in self.model:
            score += value[self._place(binned, feature, above, self.depth) - len(feature)]
        return 1 / (1 + np.exp(-score))


ship_by_value(__name__)
