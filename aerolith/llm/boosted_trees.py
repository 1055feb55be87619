"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Every tree is complete to ``depth``, so all rows walk all trees with the same
few numpy steps, and each tree can be written as one SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Arrays by tree: ``feature`` and ``threshold`` of the inner nodes, ``value`` of the leaves, breadth first."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def sql(self, columns: list[str]) -> str:
        """The score as a SQL expression over the named columns."""

        def branch(tree: int, node: int) -> str:
            inner = len(self.feature[tree])
            if node >= inner:
                return f"{self.value[tree][node - inner]:.9e}D"
            low, high = branch(tree, 2 * node + 1), branch(tree, 2 * node + 2)
            bound = self.threshold[tree][node]
            if low == high or np.isinf(bound):
                return low
            return f"IF({columns[self.feature[tree][node]]} > {bound:.17e}D, {high}, {low})"

        total = " + ".join([f"{self.start:.9e}D", *(branch(t, 0) for t in range(len(self.feature)))])
        return f"1 / (1 + exp(-({total})))"


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, smoothing: float = 5.0) -> BoostedTrees:
    """Train on features ``x`` (rows, features; finite) and classes ``y`` (0 or 1) with Newton steps on the log loss.

    With no rows, or one class alone, the model gives every row the smoothed share of class 1.
    """
    rows, features = x.shape
    share = (y.sum() + 0.5) / (rows + 1)
    start = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < rows:
        return BoostedTrees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), start)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(features)])
    total = np.full(rows, start)
    out: tuple[list, list, list] = ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        feature, threshold = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            best = np.full(n, 1e-6)
            place = np.full(n, -1)
            for f in range(features):
                at = (node - first) * bins + binned[f]
                g = np.bincount(at, gradient, n * bins).reshape(n, bins).cumsum(1)
                w = np.bincount(at, weight, n * bins).reshape(n, bins).cumsum(1)
                all_g, all_w = g[:, -1:], w[:, -1:]
                gain = g**2 / (w + smoothing) + (all_g - g) ** 2 / (all_w - w + smoothing) - all_g**2 / (all_w + smoothing)
                gain[:, len(edges[f]) :] = 0
                top = gain.argmax(1)
                better = gain[np.arange(n), top] > best
                best[better] = gain[np.arange(n), top][better]
                feature[first : first + n][better] = f
                place[better] = top[better]
                threshold[first : first + n][better] = edges[f][top[better]]
            node = 2 * node + 1 + (x[np.arange(rows), feature[node]] > threshold[node])
        leaf = node - (2**depth - 1)
        value = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, weight, 2**depth) + smoothing)
        total += value[leaf]
        for kept, part in zip(out, (feature, threshold, value), strict=True):
            kept.append(part)
    return BoostedTrees(*(np.stack(part) for part in out), start)
