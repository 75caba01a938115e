"""Histogram gradient-boosted trees for two classes, and isotonic calibration, in numpy.

Training takes a bounded sample that fits in memory. A fitted model is a few flat arrays: every
tree is complete, so node i has the children 2i + 1 and 2i + 2, and scoring walks all rows down
all trees by array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` have a row of inner nodes for each tree, ``leaf`` its leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of ``x``."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Boosts ``rounds`` trees on the log loss; ``smooth`` is the L2 penalty on leaf values.

    With one class only, or no rows, every score is the (smoothed) share of class 1.
    """
    n, width = x.shape
    inner = (1 << depth) - 1
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if n == 0 or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = [np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)]  # bin b: edges[b-1] < value <= edges[b]
    margin = np.full(n, base)
    trees = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            best = np.full(nodes, 1e-6)
            for f in range(width):
                if not len(edges[f]):
                    continue
                at = (node - first) * bins + binned[f]
                g = np.bincount(at, gradient, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                h = np.bincount(at, weight, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                score = lambda a, b: a * a / (b + smooth)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                gain = gain[:, : len(edges[f])]
                cut = gain.argmax(axis=1)
                better = gain[np.arange(nodes), cut] > best
                best[better] = gain[np.arange(nodes), cut][better]
                feature[first : first + nodes][better] = f
                threshold[first : first + nodes][better] = edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = -rate * g / (h + smooth)
        margin += leaf[node - inner]
        trees.append((feature, threshold, leaf))
    return Trees(*(np.array(a) for a in zip(*trees)), base)


@dataclass(frozen=True)
class Isotonic:
    """A rising piecewise linear map from raw scores to probabilities."""

    score: np.ndarray
    probability: np.ndarray

    @classmethod
    def fit(cls, score: np.ndarray, y: np.ndarray) -> Isotonic:
        """Pools adjacent violators: the best rising fit to the labels in order of score."""
        blocks: list[list[float]] = []  # [sum of labels, rows, sum of scores]
        values, inverse, rows = np.unique(score, return_inverse=True, return_counts=True)
        for value, ones, count in zip(values, np.bincount(inverse, y, len(values)), rows):
            blocks.append([ones, count, value * count])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        if not blocks:
            return cls(np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        ones, count, total = np.array(blocks).T
        return cls(total / count, ones / count)

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.score, self.probability)
