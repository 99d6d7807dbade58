"""Small gradient-boosted trees with monotonic constraints, in numpy.

Trees are grown level by level on binned features to a fixed depth and stored
as flat node arrays (feature, threshold, value), in which the children of node
``i`` are ``2i + 1`` and ``2i + 2``. Scoring walks all rows down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Flat node arrays of equally deep trees: inner nodes by tree, then leaf values."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        inner = self.feature.shape[1]
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, l2: float = 1.0, weight: np.ndarray | None = None) -> Trees:
    """Fit boosted trees to 0/1 labels with the logistic loss.

    ``monotone`` holds 1 (score may only rise with the feature), -1 (only fall)
    or 0 for each feature. A split that breaks its constraint is not made, and
    the children's values stay on their sides of the middle between them.
    """
    weight = np.ones(len(y)) if weight is None else weight
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], 1)
    mean = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    total = np.full(len(y), start)
    inner = 2**depth - 1
    model = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
            split = _best_split(binned[rows], gradient[rows], hessian[rows], edges, monotone, l2, low[i], high[i])
            if split is None:
                node[rows] = 2 * i + 1
                continue
            feature, cut, middle = split
            model.feature[t, i], model.threshold[t, i] = feature, edges[feature][cut]
            node[rows] = 2 * i + 1 + (binned[rows, feature] > cut)
            rising, falling = monotone[feature] > 0, monotone[feature] < 0
            if rising or falling:
                high[2 * i + 1 + falling] = min(high[i], middle)
                low[2 * i + 2 - falling] = max(low[i], middle)
        for leaf in range(inner + 1):
            rows = node == inner + leaf
            value = gradient[rows].sum() / (hessian[rows].sum() + l2)
            model.leaf[t, leaf] = rate * np.clip(value, low[inner + leaf], high[inner + leaf])
        total += model.leaf[t, node - inner]
    return model


def _best_split(binned, gradient, hessian, edges, monotone, l2, low, high):
    """(feature, bin, middle of the children's values) with the largest gain, or None."""
    best, found = 1e-6, None
    all_g, all_h = gradient.sum(), hessian.sum()
    for feature, cuts in enumerate(edges):
        if not len(cuts) or not len(binned):
            continue
        g = np.cumsum(np.bincount(binned[:, feature], gradient, len(cuts) + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, feature], hessian, len(cuts) + 1))[:-1]
        left = np.clip(g / (h + l2), low, high)
        right = np.clip((all_g - g) / (all_h - h + l2), low, high)
        worth = lambda g, h, v: g * v - 0.5 * (h + l2) * v * v
        gain = worth(g, h, left) + worth(all_g - g, all_h - h, right) - worth(all_g, all_h, np.clip(all_g / (all_h + l2), low, high))
        gain[(right - left) * monotone[feature] < 0] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, (left[cut] + right[cut]) / 2)
    return found
