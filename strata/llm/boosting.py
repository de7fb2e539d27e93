"""Gradient boosted trees for two classes over small whole-number features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth: each inner node asks whether a feature is above a value."""

    features: np.ndarray
    values: np.ndarray
    leaves: np.ndarray
    base: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        out, all_rows = np.full(len(rows), self.base), np.arange(len(rows))
        for features, values, leaves in zip(self.features, self.values, self.leaves, strict=True):
            node = np.zeros(len(rows), int)
            while len(rows) and node[0] < len(features):
                node = 2 * node + 1 + (rows[all_rows, features[node]] > values[node])
            out += leaves[node - len(features)]
        return out


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Fit to the logistic loss; each split takes the best gain over all features and values."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    margin, inner = np.full(len(rows), base), 2**depth - 1
    out = []
    for _ in range(trees if len(rows) else 0):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = labels - p, p * (1 - p)
        features, values, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(rows), int)
        for at in range(inner):
            inside = np.flatnonzero(node == at)
            best = 1e-6
            total, weight = gradient[inside].sum(), curvature[inside].sum()
            for feature in range(rows.shape[1]) if len(inside) > 1 else ():
                column = rows[inside, feature]
                options = np.unique(column)[:-1]
                if len(options) == 0:
                    continue
                place = np.searchsorted(options, column)
                g = np.cumsum(np.bincount(place, gradient[inside], len(options) + 1))[:-1]
                h = np.cumsum(np.bincount(place, curvature[inside], len(options) + 1))[:-1]
                gain = g**2 / (h + penalty) + (total - g) ** 2 / (weight - h + penalty) - total**2 / (weight + penalty)
                if gain.max() > best:
                    best, features[at], values[at] = gain.max(), feature, options[gain.argmax()]
            node[inside] = 2 * at + 1 + (rows[inside, features[at]] > values[at])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + penalty)
        margin += leaves[leaf]
        out.append((features, values, leaves))
    features, values, leaves = (np.array(x) for x in zip(*out, strict=True)) if out else (np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    return BoostedTrees(features, values, leaves, base)
