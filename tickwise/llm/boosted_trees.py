"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth, each fitted to the gradient of the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, cuts: int = 24):
        self.trees, self.depth, self.rate, self.cuts = trees, depth, rate, cuts
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        thresholds = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[:-1])) for column in rows.T]
        score = np.zeros(len(rows))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            pull, weight = labels - chance, chance * (1 - chance)
            features, limits = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
            place = np.zeros(len(rows), np.int64)
            for node in range(2**self.depth - 1):
                here = np.flatnonzero(place == node)
                g, h, best = pull[here], weight[here], 1e-6
                for f, cuts in enumerate(thresholds):
                    above = rows[here, f][:, None] > cuts
                    g_up, h_up = g @ above, h @ above
                    gain = g_up**2 / (h_up + 1) + (g.sum() - g_up)**2 / (h.sum() - h_up + 1) - g.sum()**2 / (h.sum() + 1)
                    if len(here) and gain.max() > best:
                        best, features[node], limits[node] = gain.max(), f, cuts[gain.argmax()]
                place[here] = 2 * node + 1 + (rows[here, features[node]] > limits[node])
            leaf = place - (2**self.depth - 1)
            values = self.rate * np.bincount(leaf, pull, 2**self.depth) / (np.bincount(leaf, weight, 2**self.depth) + 1)
            self.fitted.append((features, limits, values))
            score += values[leaf]
        return self

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        score, every = np.zeros(len(rows)), np.arange(len(rows))
        for features, limits, values in self.fitted:
            place = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                place = 2 * place + 1 + (rows[every, features[place]] > limits[place])
            score += values[place - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-score))
