"""Gradient-boosted trees for a yes/no answer, small enough to fit on the driver and send to every task.

Each tree asks one question per level, the same for all rows of that level, so a
tree is a few thresholds and a table of leaf values. Fit it on a bounded sample only.
"""

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    features: list[int]
    thresholds: list[float]
    leaves: np.ndarray


class BoostedTrees:
    """``fit`` on features and 0/1 labels; ``probabilities`` of new rows."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 24):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.trees: list[Tree] = []
        self.bias = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(x, np.linspace(0, 1, self.bins + 1)[:-1], method="lower")) for x in rows.T]
        codes = [np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)]  # code <= k: value <= cuts[k]
        total = np.full(len(rows), self.bias)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-total))
            slope, weight = labels - chance, chance * (1 - chance)
            leaf, features, thresholds = np.zeros(len(rows), np.int64), [], []
            for level in range(self.depth):
                feature, cut = max(
                    ((f, k, gain) for f in range(len(cuts)) for k, gain in [self._best_cut(leaf, codes[f], 1 << level, slope, weight)]),
                    key=lambda x: x[2],
                )[:2]
                features.append(feature)
                thresholds.append(float(cuts[feature][min(cut, len(cuts[feature]) - 1)]))
                leaf = leaf * 2 + (rows[:, feature] > thresholds[-1])
            up = np.bincount(leaf, slope, 1 << self.depth)
            down = np.bincount(leaf, weight, 1 << self.depth)
            tree = Tree(features, thresholds, self.rate * up / (down + 1))
            self.trees.append(tree)
            total += tree.leaves[leaf]
        return self

    def _best_cut(self, leaf, codes, leaves, slope, weight) -> tuple[int, float]:
        width = self.bins + 2
        place = leaf * width + codes
        up = np.cumsum(np.bincount(place, slope, leaves * width).reshape(leaves, width), axis=1)
        down = np.cumsum(np.bincount(place, weight, leaves * width).reshape(leaves, width), axis=1)
        gain = (up**2 / (down + 1) + (up[:, -1:] - up) ** 2 / (down[:, -1:] - down + 1)).sum(axis=0)
        best = int(np.argmax(gain))
        return best, float(gain[best])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.bias)
        for tree in self.trees:
            leaf = np.zeros(len(rows), np.int64)
            for feature, threshold in zip(tree.features, tree.thresholds):
                leaf = leaf * 2 + (rows[:, feature] > threshold)
            total += tree.leaves[leaf]
        return 1 / (1 + np.exp(-total))
