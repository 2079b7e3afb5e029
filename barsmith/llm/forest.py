"""A small random forest for tables of a few thousand labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 30
DEPTH = 8
LEAF_ROWS = 3
CUTS = 16


@dataclass
class Tree:
    """Node ``i`` sends rows with ``feature <= cut`` to ``low`` and others to ``high``; leaves point to themselves."""

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        for _ in range(DEPTH):
            at = np.where(x[rows, self.feature[at]] <= self.cut[at], self.low[at], self.high[at])
        return self.share[at]


def _best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray) -> tuple[int, float] | None:
    """The cut with the lowest weighted Gini impurity."""
    best, least = None, 2 * y.mean() * (1 - y.mean()) * len(y) - 1e-9
    for feature in features:
        values = x[:, feature]
        for cut in np.unique(np.quantile(values, np.linspace(0.02, 0.98, CUTS), method="lower")):
            low = values <= cut
            n = int(low.sum())
            if min(n, len(y) - n) < LEAF_ROWS:
                continue
            a, b = y[low].mean(), y[~low].mean()
            impurity = 2 * a * (1 - a) * n + 2 * b * (1 - b) * (len(y) - n)
            if impurity < least:
                best, least = (int(feature), float(cut)), impurity
    return best


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> Tree:
    nodes = [[0, 0.0, 0, 0, y.mean()]]
    open_nodes = [(0, np.arange(len(y)), 0)]
    tried = max(2, round(x.shape[1] ** 0.5) + 1)
    while open_nodes:
        at, rows, depth = open_nodes.pop()
        split = None
        if depth < DEPTH and 0 < y[rows].mean() < 1:
            split = _best_split(x[rows], y[rows], rng.choice(x.shape[1], tried, replace=False))
        if split is None:
            continue
        feature, cut = split
        is_low = x[rows, feature] <= cut
        for own in (rows[is_low], rows[~is_low]):
            nodes.append([0, 0.0, len(nodes), len(nodes), y[own].mean()])
            open_nodes.append((len(nodes) - 1, own, depth + 1))
        nodes[at][:4] = feature, cut, len(nodes) - 2, len(nodes) - 1
    columns = list(zip(*nodes, strict=True))
    return Tree(*(np.array(c) for c in columns))


@dataclass
class Forest:
    trees: list[Tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Share of label 1 among the training rows that fall where each row falls."""
        if not len(x):
            return np.zeros(0)
        return np.mean([t.predict(x) for t in self.trees], axis=0)


def train_forest(x: np.ndarray, y: np.ndarray, seed: int = 5, trees: int = TREES) -> Forest:
    """Grow each tree on rows drawn with replacement, trying a few random features at each node."""
    rng = np.random.default_rng(seed)
    draws = [rng.integers(0, len(y), len(y)) for _ in range(trees)]
    return Forest([_grow(x[own], y[own].astype(float), rng) for own in draws])
