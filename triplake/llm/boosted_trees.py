"""Gradient-boosted regression trees for a yes-or-no label, on weighted rows in memory."""

from __future__ import annotations

import numpy as np

#: One tree: per node (feature, limit, value); the children of node n are 2n + 1 and 2n + 2.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, n: np.ndarray, depth: int) -> Tree:
    size = 2 ** (depth + 1) - 1
    feature, limit, value = np.full(size, -1), np.zeros(size), np.zeros(size)
    at = np.zeros(len(x), dtype=int)
    for node in range(size):
        here = np.flatnonzero(at == node)
        g, h = slope[here], curve[here]
        value[node] = g.sum() / (h.sum() + 1.0)
        if node >= 2**depth - 1 or n[here].sum() < 10:
            continue
        best = g.sum() ** 2 / (h.sum() + 1.0) + 1e-6
        for k in range(x.shape[1]):
            order = np.argsort(x[here, k], kind="stable")
            column, left, weight = x[here, k][order], np.cumsum(g[order])[:-1], np.cumsum(h[order])[:-1]
            gain = left**2 / (weight + 1.0) + (g.sum() - left) ** 2 / (h.sum() - weight + 1.0)
            gain[column[1:] == column[:-1]] = -1.0
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), int(gain.argmax())
                feature[node], limit[node] = k, (column[cut] + column[cut + 1]) / 2
        if feature[node] >= 0:
            at[here] = 2 * node + 1 + (x[here, feature[node]] > limit[node])
    return feature, limit, value


def _leaf_values(tree: Tree, x: np.ndarray) -> np.ndarray:
    feature, limit, value = tree
    at = np.zeros(len(x), dtype=int)
    while (inner := feature[at] >= 0).any():
        rows = np.flatnonzero(inner)
        at[rows] = 2 * at[rows] + 1 + (x[rows, feature[at[rows]]] > limit[at[rows]])
    return value[at]


def fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.4) -> list[Tree]:
    """Fit to labels 0 and 1 by Newton steps on the logistic loss; ``n`` says how often each row counts."""
    score, grown = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        feature, limit, value = _grow(x, n * (y - p), n * p * (1 - p), n, depth)
        grown.append((feature, limit, value * rate))
        score += _leaf_values(grown[-1], x)
    return grown


def predict(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Probability of label 1."""
    return 1 / (1 + np.exp(-sum((_leaf_values(tree, x) for tree in trees), np.zeros(len(x)))))
