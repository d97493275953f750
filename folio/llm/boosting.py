"""Gradient-boosted trees on binned features, for a yes-or-no label.

All trees are complete and equally deep, so a model is three arrays and a whole
batch of rows walks down every tree with one array operation per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray  # trees x inner nodes, in level order
    threshold: np.ndarray  # larger values go right
    leaf: np.ndarray  # trees x leaves, in log-odds
    base: float


def probability(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of ``x``."""
    inner = model.feature.shape[1]
    rows = np.arange(len(x))
    odds = np.full(len(x), model.base)
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
        node = np.zeros(len(x), np.int64)
        while node.size and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        odds += leaf[node - inner]
    return 1 / (1 + np.exp(-odds))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Trees that lower the logistic loss step by step; with one label only, the base rate alone."""
    inner, leaves = (1 << depth) - 1, 1 << depth
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    features, thresholds, values = [], [], []
    if len(np.unique(y)) < 2:
        trees = 0
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if trees else np.zeros((bins - 1, x.shape[1]))
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    n_features = x.shape[1]
    columns = np.arange(n_features) * bins
    odds = np.full(len(x), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * n_features * bins + columns + binned).ravel()
            shape = (width, n_features, bins)
            g = np.bincount(cell, np.repeat(gradient, n_features), width * n_features * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(weight, n_features), width * n_features * bins).reshape(shape).cumsum(2)
            total_g, total_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            f, b = best // (bins - 1), best % (bins - 1)
            feature[first : first + width], threshold[first : first + width] = f, edges[b, f]
            node = 2 * node + 1 + (binned[np.arange(len(x)), feature[node]] > b[node - first])
        at = node - inner
        leaf = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + ridge)
        odds += leaf[at]
        features.append(feature), thresholds.append(threshold), values.append(leaf)
    return Trees(
        np.array(features, np.int64).reshape(-1, inner), np.array(thresholds).reshape(-1, inner), np.array(values).reshape(-1, leaves), base
    )
