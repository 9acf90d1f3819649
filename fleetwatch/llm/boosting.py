"""Gradient-boosted trees on histograms, for a few features and a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees as arrays: node i has the children 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` are (trees, inner nodes), ``value`` is (trees,
    leaves).  A row goes right where its feature is above the threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``, all rows a level at a time."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, min_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 by second-order boosting of the logistic loss.

    Without rows the model scores 0.5; with one label only it scores near that label.
    """
    inner = 2 ** depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    total = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f, (codes, cuts) in enumerate(zip(binned, edges)):
                cell = (node - first) * bins + codes
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1)
                        for w in (slope, curve))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge)
                        - g_all ** 2 / (h_all + ridge))
                gain[(h < min_weight) | (h_all - h < min_weight)] = 0
                gain[:, len(cuts):] = 0
                at = gain.argmax(axis=1)
                for k in np.flatnonzero(gain[np.arange(width), at] > best):
                    best[k] = gain[k, at[k]]
                    model.feature[t, first + k] = f
                    model.threshold[t, first + k] = cuts[at[k]]
            own = model.feature[t, node], model.threshold[t, node]
            node = 2 * node + 1 + (x[np.arange(len(y)), own[0]] > own[1])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        model.value[t] = rate * g / (h + ridge)
        total += model.value[t, leaf]
    return model
