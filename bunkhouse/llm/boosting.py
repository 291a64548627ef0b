"""Gradient-boosted regression trees in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Full binary trees of one depth: feature and cut per inner node, value per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        depth = int(self.values.shape[1]).bit_length() - 1
        every, total = np.arange(len(rows)), np.full(len(rows), self.base)
        for features, cuts, values in zip(self.features, self.cuts, self.values, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (rows[every, features[at]] > cuts[at])
            total += values[at - len(features)]
        return total


def fit(rows: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2) -> Trees:
    """Trees that lower the weighted squared error, each fitted to what is left of it.

    Cuts lie between quantile bins; the best cut of a node is the one with the
    greatest gain, the first one if several have it.
    """
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)])
    inner = (1 << depth) - 1
    base = float(np.average(target, weights=weight))
    left = target - base
    trees = []
    for _ in range(rounds):
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            gains = []
            for column in binned:
                place = (at - first) * BINS + column
                sums = np.bincount(place, weight * left, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                sizes = np.bincount(place, weight, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                rest, others = sums[:, -1:] - sums, sizes[:, -1:] - sizes
                gains.append((sums**2 / (sizes + 1) + rest**2 / (others + 1))[:, :-1])
            best = np.stack(gains, 1).reshape(nodes, -1).argmax(1)
            own = slice(first, first + nodes)
            features[own], bins = np.divmod(best, BINS - 1)
            cuts[own] = edges[features[own], bins]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > cuts[at])
        sums = np.bincount(at - inner, weight * left, inner + 1)
        values = rate * sums / (np.bincount(at - inner, weight, inner + 1) + 1)
        left = left - values[at - inner]
        trees.append((features, cuts, values))
    return Trees(*(np.stack(x) for x in zip(*trees, strict=True)), base)
