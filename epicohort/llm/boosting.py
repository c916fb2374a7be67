"""Gradient-boosted trees for yes-or-no questions, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Boosted:
    """Complete binary trees: per tree the tested features and bounds, level by level, and the leaves."""

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray
    start: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        """The logarithm of the odds of yes for each row."""
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            while at.size and at[0] < len(features):
                at = 2 * at + 1 + (x[rows, features[at]] > bounds[at])
            out += leaves[at - len(features)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2) -> Boosted:
    """Fit trees to the gradients of the logistic loss, on features cut into ``BINS`` quantiles."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, inner = np.full(len(y), start), (1 << depth) - 1
    features, bounds, leaves = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend, at = p - y, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-3)
            cut_at = np.full(width, BINS)
            for f, bins in enumerate(binned):
                place = (at - first) * BINS + bins
                s, b = (np.bincount(place, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend))
                gain = s**2 / (b + 1) + (s[:, -1:] - s) ** 2 / (b[:, -1:] - b + 1) - s[:, -1:] ** 2 / (b[:, -1:] + 1)
                cut = gain[:, : len(cuts[f])].argmax(axis=1) if len(cuts[f]) else np.zeros(width, dtype=np.int64)
                gained = gain[np.arange(width), cut] * bool(len(cuts[f]))
                for n in np.flatnonzero(gained > best):
                    best[n], cut_at[n] = gained[n], cut[n]
                    features[t, first + n], bounds[t, first + n] = f, cuts[f][cut[n]]
            at = 2 * at + 1 + (binned[features[t, at], np.arange(len(y))] > cut_at[at - first])
        s, b = (np.bincount(at - inner, w, inner + 1) for w in (slope, bend))
        leaves[t] = -rate * s / (b + 1)
        score += leaves[t, at - inner]
    return Boosted(features, bounds, leaves, start)
