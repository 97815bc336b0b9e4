"""Histogram decision trees, grown with numpy and flattened into arrays.

A tree of a given depth is complete: node ``i`` has the children ``2i + 1`` and
``2i + 2``, so many rows walk down many trees at once by plain indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Flattened trees: a feature and threshold per inner node, a value per leaf."""

    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def leaf_values(self, rows: np.ndarray) -> np.ndarray:
        """The value of the leaf that each row reaches, per tree."""
        trees = np.arange(len(self.features))
        out = np.empty((len(rows), len(trees)))
        for at in range(0, len(rows), 4096):
            part = rows[at : at + 4096]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(self.depth):
                values = np.take_along_axis(part, self.features[trees, node], axis=1)
                node = 2 * node + 1 + (values > self.thresholds[trees, node])
            out[at : at + 4096] = self.leaves[trees, node - (2**self.depth - 1)]
        return out


def bin_edges(rows: np.ndarray) -> np.ndarray:
    """Per feature, ``BINS - 1`` rising quantiles; a value belongs above every edge that it exceeds."""
    return np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T


def binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, rows[:, i], side="left") for i, e in enumerate(edges)], axis=1)


def grow(
    bins: np.ndarray,
    edges: np.ndarray,
    pull: np.ndarray,
    weight: np.ndarray,
    depth: int,
    smoothing: float,
    tried: float = 1.0,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree whose leaves hold ``sum(pull) / (sum(weight) + smoothing)`` and whose splits gain most by that.

    ``tried`` is the share of features that each node may choose from.
    """
    count, width = bins.shape
    features = np.zeros(2**depth - 1, np.int64)
    thresholds = np.full(2**depth - 1, np.inf)
    node = np.zeros(count, np.int64)
    for level in range(depth):
        first, nodes = 2**level - 1, 2**level
        best = np.full(nodes, 1e-9)
        chosen, cut = np.zeros(nodes, np.int64), np.full(nodes, BINS)
        allowed = np.ones((nodes, width), bool) if rng is None else rng.random((nodes, width)) < tried
        for feature in range(width):
            slot = (node - first) * BINS + bins[:, feature]
            left_pull = np.bincount(slot, pull, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            left = np.bincount(slot, weight, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            all_pull, whole = left_pull[:, -1:], left[:, -1:]
            gain = left_pull**2 / (left + smoothing) + (all_pull - left_pull) ** 2 / (whole - left + smoothing)
            gain = (gain - all_pull**2 / (whole + smoothing))[:, :-1]
            at = gain.argmax(axis=1)
            better = (gain[np.arange(nodes), at] > best) & allowed[:, feature]
            best[better] = gain[np.arange(nodes), at][better]
            chosen[better], cut[better] = feature, at[better]
        split = cut < BINS
        features[first : first + nodes] = chosen
        thresholds[first : first + nodes][split] = edges[chosen[split], cut[split]]
        here = node - first
        node = 2 * node + 1 + (bins[np.arange(count), chosen[here]] > cut[here])
    node -= 2**depth - 1
    leaves = np.bincount(node, pull, 2**depth) / (np.bincount(node, weight, 2**depth) + smoothing)
    return features, thresholds, leaves


def boosted(rows: np.ndarray, label: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15) -> tuple[Trees, float]:
    """Gradient-boosted trees for a 0/1 label: their leaf values and the start add up to log-odds."""
    edges = bin_edges(rows)
    bins = binned(rows, edges)
    share = (label.sum() + 1) / (len(label) + 2)
    start = float(np.log(share / (1 - share)))
    odds = np.full(len(label), start)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        features, thresholds, leaves = grow(bins, edges, label - chance, chance * (1 - chance), depth, smoothing=5.0)
        one = Trees(depth, features[None], thresholds[None], rate * leaves[None])
        odds += one.leaf_values(rows)[:, 0]
        grown.append(one)
    return Trees(depth, *(np.concatenate([getattr(t, k) for t in grown]) for k in ("features", "thresholds", "leaves"))), start


def random_forest(rows: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 7, seed: int = 1) -> Trees:
    """Trees on bootstrap samples, each node choosing from a random half of the features; average their leaf values."""
    rng = np.random.default_rng(seed)
    edges = bin_edges(rows)
    bins = binned(rows, edges)
    grown = []
    for _ in range(trees):
        weight = rng.multinomial(len(rows), np.full(len(rows), 1 / len(rows))).astype(float)
        grown.append(grow(bins, edges, weight * label, weight, depth, 1e-3, 0.5, rng))
    return Trees(depth, *(np.stack(part) for part in zip(*grown)))
