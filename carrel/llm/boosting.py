"""Gradient-boosted trees for a bounded training sample, scored as flat numpy arrays.

Spark's own boosted trees know no monotonic constraints. The samples fitted
here are small (a documented number of rows with a handful of features), so
the fit runs in memory; scoring is what runs over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays [tree, node]; the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int] | None = None, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 2.0) -> Trees:
    """Fit log odds of ``y`` (0 or 1) by boosting on histograms of each feature.

    ``monotone`` has 1, -1 or 0 for each feature: the score may only rise with
    it, only fall, or do either. A split that breaks this is not made, and the
    middle between its sides bounds all values below it.
    """
    monotone = monotone or [0] * x.shape[1]
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1)
            for f in range(x.shape[1])]
    binned = [np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)]
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    margin, nodes = np.full(len(y), base), 2 ** (depth + 1) - 1
    out = [np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))]
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        at, limits = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for node in range(nodes):
            low, high = limits[node]
            rows = np.flatnonzero(at == node)
            g, h = gradient[rows], hessian[rows]
            out[2][t, node] = np.clip(g.sum() / (h.sum() + ridge), low, high) * rate
            if node >= nodes // 2:
                continue
            best = (1e-6, None)
            for f, cut in enumerate(cuts):
                b = binned[f][rows]
                gl = np.cumsum(np.bincount(b, g, len(cut) + 1))[:-1]
                hl = np.cumsum(np.bincount(b, h, len(cut) + 1))[:-1]
                gr, hr = g.sum() - gl, h.sum() - hl
                left, right = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
                gain = gl ** 2 / (hl + ridge) + gr ** 2 / (hr + ridge) - g.sum() ** 2 / (h.sum() + ridge)
                gain[(monotone[f] * (right - left) < 0) | (hl < 0.5) | (hr < 0.5)] = 0
                if len(gain) and gain.max() > best[0]:
                    c = int(gain.argmax())
                    best = (gain[c], (f, c, left[c], right[c]))
            limits[2 * node + 1] = limits[2 * node + 2] = (low, high)
            if best[1] is None:
                at[rows] = 2 * node + 1
                continue
            f, c, left, right = best[1]
            out[0][t, node], out[1][t, node] = f, cuts[f][c]
            at[rows] = 2 * node + 1 + (binned[f][rows] > c)
            if monotone[f]:
                middle = (left + right) / 2
                below, above = (low, middle), (middle, high)
                limits[2 * node + 1], limits[2 * node + 2] = (below, above) if monotone[f] > 0 else (above, below)
        margin += out[2][t, at]
    return Trees(*out, depth, base)


def fit_isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising map from margins to the share of label 1, for ``numpy.interp``.

    Neighbours that fall are pooled. No share comes nearer to 0 or 1 than half
    an example.
    """
    pools: list[list[float]] = []
    for i in np.argsort(margin, kind="stable"):
        pools.append([y[i], 1.0, margin[i], margin[i]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2], last]
    points = np.array([(m, total / n) for total, n, *ends in pools for m in ends])
    least = 0.5 / len(y)
    return points[:, 0], np.clip(points[:, 1], least, 1 - least)
