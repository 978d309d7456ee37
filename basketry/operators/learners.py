"""Small per-group learners for ``applyInPandas``: ridge with a chosen penalty and
gradient-boosted regression stumps.

Each group (one zone, one store) is a few thousand rows at most, so fitting in
numpy inside a task is cheap; Spark distributes the groups.  A model is
returned as plain numbers so it can be stored in a table and re-applied.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np


def ridge_fit(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Minimize sum of squared errors + alpha * ||w||^2 with an unpenalized intercept."""
    if len(y) == 0:
        return 0.0, np.zeros(x.shape[1])
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    a = xc.T @ xc + alpha * np.eye(x.shape[1])
    w = np.linalg.solve(a, xc.T @ yc) if np.linalg.cond(a) < 1e12 else np.linalg.lstsq(a, xc.T @ yc, rcond=None)[0]
    return float(ym - xm @ w), w


def ridge_predict(model: tuple[float, np.ndarray], x: np.ndarray) -> np.ndarray:
    b, w = model
    return b + x @ w


def ridge_choose(x: np.ndarray, y: np.ndarray, periods: np.ndarray, alphas: Sequence[float]) -> float:
    """Penalty with the lowest squared error when each period is predicted from those before it.

    Ties, and too few rows to tell, give the first penalty.
    """
    errors = np.zeros(len(alphas))
    for period in np.unique(periods):
        before, now = periods < period, periods == period
        if before.sum() >= 2:
            errors += [((y[now] - ridge_predict(ridge_fit(x[before], y[before], a), x[now])) ** 2).sum() for a in alphas]
    return alphas[int(errors.argmin())]


def stumps_fit(
    x: np.ndarray, y: np.ndarray, n_trees: int = 80, rate: float = 0.1, n_cuts: int = 16
) -> dict:
    """Gradient boosting on squared loss with depth-1 trees over quantile cut points."""
    base = float(y.mean()) if len(y) else 0.0
    pred = np.full(len(y), base)
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0.05, 0.95, n_cuts))) if len(y) else np.array([]) for j in range(x.shape[1])]
    trees = []
    for _ in range(n_trees if len(y) > 1 else 0):
        r = y - pred
        best = None
        for j in range(x.shape[1]):
            col = x[:, j]
            for c in cuts[j]:
                left = col <= c
                nl = left.sum()
                if nl == 0 or nl == len(r):
                    continue
                ml, mr = r[left].mean(), r[~left].mean()
                gain = nl * ml * ml + (len(r) - nl) * mr * mr
                if best is None or gain > best[0]:
                    best = (gain, j, float(c), float(ml), float(mr))
        if best is None:
            break
        _, j, c, ml, mr = best
        trees.append((j, c, rate * ml, rate * mr))
        pred += np.where(x[:, j] <= c, rate * ml, rate * mr)
    return {"base": base, "trees": trees}


def stumps_predict(model: dict, x: np.ndarray) -> np.ndarray:
    out = np.full(x.shape[0], model["base"])
    for j, c, lv, rv in model["trees"]:
        out += np.where(x[:, j] <= c, lv, rv)
    return out


def stumps_to_json(model: dict) -> str:
    return json.dumps(model)


def stumps_from_json(text: str) -> dict:
    m = json.loads(text)
    m["trees"] = [tuple(t) for t in m["trees"]]
    return m
