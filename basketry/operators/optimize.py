"""Optimizers for likelihood fits: Nelder-Mead over bounded summaries, and a Newton search whose sums run elsewhere."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def nelder_mead(
    f: Callable[[np.ndarray], float], x0, step: float = 0.5, tol: float = 1e-10, max_iter: int = 5000, restarts: int = 3
) -> tuple[np.ndarray, float]:
    """Minimize ``f`` from ``x0``; restarts from the best point to avoid early collapse."""
    x_best = np.asarray(x0, dtype=float)
    f_best = _safe(f, x_best)
    for _ in range(restarts):
        x_best, f_best = _nm_once(f, x_best, step, tol, max_iter)
        step = step / 2
    return x_best, f_best


def _safe(f, x):
    try:
        v = float(f(x))
    except (FloatingPointError, ValueError, OverflowError, ZeroDivisionError):
        return np.inf
    return v if np.isfinite(v) else np.inf


def _nm_once(f, x0, step, tol, max_iter):
    n = len(x0)
    simplex = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    values = [_safe(f, x) for x in simplex]
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        xr = centroid + (centroid - simplex[-1])
        fr = _safe(f, xr)
        if fr < values[0]:
            xe = centroid + 2 * (centroid - simplex[-1])
            fe = _safe(f, xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (simplex[-1] - centroid)
            fc = _safe(f, xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                simplex = [simplex[0] + 0.5 * (x - simplex[0]) for x in simplex]
                values = [values[0]] + [_safe(f, x) for x in simplex[1:]]
    i = int(np.argmin(values))
    return simplex[i], values[i]


# Distance of the points from which derivatives are taken; parameters are logarithms.
NEARBY = 1e-2
# Beyond this distance from 0 the likelihood of a logarithm is taken as flat.
FARTHEST = 30.0
LONGEST_STEP = 8.0


def newton_maximum(
    f: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, tol: float = 1e-9, max_steps: int = 100
) -> tuple[np.ndarray, float]:
    """Maximize a smooth function that is costly to call but takes many points at once.

    ``f`` gets one point per row.  A step calls it twice: for the derivatives,
    then for Newton steps of several lengths, of which the best counts.  The
    search ends when a step gains less than ``tol`` of the value: near the top
    the next would gain its square, and on an endless ridge little is left.
    """
    x, n = np.asarray(x0, dtype=float), len(x0)
    unit = NEARBY * np.eye(n)
    pairs = [(i, j) for i in range(n) for j in range(i)]
    around = np.array([np.zeros(n), *unit, *-unit, *2 * unit, *-2 * unit, *[s * (unit[i] + unit[j]) for s in (1, -1) for i, j in pairs]])
    for _ in range(max_steps):
        value, *rest = f(x + around)
        up, down, up2, down2, both, neither = np.split(np.array(rest), [n, 2 * n, 3 * n, 4 * n, 4 * n + len(pairs)])
        slope = (8 * (up - down) - (up2 - down2)) / (12 * NEARBY)
        curve = np.diag((up + down - 2 * value) / NEARBY**2)
        for k, (i, j) in enumerate(pairs):
            mixed = both[k] + neither[k] - up[i] - up[j] - down[i] - down[j] + 2 * value
            curve[i, j] = curve[j, i] = mixed / (2 * NEARBY**2)
        if not np.isfinite(curve).all():
            break
        size, axes = np.linalg.eigh(curve)
        size, along = np.abs(size), axes.T @ slope
        largest = max(size.max(), 1e-12)
        steps = [axes @ (along / (size + damping * largest)) for damping in (1e-9, 1e-6, 1e-4, 1e-2, 1e-1, 1, 10)]
        steps += [scale * steps[0] for scale in (0.25, 0.5, 2, 4, 8)]
        steps = [s * min(1, LONGEST_STEP / max(np.linalg.norm(s), 1e-300)) for s in steps]
        trial = np.clip(x + np.array(steps), -FARTHEST, FARTHEST)
        values = np.nan_to_num(f(trial), nan=-np.inf)
        gain = values.max() - value
        x = trial[values.argmax()] if gain > 0 else x
        if gain <= tol * (abs(value) + 1):
            break
    return x, float(f(x[None])[0])
