"""Customer-value models: BG/NBD (Fader, Hardie and Lee 2005), Pareto/NBD
(Schmittlein, Morrison and Colombo 1987) and Gamma-Gamma (Fader and Hardie 2013).

Each fit maximizes a likelihood that sums over customers.  The sums run on the
executors, for many trial parameters in one pass; the driver sees only the sums.
Customers with equal histories are counted together first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.optimize import newton_maximum
from basketry.session import ensure_checkpoint_dir


def log_rising(z, x) -> np.ndarray:
    """log(Gamma(z + x) / Gamma(z)) for positive arguments, vectorized, exact also where z is huge.

    Stirling's series at z + 8, its large terms subtracted before they are rounded.
    """
    z, x = np.asarray(z, dtype=float), np.asarray(x, dtype=float)

    def rest(w):
        inv2 = 1.0 / (w * w)
        return (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 / 1680))) / w

    w = z + 8.0
    first = sum(np.log1p(x / (z + k)) for k in range(8))
    return x * np.log(w + x) + (w - 0.5) * np.log1p(x / w) - x + rest(w + x) - rest(w) - first


def hyp2f1(a, b, c, z, tol: float = 1e-14) -> np.ndarray:
    """Gauss hypergeometric series for 0 <= z < 1, vectorized over its arguments.

    Terms shrink by about z each, so every series ends; arguments whose rest is
    below ``tol`` of their sum leave the loop.
    """
    a, b, c, z = (v.ravel() for v in np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, c, z))))
    if np.any((z < 0) | (z >= 1)):
        raise ValueError("the series needs 0 <= z < 1")
    total = np.ones_like(z)
    term, rows, k = np.ones_like(z), np.arange(len(z)), 0
    while len(rows):
        term = term * (a[rows] + k) * (b[rows] + k) / ((c[rows] + k) * (k + 1)) * z[rows]
        total[rows] += term
        k += 1
        more = np.abs(term) > tol * np.abs(total[rows]) * (1 - z[rows])
        term, rows = term[more], rows[more]
    return total


# ---- BG/NBD -------------------------------------------------------------------

def bgnbd_loglik(params, x, tx, T) -> np.ndarray:
    """BG/NBD log-likelihood of each (x, tx, T)."""
    r, alpha, a, b = params
    ux, inv = np.unique(x, return_inverse=True)
    g = (log_rising(r, ux) + log_rising(b, ux) - log_rising(a + b, ux))[inv]
    a1 = g + r * np.log(alpha)
    a3 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx), -np.inf)
    return a1 + np.logaddexp(a3, a4)


def bgnbd_expected(params, t, x, tx, T) -> np.ndarray:
    """Conditional expected purchases in the next ``t`` periods."""
    r, alpha, a, b = params
    x, tx, T = (np.asarray(v, dtype=float) for v in (x, tx, T))
    z = t / (alpha + T + t)
    hyp = hyp2f1(r + x, b + x, a + b + x - 1, z)
    num = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * hyp)
    den = 1 + np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
    return num / den


# ---- Pareto/NBD ---------------------------------------------------------------

_GL_NODES, _GL_WEIGHTS = np.polynomial.legendre.leggauss(48)
_PANEL_NODES, _PANEL_WEIGHTS = np.polynomial.legendre.leggauss(16)
_PANELS = 10


def _death_integral_log(r, alpha, s, beta, x, tx, T) -> np.ndarray:
    """log of the integral over tx..T of (alpha + u)^-(r + x) (beta + u)^-(s + 1) du.

    The integral is the chance weight of purchasing x times and leaving between
    the last purchase and T.  For r + x > 1 the variable w = ((alpha + u) /
    (alpha + tx))^-(r + x - 1) absorbs the steep factor; the rest is integrated
    over log w with composite Gauss-Legendre panels (terms below e^-50 of the
    largest are dropped).  Otherwise u is integrated directly.
    """
    e = r + x - 1.0
    out = np.empty_like(x, dtype=float)
    steep = e > 1e-3
    if np.any(steep):
        ee, txs, Ts = e[steep], tx[steep], T[steep]
        t_lo = np.maximum(-ee * (np.log(alpha + Ts) - np.log(alpha + txs)), -50.0)
        width = -t_lo / _PANELS
        k = np.arange(_PANELS)
        centers = t_lo[:, None] + (k[None, :] + 0.5) * width[:, None]
        tt = (centers[:, :, None] + 0.5 * width[:, None, None] * _PANEL_NODES[None, None, :]).reshape(len(ee), -1)
        wts = np.tile(_PANEL_WEIGHTS, _PANELS)[None, :] * 0.5 * width[:, None]
        u = (alpha + txs)[:, None] * np.exp(-tt / ee[:, None]) - alpha
        g = np.exp(tt) * (beta + u) ** (-(s + 1.0))
        integral = (g * wts).sum(axis=1)
        out[steep] = -ee * np.log(alpha + txs) - np.log(ee) + np.log(np.maximum(integral, 1e-300))
    flat = ~steep
    if np.any(flat):
        txs, Ts, xs = tx[flat], T[flat], x[flat]
        half, mid = (Ts - txs) / 2.0, (Ts + txs) / 2.0
        u = mid[:, None] + half[:, None] * _GL_NODES[None, :]
        logf = -(r + xs)[:, None] * np.log(alpha + u) - (s + 1.0) * np.log(beta + u)
        m = logf.max(axis=1)
        integral = half * (np.exp(logf - m[:, None]) * _GL_WEIGHTS[None, :]).sum(axis=1)
        out[flat] = m + np.log(np.maximum(integral, 1e-300))
    return out


def pareto_loglik(params, x, tx, T) -> np.ndarray:
    """Pareto/NBD log-likelihood of each (x, tx, T): alive at T, or dropped out after the last purchase.

    L = Gamma(r + x) alpha^r beta^s / Gamma(r) * [ (alpha + T)^-(r + x) (beta + T)^-s
        + s * integral_tx^T (alpha + u)^-(r + x) (beta + u)^-(s + 1) du ]
    evaluated in log space.
    """
    r, alpha, s, beta = params
    base = log_rising(r, x) + r * np.log(alpha) + s * np.log(beta)
    alive = -(r + x) * np.log(alpha + T) - s * np.log(beta + T)
    gone = np.where(T > tx, np.log(s) + _death_integral_log(r, alpha, s, beta, x, tx, T), -np.inf)
    return base + np.logaddexp(alive, gone)


# ---- Gamma-Gamma ----------------------------------------------------------------

def gamma_gamma_loglik(params, x, m) -> np.ndarray:
    """Gamma-Gamma log-likelihood of each (purchases, mean spend)."""
    p, q, v = params
    ux, inv = np.unique(x, return_inverse=True)
    px = p * x
    # Gamma(px + q) / (Gamma(px) Gamma(q)), with Gamma(px) = Gamma(px + 1) / px from Gamma(1) = 1
    g = (log_rising(q, p * ux) - log_rising(1.0, p * ux) + np.log(p * ux))[inv]
    return g - q * np.log1p(x * m / v) + px * np.log(x / (x * m + v)) + (px - 1) * np.log(m)


# ---- fitting ----------------------------------------------------------------------

def fit_likelihood(rows: DataFrame, columns: Sequence[str], loglik: Callable, start: Sequence[float]) -> tuple[np.ndarray, float]:
    """Positive parameters that maximize the sum of ``loglik(parameters, *columns)`` over all rows, and that sum.

    Rows are counted by their values and stored once; each step of the search is
    two passes over them.  Without rows the start is returned.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    counted = (
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        .repartition(spark.sparkContext.defaultParallelism).checkpoint()
    )

    def sums(points: np.ndarray) -> np.ndarray:
        def of_part(batches):
            total = np.zeros(len(points))
            for part in batches:
                values = [part[c].to_numpy(float) for c in columns]
                number = part["_n"].to_numpy(float)
                with np.errstate(all="ignore"):
                    total += [number @ loglik(np.exp(point), *values) for point in points]
            yield pd.DataFrame({"point": np.arange(len(points)), "loglik": total})

        per_point = counted.mapInPandas(of_part, "point int, loglik double").groupBy("point").agg(F.sum("loglik"))
        return np.array([value for _, value in sorted(per_point.collect())])

    best, value = newton_maximum(sums, np.log(np.asarray(start, dtype=float)))
    return np.exp(best), value


def fit_bgnbd(rfm: DataFrame) -> tuple[np.ndarray, float]:
    """r, alpha, a and b of BG/NBD, and the log-likelihood."""
    return fit_likelihood(rfm, ("frequency", "recency", "T"), bgnbd_loglik, (1.0, 1.0, 1.0, 1.0))


def fit_pareto(rfm: DataFrame) -> tuple[np.ndarray, float]:
    """r, alpha, s and beta of Pareto/NBD, and the log-likelihood."""
    return fit_likelihood(rfm, ("frequency", "recency", "T"), pareto_loglik, (1.0, 1.0, 1.0, 1.0))


def fit_gamma_gamma(rfm: DataFrame) -> np.ndarray:
    """p, q and v of Gamma-Gamma, from repeat buyers with a positive spend."""
    repeat = rfm.where((F.col("frequency") > 0) & (F.col("money") > 0))
    return fit_likelihood(repeat, ("frequency", "money"), gamma_gamma_loglik, (1.0, 2.0, 1.0))[0]
