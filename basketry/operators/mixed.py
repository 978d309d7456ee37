"""Linear mixed model with a random intercept and slope per group, fitted by REML.

Each group contributes only its sufficient statistics (X'X, X'y, y'y, n for
X = [1, x]).  They stay on the executors: for each trial of the variances the
driver gets eight sums over all groups, and each group's line is computed where
its statistics are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.optimize import newton_maximum
from basketry.session import ensure_checkpoint_dir

STATISTICS = ["n", "sx", "sxx", "sy", "sxy", "syy"]


def group_statistics(rows: DataFrame, group: str, x: str, y: str) -> DataFrame:
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    return rows.where(xv.isNotNull() & yv.isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(xv).alias("sx"), F.sum(xv * xv).alias("sxx"),
        F.sum(yv).alias("sy"), F.sum(xv * yv).alias("sxy"), F.sum(yv * yv).alias("syy"),
    )


def _unpack(theta):
    s2 = float(np.exp(theta[0]))
    lmat = np.array([[np.exp(theta[1]), 0.0], [theta[2], np.exp(theta[3])]])
    return s2, lmat


def _terms(theta, S, c, yy, n):
    s2, L = _unpack(theta)
    eye = np.eye(2)
    LS = np.einsum("ji,gjk->gik", L, S)  # L' S per group
    K = s2 * eye + LS @ L  # sigma2 I + L' S L
    Kinv = np.linalg.inv(K)
    SL = np.transpose(LS, (0, 2, 1))  # S L
    A = (S - SL @ Kinv @ LS) / s2
    Lc = np.einsum("ji,gj->gi", L, c)  # L' c
    b = (c - np.einsum("gij,gj->gi", SL @ Kinv, Lc)) / s2
    q = (yy - np.einsum("gi,gij,gj->g", Lc, Kinv, Lc)) / s2
    logdet_v = n * np.log(s2) + np.linalg.slogdet(K)[1] - 2 * np.log(s2)
    return s2, L, A, b, q, logdet_v


def reml_sums(theta, S, c, yy, n) -> np.ndarray:
    """What the groups add to the restricted likelihood: X'V^-1X, X'V^-1y, y'V^-1y and log|V|."""
    _, _, A, b, q, logdet_v = _terms(theta, S, c, yy, n)
    return np.concatenate([A.sum(axis=0).ravel(), b.sum(axis=0), [q.sum(), logdet_v.sum()]])


def reml_value(sums: np.ndarray) -> float:
    """Minus twice the restricted log-likelihood, but for a constant, from the sums over all groups."""
    A, b, (q, logdet_v) = sums[:4].reshape(2, 2), sums[4:6], sums[6:]
    sign, logdet_a = np.linalg.slogdet(A)
    if sign <= 0 or not np.isfinite(sums).all():
        return np.inf
    return float(logdet_v + logdet_a + q - b @ np.linalg.solve(A, b))


def _matrices(part: pd.DataFrame, x_unit: float, y_unit: float):
    """X'X, X'y, y'y and n of each group, with x and y measured in the given units."""
    n, sx, sxx, sy, sxy, syy = (part[c].to_numpy(float) for c in STATISTICS)
    sx, sxx, sy, sxy, syy = sx / x_unit, sxx / x_unit**2, sy / y_unit, sxy / (x_unit * y_unit), syy / y_unit**2
    return np.stack([n, sx, sx, sxx], axis=1).reshape(-1, 2, 2), np.stack([sy, sxy], axis=1), syy, n


def fit_random_slopes(rows: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group: intercept = b0 + u0 and slope = b1 + u1, with (u0, u1) the BLUPs.

    Groups without a row that has both values are left out.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    stats = group_statistics(rows, group, x, y).checkpoint()
    schema = f"{group} {stats.schema[group].dataType.simpleString()}, intercept double, slope double"
    whole = stats.agg(*(F.sum(c).alias(c) for c in STATISTICS)).toPandas()
    if not whole["n"].iloc[0] > 0:
        return spark.createDataFrame([], schema)
    # In units of the mean size of x and of the error around one common line, all variances are near 1.
    (S,), (c,), (yy,), (n,) = _matrices(whole, 1.0, 1.0)
    line = np.linalg.lstsq(S, c, rcond=None)[0]
    x_unit = np.sqrt(S[1, 1] / n) or 1.0
    y_unit = np.sqrt(max((yy - line @ c) / n, 1e-12 * yy / n)) or 1.0

    def sums(points: np.ndarray) -> np.ndarray:
        """The sums over all groups for each trial of the variances."""

        def of_part(batches):
            total = np.zeros((len(points), 8))
            for part in batches:
                matrices = _matrices(part, x_unit, y_unit)
                total += [reml_sums(point, *matrices) for point in points]
            yield pd.DataFrame({"point": np.arange(len(points)), **{f"s{i}": total[:, i] for i in range(8)}})

        names = [f"s{i}" for i in range(8)]
        parts = stats.mapInPandas(of_part, "point int, " + ", ".join(f"{name} double" for name in names))
        return parts.groupBy("point").agg(*(F.sum(name).alias(name) for name in names)).toPandas().sort_values("point")[names].to_numpy()

    theta, _ = newton_maximum(
        lambda points: -np.array([reml_value(row) for row in sums(points)]), np.array([0.0, 0.0, 0.0, -1.0]), tol=1e-10
    )
    common = sums(theta[None])[0]
    beta = np.linalg.lstsq(common[:4].reshape(2, 2), common[4:6], rcond=None)[0]

    def lines(batches):
        for part in batches:
            _, L, A, b, _, _ = _terms(theta, *_matrices(part, x_unit, y_unit))
            own = beta + (b - A @ beta) @ (L @ L.T)
            yield pd.DataFrame({group: part[group], "intercept": own[:, 0] * y_unit, "slope": own[:, 1] * y_unit / x_unit})

    return stats.mapInPandas(lines, schema)
