"""Model helpers: hash splits, training-row scaling, MLlib fits and linear scoring columns.

Fits run on executors through MLlib; the driver only holds coefficients,
scaling statistics and other bounded summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir

# Rows that one task of a fit reads: many pass over at each step, few aren't worth a task.
FIT_ROWS = 250_000
FEW_FIT_ROWS = 10_000


def stored_for_fitting(df: DataFrame) -> DataFrame:
    """Compute rows once and keep them in as many partitions as a fit over them needs.

    A fit passes over its rows many times.  Each task reports to the driver, along
    with its result, the measures of every step that its rows still depend on; stored
    rows depend on none, and their partitions follow their number.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    number = stored.count()
    spread = min(df.sparkSession.sparkContext.defaultParallelism, -(-number // FEW_FIT_ROWS))
    return stored.coalesce(max(1, spread, -(-number // FIT_ROWS))).cache()


def hash_fraction(key, seed: int = 42) -> Column:
    """A reproducible number in [0, 1) from a key, for splits and samples."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.pmod(F.xxhash64(F.lit(seed), k.cast("string")), F.lit(10_000)) / 10_000.0).cast("double")


def hash_split(key, share: float = 0.8, seed: int = 42) -> Column:
    """True for training rows: about ``share`` of keys, reproducibly."""
    return hash_fraction(key, seed) < share


def scaling_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation of each column over training rows (a bounded summary)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    r = train.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        out[c] = (float(m) if m is not None else 0.0, float(s) if s else 1.0)
    return out


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """z = (x - mean) / sd with training statistics; a zero spread leaves x - mean."""
    return df.withColumns(
        {f"{c}{suffix}": (F.col(c) - F.lit(m)) / F.lit(s if s else 1.0) for c, (m, s) in stats.items()}
    )


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def fit_logistic_cv(
    train: DataFrame, label: str, features: str = "features", regs: Sequence[float] = (0.0, 0.001, 0.01, 0.1),
    folds: int = 3, seed: int = 7, metric: str = "areaUnderROC",
):
    """L2 logistic regression with the penalty chosen by cross-validated AUC."""
    lr = LogisticRegression(labelCol=label, featuresCol=features, elasticNetParam=0.0, maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName=metric)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, seed=seed, parallelism=2)
    return cv.fit(train).bestModel


def fit_linear_cv(
    train: DataFrame, label: str, elastic_net: float, regs: Sequence[float], features: str = "features",
    folds: int = 5, seed: int = 7,
):
    """Penalized least squares (elastic net mix fixed) with the penalty chosen by CV MSE."""
    lr = LinearRegression(labelCol=label, featuresCol=features, elasticNetParam=elastic_net, maxIter=200, standardization=False)
    regs = sorted(regs)
    grid = ParamGridBuilder().addGrid(lr.regParam, regs).build()
    ev = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="mse")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, seed=seed, parallelism=2)
    model = cv.fit(train)
    # One-standard-error rule: the largest penalty whose CV error is within one
    # standard error of the best, a steadier choice on small samples.
    avg, std = list(model.avgMetrics), list(model.stdMetrics)
    best = min(range(len(regs)), key=lambda i: avg[i])
    limit = avg[best] + std[best] / max(folds, 1) ** 0.5
    chosen = max(i for i in range(len(regs)) if avg[i] <= limit)
    return lr.copy().setRegParam(regs[chosen]).fit(train)


def linear_margin(coefs: Sequence[float], intercept: float, cols: Sequence[str]) -> Column:
    """intercept + sum of coefficient * column, as a native expression (no Python per row)."""
    m = F.lit(float(intercept))
    for w, c in zip(coefs, cols):
        m = m + F.lit(float(w)) * F.col(c)
    return m


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-x))


def probability_of_one(col: str = "probability") -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]
