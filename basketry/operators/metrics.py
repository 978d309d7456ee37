"""Evaluation metrics as Spark aggregates: regression errors, WMAPE/SMAPE, weighted APE,
direction scores, threshold sweeps and classification summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.mathfn import correlation
from basketry.operators.ranking import midrank_auc


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """n, MAE, MSE and R-squared (null when actual has no spread), per group."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    g = df.groupBy(*by) if by else df.groupBy()
    agg = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg((a - p) ** 2).alias("mse"),
        F.var_pop(a).alias("_var"),
    )
    return agg.withColumn("r2", F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var"))).drop("_var")


def wmape_smape(df: DataFrame, keys: Sequence[str], day: str, actual: str, predicted: str) -> DataFrame:
    """WMAPE = mean over days of sum|a - p| / sum a over hours with a > 0;
    SMAPE = mean of 2|a - p| / (a + p) over pairs with a > 0; n_pairs counts those pairs."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    pos = df.where(F.col(actual) > 0)
    daily = pos.groupBy(*keys, day).agg((F.sum(F.abs(a - p)) / F.sum(a)).alias("_dw"))
    w = daily.groupBy(*keys).agg(F.avg("_dw").alias("wmape"))
    s = pos.groupBy(*keys).agg(
        F.avg(2 * F.abs(a - p) / (a + p)).alias("smape"), F.count(F.lit(1)).alias("n_pairs")
    )
    return w.join(s, list(keys), "inner")


def weighted_ape(df: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """sum |a - p| over rows with a != 0, over sum |a|; null when that sum is 0."""
    a, p = F.col(actual), F.col(predicted)
    agg = df.groupBy(*keys).agg(
        F.sum(F.when(a != 0, F.abs(a - p)).otherwise(0.0)).alias("_num"), F.sum(F.abs(a)).alias("_den")
    )
    return agg.select(*keys, F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("weighted_ape"))


def direction_scores(df: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """Correlation of forecast and actual; sign accuracy and precision without zero rows."""
    a, p = F.col(actual), F.col(predicted)
    nz = (a != 0) & (p != 0)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        correlation(p, a).alias("corr"),
        F.avg(F.when(nz, (F.signum(p) == F.signum(a)).cast("double"))).alias("sign_accuracy"),
        F.avg(F.when(nz & (p > 0), (a > 0).cast("double"))).alias("precision"),
    )
    return agg


def threshold_sweep(df: DataFrame, score: str, label: str, steps: int = 30) -> DataFrame:
    """Precision, recall and F1 of ``score > k/steps`` for k = 0..steps-1, in one pass.

    precision is null when nothing is predicted positive, and so is F1; F1 is 0
    when precision + recall = 0.  ``best`` marks the smallest k with the best F1.
    """
    s, y = F.col(score), F.col(label).cast("int")
    aggs = []
    for k in range(steps):
        thr = k / steps
        aggs.append(F.count(F.when((s > thr) & (y == 1), 1)).alias(f"tp{k}"))
        aggs.append(F.count(F.when((s > thr) & (y == 0), 1)).alias(f"fp{k}"))
    aggs.append(F.count(F.when(y == 1, 1)).alias("pos"))
    row = df.agg(*aggs).first()
    data = []
    for k in range(steps):
        tp, fp, pos = row[f"tp{k}"], row[f"fp{k}"], row["pos"]
        prec = tp / (tp + fp) if tp + fp > 0 else None
        rec = tp / pos if pos > 0 else None
        if prec is None:
            f1 = None
        elif rec is None or prec + rec == 0:
            f1 = 0.0
        else:
            f1 = 2 * prec * rec / (prec + rec)
        data.append([k, k / steps, prec, rec, f1])
    f1s = [d[4] for d in data if d[4] is not None]
    best = max(f1s) if f1s else None
    first = next((d[0] for d in data if d[4] is not None and d[4] == best), None)
    rows = [(*d, d[0] == first) for d in data]
    return df.sparkSession.createDataFrame(
        rows, "k int, threshold double, precision double, recall double, f1 double, best boolean"
    )


def best_threshold(df: DataFrame, score: str, label: str, steps: int = 30) -> float:
    """The first threshold k/steps with the best F1 (0.5 when no F1 is defined)."""
    sweep = threshold_sweep(df, score, label, steps).where("best").first()
    return float(sweep["threshold"]) if sweep else 0.5


def f1_counts(df: DataFrame, prob: str, label: str, threshold: float, strict: bool = False) -> dict[str, float]:
    """Confusion counts at a threshold and the derived precision, recall, F1 values."""
    p = F.col(prob)
    pred = (p > threshold) if strict else (p >= threshold)
    y = F.col(label).cast("int")
    r = df.agg(
        F.count(F.when(pred & (y == 1), 1)).alias("tp"),
        F.count(F.when(pred & (y == 0), 1)).alias("fp"),
        F.count(F.when(~pred & (y == 1), 1)).alias("fn"),
        F.count(F.when(~pred & (y == 0), 1)).alias("tn"),
    ).first()
    tp, fp, fn, tn = (float(r[c]) for c in ("tp", "fp", "fn", "tn"))

    def f1(tp_, fp_, fn_):
        return 2 * tp_ / (2 * tp_ + fp_ + fn_) if (2 * tp_ + fp_ + fn_) > 0 else 0.0

    n = tp + fp + fn + tn
    return {
        "n": n,
        "tp": tp, "fp": fp, "fn": fn, "tn": tn,
        "precision": tp / (tp + fp) if tp + fp > 0 else None,
        "recall": tp / (tp + fn) if tp + fn > 0 else None,
        "f1": f1(tp, fp, fn),
        "f1_negative": f1(tn, fn, fp),
        "accuracy": (tp + tn) / n if n else None,
    }


def log_loss(df: DataFrame, prob: str, label: str, eps: float = 1e-15) -> float | None:
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    r = df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll")).first()
    return r["ll"]


def classification_summary(df: DataFrame, prob: str, label: str, threshold: float = 0.5) -> DataFrame:
    """n, ROC AUC (midranks), binary / micro / macro F1 at ``prob >= threshold`` and log loss."""
    c = f1_counts(df, prob, label, threshold)
    auc = midrank_auc(df, prob, label)
    ll = log_loss(df, prob, label)
    row = (int(c["n"]), auc, c["f1"], c["accuracy"], (c["f1"] + c["f1_negative"]) / 2, ll)
    return df.sparkSession.createDataFrame(
        [row], "n bigint, auc double, f1_binary double, f1_micro double, f1_macro double, log_loss double"
    )


def report_frame(spark, report: dict, prefix: str = "") -> DataFrame:
    """A (metric, value) table from a flat report of numbers; nested dicts become dotted names."""
    rows = []

    def walk(d, pre):
        for k, v in d.items():
            name = f"{pre}{k}"
            if isinstance(v, dict):
                walk(v, name + ".")
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                rows.append((name, float(v)))
            elif isinstance(v, bool):
                rows.append((name, float(v)))

    walk(report, prefix)
    return spark.createDataFrame(rows, "metric string, value double")
