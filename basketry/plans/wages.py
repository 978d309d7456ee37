"""Labor-market jobs on store snapshots: wide table, trend scores, scaled trends,
turnover, reconciliation and clusterings (k-means sweep, Ward, DBSCAN sweep)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.mathfn import safe_ratio, sign0pos
from basketry.operators.clustering import dbscan_counts, ward_labels
from basketry.operators.models import stored_for_fitting
from basketry.sources.tables import Tables

SCORE_COLUMNS = (
    "wage_index", "posting_rate", "competitor_wage", "unemployment",
    "living_cost", "commute_index", "pay_gap", "demand_pressure",
)
# Snapshot dates in order; position 1..4 names the wide columns.
SNAPSHOT_DATES = ("2024-07-01", "2024-10-01", "2025-01-01", "2025-04-01")
LATEST_SNAPSHOT = SNAPSHOT_DATES[-1]


def snapshots(t: Tables) -> DataFrame:
    return t.store_scores.dropDuplicates(["store_id", "snapshot_date"])


def wide_frame(t: Tables, metrics=("wage_index", "pay_gap")) -> DataFrame:
    s = snapshots(t)
    aggs = []
    for m in metrics:
        for i, d in enumerate(SNAPSHOT_DATES, start=1):
            aggs.append(F.max(F.when(F.col("snapshot_date") == F.lit(d).cast("date"), F.col(m))).alias(f"{m}_{i}"))
    w = s.groupBy("store_id").agg(*aggs)
    complete = F.lit(True)
    for c in w.columns[1:]:
        complete = complete & F.col(c).isNotNull()
    return w.where(complete)


def wage_snapshot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store with wage index and pay gap per snapshot; complete cases only."""
    return wide_frame(Tables(spark, data_dir))


def trend_frame(t: Tables) -> DataFrame:
    s = snapshots(t)
    long = s.select(
        "store_id", "snapshot_date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in SCORE_COLUMNS])).alias("mv"),
    ).select("store_id", "snapshot_date", "mv.metric", "mv.value")
    aggs = [
        F.max(F.when(F.col("snapshot_date") == F.lit(d).cast("date"), F.col("value"))).alias(f"v{i}")
        for i, d in enumerate(SNAPSHOT_DATES, start=1)
    ]
    w = long.groupBy("store_id", "metric").agg(*aggs).where(
        F.col("v1").isNotNull() & F.col("v2").isNotNull() & F.col("v3").isNotNull() & F.col("v4").isNotNull()
    )
    score = F.signum(F.col("v2") - F.col("v1")) + 3 * F.signum(F.col("v3") - F.col("v2")) + 5 * F.signum(F.col("v4") - F.col("v3"))
    return w.select("store_id", "metric", score.cast("int").alias("score"), F.col("v4").alias("level"))


def wage_trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend score per store metric from three successive changes weighted 1, 3 and 5."""
    return trend_frame(Tables(spark, data_dir))


def wage_scaled_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend scores scaled by the distance of the latest level from the metric mean."""
    tr = trend_frame(Tables(spark, data_dir))
    means = tr.groupBy("metric").agg(F.avg("level").alias("_m"))
    means = means.withColumn(
        "mean", F.when(F.col("_m") >= 0, F.floor(F.col("_m") * 10)).otherwise(F.ceil(F.col("_m") * 10)) / 10.0
    )
    j = tr.join(means.select("metric", "mean"), "metric")
    scaled = scale_trend(F.col("score"), F.col("level") - F.col("mean"))
    return j.select("store_id", "metric", "mean", scaled.cast("double").alias("scaled"))


def scale_trend(score, d):
    """score * (|d| + 1) when score and d share a sign (0 counts as positive), else score * |d|."""
    agree = sign0pos(score) == sign0pos(d)
    return F.when(agree, score * (F.abs(d) + 1)).otherwise(score * F.abs(d))


def turnover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers over headcount per store snapshot: 0/0 is 0, x/0 is 1, null headcount null."""
    s = Tables(spark, data_dir).store_scores
    return s.select("store_id", "snapshot_date", safe_ratio("leavers", "headcount", 0.0, 1.0).alias("rate"))


def headcount_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots where leavers (a part) exceed headcount (the total)."""
    s = Tables(spark, data_dir).store_scores
    return s.where(F.col("headcount").isNotNull() & (F.col("leavers") > F.col("headcount"))).select(
        "store_id", "snapshot_date", "leavers", "headcount"
    )


def cluster_points(t: Tables) -> DataFrame:
    """Stores with all eight scores present at the latest snapshot, as a feature vector."""
    s = snapshots(t).where(F.col("snapshot_date") == F.lit(LATEST_SNAPSHOT).cast("date"))
    for c in SCORE_COLUMNS:
        s = s.where(F.col(c).isNotNull())
    s = s.select("store_id", *[F.col(c).cast("double").alias(c) for c in SCORE_COLUMNS])
    return VectorAssembler(inputCols=list(SCORE_COLUMNS), outputCol="features").transform(s)


def within_ss(labeled: DataFrame, label: str = "cluster") -> DataFrame:
    """Sum over points of squared distance to their own cluster's mean (exact, two passes)."""
    means = labeled.groupBy(label).agg(*[F.avg(c).alias(f"_m_{c}") for c in SCORE_COLUMNS])
    j = labeled.join(means, label)
    sq = sum((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in SCORE_COLUMNS)
    return j.agg(F.sum(sq).alias("inertia"))


def wage_kmeans_sweep(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5), seed: int = 11) -> DataFrame:
    """K-means labels of stores on their latest eight scores for k = 2..5, with inertia."""
    pts = stored_for_fitting(cluster_points(Tables(spark, data_dir)))
    outs = []
    for k in ks:
        model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, initMode="k-means||").fit(pts)
        lab = model.transform(pts).withColumnRenamed("prediction", "cluster")
        inertia = within_ss(lab).first()["inertia"]
        outs.append(lab.select("store_id", F.lit(k).alias("k"), F.col("cluster").cast("int"), F.lit(float(inertia)).alias("inertia")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def ward_frame(t: Tables, ks=(7, 8)) -> DataFrame:
    pts = cluster_points(t)
    return ward_labels(pts, "store_id", list(SCORE_COLUMNS), ks)


def wage_ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward-linkage clusters (7 and 8) of stores on wage scores."""
    return ward_frame(Tables(spark, data_dir))


DBSCAN_EPS = (0.25, 0.5, 0.75, 1.0)
DBSCAN_MIN_SAMPLES = 10


def wage_dbscan_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters over a sweep of radii; the reported count treats noise as one group."""
    pts = cluster_points(Tables(spark, data_dir)).select("store_id", *SCORE_COLUMNS).cache()
    rows = []
    for eps in DBSCAN_EPS:
        n_clusters, n_noise = dbscan_counts(pts, "store_id", list(SCORE_COLUMNS), eps, DBSCAN_MIN_SAMPLES)
        rows.append((float(eps), n_clusters, n_noise, n_clusters + (1 if n_noise > 0 else 0)))
    return spark.createDataFrame(rows, "eps double, n_clusters bigint, n_noise bigint, reported bigint")


def wage_cluster_profile(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Share of each Ward cluster's stores with each score above 1."""
    t = Tables(spark, data_dir)
    lab = ward_frame(t, (k,)).select("store_id", "cluster")
    pts = cluster_points(t).drop("features").join(lab, "store_id")
    long = pts.select(
        "cluster",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in SCORE_COLUMNS])).alias("mv"),
    )
    return long.groupBy("cluster", F.col("mv.metric").alias("metric")).agg(
        F.count(F.lit(1)).alias("n_stores"), F.avg((F.col("mv.v") > 1).cast("double")).alias("share_above_1")
    )


WAGE_SNAPSHOT_WIDE_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_scores),
w AS (
  SELECT store_id,
    max(wage_index) FILTER (WHERE snapshot_date = DATE '2024-07-01') AS wage_index_1,
    max(wage_index) FILTER (WHERE snapshot_date = DATE '2024-10-01') AS wage_index_2,
    max(wage_index) FILTER (WHERE snapshot_date = DATE '2025-01-01') AS wage_index_3,
    max(wage_index) FILTER (WHERE snapshot_date = DATE '2025-04-01') AS wage_index_4,
    max(pay_gap) FILTER (WHERE snapshot_date = DATE '2024-07-01') AS pay_gap_1,
    max(pay_gap) FILTER (WHERE snapshot_date = DATE '2024-10-01') AS pay_gap_2,
    max(pay_gap) FILTER (WHERE snapshot_date = DATE '2025-01-01') AS pay_gap_3,
    max(pay_gap) FILTER (WHERE snapshot_date = DATE '2025-04-01') AS pay_gap_4
  FROM s GROUP BY store_id
)
SELECT * FROM w WHERE wage_index_1 IS NOT NULL AND wage_index_2 IS NOT NULL AND wage_index_3 IS NOT NULL AND wage_index_4 IS NOT NULL
  AND pay_gap_1 IS NOT NULL AND pay_gap_2 IS NOT NULL AND pay_gap_3 IS NOT NULL AND pay_gap_4 IS NOT NULL
"""

WAGE_TREND_SCORE_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_scores),
l AS (
  UNPIVOT s ON wage_index, posting_rate, competitor_wage, unemployment, living_cost, commute_index, pay_gap, demand_pressure
  INTO NAME metric VALUE value
),
w AS (
  SELECT store_id, metric,
    max(value) FILTER (WHERE snapshot_date = DATE '2024-07-01') AS v1, max(value) FILTER (WHERE snapshot_date = DATE '2024-10-01') AS v2,
    max(value) FILTER (WHERE snapshot_date = DATE '2025-01-01') AS v3, max(value) FILTER (WHERE snapshot_date = DATE '2025-04-01') AS v4
  FROM l GROUP BY ALL
)
SELECT store_id, metric, CAST(sign(v2 - v1) + 3 * sign(v3 - v2) + 5 * sign(v4 - v3) AS INTEGER) AS score, v4 AS level
FROM w WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL
"""

WAGE_SCALED_TREND_SQL = f"""
WITH t AS ({WAGE_TREND_SCORE_SQL}),
m AS (SELECT metric, trunc(avg(level) * 10) / 10.0 AS mean FROM t GROUP BY metric)
SELECT t.store_id, t.metric, m.mean,
  CAST(CASE WHEN (t.score >= 0) = (t.level - m.mean >= 0) THEN t.score * (abs(t.level - m.mean) + 1)
       ELSE t.score * abs(t.level - m.mean) END AS DOUBLE) AS scaled
FROM t JOIN m USING (metric)
"""

TURNOVER_RATES_SQL = """
SELECT store_id, snapshot_date,
  CASE WHEN headcount IS NULL THEN NULL WHEN headcount = 0 AND leavers = 0 THEN 0.0 WHEN headcount = 0 THEN 1.0
       ELSE leavers / headcount END AS rate
FROM store_scores
"""

HEADCOUNT_RECONCILE_SQL = """
SELECT store_id, snapshot_date, leavers, headcount FROM store_scores WHERE headcount IS NOT NULL AND leavers > headcount
"""
