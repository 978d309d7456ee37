"""Churn study: 28-day behavior features after a user's first visit, retention labels
in the next 28 days, and the effect of lost demand on churn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.aggregates import grouped_quantile
from basketry.operators.metrics import log_loss
from basketry.operators.models import (
    apply_scaling,
    assemble,
    fit_linear_cv,
    hash_split,
    linear_margin,
    scaling_stats,
    sigmoid,
    stored_for_fitting,
)
from basketry.operators.ranking import midrank_auc
from basketry.plans.common import sessions_once
from basketry.sources.tables import Tables
from basketry.functions.timefn import to_local

COHORT_LAST_FIRST_DAY = "2025-05-03"
WINDOW_DAYS = 28
TYPE_CODES = {"new": 1, "occasional": 2, "regular": 3, "power": 4}


def cohort_sessions(t: Tables, cohort_end: str = COHORT_LAST_FIRST_DAY) -> DataFrame:
    """Sessions of cohort users with their local date and first date.

    'new'-stage sessions are dropped, users with a closed account are removed
    (anti join), and users whose first date is after ``cohort_end`` are left out.
    """
    s = sessions_once(
        t, ["user_id", "zone_id", "store_id", "started_at", "stage", "user_type", "converted", "lost_estimate"]
    ).where(F.col("stage") != "new")
    tz = t.zones.select("zone_id", "time_zone")
    s = s.join(tz, "zone_id").withColumn("date", F.to_date(to_local("started_at", "time_zone"))).drop("time_zone")
    closed = t.accounts.where(F.col("canceled_at").isNotNull()).select("user_id").distinct()
    s = s.join(closed, "user_id", "left_anti")
    s = s.withColumn("first_day", F.min("date").over(Window.partitionBy("user_id")))
    return s.where(F.col("first_day") <= F.lit(cohort_end).cast("date"))


def _in_feature_window(c=None):
    return (F.col("date") >= F.col("first_day")) & (F.col("date") < F.date_add("first_day", WINDOW_DAYS))


def cohort_features_frame(t: Tables) -> DataFrame:
    s = cohort_sessions(t).where(_in_feature_window())
    agg = s.groupBy("user_id").agg(
        F.min("first_day").alias("first_day"),
        F.count_distinct("date").alias("visit_days"),
        F.count_distinct(F.when(F.col("converted"), F.col("date"))).alias("order_days"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.coalesce(F.sum("lost_estimate"), F.lit(0.0)).alias("loss_sum"),
        F.coalesce(F.sum(F.when(~F.col("converted"), F.col("lost_estimate"))), F.lit(0.0)).alias("loss_unconverted"),
        F.max("lost_estimate").alias("loss_max"),
        F.avg("lost_estimate").alias("loss_mean"),
    )
    med = grouped_quantile(s, ["user_id"], "lost_estimate", 0.5, "loss_median")
    out = agg.join(med, "user_id", "left")
    return out.select(
        "user_id", "first_day", "visit_days", "order_days", "n_stores", "n_sessions", "loss_sum", "loss_unconverted",
        (F.col("loss_sum") / F.col("n_sessions")).alias("loss_per_visit"), "loss_max", "loss_mean", "loss_median",
    )


def churn_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behavior over the 28 days from the first visit (closed accounts and 'new' sessions excluded)."""
    return cohort_features_frame(Tables(spark, data_dir))


def recency_weighted_frame(t: Tables) -> DataFrame:
    s = cohort_sessions(t).where(_in_feature_window())
    d = F.datediff(F.date_add("first_day", WINDOW_DAYS), F.col("date"))
    weight = (29 - d) / 28.0
    return s.groupBy("user_id").agg(
        F.coalesce(F.sum(F.col("lost_estimate") * weight), F.lit(0.0)).alias("weighted_loss")
    )


def recency_weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost-demand exposure in the feature window, later sessions weighing more."""
    return recency_weighted_frame(Tables(spark, data_dir))


def retention_frame(t: Tables) -> DataFrame:
    s = cohort_sessions(t)
    start = F.date_add("first_day", WINDOW_DAYS)
    in28 = (F.col("date") >= start) & (F.col("date") < F.date_add("first_day", 2 * WINDOW_DAYS))
    in7 = (F.col("date") >= start) & (F.col("date") < F.date_add("first_day", WINDOW_DAYS + 7))
    conv = F.col("converted")
    agg = s.groupBy("user_id").agg(
        F.count_distinct(F.when(_in_feature_window(), F.col("date"))).alias("_visit_days"),
        F.count_distinct(F.when(in28, F.col("date"))).alias("visits_28"),
        F.count_distinct(F.when(in28 & conv, F.col("date"))).alias("orders_28"),
        F.count_distinct(F.when(in7, F.col("date"))).alias("visits_7"),
        F.count_distinct(F.when(in7 & conv, F.col("date"))).alias("orders_7"),
    )
    return agg.select(
        "user_id", "visits_28", "orders_28", "visits_7", "orders_7",
        (F.col("visits_28") == 0).alias("churned"),
        (F.col("visits_28") - F.col("_visit_days")).alias("visit_change"),
    )


def retention_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later visits and orders in the 28 (and 7) days after the feature window; churn flag."""
    return retention_frame(Tables(spark, data_dir))


def inter_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days between a user's visit days in the window; the last gap runs to the window end."""
    s = cohort_sessions(Tables(spark, data_dir)).where(_in_feature_window())
    days = s.select("user_id", "date", "first_day").distinct()
    w = Window.partitionBy("user_id").orderBy("date")
    gaps = days.withColumn(
        "gap", F.datediff(F.coalesce(F.lead("date").over(w), F.date_add("first_day", WINDOW_DAYS)), F.col("date"))
    )
    return grouped_quantile(gaps, ["user_id"], "gap", 0.5, "median_gap", count_out="n_gaps")


def stable_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users whose type code on the first and last visit day of the window agrees."""
    return stable_type_frame(Tables(spark, data_dir))


def stable_type_frame(t: Tables) -> DataFrame:
    s = cohort_sessions(t).where(_in_feature_window() & F.col("user_type").isNotNull())
    code = F.create_map(*[x for k, v in TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])[F.col("user_type")]
    daily = s.groupBy("user_id", "date").agg(F.max(code).alias("code"))
    per = daily.groupBy("user_id").agg(
        F.min_by("code", "date").alias("first_type"), F.max_by("code", "date").alias("last_type")
    )
    return per.where(F.col("first_type") == F.col("last_type")).select(
        "user_id", F.col("first_type").cast("int").alias("type_code")
    )


CHURN_FEATURES = (
    "visit_days", "order_days", "n_stores", "n_sessions", "loss_sum", "loss_unconverted",
    "loss_per_visit", "loss_max", "loss_mean", "loss_median", "weighted_loss",
)
DELTAS = (-20, -10, 0, 10, 20)


def churn_study_rows(t: Tables) -> DataFrame:
    f = cohort_features_frame(t)
    lab = retention_frame(t)
    rw = recency_weighted_frame(t)
    rows = f.join(lab, "user_id").join(rw, "user_id", "left")
    rows = rows.na.fill(0.0, subset=list(CHURN_FEATURES))
    return rows.withColumns({c: F.col(c).cast("double") for c in CHURN_FEATURES}).withColumn(
        "is_train", hash_split("user_id", 0.8, 42)
    )


def churn_impact(t: Tables) -> tuple[DataFrame, dict]:
    """Fit a logistic churn model on scaled training rows; score every delta of lost demand.

    Returns the what-if curve and a report with held-out AUC, log loss, the
    scaler statistics and the model coefficients.
    """
    from pyspark.ml.classification import LogisticRegression

    rows = churn_study_rows(t).withColumn("label", F.col("churned").cast("double")).cache()
    stats = scaling_stats(rows.where("is_train"), CHURN_FEATURES)
    scaled_cols = [f"{c}_z" for c in CHURN_FEATURES]
    scaled = apply_scaling(rows, stats, "_z")
    train = assemble(scaled.where("is_train"), scaled_cols)
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=200).fit(train)
    coefs = list(model.coefficients.toArray())
    margin = linear_margin(coefs, model.intercept, scaled_cols)
    scored = scaled.withColumn("_m", margin).withColumn("p", sigmoid(F.col("_m")))
    test = scored.where(~F.col("is_train"))
    report = {
        "test_auc": midrank_auc(test, "p", "label"),
        "test_log_loss": log_loss(test, "p", "label"),
        "scaler": stats,
        "coefficients": dict(zip(CHURN_FEATURES, coefs)),
        "intercept": model.intercept,
    }
    w_loss = coefs[CHURN_FEATURES.index("loss_sum")]
    sd_loss = stats["loss_sum"][1]
    curve_rows = scored.select(
        "_m", F.explode(F.array(*[F.lit(d) for d in DELTAS])).alias("delta")
    ).withColumn("_pd", sigmoid(F.col("_m") + F.lit(w_loss) * F.col("delta") / F.lit(sd_loss)))
    curve = curve_rows.groupBy("delta").agg(
        F.avg("_pd").alias("mean_churn"), F.avg(F.col("_pd") - sigmoid(F.col("_m"))).alias("mean_change")
    )
    curve = curve.select(F.col("delta").cast("int").alias("delta"), "mean_churn", "mean_change")
    return curve, {"model": model, **report}


def churn_impact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if curve of mean predicted churn as lost demand shifts by -20..20 units."""
    curve, _ = churn_impact(Tables(spark, data_dir))
    return curve


def save_churn_model(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fit, save the model and scaler statistics, and return the held-out report."""
    curve, rep = churn_impact(Tables(spark, data_dir))
    rep["model"].write().overwrite().save(f"{out_dir}/churn_logistic")
    scaler = [(c, m, s) for c, (m, s) in rep["scaler"].items()]
    spark.createDataFrame(scaler, "feature string, mean double, sd double").write.mode("overwrite").parquet(
        f"{out_dir}/churn_scaler"
    )
    curve.write.mode("overwrite").parquet(f"{out_dir}/churn_curve")
    return {k: v for k, v in rep.items() if k != "model"}


def visit_change_models(t: Tables) -> tuple[DataFrame, dict]:
    """Lasso and elastic-net fits of the change in visits on the cohort features, penalties
    chosen by CV on training rows; coefficients are per standard deviation."""
    rows = churn_study_rows(t).withColumn("label", F.col("visit_change").cast("double"))
    rows = stored_for_fitting(rows)
    feats = [c for c in CHURN_FEATURES if c != "weighted_loss"]
    stats = scaling_stats(rows.where("is_train"), feats)
    scaled_cols = [f"{c}_z" for c in feats]
    data = assemble(apply_scaling(rows, stats, "_z"), scaled_cols)
    train, test = data.where("is_train"), data.where(~F.col("is_train"))
    mean_train = train.agg(F.avg("label")).first()[0]
    out, report = [], {}
    regs = [k / 10 for k in range(1, 9)]
    for name, mix in (("lasso", 1.0), ("elastic_net", 0.5)):
        m = fit_linear_cv(train, "label", mix, regs)
        pred = m.transform(test)
        mse = pred.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
        base = test.agg(F.avg((F.col("label") - F.lit(mean_train)) ** 2)).first()[0]
        report[name] = {"test_mse": mse, "baseline_mse": base, "reg": m.getRegParam()}
        out += [(name, f, float(w)) for f, w in zip(feats, m.coefficients.toArray())]
    df = t.spark.createDataFrame(out, "model string, feature string, coefficient double")
    return df, report


def visit_change_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the lasso and elastic-net models of the change in visits."""
    df, _ = visit_change_models(Tables(spark, data_dir))
    return df


COHORT_SQL = """
s AS (
  SELECT s.*, CAST(timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS DATE) AS date
  FROM (SELECT DISTINCT * FROM sessions) s JOIN zones z USING (zone_id)
  WHERE s.stage <> 'new' AND s.user_id NOT IN (SELECT user_id FROM accounts WHERE canceled_at IS NOT NULL)
),
f AS (SELECT *, min(date) OVER (PARTITION BY user_id) AS first_day FROM s),
c AS (SELECT * FROM f WHERE first_day <= DATE '2025-05-03'),
w AS (SELECT * FROM c WHERE date >= first_day AND date < first_day + 28)"""

CHURN_COHORT_FEATURES_SQL = f"""
WITH {COHORT_SQL}
SELECT user_id, min(first_day) AS first_day, count(DISTINCT date) AS visit_days,
       count(DISTINCT CASE WHEN converted THEN date END) AS order_days, count(DISTINCT store_id) AS n_stores,
       count(*) AS n_sessions, coalesce(sum(lost_estimate), 0.0) AS loss_sum,
       coalesce(sum(lost_estimate) FILTER (WHERE NOT converted), 0.0) AS loss_unconverted,
       coalesce(sum(lost_estimate), 0.0) / count(*) AS loss_per_visit,
       max(lost_estimate) AS loss_max, avg(lost_estimate) AS loss_mean, median(lost_estimate) AS loss_median
FROM w GROUP BY user_id
"""

RECENCY_WEIGHTED_LOSS_SQL = f"""
WITH {COHORT_SQL}
SELECT user_id, coalesce(sum(lost_estimate * (29 - ((first_day + 28) - date)) / 28.0), 0.0) AS weighted_loss
FROM w GROUP BY user_id
"""

RETENTION_LABELS_SQL = f"""
WITH {COHORT_SQL},
a AS (
  SELECT user_id,
    count(DISTINCT CASE WHEN date >= first_day AND date < first_day + 28 THEN date END) AS vd,
    count(DISTINCT CASE WHEN date >= first_day + 28 AND date < first_day + 56 THEN date END) AS visits_28,
    count(DISTINCT CASE WHEN date >= first_day + 28 AND date < first_day + 56 AND converted THEN date END) AS orders_28,
    count(DISTINCT CASE WHEN date >= first_day + 28 AND date < first_day + 35 THEN date END) AS visits_7,
    count(DISTINCT CASE WHEN date >= first_day + 28 AND date < first_day + 35 AND converted THEN date END) AS orders_7
  FROM c GROUP BY user_id
)
SELECT user_id, visits_28, orders_28, visits_7, orders_7, visits_28 = 0 AS churned, visits_28 - vd AS visit_change FROM a
"""

INTER_VISIT_GAPS_SQL = f"""
WITH {COHORT_SQL},
d AS (SELECT DISTINCT user_id, date, first_day FROM w),
g AS (SELECT user_id, coalesce(lead(date) OVER (PARTITION BY user_id ORDER BY date), first_day + 28) - date AS gap FROM d)
SELECT user_id, median(gap) AS median_gap, count(*) AS n_gaps FROM g GROUP BY user_id
"""

STABLE_USER_TYPE_SQL = f"""
WITH {COHORT_SQL},
d AS (
  SELECT user_id, date, max(CASE user_type WHEN 'new' THEN 1 WHEN 'occasional' THEN 2 WHEN 'regular' THEN 3
                                   WHEN 'power' THEN 4 END) AS code
  FROM w WHERE user_type IS NOT NULL GROUP BY user_id, date
),
e AS (SELECT user_id, arg_min(code, date) AS ft, arg_max(code, date) AS lt FROM d GROUP BY user_id)
SELECT user_id, CAST(ft AS INTEGER) AS type_code FROM e WHERE ft = lt
"""


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC and log loss of the churn model, with its coefficients and scaler."""
    from basketry.operators.metrics import report_frame

    _, rep = churn_impact(Tables(spark, data_dir))
    flat = {
        "test_auc": rep["test_auc"], "test_log_loss": rep["test_log_loss"], "intercept": rep["intercept"],
        "coefficient": rep["coefficients"],
        "scaler_mean": {k: m for k, (m, _) in rep["scaler"].items()},
        "scaler_sd": {k: s for k, (_, s) in rep["scaler"].items()},
    }
    return report_frame(spark, flat)


# Lower edges of the ranges of lost demand.
LOSS_RANGES = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 40, 60, 80)


def _loss_range(loss: Column) -> Column:
    """Greatest edge up to the value; values below the first edge belong to it."""
    return F.greatest(F.lit(LOSS_RANGES[0]), *[F.when(loss >= e, F.lit(e)) for e in LOSS_RANGES]).cast("double")


def loss_range_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate of sessions and churn rate of users per customer type and range of lost demand."""
    t = Tables(spark, data_dir)
    converted = sessions_once(t, ["user_type", "lost_estimate", "converted"]).where(F.col("lost_estimate").isNotNull()).select(
        F.lit("converted").alias("outcome"), "user_type", _loss_range(F.col("lost_estimate")).alias("range_from"),
        F.col("converted").alias("_hit"),
    )
    names = F.create_map(*[x for name, code in TYPE_CODES.items() for x in (F.lit(code), F.lit(name))])
    loss = F.round(F.col("loss_unconverted") / F.col("visit_days"), 6)
    churned = (
        stable_type_frame(t).join(cohort_features_frame(t), "user_id").join(retention_frame(t), "user_id")
        .select(
            F.lit("churned").alias("outcome"), names[F.col("type_code")].alias("user_type"),
            _loss_range(loss).alias("range_from"), F.col("churned").alias("_hit"),
        )
    )
    return converted.unionByName(churned).groupBy("outcome", "user_type", "range_from").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("_hit").cast("double")).alias("rate")
    )


LOSS_RANGE_RATES_SQL = f"""
WITH edges AS (SELECT unnest([{", ".join(map(str, LOSS_RANGES))}]) AS edge),
u AS (
  SELECT 'converted' AS outcome, user_type, lost_estimate AS loss, converted AS hit
  FROM (SELECT DISTINCT * FROM sessions) WHERE lost_estimate IS NOT NULL
  UNION ALL
  SELECT 'churned', ['new', 'occasional', 'regular', 'power'][t.type_code], round(f.loss_unconverted / f.visit_days, 6), r.churned
  FROM ({STABLE_USER_TYPE_SQL}) t JOIN ({CHURN_COHORT_FEATURES_SQL}) f USING (user_id)
  JOIN ({RETENTION_LABELS_SQL}) r USING (user_id)
)
SELECT outcome, user_type, CAST((SELECT max(edge) FROM edges WHERE edge <= greatest(loss, 0)) AS DOUBLE) AS range_from,
       count(*) AS n, avg(CAST(hit AS DOUBLE)) AS rate
FROM u GROUP BY ALL
"""

EFFECT_FEATURES = ("loss_per_visit_day", "visit_days", "order_days", "n_stores")
FEWEST_USERS = len(EFFECT_FEATURES) + 2


def least_squares_terms(n: int, zz: np.ndarray, zy: np.ndarray, yy: float, mean: float) -> tuple[list, float | None]:
    """(coefficient, standard error, t) of the intercept and each z-scored feature, and R-squared.

    ``zz`` and ``zy`` are the features' products with each other and with the
    centered target.  A feature without spread, or that those before it
    determine, has no values.
    """
    used: list[int] = []
    for i in range(len(zy)):
        before = zz[np.ix_(used, used)]
        left = zz[i, i] - (zz[i, used] @ np.linalg.solve(before, zz[used, i]) if used else 0.0)
        if left > 1e-9 * n:
            used.append(i)
    inverse = np.linalg.inv(zz[np.ix_(used, used)])
    weights = inverse @ zy[used]
    rest = yy - weights @ zy[used]
    rest = rest if rest > 1e-12 * yy else 0.0
    noise = rest / (n - len(used) - 1)

    def term(value: float, error: float):
        return float(value), float(error), float(value / error) if error > 0 else None

    terms: list = [term(mean, np.sqrt(noise / n))] + [(None, None, None)] * len(zy)
    for k, i in enumerate(used):
        terms[i + 1] = term(weights[k], np.sqrt(noise * inverse[k, k]))
    return terms, float(1 - rest / yy) if yy > 0 else None


def visit_change_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of lost demand and early behavior on the change in visits, by least squares per customer type.

    Each type's sums of products are one aggregate; only these reach the driver.
    """
    t = Tables(spark, data_dir)
    names, y = EFFECT_FEATURES, F.col("visit_change")
    rows = (
        stable_type_frame(t).join(cohort_features_frame(t), "user_id").join(retention_frame(t), "user_id")
        .withColumn("loss_per_visit_day", F.col("loss_unconverted") / F.col("visit_days"))
        .select("type_code", y.cast("double"), *[F.col(c).cast("double") for c in names])
    )
    stats = rows.groupBy("type_code").agg(
        F.avg(y).alias("_mean"), *[F.avg(c).alias(f"_mean_{c}") for c in names], *[F.stddev_samp(c).alias(f"_sd_{c}") for c in names]
    )
    z = {c: F.coalesce(F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_sd_{c}")), F.lit(0.0)) for c in names}
    scaled = rows.join(stats, "type_code").select("type_code", "_mean", (y - F.col("_mean")).alias("_y"), *[v.alias(c) for c, v in z.items()])
    columns = [*names, "_y"]
    sums = scaled.groupBy("type_code").agg(
        F.count(F.lit(1)).alias("n"), F.first("_mean").alias("mean"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a in columns for b in columns]).alias("products"),
    )
    out = []
    for code, n, mean, products in sums.collect():
        terms, r2 = [(None, None, None)] * len(columns), None
        if n >= FEWEST_USERS:
            p = np.array(products).reshape(len(columns), -1)
            terms, r2 = least_squares_terms(n, p[:-1, :-1], p[:-1, -1], p[-1, -1], mean)
        out += [(code, name, *values, r2, n) for name, values in zip(("intercept", *names), terms)]
    return spark.createDataFrame(
        out, "type_code int, term string, coefficient double, std_error double, t_value double, r2 double, n long"
    )
