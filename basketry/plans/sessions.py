"""Customer app-session jobs: conversion segments, hourly counts, calendar parts,
scaling, correlations, imputation, neighbor activity and score evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.mathfn import seeded_hash
from basketry.functions.tiers import fixed_tier
from basketry.functions.timefn import date_parts, to_local
from basketry.operators.aggregates import equal_width_histogram, grouped_quantile, pairwise_correlations
from basketry.operators.metrics import classification_summary, threshold_sweep
from basketry.operators.ranking import global_row_number
from basketry.plans.common import END_OF_DATA, orders_now, sessions_once, with_local
from basketry.sources.tables import Tables


def conversion_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session conversion rate per customer type and stage (null type is its own group)."""
    s = sessions_once(Tables(spark, data_dir), ["user_type", "stage", "converted"])
    return s.groupBy("user_type", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("converted").cast("double")).alias("rate")
    )


def hourly_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, conversions and mean offered wait per zone and local hour."""
    t = Tables(spark, data_dir)
    s = with_local(sessions_once(t, ["zone_id", "started_at", "converted", "wait_minutes"]), t, "started_at", "_l")
    return s.groupBy("zone_id", F.date_trunc("hour", "_l").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("converted"), 1)).alias("converted"),
        F.avg("wait_minutes").alias("mean_wait"),
    )


def session_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local calendar and clock parts of each session start, with month id and ISO text."""
    t = Tables(spark, data_dir)
    s = with_local(sessions_once(t, ["zone_id", "started_at"]), t, "started_at", "started_local")
    parts = date_parts("started_local")
    return s.select(
        "session_token",
        "started_local",
        *[c.cast("int").alias(k) if k != "iso_date" else c.alias(k) for k, c in parts.items()],
        F.weekday("started_local").isin(5, 6).alias("weekend"),
    )


def session_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score (sample deviation) and min-max scaling of n_events and wait_minutes.

    The four statistics per measure are one aggregate pass (a bounded summary);
    scaling is then a per-row expression.
    """
    s = sessions_once(Tables(spark, data_dir), ["n_events", "wait_minutes"])
    st = s.agg(
        *[
            f(c).alias(f"{n}_{c}")
            for c in ("n_events", "wait_minutes")
            for n, f in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))
        ]
    ).first()

    def z(c):
        sd = st[f"sd_{c}"]
        if sd is None or sd == 0:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(float(st[f"mean_{c}"]))) / F.lit(float(sd))

    def mm(c):
        lo, hi = st[f"min_{c}"], st[f"max_{c}"]
        if lo is None or hi == lo:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))

    return s.select(
        "session_token",
        z("n_events").alias("n_events_z"), mm("n_events").alias("n_events_mm"),
        z("wait_minutes").alias("wait_z"), mm("wait_minutes").alias("wait_mm"),
    )


SESSION_MEASURES = ("n_events", "window_availability", "wait_minutes", "lost_estimate", "duration", "converted")


def session_measures(t: Tables) -> DataFrame:
    s = sessions_once(t)
    return s.select(
        F.col("n_events").cast("double").alias("n_events"),
        "window_availability", "wait_minutes", "lost_estimate",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")).cast("double").alias("duration"),
        F.col("converted").cast("double").alias("converted"),
    )


def session_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among session measures with abs(r) > 0.3."""
    return pairwise_correlations(session_measures(Tables(spark, data_dir)), SESSION_MEASURES, 0.3)


def wait_imputed_frame(t: Tables) -> DataFrame:
    s = sessions_once(t, ["store_id", "zone_id", "wait_minutes"])
    store_med = grouped_quantile(s, ["store_id"], "wait_minutes", 0.5, "_store_med")
    zone_med = grouped_quantile(s, ["zone_id"], "wait_minutes", 0.5, "_zone_med")
    j = s.join(store_med, "store_id", "left").join(zone_med, "zone_id", "left")
    filled = F.coalesce("wait_minutes", "_store_med", "_zone_med", F.lit(0.0))
    source = (
        F.when(F.col("wait_minutes").isNotNull(), F.lit("own"))
        .when(F.col("_store_med").isNotNull(), F.lit("store"))
        .when(F.col("_zone_med").isNotNull(), F.lit("zone"))
        .otherwise(F.lit("default"))
    )
    return j.select("session_token", "store_id", "zone_id", filled.alias("wait_filled"), source.alias("source"))


def wait_minutes_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offered waits filled from the store median, else the zone median, else 0."""
    return wait_imputed_frame(Tables(spark, data_dir)).select("session_token", "wait_filled", "source")


def lost_estimate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 equal-width bins of session lost-demand estimates with shares, last bin closed."""
    s = sessions_once(Tables(spark, data_dir), ["lost_estimate"])
    return equal_width_histogram(s, "lost_estimate", 20)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users with a session per zone and local day (HyperLogLog++)."""
    t = Tables(spark, data_dir)
    s = with_local(t.sessions.select("zone_id", "user_id", "started_at"), t, "started_at", "_l")
    # Each sketch takes 13 KB.  A window holds one at a time, an aggregation those of all its zones and days.
    seen = s.select("zone_id", F.to_date("_l").alias("day"), "user_id").distinct()
    group = Window.partitionBy("zone_id", "day")
    counted = seen.select(
        "zone_id", "day", F.approx_count_distinct("user_id", 0.01).over(group).alias("users"),
        F.row_number().over(group.orderBy("user_id")).alias("_r"),
    ).where("_r = 1")
    return counted.select("zone_id", "day", F.greatest(F.col("users"), F.lit(1)).cast("long").alias("users"))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of offered wait per zone (bounded-error sketch)."""
    s = sessions_once(Tables(spark, data_dir), ["zone_id", "wait_minutes"]).where(F.col("wait_minutes").isNotNull())
    q = s.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("wait_minutes", [0.5, 0.9], 10000).alias("_q"),
    )
    return q.select("zone_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def daily_activity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: mean of daily distinct users and exact median of daily session counts."""
    t = Tables(spark, data_dir)
    s = with_local(sessions_once(t, ["zone_id", "user_id", "started_at"]), t, "started_at", "_l")
    daily = s.groupBy("zone_id", F.to_date("_l").alias("day")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("sessions")
    )
    means = daily.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_days"), F.avg("users").alias("mean_daily_users"))
    med = grouped_quantile(daily, ["zone_id"], "sessions", 0.5, "median_daily_sessions")
    return means.join(med, "zone_id").select("zone_id", "n_days", "mean_daily_users", "median_daily_sessions")


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Reproducible holdout stratified by ``label``: rank by md5('seed-key') within class,
    first floor(share * n) are 'train'.  Ranks come from a parallel global order."""
    h = df.withColumn("_h", seeded_hash(seed, key))
    ranked = global_row_number(h, ["_h", key], [label], out="_r", size_out="_n")
    split = F.when(F.col("_r") <= F.floor(F.col("_n") * F.lit(train_share)), F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn("split", split).drop("_h", "_r", "_n")


def stratified_session_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """80/20 holdout of sessions, stratified by the conversion label, reproducible by seed."""
    s = sessions_once(Tables(spark, data_dir), ["converted"])
    return stratified_split(s, "session_token", "converted", seed).select("session_token", "converted", "split")


def availability_scores(t: Tables) -> DataFrame:
    s = sessions_once(t, ["window_availability", "converted"]).where(F.col("window_availability").isNotNull())
    return s.select(F.col("window_availability").alias("score"), F.col("converted").cast("int").alias("label"))


def conversion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of window availability at thresholds k/30; first best F1 marked."""
    return threshold_sweep(availability_scores(Tables(spark, data_dir)), "score", "label", 30)


def conversion_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC (midranks), F1 variants at 0.5 and log loss of availability as a probability."""
    return classification_summary(availability_scores(Tables(spark, data_dir)), "score", "label", 0.5)


MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def neighbor_activity_frame(t: Tables) -> DataFrame:
    """Count other sessions at the same store ending shortly before / starting shortly after.

    One sweep per (store, local hour): session ends and starts become events and
    each query instant (start, start - 30/60 min, end, end + 30/60 min) reads a
    running count of events before it.  Every end is also copied into the next
    hour and every start into the previous one, so windows of up to 60 minutes
    stay exact across hour boundaries.  Ends earlier on the same day come from
    per-hour end counts (at most a day's hours per session).  Work grows
    linearly with sessions, no session pairs are formed, and a busy store is
    split into hourly tasks.
    """
    t0 = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    tz = t.zones.select("zone_id", "time_zone")
    s = sessions_once(t, ["store_id", "zone_id", "started_at", "ended_at"]).join(tz, "zone_id")
    s = s.withColumns({"_sl": to_local("started_at", "time_zone"), "_el": to_local("ended_at", "time_zone")})
    s = s.withColumns(
        {
            "_st": F.timestamp_diff("MICROSECOND", t0, F.col("_sl")),
            "_et": F.timestamp_diff("MICROSECOND", t0, F.col("_el")),
            "_sd": F.to_date("_sl"),
        }
    ).withColumns({"_sb": F.floor(F.col("_st") / HOUR_US), "_eb": F.floor(F.col("_et") / HOUR_US)})
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    # kind / ord: before-query 0, start event 0, end event 1, after-query 2 (ties: queries see strict order).
    ev_end = s.where(F.col("_et").isNotNull()).select(
        "store_id", F.explode(F.array(F.col("_eb"), F.col("_eb") + 1)).alias("bucket"),
        F.col("_et").alias("t"), F.lit(1).alias("ord"), F.lit("end").alias("kind"), none_s.alias("session_token"),
        none_s.alias("q"), F.col("_sd").alias("o_day"),
    )
    ev_start = s.select(
        "store_id", F.explode(F.array(F.col("_sb"), F.col("_sb") - 1)).alias("bucket"),
        F.col("_st").alias("t"), F.lit(0).alias("ord"), F.lit("start").alias("kind"), none_s.alias("session_token"),
        none_s.alias("q"), none_d.alias("o_day"),
    )
    bq = s.select(
        "store_id", F.col("_sb").alias("bucket"), "session_token",
        F.explode(F.array(*[F.struct(F.lit(n).alias("q"), (F.col("_st") - m * MINUTE_US).alias("t")) for n, m in (("b0", 0), ("b30", 30), ("b60", 60))])).alias("x"),
    ).select("store_id", "bucket", F.col("x.t").alias("t"), F.lit(0).alias("ord"), F.lit("bq").alias("kind"), "session_token", F.col("x.q").alias("q"), none_d.alias("o_day"))
    aq = s.where(F.col("_et").isNotNull()).select(
        "store_id", F.col("_eb").alias("bucket"), "session_token",
        F.explode(F.array(*[F.struct(F.lit(n).alias("q"), (F.col("_et") + m * MINUTE_US).alias("t")) for n, m in (("a0", 0), ("a30", 30), ("a60", 60))])).alias("x"),
    ).select("store_id", "bucket", F.col("x.t").alias("t"), F.lit(2).alias("ord"), F.lit("aq").alias("kind"), "session_token", F.col("x.q").alias("q"), none_d.alias("o_day"))
    allev = ev_end.unionByName(ev_start).unionByName(bq).unionByName(aq)
    bucket_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("bucket") / 24).cast("int"))
    w = Window.partitionBy("store_id", "bucket").orderBy("t", "ord").rowsBetween(Window.unboundedPreceding, 0)
    run = allev.withColumns(
        {
            "_ends": F.sum(F.when(F.col("kind") == "end", 1).otherwise(0)).over(w),
            "_same": F.sum(F.when((F.col("kind") == "end") & (F.col("o_day") == bucket_day), 1).otherwise(0)).over(w),
            "_starts": F.sum(F.when(F.col("kind") == "start", 1).otherwise(0)).over(w),
        }
    ).where(F.col("kind").isin("bq", "aq"))
    val = F.when(F.col("kind") == "bq", F.col("_ends")).otherwise(F.col("_starts"))
    per = run.groupBy("session_token").agg(
        *[F.max(F.when(F.col("q") == q, val)).alias(q) for q in ("b0", "b30", "b60", "a0", "a30", "a60")],
        F.max(F.when(F.col("q") == "b0", F.col("_same"))).alias("same_recent"),
    )
    # Ends of same-day sessions in hours before the previous one, from per-hour counts.
    hourly_ends = s.where(F.col("_et").isNotNull()).groupBy("store_id", F.col("_sd").alias("o_day"), F.col("_eb").alias("end_bucket")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    earlier = (
        s.select("session_token", "store_id", F.col("_sd").alias("o_day"), "_sb")
        .join(hourly_ends, ["store_id", "o_day"])
        .where(F.col("end_bucket") < F.col("_sb") - 1)
        .groupBy("session_token")
        .agg(F.sum("_n").alias("same_earlier"))
    )
    per = per.join(earlier, "session_token", "left")
    return per.select(
        "session_token",
        (F.col("b0") - F.col("b30")).cast("long").alias("before_30"),
        (F.col("b0") - F.col("b60")).cast("long").alias("before_60"),
        (F.col("a30") - F.col("a0")).cast("long").alias("after_30"),
        (F.col("a60") - F.col("a0")).cast("long").alias("after_60"),
        (F.col("same_recent") + F.coalesce(F.col("same_earlier"), F.lit(0))).cast("long").alias("same_day_before"),
    )


def session_neighbor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other sessions at the same store ending within 30/60 minutes before each session,
    starting within 30/60 minutes after it, and ending earlier the same local day."""
    return neighbor_activity_frame(Tables(spark, data_dir))


# DuckDB SQL stating what the deterministic session jobs return; the tests compare the two.
SESSIONS_ONCE = "(SELECT DISTINCT * FROM sessions)"

CONVERSION_RATE_BY_SEGMENT_SQL = f"""
SELECT user_type, stage, count(*) AS n, avg(CAST(converted AS DOUBLE)) AS rate
FROM {SESSIONS_ONCE} GROUP BY ALL
"""

HOURLY_ZONE_SESSIONS_SQL = f"""
SELECT s.zone_id, date_trunc('hour', timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC')) AS hour_start,
       count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted, avg(wait_minutes) AS mean_wait
FROM {SESSIONS_ONCE} s JOIN zones z USING (zone_id) GROUP BY ALL
"""

SESSION_TIME_PARTS_SQL = f"""
WITH l AS (
  SELECT s.session_token, timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS started_local
  FROM {SESSIONS_ONCE} s JOIN zones z USING (zone_id)
)
SELECT session_token, started_local, CAST(year(started_local) AS INTEGER) AS year,
       CAST(quarter(started_local) AS INTEGER) AS quarter, CAST(month(started_local) AS INTEGER) AS month,
       CAST(weekofyear(started_local) AS INTEGER) AS iso_week, CAST(isodow(started_local) - 1 AS INTEGER) AS weekday,
       CAST(hour(started_local) AS INTEGER) AS hour,
       CAST(year(started_local) * 100 + month(started_local) AS INTEGER) AS month_id,
       strftime(started_local, '%Y-%m-%d') AS iso_date, isodow(started_local) IN (6, 7) AS weekend
FROM l
"""

SESSION_FEATURE_SCALING_SQL = f"""
WITH s AS {SESSIONS_ONCE},
st AS (
  SELECT avg(n_events) AS me, stddev_samp(n_events) AS se, min(n_events) AS lo_e, max(n_events) AS hi_e,
         avg(wait_minutes) AS mw, stddev_samp(wait_minutes) AS sw, min(wait_minutes) AS lo_w, max(wait_minutes) AS hi_w
  FROM s
)
SELECT session_token,
       CASE WHEN se > 0 THEN (n_events - me) / se END AS n_events_z,
       CASE WHEN hi_e > lo_e THEN (n_events - lo_e) / (hi_e - lo_e) END AS n_events_mm,
       CASE WHEN sw > 0 THEN (wait_minutes - mw) / sw END AS wait_z,
       CASE WHEN hi_w > lo_w THEN (wait_minutes - lo_w) / (hi_w - lo_w) END AS wait_mm
FROM s, st
"""

WAIT_MINUTES_IMPUTED_SQL = f"""
WITH s AS {SESSIONS_ONCE},
sm AS (SELECT store_id, median(wait_minutes) AS m FROM s WHERE wait_minutes IS NOT NULL GROUP BY store_id),
zm AS (SELECT zone_id, median(wait_minutes) AS m FROM s WHERE wait_minutes IS NOT NULL GROUP BY zone_id)
SELECT s.session_token, coalesce(s.wait_minutes, sm.m, zm.m, 0.0) AS wait_filled,
       CASE WHEN s.wait_minutes IS NOT NULL THEN 'own' WHEN sm.m IS NOT NULL THEN 'store'
            WHEN zm.m IS NOT NULL THEN 'zone' ELSE 'default' END AS source
FROM s LEFT JOIN sm USING (store_id) LEFT JOIN zm USING (zone_id)
"""

DAILY_ACTIVITY_MEANS_SQL = f"""
WITH d AS (
  SELECT s.zone_id, CAST(timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS DATE) AS day,
         count(DISTINCT user_id) AS users, count(*) AS sessions
  FROM {SESSIONS_ONCE} s JOIN zones z USING (zone_id) GROUP BY ALL
)
SELECT zone_id, count(*) AS n_days, avg(users) AS mean_daily_users, median(sessions) AS median_daily_sessions
FROM d GROUP BY zone_id
"""

STRATIFIED_SESSION_SPLIT_SQL = f"""
WITH s AS {SESSIONS_ONCE},
r AS (
  SELECT session_token, converted,
         row_number() OVER (PARTITION BY converted ORDER BY md5('42-' || session_token), session_token) AS r,
         count(*) OVER (PARTITION BY converted) AS n
  FROM s
)
SELECT session_token, converted, CASE WHEN r <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

LOST_ESTIMATE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT lost_estimate AS x FROM {SESSIONS_ONCE} WHERE lost_estimate IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (
  SELECT CASE WHEN st.hi = st.lo THEN 1 ELSE least(CAST(floor((x - st.lo) / ((st.hi - st.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
  FROM v, st
),
bins AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT bins.bin, st.lo + (bins.bin - 1) * (st.hi - st.lo) / 20 AS lo,
       CASE WHEN bins.bin = 20 THEN st.hi ELSE st.lo + bins.bin * (st.hi - st.lo) / 20 END AS hi,
       count(b.bin) AS count, count(b.bin) / max(st.n) AS share
FROM bins CROSS JOIN st LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, st.lo, st.hi
"""

CONVERSION_THRESHOLD_SWEEP_SQL = f"""
WITH v AS (SELECT window_availability AS s, CAST(converted AS INTEGER) AS y FROM {SESSIONS_ONCE} WHERE window_availability IS NOT NULL),
k AS (SELECT CAST(unnest(range(0, 30)) AS INTEGER) AS k),
c AS (
  SELECT k.k, k.k / 30.0 AS threshold,
         count(*) FILTER (WHERE v.s > k.k / 30.0 AND v.y = 1) AS tp,
         count(*) FILTER (WHERE v.s > k.k / 30.0 AND v.y = 0) AS fp,
         count(*) FILTER (WHERE v.s <= k.k / 30.0 AND v.y = 1) AS fn
  FROM k, v GROUP BY k.k
),
m AS (
  SELECT k, threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c
),
f AS (
  SELECT *, CASE WHEN precision IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m
)
SELECT k, threshold, precision, recall, f1,
       coalesce(k = (SELECT min(k) FROM f WHERE f1 = (SELECT max(f1) FROM f)), false) AS best
FROM f
"""

SESSION_NEIGHBOR_ACTIVITY_SQL = f"""
WITH s AS (
  SELECT s.session_token, s.store_id,
         timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS sl,
         timezone(z.time_zone, s.ended_at AT TIME ZONE 'UTC') AS el
  FROM {SESSIONS_ONCE} s JOIN zones z USING (zone_id)
)
SELECT a.session_token,
       count(b.session_token) FILTER (WHERE b.el < a.sl AND b.el >= a.sl - INTERVAL 30 MINUTE) AS before_30,
       count(b.session_token) FILTER (WHERE b.el < a.sl AND b.el >= a.sl - INTERVAL 60 MINUTE) AS before_60,
       CASE WHEN a.el IS NOT NULL THEN count(b.session_token) FILTER (WHERE b.sl > a.el AND b.sl <= a.el + INTERVAL 30 MINUTE) END AS after_30,
       CASE WHEN a.el IS NOT NULL THEN count(b.session_token) FILTER (WHERE b.sl > a.el AND b.sl <= a.el + INTERVAL 60 MINUTE) END AS after_60,
       count(b.session_token) FILTER (WHERE CAST(b.sl AS DATE) = CAST(a.sl AS DATE) AND b.el < a.sl) AS same_day_before
FROM s a LEFT JOIN s b ON a.store_id = b.store_id AND a.session_token <> b.session_token
GROUP BY a.session_token, a.el
"""

CONVERSION_SCORE_METRICS_SQL = f"""
WITH v AS (SELECT window_availability AS p, CAST(converted AS INTEGER) AS y FROM {SESSIONS_ONCE} WHERE window_availability IS NOT NULL),
r AS (SELECT *, (2 * rank() OVER (ORDER BY p) + count(*) OVER (PARTITION BY p) - 1) / 2.0 AS mr FROM v),
c AS (
  SELECT count(*) AS n, sum(y) AS pos, count(*) - sum(y) AS neg, sum(mr) FILTER (WHERE y = 1) AS rsum,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn,
         avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))) - (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS ll
  FROM r
)
SELECT n, (rsum - pos * (pos + 1) / 2.0) / (pos * neg) AS auc,
       2.0 * tp / (2 * tp + fp + fn) AS f1_binary, (tp + tn) / n AS f1_micro,
       (2.0 * tp / (2 * tp + fp + fn) + 2.0 * tn / (2 * tn + fn + fp)) / 2 AS f1_macro, ll AS log_loss
FROM c
"""

_MEASURES_SQL = f"""
SELECT CAST(n_events AS DOUBLE) AS n_events, window_availability, wait_minutes, lost_estimate,
       CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS DOUBLE) AS duration,
       CAST(converted AS DOUBLE) AS converted
FROM {SESSIONS_ONCE}
"""

SESSION_FEATURE_CORRELATIONS_SQL = "WITH m AS (" + _MEASURES_SQL + "),\np AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}, {b}) AS r, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n FROM m"
    for i, a in enumerate(sorted(SESSION_MEASURES)) for b in sorted(SESSION_MEASURES)[i + 1:]
) + "\n)\nSELECT col_a, col_b, r, n FROM p WHERE r IS NOT NULL AND NOT isnan(r) AND abs(r) > 0.3"


LENGTH_TIERS = (1, 2, 5, 10, 20, 50, 100, 200)
EVENT_TIERS = (1, 2, 5, 10, 20)
PICKUP_TIERS = (100, 200, 500, 1000, 2000)
DAILY_ORDER_TIERS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)


def session_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features per session: tiers of length, activity, zone pickups and the customer's orders, and dayparts."""
    t = Tables(spark, data_dir)
    s = sessions_once(t, ["user_id", "zone_id", "started_at", "ended_at", "n_events", "wait_minutes"])
    s = s.join(t.zones.select("zone_id", "time_zone"), "zone_id", "left").withColumn("_local", to_local("started_at", "time_zone"))
    orders = orders_now(t, ["zone_id", "user_id", "order_type"])
    pickups = orders.where(F.lower(F.trim("order_type")) == "pickup").groupBy("zone_id").agg(F.count(F.lit(1)).alias("_pickups"))
    placed = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"))
    since = t.accounts.groupBy("user_id").agg(F.min(F.to_date("created_at")).alias("_since"))
    s = s.join(pickups, "zone_id", "left").join(placed, "user_id", "left").join(since, "user_id", "left")
    hour, weekday = F.hour("_local"), F.weekday("_local")
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / MINUTE_US
    days = F.greatest(F.datediff(F.lit(END_OF_DATA).cast("date"), F.col("_since")), F.lit(1))
    peak = hour.between(12, 15)
    return s.select(
        "session_token",
        fixed_tier(minutes, LENGTH_TIERS, "<", 0).alias("length_tier"),
        fixed_tier("n_events", EVENT_TIERS, "<=", 0).alias("events_tier"),
        hour.between(7, 18).alias("two_hour_eligible"),
        hour.between(7, 11).alias("morning"),
        peak.alias("peak_hour"),
        hour.between(16, 18).alias("evening"),
        (peak & (weekday < 5)).alias("weekday_peak"),
        F.coalesce(F.col("wait_minutes") <= 120, F.lit(False)).alias("two_hour_available"),
        fixed_tier(F.coalesce("_pickups", F.lit(0)), PICKUP_TIERS, "<=", 0).alias("pickups_tier"),
        fixed_tier(F.coalesce("_orders", F.lit(0)) / days, DAILY_ORDER_TIERS, "<=", 0).alias("daily_orders_tier"),
    )


def _tier_sql(value: str, edges, rule: str) -> str:
    steps = " ".join(f"WHEN {value} {rule} {e} THEN {i}" for i, e in enumerate(edges))
    return f"CAST(CASE WHEN {value} IS NULL THEN NULL {steps} ELSE {len(edges)} END AS INTEGER)"


SESSION_FEATURE_TABLE_SQL = f"""
WITH cur AS (
  SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
p AS (SELECT zone_id, count(*) AS pickups FROM cur WHERE lower(trim(order_type)) = 'pickup' GROUP BY zone_id),
o AS (SELECT user_id, count(*) AS orders FROM cur GROUP BY user_id),
a AS (SELECT user_id, min(CAST(created_at AS DATE)) AS since FROM accounts GROUP BY user_id),
s AS (
  SELECT s.*, timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS l, coalesce(pickups, 0) AS pickups,
         coalesce(orders, 0) / greatest(coalesce(DATE '{END_OF_DATA}' - since, 1), 1) AS rate,
         epoch_us(ended_at - started_at) / 60000000 AS minutes
  FROM (SELECT DISTINCT * FROM sessions) s LEFT JOIN zones z USING (zone_id) LEFT JOIN p USING (zone_id)
  LEFT JOIN o USING (user_id) LEFT JOIN a USING (user_id)
)
SELECT session_token, {_tier_sql("minutes", LENGTH_TIERS, "<")} AS length_tier, {_tier_sql("n_events", EVENT_TIERS, "<=")} AS events_tier,
       hour(l) BETWEEN 7 AND 18 AS two_hour_eligible, hour(l) BETWEEN 7 AND 11 AS morning, hour(l) BETWEEN 12 AND 15 AS peak_hour,
       hour(l) BETWEEN 16 AND 18 AS evening, hour(l) BETWEEN 12 AND 15 AND isodow(l) <= 5 AS weekday_peak,
       coalesce(wait_minutes <= 120, false) AS two_hour_available, {_tier_sql("pickups", PICKUP_TIERS, "<=")} AS pickups_tier,
       {_tier_sql("rate", DAILY_ORDER_TIERS, "<=")} AS daily_orders_tier
FROM s
"""
