"""Supply-gap jobs: the hourly zone panel, gap features, naive-forecast scores, JSON
payloads, the forecast upsert and the per-zone train-and-score job."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.timefn import closing_hour, to_local
from basketry.operators.learners import (
    ridge_choose,
    ridge_fit,
    ridge_predict,
    stumps_fit,
    stumps_predict,
    stumps_to_json,
)
from basketry.operators.metrics import direction_scores, weighted_ape
from basketry.operators.relational import hour_number, time_lags, upsert
from basketry.plans.common import orders_now, sessions_once, with_local
from basketry.plans.experiments import parse_supply
from basketry.sources.tables import Tables


def lost_share_frame(t: Tables) -> DataFrame:
    """Share of demand lost in the sessions of each zone and local hour."""
    sess = with_local(sessions_once(t, ["zone_id", "started_at", "converted", "lost_estimate"]), t, "started_at", "_l")
    lost = sess.groupBy("zone_id", F.date_trunc("hour", "_l").alias("hour_start")).agg(
        F.coalesce(F.sum("lost_estimate"), F.lit(0.0)).alias("_lost"), F.count(F.when(F.col("converted"), 1)).alias("_conv")
    )
    den = F.col("_lost") + F.col("_conv")
    return lost.select("zone_id", "hour_start", F.when(den != 0, F.col("_lost") / den).alias("lost_share"))


def gap_value():
    """Orders due, raised by the share of demand lost, less those delivered."""
    return F.col("due") * (1 + F.coalesce("lost_share", F.lit(0.0))) - F.col("delivered")


def hourly_panel_frame(t: Tables) -> DataFrame:
    """Due, created and delivered delivery orders per zone and local hour, with supply
    and lost-demand share; only hours with a due order exist."""
    tz = t.zones.select("zone_id", "time_zone")
    cur = orders_now(t, ["zone_id", "order_type", "created_at", "window_ends_at", "delivered_at"]).where(
        F.lower(F.trim("order_type")) == "delivery"
    )
    cur = cur.join(tz, "zone_id").select(
        "zone_id",
        closing_hour(to_local("window_ends_at", "time_zone")).alias("due_hour"),
        F.date_trunc("hour", to_local("created_at", "time_zone")).alias("created_hour"),
        closing_hour(to_local("delivered_at", "time_zone")).alias("delivered_hour"),
    )
    # One tagged stream, one aggregate: each order counts in up to three hours.
    tagged = cur.select(
        "zone_id",
        F.explode(
            F.array(
                F.struct(F.col("due_hour").alias("hour_start"), F.lit("due").alias("kind")),
                F.struct(F.col("created_hour").alias("hour_start"), F.lit("created").alias("kind")),
                F.struct(F.col("delivered_hour").alias("hour_start"), F.lit("delivered").alias("kind")),
            )
        ).alias("e"),
    ).select("zone_id", "e.hour_start", "e.kind").where(F.col("hour_start").isNotNull())
    counts = tagged.groupBy("zone_id", "hour_start").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("due", "created", "delivered")]
    ).where(F.col("due") > 0)
    snaps, _ = parse_supply(t.supply_snapshots)
    supply = snaps.join(tz, "zone_id").groupBy(
        "zone_id", F.date_trunc("hour", to_local("taken_at", "time_zone")).alias("hour_start")
    ).agg(F.avg("working").alias("avg_working"), F.avg("eligible").alias("avg_eligible"))
    panel = counts.join(supply, ["zone_id", "hour_start"], "left").join(lost_share_frame(t), ["zone_id", "hour_start"], "left")
    return panel.select(
        "zone_id", "hour_start", "due", "created", "delivered", "avg_working", "avg_eligible", "lost_share"
    )


def gap_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone panel of due, created and delivered orders, supply and lost-demand share."""
    return hourly_panel_frame(Tables(spark, data_dir))


GAP_OFFSETS = {"lag_1h": -1, "lag_2h": -2, "label": 3, "naive": -21}


def gap_features_frame(t: Tables) -> DataFrame:
    p = hourly_panel_frame(t)
    p = p.withColumn("gap", gap_value())
    out = time_lags(p.select("zone_id", "hour_start", "gap"), ["zone_id"], hour_number("hour_start"), "gap", GAP_OFFSETS)
    return out.select("zone_id", "hour_start", "gap", "lag_1h", "lag_2h", "label", "naive")


def gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap value, 1 h and 2 h lags, the 3-hour-ahead label and the 21-hour-back naive value."""
    return gap_features_frame(Tables(spark, data_dir))


def forecast_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per zone-hour with gap, naive and label rounded to 0.1 (nulls kept)."""
    f = gap_features_frame(Tables(spark, data_dir))
    doc = F.struct(*[F.round(c, 1).alias(c) for c in ("gap", "naive", "label")])
    return f.select("zone_id", "hour_start", F.to_json(doc, {"ignoreNullFields": "false"}).alias("payload"))


FORECAST_KEYS = ["zone_id", "day", "hour", "type"]


def forecast_rows(df: DataFrame, hour_col: str, type_name: str, value: str) -> DataFrame:
    return df.select(
        "zone_id", F.to_date(hour_col).alias("day"), F.hour(hour_col).alias("hour"),
        F.lit(type_name).alias("type"), F.col(value).cast("double").alias("value"),
    )


def forecast_upsert_frame(t: Tables, target_before: str = "2025-06-15", updates_from: str = "2025-06-08") -> DataFrame:
    f = gap_features_frame(t)
    target = forecast_rows(f.where(F.col("hour_start") < F.lit(target_before).cast("timestamp_ntz")), "hour_start", "naive", "naive")
    updates = forecast_rows(f.where(F.col("hour_start") >= F.lit(updates_from).cast("timestamp_ntz")), "hour_start", "naive", "lag_1h")
    return upsert(target, updates, FORECAST_KEYS)


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast table after upserting newer rows: replace on (zone, day, hour, type), else insert."""
    return forecast_upsert_frame(Tables(spark, data_dir))


def gap_direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation, sign accuracy and precision of the naive gap forecast per zone."""
    f = gap_features_frame(Tables(spark, data_dir)).where(F.col("label").isNotNull() & F.col("naive").isNotNull())
    return direction_scores(f, ["zone_id"], "label", "naive").select("zone_id", "n", "corr", "sign_accuracy", "precision")


def gap_weighted_ape(spark: SparkSession, data_dir: str) -> DataFrame:
    """APE of the naive gap forecast weighted by the size of the actual gap, per zone."""
    f = gap_features_frame(Tables(spark, data_dir)).where(F.col("label").isNotNull() & F.col("naive").isNotNull())
    return weighted_ape(f, ["zone_id"], "label", "naive")


DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 18, 0)
TRAIN_DAYS = 49
HOLDOUT_DAYS = 7
RIDGE_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
MODEL_FEATURES = ("gap", "lag_1h", "lag_2h", "naive", "hour_sin", "hour_cos")

TRAIN_SCORE_SCHEMA = (
    "zone_id long, ridge double, trees double, ridge_holdout_mae double, trees_holdout_mae double, "
    "naive_holdout_mae double, alpha double, ridge_intercept double, ridge_coefs string, trees_model string"
)


LABEL_AHEAD = dt.timedelta(hours=GAP_OFFSETS["label"])


def _features(rows: pd.DataFrame) -> np.ndarray:
    return rows[list(MODEL_FEATURES)].fillna(0.0).to_numpy(float)


def _known_before(rows: pd.DataFrame, moment: dt.datetime) -> pd.DataFrame:
    """Rows whose label, a later hour's gap, lies before ``moment``."""
    return rows[(rows["hour_start"] + LABEL_AHEAD < moment) & rows["label"].notna()]


def _fit_models(rows: pd.DataFrame, alphas=RIDGE_ALPHAS, alpha: float | None = None):
    """Ridge line, its penalty (chosen by predicting each week from the weeks before) and boosted stumps."""
    x, y = _features(rows), rows["label"].to_numpy(float)
    if alpha is None:
        weeks = ((rows["hour_start"] - rows["hour_start"].min()).dt.days // 7).to_numpy()
        alpha = ridge_choose(x, y, weeks, alphas)
    return ridge_fit(x, y, alpha), alpha, stumps_fit(x, y)


def _fit_zone(as_of: dt.datetime):
    holdout_start = as_of - dt.timedelta(days=HOLDOUT_DAYS)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_start")
        score_row = pdf[pdf["hour_start"] == as_of]
        held = pdf[(pdf["hour_start"] >= holdout_start) & (pdf["hour_start"] < as_of) & pdf["label"].notna()]
        xte, yte = _features(held), held["label"].to_numpy(float)
        r_hold, alpha, t_hold = _fit_models(_known_before(pdf, holdout_start))

        def mae(p, y):
            return float(np.abs(p - y).mean()) if len(y) else None

        naive_te = held["naive"].fillna(0.0).to_numpy(float)
        r_final, _, t_final = _fit_models(_known_before(pdf, as_of), alpha=alpha)
        if len(score_row):
            xs = _features(score_row)
            ridge_pred = round(float(ridge_predict(r_final, xs)[0]), 1)
            trees_pred = round(float(stumps_predict(t_final, xs)[0]), 1)
        else:
            ridge_pred = trees_pred = None
        return pd.DataFrame(
            {
                "zone_id": [int(pdf["zone_id"].iloc[0])],
                "ridge": [ridge_pred],
                "trees": [trees_pred],
                "ridge_holdout_mae": [mae(ridge_predict(r_hold, xte), yte)],
                "trees_holdout_mae": [mae(stumps_predict(t_hold, xte), yte)],
                "naive_holdout_mae": [mae(naive_te, yte)],
                "alpha": [float(alpha)],
                "ridge_intercept": [float(r_final[0])],
                "ridge_coefs": [",".join(f"{w:.10g}" for w in r_final[1])],
                "trees_model": [stumps_to_json(t_final)],
            }
        )

    return fit


def model_rows(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Gap features of the 49 days up to ``as_of``, with the hour of day as a point on a circle."""
    start = as_of - dt.timedelta(days=TRAIN_DAYS)
    return gap_features_frame(t).where(
        (F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") <= F.lit(as_of))
    ).withColumns(
        {
            "hour_sin": F.sin(2 * np.pi * F.hour("hour_start") / 24.0),
            "hour_cos": F.cos(2 * np.pi * F.hour("hour_start") / 24.0),
        }
    )


def train_score_frame(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per zone: ridge (penalty chosen by predicting weeks from earlier ones) and boosted stumps, trained on the
    49 days before ``as_of`` with the last 7 held out, then refit and scored at ``as_of``.

    Rows are shuffled by zone and each zone is fitted in its own task; a zone
    holds at most 49 x 24 rows, however large the order table grows.
    """
    f = model_rows(t, as_of)
    has_now = f.where(F.col("hour_start") == F.lit(as_of)).select("zone_id").distinct()
    rows = f.join(has_now, "zone_id", "left_semi")
    return rows.groupBy("zone_id").applyInPandas(_fit_zone(as_of), TRAIN_SCORE_SCHEMA)


def gap_forecast_train_score(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-zone gap models trained on 49 days and scored at ``as_of``; the 3-hour-ahead
    forecast of each model, rounded to 0.1, with its held-out error."""
    m = train_score_frame(Tables(spark, data_dir), as_of)
    return m.select(
        "zone_id", (F.lit(as_of) + F.expr("INTERVAL 3 HOURS")).cast("timestamp_ntz").alias("forecast_hour"),
        "ridge", "trees", "ridge_holdout_mae", "trees_holdout_mae",
    )


BACKTEST_WEEKS = 3
BACKTEST_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
BACKTEST_SCHEMA = (
    "zone_id long, hour_start timestamp_ntz, week_start timestamp_ntz, label double, naive double, "
    "ridge double, trees double"
)


def _backtest_zone(as_of: dt.datetime):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_start")
        weeks = []
        for back in range(BACKTEST_WEEKS, 0, -1):
            start = as_of - dt.timedelta(days=7 * back)
            inside = (pdf["hour_start"] >= start) & (pdf["hour_start"] < start + dt.timedelta(days=7))
            week = pdf[inside & pdf["label"].notna()].assign(week_start=start, ridge=None, trees=None)
            known = _known_before(pdf, start)
            if len(known) and len(week):
                ridge, _, trees = _fit_models(known, BACKTEST_ALPHAS)
                x = _features(week)
                week = week.assign(ridge=ridge_predict(ridge, x), trees=stumps_predict(trees, x))
            weeks.append(week.astype({"ridge": float, "trees": float}))
        return pd.concat(weeks)[["zone_id", "hour_start", "week_start", "label", "naive", "ridge", "trees"]]

    return run


def gap_model_backtest(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gap forecasts of three past weeks, by both models and the naive value, next to what happened.

    For each week the models learn only from labels known before it began.
    """
    return model_rows(Tables(spark, data_dir), as_of).groupBy("zone_id").applyInPandas(
        _backtest_zone(as_of), BACKTEST_SCHEMA
    )


def gap_backtest_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How well each model and the naive value did in the backtest, over the hours that all of them predict:
    mean absolute error, correlation, sign accuracy, precision and weighted percentage error."""
    models = ("naive", "ridge", "trees")
    hours = gap_model_backtest(spark, data_dir, as_of).dropna(subset=models)
    long = hours.select("label", F.explode(F.create_map(*[x for m in models for x in (F.lit(m), F.col(m))])).alias("model", "predicted"))
    error = long.groupBy("model").agg(F.avg(F.abs(F.col("label") - F.col("predicted"))).alias("mae"))
    return (
        error.join(direction_scores(long, ["model"], "label", "predicted"), "model")
        .join(weighted_ape(long, ["model"], "label", "predicted"), "model")
        .select("model", "n", "mae", "corr", "sign_accuracy", "precision", "weighted_ape")
    )


def run_gap_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                previous_forecasts: str | None = None, version: str | None = None) -> str:
    """Train, save one model per zone, and upsert the +3 h forecasts into the forecast table.

    Models go to ``gap_models/as_of=...``.  The forecast table is versioned: the
    new version ``gap_forecasts/version=<version, default as_of>`` is
    ``previous_forecasts`` (an earlier version folder, if given) with these rows
    upserted on (zone, day, hour, type).  Repeating a run rewrites the same
    content; returns the new path.
    """
    m = train_score_frame(Tables(spark, data_dir), as_of).cache()
    m.select("zone_id", "alpha", "ridge_intercept", "ridge_coefs", "trees_model").withColumn(
        "as_of", F.lit(as_of).cast("timestamp_ntz")
    ).write.mode("overwrite").parquet(f"{out_dir}/gap_models/as_of={as_of:%Y%m%d%H}")
    fh = (F.lit(as_of) + F.expr("INTERVAL 3 HOURS")).cast("timestamp_ntz")
    scored = m.where(F.col("ridge").isNotNull()).withColumn("fh", fh)
    new = forecast_rows(scored, "fh", "ridge", "ridge").unionByName(forecast_rows(scored, "fh", "trees", "trees"))
    merged = upsert(spark.read.parquet(previous_forecasts), new, FORECAST_KEYS) if previous_forecasts else new
    path = f"{out_dir}/gap_forecasts/version={version or format(as_of, '%Y%m%d%H')}"
    if previous_forecasts and previous_forecasts.rstrip("/") == path:
        raise ValueError("the new forecast version must differ from the previous one")
    merged.write.mode("overwrite").parquet(path)
    return path


GAP_HOURLY_PANEL_SQL = """
WITH cur AS (
  SELECT c.*, z.time_zone FROM deliveries c JOIN zones z USING (zone_id)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
d AS (
  SELECT zone_id,
    date_trunc('hour', date_trunc('second', timezone(time_zone, window_ends_at AT TIME ZONE 'UTC')) - INTERVAL 1 SECOND) AS due_h,
    date_trunc('hour', timezone(time_zone, created_at AT TIME ZONE 'UTC')) AS cr_h,
    date_trunc('hour', date_trunc('second', timezone(time_zone, delivered_at AT TIME ZONE 'UTC')) - INTERVAL 1 SECOND) AS dl_h
  FROM cur WHERE lower(trim(order_type)) = 'delivery'
),
due AS (SELECT zone_id, due_h AS hour_start, count(*) AS due FROM d GROUP BY ALL),
cr AS (SELECT zone_id, cr_h AS hour_start, count(*) AS created FROM d GROUP BY ALL),
dl AS (SELECT zone_id, dl_h AS hour_start, count(*) AS delivered FROM d WHERE dl_h IS NOT NULL GROUP BY ALL),
sp AS (
  SELECT s.zone_id, date_trunc('hour', timezone(z.time_zone, s.taken_at AT TIME ZONE 'UTC')) AS hour_start,
    avg(CASE WHEN regexp_full_match(metrics->>'$.working', '-?[0-9]+') THEN CAST(metrics->>'$.working' AS INTEGER) END) AS avg_working,
    avg(CASE WHEN regexp_full_match(metrics->>'$.eligible', '-?[0-9]+') THEN CAST(metrics->>'$.eligible' AS INTEGER) END) AS avg_eligible
  FROM (SELECT DISTINCT * FROM supply_snapshots) s JOIN zones z USING (zone_id)
  WHERE json_valid(metrics) AND json_type(metrics) = 'OBJECT' GROUP BY ALL
),
ls AS (
  SELECT s.zone_id, date_trunc('hour', timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC')) AS hour_start,
    coalesce(sum(lost_estimate), 0.0) AS l, count(*) FILTER (WHERE converted) AS c
  FROM (SELECT DISTINCT * FROM sessions) s JOIN zones z USING (zone_id) GROUP BY ALL
)
SELECT due.zone_id, due.hour_start, due.due, coalesce(cr.created, 0) AS created, coalesce(dl.delivered, 0) AS delivered,
       sp.avg_working, sp.avg_eligible, CASE WHEN ls.l + ls.c <> 0 THEN ls.l / (ls.l + ls.c) END AS lost_share
FROM due LEFT JOIN cr USING (zone_id, hour_start) LEFT JOIN dl USING (zone_id, hour_start)
LEFT JOIN sp USING (zone_id, hour_start) LEFT JOIN ls USING (zone_id, hour_start)
"""

GAP_FEATURES_SQL = f"""
WITH p AS ({GAP_HOURLY_PANEL_SQL}),
g AS (SELECT zone_id, hour_start, due * (1 + coalesce(lost_share, 0.0)) - delivered AS gap FROM p)
SELECT g.zone_id, g.hour_start, g.gap, a.gap AS lag_1h, b.gap AS lag_2h, c.gap AS label, d.gap AS naive
FROM g
LEFT JOIN g a ON a.zone_id = g.zone_id AND a.hour_start = g.hour_start - INTERVAL 1 HOUR
LEFT JOIN g b ON b.zone_id = g.zone_id AND b.hour_start = g.hour_start - INTERVAL 2 HOUR
LEFT JOIN g c ON c.zone_id = g.zone_id AND c.hour_start = g.hour_start + INTERVAL 3 HOUR
LEFT JOIN g d ON d.zone_id = g.zone_id AND d.hour_start = g.hour_start - INTERVAL 21 HOUR
"""

GAP_WEIGHTED_APE_SQL = f"""
WITH f AS ({GAP_FEATURES_SQL})
SELECT zone_id, CASE WHEN sum(abs(label)) <> 0 THEN sum(CASE WHEN label <> 0 THEN abs(label - naive) ELSE 0 END) / sum(abs(label)) END AS weighted_ape
FROM f WHERE label IS NOT NULL AND naive IS NOT NULL GROUP BY zone_id
"""

GAP_DIRECTION_SCORES_SQL = f"""
WITH f AS ({GAP_FEATURES_SQL})
SELECT zone_id, count(*) AS n, corr(naive, label) AS corr,
       avg(CASE WHEN label <> 0 AND naive <> 0 THEN CAST(sign(naive) = sign(label) AS DOUBLE) END) AS sign_accuracy,
       avg(CASE WHEN label <> 0 AND naive > 0 THEN CAST(label > 0 AS DOUBLE) END) AS precision
FROM f WHERE label IS NOT NULL AND naive IS NOT NULL GROUP BY zone_id
"""

FORECAST_UPSERT_SQL = f"""
WITH f AS ({GAP_FEATURES_SQL}),
tg AS (SELECT zone_id, CAST(hour_start AS DATE) AS day, CAST(hour(hour_start) AS INTEGER) AS hour, 'naive' AS type, naive AS value
       FROM f WHERE hour_start < TIMESTAMP '2025-06-15'),
up AS (SELECT zone_id, CAST(hour_start AS DATE) AS day, CAST(hour(hour_start) AS INTEGER) AS hour, 'naive' AS type, lag_1h AS value
       FROM f WHERE hour_start >= TIMESTAMP '2025-06-08')
SELECT * FROM tg WHERE NOT EXISTS (SELECT 1 FROM up WHERE up.zone_id = tg.zone_id AND up.day = tg.day AND up.hour = tg.hour AND up.type = tg.type)
UNION ALL SELECT * FROM up
"""
