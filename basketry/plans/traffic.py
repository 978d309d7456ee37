"""Store door-traffic jobs: opening hours, cleaned counts, history filter, horizon rows,
daily design matrix, backtest, tuning, hourly allocation, forecast report and the
28-day deliverable; plus the daily store-orders log-ratio forecast."""

from __future__ import annotations

import itertools

import numpy as np

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import BLACK_FRIDAY, days_to_new_year, promo_count, yearly_anchors, anchor_column
from basketry.functions.text import parse_open_hours
from basketry.functions.timefn import month_id
from basketry.operators.metrics import wmape_smape
from basketry.operators.relational import set_sides
from basketry.plans.dimensions import fold_table
from basketry.plans.orders import comparable_day_sales_frame
from basketry.session import ensure_checkpoint_dir
from basketry.sources.tables import Tables

WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Fallback share of daily traffic for local hours 8 to 22 (other hours get 0),
# used when the comparable day has no usable hourly counts.
FALLBACK_HOURLY_SHARE = {
    8: 0.0038, 9: 0.0253, 10: 0.0544, 11: 0.0813, 12: 0.0984, 13: 0.1078, 14: 0.1095,
    15: 0.1017, 16: 0.0958, 17: 0.0881, 18: 0.0789, 19: 0.0723, 20: 0.0558, 21: 0.0213, 22: 0.0052,
}

MIN_HISTORY_DAYS = 300
HORIZON = ("2025-07-01", "2025-07-28")
MODEL_DATE = "2025-06-30"


def store_hours_long(t: Tables) -> DataFrame:
    sh = t.store_hours
    days = F.explode(
        F.array(*[F.struct(F.lit(i).alias("off"), F.col(c).alias("hours_text")) for i, c in enumerate(WEEKDAY_COLUMNS)])
    )
    long = sh.select("store_id", "week_start", days.alias("d")).select(
        "store_id", F.date_add("week_start", F.col("d.off")).alias("day"), F.col("d.hours_text").alias("hours_text")
    )
    open_h, close_h = parse_open_hours("hours_text")
    return long.select("store_id", "day", "hours_text", open_h.alias("open_hour"), close_h.alias("close_hour"))


def ingest_store_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly opening-hours sheet unpivoted to one row per store and day, hours parsed."""
    return store_hours_long(Tables(spark, data_dir))


def cleaned_traffic(t: Tables) -> DataFrame:
    """Hourly counts once per (store, date, hour), zeroed outside parsed opening hours."""
    tr = t.store_traffic.dropDuplicates(["store_id", "count_date", "hour"])
    hours = store_hours_long(t).select("store_id", F.col("day").alias("count_date"), "open_hour", "close_hour")
    j = tr.join(hours, ["store_id", "count_date"], "left")
    is_open = (F.col("open_hour") <= F.col("hour")) & (F.col("hour") < F.col("close_hour"))
    keep = F.coalesce(is_open, F.lit(False))
    return j.select(
        "store_id", "count_date", "hour",
        F.when(keep, F.col("visitors_in")).otherwise(F.lit(0)).cast("long").alias("visitors_in"),
        F.when(keep, F.col("visitors_out")).otherwise(F.lit(0)).cast("long").alias("visitors_out"),
    )


def clean_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door counts with re-sent hours removed and counts outside opening hours set to 0."""
    return cleaned_traffic(Tables(spark, data_dir))


def write_traffic_by_store(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleaned counts with one output folder per store."""
    cleaned_traffic(Tables(spark, data_dir)).write.mode("overwrite").partitionBy("store_id").parquet(out_dir)


def stores_with_hours_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores in both the hours sheet and the counter feed, or in only one of them."""
    t = Tables(spark, data_dir)
    return set_sides(t.store_hours, t.store_traffic, "store_id", "both", "hours_only", "counts_only")


def store_history_frame(t: Tables, min_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    c = cleaned_traffic(t).groupBy("store_id").agg(F.count(F.lit(1)).alias("n_hours"))
    return c.where(F.col("n_hours") / 24.0 > min_days)


def traffic_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with more than 300 days of cleaned hourly history."""
    return store_history_frame(Tables(spark, data_dir))


def traffic_horizon_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned history plus zero-count rows for every store, date and hour of the horizon."""
    hist = cleaned_traffic(Tables(spark, data_dir)).withColumn("is_future", F.lit(False))
    lo, hi = HORIZON
    stores = hist.select("store_id").distinct()
    horizon = stores.select(
        "store_id", F.explode(F.sequence(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias("count_date")
    ).select(
        "store_id", "count_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    ).select(
        "store_id", "count_date", F.col("hour").cast("int").alias("hour"),
        F.lit(0).cast("long").alias("visitors_in"), F.lit(0).cast("long").alias("visitors_out"), F.lit(True).alias("is_future"),
    )
    return hist.unionByName(horizon)


def calendar_features(t: Tables) -> DataFrame:
    """Per calendar day: holiday flag, signed days from that year's Black Friday,
    days to the next New Year and the number of promotions."""
    cal = t.calendar_days
    anchors = yearly_anchors(cal, (BLACK_FRIDAY,))
    bf = anchor_column(BLACK_FRIDAY)
    j = cal.withColumn("year", F.year("day")).join(anchors, "year", "left")
    return j.select(
        "day",
        F.col("holiday").isNotNull().alias("is_holiday"),
        F.datediff("day", F.col(bf)).cast("int").alias("days_from_black_friday"),
        days_to_new_year("day").cast("int").alias("days_to_new_year"),
        promo_count().alias("n_promos"),
        "comparable_day",
    )


def daily_design_frame(t: Tables, direction: str = "visitors_in") -> DataFrame:
    c = cleaned_traffic(t)
    daily = c.groupBy("store_id", F.col("count_date").alias("day")).agg(F.sum(direction).alias("traffic"))
    cal = calendar_features(t)
    j = daily.join(cal, "day", "left")
    return j.select(
        "store_id", "day", F.col("traffic").cast("long").alias("traffic"), F.weekday("day").cast("int").alias("weekday"),
        month_id("day").alias("month_id"), "is_holiday", "days_from_black_friday", "days_to_new_year", "n_promos",
    )


def traffic_daily_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store traffic with the calendar features of the traffic model."""
    return daily_design_frame(Tables(spark, data_dir))


LOOKBACK_WEEKS = 8
CAL_FEATURES = ("is_holiday_d", "bf_near", "xmas_near", "ny_near", "n_promos_d")


def _model_rows(design: DataFrame) -> DataFrame:
    return design.withColumns(
        {
            "is_holiday_d": F.col("is_holiday").cast("double"),
            "bf_near": F.when(F.col("days_from_black_friday").between(-3, 9), 1.0).otherwise(0.0),
            "xmas_near": F.when(F.col("days_to_new_year").between(7, 14), 1.0).otherwise(0.0),
            "ny_near": F.when(F.col("days_to_new_year") <= 6, 1.0).otherwise(0.0),
            "n_promos_d": F.col("n_promos").cast("double"),
        }
    )


def fit_daily_model(design: DataFrame, cutoff, lookback_weeks: int = LOOKBACK_WEEKS, reg: float = 0.0):
    """Store-weekday level over the last weeks before ``cutoff`` times a calendar
    multiplier fitted (least squares) on all training days up to ``cutoff``.

    Returns (levels per store and weekday, fitted multiplier model); neither
    looks past the cutoff.
    """
    rows = _model_rows(design).where((F.col("day") <= cutoff) & F.col("traffic").isNotNull())
    recent = rows.where(F.col("day") > F.date_sub(cutoff, 7 * lookback_weeks))
    level = recent.groupBy("store_id", "weekday").agg(F.avg("traffic").alias("level"))
    train = rows.join(level, ["store_id", "weekday"]).where(F.col("level") > 0).withColumn(
        "ratio", F.col("traffic") / F.col("level")
    )
    enc = OneHotEncoder(inputCols=["weekday"], outputCols=["wd_vec"], dropLast=True)
    enc_model = enc.fit(train)
    asm = VectorAssembler(inputCols=list(CAL_FEATURES) + ["wd_vec"], outputCol="features")
    data = asm.transform(enc_model.transform(train))
    lr = LinearRegression(labelCol="ratio", featuresCol="features", regParam=reg, solver="normal").fit(data)
    return level, (enc_model, asm, lr)


def predict_daily(design: DataFrame, level: DataFrame, model) -> DataFrame:
    enc_model, asm, lr = model
    rows = _model_rows(design).join(level, ["store_id", "weekday"], "left").withColumn(
        "level", F.coalesce("level", F.lit(0.0))
    )
    scored = lr.transform(asm.transform(enc_model.transform(rows)))
    return scored.withColumn("predicted", F.greatest(F.col("prediction"), F.lit(0.0)) * F.col("level"))


WEEKDAY_DUMMIES = tuple(f"wd_{i}" for i in range(1, 7))
RATIO_FEATURES = ("one", *CAL_FEATURES, *WEEKDAY_DUMMIES)


def _ratio_design(df: DataFrame) -> DataFrame:
    return _model_rows(df).withColumns(
        {"one": F.lit(1.0), **{f"wd_{i}": (F.col("weekday") == i).cast("double") for i in range(1, 7)}}
    )


def backtest_frame(t: Tables, purpose: str = "backtest", lookback_weeks: int = LOOKBACK_WEEKS, reg: float = 0.0) -> DataFrame:
    """All folds in one plan: each fold trains only on days up to its cutoff.

    Training rows are paired with the (small, broadcast) fold table by the rule
    day <= cutoff.  Store-weekday levels come from the last weeks before each
    cutoff, and each fold's least-squares system for the calendar multiplier
    (X'X and X'y) is one grouped aggregate; the driver solves 12 x 12 systems.
    """
    kept = store_history_frame(t).select("store_id")
    design = _ratio_design(daily_design_frame(t).join(kept, "store_id", "left_semi"))
    folds = fold_table(t.calendar_days).where(F.col("purpose") == purpose).select(
        F.col("test_month").alias("fold"), "train_end", "test_start", "test_end"
    )
    train = design.where(F.col("traffic").isNotNull()).join(F.broadcast(folds), F.col("day") <= F.col("train_end"))
    recent = train.where(F.col("day") > F.date_sub("train_end", 7 * lookback_weeks))
    level = recent.groupBy("fold", "store_id", "weekday").agg(F.avg("traffic").alias("level"))
    rows = train.join(level, ["fold", "store_id", "weekday"]).where(F.col("level") > 0).withColumn(
        "ratio", F.col("traffic") / F.col("level")
    )
    names = list(RATIO_FEATURES)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j >= i]
    sums += [F.sum(F.col(a) * F.col("ratio")).alias(f"xy_{i}") for i, a in enumerate(names)]
    systems = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    coef_rows = []
    k = len(names)
    for r in systems:
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
        xty = np.array([r[f"xy_{i}"] for i in range(k)])
        penalty = reg * r["n"] * np.eye(k)
        penalty[0, 0] = 0.0
        beta = np.linalg.lstsq(xtx + penalty, xty, rcond=None)[0]
        coef_rows.append((int(r["fold"]), *[float(b) for b in beta]))
    coefs = t.spark.createDataFrame(coef_rows, "fold int, " + ", ".join(f"b_{n} double" for n in names))
    test = design.join(F.broadcast(folds), F.col("day").between(F.col("test_start"), F.col("test_end")))
    scored = test.join(level, ["fold", "store_id", "weekday"], "left").join(F.broadcast(coefs), "fold")
    mult = sum(F.col(f"b_{n}") * F.col(n) for n in names)
    pred = F.greatest(mult, F.lit(0.0)) * F.coalesce(F.col("level"), F.lit(0.0))
    return scored.select(
        "store_id", "day", F.col("fold").cast("int").alias("origin_month"), F.col("traffic").alias("actual"),
        pred.alias("predicted"),
    )


def traffic_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rolling-origin backtest (one-month embargo) of the daily store-traffic model."""
    return backtest_frame(Tables(spark, data_dir))


def write_backtest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write daily predictions with one folder per fold."""
    backtest_frame(Tables(spark, data_dir)).write.mode("overwrite").partitionBy("origin_month").parquet(out_dir)


def mean_ape(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> float:
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    ape = F.when(a == 0, F.lit(0.0)).otherwise(F.abs(a - F.coalesce(p, F.lit(0.0))) / a)
    return df.agg(F.avg(ape)).first()[0]


TUNING_GRID = {"lookback_weeks": (4, 8, 12), "reg": (0.0, 0.1)}


def traffic_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search of look-back length and penalty over 'tune' folds (train to the prior
    month, never later); one row per setting with its mean APE, best marked."""
    t = Tables(spark, data_dir)
    rows = []
    for lb, reg in itertools.product(TUNING_GRID["lookback_weeks"], TUNING_GRID["reg"]):
        bt = backtest_frame(t, "tune", lb, reg)
        rows.append((lb, reg, float(mean_ape(bt))))
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    data = [(lb, reg, m, (lb, reg, m) == best) for lb, reg, m in rows]
    return spark.createDataFrame(data, "lookback_weeks int, reg double, mean_ape double, best boolean")


def _fallback_share() -> "F.Column":
    expr = F.lit(0.0)
    for h, s in FALLBACK_HOURLY_SHARE.items():
        expr = F.when(F.col("hour") == h, F.lit(s)).otherwise(expr)
    return expr


def hourly_shares(t: Tables, days: DataFrame, direction: str = "visitors_in") -> DataFrame:
    """Shares for (store, day, hour 0..23) from the comparable day's cleaned hourly counts."""
    c = cleaned_traffic(t).select("store_id", F.col("count_date").alias("comparable_day"), "hour", F.col(direction).alias("_v"))
    totals = c.groupBy("store_id", "comparable_day").agg(F.sum("_v").alias("_total"))
    cal = t.calendar_days.select("day", "comparable_day")
    grid = days.join(cal, "day", "left").withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    j = grid.join(c, ["store_id", "comparable_day", "hour"], "left").join(totals, ["store_id", "comparable_day"], "left")
    return j


def comparable_share():
    """An hour's share of the comparable day, from the fixed curve where its count is missing."""
    usable = F.col("_v").isNotNull() & F.col("_total").isNotNull() & (F.col("_total") != 0)
    return F.when(usable, F.col("_v") / F.col("_total")).otherwise(_fallback_share())


def traffic_hourly_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast (stand-in: same store 7 days earlier) split into hours by the
    comparable day's shares, with the fixed fallback curve where those are missing."""
    t = Tables(spark, data_dir)
    daily = cleaned_traffic(t).groupBy("store_id", F.col("count_date").alias("_src")).agg(F.sum("visitors_in").alias("daily"))
    days = daily.select(
        "store_id", F.date_add("_src", 7).alias("day"), F.col("daily").cast("double").alias("daily")
    ).where(F.col("day").between(F.lit("2025-04-01").cast("date"), F.lit("2025-06-30").cast("date")) & F.col("daily").isNotNull())
    j = hourly_shares(t, days)
    share = comparable_share()
    return j.select(
        "store_id", "day", F.col("hour").cast("int").alias("hour"), "daily", share.alias("share"),
        (F.col("daily") * share).alias("predicted"),
    )


def traffic_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """WMAPE and SMAPE per store of two naive hourly forecasts: last week and comparable day."""
    t = Tables(spark, data_dir)
    c = cleaned_traffic(t).select("store_id", "count_date", "hour", "visitors_in")
    act = c.where(
        F.col("count_date").between(F.lit("2025-01-01").cast("date"), F.lit("2025-06-30").cast("date"))
    ).withColumnRenamed("visitors_in", "a")
    prev = c.select("store_id", F.col("count_date").alias("_src"), "hour", F.col("visitors_in").alias("p"))
    last_week = act.join(
        prev.withColumn("count_date", F.date_add("_src", 7)).drop("_src"), ["store_id", "count_date", "hour"]
    ).withColumn("model", F.lit("last_week"))
    cal = t.calendar_days.select(F.col("day").alias("count_date"), "comparable_day")
    comp = act.join(cal, "count_date").join(
        prev.withColumnRenamed("_src", "comparable_day"), ["store_id", "comparable_day", "hour"]
    ).drop("comparable_day").withColumn("model", F.lit("comparable"))
    pairs = last_week.unionByName(comp).where(F.col("a").isNotNull() & F.col("p").isNotNull())
    return wmape_smape(pairs, ["store_id", "model"], "count_date", "a", "p").select(
        "store_id", "model", "wmape", "smape", "n_pairs"
    )


def future_days(t: Tables, stores: DataFrame, first: str, last: str) -> DataFrame:
    """Model rows without traffic for each store and day from ``first`` to ``last``."""
    days = stores.select("store_id", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    return days.join(calendar_features(t), "day", "left").select(
        "store_id", "day", F.lit(None).cast("long").alias("traffic"), F.weekday("day").cast("int").alias("weekday"),
        month_id("day").alias("month_id"), "is_holiday", "days_from_black_friday", "days_to_new_year", "n_promos",
    )


def deliverable_frame(t: Tables, model_date: str = MODEL_DATE, horizon=HORIZON) -> DataFrame:
    """In and out traffic per kept store, horizon day and hour, from models fit on history only."""
    kept = store_history_frame(t).select("store_id")
    future = future_days(t, kept, *horizon)
    cutoff = F.lit(model_date).cast("date")
    outs = {}
    for direction, name in (("visitors_in", "pred_in"), ("visitors_out", "pred_out")):
        design = daily_design_frame(t, direction).join(kept, "store_id", "left_semi")
        level, model = fit_daily_model(design, cutoff)
        daily = predict_daily(future, level, model).select("store_id", "day", F.col("predicted").alias("_daily"))
        sh = hourly_shares(t, daily, direction)
        has_comp = F.col("_total").isNotNull() & (F.col("_total") != 0)
        curve_total = sum(FALLBACK_HOURLY_SHARE.values())
        share = F.when(has_comp, F.coalesce(F.col("_v"), F.lit(0)) / F.col("_total")).otherwise(_fallback_share() / curve_total)
        outs[name] = sh.select("store_id", "day", F.col("hour").cast("int").alias("hour"), (F.col("_daily") * share).alias(name))
    j = outs["pred_in"].join(outs["pred_out"], ["store_id", "day", "hour"], "inner")
    return j.withColumn("model_date", F.lit(model_date).cast("date"))


def traffic_forecast_deliverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day hourly in/out traffic forecast per store, stamped with the model date."""
    return deliverable_frame(Tables(spark, data_dir))


def write_deliverable(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> None:
    """Write the stamped deliverable, one folder per store."""
    deliverable_frame(Tables(spark, data_dir)).write.mode("overwrite").partitionBy("store_id").format(fmt).save(out_dir)


SALES_TRAIN_END = "2025-03-31"
SALES_TEST = ("2025-04-01", "2025-06-30")
RECENT_DAYS = 56


def sales_logratio_frame(t: Tables) -> DataFrame:
    """Forecast ln(orders / comparable orders) per store-day, then restore the level.

    Features: weekday, holiday and promotion flags differenced against the
    comparable day, the store's mean training log-ratio, and the log of the
    comparable orders: an unusually busy day tends to be followed by a calmer one.
    """
    rows = comparable_day_sales_frame(t).where((F.col("orders") > 0) & (F.col("comparable_orders") > 0))
    cal = calendar_features(t).select("day", F.col("is_holiday").cast("double").alias("h"), F.col("n_promos").cast("double").alias("np"))
    comp = cal.select(F.col("day").alias("comparable_day"), F.col("h").alias("h_c"), F.col("np").alias("np_c"))
    rows = rows.join(cal, "day", "left").join(comp, "comparable_day", "left").na.fill(0.0, subset=["h", "np", "h_c", "np_c"])
    rows = rows.withColumns(
        {
            "target": F.log(F.col("orders").cast("double")) - F.log(F.col("comparable_orders").cast("double")),
            "log_comparable": F.log(F.col("comparable_orders").cast("double")),
            "h_diff": F.col("h") - F.col("h_c"),
            "np_diff": F.col("np") - F.col("np_c"),
            "weekday": F.weekday("day"),
            "is_train": F.col("day") <= F.lit(SALES_TRAIN_END).cast("date"),
        }
    )
    store_mean = rows.where("is_train").groupBy("store_id").agg(F.avg("target").alias("store_lr"))
    recent_from = F.date_sub(F.lit(SALES_TRAIN_END).cast("date"), RECENT_DAYS)
    recent = rows.where(F.col("is_train") & (F.col("day") > recent_from)).groupBy("store_id").agg(
        F.log(F.sum("orders") / F.sum("comparable_orders")).alias("store_recent_lr")
    )
    rows = rows.join(store_mean, "store_id", "left").join(recent, "store_id", "left").na.fill(
        0.0, subset=["store_lr", "store_recent_lr"]
    )
    enc = OneHotEncoder(inputCols=["weekday"], outputCols=["wd_vec"], dropLast=True)
    asm = VectorAssembler(inputCols=["log_comparable", "h_diff", "np_diff", "store_lr", "store_recent_lr", "wd_vec"], outputCol="features")
    train = rows.where("is_train")
    enc_m = enc.fit(train)
    lr = LinearRegression(labelCol="target", featuresCol="features", regParam=0.05, elasticNetParam=0.0).fit(
        asm.transform(enc_m.transform(train))
    )
    scale, shift = calibrate_log_ratio(lr.transform(asm.transform(enc_m.transform(train))))
    lo, hi = SALES_TEST
    test = rows.where(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    pred = lr.transform(asm.transform(enc_m.transform(test)))
    p = F.lit(scale) * F.col("prediction") + F.lit(shift)
    return pred.select(
        "store_id", "day", F.col("orders").alias("actual"), F.col("comparable_orders").alias("comparable"),
        (F.col("comparable_orders") * F.exp(p)).alias("predicted"),
    )


CALIBRATION_SCALES = (0.0, 0.25, 0.5, 0.75, 1.0)
CALIBRATION_SHIFTS = tuple(round(-0.6 + 0.02 * i, 2) for i in range(41))


def calibrate_log_ratio(train_pred: DataFrame) -> tuple[float, float]:
    """Scale and shift of the predicted log-ratio that minimize training MAPE.

    Small daily counts make the mean log-ratio a poor point forecast under a
    relative-error loss; every (scale, shift) pair of a fixed grid is scored in
    one aggregate pass over the training rows.  (0, 0) is the comparable day itself.
    """
    a = F.col("orders").cast("double")
    c = F.col("comparable_orders").cast("double")
    grid = list(itertools.product(CALIBRATION_SCALES, CALIBRATION_SHIFTS))
    aggs = [
        F.avg(F.abs(a - c * F.exp(F.lit(sc) * F.col("prediction") + F.lit(sh))) / a).alias(f"m{i}")
        for i, (sc, sh) in enumerate(grid)
    ]
    r = train_pred.agg(*aggs).first()
    best = min(range(len(grid)), key=lambda i: (r[f"m{i}"], abs(grid[i][1]), -grid[i][0]))
    return grid[best]


def store_sales_logratio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store orders forecast as a log-ratio to the comparable prior-year day."""
    return sales_logratio_frame(Tables(spark, data_dir))


INGEST_STORE_HOURS_SQL = """
WITH l AS (
  SELECT store_id, week_start + o AS day, t AS hours_text FROM (
    SELECT store_id, week_start, unnest([0, 1, 2, 3, 4, 5, 6]) AS o, unnest([mon, tue, wed, thu, fri, sat, sun]) AS t
    FROM store_hours)
)
SELECT store_id, CAST(day AS DATE) AS day, hours_text,
  CASE WHEN regexp_full_match(trim(hours_text), '(\\d+)a - (\\d+)p') THEN CAST(regexp_extract(trim(hours_text), '^(\\d+)a', 1) AS INTEGER) END AS open_hour,
  CASE WHEN regexp_full_match(trim(hours_text), '(\\d+)a - (\\d+)p') THEN CAST(regexp_extract(trim(hours_text), '- (\\d+)p$', 1) AS INTEGER) + 12 END AS close_hour
FROM l
"""

CLEAN_STORE_TRAFFIC_SQL = f"""
WITH h AS ({INGEST_STORE_HOURS_SQL}),
tr AS (SELECT DISTINCT * FROM store_traffic)
SELECT tr.store_id, tr.count_date, tr.hour,
  CASE WHEN h.open_hour <= tr.hour AND tr.hour < h.close_hour THEN tr.visitors_in ELSE 0 END AS visitors_in,
  CASE WHEN h.open_hour <= tr.hour AND tr.hour < h.close_hour THEN tr.visitors_out ELSE 0 END AS visitors_out
FROM tr LEFT JOIN h ON h.store_id = tr.store_id AND h.day = tr.count_date
"""

STORES_WITH_HOURS_AND_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT store_id FROM store_hours), b AS (SELECT DISTINCT store_id FROM store_traffic)
SELECT coalesce(a.store_id, b.store_id) AS store_id,
  CASE WHEN a.store_id IS NOT NULL AND b.store_id IS NOT NULL THEN 'both' WHEN a.store_id IS NOT NULL THEN 'hours_only' ELSE 'counts_only' END AS side
FROM a FULL JOIN b USING (store_id)
"""

TRAFFIC_STORE_HISTORY_SQL = f"""
WITH c AS ({CLEAN_STORE_TRAFFIC_SQL})
SELECT store_id, count(*) AS n_hours FROM c GROUP BY store_id HAVING count(*) / 24.0 > 300
"""

TRAFFIC_HORIZON_EXTEND_SQL = f"""
WITH c AS ({CLEAN_STORE_TRAFFIC_SQL}),
s AS (SELECT DISTINCT store_id FROM c),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2025-07-28', INTERVAL 1 DAY)) AS DATE) AS count_date),
h AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour)
SELECT store_id, count_date, hour, visitors_in, visitors_out, false AS is_future FROM c
UNION ALL
SELECT s.store_id, d.count_date, h.hour, 0, 0, true FROM s, d, h
"""

TRAFFIC_DAILY_DESIGN_SQL = f"""
WITH c AS ({CLEAN_STORE_TRAFFIC_SQL}),
d AS (SELECT store_id, count_date AS day, sum(visitors_in) AS traffic FROM c GROUP BY ALL),
bf AS (SELECT year(day) AS y, min(day) AS bfd FROM calendar_days WHERE holiday = 'Black Friday' GROUP BY 1)
SELECT d.store_id, d.day, CAST(d.traffic AS BIGINT) AS traffic, CAST(isodow(d.day) - 1 AS INTEGER) AS weekday,
  CAST(year(d.day) * 100 + month(d.day) AS INTEGER) AS month_id, k.holiday IS NOT NULL AS is_holiday,
  CAST(d.day - bf.bfd AS INTEGER) AS days_from_black_friday,
  CAST(CASE WHEN month(d.day) = 1 AND day(d.day) = 1 THEN 0 ELSE make_date(year(d.day) + 1, 1, 1) - d.day END AS INTEGER) AS days_to_new_year,
  CAST((k.event_1 <> 'n/a')::INT + (k.event_2 <> 'n/a')::INT + (k.event_3 <> 'n/a')::INT AS INTEGER) AS n_promos
FROM d LEFT JOIN calendar_days k ON k.day = d.day LEFT JOIN bf ON bf.y = year(d.day)
"""

TRAFFIC_FORECAST_REPORT_SQL = f"""
WITH c AS ({CLEAN_STORE_TRAFFIC_SQL}),
a AS (SELECT store_id, count_date, hour, visitors_in AS a FROM c WHERE count_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
lw AS (SELECT a.*, p.visitors_in AS p, 'last_week' AS model FROM a JOIN c p ON p.store_id = a.store_id AND p.hour = a.hour AND p.count_date = a.count_date - 7),
cp AS (SELECT a.*, p.visitors_in AS p, 'comparable' AS model FROM a JOIN calendar_days k ON k.day = a.count_date
       JOIN c p ON p.store_id = a.store_id AND p.hour = a.hour AND p.count_date = k.comparable_day),
pr AS (SELECT * FROM lw UNION ALL SELECT * FROM cp),
ok AS (SELECT * FROM pr WHERE a IS NOT NULL AND p IS NOT NULL AND a > 0),
dw AS (SELECT store_id, model, count_date, sum(abs(a - p)) / sum(a) AS w FROM ok GROUP BY ALL),
w AS (SELECT store_id, model, avg(w) AS wmape FROM dw GROUP BY ALL),
s AS (SELECT store_id, model, avg(2 * abs(a - p) / (a + p)) AS smape, count(*) AS n_pairs FROM ok GROUP BY ALL)
SELECT store_id, model, wmape, smape, n_pairs FROM w JOIN s USING (store_id, model)
"""


HELD_OUT_DAYS = ("2025-06-01", "2025-06-28")
HELD_OUT_CUTOFF = "2025-04-30"


def hourly_backtest_frame(t: Tables) -> DataFrame:
    """Hourly predictions of a held-out month next to the cleaned counts, both directions.

    The daily model sees no day after the cutoff.  ``split`` divides the day's
    true total instead of the forecast; ``comparable`` is the count of the
    comparable day.
    """
    kept = store_history_frame(t).select("store_id")
    first, last = (F.lit(d).cast("date") for d in HELD_OUT_DAYS)
    parts = []
    for column, direction in (("visitors_in", "in"), ("visitors_out", "out")):
        design = daily_design_frame(t, column).join(kept, "store_id", "left_semi")
        level, model = fit_daily_model(design, F.lit(HELD_OUT_CUTOFF).cast("date"))
        daily = predict_daily(future_days(t, kept, *HELD_OUT_DAYS), level, model).select("store_id", "day", "predicted")
        day = Window.partitionBy("store_id", "day")
        shares = hourly_shares(t, daily, column).withColumn("_share", comparable_share()).select(
            "store_id", "day", "hour", F.col("_v").alias("comparable"), "predicted",
            F.try_divide("_share", F.sum("_share").over(day)).alias("_share"),
        )
        actual = cleaned_traffic(t).where(F.col("count_date").between(first, last) & F.col(column).isNotNull()).select(
            "store_id", F.col("count_date").alias("day"), "hour", F.col(column).alias("actual")
        ).withColumn("_total", F.sum("actual").over(day))
        parts.append(
            actual.join(shares, ["store_id", "day", "hour"]).select(
                "store_id", F.lit(direction).alias("direction"), "day", "hour", "actual",
                (F.col("predicted") * F.col("_share")).alias("predicted"),
                (F.col("_total") * F.col("_share")).alias("split"), "comparable",
            )
        )
    return parts[0].unionByName(parts[1])


def traffic_hourly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error of the traffic deliverable per store and direction on a held-out month,
    and the error of its split into hours alone."""
    ensure_checkpoint_dir(spark)
    return hourly_backtest_scores(hourly_backtest_frame(Tables(spark, data_dir)).checkpoint())


def hourly_backtest_scores(hours: DataFrame) -> DataFrame:
    keys = ["store_id", "direction"]
    n_days = hours.where("actual > 0").groupBy(*keys).agg(F.count_distinct("day").alias("n_days"))
    split = wmape_smape(hours, keys, "day", "actual", "split").select(*keys, F.col("wmape").alias("split_wmape"))
    whole = wmape_smape(hours, keys, "day", "actual", "predicted")
    return n_days.join(whole, keys).join(split, keys).select(*keys, "n_days", "wmape", "smape", "split_wmape")


def write_hourly_backtest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the hourly predictions next to the actual counts."""
    hourly_backtest_frame(Tables(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
