"""Backtests that choose between models: random forest or boosted trees for daily store
traffic, ratio to the comparable day or direct counts for daily store sales.

Every test month has a cutoff, the last day of the month two before it.  Models and
features know nothing after it but the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.timefn import month_id
from basketry.operators.models import stored_for_fitting
from basketry.operators.relational import day_number
from basketry.plans.orders import comparable_day_sales_frame
from basketry.plans.traffic import calendar_features, daily_design_frame, store_history_frame
from basketry.session import ensure_checkpoint_dir
from basketry.sources.tables import Tables

TRAFFIC_MONTHS = (202502, 202503, 202504, 202505, 202506)
SALES_MONTHS = (202504, 202505, 202506)
LEVEL_DAYS = 56
CALENDAR = ("weekday", "month", "holiday", "from_black_friday", "to_new_year", "n_promos")

# Share of training rows set aside to decide when to stop adding trees.
VALIDATION_PARTS = 20
PATIENCE = 10
MOST_TREES = 40


def cutoff(month: int) -> dt.date:
    """Last day of the month two before a test month given as yyyymm."""
    months = month // 100 * 12 + month % 100 - 2
    return dt.date(months // 12, months % 12 + 1, 1) - dt.timedelta(days=1)


def with_features(days: DataFrame, value: str, until: dt.date) -> DataFrame:
    """Add each store's ``level`` before the cutoff and the comparable day's value, both for trees to scale by.

    The level is the mean of the last eight weeks per weekday, else that of the store, else of all.
    """
    known = days.where((F.col("day") <= F.lit(until)) & F.col(value).isNotNull())
    recent = known.where(F.col("day") > F.lit(until - dt.timedelta(days=LEVEL_DAYS)))
    by_weekday = recent.groupBy("store_id", "weekday").agg(F.avg(value).alias("_weekday"))
    by_store = known.groupBy("store_id").agg(F.avg(value).alias("_store"))
    every = known.agg(F.avg(value)).first()[0] or 1.0
    rows = days.join(by_weekday, ["store_id", "weekday"], "left").join(by_store, "store_id", "left")
    level = F.coalesce(F.nullif("_weekday", F.lit(0.0)), F.nullif("_store", F.lit(0.0)), F.lit(float(every)))
    # A comparable day after the cutoff isn't known yet.
    comparable = F.when(F.col("comparable_day") <= F.lit(until), F.col("comparable")) / F.col("level")
    return rows.withColumn("level", level).withColumn("comparable_ratio", F.coalesce(comparable, F.lit(-1.0)))


def assembled(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=[f"{c}_x" for c in columns], outputCol="features").transform(
        rows.withColumns({f"{c}_x": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in columns})
    )


def store_days(t: Tables) -> DataFrame:
    """Daily traffic with its calendar and the traffic of the comparable day."""
    kept = store_history_frame(t).select("store_id")
    days = daily_design_frame(t).join(kept, "store_id", "left_semi").join(t.calendar_days.select("day", "comparable_day"), "day", "left")
    before = days.select("store_id", F.col("day").alias("comparable_day"), F.col("traffic").alias("comparable"))
    return days.join(before, ["store_id", "comparable_day"], "left").select(
        "store_id", "day", "traffic", "comparable_day", "comparable", "weekday", F.month("day").alias("month"),
        F.col("is_holiday").alias("holiday"), F.col("days_from_black_friday").alias("from_black_friday"),
        F.col("days_to_new_year").alias("to_new_year"), "n_promos",
    )


def traffic_predictions(t: Tables, months: Sequence[int] = TRAFFIC_MONTHS) -> DataFrame:
    """Each test day as predicted by a random forest and by boosted trees that learned up to the cutoff.

    Trees predict the logarithm of traffic over the store's level, so large and small stores learn together.
    """
    ensure_checkpoint_dir(t.spark)
    days = store_days(t).where("traffic is not null").checkpoint()
    models = {
        "forest": RandomForestRegressor(numTrees=40, maxDepth=8, seed=3, labelCol="label", predictionCol="p_forest"),
        "boosted": GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.2, seed=3, labelCol="label", predictionCol="p_boosted"),
    }
    found = None
    for month in months:
        rows = assembled(with_features(days, "traffic", cutoff(month)), [*CALENDAR, "comparable_ratio"])
        train = stored_for_fitting(rows.where((F.col("day") <= F.lit(cutoff(month))) & (F.col("traffic") > 0)).withColumn(
            "label", F.log(F.col("traffic") / F.col("level"))
        ))
        test = rows.where(month_id("day") == month)
        for name, model in models.items():
            test = model.fit(train).transform(test).withColumn(name, F.exp(f"p_{name}") * F.col("level"))
        train.unpersist()
        test = test.select("store_id", "day", F.lit(month).alias("test_month"), "traffic", *models, "comparable")
        found = test if found is None else found.union(test)
    return found


def traffic_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error per store and test month of both models and of the comparable day."""
    traffic = F.col("traffic")
    error = {c: F.avg(F.when(traffic == 0, F.when(F.col(c).isNotNull(), 0.0)).otherwise(F.abs(traffic - F.col(c)) / traffic))
             for c in ("forest", "boosted", "comparable")}
    return traffic_predictions(Tables(spark, data_dir)).groupBy("store_id", "test_month").agg(
        F.count("*").alias("n_days"), *(e.alias(f"{c}_mape") for c, e in error.items())
    )


def write_traffic_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the daily predictions of both models, one folder per test month."""
    traffic_predictions(Tables(spark, data_dir)).write.mode("overwrite").partitionBy("test_month").parquet(out_dir)


def fit_until_no_better(rows: DataFrame, key: Sequence[str], label: str):
    """Boosted trees, as many as lower the error on rows set aside.

    A twentieth of the rows is set aside by a hash of ``key``.  No tree counts once
    the error hasn't fallen for ten trees.
    """
    aside = F.pmod(F.xxhash64(*key), F.lit(VALIDATION_PARTS)) == 0
    rows = stored_for_fitting(rows)
    train, validation = rows.where(~aside), rows.where(aside)
    model = GBTRegressor(maxIter=MOST_TREES, maxDepth=4, stepSize=0.2, seed=5, labelCol=label)
    fitted = model.fit(train)
    trees = MOST_TREES if validation.isEmpty() else trees_to_keep(fitted.evaluateEachIteration(validation, "squared"))
    if trees < MOST_TREES:
        fitted = model.setMaxIter(trees).fit(train)
    rows.unpersist()
    return fitted


def trees_to_keep(errors: Sequence[float], patience: int = PATIENCE) -> int:
    """Number of trees with the lowest error before ``patience`` trees in a row didn't lower it."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def store_sales_predictions(t: Tables, months: Sequence[int] = SALES_MONTHS) -> DataFrame:
    """Daily orders per store in the test months by both models, next to the comparable day's."""
    ensure_checkpoint_dir(t.spark)
    calendar = calendar_features(t).select(
        "day", F.col("is_holiday").alias("holiday"), F.col("days_from_black_friday").alias("from_black_friday"),
        F.col("days_to_new_year").alias("to_new_year"), "n_promos", "comparable_day",
    )
    days = comparable_day_sales_frame(t).drop("comparable_day").join(calendar, "day", "left").select(
        "store_id", "day", "orders", F.col("comparable_orders").alias("comparable"), "comparable_day",
        F.weekday("day").alias("weekday"), F.month("day").alias("month"), *CALENDAR[2:], day_number("day").alias("age"),
    ).checkpoint()
    found = None
    for month in months:
        columns = [*CALENDAR, "comparable_ratio", "level", "comparable"]
        rows = assembled(with_features(days, "orders", cutoff(month)), columns)
        past = rows.where(F.col("day") <= F.lit(cutoff(month)))
        ratio = fit_until_no_better(
            past.where("orders > 0 and comparable > 0").withColumn("y", F.log(F.col("orders") / F.col("comparable"))), ["store_id", "day"], "y")
        direct = fit_until_no_better(
            past.where("orders > 0").withColumn("y", F.log(F.col("orders") / F.col("level"))), ["store_id", "day"], "y")
        test = rows.where((month_id("day") == month) & (F.col("comparable") > 0))
        test = ratio.transform(test).withColumn("ratio_predicted", F.col("comparable") * F.exp("prediction")).drop("prediction")
        test = direct.transform(test).withColumn("direct_predicted", F.col("level") * F.exp("prediction"))
        test = test.select("store_id", "day", F.col("orders").alias("actual"), "comparable", "ratio_predicted", "direct_predicted")
        found = test if found is None else found.union(test)
    return found


def store_sales_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly backtest of a ratio model and a direct model of daily store orders."""
    return store_sales_predictions(Tables(spark, data_dir))


def write_sales_errors(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the mean percentage error per store, month and model."""
    error = {c: F.avg(F.abs(F.col("actual") - F.col(c)) / F.col("actual")) for c in ("comparable", "ratio_predicted", "direct_predicted")}
    store_sales_predictions(Tables(spark, data_dir)).groupBy("store_id", month_id("day").alias("month")).agg(
        *(e.alias(f"{c}_error") for c, e in error.items())
    ).write.mode("overwrite").parquet(out_path)
