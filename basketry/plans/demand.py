"""Zone demand jobs: true daily demand, time-matched lags, detrending, hourly profiles,
the pooled daily forecast and its comparison with the incumbent last-week forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import holiday_window_features
from basketry.functions.timefn import month_id, to_local, week_start
from basketry.operators.relational import day_number, time_lags
from basketry.plans.common import delivered_orders, sessions_once, with_local
from basketry.sources.tables import Tables

LAG_DAYS = (7, 14, 21, 28, 35, 42)
TRAIN_END = "2025-03-31"
TEST_START = "2025-04-01"
TEST_END = "2025-06-30"


def zone_daily_demand_frame(t: Tables) -> DataFrame:
    """served (delivered orders) + lost (session loss estimates) per zone and local day."""
    served = with_local(delivered_orders(t, ["zone_id", "created_at"]), t, "created_at", "_l").groupBy(
        "zone_id", F.to_date("_l").alias("day")
    ).agg(F.count(F.lit(1)).alias("served"))
    sess = with_local(sessions_once(t, ["zone_id", "started_at", "lost_estimate"]), t, "started_at", "_l")
    lost = sess.groupBy("zone_id", F.to_date("_l").alias("day")).agg(
        F.coalesce(F.sum("lost_estimate"), F.lit(0.0)).alias("lost")
    )
    j = served.join(lost, ["zone_id", "day"], "full")
    return j.select(
        "zone_id",
        "day",
        F.coalesce("served", F.lit(0)).cast("long").alias("served"),
        F.coalesce("lost", F.lit(0.0)).alias("lost"),
    ).withColumn("demand", F.col("served") + F.col("lost"))


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily true demand per zone: delivered orders plus orders lost to missing availability."""
    return zone_daily_demand_frame(Tables(spark, data_dir))


def zone_demand_lags_frame(t: Tables) -> DataFrame:
    base = zone_daily_demand_frame(t).select("zone_id", "day", "demand")
    return time_lags(base, ["zone_id"], day_number("day"), "demand", {f"lag_{k}": -k for k in LAG_DAYS})


def zone_demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand exactly 7..42 days earlier per zone-day, matched on date (one window pass)."""
    return zone_demand_lags_frame(Tables(spark, data_dir))


def zone_weekly_lag_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of lags 7, 14 and 28 over each zone's Monday-start week, on every day of it."""
    lags = zone_demand_lags_frame(Tables(spark, data_dir)).withColumn("week_start", week_start("day"))
    w = Window.partitionBy("zone_id", "week_start")
    return lags.select(
        "zone_id", "day", "week_start",
        *[F.avg(f"lag_{k}").over(w).alias(f"wk_lag_{k}") for k in (7, 14, 28)],
    )


def _incumbent_rows(t: Tables) -> DataFrame:
    return zone_demand_lags_frame(t).where(F.col("lag_7").isNotNull())


def daily_mape_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the absolute percentage error of the last-week forecast per zone."""
    rows = _incumbent_rows(Tables(spark, data_dir))
    ape = F.when(F.col("demand") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("demand") - F.col("lag_7")) / F.col("demand"), 4)
    )
    return rows.withColumn("_a", F.abs(ape)).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_a").alias("mape"), F.stddev_samp("_a").alias("mape_std")
    )


def incumbent_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE and R-squared of the last-week demand forecast over all zones (one row)."""
    rows = _incumbent_rows(Tables(spark, data_dir)).select(
        F.col("demand").alias("a"), F.col("lag_7").alias("p")
    )
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("a") - F.col("p"))).alias("mae"),
        F.avg((F.col("a") - F.col("p")) ** 2).alias("mse"),
        F.var_pop("a").alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var"))
    return agg.select("n", "mae", "mse", r2.alias("r2"))


def demand_top_zones_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 zones by total demand in 2024 and in 2025 side by side.

    Each top-20 list is an ``orderBy().limit()``: a per-partition top-k merged
    once, never a global sort of all zones.
    """
    base = zone_daily_demand_frame(Tables(spark, data_dir))
    totals = base.groupBy("zone_id", F.year("day").alias("year")).agg(F.sum("demand").alias("total"))
    totals = totals.where(F.col("year").isin(2024, 2025)).cache()
    ranked = []
    for y in (2024, 2025):
        top = totals.where(F.col("year") == y).orderBy(F.col("total").desc(), F.col("zone_id")).limit(20)
        w = Window.orderBy(F.col("total").desc(), F.col("zone_id"))
        ranked.append(top.select("zone_id", F.row_number().over(w).cast("int").alias(f"rank_{y}")))
    j = ranked[0].join(ranked[1], "zone_id", "full")
    return j.select(
        "zone_id", "rank_2024", "rank_2025",
        (F.col("rank_2024").isNotNull() & F.col("rank_2025").isNotNull()).alias("in_both"),
    )


TREND_ORIGIN = "2024-01-01"


def zone_demand_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone least-squares trend fitted on training days, removed from daily demand."""
    base = zone_daily_demand_frame(Tables(spark, data_dir)).withColumns(
        {
            "_t": F.datediff("day", F.lit(TREND_ORIGIN).cast("date")).cast("double"),
            "is_train": F.col("day") <= F.lit(TRAIN_END).cast("date"),
        }
    )
    train = base.where("is_train")
    fit = (
        train.groupBy("zone_id")
        .agg(
            F.regr_slope("demand", "_t").alias("_b"),
            F.regr_intercept("demand", "_t").alias("_a"),
            F.count_distinct("_t").alias("_nt"),
        )
        .where(F.col("_nt") >= 2)
    )
    j = base.join(fit, "zone_id", "inner")
    trend = F.col("_a") + F.col("_b") * F.col("_t")
    return j.select(
        "zone_id", "day", "demand", trend.alias("trend"), (F.col("demand") - trend).alias("residual"), "is_train"
    )


def region_lost_demand_frame(t: Tables, start: str = "2025-06-03", end: str = "2025-06-30") -> DataFrame:
    base = zone_daily_demand_frame(t).where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    j = base.join(t.zones.select("zone_id", "region_id"), "zone_id")
    agg = j.groupBy("region_id").agg(F.sum("lost").alias("lost"), F.sum("demand").alias("total"))
    return agg.withColumn("ratio", F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("lost") / F.col("total")))


def region_lost_demand_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of demand lost per region over the last 28 days; 1 when there is no demand."""
    return region_lost_demand_frame(Tables(spark, data_dir))


def hourly_served(t: Tables) -> DataFrame:
    cur = delivered_orders(t, ["zone_id", "created_at"])
    local = with_local(cur, t, "created_at", "_l")
    return local.groupBy("zone_id", F.to_date("_l").alias("day"), F.hour("_l").alias("hour")).agg(
        F.count(F.lit(1)).alias("served")
    )


def hourly_demand_profile_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily zone demand into hours by the zone's mean hourly share for season,
    weekday and hour, learnt on days up to the training end (shares not renormalized)."""
    t = Tables(spark, data_dir)
    hourly = hourly_served(t)
    w_day = Window.partitionBy("zone_id", "day")
    hourly = hourly.withColumn("daily", F.sum("served").over(w_day)).cache()
    daily = hourly.select("zone_id", "day", "daily").distinct().withColumns(
        {"season": F.quarter("day"), "weekday": F.weekday("day")}
    )
    train_end = F.lit(TRAIN_END).cast("date")
    keys = ["zone_id", "season", "weekday"]
    n_days = daily.where((F.col("day") <= train_end) & (F.col("daily") > 0)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_ndays")
    )
    share_sum = (
        hourly.where((F.col("day") <= train_end) & (F.col("daily") > 0))
        .withColumns({"season": F.quarter("day"), "weekday": F.weekday("day")})
        .groupBy(*keys, "hour")
        .agg(F.sum(F.col("served") / F.col("daily")).alias("_s"))
    )
    profile = share_sum.join(n_days, keys).select(*keys, "hour", (F.col("_s") / F.col("_ndays")).alias("share"))
    target = daily.where(
        F.col("day").between(F.lit(TEST_START).cast("date"), F.lit(TEST_END).cast("date")) & (F.col("daily") > 0)
    ).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    j = target.join(profile, [*keys, "hour"], "left").join(
        hourly.select("zone_id", "day", "hour", "served"), ["zone_id", "day", "hour"], "left"
    )
    share = F.coalesce("share", F.lit(0.0))
    return j.select(
        "zone_id", "day", F.col("hour").cast("int").alias("hour"), share.alias("share"),
        (F.col("daily") * share).alias("predicted"), F.coalesce("served", F.lit(0)).cast("long").alias("actual"),
    )


FORECAST_FEATURES = [f"lag_{k}" for k in LAG_DAYS] + [
    "labor_day_pre", "black_friday_post", "christmas_m2", "christmas_m1", "christmas_post",
    "new_year_post", "is_holiday",
]


def demand_forecast_frame(t: Tables) -> DataFrame:
    """Pooled gradient-boosted model over all zones on lags >= 7 days and calendar columns.

    Missing lags are filled with the last-week value (or 0), so the model sees
    every row.  Training covers days up to the training end only.
    """
    lags = zone_demand_lags_frame(t)
    cal = holiday_window_features(t.calendar_days)
    rows = lags.join(cal, "day", "left").withColumn("weekday", F.weekday("day"))
    fill = {f"lag_{k}": F.coalesce(F.col(f"lag_{k}"), F.col("lag_7"), F.lit(0.0)) for k in LAG_DAYS}
    rows = rows.withColumns(fill).withColumn(
        "lag_mean", sum(F.col(f"lag_{k}") for k in (7, 14, 21, 28)) / 4.0
    ).na.fill(0, subset=FORECAST_FEATURES[6:])
    train = rows.where((F.col("day") <= F.lit(TRAIN_END).cast("date")) & F.col("lag_7").isNotNull())
    enc = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=False)
    asm = VectorAssembler(inputCols=FORECAST_FEATURES + ["lag_mean", "weekday_vec"], outputCol="features")
    gbt = GBTRegressor(labelCol="demand", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1, seed=7)
    model = Pipeline(stages=[enc, asm, gbt]).fit(train)
    incumbent_rows = zone_demand_lags_frame(t).where(F.col("lag_7").isNotNull()).select(
        "zone_id", "day", F.col("lag_7").alias("incumbent")
    )
    test = rows.where(
        F.col("day").between(F.lit(TEST_START).cast("date"), F.lit(TEST_END).cast("date"))
    ).join(incumbent_rows, ["zone_id", "day"], "inner")
    pred = model.transform(test)
    return pred.select(
        "zone_id", "day", F.col("demand").alias("actual"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"), "incumbent",
    )


def zone_daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled model over all zones forecasts daily demand; the incumbent last-week
    value is carried alongside for comparison."""
    return demand_forecast_frame(Tables(spark, data_dir))


# DuckDB SQL stating what the deterministic demand jobs return; the tests compare the two.
ZONE_DAILY_DEMAND_SQL = """
WITH cur AS (
  SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
s AS (SELECT DISTINCT * FROM sessions),
served AS (
  SELECT c.zone_id, CAST(timezone(z.time_zone, c.created_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS served
  FROM cur c JOIN zones z USING (zone_id) WHERE c.state = 'delivered' GROUP BY ALL
),
lost AS (
  SELECT s.zone_id, CAST(timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS DATE) AS day,
         coalesce(sum(s.lost_estimate), 0.0) AS lost
  FROM s JOIN zones z USING (zone_id) GROUP BY ALL
)
SELECT zone_id, day, coalesce(served, 0) AS served, coalesce(lost, 0.0) AS lost,
       coalesce(served, 0) + coalesce(lost, 0.0) AS demand
FROM served FULL JOIN lost USING (zone_id, day)
"""

ZONE_DEMAND_LAGS_SQL = f"""
WITH d AS ({ZONE_DAILY_DEMAND_SQL})
SELECT d.zone_id, d.day, d.demand,
       l7.demand AS lag_7, l14.demand AS lag_14, l21.demand AS lag_21,
       l28.demand AS lag_28, l35.demand AS lag_35, l42.demand AS lag_42
FROM d
LEFT JOIN d l7 ON l7.zone_id = d.zone_id AND l7.day = d.day - 7
LEFT JOIN d l14 ON l14.zone_id = d.zone_id AND l14.day = d.day - 14
LEFT JOIN d l21 ON l21.zone_id = d.zone_id AND l21.day = d.day - 21
LEFT JOIN d l28 ON l28.zone_id = d.zone_id AND l28.day = d.day - 28
LEFT JOIN d l35 ON l35.zone_id = d.zone_id AND l35.day = d.day - 35
LEFT JOIN d l42 ON l42.zone_id = d.zone_id AND l42.day = d.day - 42
"""

ZONE_WEEKLY_LAG_MEANS_SQL = f"""
WITH l AS ({ZONE_DEMAND_LAGS_SQL})
SELECT zone_id, day, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start,
       avg(lag_7) OVER w AS wk_lag_7, avg(lag_14) OVER w AS wk_lag_14, avg(lag_28) OVER w AS wk_lag_28
FROM l WINDOW w AS (PARTITION BY zone_id, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE))
"""

DAILY_MAPE_BY_ZONE_SQL = f"""
WITH l AS ({ZONE_DEMAND_LAGS_SQL}),
e AS (
  SELECT zone_id, abs(CASE WHEN demand = 0 THEN 0.0 ELSE round((demand - lag_7) / demand, 4) END) AS a
  FROM l WHERE lag_7 IS NOT NULL
)
SELECT zone_id, count(*) AS n, avg(a) AS mape, stddev_samp(a) AS mape_std FROM e GROUP BY zone_id
"""

INCUMBENT_REGRESSION_METRICS_SQL = f"""
WITH l AS ({ZONE_DEMAND_LAGS_SQL}),
e AS (SELECT demand AS a, lag_7 AS p FROM l WHERE lag_7 IS NOT NULL)
SELECT count(*) AS n, avg(abs(a - p)) AS mae, avg((a - p) * (a - p)) AS mse,
       CASE WHEN var_pop(a) > 0 THEN 1 - avg((a - p) * (a - p)) / var_pop(a) END AS r2
FROM e
"""

REGION_LOST_DEMAND_RATIO_SQL = f"""
WITH d AS ({ZONE_DAILY_DEMAND_SQL})
SELECT z.region_id, sum(d.lost) AS lost, sum(d.demand) AS total,
       CASE WHEN sum(d.demand) = 0 THEN 1.0 ELSE sum(d.lost) / sum(d.demand) END AS ratio
FROM d JOIN zones z USING (zone_id)
WHERE d.day BETWEEN DATE '2025-06-03' AND DATE '2025-06-30'
GROUP BY z.region_id
"""

DEMAND_TOP_ZONES_OVERLAP_SQL = f"""
WITH d AS ({ZONE_DAILY_DEMAND_SQL}),
t AS (SELECT zone_id, year(day) AS y, sum(demand) AS total FROM d WHERE year(day) IN (2024, 2025) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY total DESC, zone_id) AS rk FROM t),
a AS (SELECT zone_id, CAST(rk AS INTEGER) AS rank_2024 FROM r WHERE y = 2024 AND rk <= 20),
b AS (SELECT zone_id, CAST(rk AS INTEGER) AS rank_2025 FROM r WHERE y = 2025 AND rk <= 20)
SELECT zone_id, rank_2024, rank_2025, rank_2024 IS NOT NULL AND rank_2025 IS NOT NULL AS in_both
FROM a FULL JOIN b USING (zone_id)
"""

ZONE_DEMAND_DETREND_SQL = f"""
WITH d AS (
  SELECT *, CAST(day - DATE '2024-01-01' AS DOUBLE) AS t, day <= DATE '2025-03-31' AS is_train
  FROM ({ZONE_DAILY_DEMAND_SQL})
),
f AS (
  SELECT zone_id, regr_slope(demand, t) AS b, regr_intercept(demand, t) AS a FROM d WHERE is_train
  GROUP BY zone_id HAVING count(DISTINCT t) >= 2
)
SELECT d.zone_id, d.day, d.demand, f.a + f.b * d.t AS trend, d.demand - (f.a + f.b * d.t) AS residual, d.is_train
FROM d JOIN f USING (zone_id)
"""

HOURLY_DEMAND_PROFILE_ALLOCATION_SQL = """
WITH cur AS (
  SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
h AS (
  SELECT c.zone_id, CAST(timezone(z.time_zone, c.created_at AT TIME ZONE 'UTC') AS DATE) AS day,
         hour(timezone(z.time_zone, c.created_at AT TIME ZONE 'UTC')) AS hour, count(*) AS served
  FROM cur c JOIN zones z USING (zone_id) WHERE c.state = 'delivered' GROUP BY ALL
),
dd AS (SELECT zone_id, day, sum(served) AS daily, quarter(day) AS season, isodow(day) - 1 AS weekday FROM h GROUP BY zone_id, day),
nd AS (SELECT zone_id, season, weekday, count(*) AS ndays FROM dd WHERE day <= DATE '2025-03-31' AND daily > 0 GROUP BY ALL),
ss AS (
  SELECT h.zone_id, dd.season, dd.weekday, h.hour, sum(h.served / dd.daily) AS s
  FROM h JOIN dd USING (zone_id, day) WHERE h.day <= DATE '2025-03-31' AND dd.daily > 0 GROUP BY ALL
),
p AS (SELECT ss.zone_id, ss.season, ss.weekday, ss.hour, ss.s / nd.ndays AS share FROM ss JOIN nd USING (zone_id, season, weekday)),
tg AS (
  SELECT dd.*, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM dd
  WHERE day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' AND daily > 0
)
SELECT tg.zone_id, tg.day, tg.hour, coalesce(p.share, 0.0) AS share, tg.daily * coalesce(p.share, 0.0) AS predicted,
       coalesce(h.served, 0) AS actual
FROM tg LEFT JOIN p USING (zone_id, season, weekday, hour) LEFT JOIN h USING (zone_id, day, hour)
"""


def _season_group() -> F.Column:
    """1: June to August, 2: September and October, 3: November to February, 4: March to May."""
    month = F.month("day")
    return F.when(month.between(6, 8), 1).when(month.between(9, 10), 2).when(month.between(3, 5), 4).otherwise(3)


def hourly_demand_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much error splitting a daily forecast into hours adds, per zone and month.

    Hourly shares are means over the training days of a season group and weekday;
    demand of the same weekday a week earlier stands in for the daily forecast.
    """
    t = Tables(spark, data_dir)
    lost = with_local(sessions_once(t, ["zone_id", "started_at", "lost_estimate"]), t, "started_at", "_l").select(
        "zone_id", F.to_date("_l").alias("day"), F.hour("_l").alias("hour"), F.coalesce("lost_estimate", F.lit(0.0)).alias("amount")
    )
    served = hourly_served(t).select("zone_id", "day", "hour", F.col("served").cast("double").alias("amount"))
    hourly = served.unionByName(lost).groupBy("zone_id", "day").agg(
        F.sum("amount").alias("daily"), *[F.sum(F.when(F.col("hour") == h, F.col("amount")).otherwise(0.0)).alias(f"_{h}") for h in range(24)]
    ).select("zone_id", "day", "daily", F.array(*[f"_{h}" for h in range(24)]).alias("hours"))
    days = time_lags(hourly, ["zone_id"], day_number("day"), "daily", {"forecast": -7}).where("daily > 0").withColumns(
        {"season": _season_group(), "weekday": F.weekday("day")}
    )
    keys = ["zone_id", "season", "weekday"]
    profile = days.where(F.col("day") <= F.lit(TRAIN_END).cast("date")).groupBy(*keys).agg(
        F.array(*[F.avg(F.col("hours")[h] / F.col("daily")) for h in range(24)]).alias("shares")
    )
    test = days.where(
        F.col("day").between(F.lit(TEST_START).cast("date"), F.lit(TEST_END).cast("date")) & F.col("forecast").isNotNull()
    ).join(profile, keys, "left")
    off = sum(
        F.when(F.col("hours")[h] > 0, F.abs(F.col("forecast") * F.coalesce(F.col("shares")[h], F.lit(0.0)) - F.col("hours")[h])).otherwise(0.0)
        for h in range(24)
    )
    errors = test.groupBy("zone_id", month_id("day").alias("month_id")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(off / F.col("daily")).alias("hourly_wape"),
        F.avg(F.abs(F.col("forecast") - F.col("daily")) / F.col("daily")).alias("daily_ape"),
    )
    return errors.withColumn("error_ratio", F.try_divide("hourly_wape", "daily_ape"))


HOURLY_DEMAND_ERROR_RATIO_SQL = """
WITH cur AS (
  SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
e AS (
  SELECT zone_id, timezone(time_zone, created_at AT TIME ZONE 'UTC') AS l, 1.0 AS amount
  FROM cur JOIN zones USING (zone_id) WHERE state = 'delivered'
  UNION ALL
  SELECT zone_id, timezone(time_zone, started_at AT TIME ZONE 'UTC'), coalesce(lost_estimate, 0.0)
  FROM (SELECT DISTINCT * FROM sessions) JOIN zones USING (zone_id)
),
h AS (SELECT zone_id, CAST(l AS DATE) AS day, hour(l) AS hour, sum(CAST(amount AS DOUBLE)) AS demand FROM e GROUP BY ALL),
d AS (
  SELECT zone_id, day, sum(demand) AS daily, isodow(day) AS weekday,
         CASE WHEN month(day) IN (6, 7, 8) THEN 1 WHEN month(day) IN (9, 10) THEN 2 WHEN month(day) IN (3, 4, 5) THEN 4 ELSE 3 END AS season
  FROM h GROUP BY ALL
),
n AS (SELECT zone_id, season, weekday, count(*) AS n FROM d WHERE daily > 0 AND day <= DATE '2025-03-31' GROUP BY ALL),
p AS (
  SELECT zone_id, season, weekday, hour, sum(demand / daily) / any_value(n) AS share
  FROM h JOIN d USING (zone_id, day) JOIN n USING (zone_id, season, weekday)
  WHERE daily > 0 AND day <= DATE '2025-03-31' GROUP BY ALL
),
t AS (
  SELECT d.*, f.daily AS forecast FROM d JOIN d f ON f.zone_id = d.zone_id AND f.day = d.day - 7
  WHERE d.daily > 0 AND d.day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
),
x AS (
  SELECT t.zone_id, t.day, any_value(t.daily) AS daily, any_value(t.forecast) AS forecast,
         sum(CASE WHEN h.demand > 0 THEN abs(t.forecast * coalesce(p.share, 0) - h.demand) ELSE 0 END) AS off
  FROM t JOIN h USING (zone_id, day) LEFT JOIN p USING (zone_id, season, weekday, hour) GROUP BY ALL
)
SELECT zone_id, CAST(year(day) * 100 + month(day) AS INTEGER) AS month_id, count(*) AS n_days, avg(off / daily) AS hourly_wape,
       avg(abs(forecast - daily) / daily) AS daily_ape,
       CASE WHEN avg(abs(forecast - daily) / daily) <> 0 THEN avg(off / daily) / avg(abs(forecast - daily) / daily) END AS error_ratio
FROM x GROUP BY ALL
"""
