"""Wait-time target curves: the daily zone table of supply ratio and median wait,
per-zone ridge lines with a cross-validated penalty, and a mixed-effects line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.timefn import to_local
from basketry.operators.aggregates import grouped_quantile
from basketry.operators.mixed import fit_random_slopes
from basketry.plans.common import orders_now, sessions_once
from basketry.plans.experiments import parse_supply
from basketry.sources.tables import Tables


def wait_targets_frame(t: Tables) -> DataFrame:
    tz = t.zones.select("zone_id", "time_zone")
    snaps, _ = parse_supply(t.supply_snapshots)
    elig = snaps.join(tz, "zone_id").groupBy("zone_id", F.to_date(to_local("taken_at", "time_zone")).alias("day")).agg(
        F.avg("eligible").alias("eligible")
    )
    orders = orders_now(t, ["zone_id", "created_at"]).join(tz, "zone_id").groupBy(
        "zone_id", F.to_date(to_local("created_at", "time_zone")).alias("day")
    ).agg(F.count(F.lit(1)).alias("orders"))
    sess = sessions_once(t, ["zone_id", "started_at", "wait_minutes"]).join(tz, "zone_id").withColumn(
        "day", F.to_date(to_local("started_at", "time_zone"))
    )
    med = grouped_quantile(sess, ["zone_id", "day"], "wait_minutes", 0.5, "median_wait")
    j = elig.join(orders, ["zone_id", "day"]).join(med, ["zone_id", "day"]).where(
        F.col("eligible").isNotNull() & (F.col("orders") > 0)
    )
    return j.select(
        "zone_id", "day", F.weekday("day").cast("int").alias("weekday"),
        (F.col("eligible") / F.col("orders")).alias("ratio"), "median_wait",
    )


def wait_time_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily zone table of eligible workers per order and median offered wait."""
    return wait_targets_frame(Tables(spark, data_dir))


RIDGE_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
N_FOLDS = 10
MIN_ROWS = 10


def ridge_cv_frame(rows: DataFrame, alphas=RIDGE_ALPHAS, folds: int = N_FOLDS) -> DataFrame:
    """Per-zone ridge line y = a + b x (only b penalized, alpha on a sum of squares).

    Everything comes from sufficient statistics per (zone, fold): fold sums are
    subtracted from zone totals to train, and held-out errors are expanded
    from the same sums.  No zone's rows are ever gathered in one place.
    """
    w = Window.partitionBy("zone_id").orderBy("day")
    r = rows.withColumns(
        {
            "fold": ((F.row_number().over(w) - 1) % folds).cast("int"),
            "_n": F.count(F.lit(1)).over(Window.partitionBy("zone_id")),
            "x": F.col("ratio"),
            "y": F.col("median_wait"),
        }
    ).where(F.col("_n") >= MIN_ROWS)
    sums = [
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    ]
    per_fold = r.groupBy("zone_id", "fold").agg(*sums)
    tot = per_fold.groupBy("zone_id").agg(*[F.sum(c).alias(f"t_{c}") for c in ("n", "sx", "sy", "sxx", "sxy", "syy")])
    j = per_fold.join(tot, "zone_id").withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))

    def fit(n, sx, sy, sxx, sxy, alpha):
        b = (sxy - sx * sy / n) / (sxx - sx * sx / n + alpha)
        a = (sy - b * sx) / n
        return a, b

    tn, tsx, tsy, tsxx, tsxy = (F.col("t_n") - F.col("n"), F.col("t_sx") - F.col("sx"), F.col("t_sy") - F.col("sy"),
                                F.col("t_sxx") - F.col("sxx"), F.col("t_sxy") - F.col("sxy"))
    a, b = fit(tn, tsx, tsy, tsxx, tsxy, F.col("alpha"))
    sse = (F.col("syy") - 2 * a * F.col("sy") - 2 * b * F.col("sxy") + F.col("n") * a * a
           + 2 * a * b * F.col("sx") + b * b * F.col("sxx"))
    cv = j.withColumn("_sse", sse).groupBy("zone_id", "alpha").agg(
        (F.sum("_sse") / F.sum("n")).alias("cv_mse"),
        *[F.first(f"t_{c}").alias(f"t_{c}") for c in ("n", "sx", "sy", "sxx", "sxy")],
    )
    wbest = Window.partitionBy("zone_id").orderBy(F.col("cv_mse"), F.col("alpha"))
    best = cv.withColumn("_r", F.row_number().over(wbest)).where(F.col("_r") == 1)
    a2, b2 = fit(F.col("t_n"), F.col("t_sx"), F.col("t_sy"), F.col("t_sxx"), F.col("t_sxy"), F.col("alpha"))
    return best.select("zone_id", "alpha", a2.alias("intercept"), b2.alias("slope"), "cv_mse")


def ridge_cv_wait_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone ridge line of median wait on supply ratio, penalty chosen by 10-fold CV."""
    return ridge_cv_frame(wait_targets_frame(Tables(spark, data_dir)))


def mixed_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-effects line of median wait on supply ratio, random intercept and slope per zone (REML)."""
    rows = wait_targets_frame(Tables(spark, data_dir))
    return fit_random_slopes(rows, "zone_id", "ratio", "median_wait")


WAIT_TIME_TARGETS_SQL = """
WITH e AS (
  SELECT s.zone_id, CAST(timezone(z.time_zone, s.taken_at AT TIME ZONE 'UTC') AS DATE) AS day,
    avg(CASE WHEN regexp_full_match(metrics->>'$.eligible', '-?[0-9]+') THEN CAST(metrics->>'$.eligible' AS INTEGER) END) AS eligible
  FROM (SELECT DISTINCT * FROM supply_snapshots) s JOIN zones z USING (zone_id)
  WHERE json_valid(metrics) AND json_type(metrics) = 'OBJECT' GROUP BY ALL
),
o AS (
  SELECT c.zone_id, CAST(timezone(z.time_zone, c.created_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS orders
  FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) c
  JOIN zones z USING (zone_id) GROUP BY ALL
),
m AS (
  SELECT s.zone_id, CAST(timezone(z.time_zone, s.started_at AT TIME ZONE 'UTC') AS DATE) AS day, median(wait_minutes) AS median_wait
  FROM (SELECT DISTINCT * FROM sessions) s JOIN zones z USING (zone_id) WHERE wait_minutes IS NOT NULL GROUP BY ALL
)
SELECT e.zone_id, e.day, CAST(isodow(e.day) - 1 AS INTEGER) AS weekday, e.eligible / o.orders AS ratio, m.median_wait
FROM e JOIN o USING (zone_id, day) JOIN m USING (zone_id, day)
WHERE e.eligible IS NOT NULL AND o.orders > 0
"""

RIDGE_CV_WAIT_TARGETS_SQL = f"""
WITH r AS ({WAIT_TIME_TARGETS_SQL}),
f AS (
  SELECT zone_id, ratio AS x, median_wait AS y, (row_number() OVER (PARTITION BY zone_id ORDER BY day) - 1) % 10 AS fold,
         count(*) OVER (PARTITION BY zone_id) AS nz
  FROM r
),
a AS (SELECT unnest([0.001, 0.01, 0.1, 1.0, 10.0, 100.0]) AS alpha),
tr AS (
  SELECT f.zone_id, k.fold, a.alpha,
    (sum(t.x * t.y) - sum(t.x) * sum(t.y) / count(*)) / (sum(t.x * t.x) - sum(t.x) * sum(t.x) / count(*) + a.alpha) AS b,
    avg(t.y) AS my, avg(t.x) AS mx
  FROM (SELECT DISTINCT zone_id FROM f WHERE nz >= 10) f
  CROSS JOIN (SELECT unnest(range(0, 10)) AS fold) k CROSS JOIN a
  JOIN f t ON t.zone_id = f.zone_id AND t.fold <> k.fold
  GROUP BY f.zone_id, k.fold, a.alpha
),
cv AS (
  SELECT tr.zone_id, tr.alpha, sum(power(h.y - (tr.my - tr.b * tr.mx) - tr.b * h.x, 2)) / count(*) AS cv_mse
  FROM tr JOIN f h ON h.zone_id = tr.zone_id AND h.fold = tr.fold GROUP BY tr.zone_id, tr.alpha
),
best AS (SELECT * FROM cv QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY cv_mse, alpha) = 1),
full_fit AS (
  SELECT best.zone_id, best.alpha, best.cv_mse,
    (sum(f.x * f.y) - sum(f.x) * sum(f.y) / count(*)) / (sum(f.x * f.x) - sum(f.x) * sum(f.x) / count(*) + best.alpha) AS slope,
    avg(f.y) AS my, avg(f.x) AS mx
  FROM best JOIN f USING (zone_id) GROUP BY best.zone_id, best.alpha, best.cv_mse
)
SELECT zone_id, alpha, my - slope * mx AS intercept, slope, cv_mse FROM full_fit
"""
