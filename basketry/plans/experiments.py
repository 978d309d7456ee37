"""Weather exposure, supply balance and the two experiment designs (snow zones in
blocks of three, regions in pairs), with their balance check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.mathfn import clip, correlation, seeded_hash
from basketry.functions.tiers import decile_tier
from basketry.functions.timefn import to_local
from basketry.operators.ranking import global_row_number
from basketry.operators.relational import hour_number, latest_per_key, time_lags
from basketry.plans.common import delivered_orders
from basketry.plans.demand import ZONE_DAILY_DEMAND_SQL, region_lost_demand_frame, zone_daily_demand_frame
from basketry.plans.dimensions import customer_zones_frame
from basketry.plans.orders import ZONE_LATE_RATES_SQL, zone_late_rates_frame, zone_size_frame
from basketry.sources.tables import Tables

WET_RATE = 0.01


def latest_weather_frame(t: Tables) -> DataFrame:
    return latest_per_key(t.weather_readings, ["zone_id", "starts_at", "precipitation_type"], "updated_at").select(
        "zone_id", "starts_at", "precipitation_type", "rate", "updated_at"
    )


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final version of each precipitation forecast slot."""
    return latest_weather_frame(Tables(spark, data_dir))


def weather_nth_version(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n-th newest version (n = 3) of each rain forecast slot; fewer versions give no row."""
    w = Tables(spark, data_dir).weather_readings.where(F.col("precipitation_type") == "rain")
    return latest_per_key(w, ["zone_id", "starts_at"], "updated_at", n=n).select(
        "zone_id", "starts_at", "rate", "updated_at"
    )


def exposure_days_frame(t: Tables) -> DataFrame:
    w = latest_weather_frame(t).join(t.zones.select("zone_id", "time_zone"), "zone_id")
    w = w.withColumn("day", F.to_date(to_local("starts_at", "time_zone")))
    agg = w.groupBy("zone_id", "day", "precipitation_type").agg(
        F.coalesce(F.sum("rate"), F.lit(0.0)).alias("amount"),
        F.count(F.when(F.col("rate") >= WET_RATE, 1)).alias("n_wet"),
    )
    return agg.withColumn("exposed", F.col("n_wet") >= 1)


def weather_exposure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation amount and wet-reading count per zone and type, final versions only."""
    return exposure_days_frame(Tables(spark, data_dir))


def exposure_delta_frame(t: Tables, kind: str = "snow") -> DataFrame:
    late = zone_late_rates_frame(t).select("zone_id", "day", "late_pct")
    snow = exposure_days_frame(t).where(F.col("precipitation_type") == kind).select("zone_id", "day", "exposed")
    j = late.join(snow, ["zone_id", "day"], "left").withColumns(
        {"exposed": F.coalesce("exposed", F.lit(False)), "weekday": F.weekday("day")}
    )
    w = Window.partitionBy("zone_id", "weekday")
    j = j.withColumn("base", F.avg(F.when(~F.col("exposed"), F.col("late_pct"))).over(w))
    return j.where("exposed").select("zone_id", "day", "late_pct", "base", (F.col("late_pct") - F.col("base")).alias("delta"))


def exposure_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share on snow days minus the zone's mean on unexposed days of the same weekday."""
    return exposure_delta_frame(Tables(spark, data_dir))


def sign_consistency_frame(t: Tables) -> DataFrame:
    d = exposure_delta_frame(t).where(F.col("delta").isNotNull())
    agg = d.groupBy("zone_id").agg(
        F.count(F.when(F.col("delta") > 0, 1)).alias("n_pos"), F.count(F.when(F.col("delta") < 0, 1)).alias("n_neg")
    )
    cls = F.when((F.col("n_pos") > 0) & (F.col("n_neg") == 0), 1).when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), 2).otherwise(3)
    return agg.withColumn("sign_class", cls.cast("int"))


def sign_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class 1 when snow only raises lateness, 2 when mixed, 3 otherwise."""
    return sign_consistency_frame(Tables(spark, data_dir))


def block_assign(
    units: DataFrame, key: str, sort_cols: list, block_size: int, n_control: int,
    seed: int, first_arm: str, other_arm: str, leftover_arm: str, block_col: str = "block_id",
) -> DataFrame:
    """Sort units, cut consecutive blocks of ``block_size``, and in each full block give
    ``first_arm`` to the ``n_control`` units with the smallest md5('seed-key'); a final
    incomplete block gets ``leftover_arm``.  The sort runs as a parallel global rank."""
    ranked = global_row_number(units, [*sort_cols, key], [], out="_r", size_out="_n")
    ranked = ranked.withColumn(block_col, (F.floor((F.col("_r") - 1) / block_size) + 1).cast("int"))
    full_blocks = F.floor(F.col("_n") / block_size)
    w = Window.partitionBy(block_col).orderBy(seeded_hash(seed, key), key)
    ranked = ranked.withColumn("_pos", F.row_number().over(w))
    arm = (
        F.when(F.col(block_col) > full_blocks, F.lit(leftover_arm))
        .when(F.col("_pos") <= n_control, F.lit(first_arm))
        .otherwise(F.lit(other_arm))
    )
    return ranked.withColumn("arm", arm).drop("_r", "_n", "_pos")


def _late_means(t: Tables) -> DataFrame:
    return zone_late_rates_frame(t).groupBy("zone_id").agg(F.avg("late_pct").alias("mean_late"))


def snow_units(t: Tables) -> DataFrame:
    zones = customer_zones_frame(t).select("zone_id")
    units = zones.join(sign_consistency_frame(t).select("zone_id", "sign_class"), "zone_id").join(
        zone_size_frame(t).select("zone_id", "size", "tier"), "zone_id"
    ).join(_late_means(t), "zone_id", "left")
    return decile_tier(units, "mean_late", "late_tier")


def snow_assignment(t: Tables, seed: int = 42) -> DataFrame:
    units = snow_units(t)
    return block_assign(units, "zone_id", ["sign_class", "tier", "late_tier"], 3, 1, seed, "control", "treatment", "treatment")


def snow_zone_randomization(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Snow experiment design: stratify customer zones, assign arms in blocks of three."""
    return snow_assignment(Tables(spark, data_dir), seed).select("zone_id", "block_id", "arm")


def write_snow_assignment(spark: SparkSession, data_dir: str, out_path: str, seed: int = 42) -> None:
    """Write the assignment table together with the seed used."""
    a = snow_assignment(Tables(spark, data_dir), seed).select("zone_id", "block_id", "arm")
    a.withColumn("seed", F.lit(seed)).write.mode("overwrite").parquet(out_path)


def arm_balance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Count, mean and spread of pre-period lateness and size per arm of the snow design."""
    a = snow_assignment(Tables(spark, data_dir), seed)
    return a.groupBy("arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mean_late").alias("late_mean"),
        F.stddev_samp("mean_late").alias("late_std"),
        F.avg("size").alias("size_mean"),
    )


def _json_object(text: str) -> Column:
    """The column's JSON object as a variant; null unless the whole text is one well-formed object.

    The parser stops after the first value, so text behind it goes unseen.  Set
    inside a list and inside an object, that text breaks one of the two.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}")))
    alone = F.try_variant_get(in_list, "$[1]", "variant").isNull()
    document = F.try_variant_get(in_object, "$.document", "variant")
    return F.when(in_list.isNotNull() & alone & F.schema_of_variant(document).startswith("OBJECT"), document)


def parse_supply(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed supply columns from the JSON documents; unreadable documents go to quarantine.

    A document is readable when it is one well-formed JSON object that names no
    key twice.  Integer keys accept digit strings; a missing key, a value of the
    wrong kind or an integer out of range is null in that column only.
    """
    parsed = snapshots.dropDuplicates().withColumn("_document", _json_object("metrics"))
    bad = parsed.where(F.col("_document").isNull()).select(
        "zone_id", "taken_at", "metrics", F.lit("unreadable metrics document").alias("reason")
    )

    def value(key, *kinds):
        found = F.try_variant_get("_document", f"$.{key}", "variant")
        return F.when(F.schema_of_variant(found).isin(*kinds), F.try_variant_get("_document", f"$.{key}", "string"))

    def int_key(key):
        digits = value(key, "BIGINT", "STRING")
        return F.when(digits.rlike(r"^-?[0-9]+\z"), digits.try_cast("int"))

    out = parsed.where(F.col("_document").isNotNull()).select(
        "zone_id",
        "taken_at",
        (value("capacity_flag", "BOOLEAN") == "true").alias("capacity_flag"),
        int_key("eligible").alias("eligible"),
        int_key("working").alias("working"),
        int_key("busy").alias("busy"),
        value("state", "STRING").alias("state"),
    )
    return out, bad


def ingest_supply_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed supply snapshots: capacity flag, eligible, working and busy workers, state."""
    out, _ = parse_supply(Tables(spark, data_dir).supply_snapshots)
    return out


def write_supply_snapshots(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    out, bad = parse_supply(Tables(spark, data_dir).supply_snapshots)
    out.write.mode("overwrite").parquet(f"{out_dir}/supply_typed")
    bad.write.mode("overwrite").parquet(f"{out_dir}/supply_quarantine")


SUPPLY_SINCE = "2025-06-17"
VOLUME_DAYS = ("2025-06-24", "2025-06-30")


def region_supply_frame(t: Tables) -> DataFrame:
    snaps, _ = parse_supply(t.supply_snapshots)
    code = F.when(F.col("state") == "oversupplied", 1).when(F.col("state") == "balanced", 0).otherwise(-1)
    score = (
        snaps.where(F.col("taken_at") >= F.lit(SUPPLY_SINCE).cast("timestamp_ntz"))
        .groupBy("zone_id")
        .agg(F.avg(code).alias("supply_score"))
    )
    lo, hi = VOLUME_DAYS
    n7 = (
        delivered_orders(t, ["zone_id", "created_at"])
        .where(F.to_date("created_at").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n7"))
    )
    z = score.join(t.zones.select("zone_id", "region_id"), "zone_id").join(n7, "zone_id", "left")
    z = z.withColumn("n7", F.coalesce("n7", F.lit(0)))
    w = Window.partitionBy("region_id")
    z = z.withColumn("_w", F.col("n7") / (F.sum("n7").over(w) + 0.001))
    return z.groupBy("region_id").agg(
        F.sum("n7").cast("long").alias("region_n7"),
        F.sum(F.col("supply_score") * F.col("_w")).alias("wt_supply_score"),
        F.sum("_w").alias("wt_sum"),
    )


def region_supply_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region supply balance: zone states coded 1/0/-1, averaged, weighted by recent order volume."""
    return region_supply_frame(Tables(spark, data_dir))


RAIN_DAYS = ("2024-06-03", "2024-06-30")


def region_assignment(t: Tables, seed: int = 42) -> DataFrame:
    sup = region_supply_frame(t)
    ld = region_lost_demand_frame(t).select("region_id", "ratio")
    lo, hi = RAIN_DAYS
    rain = (
        exposure_days_frame(t)
        .where((F.col("precipitation_type") == "rain") & F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .join(t.zones.select("zone_id", "region_id"), "zone_id")
        .groupBy("region_id")
        .agg(F.sum("amount").alias("rain"))
    )
    units = sup.join(ld, "region_id").join(rain, "region_id", "left").withColumn("rain", F.coalesce("rain", F.lit(0.0)))
    units = decile_tier(units, "rain", "rain_tier")
    units = decile_tier(units, "region_n7", "size_tier")
    units = decile_tier(units, "ratio", "ld_tier")
    units = units.withColumn("_neg_score", -F.col("wt_supply_score"))
    return block_assign(
        units, "region_id", ["rain_tier", "size_tier", "ld_tier", "_neg_score"], 2, 1, seed,
        "treatment", "control", "control", block_col="pair_id",
    )


def region_randomization(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Region experiment design: tier regions by rain, size and lost demand, assign pairs 1:1."""
    return region_assignment(Tables(spark, data_dir), seed).select("region_id", "pair_id", "arm")


LATEST_WEATHER_SQL = """
SELECT zone_id, starts_at, precipitation_type, rate, updated_at FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY zone_id, starts_at, precipitation_type ORDER BY updated_at DESC) = 1
"""

WEATHER_NTH_VERSION_SQL = """
SELECT zone_id, starts_at, rate, updated_at FROM weather_readings WHERE precipitation_type = 'rain'
QUALIFY row_number() OVER (PARTITION BY zone_id, starts_at ORDER BY updated_at DESC) = 3
"""

WEATHER_EXPOSURE_DAYS_SQL = f"""
WITH l AS ({LATEST_WEATHER_SQL})
SELECT l.zone_id, CAST(timezone(z.time_zone, l.starts_at AT TIME ZONE 'UTC') AS DATE) AS day, l.precipitation_type,
       coalesce(sum(l.rate), 0.0) AS amount, count(*) FILTER (WHERE l.rate >= 0.01) AS n_wet,
       count(*) FILTER (WHERE l.rate >= 0.01) >= 1 AS exposed
FROM l JOIN zones z USING (zone_id) GROUP BY ALL
"""

ZONE_LATE_RATES_CTE = """
lr AS (
  SELECT c.zone_id, CAST(timezone(z.time_zone, c.window_ends_at AT TIME ZONE 'UTC') AS DATE) AS day,
         count(*) FILTER (WHERE c.delivered_at > c.window_ends_at) / count(*) AS late_pct
  FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) c
  JOIN zones z USING (zone_id)
  WHERE lower(trim(c.order_type)) = 'delivery' AND c.state = 'delivered' GROUP BY ALL
)"""

EXPOSURE_DELTA_SQL = f"""
WITH {ZONE_LATE_RATES_CTE},
e AS ({WEATHER_EXPOSURE_DAYS_SQL}),
j AS (
  SELECT lr.*, coalesce(e.exposed, false) AS exposed, isodow(lr.day) AS wd
  FROM lr LEFT JOIN e ON e.zone_id = lr.zone_id AND e.day = lr.day AND e.precipitation_type = 'snow'
),
b AS (SELECT *, avg(CASE WHEN NOT exposed THEN late_pct END) OVER (PARTITION BY zone_id, wd) AS base FROM j)
SELECT zone_id, day, late_pct, base, late_pct - base AS delta FROM b WHERE exposed
"""

SIGN_CONSISTENCY_SQL = f"""
WITH d AS ({EXPOSURE_DELTA_SQL})
SELECT zone_id, count(*) FILTER (WHERE delta > 0) AS n_pos, count(*) FILTER (WHERE delta < 0) AS n_neg,
       CAST(CASE WHEN count(*) FILTER (WHERE delta > 0) > 0 AND count(*) FILTER (WHERE delta < 0) = 0 THEN 1
                 WHEN count(*) FILTER (WHERE delta > 0) > 0 AND count(*) FILTER (WHERE delta < 0) > 0 THEN 2 ELSE 3 END AS INTEGER) AS sign_class
FROM d WHERE delta IS NOT NULL GROUP BY zone_id
"""

INGEST_SUPPLY_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM supply_snapshots),
v AS (SELECT * FROM s WHERE json_valid(metrics) AND json_type(metrics) = 'OBJECT')
SELECT zone_id, taken_at,
  CASE WHEN json_type(metrics, '$.capacity_flag') = 'BOOLEAN' THEN CAST(metrics->>'$.capacity_flag' AS BOOLEAN) END AS capacity_flag,
  CASE WHEN regexp_full_match(metrics->>'$.eligible', '-?[0-9]+') THEN CAST(metrics->>'$.eligible' AS INTEGER) END AS eligible,
  CASE WHEN regexp_full_match(metrics->>'$.working', '-?[0-9]+') THEN CAST(metrics->>'$.working' AS INTEGER) END AS working,
  CASE WHEN regexp_full_match(metrics->>'$.busy', '-?[0-9]+') THEN CAST(metrics->>'$.busy' AS INTEGER) END AS busy,
  CASE WHEN json_type(metrics, '$.state') = 'VARCHAR' THEN metrics->>'$.state' END AS state
FROM v
"""

REGION_SUPPLY_SCORE_SQL = f"""
WITH p AS ({INGEST_SUPPLY_SNAPSHOTS_SQL}),
sc AS (
  SELECT zone_id, avg(CASE WHEN state = 'oversupplied' THEN 1 WHEN state = 'balanced' THEN 0 ELSE -1 END) AS supply_score
  FROM p WHERE taken_at >= TIMESTAMP '2025-06-17' GROUP BY zone_id
),
n AS (
  SELECT zone_id, count(*) AS n7
  FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)
  WHERE state = 'delivered' AND CAST(created_at AS DATE) BETWEEN DATE '2025-06-24' AND DATE '2025-06-30' GROUP BY zone_id
),
j AS (
  SELECT z.region_id, sc.supply_score, coalesce(n.n7, 0) AS n7 FROM sc JOIN zones z USING (zone_id) LEFT JOIN n USING (zone_id)
),
w AS (SELECT *, n7 / (sum(n7) OVER (PARTITION BY region_id) + 0.001) AS wt FROM j)
SELECT region_id, CAST(sum(n7) AS BIGINT) AS region_n7, sum(supply_score * wt) AS wt_supply_score, sum(wt) AS wt_sum
FROM w GROUP BY region_id
"""

_DECILES = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"


def _tier_sql(col: str, src: str, out: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE CAST(1 + len(list_filter("
        f"(SELECT quantile_cont({col}, {_DECILES}) FROM {src} WHERE {col} IS NOT NULL), lambda q: q < {col})) AS INTEGER) END AS {out}"
    )


def _snow_assignment_sql() -> str:
    from basketry.plans.dimensions import CUSTOMER_ZONES_SQL
    from basketry.plans.orders import ZONE_SIZE_TIERS_SQL

    return f"""
WITH {ZONE_LATE_RATES_CTE},
sc AS ({SIGN_CONSISTENCY_SQL}),
st AS ({ZONE_SIZE_TIERS_SQL}),
cz AS ({CUSTOMER_ZONES_SQL}),
ml AS (SELECT zone_id, avg(late_pct) AS mean_late FROM lr GROUP BY zone_id),
u AS (
  SELECT cz.zone_id, sc.sign_class, st.tier, st.size, ml.mean_late
  FROM cz JOIN sc USING (zone_id) JOIN st USING (zone_id) LEFT JOIN ml USING (zone_id)
),
u2 AS (SELECT *, {_tier_sql('mean_late', 'u', 'late_tier')} FROM u),
r AS (
  SELECT *, row_number() OVER (ORDER BY sign_class NULLS FIRST, tier NULLS FIRST, late_tier NULLS FIRST, zone_id) AS rk,
         count(*) OVER () AS n
  FROM u2
),
b AS (SELECT *, CAST((rk - 1) // 3 + 1 AS INTEGER) AS block_id FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY md5('42-' || CAST(zone_id AS VARCHAR)), zone_id) AS pos FROM b)
SELECT zone_id, block_id,
       CASE WHEN block_id > n // 3 THEN 'treatment' WHEN pos <= 1 THEN 'control' ELSE 'treatment' END AS arm,
       mean_late, size
FROM p
"""


SNOW_ZONE_RANDOMIZATION_SQL = f"SELECT zone_id, block_id, arm FROM ({_snow_assignment_sql()})"

ARM_BALANCE_SQL = f"""
SELECT arm, count(*) AS n, avg(mean_late) AS late_mean, stddev_samp(mean_late) AS late_std, avg(size) AS size_mean
FROM ({_snow_assignment_sql()}) GROUP BY arm
"""


def _region_assignment_sql() -> str:
    from basketry.plans.demand import REGION_LOST_DEMAND_RATIO_SQL

    return f"""
WITH sup AS ({REGION_SUPPLY_SCORE_SQL}),
ld AS ({REGION_LOST_DEMAND_RATIO_SQL}),
ex AS ({WEATHER_EXPOSURE_DAYS_SQL}),
rain AS (
  SELECT z.region_id, sum(ex.amount) AS rain FROM ex JOIN zones z USING (zone_id)
  WHERE ex.precipitation_type = 'rain' AND ex.day BETWEEN DATE '2024-06-03' AND DATE '2024-06-30' GROUP BY z.region_id
),
u AS (
  SELECT sup.region_id, sup.region_n7, sup.wt_supply_score, ld.ratio, coalesce(rain.rain, 0.0) AS rain
  FROM sup JOIN ld USING (region_id) LEFT JOIN rain USING (region_id)
),
u2 AS (SELECT *, {_tier_sql('rain', 'u', 'rain_tier')}, {_tier_sql('region_n7', 'u', 'size_tier')}, {_tier_sql('ratio', 'u', 'ld_tier')} FROM u),
r AS (
  SELECT *, row_number() OVER (ORDER BY rain_tier NULLS FIRST, size_tier NULLS FIRST, ld_tier NULLS FIRST,
                                        wt_supply_score DESC NULLS LAST, region_id) AS rk,
         count(*) OVER () AS n
  FROM u2
),
b AS (SELECT *, CAST((rk - 1) // 2 + 1 AS INTEGER) AS pair_id FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY md5('42-' || CAST(region_id AS VARCHAR)), region_id) AS pos FROM b)
SELECT region_id, pair_id, CASE WHEN pair_id > n // 2 THEN 'control' WHEN pos <= 1 THEN 'treatment' ELSE 'control' END AS arm
FROM p
"""


REGION_RANDOMIZATION_SQL = _region_assignment_sql()


POWER_DAYS = ("2025-05-04", "2025-06-28")


def region_arm_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each experiment arm's daily lost-demand ratio over eight weeks."""
    t = Tables(spark, data_dir)
    arms = region_assignment(t).select("region_id", "arm").join(t.zones.select("zone_id", "region_id"), "region_id")
    first, last = (F.lit(d).cast("date") for d in POWER_DAYS)
    daily = zone_daily_demand_frame(t).where(F.col("day").between(first, last)).join(arms, "zone_id").groupBy("arm", "day").agg(
        F.coalesce(F.try_divide(F.sum("lost"), F.sum("demand")), F.lit(1.0)).alias("_ratio")
    )
    return daily.groupBy("arm").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("_ratio").alias("mean_ratio"), F.stddev_samp("_ratio").alias("std_ratio")
    )


REGION_ARM_LOST_DEMAND_SQL = f"""
WITH a AS ({REGION_RANDOMIZATION_SQL}),
d AS (
  SELECT arm, day, CASE WHEN sum(demand) = 0 THEN 1.0 ELSE sum(lost) / sum(demand) END AS ratio
  FROM ({ZONE_DAILY_DEMAND_SQL}) JOIN zones USING (zone_id) JOIN a USING (region_id)
  WHERE day BETWEEN DATE '{POWER_DAYS[0]}' AND DATE '{POWER_DAYS[1]}' GROUP BY ALL
)
SELECT arm, count(*) AS n_days, avg(ratio) AS mean_ratio, stddev_samp(ratio) AS std_ratio FROM d GROUP BY arm
"""


def supply_week_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each zone's hourly availability and eligible workers with the same hour a week earlier."""
    t = Tables(spark, data_dir)
    snapshots, _ = parse_supply(t.supply_snapshots)
    hour = F.date_trunc("hour", to_local("taken_at", "time_zone"))
    hourly = snapshots.join(t.zones.select("zone_id", "time_zone"), "zone_id").groupBy("zone_id", hour.alias("hour")).agg(
        F.avg(F.col("capacity_flag").cast("double")).alias("availability"), F.avg("eligible").alias("eligible")
    )
    series = hourly.unpivot(["zone_id", "hour"], ["availability", "eligible"], "measure", "value").where("value is not null")
    pairs = time_lags(series, ["zone_id", "measure"], hour_number("hour"), "value", {"earlier": -7 * 24}).where("earlier is not null")
    return pairs.groupBy("zone_id", "measure").agg(
        F.count(F.lit(1)).alias("n"), correlation(F.col("value"), F.col("earlier")).alias("correlation")
    )


SUPPLY_WEEK_LAG_CORRELATION_SQL = f"""
WITH h AS (
  SELECT zone_id, date_trunc('hour', timezone(time_zone, taken_at AT TIME ZONE 'UTC')) AS hour,
         avg(CAST(capacity_flag AS DOUBLE)) AS availability, avg(eligible) AS eligible
  FROM ({INGEST_SUPPLY_SNAPSHOTS_SQL}) JOIN zones USING (zone_id) GROUP BY ALL
),
s AS (UNPIVOT h ON availability, eligible INTO NAME measure VALUE value)
SELECT a.zone_id, a.measure, count(*) AS n,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM s a JOIN s b ON b.zone_id = a.zone_id AND b.measure = a.measure AND b.hour = a.hour - INTERVAL 7 DAY
GROUP BY ALL
"""


MIN_SNOW_DEMAND = 20
# Measure and the range that its deltas are kept within.
SNOW_MEASURES = {"lost_ratio": (-0.1, 0.3), "late_pct": (-0.25, 0.45)}


def snow_deltas(t: Tables) -> DataFrame:
    """``measure, zone_id, delta``: each snow day against the zone's days without snow on the same weekday."""
    demand = zone_daily_demand_frame(t)
    snow = exposure_days_frame(t).where("precipitation_type = 'snow' and exposed").select("zone_id", "day", F.lit(True).alias("snow"))
    late = zone_late_rates_frame(t).select("zone_id", "day", "late_pct")
    days = (
        demand.join(late, ["zone_id", "day"], "left").join(snow, ["zone_id", "day"], "left")
        .withColumn("snow", F.coalesce("snow", F.lit(False)))
        .withColumn("lost_ratio", F.when(F.col("demand") != 0, F.col("lost") / F.col("demand")))
    )
    weekday = Window.partitionBy("zone_id", F.weekday("day"))
    deltas = []
    for name, (low, high) in SNOW_MEASURES.items():
        usual = F.avg(F.when(~F.col("snow"), F.col(name))).over(weekday)
        deltas.append(F.struct(F.lit(name).alias("measure"), clip(F.round(F.col(name) - usual, 9), low, high).alias("delta")))
    return (
        days.select("zone_id", "snow", "demand", F.array(*deltas).alias("deltas"))
        .where(F.col("snow") & (F.col("demand") >= MIN_SNOW_DEMAND))
        .select("zone_id", F.inline("deltas")).where("delta is not null")
    )


def snow_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of the rise of lost demand and lateness on snow days, per subset of zone-days."""
    zone = Window.partitionBy("measure", "zone_id")
    deltas = snow_deltas(Tables(spark, data_dir)).withColumns(
        {"highest": F.max("delta").over(zone), "lowest": F.min("delta").over(zone)}
    )
    subsets = F.array_compact(F.array(
        F.lit("all"), F.when((F.col("highest") > 0) & (F.col("lowest") >= 0), "positive_zones"),
        F.when(F.col("delta") > 0, "positive_days"),
    ))
    return deltas.select("measure", F.explode(subsets).alias("subset"), "delta").groupBy("measure", "subset").agg(
        F.count("*").alias("n"), F.avg("delta").alias("mean_delta"), F.stddev_samp("delta").alias("std_delta")
    )


def _snow_effect_sql() -> str:
    bounds = " ".join(f"WHEN '{m}' THEN least({high}, greatest({low}, d))" for m, (low, high) in SNOW_MEASURES.items())
    return f"""
WITH dem AS ({ZONE_DAILY_DEMAND_SQL}), late AS ({ZONE_LATE_RATES_SQL}), wet AS ({WEATHER_EXPOSURE_DAYS_SQL}),
j AS (
  SELECT dem.zone_id, dem.day, demand, CASE WHEN demand <> 0 THEN lost / demand END AS lost_ratio, late_pct,
         coalesce(wet.exposed, FALSE) AS snow
  FROM dem LEFT JOIN late USING (zone_id, day)
  LEFT JOIN wet ON wet.zone_id = dem.zone_id AND wet.day = dem.day AND wet.precipitation_type = 'snow'
),
m AS (
  SELECT zone_id, day, demand, snow, 'lost_ratio' AS measure, lost_ratio AS v FROM j
  UNION ALL SELECT zone_id, day, demand, snow, 'late_pct', late_pct FROM j
),
d AS (
  SELECT *, round(v - avg(v) FILTER (WHERE NOT snow) OVER (PARTITION BY measure, zone_id, isodow(day)), 9) AS d FROM m
),
k AS (SELECT zone_id, measure, CASE measure {bounds} END AS delta FROM d WHERE snow AND demand >= {MIN_SNOW_DEMAND} AND d IS NOT NULL),
z AS (SELECT *, max(delta) OVER w AS hi, min(delta) OVER w AS lo FROM k WINDOW w AS (PARTITION BY measure, zone_id)),
s AS (
  SELECT measure, 'all' AS subset, delta FROM z
  UNION ALL SELECT measure, 'positive_zones', delta FROM z WHERE hi > 0 AND lo >= 0
  UNION ALL SELECT measure, 'positive_days', delta FROM z WHERE delta > 0
)
SELECT measure, subset, count(*) AS n, avg(delta) AS mean_delta, stddev_samp(delta) AS std_delta FROM s GROUP BY ALL
"""


SNOW_EFFECT_SIZE_SQL = _snow_effect_sql()
