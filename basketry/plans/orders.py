"""Order-export jobs: ingest, merge late arrivals, baskets, profiles, trips, order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.tiers import decile_tier
from basketry.functions.timefn import closing_hour, seconds_between, to_local
from basketry.operators.aggregates import column_profile
from basketry.operators.relational import current_orders, date_spine, latest_per_key
from basketry.plans.common import (
    END_OF_DATA,
    delivered_orders,
    order_units,
    orders_now,
    with_local,
)
from basketry.sources.tables import TABLE_COLUMNS, Tables, require_columns

ORDER_TYPES = ("delivery", "pickup")
ORDER_STATES = ("delivered", "canceled", "failed", "in_progress")

CURRENT_ORDER_COLUMNS = (
    "order_id", "zone_id", "store_id", "user_id", "worker_id", "order_type", "state",
    "created_at", "window_ends_at", "delivered_at", "n_lines", "ingested_at",
)


def clean_current_orders(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newest arrival per order, cleaned type; returns (good rows, quarantined rows with reason)."""
    require_columns(deliveries, TABLE_COLUMNS["deliveries"], "deliveries")
    cur = current_orders(deliveries).withColumns(
        {
            "order_type": F.lower(F.trim("order_type")),
            "n_lines": F.coalesce(F.size("lines"), F.lit(0)).cast("int"),
        }
    )
    reason = (
        F.when(~F.col("order_type").isin(*ORDER_TYPES), F.lit("unknown order_type"))
        .when(~F.col("state").isin(*ORDER_STATES), F.lit("unknown state"))
        .when(F.col("window_ends_at") < F.col("created_at"), F.lit("window ends before creation"))
    )
    tagged = cur.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(*CURRENT_ORDER_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order table: one row per order, newest arrival wins, bad rows set aside."""
    good, _ = clean_current_orders(Tables(spark, data_dir).deliveries)
    return good


def write_current_orders(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the current order table partitioned by created date, and its quarantine.

    Both writes overwrite their folders with a result that depends only on the
    input, so a rerun, or a restart after a stop, leaves the same table.
    """
    good, bad = clean_current_orders(Tables(spark, data_dir).deliveries)
    (
        good.withColumn("created_date", F.to_date("created_at"))
        .write.mode("overwrite")
        .partitionBy("created_date")
        .parquet(f"{out_dir}/current_orders")
    )
    bad.drop("lines").write.mode("overwrite").parquet(f"{out_dir}/quarantine_orders")


MERGE_CUTOFF = "2025-01-01"


def merge_order_updates_frames(deliveries: DataFrame, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Target = current orders from arrivals before ``cutoff``; updates = later arrivals.

    Per order the newest update replaces the target row when it is newer and is
    inserted when the order is absent.  The result equals current orders over
    all rows at once, and merging the same updates again changes nothing.
    """
    cols = ["order_id", "state", "delivered_at", "ingested_at"]
    d = deliveries.select(*cols)
    before = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    target = latest_per_key(d.where(before), ["order_id"], "ingested_at")
    updates = latest_per_key(d.where(~before), ["order_id"], "ingested_at")
    return merge_current(target, updates)


def merge_current(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert newest-wins: one row per order_id, the greater ingested_at kept."""
    return latest_per_key(target.unionByName(updates.select(*target.columns)), ["order_id"], "ingested_at")


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_order_updates_frames(Tables(spark, data_dir).deliveries)


def write_version(df: DataFrame, base_path: str, version: str) -> str:
    """Write ``df`` as version ``version`` of a table; rewriting a version is idempotent."""
    path = f"{base_path}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current order: distinct items and departments, units and pick duration.

    Computed row by row with array functions on ``lines``, before the current row is
    picked, so the one shuffle carries numbers and no lists.
    """
    items = F.filter(F.transform("lines", lambda x: x["item_id"]), lambda v: v.isNotNull())
    depts = F.filter(F.transform("lines", lambda x: x["department"]), lambda v: v.isNotNull())
    baskets = Tables(spark, data_dir).deliveries.select(
        "order_id",
        "ingested_at",
        "store_id",
        F.coalesce(F.size(F.array_distinct(items)), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.size(F.array_distinct(depts)), F.lit(0)).cast("long").alias("n_departments"),
        F.coalesce(order_units("lines"), F.lit(0.0)).alias("units"),
        seconds_between("pick_started_at", "pick_ended_at").cast("long").alias("pick_seconds"),
    )
    return current_orders(baskets).drop("ingested_at")


def deliveries_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and distinct counts per column of the raw export, plus duplicate rows."""
    d = Tables(spark, data_dir).deliveries
    cols = [c for c in d.columns if c != "lines"]
    return column_profile(d, cols)


def delivery_closing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local hour each delivered order closes in; hh:00:00 belongs to the hour before."""
    t = Tables(spark, data_dir)
    cur = orders_now(t, ["zone_id", "delivered_at"]).where(F.col("delivered_at").isNotNull())
    local = with_local(cur, t, "delivered_at", "delivered_local")
    return local.select(
        "order_id", "zone_id", "delivered_local", closing_hour("delivered_local").alias("closing_hour")
    )


def department_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments found in 2024 order lines but not 2025, or the reverse (text compared exactly)."""
    t = Tables(spark, data_dir)
    cur = orders_now(t, ["created_at", "lines"])
    dept_years = (
        cur.select(F.year("created_at").alias("year"), F.explode("lines").alias("l"))
        .select("year", F.col("l.department").alias("department"))
        .where(F.col("department").isNotNull() & F.col("year").isin(2024, 2025))
        .distinct()
    )
    per = dept_years.groupBy("department").agg(
        F.max((F.col("year") == 2024).cast("int")).alias("y24"),
        F.max((F.col("year") == 2025).cast("int")).alias("y25"),
    )
    side = F.when((F.col("y24") == 1) & (F.col("y25") == 0), F.lit("only_2024")).when(
        (F.col("y25") == 1) & (F.col("y24") == 0), F.lit("only_2025")
    )
    return per.select("department", side.alias("side")).where(F.col("side").isNotNull())


def _cell(c: str):
    """0.01-degree cell: scale first, then round half to even."""
    return F.bround(F.col(c) * 100, 0).cast("int")


def trip_geo_frame(t: Tables) -> DataFrame:
    cur = delivered_orders(t, ["store_id", "dropoff_lat", "dropoff_lon"]).where(
        F.col("dropoff_lat").isNotNull()
        & F.col("dropoff_lon").isNotNull()
        & ~((F.col("dropoff_lat") == 0) & (F.col("dropoff_lon") == 0))
    )
    stores = t.stores.select("store_id", "lat", "lon")
    j = cur.join(stores, "store_id", "inner")
    return j.select(
        "order_id",
        "store_id",
        F.abs(F.col("dropoff_lat") - F.col("lat")).alias("d_lat"),
        F.abs(F.col("dropoff_lon") - F.col("lon")).alias("d_lon"),
        _cell("lat").alias("store_cell_lat"),
        _cell("lon").alias("store_cell_lon"),
        _cell("dropoff_lat").alias("drop_cell_lat"),
        _cell("dropoff_lon").alias("drop_cell_lon"),
        "lat", "lon", "dropoff_lat", "dropoff_lon",
    )


def trip_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree deltas store to drop-off and 0.01-degree cells (scale, then round half to even)."""
    return trip_geo_frame(Tables(spark, data_dir)).select(
        "order_id", "d_lat", "d_lon", "store_cell_lat", "store_cell_lon", "drop_cell_lat", "drop_cell_lon"
    )


def rfm_frame(t: Tables, end: str = END_OF_DATA) -> DataFrame:
    """Repeat frequency, recency, age (days) and mean later basket units per customer."""
    cur = delivered_orders(t, ["user_id", "created_at", "lines"]).select(
        "user_id", F.to_date("created_at").alias("day"), order_units("lines").alias("units")
    )
    w = Window.partitionBy("user_id")
    cur = cur.withColumn("first_day", F.min("day").over(w))
    per = cur.groupBy("user_id").agg(
        (F.count_distinct("day") - 1).cast("double").alias("frequency"),
        F.datediff(F.max("day"), F.min("first_day")).cast("double").alias("recency"),
        F.datediff(F.lit(end).cast("date"), F.min("first_day")).cast("double").alias("T"),
        F.avg(F.when(F.col("day") > F.col("first_day"), F.col("units"))).alias("_later"),
    )
    return per.select(
        "user_id", "frequency", "recency", "T",
        F.when(F.col("frequency") == 0, F.lit(0.0)).otherwise(F.col("_later")).alias("money"),
    )


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer frequency, recency, age and mean basket units: the customer-value model input."""
    return rfm_frame(Tables(spark, data_dir))


def daily_store_orders(t: Tables) -> DataFrame:
    """Delivered current orders per store and local date of creation (store's zone clock)."""
    cur = delivered_orders(t, ["store_id", "created_at"])
    stores = t.stores.select("store_id", "zone_id")
    tz = t.zones.select("zone_id", "time_zone")
    j = cur.join(stores, "store_id").join(tz, "zone_id")
    return j.groupBy("store_id", F.to_date(to_local("created_at", "time_zone")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    )


COMPARABLE_HISTORY_START = "2024-01-01"


def comparable_day_sales_frame(t: Tables) -> DataFrame:
    daily = daily_store_orders(t)
    cal = t.calendar_days.select("day", "comparable_day")
    base = daily.join(cal, "day", "left")
    prior = daily.select(
        "store_id", F.col("day").alias("comparable_day"), F.col("orders").alias("_comp")
    )
    j = base.join(prior, ["store_id", "comparable_day"], "left")
    comp = F.when(
        F.col("comparable_day") >= F.lit(COMPARABLE_HISTORY_START).cast("date"),
        F.coalesce("_comp", F.lit(0)),
    ).cast("long")
    return j.select("store_id", "day", "orders", "comparable_day", comp.alias("comparable_orders"))


def comparable_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivered orders per store next to the count on the comparable prior-year day."""
    return comparable_day_sales_frame(Tables(spark, data_dir))


def zone_daily_orders(t: Tables) -> DataFrame:
    cur = delivered_orders(t, ["zone_id", "created_at"])
    local = with_local(cur, t, "created_at", "_local")
    return local.groupBy("zone_id", F.to_date("_local").alias("day")).agg(F.count(F.lit(1)).alias("orders"))


def zone_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's daily delivered-order series with zero days filled between first and last."""
    daily = zone_daily_orders(Tables(spark, data_dir)).withColumn("_has", F.lit(True))
    out = date_spine(daily, ["zone_id"], "day", {"orders": 0})
    return out.select(
        "zone_id", "day", F.col("orders").cast("long").alias("orders"), F.col("_has").isNull().alias("is_filled")
    )


def zone_late_rates_frame(t: Tables) -> DataFrame:
    cur = orders_now(t, ["zone_id", "order_type", "state", "window_ends_at", "delivered_at"]).where(
        (F.lower(F.trim("order_type")) == "delivery") & (F.col("state") == "delivered")
    )
    local = with_local(cur, t, "window_ends_at", "_local")
    per = local.groupBy("zone_id", F.to_date("_local").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("delivered_at") > F.col("window_ends_at"), 1)).alias("n_late"),
    )
    return per.withColumn("late_pct", F.col("n_late") / F.col("n_orders"))


def zone_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries per zone and local day: count and share, pickups excluded."""
    return zone_late_rates_frame(Tables(spark, data_dir))


def zone_size_frame(t: Tables, year: int = 2025) -> DataFrame:
    cur = delivered_orders(t, ["zone_id", "created_at"]).where(F.year("created_at") == year)
    size = cur.groupBy("zone_id").agg(F.count(F.lit(1)).alias("size"))
    return decile_tier(size, "size", "tier")


def zone_size_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile tiers of zone size (delivered orders in 2025), ties sharing a tier."""
    return zone_size_frame(Tables(spark, data_dir))


# DuckDB SQL stating what the deterministic order jobs return (tables as views by name); the tests compare the two.
CURRENT_ORDERS_CTE = """
cur AS (
  SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
)"""

ZONE_LATE_RATES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.zone_id,
       CAST(timezone(z.time_zone, c.window_ends_at AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) AS n_orders,
       count(*) FILTER (WHERE c.delivered_at > c.window_ends_at) AS n_late,
       count(*) FILTER (WHERE c.delivered_at > c.window_ends_at) / count(*) AS late_pct
FROM cur c JOIN zones z USING (zone_id)
WHERE lower(trim(c.order_type)) = 'delivery' AND c.state = 'delivered'
GROUP BY ALL
"""

ZONE_SIZE_TIERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
size AS (
  SELECT zone_id, count(*) AS size FROM cur
  WHERE state = 'delivered' AND year(created_at) = 2025 GROUP BY zone_id
),
q AS (SELECT quantile_cont(size, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS qs FROM size)
SELECT zone_id, size,
       CAST(1 + len(list_filter(qs, lambda x: x < size)) AS INTEGER) AS tier
FROM size, q
"""

DELIVERY_CLOSING_HOURS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.order_id, c.zone_id,
       timezone(z.time_zone, c.delivered_at AT TIME ZONE 'UTC') AS delivered_local,
       date_trunc('hour', date_trunc('second', timezone(z.time_zone, c.delivered_at AT TIME ZONE 'UTC'))
                  - INTERVAL 1 SECOND) AS closing_hour
FROM cur c JOIN zones z USING (zone_id)
WHERE c.delivered_at IS NOT NULL
"""

RFM_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (
  SELECT user_id, CAST(created_at AS DATE) AS day,
         coalesce(list_sum(list_transform(lines, lambda x: CASE WHEN x.quantity < 0 THEN 1.0 ELSE x.quantity END)), 0.0) AS units
  FROM cur WHERE state = 'delivered'
),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM o)
SELECT user_id,
       CAST(count(DISTINCT day) - 1 AS DOUBLE) AS frequency,
       CAST(max(day) - min(first_day) AS DOUBLE) AS recency,
       CAST(DATE '2025-06-30' - min(first_day) AS DOUBLE) AS T,
       CASE WHEN count(DISTINCT day) = 1 THEN 0.0 ELSE avg(units) FILTER (WHERE day > first_day) END AS money
FROM f GROUP BY user_id
"""

ZONE_DATE_SPINE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (
  SELECT c.zone_id, CAST(timezone(z.time_zone, c.created_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS orders
  FROM cur c JOIN zones z USING (zone_id) WHERE c.state = 'delivered' GROUP BY ALL
),
b AS (SELECT zone_id, min(day) lo, max(day) hi FROM d GROUP BY zone_id),
s AS (SELECT zone_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT s.zone_id, s.day, coalesce(d.orders, 0) AS orders, d.orders IS NULL AS is_filled
FROM s LEFT JOIN d USING (zone_id, day)
"""

COMPARABLE_DAY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (
  SELECT c.store_id, CAST(timezone(z.time_zone, c.created_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS orders
  FROM cur c JOIN stores s USING (store_id) JOIN zones z ON z.zone_id = s.zone_id
  WHERE c.state = 'delivered' GROUP BY ALL
)
SELECT d.store_id, d.day, d.orders, k.comparable_day,
       CASE WHEN k.comparable_day >= DATE '2024-01-01' THEN coalesce(p.orders, 0) END AS comparable_orders
FROM d LEFT JOIN calendar_days k ON k.day = d.day
LEFT JOIN d p ON p.store_id = d.store_id AND p.day = k.comparable_day
"""

BASKET_FEATURES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, store_id,
       CAST(len(list_distinct(list_filter(list_transform(lines, lambda x: x.item_id), lambda v: v IS NOT NULL))) AS BIGINT) AS n_items,
       CAST(len(list_distinct(list_filter(list_transform(lines, lambda x: x.department), lambda v: v IS NOT NULL))) AS BIGINT) AS n_departments,
       coalesce(list_sum(list_transform(lines, lambda x: CASE WHEN x.quantity < 0 THEN 1.0 ELSE x.quantity END)), 0.0) AS units,
       CAST(trunc((epoch_us(pick_ended_at) - epoch_us(pick_started_at)) / 1000000) AS BIGINT) AS pick_seconds
FROM cur
"""

TRIP_GEO_CELLS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.order_id, abs(c.dropoff_lat - s.lat) AS d_lat, abs(c.dropoff_lon - s.lon) AS d_lon,
       CAST(round_even(s.lat * 100, 0) AS INTEGER) AS store_cell_lat,
       CAST(round_even(s.lon * 100, 0) AS INTEGER) AS store_cell_lon,
       CAST(round_even(c.dropoff_lat * 100, 0) AS INTEGER) AS drop_cell_lat,
       CAST(round_even(c.dropoff_lon * 100, 0) AS INTEGER) AS drop_cell_lon
FROM cur c JOIN stores s USING (store_id)
WHERE c.state = 'delivered' AND c.dropoff_lat IS NOT NULL AND c.dropoff_lon IS NOT NULL
  AND NOT (c.dropoff_lat = 0 AND c.dropoff_lon = 0)
"""

DEPARTMENT_SET_DIFFERENCE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (
  SELECT DISTINCT year(created_at) AS y, l.department AS department
  FROM (SELECT created_at, unnest(lines) AS l FROM cur)
  WHERE l.department IS NOT NULL AND year(created_at) IN (2024, 2025)
)
SELECT department, CASE WHEN max(y) = 2024 THEN 'only_2024' ELSE 'only_2025' END AS side
FROM d GROUP BY department HAVING count(*) = 1
"""

INGEST_DELIVERIES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, zone_id, store_id, user_id, worker_id, lower(trim(order_type)) AS order_type, state,
       created_at, window_ends_at, delivered_at, CAST(coalesce(len(lines), 0) AS INTEGER) AS n_lines, ingested_at
FROM cur
WHERE lower(trim(order_type)) IN ('delivery', 'pickup')
  AND state IN ('delivered', 'canceled', 'failed', 'in_progress')
  AND NOT (window_ends_at < created_at)
"""

MERGE_ORDER_UPDATES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, state, delivered_at, ingested_at FROM cur
"""

_PROFILE_COLUMNS = (
    "order_id", "zone_id", "store_id", "user_id", "worker_id", "order_type", "state", "created_at",
    "window_ends_at", "pick_started_at", "pick_ended_at", "delivered_at", "dropoff_lat", "dropoff_lon",
    "rating", "ingested_at",
)

DELIVERIES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) AS n_rows, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) AS dup_rows FROM deliveries"
    for c in _PROFILE_COLUMNS
)
