"""Structured Streaming jobs over the order export.

``hourly_orders_stream`` counts orders per zone and UTC creation hour, each
order once at its first arrival, keeping arrivals up to 72 hours late.
``gap_score_stream`` keeps an arrival table current and, per micro-batch,
rebuilds the supply-gap panel of the zones the batch touched and upserts their
3-hour-ahead forecasts.

Sinks are versioned by micro-batch id: a replayed batch overwrites its own
folder, so a restart after a stop neither loses nor double counts rows.
State and progress live under the checkpoint folder the session names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.timefn import closing_hour, to_local
from basketry.operators.relational import hour_number, latest_per_key, time_lags
from basketry.plans.gap import gap_value
from basketry.session import scratch_path, state_by_cores

LATENESS = "72 hours"


def hourly_order_counts(arrivals: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming plan: first arrival per order within the lateness bound, then counts
    per zone and creation hour.  The watermark bounds both state stores."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    timed = arrivals.withColumn("_event", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("created_at"))))
    first = timed.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["order_id"])
    counts = first.groupBy("zone_id", F.window("_event", "1 hour").alias("_hour")).agg(F.count(F.lit(1)).alias("orders"))
    hour_start = F.timestamp_add("SECOND", F.unix_seconds("_hour.start"), epoch)
    return counts.select("zone_id", hour_start.alias("hour_start"), "orders")


def _write_batch_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_latest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current rows of a batch-versioned table: per key, the row of the highest batch id."""
    raw = spark.read.parquet(table)
    return latest_per_key(raw, keys, "batch_id").drop("batch_id")


def hourly_orders_stream(
    spark: SparkSession, source_dir: str, schema, out_table: str, checkpoint: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the hourly order count over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(source_dir).select("order_id", "zone_id", "created_at", "ingested_at")
    counts = hourly_order_counts(arrivals)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint or scratch_path(spark, "hourly_orders_checkpoint"))
        .foreachBatch(lambda df, bid: _write_batch_version(df, out_table, bid))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_by_cores(spark):
        return writer.start()


def hourly_orders_result(spark: SparkSession, out_table: str) -> DataFrame:
    """The hourly counts as of the last completed micro-batch."""
    return read_latest(spark, out_table, ["zone_id", "hour_start"])


def _write_arrivals(df: DataFrame, table: str, batch_id: int) -> None:
    """One folder per batch and due date, so that later batches read only the dates they need."""
    by_date = df.withColumn("due_date", F.to_date("window_ends_at"))
    by_date.write.mode("overwrite").partitionBy("due_date").parquet(f"{table}/batch_id={batch_id}")


def _score_batch(spark: SparkSession, zones: DataFrame, lost_shares: DataFrame, arrivals_table: str, forecast_table: str,
                 models_path: str | None = None):
    """foreachBatch body: append arrivals, rebuild the touched zones' gap panel, upsert forecasts.

    Each zone is forecast from its own newest due hour in the batch.  With
    ``models_path`` (a folder of per-zone ridge models saved by the batch gap
    job) hours from the models' own time on are scored with them (type
    'ridge'); all others get the naive 21-hour value.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        _write_arrivals(batch, arrivals_table, batch_id)
        deliveries = F.lower(F.trim("order_type")) == "delivery"
        touched = batch.where(deliveries).groupBy("zone_id").agg(F.max("window_ends_at").alias("_newest"))
        oldest = touched.agg(F.min("_newest")).first()[0]
        if oldest is None:
            return
        # Only the last two days of due hours feed the lags of a zone's newest hour.
        dates = F.col("due_date") >= F.date_sub(F.lit(oldest).cast("date"), 2)
        recent = F.col("window_ends_at").between(F.col("_newest") - F.expr("INTERVAL 2 DAYS"), F.col("_newest"))
        all_rows = spark.read.parquet(arrivals_table).where(dates).join(touched, "zone_id").where(recent)
        cur = latest_per_key(all_rows, ["order_id"], "ingested_at").where(deliveries)
        cur = cur.join(zones.select("zone_id", "time_zone"), "zone_id")
        due = cur.groupBy("zone_id", closing_hour(to_local("window_ends_at", "time_zone")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("due")
        )
        dl = cur.where(F.col("delivered_at").isNotNull()).groupBy(
            "zone_id", closing_hour(to_local("delivered_at", "time_zone")).alias("hour_start")
        ).agg(F.count(F.lit(1)).alias("delivered"))
        keys = ["zone_id", "hour_start"]
        panel = due.join(dl, keys, "left").fillna(0, ["delivered"]).join(lost_shares, keys, "left").withColumn("gap", gap_value())
        feats = time_lags(panel, ["zone_id"], hour_number("hour_start"), "gap", {"lag_1h": -1, "lag_2h": -2, "naive": -21})
        latest = feats.withColumn("_r", F.row_number().over(Window.partitionBy("zone_id").orderBy(F.col("hour_start").desc())))
        latest = latest.where(F.col("_r") == 1)
        naive_value = F.coalesce("naive", "gap").cast("double")
        value, kind = naive_value, F.lit("naive")
        if models_path:
            models = spark.read.parquet(models_path).select(
                "zone_id", "as_of", "ridge_intercept", F.split("ridge_coefs", ",").cast("array<double>").alias("_w")
            )
            latest = latest.join(models, "zone_id", "left")
            hour = F.hour("hour_start")
            xs = [F.col("gap"), F.col("lag_1h"), F.col("lag_2h"), F.col("naive"),
                  F.sin(2 * 3.141592653589793 * hour / 24.0), F.cos(2 * 3.141592653589793 * hour / 24.0)]
            ridge = F.col("ridge_intercept")
            for i, x in enumerate(xs):
                ridge = ridge + F.col("_w")[i] * F.coalesce(x.cast("double"), F.lit(0.0))
            has_model = F.coalesce(F.col("as_of") <= F.col("hour_start"), F.lit(False))
            value = F.when(has_model, ridge).otherwise(naive_value)
            kind = F.when(has_model, F.lit("ridge")).otherwise(F.lit("naive"))
        fc = latest.select(
            "zone_id",
            (F.col("hour_start") + F.expr("INTERVAL 3 HOURS")).alias("forecast_hour"),
            kind.alias("type"),
            F.round(value, 1).alias("value"),
        )
        _write_batch_version(fc, forecast_table, batch_id)

    return run


def gap_score_stream(
    spark: SparkSession, source_dir: str, schema, zones: DataFrame, lost_shares: DataFrame, out_dir: str, checkpoint: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None, models_path: str | None = None,
) -> StreamingQuery:
    """Start the per-batch gap forecast over Parquet files arriving in ``source_dir``.

    ``lost_shares`` holds the share of demand lost per zone and local hour.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(source_dir).select(
        "order_id", "zone_id", "order_type", "created_at", "window_ends_at", "delivered_at", "ingested_at"
    )
    writer = (
        arrivals.writeStream.option("checkpointLocation", checkpoint or scratch_path(spark, "gap_score_checkpoint"))
        .foreachBatch(_score_batch(spark, zones, lost_shares, f"{out_dir}/arrivals", f"{out_dir}/forecasts", models_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def gap_forecasts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Forecast table: per zone, forecast hour and type, the value from the latest batch."""
    return read_latest(spark, f"{out_dir}/forecasts", ["zone_id", "forecast_hour", "type"])
