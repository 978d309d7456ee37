"""The hourly supply-gap panel, kept current from streams of orders, sessions and supply snapshots.

Every stream becomes changes to sums per zone and local hour.  An order sent
again takes back what its earlier arrival added, however long past those hours
are, so orders are remembered for good.  On a cluster the state belongs in
RocksDB (``basketry.session`` sets it), which keeps it on disk.

Each micro-batch stores the new sums of the hours it changed in a folder of its
own.  A repeated batch starts from the sums before it and overwrites that
folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketry.functions.timefn import closing_hour, month_id, to_local
from basketry.operators.relational import hour_number, latest_per_key
from basketry.plans.experiments import parse_supply
from basketry.session import scratch_path, state_by_cores

KEYS = ["zone_id", "hour_start"]
ORDER_HOURS = ["due", "created", "delivered"]
SUMS = {
    "due": "long", "created": "long", "delivered": "long",
    "working": "long", "working_known": "long", "eligible": "long", "eligible_known": "long",
    "lost": "double", "converted": "long",
}
TOTALS = ", ".join(["zone_id long, hour_start timestamp_ntz", *(f"{c} {t}" for c, t in SUMS.items()), "batch_id long, month int"])

# Stands for an hour that an order doesn't have, or doesn't count in.
NO_HOUR = -(2**40)
VERSION = ["ingested", "zone_id", *ORDER_HOURS]


def _revised(located: DataFrame) -> DataFrame:
    """What the newest version of an order adds, and what the newest one before this micro-batch takes back.

    An order's state is the list of its versions, each with the time of the micro-batch that brought it.
    """
    now = F.current_timestamp()
    versions = located.withColumn("seen", now).groupBy("order_id").agg(
        F.collect_set(F.struct(*VERSION, "seen")).alias("versions")
    )
    newest = versions.select(
        F.array_max("versions").alias("new"), F.array_max(F.filter("versions", lambda v: v["seen"] != now)).alias("old")
    )
    counted = ["zone_id", *ORDER_HOURS]
    new, old = (F.struct(*(F.col(side)[name].alias(name) for name in counted)) for side in ("new", "old"))
    changed = newest.where(F.col("old").isNull() | (new != old))
    both = F.array(F.struct(new.alias("v"), F.lit(1).alias("change")), F.struct(old.alias("v"), F.lit(-1).alias("change")))
    each = changed.select(F.col("old").isNull().alias("first"), F.explode(both).alias("e"))
    return each.where("e.change = 1 or not first").select("e.v.*", "e.change")


def order_changes(arrivals: DataFrame, zones: DataFrame) -> DataFrame:
    """Changes to the due, created and delivered counts; only delivery orders in known zones count."""
    counts = F.col("time_zone").isNotNull() & (F.lower(F.trim("order_type")) == "delivery")
    hours = {
        "due": closing_hour(to_local("window_ends_at", "time_zone")),
        "created": F.date_trunc("hour", to_local("created_at", "time_zone")),
        "delivered": closing_hour(to_local("delivered_at", "time_zone")),
    }
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    located = arrivals.join(zones.select("zone_id", "time_zone"), "zone_id", "left").select(
        "order_id", F.timestamp_diff("MICROSECOND", epoch, "ingested_at").alias("ingested"),
        F.coalesce("zone_id", F.lit(0)).cast("long").alias("zone_id"),
        *(F.coalesce(F.when(counts, hour_number(hour)), F.lit(NO_HOUR)).alias(name) for name, hour in hours.items()),
    )
    each = F.explode(F.array(*(F.struct(F.col(name).alias("hour"), F.lit(name).alias("kind")) for name in ORDER_HOURS)))
    return _revised(located).select("zone_id", "change", each.alias("e")).where(F.col("e.hour") != NO_HOUR).select(
        "zone_id", F.timestamp_add("HOUR", F.col("e.hour"), epoch).alias("hour_start"),
        *(F.when(F.col("e.kind") == name, F.col("change")).alias(name) for name in ORDER_HOURS),
    )


def supply_changes(snapshots: DataFrame, zones: DataFrame) -> DataFrame:
    """Workers seen in new snapshots; exact repeats count once."""
    typed, _ = parse_supply(snapshots)
    return typed.join(zones.select("zone_id", "time_zone"), "zone_id").select(
        "zone_id", F.date_trunc("hour", to_local("taken_at", "time_zone")).alias("hour_start"),
        "working", F.col("working").isNotNull().cast("long").alias("working_known"),
        "eligible", F.col("eligible").isNotNull().cast("long").alias("eligible_known"),
    )


def session_changes(sessions: DataFrame, zones: DataFrame) -> DataFrame:
    """Lost and converted demand of new sessions; exact repeats count once."""
    once = sessions.select("session_token", "zone_id", "started_at", "converted", "lost_estimate").dropDuplicates(["session_token"])
    return once.join(zones.select("zone_id", "time_zone"), "zone_id").select(
        "zone_id", F.date_trunc("hour", to_local("started_at", "time_zone")).alias("hour_start"),
        F.col("lost_estimate").alias("lost"), F.col("converted").cast("long").alias("converted"),
    )


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in SUMS.items()))


def _store_totals(spark: SparkSession, table: str):
    def run(changes: DataFrame, batch_id: int) -> None:
        new = _add_up(changes).withColumn("month", month_id("hour_start")).persist()
        totals = new.drop("month")
        if batch_id > 0:
            months = [row.month for row in new.select("month").distinct().collect()]
            earlier = spark.read.schema(TOTALS).parquet(table).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            earlier = latest_per_key(earlier.join(new.select(*KEYS), KEYS, "left_semi"), KEYS, "batch_id")
            totals = _add_up(totals.unionByName(earlier.drop("batch_id", "month")))
        totals.withColumn("month", month_id("hour_start")).write.mode("overwrite").partitionBy("month").parquet(
            f"{table}/batch_id={batch_id}"
        )
        new.unpersist()

    return run


def gap_panel_stream(
    spark: SparkSession, sources: dict[str, tuple[str, StructType]], zones: DataFrame, table: str,
    checkpoint: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the panel's sums in ``table`` current.

    ``sources`` gives for ``deliveries``, ``sessions`` and ``supply_snapshots``
    the folder where Parquet files arrive, and their schema.  No stream waits
    for another, and no row is too late.
    """

    def arriving(name: str) -> DataFrame:
        path, schema = sources[name]
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    changes = order_changes(arriving("deliveries"), zones)
    for more in (supply_changes(arriving("supply_snapshots"), zones), session_changes(arriving("sessions"), zones)):
        changes = changes.unionByName(more, allowMissingColumns=True)
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint or scratch_path(spark, "gap_panel_checkpoint"))
        .foreachBatch(_store_totals(spark, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    with state_by_cores(spark):
        return writer.start()


def gap_panel_result(spark: SparkSession, table: str) -> DataFrame:
    """The panel as of the last completed batch; only hours with a due order exist."""
    totals = latest_per_key(spark.read.schema(TOTALS).parquet(table), KEYS, "batch_id").where("due > 0")
    demand = F.col("lost") + F.col("converted")
    return totals.select(
        *KEYS, *ORDER_HOURS,
        F.try_divide("working", "working_known").alias("avg_working"),
        F.try_divide("eligible", "eligible_known").alias("avg_eligible"),
        F.try_divide("lost", demand).alias("lost_share"),
    )
