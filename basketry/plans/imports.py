"""Imports of files that stores send: hourly door counts and seasonal opening hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import parse_open_hours
from basketry.functions.timefn import parse_time
from basketry.sources.text_tables import letters, pick_columns, read_text_tables

TRAFFIC_COLUMNS = ("counted at", "visitors in", "visitors out")
# Lines above the heading of an opening-hours sheet.
SHEET_PREAMBLE = 19
STORE_HEADING = "store"


def read_traffic_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Hourly counts from one text file per store, and the lines that can't be read.

    The store is the number in the file's name.  The first result has one row per
    distinct ``store_id, counted_at, visitors_in, visitors_out``; times are on the
    store's own clock.  The second keeps each line without a readable time, with
    its ``file_name``.
    """
    rows = pick_columns(read_text_tables(spark, path), TRAFFIC_COLUMNS).withColumn("counted_at", parse_time("counted at"))
    counts = rows.where("counted_at is not null").select(
        F.regexp_extract("file_name", r"(\d+)", 1).cast("long").alias("store_id"), "counted_at",
        *(F.trim(c).try_cast("long").alias(c.replace(" ", "_")) for c in TRAFFIC_COLUMNS[1:]),
    )
    return counts.distinct(), rows.where("counted_at is null").select("file_name", "line")


def write_traffic_exports(spark: SparkSession, path: str, out_dir: str) -> None:
    """Import a folder of counts; unreadable lines go to ``quarantine`` below the output folder."""
    counts, unreadable = read_traffic_exports(spark, path)
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    unreadable.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def read_schedule_sheets(spark: SparkSession, path: str, preamble: int = SHEET_PREAMBLE) -> DataFrame:
    """Stack seasonal opening-hours sheets, a column per date, into one row per store and day.

    Undated columns, lines without a store (totals) and empty cells are left out.
    """
    sheets = read_text_tables(spark, path, skip=preamble)
    store = F.get("fields", (F.array_position(F.transform("names", letters), STORE_HEADING) - 1).cast("int"))
    cells = F.explode(F.arrays_zip(F.col("names").alias("name"), F.col("fields").alias("cell")))
    days = (
        sheets.select(F.trim(store).try_cast("long").alias("store_id"), cells.alias("x"))
        .where(F.col("store_id").isNotNull() & F.col("x.name").rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$") & (F.col("x.cell") != ""))
        .select("store_id", F.trim("x.name").try_cast("date").alias("day"), F.col("x.cell").alias("hours_text")).distinct()
    )
    open_hour, close_hour = parse_open_hours("hours_text")
    return days.select("store_id", "day", "hours_text", open_hour.alias("open_hour"), close_hour.alias("close_hour"))
