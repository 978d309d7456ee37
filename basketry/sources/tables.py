"""Reading the marketplace tables, with a schema check before any rows are read."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Columns each job relies on, per table.  A table may carry more.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "zones": ("zone_id", "region_id", "zone_name", "time_zone"),
    "stores": ("store_id", "zone_id", "store_format", "postal_code", "lat", "lon"),
    "calendar_days": (
        "day", "holiday", "comparable_day",
        "event_1", "channel_1", "event_2", "channel_2", "event_3", "channel_3",
    ),
    "store_hours": ("store_id", "week_start", "mon", "tue", "wed", "thu", "fri", "sat", "sun"),
    "store_traffic": ("store_id", "count_date", "hour", "visitors_in", "visitors_out"),
    "deliveries": (
        "order_id", "zone_id", "store_id", "user_id", "worker_id", "order_type", "state",
        "created_at", "window_ends_at", "pick_started_at", "pick_ended_at", "delivered_at",
        "dropoff_lat", "dropoff_lon", "rating", "lines", "ingested_at",
    ),
    "drives": ("order_id", "departed_at", "arrived_at"),
    "sessions": (
        "session_token", "user_id", "zone_id", "store_id", "started_at", "ended_at", "stage",
        "user_type", "n_events", "window_availability", "wait_minutes", "lost_estimate",
        "converted",
    ),
    "accounts": ("user_id", "email", "gender", "created_at", "canceled_at", "home_zone_id"),
    "workers": (
        "worker_id", "zone_id", "os", "channel", "signup_date", "check_date", "vehicle_date",
        "first_batch_date", "vehicle_type", "vehicle_year",
    ),
    "supply_snapshots": ("zone_id", "taken_at", "metrics"),
    "weather_readings": ("zone_id", "starts_at", "precipitation_type", "rate", "updated_at"),
    "store_scores": (
        "store_id", "snapshot_date", "wage_index", "posting_rate", "competitor_wage",
        "unemployment", "living_cost", "commute_index", "pay_gap", "demand_pressure",
        "headcount", "leavers",
    ),
}


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "table") -> DataFrame:
    """Raise, listing every missing column, before any job touches the rows."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table and check its columns against ``TABLE_COLUMNS``.

    Reading only builds the scan; Catalyst prunes columns and pushes filters
    down into it once a job selects from the result.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return require_columns(df, TABLE_COLUMNS.get(name, ()), name)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).deliveries``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
