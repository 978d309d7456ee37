"""Shared inputs of the jobs: current orders, sessions counted once, zone time zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.timefn import to_local
from basketry.operators.relational import current_orders
from basketry.sources.tables import Tables

# Activity ends on this day; tenures, ages and horizons are measured to it.
END_OF_DATA = "2025-06-30"


def zone_time_zones(t: Tables) -> DataFrame:
    """(zone_id, time_zone): a small dimension, broadcast when Spark's size check allows."""
    return t.zones.select("zone_id", "time_zone")


def orders_now(t: Tables, columns: Sequence[str]) -> DataFrame:
    """Current orders (newest arrival per order_id) with only the listed columns."""
    return current_orders(t.deliveries, columns)


def delivered_orders(t: Tables, columns: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([*columns, "state"]))
    return orders_now(t, cols).where(F.col("state") == "delivered")


def sessions_once(t: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Sessions with exact repeated rows counted once.

    Repeats are whole-row copies sharing a session_token, so deduplicating on
    the token after pruning columns keeps exactly one copy per session.
    """
    s = t.sessions
    if columns is not None:
        s = s.select(*dict.fromkeys(["session_token", *columns]))
    return s.dropDuplicates(["session_token"])


def with_local(df: DataFrame, t: Tables, ts: str, out: str, zone_col: str = "zone_id") -> DataFrame:
    """Add ``out`` = ``ts`` on the wall clock of the row's zone."""
    tz = zone_time_zones(t).withColumnRenamed("zone_id", zone_col)
    return df.join(tz, zone_col, "inner").withColumn(out, to_local(ts, "time_zone")).drop("time_zone")


def order_units(lines_col: str = "lines"):
    """Sum of line quantities; negative counts as 1, nulls skipped, 0 when none."""
    return F.aggregate(
        F.col(lines_col),
        F.lit(0.0),
        lambda acc, x: acc
        + F.coalesce(F.when(x["quantity"] < 0, F.lit(1.0)).otherwise(x["quantity"]), F.lit(0.0)),
    )
