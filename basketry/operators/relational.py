"""Relational building blocks: newest version per key, time-matched lags, spines, sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, n: int = 1) -> DataFrame:
    """The n-th newest row per key (n = 1: the newest), by ``order_col`` descending.

    ``row_number() == n`` lets Spark insert a per-partition group limit before
    the shuffle, so only the few newest rows of each key are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n).drop("_rn")


def current_orders(deliveries: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per order_id the row with the greatest ingested_at (the newest arrival is the truth).

    Rows that share order_id and ingested_at are identical copies, so the choice
    among them does not matter.  Pass ``columns`` to prune the scan early.
    """
    if columns is not None:
        need = list(dict.fromkeys(["order_id", "ingested_at", *columns]))
        deliveries = deliveries.select(*need)
    return latest_per_key(deliveries, ["order_id"], "ingested_at")


def time_lags(
    df: DataFrame,
    keys: Sequence[str],
    time_index: Column,
    value: str,
    offsets: dict[str, int],
) -> DataFrame:
    """Attach ``value`` at exactly ``t + offset`` per key, matched on time, not row order.

    ``time_index`` must be an integer time number that is unique per key (day
    number, hour number).  Negative offsets look back, positive ones ahead; a
    missing time gives null.  All offsets share one window, so one shuffle on
    ``keys`` computes every lag.
    """
    out = df.withColumn("_t", time_index)
    w = Window.partitionBy(*keys).orderBy("_t")
    cols = {
        name: F.first(F.col(value)).over(w.rangeBetween(off, off)) for name, off in offsets.items()
    }
    return out.withColumns(cols).drop("_t")


def day_number(d) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(c)


def hour_number(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)


def date_spine(df: DataFrame, keys: Sequence[str], day: str, fill: dict[str, object]) -> DataFrame:
    """One row per key and day between the key's first and last day, gaps filled.

    The per-key min/max is a small aggregate; ``sequence`` + ``explode`` builds
    the calendar on the executors, and a left join brings the values back.
    """
    bounds = df.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day))
    out = spine.join(df, [*keys, day], "left")
    filled = {k: F.coalesce(F.col(k), F.lit(v)) for k, v in fill.items()}
    return out.withColumns(filled)


def set_sides(a: DataFrame, b: DataFrame, key: str, both: str, a_only: str, b_only: str) -> DataFrame:
    """Label each key found in a or b as in both, only a, or only b (full outer join of distinct keys)."""
    da = a.select(key).distinct().withColumn("_a", F.lit(True))
    db = b.select(key).distinct().withColumn("_b", F.lit(True))
    j = da.join(db, key, "full")
    side = (
        F.when(F.col("_a") & F.col("_b"), F.lit(both))
        .when(F.col("_a"), F.lit(a_only))
        .otherwise(F.lit(b_only))
    )
    return j.select(key, side.alias("side"))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in updates, insert the rest.

    Target rows without an update stay.  Applying the same updates twice gives
    the same table.  One update row per key is expected.
    """
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))
