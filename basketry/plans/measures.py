"""First look at new data: summary statistics of every numeric measure."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import Tables

MEASURED_TABLES = ("zones", "stores", "store_traffic", "deliveries", "sessions", "workers", "weather_readings", "store_scores")
QUARTILES = (0.25, 0.5, 0.75)
# Ranks are right to a ten-thousandth of the rows.
RANK_ACCURACY = 10_000
SUMMARY_SCHEMA = (
    "table string, column string, n long, mean double, stddev double, minimum double, "
    "p25 double, p50 double, p75 double, maximum double"
)


def summarize_columns(df: DataFrame, columns: list[str]) -> list[tuple]:
    """(column, n, mean, deviation, minimum, quartiles, maximum) of each column; nulls are skipped.

    The first pass counts, the second looks up the values on both sides of each quartile.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    basics = values.agg(
        *[F.struct(F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)).alias(c) for c in columns]
    ).first()
    places = {c: [(basics[c][0] - 1) * q for q in QUARTILES] for c in columns if basics[c][0]}
    if not places:
        return [(c, 0, *[None] * 7) for c in columns]

    def near(c: str):
        ranks = [rank for place in places[c] for rank in (math.floor(place), math.ceil(place))]
        return F.percentile_approx(c, [(rank + 0.5) / basics[c][0] for rank in ranks], RANK_ACCURACY).alias(c)

    found = values.agg(*[near(c) for c in places]).first()
    out = []
    for c in columns:
        n, mean, deviation, low, high = basics[c]
        quartiles = [None] * len(QUARTILES)
        if n:
            sides = zip(places[c], found[c][::2], found[c][1::2])
            quartiles = [below + (place % 1) * (above - below) for place, below, above in sides]
        out.append((c, n, mean, deviation, low, *quartiles, high))
    return out


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, range and quartiles of every numeric column that is not an id."""
    tables, rows = Tables(spark, data_dir), []
    for name in MEASURED_TABLES:
        df = getattr(tables, name)
        columns = [c for c, kind in df.dtypes if kind in ("int", "bigint", "double") and not c.endswith("_id")]
        rows += [(name, *row) for row in summarize_columns(df, columns)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
