"""Aggregations: exact grouped quantiles, histograms, profiles, correlations, crosstabs."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.mathfn import correlation
from basketry.session import ensure_checkpoint_dir


def grouped_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float = 0.5, out: str = "median",
    count_out: str | None = None,
) -> DataFrame:
    """Exact quantile per group with linear interpolation (q = 0.5: middle two averaged).

    Rows are first collapsed to (group, value, count), a map-side combined
    aggregate.  The distinct values are then range-partitioned on (group,
    value) and checkpointed, so a hot group is spread over many tasks and every
    later step sees the same slices; each task ranks its slice
    with a running count, and a small per-(partition, group) table of slice
    totals turns local ranks into global ones.  The two order statistics
    around the target rank are then picked per group.  Null values are
    skipped; groups with no value are absent.
    """
    keys = list(keys)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(n_parts, *keys, value).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w_local = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_lcum", F.sum("_c").over(w_local))
    slices = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pt"))
    w_slices = Window.partitionBy(*keys).orderBy("_pid")
    offsets = slices.withColumns(
        {
            "_off": F.coalesce(F.sum("_pt").over(w_slices.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_n": F.sum("_pt").over(w_slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    ).drop("_pt")
    ranked = local.join(offsets, ["_pid", *keys]).withColumn("_cum", F.col("_off") + F.col("_lcum"))
    h = (F.col("_n") - 1) * F.lit(q)
    lo = F.floor(h) + 1
    hi = F.ceil(h) + 1
    prev = F.col("_cum") - F.col("_c")
    ranked = ranked.withColumns(
        {
            "_h": h,
            "_is_lo": (prev < lo) & (lo <= F.col("_cum")),
            "_is_hi": (prev < hi) & (hi <= F.col("_cum")),
        }
    ).where(F.col("_is_lo") | F.col("_is_hi"))
    agg = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_is_lo"), F.col(value))).cast("double").alias("_vlo"),
        F.max(F.when(F.col("_is_hi"), F.col(value))).cast("double").alias("_vhi"),
        F.max("_h").alias("_h"),
        F.max("_n").alias("_n"),
    )
    frac = F.col("_h") - F.floor("_h")
    result = agg.withColumn(out, F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    cols = [*keys, out] + ([F.col("_n").alias(count_out)] if count_out else [])
    return result.select(*cols)


def equal_width_histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max; bin i covers [lo, hi) except the last, closed.

    min and max form a two-number summary; bin counts are one aggregate.  Empty
    bins are listed with count 0.  When min = max every value falls in bin 1.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, count bigint, share double"
    if stats is None or stats["n"] == 0:
        return spark.createDataFrame([], schema)
    lo_all, hi_all, n = float(stats["lo"]), float(stats["hi"]), int(stats["n"])
    width = (hi_all - lo_all) / bins
    if width == 0:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((F.col("v") - F.lit(lo_all)) / F.lit(width)) + 1, F.lit(bins))
    counted = vals.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = edges.join(counted, "bin", "left").select(
        "bin",
        (F.lit(lo_all) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi_all)).otherwise(F.lit(lo_all) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out.withColumn("share", F.col("count") / F.lit(float(n)))


# Whole rows that one task compares with each other.
PROFILE_ROWS = 100_000


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: row count, null count and distinct non-null count, plus duplicate rows.

    Null counts come from one aggregate pass.  Distinct values are counted column
    by column, so a task holds values of one column only.  Whole rows are dealt by
    their hash to tasks of bounded size before equal ones are looked for.
    """
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), *(F.count(F.col(c)).alias(f"nn__{c}") for c in columns)).first()
    n_rows = int(row["n_rows"])
    distinct = {c: df.select(c).distinct().agg(F.count(F.col(c))).first()[0] for c in columns}
    n_distinct_rows = df.repartition(-(-n_rows // PROFILE_ROWS) or 1, *df.columns).distinct().count()
    data = [
        (c, n_rows, n_rows - int(row[f"nn__{c}"]), int(distinct[c]), n_rows - n_distinct_rows)
        for c in columns
    ]
    return df.sparkSession.createDataFrame(
        data, "column string, n_rows bigint, n_null bigint, n_distinct bigint, dup_rows bigint"
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str], min_abs: float = 0.3) -> DataFrame:
    """Pearson r and n over rows where both columns are present, for every pair (by name).

    Every pair is computed in one aggregate pass; pairs with a constant side
    (undefined r) and pairs with abs(r) <= min_abs are dropped.
    """
    cols = sorted(columns)
    pairs = list(itertools.combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(correlation(F.col(a), F.col(b)).alias(f"r{i}"))
        aggs.append(F.count(F.when(both, 1)).alias(f"n{i}"))
    row = df.agg(*aggs).first()
    data = []
    for i, (a, b) in enumerate(pairs):
        r = row[f"r{i}"]
        if r is None or r != r:
            continue
        if abs(r) > min_abs:
            data.append((a, b, float(r), int(row[f"n{i}"])))
    return df.sparkSession.createDataFrame(data, "col_a string, col_b string, r double, n bigint")


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts for every present row value crossed with every present column value,
    absent combinations as 0, with within-row shares.

    The column values are a bounded list (tiers), attached with ``explode``.
    """
    col_values = [r[0] for r in df.select(col).distinct().orderBy(col).collect()]
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    grid = df.select(row).distinct().select(row, F.explode(F.array(*[F.lit(v) for v in col_values])).alias(col))
    out = grid.join(counts, [row, col], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy(row)
    return out.withColumn("share", F.col("n") / F.sum("n").over(w))
