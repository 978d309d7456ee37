"""Global order without a single-task window: ranks, running totals and AUC.

An unpartitioned window sends every row to one task.  These operators range-
partition the rows instead, work inside each partition, and stitch partitions
together with offsets taken from a per-partition summary (one row per
partition, a bounded summary).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    out: str = "rank",
    size_out: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """1-based row number in ``order_cols`` order within each group, computed in parallel.

    Rows are range-partitioned on (group, order) and sorted inside each
    partition; ``monotonically_increasing_id`` then numbers them in that
    order.  Each partition's first id and count per group give the offsets.
    Order columns must make rows unique within a group for a stable result.
    Range bounds come from a sample that depends on the columns in the plan, so
    the numbered rows are checkpointed: offsets and ranks then read the same ones.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ided = ordered.withColumns({"_pid": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}).checkpoint()
    summary = ided.groupBy("_pid", *group_cols).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = summary.withColumns(
        {
            "_before": F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_gsize": F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    j = ided.join(offsets, ["_pid", *group_cols], "inner")
    res = j.withColumn(out, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long"))
    if size_out:
        res = res.withColumn(size_out, F.col("_gsize").cast("long"))
    return res.drop("_pid", "_id", "_first", "_cnt", "_before", "_gsize")


def midrank_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Exact ROC AUC with ties counted half: P(score_pos > score_neg) + 0.5 P(equal).

    Rows collapse to (score, positives, negatives); the distinct scores are
    range-partitioned and each partition reports its own partial sum and its
    negative count, which the driver combines in partition order.
    """
    counts = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(score).cast("double").alias("s")
    ).agg(
        F.sum(F.col(label).cast("int")).alias("pos"),
        F.sum(1 - F.col(label).cast("int")).alias("neg"),
    )
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, "s").sortWithinPartitions("s")

    def partial(batches):
        parts = [b for b in batches]
        if not parts:
            return
        p = pd.concat(parts).sort_values("s")
        neg_below = p["neg"].cumsum() - p["neg"]
        num = float((p["pos"] * (neg_below + 0.5 * p["neg"])).sum())
        yield pd.DataFrame(
            {"lo": [float(p["s"].iloc[0])], "num": [num], "pos": [float(p["pos"].sum())], "neg": [float(p["neg"].sum())]}
        )

    rows = ranged.mapInPandas(partial, "lo double, num double, pos double, neg double").collect()
    rows = sorted(rows, key=lambda r: r["lo"])
    total_num, neg_seen, pos_all, neg_all = 0.0, 0.0, 0.0, 0.0
    for r in rows:
        total_num += r["num"] + r["pos"] * neg_seen
        neg_seen += r["neg"]
        pos_all += r["pos"]
        neg_all += r["neg"]
    if pos_all == 0 or neg_all == 0:
        return None
    return total_num / (pos_all * neg_all)
