"""Clustering beyond MLlib's k-means: Ward linkage and DBSCAN counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir

# Clusters that one task compares with as many others.
BLOCK = 2_000


def _cheapest_merges(rows: pd.DataFrame) -> pd.DataFrame:
    """For each cluster that seeks, its cheapest merge among those offered; equal costs go to smaller ids.

    Ward's cost of merging A and B is |A||B| / (|A| + |B|) times the squared distance of their means.
    """
    own, other = rows[rows["seeks"]], rows[~rows["seeks"]].sort_values("node")
    a, b = own["node"].to_numpy(), other["node"].to_numpy()
    if len(a) == 0 or len(b) == 0:
        return pd.DataFrame({"node": [], "cost": [], "low": [], "high": []})
    u, v = own["size"].to_numpy()[:, None], other["size"].to_numpy()[None, :]
    cost = np.zeros((len(a), len(b)))
    for x, y in zip(np.stack(own["sums"]).T, np.stack(other["sums"]).T):
        cost += (x[:, None] / u - y[None, :] / v) ** 2
    cost *= u * v / (u + v)
    # A merge costs no less than those before it; this keeps rounding from saying otherwise.
    cost = np.maximum(cost, np.maximum(own["height"].to_numpy()[:, None], other["height"].to_numpy()[None, :]))
    cost[a[:, None] == b[None, :]] = np.inf
    best = cost.argmin(axis=1)
    found = pd.DataFrame({
        "node": a, "cost": cost[np.arange(len(a)), best], "low": np.minimum(a, b[best]), "high": np.maximum(a, b[best]),
    })
    return found[np.isfinite(found["cost"])]


def _mutual_merges(clusters: DataFrame, number: int) -> DataFrame:
    """(node, into, cost) for both sides of each pair of clusters that are each other's cheapest merge."""
    blocks = -(-number // BLOCK)
    own, each = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    seeking = clusters.select("node", "size", "sums", "height", F.lit(True).alias("seeks"), own.alias("a"), each.alias("b"))
    offered = clusters.select("node", "size", "sums", "height", F.lit(False).alias("seeks"), each.alias("a"), own.alias("b"))
    found = seeking.unionByName(offered).groupBy("a", "b").applyInPandas(
        _cheapest_merges, "node long, cost double, low long, high long"
    )
    best = found.groupBy("node").agg(F.min(F.struct("cost", "low", "high")).alias("merge"))
    both = best.groupBy("merge").count().where("count = 2")
    return both.select(F.explode(F.array("merge.low", "merge.high")).alias("node"), F.col("merge.low").alias("into"), "merge.cost")


STEPS = "array<struct<height: double, round: int, node: long>>"


def _remaining_merges(clusters: pd.DataFrame) -> pd.DataFrame:
    """Merge at most a block of clusters down to one; for each, the merged clusters it becomes part of."""
    clusters = clusters.sort_values("node")
    start, turn = clusters["node"].to_numpy(), int(clusters["round"].iloc[0])
    nodes, size, height = start, clusters["size"].to_numpy(copy=True), clusters["height"].to_numpy(copy=True)
    sums, now, steps = np.stack(clusters["sums"]), start.copy(), [[] for _ in start]
    while len(nodes) > 1:
        turn += 1
        left = pd.DataFrame({"node": nodes, "size": size, "sums": list(sums), "height": height})
        found = _cheapest_merges(pd.concat([left.assign(seeks=True), left.assign(seeks=False)]))
        merges = found[found.duplicated(["cost", "low", "high"])]
        low, high = np.searchsorted(nodes, merges["low"]), np.searchsorted(nodes, merges["high"])
        size[low] += size[high]
        sums[low] += sums[high]
        height[low] = merges["cost"]
        into = {node: (cost, a) for cost, a, b in zip(merges["cost"], merges["low"], merges["high"]) for node in (a, b)}
        for i, node in enumerate(now):
            if node in into:
                cost, now[i] = into[node]
                steps[i].append({"height": cost, "round": turn, "node": int(now[i])})
        nodes, size, sums, height = (np.delete(x, high, axis=0) for x in (nodes, size, sums, height))
    return pd.DataFrame({"node": start, "steps": steps})


def _before(bound: Column) -> Callable[[Column], Column]:
    return lambda step: step < bound


def ward_labels(points: DataFrame, key: str, cols: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """Exact Ward clusters for each k in ``ks``: ``key``, k and a cluster number from 0.

    Each round merges all pairs of clusters that are each other's cheapest
    merge, which gives the same tree as one cheapest merge after another.  Costs
    are computed in blocks, so no task holds all points; once a single block is
    left, one task does its rounds.  Equal points always share a cluster; with
    fewer different points than k, each gets its own.
    """
    ensure_checkpoint_dir(points.sparkSession)
    members = points.select(key, F.min(key).over(Window.partitionBy(*cols)).cast("long").alias("node"), *cols).checkpoint()
    clusters = members.groupBy("node").agg(
        F.count(F.lit(1)).cast("double").alias("size"), F.array(*(F.sum(F.col(c).cast("double")) for c in cols)).alias("sums"),
        F.lit(0.0).alias("height"),
    ).checkpoint()
    # The clusters that each point has been in, and the cost and round of the merge that made them.
    first = F.struct(F.lit(-1.0).alias("height"), F.lit(0).alias("round"), "node")
    members = members.select(key, "node", F.array(first).alias("path"))
    turn = 0
    while (number := clusters.count()) > BLOCK:
        turn += 1
        merges = _mutual_merges(clusters, number).checkpoint()
        into = F.coalesce("into", "node").alias("node")
        # Not a join: it would square Spark's estimate of the clusters' size in each round, and after
        # some 25 rounds the digits of that number fill the driver's memory.
        told = clusters.unionByName(merges, allowMissingColumns=True).groupBy("node").agg(
            *(F.first(c, ignorenulls=True).alias(c) for c in ("size", "sums", "height", "into", "cost"))
        )
        clusters = told.groupBy(into).agg(
            F.sum("size").alias("size"), F.array(*(F.sum(F.col("sums")[i]) for i in range(len(cols)))).alias("sums"),
            F.max(F.coalesce("cost", "height")).alias("height"),
        ).checkpoint()
        step = F.struct(F.col("cost").alias("height"), F.lit(turn).alias("round"), F.col("into").alias("node"))
        path = F.when(F.col("into").isNull(), F.col("path")).otherwise(F.array_append("path", step)).alias("path")
        members = members.join(merges, "node", "left").select(key, into, path).checkpoint()
    rest = clusters.withColumn("round", F.lit(turn)).groupBy().applyInPandas(_remaining_merges, f"node long, steps {STEPS}")
    members = members.join(rest, "node").select(key, F.concat("path", "steps").alias("path")).checkpoint()
    # k clusters are left when the k - 1 costliest merges are undone.
    steps = members.select(F.explode("path").alias("step")).where("step.round > 0").distinct()
    costliest = [row.step for row in steps.orderBy(F.desc("step")).limit(max(ks) - 1).collect()]
    cuts = []
    for k in ks:
        left = F.col("path")
        if undone := costliest[:k - 1]:
            height, last, node = undone[-1]
            bound = F.struct(F.lit(height).alias("height"), F.lit(last).alias("round"), F.lit(node).cast("long").alias("node"))
            left = F.filter("path", _before(bound))
        cuts.append(F.struct(F.lit(k).alias("k"), F.array_max(left)["node"].alias("node")))
    found = members.select(key, F.explode(F.array(*cuts)).alias("cut")).select(key, "cut.*")
    numbers = found.select("k", "node").distinct().withColumn("cluster", F.row_number().over(Window.partitionBy("k").orderBy("node")) - 1)
    return found.join(numbers, ["k", "node"]).select(key, "k", "cluster")


def _grid_pairs(points: DataFrame, key: str, cols: Sequence[str], eps: float) -> DataFrame:
    """Pairs (a, b) with Euclidean distance <= eps, self pairs included.

    Candidates come from a grid on the first two coordinates with cell side
    eps: each point probes its own and the 8 surrounding cells, and the exact
    distance over all coordinates filters them.
    """
    c0, c1 = cols[0], cols[1]
    cells = points.withColumns({"_g0": F.floor(F.col(c0) / eps), "_g1": F.floor(F.col(c1) / eps)})
    probe = cells.select(
        F.col(key).alias("_a"), *[F.col(c).alias(f"a_{c}") for c in cols],
        F.explode(F.array(*[F.struct((F.col("_g0") + i).alias("_g0"), (F.col("_g1") + j).alias("_g1")) for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("_cell"),
    ).select("*", "_cell._g0", "_cell._g1").drop("_cell")
    target = cells.select(F.col(key).alias("_b"), *[F.col(c).alias(f"b_{c}") for c in cols], "_g0", "_g1")
    j = probe.join(target, ["_g0", "_g1"])
    d2 = sum((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in cols)
    return j.where(d2 <= eps * eps).select("_a", "_b")


def dbscan_counts(points: DataFrame, key: str, cols: Sequence[str], eps: float, min_samples: int) -> tuple[int, int]:
    """(number of clusters, number of noise points) of DBSCAN with radius eps.

    Core points have at least ``min_samples`` points (themselves included)
    within eps; clusters are connected components of core points, found by
    iterative min-label propagation with lineage cut by ``checkpoint``.
    """
    ensure_checkpoint_dir(points.sparkSession)
    pairs = _grid_pairs(points, key, cols, eps).checkpoint()
    deg = pairs.groupBy("_a").agg(F.count(F.lit(1)).alias("_deg"))
    core = deg.where(F.col("_deg") >= min_samples).select(F.col("_a").alias("id"))
    core_ids = core.checkpoint()
    edges = pairs.join(core_ids.withColumnRenamed("id", "_a"), "_a").join(core_ids.withColumnRenamed("id", "_b"), "_b")
    labels = core_ids.withColumn("label", F.col("id"))
    while True:
        prop = edges.join(labels.withColumnRenamed("id", "_b").withColumnRenamed("label", "_lb"), "_b").groupBy("_a").agg(
            F.min("_lb").alias("_m")
        )
        new = labels.join(prop.withColumnRenamed("_a", "id"), "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old")).count()
        labels = new
        if changed == 0:
            break
    n_clusters = labels.select("label").distinct().count()
    near_core = pairs.join(core_ids.withColumnRenamed("id", "_b"), "_b").select(F.col("_a").alias("id")).distinct()
    n_points = points.count()
    n_noise = n_points - near_core.count()
    return int(n_clusters), int(n_noise)
