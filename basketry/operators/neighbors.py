"""Exact nearest neighbors of many rows among many, searched in blocks of rows that lie close together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir

# Rows of one block, about, and rows that choose where blocks are split.
BLOCK_ROWS = 5_000
SPLIT_ROWS = 200_000


class Blocks:
    """Space halved again and again; node i's halves are ``child[i]`` and the one after, a block's child is itself."""

    def __init__(self, points: np.ndarray, most: int):
        self.axis, self.value, self.child = [0], [np.inf], [0]
        open_nodes = [(0, points)]
        while open_nodes:
            node, p = open_nodes.pop()
            if len(p) <= most:
                continue
            for axis in np.argsort(-np.ptp(p, axis=0)):
                x = np.sort(p[:, axis])
                middle = x[len(x) // 2]
                below, upto = np.searchsorted(x, middle), np.searchsorted(x, middle, side="right")
                left = below if below >= len(x) - upto else upto
                # Where most rows share a coordinate, another one splits them better.
                if min(left, len(x) - left) * 16 >= len(x):
                    first, at = len(self.axis), x[left - 1]
                    self.axis[node], self.value[node], self.child[node] = int(axis), at, first
                    self.axis += [0, 0]
                    self.value += [np.inf, np.inf]
                    self.child += [first, first + 1]
                    low = p[:, axis] <= at
                    open_nodes += [(first, p[low]), (first + 1, p[~low])]
                    break
        self.axis, self.value, self.child = np.array(self.axis), np.array(self.value), np.array(self.child)

    def enclose(self, lows: dict[int, Sequence[float]], highs: dict[int, Sequence[float]], d: int) -> None:
        """Take the bounds of the rows in each block; a node's bounds hold those of its halves."""
        self.low, self.high = np.full((len(self.axis), d), np.inf), np.full((len(self.axis), d), -np.inf)
        for node in reversed(range(len(self.axis))):
            if node in lows:
                self.low[node], self.high[node] = lows[node], highs[node]
            elif (c := self.child[node]) != node:
                self.low[node], self.high[node] = self.low[c:c + 2].min(axis=0), self.high[c:c + 2].max(axis=0)

    def home(self, x: np.ndarray) -> np.ndarray:
        """The block that each row lies in."""
        node, rows = np.zeros(len(x), dtype=int), np.arange(len(x))
        while True:
            down = self.child[node] + (x[rows, self.axis[node]] > self.value[node])
            if (down == node).all():
                return node
            node = down

    def within(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, block) for each block with bounds no farther from the row than its reach."""
        row, node, found = np.arange(len(x)), np.zeros(len(x), dtype=int), []
        while len(row):
            gap = np.maximum(np.maximum(self.low[node] - x[row], x[row] - self.high[node]), 0.0)
            near = _distance(gap.T) <= reach[row]
            row, node = row[near], node[near]
            ends = self.child[node] == node
            found.append((row[ends], node[ends]))
            row, node = np.repeat(row[~ends], 2), np.repeat(self.child[node[~ends]], 2)
            node[1::2] += 1
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (row, node)


def _distance(gaps) -> np.ndarray:
    return np.sqrt(sum(gap ** 2 for gap in gaps))


def _search(asked: DataFrame, points: DataFrame, x: Sequence[str], k: int) -> DataFrame:
    """For each row and block asked, the block's k nearest points within ``_reach``, and those as near as the last."""

    def nearest(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        q, p, found = rows[x].to_numpy(), block[x].to_numpy(), []
        step = max(1, 2_000_000 // max(1, len(p)))
        for start in range(0, len(q) if len(p) else 0, step):
            d = _distance(a[:, None] - b[None, :] for a, b in zip(q[start:start + step].T, p.T))
            reach = rows["_reach"].to_numpy()[start:start + step]
            if len(p) > k:
                reach = np.minimum(reach, np.partition(d, k - 1, axis=1)[:, k - 1])
            i, j = np.nonzero(d <= reach[:, None])
            found.append(pd.DataFrame({
                "_q": rows["_q"].to_numpy()[start + i], "_d": d[i, j], "_t": block["_t"].to_numpy()[j], "_y": block["_y"].to_numpy()[j],
            }))
        return pd.concat(found) if found else pd.DataFrame({"_q": [], "_d": [], "_t": [], "_y": []})

    # Many rows that ask for the same block are dealt to several tasks, each with the block's points.
    parts = asked.groupBy("_block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_parts"))
    asked = asked.join(parts, "_block").withColumn("_part", F.pmod(F.xxhash64("_q"), "_parts").cast("int")).drop("_parts")
    each = parts.select("_block", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    offered = points.join(each, "_block")
    types = f"_q {asked.schema['_q'].dataType.simpleString()}, _d double, _t {points.schema['_t'].dataType.simpleString()}, _y double"
    return asked.groupBy("_block", "_part").cogroup(offered.groupBy("_block", "_part")).applyInPandas(nearest, types)


def _mean_without_place(train: DataFrame, test: DataFrame, key: str, coords: Sequence[str], label: str, k: int) -> DataFrame:
    """Test rows that lack a coordinate: mean label of the first training rows, by key, that lack the same ones.

    No distance tells those apart.  A row counts three times for each coordinate it lacks, up to k in all.
    """
    lacking = F.array(*[F.col(c).isNull() for c in coords]).alias("_lacks")
    some = F.array_contains("_lacks", True)
    first = train.select(F.col(key).alias("_t"), F.col(label).alias("_y"), lacking).where(some)
    first = first.withColumn("_r", F.row_number().over(Window.partitionBy("_lacks").orderBy("_t"))).where(F.col("_r") <= k)
    times = F.pow(F.lit(3), F.size(F.filter("_lacks", lambda lacks: lacks)))
    first = first.withColumn("_w", F.least(times, k - (F.col("_r") - 1) * times)).where("_w > 0")
    means = first.groupBy("_lacks").agg((F.sum(F.col("_y") * F.col("_w")) / F.sum("_w")).alias("predicted"))
    return test.select(key, lacking).where(some).join(means, "_lacks").select(key, "predicted")


def knn_mean_label(train: DataFrame, test: DataFrame, key: str, coords: Sequence[str], label: str, k: int = 5) -> DataFrame:
    """Exact mean label of the k nearest training rows (Euclidean, ties by smaller key).

    Training rows are dealt to blocks of about equal size, small where they lie
    dense.  Each test row is compared with its own block, then with those
    others that reach nearer than the k-th neighbor found so far.
    """
    ensure_checkpoint_dir(train.sparkSession)
    x = [f"_x{i}" for i in range(len(coords))]
    places = [F.col(c).cast("double").alias(n) for c, n in zip(coords, x)]
    points = train.select(F.col(key).alias("_t"), F.col(label).cast("double").alias("_y"), *places).dropna(subset=x)
    # Of the rows at one place, only the k smallest keys can be among the nearest.
    same_place = Window.partitionBy(*x).orderBy("_t")
    points = points.withColumn("_r", F.row_number().over(same_place)).where(F.col("_r") <= k).drop("_r").checkpoint()
    number = max(1, points.count())
    share = min(1.0, SPLIT_ROWS / number)
    sample = points.select(*x).sample(share, seed=1).toArrow()
    blocks = Blocks(np.column_stack([c.to_numpy() for c in sample.columns]), max(2 * k, int(BLOCK_ROWS * share)))

    @F.pandas_udf("int")
    def home(place: pd.DataFrame) -> pd.Series:
        return pd.Series(blocks.home(place.to_numpy()))

    points = points.withColumn("_block", home(F.struct(*x)))
    bounds = points.groupBy("_block").agg(F.array(*map(F.min, x)).alias("low"), F.array(*map(F.max, x)).alias("high")).collect()
    blocks.enclose({b["_block"]: b.low for b in bounds}, {b["_block"]: b.high for b in bounds}, len(x))

    @F.pandas_udf("array<int>")
    def others(place: pd.DataFrame, own: pd.Series, reach: pd.Series) -> pd.Series:
        row, block = blocks.within(place.to_numpy(), reach.to_numpy())
        keep = block != own.to_numpy()[row]
        order = np.argsort(row[keep], kind="stable")
        return pd.Series(np.split(block[keep][order], np.searchsorted(row[keep][order], np.arange(1, len(place)))))

    asked = test.select(F.col(key).alias("_q"), *places).dropna(subset=x).withColumn("_block", home(F.struct(*x)))
    asked = asked.withColumn("_reach", F.lit(float("inf"))).checkpoint()
    near = _search(asked, points, x, k).checkpoint()
    reach = near.groupBy("_q").agg(F.when(F.count(F.lit(1)) >= k, F.max("_d")).alias("_last"))
    asked = asked.join(reach, "_q", "left").withColumn("_reach", F.coalesce("_last", "_reach"))
    asked = asked.withColumn("_block", F.explode(others(F.struct(*x), "_block", "_reach"))).drop("_last").checkpoint()
    found = near.unionByName(_search(asked, points, x, k))
    rank = F.row_number().over(Window.partitionBy("_q").orderBy("_d", "_t"))
    nearest = found.withColumn("_r", rank).where(F.col("_r") <= k)
    means = nearest.groupBy(F.col("_q").alias(key)).agg(F.avg("_y").alias("predicted"))
    return means.unionByName(_mean_without_place(train, test, key, coords, label, k))
