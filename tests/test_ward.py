"""Ward clusters against one cheapest merge after another, on made-up points."""

import numpy as np
from pyspark.sql import functions as F

from basketry.operators import clustering
from basketry.plans import wages


def greedy_ward(x, k):
    """The k sets of rows left after merging the cheapest pair of clusters again and again."""
    sets, means, sizes = [{i} for i in range(len(x))], x.copy(), np.ones(len(x))
    while len(sets) > k:
        cost = ((means[:, None] - means[None]) ** 2).sum(axis=2) * sizes[:, None] * sizes / (sizes[:, None] + sizes)
        np.fill_diagonal(cost, np.inf)
        i, j = sorted(np.unravel_index(cost.argmin(), cost.shape))
        means[i] = (means[i] * sizes[i] + means[j] * sizes[j]) / (sizes[i] + sizes[j])
        sizes[i] += sizes[j]
        sets[i] |= sets.pop(j)
        means, sizes = np.delete(means, j, axis=0), np.delete(sizes, j)
    return {frozenset(s) for s in sets}


def clusters_of(labels, k):
    found = {}
    for r in labels:
        if r.k == k:
            found.setdefault(r.cluster, set()).add(r.id)
    assert sorted(found) == list(range(len(found)))
    return {frozenset(s) for s in found.values()}


def labelled(spark, x, ks):
    rows = [(i, *map(float, p)) for i, p in enumerate(x)]
    return clustering.ward_labels(spark.createDataFrame(rows, "id long, a double, b double"), "id", ["a", "b"], ks).collect()


def test_ward_equals_greedy_merging_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 120)
    x = np.random.default_rng(4).normal(size=(300, 2))
    labels = labelled(spark, x, (1, 7, 40))
    assert len(labels) == 900
    for k in (1, 7, 40):
        assert clusters_of(labels, k) == greedy_ward(x, k)


def test_estimated_size_grows_little_with_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 30)
    points = spark.range(200).select("id", F.rand(1).alias("a"), F.rand(2).alias("b"))
    labels = clustering.ward_labels(points, "id", ["a", "b"], (7,))
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 1_000


def test_equal_points_and_few_points(spark):
    labels = labelled(spark, np.array([[0, 0], [0, 0], [5, 5], [0, 0], [5, 6]]), (2, 8))
    assert clusters_of(labels, 2) == {frozenset({0, 1, 3}), frozenset({2, 4})}
    assert clusters_of(labels, 8) == {frozenset({0, 1, 3}), frozenset({2}), frozenset({4})}
    assert labelled(spark, np.empty((0, 2)), (2,)) == []


def test_cluster_profile_counts_every_store(spark, sf001):
    labels = wages.wage_ward_clusters(spark, sf001).where("k = 8")
    profile = wages.wage_cluster_profile(spark, sf001).collect()
    assert {r.cluster for r in profile} == {r.cluster for r in labels.select("cluster").distinct().collect()}
    for metric in {r.metric for r in profile}:
        assert sum(r.n_stores for r in profile if r.metric == metric) == labels.count()
    assert all(0 <= r.share_above_1 <= 1 for r in profile)
