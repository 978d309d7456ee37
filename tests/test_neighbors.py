"""Nearest neighbors against comparing every pair, on made-up points, and how few rows a search meets."""

import numpy as np

from basketry.operators import neighbors

COORDS = ["a", "b", "c"]


def mean_of_nearest(train, q, k):
    d = np.sqrt(((train[:, 1:4] - q) ** 2).sum(axis=1))
    return train[np.lexsort((train[:, 0], d))[:k], 4].mean()


def test_neighbors_equal_all_pairs_with_a_crowd_copies_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    crowd, spread = rng.normal(0, 0.001, (600, 3)), rng.uniform(-50, 50, (200, 3))
    places = np.vstack([crowd, spread, np.repeat(crowd[:1], 100, axis=0)]).round(6)
    train = np.column_stack([rng.permutation(len(places)), places, rng.integers(0, 900, len(places))])
    asked = np.vstack([crowd[:60] + 0.0001, spread[:20] + 1, [[900.0, 900, 900]], crowd[:1]]).round(6)
    columns = "id long, a double, b double, c double, y long"
    rows = spark.createDataFrame([(int(i), *map(float, x), int(y)) for i, *x, y in train], columns)
    test = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(asked)], "id long, a double, b double, c double")
    found = {r.id: r.predicted for r in neighbors.knn_mean_label(rows, test, "id", COORDS, "y").collect()}
    assert found == {i: mean_of_nearest(train, q, 5) for i, q in enumerate(asked)}


def test_fewer_rows_than_neighbors_and_none(spark):
    train = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 4), (2, 9.0, 0.0, 0.0, 8)], "id long, a double, b double, c double, y long")
    test = train.drop("y").limit(1)
    assert [r.predicted for r in neighbors.knn_mean_label(train, test, "id", COORDS, "y").collect()] == [6.0]
    assert neighbors.knn_mean_label(train.where("id > 2"), test, "id", COORDS, "y").collect() == []


def test_a_crowd_is_split_and_an_outlier_meets_few_blocks():
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 0.001, (20_000, 2)), rng.uniform(-50, 50, (2_000, 2))])
    x = np.column_stack([np.where(np.arange(len(x)) % 10, 7.0, x[:, 0]), x])
    blocks = neighbors.Blocks(x, 500)
    home = blocks.home(x)
    sizes = np.bincount(home)
    assert sizes.max() <= 500
    own = {int(b): x[home == b] for b in np.unique(home)}
    blocks.enclose({b: p.min(axis=0) for b, p in own.items()}, {b: p.max(axis=0) for b, p in own.items()}, 3)
    outlier = np.array([[7.0, 300.0, 300.0]])
    reach = np.sort(np.sqrt(((x - outlier) ** 2).sum(axis=1)))[4:5]
    assert sizes[blocks.within(outlier, reach)[1]].sum() < len(x) / 10
