"""Least-squares effects and column summaries against direct computation."""

import numpy as np
import pytest

from basketry.plans.churn import EFFECT_FEATURES, least_squares_terms, visit_change_ols
from basketry.plans.measures import summarize_columns


def test_least_squares_terms_equal_the_dense_fit():
    rng = np.random.default_rng(3)
    z = rng.normal(size=(40, 3))
    z = np.column_stack([z, z[:, 0] + z[:, 1], np.full(40, 7.0)])
    y = 2 + z[:, 0] - 3 * z[:, 2] + rng.normal(size=40)
    centered = z - z.mean(axis=0)
    terms, r2 = least_squares_terms(40, centered.T @ centered, centered.T @ (y - y.mean()), ((y - y.mean()) ** 2).sum(), y.mean())
    design = np.column_stack([np.ones(40), centered[:, :3]])
    weights, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / 36)
    assert [t[0] for t in terms[:4]] == pytest.approx(weights)
    assert [t[1] for t in terms[:4]] == pytest.approx(errors)
    assert terms[4:] == [(None, None, None)] * 2
    assert r2 == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum())


def test_visit_change_effects_cover_each_type(spark, sf001):
    rows = visit_change_ols(spark, sf001).collect()
    assert rows and len(rows) == len({r["type_code"] for r in rows}) * (len(EFFECT_FEATURES) + 1)
    assert all(0 <= r["r2"] <= 1 for r in rows if r["r2"] is not None)


def test_column_summaries(spark):
    rng = np.random.default_rng(4)
    few, many = [3.0, 1.0, None, 10.0], rng.exponential(size=30_000)
    (row,) = summarize_columns(spark.createDataFrame([(x,) for x in few], "a double"), ["a"])
    assert row == pytest.approx(("a", 3, 14 / 3, np.std([3, 1, 10], ddof=1), 1, 2, 3, 6.5, 10))
    (row,) = summarize_columns(spark.createDataFrame([(float(x),) for x in many], "a double"), ["a"])
    for value, q in zip(row[5:8], (0.25, 0.5, 0.75)):
        assert np.quantile(many, q - 0.01) <= value <= np.quantile(many, q + 0.01)
    assert summarize_columns(spark.createDataFrame([(None,)], "a int"), ["a"]) == [("a", 0, *[None] * 7)]
