"""Model jobs: quality against naive baselines, laws that hold at the optimum, and
likelihood code against brute-force evaluation."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators.clv import fit_bgnbd, fit_gamma_gamma, fit_pareto, hyp2f1, pareto_loglik
from basketry.operators.mixed import fit_random_slopes, reml_sums, reml_value
from basketry.operators.optimize import nelder_mead
from basketry.plans import churn, customer_value, demand, gap, traffic, wages, waits


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def wape(df, a, p):
    r = df.agg((F.sum(F.abs(F.col(a) - F.col(p))) / F.sum(a)).alias("w")).first()
    return r.w


def test_pooled_demand_forecast_beats_incumbent(spark, sf001):
    f = demand.zone_daily_demand_forecast(spark, sf001)
    assert f.where("predicted < 0").count() == 0
    assert wape(f, "actual", "predicted") < wape(f, "actual", "incumbent")


def test_traffic_backtest_beats_comparable_day(spark, sf001):
    from basketry.sources.tables import Tables

    t = Tables(spark, sf001)
    bt = traffic.traffic_daily_backtest(spark, sf001).cache()
    assert bt.where("predicted < 0").count() == 0
    months = bt.select("origin_month", (F.year("day") * 100 + F.month("day")).alias("m")).distinct().collect()
    assert all(r.origin_month == r.m for r in months)
    design = traffic.daily_design_frame(t).select("store_id", F.col("day").alias("comparable_day"), F.col("traffic").alias("naive"))
    naive = bt.join(t.calendar_days.select("day", "comparable_day"), "day").join(design, ["store_id", "comparable_day"], "left")
    assert traffic.mean_ape(bt) < traffic.mean_ape(naive, "actual", "naive")


def test_traffic_deliverable_shape(spark, sf001):
    d = traffic.traffic_forecast_deliverable(spark, sf001)
    n_stores = traffic.traffic_store_history(spark, sf001).count()
    assert d.count() == n_stores * 28 * 24
    assert d.where("pred_in < 0 or pred_out < 0").count() == 0
    assert d.select("model_date").distinct().count() == 1


@pytest.mark.parametrize("size", ["sf001", "sf01"])
def test_sales_log_ratio_beats_comparable_day(spark, size, request):
    f = traffic.store_sales_logratio_forecast(spark, request.getfixturevalue(size))
    r = f.agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.col("actual")).alias("m"),
        F.avg(F.abs(F.col("actual") - F.col("comparable")) / F.col("actual")).alias("c"),
    ).first()
    assert r.m < r.c


def test_churn_curve_laws(spark, sf001):
    c = sorted(churn.churn_impact_model(spark, sf001).collect(), key=lambda r: r.delta)
    assert [r.delta for r in c] == [-20, -10, 0, 10, 20]
    assert abs(c[2].mean_change) < 1e-12
    diffs = [b.mean_churn - a.mean_churn for a, b in zip(c, c[1:])]
    assert all(d >= 0 for d in diffs) or all(d <= 0 for d in diffs)


def test_visit_change_models_not_worse_than_mean(spark, sf001):
    from basketry.sources.tables import Tables

    _, rep = churn.visit_change_models(Tables(spark, sf001))
    for name in ("lasso", "elastic_net"):
        assert rep[name]["test_mse"] <= rep[name]["baseline_mse"] + 1e-9


def test_kmeans_labels_are_a_fixed_point(spark, sf001):
    from basketry.sources.tables import Tables

    km = wages.wage_kmeans_sweep(spark, sf001).toPandas()
    pts = wages.cluster_points(Tables(spark, sf001)).drop("features").toPandas().set_index("store_id")
    for k, g in km.groupby("k"):
        x = pts.loc[g["store_id"]].to_numpy()
        lab = g["cluster"].to_numpy()
        assert len(set(lab)) == k
        means = np.array([x[lab == c].mean(axis=0) for c in range(k)])
        d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
        assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9)
        assert g["inertia"].iloc[0] == pytest.approx(d[np.arange(len(x)), lab].sum(), rel=1e-9)


def brute_dbscan(x, eps, min_samples):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    label = -np.ones(len(x), dtype=int)
    c = 0
    for i in range(len(x)):
        if core[i] and label[i] < 0:
            stack = [i]
            label[i] = c
            while stack:
                j = stack.pop()
                for k in np.where(nb[j] & core)[0]:
                    if label[k] < 0:
                        label[k] = c
                        stack.append(k)
            c += 1
    near = (nb & core[None, :]).any(axis=1)
    return c, int((~near).sum())


def test_dbscan_matches_brute_force(spark):
    from basketry.operators.clustering import dbscan_counts

    rng = np.random.default_rng(3)
    # Two made-up dense blobs and scattered noise in three dimensions.
    x = np.vstack([rng.normal(0, 0.1, (30, 3)), rng.normal(2, 0.1, (25, 3)), rng.uniform(-3, 5, (10, 3))])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double")
    for eps in (0.2, 0.5, 1.5):
        assert dbscan_counts(df, "id", ["a", "b", "c"], eps, 10) == brute_dbscan(x, eps, 10)


def dense_reml(groups, theta):
    s2 = math.exp(theta[0])
    L = np.array([[math.exp(theta[1]), 0.0], [theta[2], math.exp(theta[3])]])
    D = L @ L.T
    A = np.zeros((2, 2))
    b = np.zeros(2)
    total = 0.0
    quad = 0.0
    for X, y in groups:
        V = X @ D @ X.T + s2 * np.eye(len(y))
        Vi = np.linalg.inv(V)
        total += np.linalg.slogdet(V)[1]
        A += X.T @ Vi @ X
        b += X.T @ Vi @ y
        quad += y @ Vi @ y
    beta = np.linalg.solve(A, b)
    return total + np.linalg.slogdet(A)[1] + quad - beta @ b


def test_reml_from_group_statistics_equals_dense_form():
    rng = np.random.default_rng(5)
    groups = []
    S, c, yy, n = [], [], [], []
    for g in range(6):
        m = 8 + g
        x = rng.uniform(0, 3, m)
        X = np.column_stack([np.ones(m), x])
        y = 2 + rng.normal(0, 0.5) + (1 + rng.normal(0, 0.3)) * x + rng.normal(0, 0.4, m)
        groups.append((X, y))
        S.append(X.T @ X)
        c.append(X.T @ y)
        yy.append(y @ y)
        n.append(m)
    theta = np.array([math.log(0.2), math.log(0.5), 0.1, math.log(0.3)])
    got = reml_value(reml_sums(theta, np.array(S), np.array(c), np.array(yy), np.array(n, dtype=float)))
    assert got == pytest.approx(dense_reml(groups, theta), rel=1e-9)


def exact_lines(groups):
    """Each group's line at the best variances that a simplex search finds on the statistics of all groups."""
    S, c = np.array([X.T @ X for X, _ in groups]), np.array([X.T @ y for X, y in groups])
    yy, n = np.array([y @ y for _, y in groups]), np.array([float(len(y)) for _, y in groups])
    searches = [nelder_mead(lambda th: reml_value(reml_sums(th, S, c, yy, n)), np.array(start), tol=1e-12, max_iter=2000, restarts=2)
                for start in ([0.0, 0.0, 0.0, 0.0], [2.0, 1.0, -0.5, -1.0])]
    theta, _ = min(searches, key=lambda found: found[1])
    D = np.array([[math.exp(theta[1]), 0.0], [theta[2], math.exp(theta[3])]])
    D = D @ D.T
    shrink = np.linalg.inv(math.exp(theta[0]) * np.eye(2) + D @ S) @ D
    A = (S - S @ shrink @ S).sum(axis=0)
    beta = np.linalg.solve(A, (c - np.einsum("gij,gjk,gk->gi", S, shrink, c)).sum(axis=0))
    return beta + np.einsum("gij,gj->gi", shrink, c - S @ beta)


def test_mixed_model_equals_exact_solution(spark):
    rng = np.random.default_rng(8)
    groups, rows = [], []
    for g in range(30):
        x = rng.uniform(0, 40, 6 + g % 5)
        y = 300 + rng.normal(0, 25) + (4 + rng.normal(0, 1.5)) * x + rng.normal(0, 20, len(x))
        groups.append((np.column_stack([np.ones(len(x)), x / 20]), y / 30))
        rows += [(g, float(a), float(b)) for a, b in zip(x, y)]
    rows += [(0, None, 5.0), (99, 1.0, None)]
    got = fit_random_slopes(spark.createDataFrame(rows, "g long, x double, y double"), "g", "x", "y").orderBy("g").collect()
    want = exact_lines(groups) * [30, 30 / 20]
    assert [r.g for r in got] == list(range(30))
    assert np.array([[r.intercept, r.slope] for r in got]) == pytest.approx(want, rel=1e-4)


def test_mixed_wait_model_equals_exact_solution(spark, sf001):
    waits_of = waits.wait_time_targets(spark, sf001).toPandas().astype({"ratio": float, "median_wait": float})
    groups = [(np.column_stack([np.ones(len(z)), z["ratio"]]), z["median_wait"].to_numpy()) for _, z in waits_of.groupby("zone_id")]
    got = waits.mixed_wait_model(spark, sf001).orderBy("zone_id").collect()
    assert np.array([[r.intercept, r.slope] for r in got]) == pytest.approx(exact_lines(groups), rel=1e-3, abs=1e-3)


def test_mixed_model_without_rows(spark):
    assert fit_random_slopes(spark.createDataFrame([], "g long, x double, y double"), "g", "x", "y").count() == 0


def test_pareto_likelihood_against_numeric_integral():
    r, alpha, s, beta = 0.8, 4.0, 0.6, 9.0
    x = np.array([0.0, 2.0, 7.0, 30.0])
    tx = np.array([0.0, 5.0, 20.0, 40.0])
    T = np.array([30.0, 30.0, 52.0, 60.0])
    got = pareto_loglik((r, alpha, s, beta), x, tx, T)
    for i in range(4):
        u = np.linspace(tx[i], T[i], 400001)
        f = (alpha + u) ** -(r + x[i]) * (beta + u) ** -(s + 1)
        h = u[1] - u[0]
        integral = float(h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum()))
        like = math.exp(math.lgamma(r + x[i]) - math.lgamma(r)) * alpha ** r * beta ** s * (
            (alpha + T[i]) ** -(r + x[i]) * (beta + T[i]) ** -s + s * integral
        )
        assert got[i] == pytest.approx(math.log(like), rel=1e-9)


def test_hypergeometric_series_converges_near_one():
    # 2F1(1, 1; 2; z) = -ln(1 - z) / z
    z = np.array([0.0, 0.5, 0.999, 0.9999])
    expected = [1.0, *(-np.log1p(-z[1:]) / z[1:])]
    assert hyp2f1(1, 1, 2, z) == pytest.approx(expected, rel=1e-9)


def test_bgnbd_recovers_planted_parameters(spark):
    rng = np.random.default_rng(11)
    r, alpha, a, b = 0.6, 3.0, 0.8, 2.5
    n = 20000
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    T = rng.uniform(20, 60, n)
    xs, txs = np.zeros(n), np.zeros(n)
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam[i]) if lam[i] > 0 else np.inf
            if t > T[i]:
                break
            x += 1
            last = t
            if rng.uniform() < p[i]:
                break
        xs[i], txs[i] = x, last
    params, _ = fit_bgnbd(spark.createDataFrame(pd.DataFrame({"frequency": xs, "recency": txs, "T": T})))
    assert params == pytest.approx([r, alpha, a, b], rel=0.25)


def test_pareto_recovers_planted_parameters(spark):
    rng = np.random.default_rng(12)
    r, alpha, s, beta = 1.2, 5.0, 1.5, 20.0
    n = 20000
    lam, mu = rng.gamma(r, 1 / alpha, n), rng.gamma(s, 1 / beta, n)
    T = rng.uniform(30, 80, n)
    active = np.minimum(T, rng.exponential(1 / mu))
    x = rng.poisson(lam * active)
    # The last of x uniform purchase times.
    tx = np.where(x > 0, active * rng.uniform(size=n) ** (1 / np.maximum(x, 1)), 0.0)
    params, _ = fit_pareto(spark.createDataFrame(pd.DataFrame({"frequency": x, "recency": tx, "T": T})))
    assert params == pytest.approx([r, alpha, s, beta], rel=0.25)


def test_gamma_gamma_recovers_planted_parameters(spark):
    rng = np.random.default_rng(13)
    p, q, v = 6.0, 4.0, 15.0
    x = rng.integers(1, 20, 30000)
    money = rng.gamma(p * x, 1 / (x * rng.gamma(q, 1 / v, len(x))))
    params = fit_gamma_gamma(spark.createDataFrame(pd.DataFrame({"frequency": x, "money": money})))
    # Standard errors of p, q and v are 6%, 1% and 6% for these many buyers.
    assert params == pytest.approx([p, q, v], rel=0.2) and params[1] == pytest.approx(q, rel=0.04)


def test_clv_outputs(spark, sf001):
    c = customer_value.customer_lifetime_value(spark, sf001)
    r = c.agg(F.min("expected_purchases").alias("p"), F.min("expected_money").alias("m"), F.count("*").alias("n")).first()
    assert r.p >= 0 and r.m > 0 and r.n > 0


def test_gap_models_not_worse_than_naive(spark, sf01):
    from basketry.sources.tables import Tables

    m = gap.train_score_frame(Tables(spark, sf01)).toPandas()
    best = np.minimum(m["ridge_holdout_mae"], m["trees_holdout_mae"])
    assert best.mean() <= m["naive_holdout_mae"].mean()


def test_gap_backtest_beats_naive(spark, sf01):
    report = {r["model"]: r for r in gap.gap_backtest_report(spark, sf01).collect()}
    assert report["naive"]["n"] >= 500
    assert max(report["ridge"]["mae"], report["trees"]["mae"]) < report["naive"]["mae"]


def test_gap_models_learn_only_labels_known_in_time():
    hours = pd.date_range("2025-06-01", periods=48, freq="h")
    rows = pd.DataFrame({"hour_start": hours, "label": 1.0})
    known = gap._known_before(rows, hours[24])
    assert known["hour_start"].max() == hours[20]


def test_hourly_traffic_backtest_beats_the_comparable_day(spark, sf001):
    from basketry.operators.metrics import wmape_smape
    from basketry.sources.tables import Tables

    hours = traffic.hourly_backtest_frame(Tables(spark, sf001)).checkpoint()
    scores = traffic.hourly_backtest_scores(hours)
    naive = wmape_smape(hours.where("comparable is not null"), ["store_id", "direction"], "day", "actual", "comparable")
    ours, split, rows = scores.agg(F.avg("wmape"), F.avg("split_wmape"), F.count("*")).first()
    assert rows > 0 and split < ours < naive.agg(F.avg("wmape")).first()[0]
