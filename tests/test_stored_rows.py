"""Fits and profiles keep their tasks few and small, however many steps their rows come from."""

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from basketry.operators import aggregates, clustering
from basketry.operators.models import stored_for_fitting
from basketry.plans import sessions


def test_few_rows_for_a_fit_take_one_partition(spark):
    rows = stored_for_fitting(spark.range(100).repartition(50))
    assert rows.rdd.getNumPartitions() == 1
    assert sorted(r.id for r in rows.collect()) == list(range(100))


def test_profile_counts_with_rows_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "PROFILE_ROWS", 3)
    rows = [(1, "a", [1]), (1, "a", [1]), (1, "a", [2]), (None, "b", None), (None, "b", None), (2, None, [1])]
    df = spark.createDataFrame(rows, "x long, y string, lines array<long>")
    found = {r.column: tuple(r)[1:] for r in aggregates.column_profile(df, ["x", "y"]).collect()}
    assert found == {"x": (6, 2, 2, 2), "y": (6, 1, 2, 2)}
    assert aggregates.column_profile(df.limit(0), ["x"]).collect()[0][1:] == (0, 0, 0, 0)


def test_daily_users_hold_one_sketch_at_a_time(spark, sf0001):
    found = sessions.approx_daily_active_users(spark, sf0001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "approx_count_distinct" in line]
    assert found.groupBy("zone_id", "day").count().where("count > 1").isEmpty()


def test_one_block_of_ward_clusters_takes_few_jobs(spark):
    points = spark.range(200).select("id", F.rand(1).alias("a"), F.rand(2).alias("b"))
    spark.sparkContext.setJobGroup("ward", "clusters of one block")
    assert clustering.ward_labels(points, "id", ["a", "b"], (7,)).count() == 200
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("ward"))
    spark.sparkContext.setJobGroup("other", "")
    assert jobs < 40


class _Watched(GBTRegressor):
    def __init__(self, fitted, **settings):
        super().__init__(**settings)
        self.fitted = fitted

    def fit(self, rows):
        self.fitted.append(rows)
        return super().fit(rows)
