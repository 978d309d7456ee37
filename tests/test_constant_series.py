"""Correlations where one side never changes."""

from basketry.operators.aggregates import pairwise_correlations
from basketry.operators.metrics import direction_scores


def test_constant_series_have_no_correlation(spark):
    rows = [("flat", 1.0, 5.0), ("flat", 2.0, 5.0), ("rising", 1.0, 2.0), ("rising", 2.0, 4.0), ("rising", None, 9.0)]
    series = spark.createDataFrame(rows, "zone string, actual double, predicted double")
    found = {r["zone"]: r["corr"] for r in direction_scores(series, ["zone"], "actual", "predicted").collect()}
    assert found["flat"] is None and abs(found["rising"] - 1) < 1e-12
    flat = series.filter("zone = 'flat'")
    assert pairwise_correlations(flat, ["actual", "predicted"]).count() == 0
