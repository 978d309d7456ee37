"""Text imports, time parsing, observed holidays, and backtests that must not see the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from basketry.functions.timefn import parse_time
from basketry.plans import imports, model_choice
from basketry.sources.tables import MissingColumnsError


def test_parse_time(spark):
    texts = ["2025-06-01T09:00:00-05:00", " 2025-06-01 09:00:00 ", "1748768400", "1748768400123", "unknown", "", None, "2025-13-01T09:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t")).collect()
    assert [r[0] for r in rows] == [dt.datetime(2025, 6, 1, 9)] * 4 + [None] * 4


def test_traffic_exports(spark, tmp_path):
    # Made-up export files with untidy headings, quotes and unreadable lines.
    (tmp_path / "store_7.csv").write_text('Counted At, VISITORS-in,visitors_out.\n2025-06-01T09:00:00-05:00,3,\nunknown,1,2\n2025-06-01T09:00:00-05:00,3,\n')
    (tmp_path / "store_12.csv").write_text('note,visitors out,"counted, at",Visitors (in)\n"a, b",4,2025-06-01T10:00:00+02:00,x\n')
    counts, unreadable = imports.read_traffic_exports(spark, str(tmp_path))
    assert sorted(tuple(r) for r in counts.collect()) == [
        (7, dt.datetime(2025, 6, 1, 9), 3, None), (12, dt.datetime(2025, 6, 1, 10), None, 4)]
    assert [tuple(r) for r in unreadable.collect()] == [("store_7.csv", "unknown,1,2")]
    (tmp_path / "store_9.csv").write_text("counted at\n2025-06-01T09:00:00Z\n")
    with pytest.raises(MissingColumnsError, match="store_9.csv: visitors in, visitors out"):
        imports.read_traffic_exports(spark, str(tmp_path))


def test_schedule_sheets(spark, tmp_path):
    preamble = "All stores\n\n"
    (tmp_path / "a.csv").write_text(f"{preamble}Store #,2025-01-02,Notes,2025-01-01\n5,9a - 10p,x,Closed\n6,,,\n,1,1,1\n")
    (tmp_path / "b.csv").write_text(f"{preamble}2025-07-01,Store #\n8a - 9p,6\n")
    rows = imports.read_schedule_sheets(spark, str(tmp_path), preamble=2).collect()
    assert sorted((r.store_id, str(r.day), r.hours_text, r.open_hour, r.close_hour) for r in rows) == [
        (5, "2025-01-01", "Closed", None, None), (5, "2025-01-02", "9a - 10p", 9, 22), (6, "2025-07-01", "8a - 9p", 8, 21)]


def test_trees_stop_once_the_error_no_longer_falls():
    assert model_choice.trees_to_keep([5, 4, 3, 3, 4, 4, 2], patience=3) == 3
    assert model_choice.trees_to_keep([5, 4, 3, 3, 2, 4, 4], patience=3) == 5


def test_cutoff_is_two_months_back():
    assert [model_choice.cutoff(m) for m in (202502, 202501, 202504)] == [
        dt.date(2024, 12, 31), dt.date(2024, 11, 30), dt.date(2025, 2, 28)]


def test_features_ignore_days_after_the_cutoff(spark):
    until = dt.date(2025, 2, 28)
    rows = [(1, until + dt.timedelta(days=i), float(v), until + dt.timedelta(days=i - 7), 50.0, i % 7)
            for i, v in [*((-k, 10) for k in range(30)), (3, 999), (40, 999)]]
    days = spark.createDataFrame(rows, "store_id long, day date, v double, comparable_day date, comparable double, weekday int")
    found = {r.day: r for r in model_choice.with_features(days, "v", until).collect()}
    assert {r.level for r in found.values()} == {10.0}
    assert found[until + dt.timedelta(days=3)].comparable_ratio == 5.0
    assert found[until + dt.timedelta(days=40)].comparable_ratio == -1.0


def test_traffic_models_beat_the_comparable_day(spark, sf001):
    rows = model_choice.traffic_model_comparison(spark, sf001).where("comparable_mape is not null")
    forest, boosted, comparable = rows.agg(F.avg("forest_mape"), F.avg("boosted_mape"), F.avg("comparable_mape")).first()
    assert forest < comparable and boosted < comparable
