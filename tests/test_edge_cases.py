"""Hand-computed cases for the semantic traps, with small tables the tests build."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from basketry.functions.timefn import closing_hour, shift_month
from basketry.operators.aggregates import crosstab_share, grouped_quantile
from basketry.operators.metrics import wmape_smape
from basketry.operators.relational import day_number, time_lags, upsert
from basketry.plans import sessions, traffic
from basketry.plans.experiments import block_assign
from basketry.plans.wages import scale_trend, trend_frame
from basketry.sources.tables import MissingColumnsError, Tables, require_columns
from tests.tiny import day, ts, write_tables


def test_closing_hour_previous_hour_on_the_hour(spark):
    df = spark.createDataFrame(
        [(ts("2025-03-02 10:00:00"),), (ts("2025-03-02 10:00:01"),), (ts("2025-03-02 00:00:00"),), (None,)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(closing_hour("t")).collect()]
    assert got == [ts("2025-03-02 09:00:00"), ts("2025-03-02 10:00:00"), ts("2025-03-01 23:00:00"), None]


def test_shift_month(spark):
    r = spark.createDataFrame([(201801,), (202503,)], "m int").select(shift_month("m", -2).alias("x")).collect()
    assert [x.x for x in r] == [201711, 202501]


def test_lag_matches_on_date_not_row(spark):
    # Values on days 1 and 9: a 7-day lag exists for neither.
    df = spark.createDataFrame([(1, day("2024-01-01"), 5.0), (1, day("2024-01-09"), 7.0)], "k int, d date, v double")
    out = time_lags(df, ["k"], day_number("d"), "v", {"lag_7": -7}).collect()
    assert all(r.lag_7 is None for r in out)
    df2 = spark.createDataFrame([(1, day("2024-01-01"), 5.0), (1, day("2024-01-08"), 7.0)], "k int, d date, v double")
    out2 = {r.d: r.lag_7 for r in time_lags(df2, ["k"], day_number("d"), "v", {"lag_7": -7}).collect()}
    assert out2[day("2024-01-08")] == 5.0


def test_opening_hours_mask(spark):
    folder = write_tables(
        {
            "store_hours": [
                {"store_id": 1, "week_start": day("2025-03-03"), "mon": "9a - 10p", "tue": "Closed", "wed": "9a-10p",
                 "thu": " 9a - 10p ", "fri": None, "sat": "24 hours", "sun": "9:30a - 9p"},
            ],
            "store_traffic": [
                {"store_id": 1, "count_date": day("2025-03-03"), "hour": h, "visitors_in": 5, "visitors_out": 5}
                for h in (8, 9, 21, 22)
            ]
            + [
                {"store_id": 1, "count_date": day("2025-03-03"), "hour": 9, "visitors_in": 5, "visitors_out": 5},
                {"store_id": 1, "count_date": day("2025-03-06"), "hour": 10, "visitors_in": None, "visitors_out": 3},
                {"store_id": 1, "count_date": day("2025-03-04"), "hour": 10, "visitors_in": 4, "visitors_out": 4},
                {"store_id": 1, "count_date": day("2025-03-20"), "hour": 10, "visitors_in": 4, "visitors_out": 4},
            ],
        }
    )
    out = {(r.count_date, r.hour): r.visitors_in for r in traffic.clean_store_traffic(spark, folder).collect()}
    assert [out[(day("2025-03-03"), h)] for h in (8, 9, 21, 22)] == [0, 5, 5, 0]
    assert out[(day("2025-03-06"), 10)] is None
    assert out[(day("2025-03-04"), 10)] == 0
    assert out[(day("2025-03-20"), 10)] == 0
    assert len(out) == 7
    hours = {r.day: (r.open_hour, r.close_hour) for r in traffic.ingest_store_hours(spark, folder).collect()}
    assert hours[day("2025-03-03")] == (9, 22)
    assert hours[day("2025-03-06")] == (9, 22)
    assert hours[day("2025-03-05")] == (None, None)
    assert hours[day("2025-03-09")] == (None, None)


def _session(token, store, start, end, **kw):
    base = {"session_token": token, "user_id": 1, "zone_id": 1, "store_id": store, "started_at": ts(start),
            "ended_at": ts(end) if end else None, "stage": "browse", "n_events": 3, "converted": False}
    base.update(kw)
    return base


def test_neighbor_sessions_touching_is_not_counted(spark):
    folder = write_tables(
        {
            "zones": [{"zone_id": 1, "region_id": 1, "zone_name": "A", "time_zone": "UTC"}],
            "sessions": [
                _session("a", 1, "2025-01-01 10:00:00", "2025-01-01 10:20:00"),
                _session("b", 1, "2025-01-01 10:20:00", "2025-01-01 10:30:00"),
                _session("c", 1, "2025-01-01 10:45:00", None),
                _session("d", 1, "2025-01-01 23:50:00", "2025-01-01 23:55:00"),
                _session("e", 1, "2025-01-02 00:10:00", "2025-01-02 00:15:00"),
                _session("e", 1, "2025-01-02 00:10:00", "2025-01-02 00:15:00"),
                _session("f", 2, "2025-01-01 10:21:00", "2025-01-01 10:22:00"),
            ],
        }
    )
    out = {r.session_token: r for r in sessions.session_neighbor_activity(spark, folder).collect()}
    assert out["b"].before_30 == 0 and out["b"].same_day_before == 0
    assert out["a"].after_30 == 1 and out["a"].after_60 == 1
    assert out["c"].before_30 == 2 and out["c"].before_60 == 2 and out["c"].after_30 is None
    assert out["e"].before_30 == 1 and out["e"].same_day_before == 0
    assert out["d"].after_30 == 1
    assert out["f"].before_60 == 0
    assert len(out) == 6


def test_hourly_allocation_by_comparable_day(spark):
    cal = [{"day": day("2025-04-08"), "comparable_day": day("2024-04-09"), "event_1": "n/a", "channel_1": "n/a",
            "event_2": "n/a", "channel_2": "n/a", "event_3": "n/a", "channel_3": "n/a"}]
    week = {d: "7a - 11p" for d in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")}
    folder = write_tables(
        {
            "calendar_days": cal,
            "store_hours": [{"store_id": 1, "week_start": day("2024-04-08"), **week},
                            {"store_id": 1, "week_start": day("2025-03-31"), **week}],
            "store_traffic": [
                {"store_id": 1, "count_date": day("2024-04-09"), "hour": 10, "visitors_in": 10, "visitors_out": 0},
                {"store_id": 1, "count_date": day("2024-04-09"), "hour": 11, "visitors_in": 30, "visitors_out": 0},
                {"store_id": 1, "count_date": day("2025-04-01"), "hour": 12, "visitors_in": 100, "visitors_out": 0},
            ],
        }
    )
    out = {(r.day, r.hour): r for r in traffic.traffic_hourly_allocation(spark, folder).collect()}
    assert out[(day("2025-04-08"), 10)].predicted == pytest.approx(25.0)
    assert out[(day("2025-04-08"), 11)].predicted == pytest.approx(75.0)
    assert out[(day("2025-04-08"), 3)].predicted == 0.0


def test_blocks_of_three_leave_leftovers_treated(spark):
    units = spark.createDataFrame([(i, 0) for i in range(1, 8)], "zone_id long, s int")
    a = block_assign(units, "zone_id", ["s"], 3, 1, 42, "control", "treatment", "treatment").collect()
    arms = [r.arm for r in a]
    assert arms.count("control") == 2 and arms.count("treatment") == 5
    blocks = {}
    for r in a:
        blocks.setdefault(r.block_id, []).append(r.arm)
    assert sorted(blocks) == [1, 2, 3]
    assert sorted(blocks[3]) == ["treatment"]


def test_trend_score_and_scaling(spark):
    rows = []
    for d, v in zip(("2024-07-01", "2024-10-01", "2025-01-01", "2025-04-01"), (1.0, 2.0, 2.0, 1.0)):
        rows.append({"store_id": 1, "snapshot_date": day(d), "wage_index": v, "leavers": 0})
    folder = write_tables({"store_scores": rows})
    tr = {r.metric: r for r in trend_frame(Tables(spark, folder)).collect()}
    assert tr["wage_index"].score == -4 and tr["wage_index"].level == 1.0
    assert set(tr) == {"wage_index"}
    got = spark.range(1).select(scale_trend(F.lit(-4), F.lit(-0.5)).alias("x")).first().x
    assert got == pytest.approx(-6.0)
    assert spark.range(1).select(scale_trend(F.lit(3), F.lit(0.0)).alias("x")).first().x == pytest.approx(3.0)


def test_wmape_and_smape(spark):
    df = spark.createDataFrame(
        [(1, "d", 0.0, 5.0), (1, "d", 10.0, 12.0), (1, "d", 30.0, 24.0)], "k int, day string, a double, p double"
    )
    r = wmape_smape(df, ["k"], "day", "a", "p").first()
    assert r.wmape == pytest.approx(8 / 40)
    df2 = spark.createDataFrame([(1, "d", 0.0, 5.0), (1, "d", 10.0, 30.0)], "k int, day string, a double, p double")
    assert wmape_smape(df2, ["k"], "day", "a", "p").first().smape == pytest.approx(1.0)


def test_grouped_median_and_quantiles(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (1, 3.0), (1, 10.0), (2, 4.0)], "g int, v double")
    med = {r.g: r.median for r in grouped_quantile(df, ["g"], "v", 0.5).collect()}
    assert med == {1: 3.0, 2: 4.0}
    q = {r.g: r.q for r in grouped_quantile(df, ["g"], "v", 0.9, "q").collect()}
    assert q[1] == pytest.approx(3.0 + 0.7 * 7.0)


def test_crosstab_fills_absent_pairs(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 1)], "a int, b int")
    out = {(r.a, r.b): (r.n, r.share) for r in crosstab_share(df, "a", "b").collect()}
    assert out[(2, 2)] == (0, 0.0)
    assert sum(v[1] for k, v in out.items() if k[0] == 1) == pytest.approx(1.0)


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k int, v double")
    updates = spark.createDataFrame([(2, 20.0), (3, 30.0)], "k int, v double")
    once = upsert(target, updates, ["k"])
    twice = upsert(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [Row(k=1, v=1.0), Row(k=2, v=20.0), Row(k=3, v=30.0)]


def test_missing_columns_are_listed(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError, match="b, c"):
        require_columns(df, ["a", "b", "c"], "t")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from basketry.plans import demand

    def rounded(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    a = rounded(demand.zone_demand_lags(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rounded(demand.zone_demand_lags(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_stratified_split_share(spark, sf001):
    s = sessions.stratified_session_split(spark, sf001)
    for r in s.groupBy("converted").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("split") == "train").cast("double")).alias("t")).collect():
        assert abs(r.t - 0.8) < 1.0 / r.n


def test_grouped_quantile_splits_a_hot_group(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    hot = rng.normal(0, 1, 3001)
    rows = [(1, float(v)) for v in hot] + [(2, 5.0), (2, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    for q in (0.1, 0.5, 0.9):
        got = {r.g: r.x for r in grouped_quantile(df, ["g"], "v", q, "x").collect()}
        assert got[1] == pytest.approx(float(np.quantile(hot, q)), rel=1e-12)
        assert got[2] == pytest.approx(5.0 + 2.0 * q)
