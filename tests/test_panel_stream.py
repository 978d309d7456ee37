"""The streamed gap panel on a few made-up orders, sessions and snapshots."""

import datetime as dt
import os

from basketry.streaming.orders import hourly_orders_result, hourly_orders_stream
from basketry.streaming.panel import KEYS, SUMS, _store_totals, gap_panel_result, gap_panel_stream, order_changes

SCHEMAS = {
    "deliveries": "order_id long, zone_id long, order_type string, created_at timestamp_ntz, window_ends_at timestamp_ntz, "
                  "delivered_at timestamp_ntz, ingested_at timestamp_ntz",
    "sessions": "session_token string, zone_id long, started_at timestamp_ntz, converted boolean, lost_estimate double",
    "supply_snapshots": "zone_id long, taken_at timestamp_ntz, metrics string",
}


def at(hour, minute=0, day=1):
    return dt.datetime(2025, 3, day, hour, minute)


def panel_after(spark, folder, arrivals):
    """Run the stream once per arrival; every run after the first is a restart."""
    zones = spark.createDataFrame([(1, "UTC"), (2, "UTC")], "zone_id long, time_zone string")
    sources = {name: (f"{folder}/{name}/*", spark.createDataFrame([], schema).schema) for name, schema in SCHEMAS.items()}
    for i, tables in enumerate(arrivals):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}/{i}")
        gap_panel_stream(spark, sources, zones, f"{folder}/panel", f"{folder}/checkpoint").awaitTermination()
    return {tuple(r) for r in gap_panel_result(spark, f"{folder}/panel").collect()}


def test_order_sent_again_moves_its_counts(spark, tmp_path):
    first = (7, 1, "delivery", at(8, 10), at(10), None, at(8, 11))
    moved = (7, 2, " Delivery ", at(9, 10), at(9, 30, 20), at(9, 20, 20), at(9, 0, 21))
    stale = (7, 1, "delivery", at(8, 10), at(12), None, at(8, 5))
    session = ("a", 2, at(9, 5, 20), True, 3.0)
    seen = (2, at(9, 1, 20), '{"working": 4, "eligible": 6}')
    other = (8, 1, "delivery", at(9, 1), at(10), at(9, 59), at(9, 2))
    got = panel_after(spark, str(tmp_path), [
        {"deliveries": [first, first, other], "supply_snapshots": [seen]},
        {"deliveries": [moved], "sessions": [session, session]},
        {"deliveries": [stale], "sessions": [session], "supply_snapshots": [seen]},
    ])
    assert got == {(1, at(9), 1, 1, 1, None, None, None), (2, at(9, 0, 20), 1, 0, 1, 4.0, 6.0, 0.75)}


def test_order_that_is_no_longer_a_delivery_leaves_the_panel(spark, tmp_path):
    order = (7, 1, "delivery", at(8, 10), at(10), None, at(8, 11))
    pickup = (7, 1, "pickup", at(8, 10), at(10), None, at(8, 12))
    assert panel_after(spark, str(tmp_path), [{"deliveries": [order]}, {"deliveries": [pickup]}]) == set()


def test_repeated_batch_counts_once(spark, tmp_path):
    schema = "zone_id long, hour_start timestamp_ntz, " + ", ".join(f"{c} {t}" for c, t in SUMS.items())
    changes = spark.createDataFrame([(1, at(9), 2, 1, 1, 5, 1, 8, 1, 1.0, 1)], schema)
    store = _store_totals(spark, f"{tmp_path}/panel")
    for batch_id in (0, 0, 1, 1):
        store(changes, batch_id)
    got = gap_panel_result(spark, f"{tmp_path}/panel").select(*KEYS, "due", "avg_working").collect()
    assert [tuple(r) for r in got] == [(1, at(9), 4, 5.0)]


def test_state_has_one_part_per_core(spark, tmp_path):
    rows = [(i, 1, "delivery", at(8, 10), at(10), None, at(8, 11)) for i in range(5)]
    orders = spark.createDataFrame(rows, SCHEMAS["deliveries"])
    orders.write.parquet(f"{tmp_path}/orders")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        hourly_orders_stream(spark, f"{tmp_path}/orders", orders.schema, f"{tmp_path}/hourly", f"{tmp_path}/state").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(f"{tmp_path}/state/state/0") if name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert [tuple(r) for r in hourly_orders_result(spark, f"{tmp_path}/hourly").collect()] == [(1, at(8), 5)]


def test_orders_are_revised_without_a_python_call_each(spark):
    order = (7, 1, "delivery", at(8, 10), at(10), None, at(8, 11))
    zones = spark.createDataFrame([(1, "UTC")], "zone_id long, time_zone string")
    changes = order_changes(spark.createDataFrame([order, order], SCHEMAS["deliveries"]), zones)
    assert "Pandas" not in changes._jdf.queryExecution().toString()
    assert {tuple(r) for r in changes.collect()} == {(1, at(9), 1, None, None), (1, at(8), None, 1, None)}
