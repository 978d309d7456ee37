"""Jobs that write tables: partitioned outputs, versions, and reruns that change nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from basketry.plans import gap, orders, traffic


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_orders_rerun_is_unchanged(spark, sf0001):
    out = tempfile.mkdtemp(prefix="orders-out-")
    orders.write_current_orders(spark, sf0001, out)
    first = _rows(spark.read.parquet(f"{out}/current_orders"))
    orders.write_current_orders(spark, sf0001, out)
    again = spark.read.parquet(f"{out}/current_orders")
    assert "created_date" in again.columns
    assert _rows(again) == first
    assert spark.read.parquet(f"{out}/quarantine_orders").where(F.col("reason").isNull()).count() == 0


def test_merge_versions_are_idempotent(spark, sf0001):
    base = tempfile.mkdtemp(prefix="merge-out-")
    merged = orders.merge_order_updates(spark, sf0001)
    p1 = orders.write_version(merged, base, "1")
    twice = orders.merge_current(spark.read.parquet(p1), merged)
    assert _rows(twice) == _rows(spark.read.parquet(p1))


def test_traffic_written_per_store(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="traffic-out-"), "by_store")
    traffic.write_traffic_by_store(spark, sf0001, out)
    stores = {r.store_id for r in spark.read.parquet(out).select("store_id").distinct().collect()}
    folders = {int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("store_id=")}
    assert stores == folders


def test_gap_job_saves_models_and_upserts(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gap-out-")
    as_of = dt.datetime(2025, 6, 30, 18, 0)
    p1 = gap.run_gap_job(spark, sf0001, out, as_of, version="1")
    p2 = gap.run_gap_job(spark, sf0001, out, as_of, previous_forecasts=p1, version="2")
    assert _rows(spark.read.parquet(p2)) == _rows(spark.read.parquet(p1))
    assert os.path.isdir(os.path.join(out, "gap_models"))
