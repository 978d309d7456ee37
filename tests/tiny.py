"""Build tiny Parquet table folders with the full column set, for hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us")
SCHEMAS = {
    "zones": [("zone_id", pa.int64()), ("region_id", pa.int64()), ("zone_name", pa.string()), ("time_zone", pa.string())],
    "stores": [("store_id", pa.int64()), ("zone_id", pa.int64()), ("store_format", pa.string()), ("postal_code", pa.string()),
               ("lat", pa.float64()), ("lon", pa.float64())],
    "calendar_days": [("day", pa.date32()), ("holiday", pa.string()), ("comparable_day", pa.date32()),
                      ("event_1", pa.string()), ("channel_1", pa.string()), ("event_2", pa.string()),
                      ("channel_2", pa.string()), ("event_3", pa.string()), ("channel_3", pa.string())],
    "store_hours": [("store_id", pa.int64()), ("week_start", pa.date32())]
    + [(d, pa.string()) for d in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")],
    "store_traffic": [("store_id", pa.int64()), ("count_date", pa.date32()), ("hour", pa.int32()),
                      ("visitors_in", pa.int64()), ("visitors_out", pa.int64())],
    "sessions": [("session_token", pa.string()), ("user_id", pa.int64()), ("zone_id", pa.int64()), ("store_id", pa.int64()),
                 ("started_at", TS), ("ended_at", TS), ("stage", pa.string()), ("user_type", pa.string()),
                 ("n_events", pa.int32()), ("window_availability", pa.float64()), ("wait_minutes", pa.float64()),
                 ("lost_estimate", pa.float64()), ("converted", pa.bool_())],
    "store_scores": [("store_id", pa.int64()), ("snapshot_date", pa.date32())]
    + [(c, pa.float64()) for c in ("wage_index", "posting_rate", "competitor_wage", "unemployment", "living_cost",
                                   "commute_index", "pay_gap", "demand_pressure")]
    + [("headcount", pa.int32()), ("leavers", pa.int32())],
}


def write_tables(tables: dict[str, list[dict]]) -> str:
    """Write each table (a list of row dicts; missing columns are null) and return the folder."""
    folder = tempfile.mkdtemp(prefix="tiny-tables-")
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
