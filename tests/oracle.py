"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLE_NAMES = (
    "zones", "stores", "calendar_days", "store_hours", "store_traffic", "deliveries", "sessions",
    "drives", "accounts", "workers", "supply_snapshots", "weather_readings", "store_scores",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con, sql: str, digits: int = 6, rel: float = 1e-6):
    """Return a list of mismatch descriptions (empty when equal)."""
    cols = spark_df.columns
    s_rows = normalize([tuple(r) for r in spark_df.collect()], digits)
    d_res = con.execute(sql)
    d_cols = [c[0] for c in d_res.description]
    d_rows = normalize(d_res.fetchall(), digits)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {cols} vs {d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if a == b:
            continue
        ok = len(a) == len(b)
        if ok:
            for x, y in zip(a, b):
                if x == y:
                    continue
                if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= rel * max(1.0, abs(x), abs(y)) + 10 ** -digits:
                    continue
                ok = False
                break
        if not ok:
            problems.append(f"first differing row: spark={a} duckdb={b}")
            break
    return problems
