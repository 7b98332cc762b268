"""Helpers for comparing a job's rows with the rows of its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Tables the reference statements read, registered as views under their names.
TABLES = (
    "locations",
    "meal_plans",
    "products",
    "retail_orders",
    "kiosk_sales",
    "payment_events",
    "swipe_report_lines",
    "landing_files",
    "landed_file_text",
    "meal_plan_members",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def differences(expected: list[tuple], actual: list[tuple], limit: int = 5) -> list[str]:
    """Rows only in one side (as multisets), at most ``limit`` of each."""
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    out = []
    if missing:
        out.append(f"expected but absent: {missing}")
    if extra:
        out.append(f"present but not expected: {extra}")
    return out
