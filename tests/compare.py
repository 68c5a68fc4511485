"""Multiset comparison of Spark results with DuckDB oracle SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

PLANS_DIR = os.path.join(os.path.dirname(__file__), "..", "lmstrail", "plans")


def oracle_files() -> dict[str, str]:
    return {
        os.path.splitext(os.path.basename(p))[0]: p for p in sorted(glob.glob(os.path.join(PLANS_DIR, "*.sql")))
    }


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "lms_*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def same_multiset(actual, expected, limit=5):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return (not missing and not extra), missing, extra
