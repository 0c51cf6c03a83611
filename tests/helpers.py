"""Comparison helpers: Spark results against DuckDB results as row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["pair_rows", "chains", "submitted_scores", "header_lines", "wide_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, columns, places=6):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns, places=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    out = Counter()
    for r in res.fetchall():
        out[tuple(_norm(r[i], places) for i in idx)] += 1
    return out


def diff(a: Counter, b: Counter, n: int = 5):
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only spark: {only_a}\nonly duckdb: {only_b}"
