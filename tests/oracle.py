"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["readings", "raw_messages", "devices", "alerts", "alert_resolves", "device_requests", "predictions"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def assert_same(df, con, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and rows (any order)."""
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_sort_key)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    exp = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_sort_key)
    assert df.columns == cols
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
    return len(got)
