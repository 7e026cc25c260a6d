"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("icu_hours", "alert_scores", "hospitals", "run_configs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], v["value"])))
        return tuple(sorted(v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _rounded(row, digits=6):
    return tuple(round(x, digits) if isinstance(x, float) and math.isfinite(x) else x for x in row)


def assert_same(spark_df, con, sql: str, tol: float = 1e-9):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    assert [c for c in rel.columns] == cols, (rel.columns, cols)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=lambda r: _sort_key(_rounded(r)))
    want_sorted = sorted(want, key=lambda r: _sort_key(_rounded(r)))
    bad = [(g, w) for g, w in zip(got_sorted, want_sorted) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
