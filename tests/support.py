"""Helpers to compare Spark results with DuckDB statements and with plain Python."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("source_files", "file_lines", "sheet_rows", "minute_bars", "hourly_bars", "daily_bars")


def duck(data_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, round(v, 5)))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(left, right, ordered: bool = False):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (
            f"row {i} differs:\n  {a}\n  {b}"
        )
