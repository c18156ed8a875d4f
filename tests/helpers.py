"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalized(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def duckdb_rows(sql: str, data_dir: str, columns: list[str]):
    """Run ``sql`` over every table of ``data_dir`` registered as a view; return rows in ``columns`` order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            path = os.path.join(data_dir, name)
            pattern = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')")
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.sql(f"SELECT {cols} FROM rel").fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected):
    """Same multiset of rows; doubles equal within a relative 1e-9.

    Rows are grouped on their non-double values and, inside a group, paired
    with a row whose doubles are all within the tolerance.
    """
    a, e = normalized(actual, 17), normalized(expected, 17)
    if len(a) != len(e):
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected")
    groups = {}
    for row in a:
        groups.setdefault(tuple(None if isinstance(v, float) else v for v in row), []).append(row)
    for row in e:
        bucket = groups.get(tuple(None if isinstance(v, float) else v for v in row), [])
        match = next((i for i, cand in enumerate(bucket) if all(_close(x, y) for x, y in zip(cand, row))), None)
        if match is None:
            raise AssertionError(f"no row within tolerance of expected {row}; candidates {bucket[:3]}")
        bucket.pop(match)
