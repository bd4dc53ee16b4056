"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "timesheet",
    "gs_register",
    "iss_register",
    "salaries",
    "row_colors",
    "color_status",
    "project_snapshots",
    "department_snapshots",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _key(row, cols):
    return tuple((0, "") if row[c] is None else (1, str(_norm(row[c]))) for c in cols)


def assert_same_rows(spark_rows: list[dict], sql_rows: list[dict], rel: float = 1e-9) -> None:
    """Equal multisets of rows, numbers compared with a relative tolerance."""
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    if not spark_rows:
        return
    cols = list(sql_rows[0].keys())
    assert list(spark_rows[0].keys()) == cols, (list(spark_rows[0].keys()), cols)
    text_cols = [c for c in cols if not isinstance(_norm(sql_rows[0][c]), float)]
    order = text_cols or cols
    left = sorted(spark_rows, key=lambda r: _key(r, order))
    right = sorted(sql_rows, key=lambda r: _key(r, order))
    for a, b in zip(left, right):
        for c in cols:
            assert _close(a[c], b[c], rel), (c, a[c], b[c], a, b)


def spark_dicts(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def sql_dicts(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]
