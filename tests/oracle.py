"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "tenants", "accounts", "settings", "students", "payments", "enquiries", "invoices",
    "payment_requests", "student_requests", "enquiry_requests", "signups", "account_requests",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple) -> str:
    return repr(row)


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows (order ignored)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
