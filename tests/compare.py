"""Comparing a Spark result with a DuckDB oracle result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("daily_consumption", "meter_readings", "meter_zones", "meter_state", "meter_logs",
          "alerts", "fault_tickets", "fault_requests", "fault_archive", "usage_history",
          "app_users", "register_reads")


def duckdb_rows(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir / (t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            return (1, float(v))
        if isinstance(v, (dt.datetime, dt.date)):
            return (2, v.isoformat())
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (float, Decimal, int)) and isinstance(b, (float, Decimal, int)):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(df: DataFrame, names: list[str], rows: list[tuple],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same column names, same number of rows, and row-by-row equal after sorting."""
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, rel, abs_tol), f"row {i}: {g} != {w}"
