"""Comparison helpers: run expected-result SQL in DuckDB over the raw tables and compare row lists."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ["store_item_sales", "item_catalog", "store_list", "oil_prices", "holiday_events",
              "store_transactions", "feedback_log", "lake_files", "sales_deliveries"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Compare two row lists, numbers with a tolerance; order-insensitive unless ``ordered``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in r)
        a, e = sorted(a, key=key), sorted(e, key=key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rel, abs_tol), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
