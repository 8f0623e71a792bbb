"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "users",
    "purchases",
    "coupons",
    "issued_coupons",
    "coupon_issues",
    "point_grants",
    "point_uses",
    "order_export",
    "report_cells",
    "tracked_metrics",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalised(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalised([tuple(r) for r in df.collect()])


def diff(expected: list[tuple], actual: list[tuple], ordered: bool = False) -> str | None:
    """None when equal (as multisets, or as sequences when ``ordered``), else a short report."""
    if ordered:
        if expected == actual:
            return None
        for i, (a, b) in enumerate(zip(expected, actual)):
            if a != b:
                return f"row {i}: expected {a}, got {b}"
        return f"expected {len(expected)} rows, got {len(actual)}"
    e, a = Counter(expected), Counter(actual)
    if e == a:
        return None
    missing = list((e - a).elements())
    extra = list((a - e).elements())
    missing.sort(key=_key)
    extra.sort(key=_key)
    return (
        f"expected {len(expected)} rows, got {len(actual)}; "
        f"missing {len(missing)} e.g. {missing[:3]}; unexpected {len(extra)} e.g. {extra[:3]}"
    )


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1, odd) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
