"""Compare a Spark result with DuckDB reference SQL as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["position_reports", "reports_v2", "feed_lines", "ports"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _counter(records, digits: int) -> Counter:
    return Counter(tuple(repr(_norm(v, digits)) for v in rec) for rec in records)


def spark_rows(df, digits: int = 9):
    return _counter([tuple(r) for r in df.collect()], digits), list(df.columns)


def duck_rows(con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return _counter(cur.fetchall(), digits), cols


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _sorted_rows(records, digits: int):
    rows = [tuple(_norm(v, 15) for v in rec) for rec in records]
    return sorted(rows, key=lambda r: tuple(_coarse(v) for v in r))


def diff(spark_df, con, sql: str, digits: int = 9) -> str | None:
    """None when equal (floats within a relative 1e-9), else a short description of the difference."""
    srows = _sorted_rows([tuple(r) for r in spark_df.collect()], digits)
    cur = con.execute(sql)
    dcols = [d[0] for d in cur.description]
    drows = _sorted_rows(cur.fetchall(), digits)
    if list(spark_df.columns) != dcols:
        return f"columns differ: {spark_df.columns} vs {dcols}"
    if len(srows) == len(drows) and all(_close(a, b, 1e-9) for a, b in zip(srows, drows)):
        return None
    s, d = _counter(srows, digits), _counter(drows, digits)
    only_s = list((s - d).items())[:3]
    only_d = list((d - s).items())[:3]
    return f"rows {len(srows)} vs {len(drows)}; only spark {only_s}; only duckdb {only_d}"
