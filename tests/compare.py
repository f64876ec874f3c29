"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = [
    "index_sheet_cells", "decision_sheet_cells", "link_catalogs", "minutes_pages",
    "score_requests", "forecast_requests", "review_log", "series_catalog",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def mismatches(spark_rows, spark_cols, ref_cols, ref_rows, rel=1e-9, abs_=1e-9, limit=5):
    """Rows that differ after aligning columns by name and sorting; empty when the results agree."""
    idx = [ref_cols.index(c) for c in spark_cols]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in ref_rows), key=_key)
    if len(got) != len(want):
        return [("row count", len(got), len(want))]
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            bad.append((g, w))
            if len(bad) >= limit:
                break
    return bad
