"""Compares a query's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["point_lines", "point_vectors", "centroid_lines", "fit_requests", "fit_results", "run_log_lines", "pass_history"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def canonical(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def close(a, b, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    """Equal values, with floats allowed to differ by rounding."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def pair_off(missing: list, extra: list) -> tuple[list, list]:
    """Removes pairs of rows that differ only by rounding."""
    left = []
    pool = list(extra)
    for row in missing:
        match = next((i for i, e in enumerate(pool) if close(row, e)), None)
        if match is None:
            left.append(row)
        else:
            pool.pop(match)
    return left, pool


def rows_key(row) -> str:
    return repr(row)


def compare(spark_df, folder: str, sql: str, digits: int = 9) -> list[str]:
    """Differences between the query's rows and the statement's rows (empty when they agree)."""
    names, expected = duckdb_rows(folder, sql)
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns differ: {spark_df.columns} vs {names}")
    got = Counter(tuple(canonical(x, digits) for x in r) for r in spark_df.collect())
    want = Counter(tuple(canonical(x, digits) for x in r) for r in expected)
    if sum(got.values()) != sum(want.values()):
        problems.append(f"row counts differ: {sum(got.values())} vs {sum(want.values())}")
    missing, extra = pair_off(sorted((want - got).elements(), key=rows_key), sorted((got - want).elements(), key=rows_key))
    missing, extra = missing[:3], extra[:3]
    if missing:
        problems.append(f"expected rows not produced: {missing}")
    if extra:
        problems.append(f"rows not expected: {extra}")
    return problems
