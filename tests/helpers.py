"""Comparison helpers: run reference SQL in DuckDB and match it with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("invoice_lines", "invoice_feed", "model_params", "segment_actions")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def assert_rows_match(spark_df, folder: str, sql: str, key: list[str], rel=1e-9, abs_tol=1e-9):
    """Spark rows of ``spark_df`` equal DuckDB rows of ``sql``, matched by ``key``."""
    cols, rows = duck_rows(folder, sql)
    spark_rows = [r.asDict() for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    ref = [dict(zip(cols, r)) for r in rows]
    assert len(spark_rows) == len(ref), (len(spark_rows), len(ref))

    def k(d):
        return tuple("" if d[c] is None else str(_norm(d[c])) for c in key)

    got = sorted(spark_rows, key=k)
    want = sorted(ref, key=k)
    bad = []
    for g, w in zip(got, want):
        for c in cols:
            if not _close(g[c], w[c], rel, abs_tol):
                bad.append((c, g, w))
                break
        if len(bad) > 5:
            break
    assert not bad, bad[:5]
