"""Comparison of Spark results with reference SQL run in DuckDB."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("customers", "customer_settings", "invoices", "payments", "operators")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [{c: _norm(r[c]) for c in cols} for r in df.collect()]


def duck_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        row = dict(zip(names, r))
        out.append({c: _norm(row[c]) for c in cols})
    return out


def assert_same(df, con, sql, key, rel=1e-9):
    """Spark DataFrame and DuckDB SQL give the same rows (matched on ``key``)."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    key = [key] if isinstance(key, str) else list(key)
    def kf(r):
        return tuple((r[k] is None, r[k]) for k in key)
    got.sort(key=kf)
    want.sort(key=kf)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c in cols:
            assert _close(g[c], w[c], rel), f"column {c}: {g[c]!r} != {w[c]!r} in row {g}"
