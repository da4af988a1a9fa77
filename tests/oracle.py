"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("watchlist", "capture_runs", "feed_frames", "send_receipts", "vendor_bars")


def duck(data_dir: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{time_zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 9):
    res = con.cursor().execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(recs, columns, digits)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row):
    # Align rows on their exact (non-float) values first, then on rounded floats.
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple(f"{x:.6g}" for x in row if isinstance(x, float))
    return exact + approx


def diff(spark_df, con, sql: str, digits: int = 15, limit: int = 5, rel: float = 1e-9):
    """Return a description of differences, or '' when the results agree.

    Floats agree within a relative tolerance: sums may differ in their last
    bits between engines because addition order differs.
    """
    cols, got = spark_rows(spark_df, digits)
    want = duck_rows(con, sql, cols, digits)
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if len(got) == len(want) and all(
            len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)) for g, w in zip(got, want)):
        return ""
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:limit]
    missing = [r for r in want if r not in gs][:limit]
    return f"spark {len(got)} rows, sql {len(want)} rows\n only spark: {extra}\n only sql: {missing}"
