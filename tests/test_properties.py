"""Operators against brute-force Python on random small inputs.

Inputs are repartitioned at random, so results must not depend on partitioning
or row order.  The frames and bars here are made up for the tests.
"""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import trades as TR

SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double"

closes = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                   st.floats(min_value=0.5, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))
bar_keys = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 4), st.integers(0, 3), st.integers(0, 59))


@settings(**SETTINGS)
@given(st.dictionaries(bar_keys, closes, min_size=1, max_size=40), st.integers(1, 7))
def test_returns_match_brute_force(spark, bars, parts):
    rows = [(t, dt.datetime(2024, 2, d, 9 + h, m), 1.0, 1.0, 1.0, c, 1.0) for (t, d, h, m), c in bars.items()]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {(r["ticker"], r["ts"]): (r["pos"], r["prev_close"], r["ret"]) for r in B.simple_returns(df).collect()}
    want = {}
    for t in {r[0] for r in rows}:
        series = sorted((r[1], r[5]) for r in rows if r[0] == t)
        for i in range(1, len(series)):
            (ts, c), (_, p) = series[i], series[i - 1]
            bad = c is None or p is None or math.isnan(c) or math.isnan(p) or p == 0
            want[(t, ts)] = (i, p, None if bad else (c - p) / p)
    assert set(got) == set(want)
    for k, (pos, prev, ret) in want.items():
        g = got[k]
        assert g[0] == pos
        assert (g[1] is None and prev is None) or (isinstance(prev, float) and math.isnan(prev) and math.isnan(g[1])) \
            or g[1] == prev
        assert (g[2] is None and ret is None) or math.isclose(g[2], ret, rel_tol=1e-12)


@settings(**SETTINGS)
@given(st.dictionaries(bar_keys, closes, min_size=1, max_size=40), st.integers(1, 7))
def test_grid_matches_brute_force(spark, bars, parts):
    rows = [(t, dt.datetime(2024, 2, d, 9 + h, m), 1.0, 1.0, 1.0, c, 1.0) for (t, d, h, m), c in bars.items()]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts).withColumn("ret", F.col("close"))
    grid = B.densify(B.resample_mean(df, 15, ("close",)), 15, value_cols=("close",)).collect()
    got = {(r["ticker"], r["pos"]): (r["bucket"], r["observed"], r["close"]) for r in grid}
    want = {}
    for t in {r[0] for r in rows}:
        cells = {}
        for _, ts, _, _, _, c, _ in (r for r in rows if r[0] == t):
            b = ts.replace(minute=ts.minute - ts.minute % 15)
            cells.setdefault(b, []).append(c)
        lo, hi = min(cells), max(cells)
        pos, b = 0, lo
        while b <= hi:
            vals = [c for c in cells.get(b, []) if c is not None and not math.isnan(c)]
            want[(t, pos)] = (b, b in cells, sum(vals) / len(vals) if vals else 0.0)
            pos, b = pos + 1, b + dt.timedelta(minutes=15)
    assert set(got) == set(want)
    for k, (b, obs, c) in want.items():
        assert got[k][0] == b and got[k][1] == obs and math.isclose(got[k][2], c, rel_tol=1e-12, abs_tol=1e-12)


field_text = st.one_of(
    st.none(), st.just("absent"), st.integers(-5, 3_000_000_000), st.floats(-10, 1e4, allow_nan=False).map(
        lambda x: round(x, 3)), st.sampled_from(["abc", "NaN", "1e3", "1.5", "", "2", "-7", "1772461819734147514"]))


def frame(fields):
    data = {k: v for k, v in fields.items() if not (isinstance(v, str) and v == "absent")}
    return json.dumps({"stream": "T.X", "data": data})


def expected(fields):
    def text(v):
        if v is None or (isinstance(v, str) and v == "absent"):
            return None
        return v if isinstance(v, str) else json.dumps(v)
    raw = {k: text(fields[k]) for k in ("T", "p", "x", "s", "t")}
    if any(v is None for v in raw.values()):
        return None

    def num(s):
        try:
            f = float(s)
        except ValueError:
            return None
        return f if math.isfinite(f) else None

    def to_int(s):
        f = num(s) if s.strip().lower() not in ("nan", "inf", "-inf", "infinity") else None
        if f is None:
            return None
        i = int(f)
        return i if -2**31 <= i < 2**31 else None

    def to_time(s):
        try:
            ns = int(s) if s.strip().lstrip("-").isdigit() else None
        except ValueError:
            ns = None
        if ns is None or not -2**63 <= ns < 2**63:
            return None
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ns // 1000)
    return (raw["T"], num(raw["p"]), to_int(raw["x"]), to_int(raw["s"]), to_time(raw["t"]))


@settings(**SETTINGS)
@given(st.lists(st.fixed_dictionaries({"T": st.sampled_from(["A", "", " b ", "absent", None]),
                                       "p": field_text, "x": field_text, "s": field_text, "t": field_text}),
                min_size=1, max_size=25), st.integers(1, 5))
def test_decode_matches_python_json(spark, frames_fields, parts):
    rows = [(0, i, frame(f).encode("utf-8")) for i, f in enumerate(frames_fields)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary").repartition(parts)
    got = {r["offset"]: (r["ticker"], r["price"], r["exchange_id"], r["trade_size"], r["date_time"])
           for r in TR.decode_trades(df).collect()}
    want = {i: e for i, e in ((i, expected(f)) for i, f in enumerate(frames_fields)) if e is not None}
    assert got.keys() == want.keys()
    for i, w in want.items():
        g = got[i]
        assert g[0] == w[0] and g[2] == w[2] and g[3] == w[3] and g[4] == w[4]
        assert (g[1] is None and w[1] is None) or math.isclose(g[1], w[1], rel_tol=1e-12)
