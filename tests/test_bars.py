"""Bar operators on small hand-built series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.plans.bar_jobs import day_pairs
from tickwise.operators import regression as R

SCHEMA = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def bar(t, day, hh, mm, close):
    close = float(close)
    return (t, dt.datetime(2024, 1, day, hh, mm), close, close, close, close, 1.0)


@pytest.fixture()
def worked(spark):
    rows = [bar("A", 19, 9, 30, 100), bar("A", 19, 9, 31, 110), bar("A", 19, 9, 44, 99),
            bar("A", 19, 9, 45, 99), bar("A", 19, 10, 20, 118.8), bar("A", 20, 9, 30, 120),
            bar("A", 20, 9, 50, 126), bar("A", 20, 10, 0, 126), bar("A", 20, 10, 29, 132.3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_worked_next_day_fit(worked):
    r = B.simple_returns(worked)
    pairs = day_pairs(r, 19, 20).orderBy("pos").collect()
    assert [p["x"] for p in pairs] == pytest.approx([0.0, 0.0, 0.0, 0.2])
    assert [p["y"] for p in pairs] == pytest.approx([120, 126, 126, 132.3])
    fit = R.ols_fit(day_pairs(r, 19, 20)).first()
    assert fit["slope"] == pytest.approx(41.5) and fit["intercept"] == pytest.approx(124)


def test_returns_cross_days_and_order(worked):
    asc = {r["ts"]: r for r in B.simple_returns(worked).collect()}
    overnight = asc[dt.datetime(2024, 1, 20, 9, 30)]
    assert overnight["prev_close"] == 118.8 and overnight["ret"] == pytest.approx(120 / 118.8 - 1)
    assert dt.datetime(2024, 1, 19, 9, 30) not in asc
    desc = {r["ts"]: r for r in B.simple_returns(worked, order="desc").collect()}
    assert desc[dt.datetime(2024, 1, 19, 10, 20)]["prev_close"] == 120
    assert desc[dt.datetime(2024, 1, 20, 10, 0)]["pos"] == 1
    assert dt.datetime(2024, 1, 20, 10, 29) not in desc


def test_returns_null_nan_and_zero(spark):
    rows = [("Z", dt.datetime(2024, 1, 2, 9, m), 1.0, 1.0, 1.0, c, 1.0)
            for m, c in enumerate([1.0, 0.0, 2.0, float("nan"), 3.0, None, 4.0])]
    r = {x["pos"]: x["ret"] for x in B.simple_returns(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert r[1] == pytest.approx(-1.0)
    assert r[2] is None  # previous close 0
    assert r[3] is None and r[4] is None and r[5] is None and r[6] is None
    assert sorted(r) == [1, 2, 3, 4, 5, 6]


def test_resample_skips_nan_and_densify_zero_fills(spark):
    rows = [("Q", dt.datetime(2024, 1, 5, 9, 31), 1.0, 1.0, 1.0, 10.0, float("nan")),
            ("Q", dt.datetime(2024, 1, 5, 9, 40), 1.0, 1.0, 1.0, float("nan"), 4.0),
            ("Q", dt.datetime(2024, 1, 5, 10, 15), 1.0, 1.0, 1.0, 12.0, None)]
    bars = spark.createDataFrame(rows, SCHEMA).withColumn("ret", F.lit(None).cast("double"))
    means = B.resample_mean(bars, 15)
    m = {r["bucket"]: r for r in means.collect()}
    first = m[dt.datetime(2024, 1, 5, 9, 30)]
    assert first["bars"] == 2 and first["close"] == 10.0 and first["volume"] == 4.0
    grid = B.densify(means, 15).orderBy("pos").collect()
    assert [g["pos"] for g in grid] == [0, 1, 2, 3]
    assert [g["observed"] for g in grid] == [True, False, False, True]
    assert grid[1]["close"] == 0.0 and grid[0]["ret"] == 0.0


def test_pairing_error_names_tickers(spark):
    f = spark.createDataFrame([("A", 0, 1.0), ("A", 1, 2.0), ("B", 0, 1.0)], "ticker string, pos int, ret double")
    t = spark.createDataFrame([("A", 0, 5.0), ("B", 0, 6.0), ("B", 1, 7.0)], "ticker string, pos int, close double")
    assert B.pair_by_position(f, t).count() == 2
    with pytest.raises(Exception, match="A, B"):
        B.pair_by_position(f, t, on_mismatch="error").collect()
    same = spark.createDataFrame([("A", 0, 5.0), ("A", 1, 6.0), ("B", 0, 7.0)], "ticker string, pos int, close double")
    assert B.pair_by_position(f, same, on_mismatch="error").count() == 3
    grid = f.select("ticker", "pos", "ret", F.lit(None).cast("double").alias("close"), F.lit("f").alias("side")) \
        .unionByName(t.select("ticker", "pos", F.lit(None).cast("double").alias("ret"), "close", F.lit("t").alias("side")))
    assert B.pair_sides(grid).count() == 2
    with pytest.raises(Exception, match="A, B"):
        B.pair_sides(grid, on_mismatch="error").collect()


def test_merge_fetches_order_free_and_idempotent(spark):
    cols = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double, fetched_at timestamp"
    t0, t1 = dt.datetime(2024, 1, 3, 10, 0), dt.datetime(2024, 1, 4, 10, 0)
    ts = dt.datetime(2024, 1, 2, 9, 30)
    first = [("A", ts, 1.0, 1.0, 1.0, 1.0, None, t0), ("A", ts.replace(minute=31), 2.0, 2.0, 2.0, 2.0, 1.0, t0)]
    second = [("A", ts, 9.0, 9.0, 9.0, float("nan"), 5.0, t1)]
    a = spark.createDataFrame(first, cols)
    b = spark.createDataFrame(second, cols)
    at_once = B.merge_fetches(a.unionByName(b).unionByName(a))
    one_by_one = B.merge_fetches(B.merge_fetches(a).unionByName(b))
    again = B.merge_fetches(one_by_one.unionByName(b))
    def rows(df):
        return sorted((r["ts"], r["open"], str(r["close"]), r["fetched_at"]) for r in df.collect())
    assert rows(at_once) == rows(one_by_one) == rows(again)
    assert len(rows(at_once)) == 2 and rows(at_once)[0][1] == 9.0


def test_head_per_ticker_spans_days(spark):
    rows = [("H", dt.datetime(2024, 1, d, 9, m), 1.0, 1.0, 1.0, float(d * 10 + m), 1.0)
            for d in (2, 3, 4) for m in range(3)]
    head = B.head_per_ticker(spark.createDataFrame(rows, SCHEMA), 5).orderBy("pos").collect()
    assert [h["pos"] for h in head] == [0, 1, 2, 3, 4]
    assert head[4]["ts"] == dt.datetime(2024, 1, 3, 9, 1)
