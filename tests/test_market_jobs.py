"""Jobs over all symbols together, against plain Python.  All prices are made up for the tests."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators.correlation import closest_series
from tickwise.operators.regression import design_matrix, ridge_fit
from tickwise.plans import feed_jobs, market_jobs, regression_jobs
from tickwise.sources.tables import CAPTURE_RUNS_SCHEMA, FEED_FRAMES_SCHEMA, VENDOR_BARS_SCHEMA

UTC = dt.timezone.utc


def test_closest_series_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    common = rng.normal(size=80)
    series = {f"T{i:02}": rng.normal(size=80) + common * (i % 3) for i in range(40)}
    series |= {"T00 ": series["T00"] * 2 + 1, "É": np.full(80, 0.1), "flat": np.where(np.arange(80) == 70, 5.0, 0.3)}
    rows = [(t, b, float(v) if rng.random() > 0.05 else None) for t, own in series.items() for b, v in enumerate(own)
            if rng.random() > 0.3 or t == "flat"] + [("few", 1, 1.0), ("nan", 2, math.nan), (None, 3, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, bucket bigint, value double")
    got = {}
    for r in closest_series(df, 5, 20, block_series=7).collect():
        got.setdefault(r["ticker"], []).append((r["rank"], r["peer"], r["buckets"], round(r["corr"], 9)))
    known = {}
    for t, b, v in rows:
        if t is not None and v is not None and not math.isnan(v):
            known.setdefault(t, {})[b] = v
    want = {}
    for t, own in known.items():
        peers = []
        for p, other in known.items():
            both = sorted(own.keys() & other.keys())
            x, y = np.array([own[b] for b in both]), np.array([other[b] for b in both])
            if p != t and len(both) >= 20 and np.ptp(x) > 0 and np.ptp(y) > 0:
                peers.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), p, len(both)))
        if peers:
            want[t] = [(i, p, n, -c) for i, (c, p, n) in enumerate(sorted(peers)[:5], 1)]
    assert {t: sorted(x) for t, x in got.items()} == want and "É" not in want


def bars_table(spark, folder, closes, changed_from=None):
    rows = []
    for ticker, days in closes.items():
        for day, prices in days.items():
            for minute, close in enumerate(prices):
                later = changed_from is not None and day >= changed_from
                at = dt.datetime.combine(day, dt.time(9, 30)) + dt.timedelta(minutes=minute * 15)
                close = close * 3 if later and close else close
                rows.append((ticker, at, close, close, close, close, 1.0, dt.datetime(2026, 4, 1, tzinfo=UTC)))
    spark.createDataFrame(rows, VENDOR_BARS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/vendor_bars.parquet")


def made_up_closes(tickers=12, days=24):
    rng = np.random.default_rng(4)
    dates = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(days)]
    closes = {f"T{i}": {d: [float(x) for x in 50 * np.exp(np.cumsum(rng.normal(0, 0.01, 4)))] for d in dates} for i in range(tickers)}
    odd = [(0, [0.0, None]), (5, [math.nan, 2.0]), (20, [3.0, -1.0]), (21, [math.inf, 6.0])]
    return closes | {"odd": {dates[i]: prices for i, prices in odd if i < days}}


def test_predictions_use_the_past_only(spark):
    folder, day = tempfile.mkdtemp(prefix="returns-"), dt.date(2026, 3, 22)

    def predicted():
        return {(r["ticker"], r["day"]): (r["predicted"], r["actual"])
                for r in market_jobs.learn_next_day_returns(spark, folder).collect()}

    bars_table(spark, folder, made_up_closes())
    before = predicted()
    bars_table(spark, folder, made_up_closes(), changed_from=day)
    after = predicted()
    assert before.keys() == after.keys() and len(before) > 50
    for key, (value, actual) in before.items():
        assert math.isfinite(value)
        if key[1] <= day:
            assert math.isclose(value, after[key][0], abs_tol=1e-12)
    assert before["odd", dt.date(2026, 3, 23)][1] == 1.0
    values = np.array(list(before.values()))
    assert np.sqrt(np.mean((values[:, 0] - values[:, 1]) ** 2)) <= 1.25 * np.sqrt(np.mean(values[:, 1] ** 2)) + 0.001


def test_prediction_error_and_no_history(spark, sf001):
    error = market_jobs.learn_next_day_returns(spark, sf001).agg(
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("error"), F.sqrt(F.avg(F.pow("actual", F.lit(2)))).alias("size")).first()
    assert error["error"] <= 1.25 * error["size"] + 0.001
    rows = market_jobs.learn_next_day_returns(spark, sf001, dt.date(2020, 1, 1))
    assert rows.count() > 0 and rows.filter("predicted is null or predicted <> 0").count() == 0


def test_ridge_fit_finds_a_line(spark):
    rows = spark.range(200).selectExpr("id", "id % 7 / 7 AS a", "id % 5 AS b", "2 * (id % 7 / 7) - id % 5 + 3 AS y")
    model = ridge_fit(design_matrix(rows, ("a", "b"), "y", ("id",)), ("a", "b"), penalty=0.0)
    assert np.allclose([model["a"], model["b"], model["const"]], [2, -1, 3])


def test_backtest_uses_no_later_bars(spark):
    folder = tempfile.mkdtemp(prefix="backtest-")
    day = dt.date(2026, 3, 10)
    closes = made_up_closes(3, 10)
    bars_table(spark, folder, closes)
    whole = {r["ticker"]: r for r in regression_jobs.backtest_next_day_forecast(spark, folder).collect()}
    bars_table(spark, folder, {t: {d: p for d, p in days.items() if d <= day} for t, days in closes.items()})
    part = {r["ticker"]: r for r in regression_jobs.backtest_next_day_forecast(spark, folder).collect()}
    assert part["T0"]["days"] == whole["T0"]["days"] - 1 == 7 and part["T0"]["forecasts"] == 28
    last = [(closes["T0"][day - dt.timedelta(days=i + 1)][-1] - x) ** 2 for i in range(7) for x in closes["T0"][day - dt.timedelta(days=i)]]
    assert part["T0"]["baseline_rmse"] == pytest.approx(math.sqrt(sum(last) / 28))


def feed_table(spark, folder, frames):
    rows = [("trades.live", 0, i, at, 0, None, text.encode()) for i, (at, text) in enumerate(frames)]
    spark.createDataFrame(rows, FEED_FRAMES_SCHEMA).write.parquet(f"{folder}/feed_frames.parquet")


def trade(at, ticker="QRSX", price=5.0, stream=True):
    head = f'"stream":"T.{ticker}",' if stream else ""
    return f'{{{head}"data":{{"T":"{ticker}","p":{price},"x":1,"s":2,"t":{int(at.timestamp())}000000000}}}}'


def test_history_is_completed_across_both_clock_changes(spark):
    folder = tempfile.mkdtemp(prefix="history-")
    # 2026-03-08 07:00 UTC is 03:00 in New York, an hour that follows 01:59; on 2026-11-01 the hour from 01:00 comes twice.
    times = [dt.datetime(2026, 3, 8, 6, 59, tzinfo=UTC), dt.datetime(2026, 3, 8, 7, 0, tzinfo=UTC),
             dt.datetime(2026, 11, 1, 5, 30, tzinfo=UTC), dt.datetime(2026, 11, 1, 6, 30, 20, tzinfo=UTC),
             dt.datetime(2026, 11, 1, 7, 30, tzinfo=UTC)]
    feed_table(spark, folder, [(at, trade(at, price=i + 1)) for i, at in enumerate(times)])
    fetched = dt.datetime(2026, 12, 1, tzinfo=UTC)
    spark.createDataFrame([("QRSX", dt.datetime(2026, 3, 8, 3, 0, 30), None, None, None, None, None, fetched),
                           ("qrsx", dt.datetime(2026, 3, 8, 1, 59), 1.0, 1.0, 1.0, 1.0, 1.0, fetched)],
                          VENDOR_BARS_SCHEMA).write.parquet(f"{folder}/vendor_bars.parquet")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = sorted((r["ticker"], f"{r['ts']:%m-%d %H:%M:%S}", r["open"], r["close"], r["source"])
                         for r in feed_jobs.complete_bar_history(spark, folder).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [("QRSX", "03-08 01:59:00", 1.0, 1.0, "trades"), ("QRSX", "03-08 03:00:30", None, None, "vendor"),
                       ("QRSX", "11-01 01:30:00", 3.0, 4.0, "trades"), ("QRSX", "11-01 02:30:00", 5.0, 5.0, "trades"),
                       ("qrsx", "03-08 01:59:00", 1.0, 1.0, "vendor")]


def test_subscriptions(spark):
    folder = tempfile.mkdtemp(prefix="runs-")
    start = dt.datetime(2026, 3, 19, 15, tzinfo=UTC)
    spark.createDataFrame([(1, start, 30, ["T.QRSX", "T.QRSX", None, "T.B"], None), (2, start + dt.timedelta(hours=1), 30, ["T.C"], None)],
                          CAPTURE_RUNS_SCHEMA).write.parquet(f"{folder}/capture_runs.parquet")
    feed_table(spark, folder, [
        (start, '{"stream":"listening","data":{"streams":["T.QRSX","T.qrsx",null]}}'), (start, trade(start)),
        (start + dt.timedelta(seconds=29), trade(start)), (start + dt.timedelta(seconds=30), trade(start, "late")),
        (start, trade(start, "D")), (start, trade(start, "none", stream=False)), (start, '{"stream":"T.B","data":{"T":"B"}}')])
    got = {(r["run_id"], r["stream"]): tuple(r)[2:5] for r in feed_jobs.audit_run_subscriptions(spark, folder).collect()}
    assert got == {(1, "T.QRSX"): (True, True, 2), (1, "T.qrsx"): (False, True, 0), (1, "T.B"): (True, False, 0),
                   (1, "T.D"): (False, False, 1), (2, "T.C"): (True, False, 0)}
