"""Vendor-versus-trade reconciliation and the wall-clock conversion it relies on."""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from tickwise.functions.timecols import wall_clock_to_instant
from tickwise.plans import feed_jobs


def test_wall_clock_to_instant_handles_daylight_saving(spark):
    walls = [dt.datetime(2026, 3, 6, 9, 30), dt.datetime(2026, 3, 9, 9, 30), dt.datetime(2026, 11, 2, 9, 30)]
    df = spark.createDataFrame([(w,) for w in walls], "w timestamp_ntz")
    got = [r["us"] for r in df.select(F.unix_micros(wall_clock_to_instant("w", "America/New_York")).alias("us"))
           .collect()]
    want = [int(w.replace(tzinfo=ZoneInfo("America/New_York")).timestamp()) * 1_000_000 for w in walls]
    assert got == want


def test_reconciliation_matches_brute_force(spark, sf001):
    rec = {(r["ticker"], r["minute"]): r for r in feed_jobs.bar_trade_reconciliation(spark, sf001).collect()}
    vendor = {}
    for r in feed_jobs.merged_bars(spark, sf001).collect():
        inst = r["ts"].replace(tzinfo=ZoneInfo("America/New_York")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        vendor[(r["ticker"], inst)] = r["close"]
    trades = {(r["ticker"], r["ts"]): r["close"] for r in feed_jobs.trade_minute_bars(spark, sf001).collect()}
    both = set(vendor) & set(trades)
    assert set(rec) == both
    for k in both:
        v, t = vendor[k], trades[k]
        assert rec[k]["vendor_close"] == v and rec[k]["trade_close"] == t
        if v:
            assert abs(rec[k]["rel_diff"] - (t - v) / v) < 1e-12
            assert rec[k]["mismatch"] == (abs((t - v) / v) > 0.01)
