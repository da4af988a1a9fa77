"""Approximate summaries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from tickwise.functions.timecols import millis_between
from tickwise.plans import feed_jobs


def within_rank(values, got, q, tol):
    """True when ``got`` is a value whose rank lies within tol*n of the requested rank."""
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n + 1 for r in ranks)


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {(r["ticker"], r["day"]): r for r in feed_jobs.approx_price_quantiles(spark, sf001).collect()}
    t = feed_jobs.dated_trades(spark, sf001).filter(F.col("price").isNotNull())
    exact = {}
    for r in t.select("ticker", "day", "price").collect():
        exact.setdefault((r["ticker"], r["day"]), []).append(r["price"])
    assert got.keys() == exact.keys()
    for k, vals in exact.items():
        assert got[k]["trades"] == len(vals)
        for col, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert within_rank(vals, got[k][col], q, 0.01), (k, col)


def test_latency_quantiles_and_distinct_counts(spark, sf001):
    got = {(r["ticker"], r["day"]): r for r in feed_jobs.approx_arrival_latency_quantiles(spark, sf001).collect()}
    t = feed_jobs.dated_trades(spark, sf001, arrival=True) \
        .select("ticker", "day", millis_between("timestamp", "date_time").alias("d"))
    exact = {}
    for r in t.collect():
        exact.setdefault((r["ticker"], r["day"]), []).append(r["d"])
    for k, vals in exact.items():
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert within_rank(vals, got[k][col], q, 0.01), (k, col)
    days = {r["day"]: r for r in feed_jobs.approx_distinct_tickers_per_day(spark, sf001).collect()}
    true = {r["day"]: r["n"] for r in feed_jobs.dated_trades(spark, sf001).groupBy("day")
            .agg(F.count_distinct("ticker").alias("n")).collect()}
    for d, n in true.items():
        assert math.isclose(days[d]["tickers"], n, rel_tol=0.05)


def test_heavy_hitters_meet_the_bounds(spark, sf001):
    counts = {r["ticker"]: r["n"] for r in feed_jobs.decode_trades(spark, sf001).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r["ticker"]: r["est_trades"] for r in feed_jobs.approx_heavy_hitter_tickers(spark, sf001).collect()}
    for t, c in counts.items():
        if c >= 0.02 * n:
            assert t in got
    for t, est in got.items():
        assert counts[t] >= 0.015 * n and abs(est - counts[t]) <= 0.005 * n
