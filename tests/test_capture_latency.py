"""The capture latency report against exact values built from other jobs."""

import math

from pyspark.sql import functions as F

from tickwise.functions.timecols import millis_between
from tickwise.operators import frames as FR
from tickwise.operators import trades as TR
from tickwise.plans import feed_jobs
from tickwise.sources.tables import read_table


def test_latency_report_matches_exact_values(spark, sf001):
    report = {r["run_id"]: r for r in feed_jobs.capture_run_latency_report(spark, sf001).collect()}
    summary = {r["run_id"]: r for r in feed_jobs.capture_run_summary(spark, sf001).collect()}
    assert report.keys() == summary.keys()
    records = feed_jobs.trade_records(spark, sf001).select("partition", "offset", "timestamp", "value").distinct()
    kept = FR.relay_frames(records, read_table(spark, sf001, "capture_runs"))
    trades = TR.decode_trades(kept, keep=("run_id", "partition", "offset", "timestamp"))
    delays = {}
    for r in trades.filter(F.col("date_time").isNotNull()).select(
            "run_id", millis_between("timestamp", "date_time").alias("d")).collect():
        delays.setdefault(r["run_id"], []).append(r["d"])
    for run, s in summary.items():
        got = report[run]
        assert got["trades"] == s["trades"]
        received = s["in_window"] + s["late"]
        assert (got["late_share"] is None and received == 0) or math.isclose(got["late_share"], s["late"] / received)
        vals = sorted(delays.get(run, []))
        for col, q in (("p50_delay_ms", 0.5), ("p90_delay_ms", 0.9), ("p99_delay_ms", 0.99)):
            if not vals:
                assert got[col] is None
                continue
            ranks = [i for i, v in enumerate(vals) if v == got[col]]
            assert any(abs(i - q * len(vals)) <= 0.01 * len(vals) + 1 for i in ranks), (run, col)
