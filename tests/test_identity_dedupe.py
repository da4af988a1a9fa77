"""The identity-dedupe rule, checked on made-up arrivals against brute force."""

import random

import pytest

from tickwise.streaming.dedupe import first_within_horizon


@pytest.mark.parametrize("horizon", [0, 1, 100])
def test_first_within_horizon(spark, horizon):
    rng = random.Random(horizon)
    ids = [("A", 1, None), ("A", None, "7"), ("", 1, "7")]
    rows = [(*rng.choice(ids), rng.randrange(3000), rng.randrange(2), i) for i in range(300)]
    df = spark.createDataFrame(rows, "ticker string, exchange_id int, trade_id string, arrived bigint, partition int, offset bigint") \
        .selectExpr("*", "timestamp'2026-03-19 15:00:00' as date_time")
    got = {r["offset"]: r["first"] for r in first_within_horizon(df, horizon).collect()}
    want = {r[5]: not any(e[:3] == r[:3] and e[3:] < r[3:] and r[3] - e[3] <= horizon for e in rows) for r in rows}
    assert got == want
