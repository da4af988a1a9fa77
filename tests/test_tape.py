"""Numbered rows, trailing extremes and misprints against plain Python, and the tape's files.  All trades are made up."""

import os
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators.sequences import numbered, trailing_extremes, with_neighbours, write_in_order
from tickwise.plans import tape_jobs


def test_rows_are_numbered_in_order_over_many_files(spark):
    values = list(range(5000))
    random.Random(1).shuffle(values)
    path = tempfile.mkdtemp(prefix="ordered-") + "/rows"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_in_order(spark.createDataFrame([(v // 7, v % 7) for v in values], "a int, b int"), ["a", "b"], path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = numbered(spark.read.parquet(path))
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) > 3
    assert sorted((r["seq"], r["a"] * 7 + r["b"]) for r in rows.collect()) == [(i, i) for i in range(5000)]


def test_blocks_hold_all_neighbours(spark):
    rows = with_neighbours(spark.range(23).withColumnRenamed("id", "seq"), reach=3, block=5)
    blocks = {}
    for r in rows.collect():
        blocks.setdefault(r["_block"], []).append((r["seq"], r["_own"]))
    assert sorted(s for own in blocks.values() for s, is_own in own if is_own) == list(range(23))
    for own in blocks.values():
        held = {s for s, _ in own}
        assert all(n in held for s, is_own in own if is_own for n in range(max(s - 3, 0), min(s + 4, 23)))
    with pytest.raises(ValueError):
        with_neighbours(rows, reach=6, block=5)


@pytest.mark.parametrize("span", [1, 10, 37])
def test_trailing_extremes_equal_brute_force(spark, span):
    rng = random.Random(span)
    rows = [(rng.choice(["A", "a", None]), rng.randrange(-200, 200), float(rng.randrange(50)), i) for i in range(400)]
    found = trailing_extremes(spark.createDataFrame(rows, "ticker string, at bigint, price double, id int"), ["ticker"], "at", "price", span)
    assert found.columns == ["ticker", "at", "price", "id", "lowest", "highest"] and found.count() == len(rows)
    for r in found.collect():
        before = [p for t, at, p, _ in rows if t == r["ticker"] and r["at"] - span <= at < r["at"]]
        assert (r["lowest"], r["highest"]) == ((min(before), max(before)) if before else (None, None))


def test_misprints_equal_brute_force_across_blocks(spark):
    rng = random.Random(5)
    rows = [(i, "AB"[i // 140], 1, 20 + rng.gauss(0, 0.05) + (7 if rng.random() < 0.05 else 0)) for i in range(180)] + [(180, "C", 1, 4.0)]
    judged = tape_jobs.judge_prices(spark.createDataFrame(rows, "seq bigint, ticker string, day int, price double"), block=16)
    got = {r["seq"]: (r["typical"], r["misprint"]) for r in judged.collect()}
    assert len(got) == len(rows) and got[180] == (None, False)
    for seq, ticker, _, price in rows[:-1]:
        around = [p for s, t, _, p in rows if t == ticker and s != seq and abs(s - seq) <= 10]
        typical = statistics.median(around)
        spread = statistics.median(abs(p - typical) for p in around)
        assert got[seq] == (pytest.approx(typical), round(abs(price - typical), 6) > round(10 * spread + 0.02, 6))
    assert 3 < sum(bad for _, bad in got.values()) < 30


def test_tape_files_hold_each_day_in_order(spark, odd):
    path = tempfile.mkdtemp(prefix="tape-") + "/tape"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tape = tape_jobs.build_trade_tape(spark, odd, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    days, columns = {}, ["ticker", "exchange_id", "trade_id", "date_time"]
    for r in tape.orderBy("seq").collect():
        days.setdefault(r["date_time"].date().isoformat(), []).append(tuple(r[c] for c in columns))
    assert len(days) > 1
    for day, trades in days.items():
        folder = f"{path}/day={day}"
        files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
        assert [tuple(r) for f in files for r in spark.read.parquet(f"{folder}/{f}").select(*columns).collect()] == trades
    small = tape_jobs.read_tape(spark, path, block=3)
    assert small.exceptAll(tape).count() == tape.exceptAll(small).count() == 0


def test_misprints_and_credible_trades_are_apart(spark, sf001):
    out = tempfile.mkdtemp(prefix="misprints-") + "/out"
    rows = tape_jobs.separate_misprints(spark, sf001, out)
    parts = [spark.read.parquet(f"{out}/misprint={kind}").count() for kind in ("true", "false")]
    assert min(parts) > 0 and sum(parts) == rows.count() == rows.select("ticker", "exchange_id", "trade_id", "date_time").distinct().count()
    assert rows.filter(F.col("misprint") & F.col("typical").isNull()).count() == 0
