"""Block-wise gap and session operators against brute force, with tiny blocks."""

import random

from pyspark.sql import functions as F

from tickwise.operators import sequences as SQ


def brute_gaps(offsets):
    out = []
    s = sorted(set(offsets))
    for a, b in zip(s, s[1:]):
        if b - a > 1:
            out.append((a + 1, b - 1, b - a - 1))
    return out


def test_offset_gaps_match_brute_force(spark):
    rng = random.Random(7)
    offs = sorted(rng.sample(range(1000, 1400), 250))
    df = spark.createDataFrame([("t", 0, o) for o in offs] + [("t", 1, 5), ("t", 1, 9)],
                               "topic string, partition int, offset long")
    got = SQ.offset_gaps(df, block=16).collect()
    by_part = {}
    for r in got:
        by_part.setdefault(r["partition"], []).append((r["gap_start"], r["gap_end"], r["missing"]))
    assert sorted(by_part[0]) == brute_gaps(offs)
    assert by_part[1] == [(6, 8, 3)]


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(3)
    gap = 10
    times = sorted(rng.choice([rng.randint(0, 400), rng.randint(1000, 1010), rng.randint(5000, 5600)])
                   for _ in range(300))
    cells = spark.createDataFrame([(t,) for t in times], "t long") \
        .groupBy((F.col("t") - F.pmod("t", F.lit(gap))).alias("c")) \
        .agg(F.min("t").alias("_min"), F.max("t").alias("_max")) \
        .select((F.col("c") / gap).cast("long").alias("_cell"), "_min", "_max")
    got = SQ.sessionize(cells, gap, block=3).groupBy("_session").agg(F.min("_min").alias("s"), F.max("_max").alias("e"))
    got = sorted((r["s"], r["e"]) for r in got.collect())
    want, start, prev = [], times[0], times[0]
    for t in times[1:]:
        if t - prev > gap:
            want.append((start, prev))
            start = t
        prev = t
    want.append((start, prev))
    assert got == want
