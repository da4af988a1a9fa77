"""Results must not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.functions.timecols import utc_date, utc_floor
from tickwise.operators import bars as B

SCHEMA = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_wall_clock_buckets_ignore_session_zone(new_york):
    # 2026-03-08 is a daylight-saving change in New York; wall-clock buckets must not move.
    rows = [("A", dt.datetime(2026, 3, 8, 3, 7), 1.0, 1.0, 1.0, 1.0, 1.0),
            ("A", dt.datetime(2026, 3, 8, 23, 59), 1.0, 1.0, 1.0, 2.0, 1.0)]
    bars = new_york.createDataFrame(rows, SCHEMA).withColumn("ret", F.lit(0.0))
    means = B.resample_mean(bars, 15)
    assert dict(means.dtypes)["bucket"] == "timestamp_ntz"
    got = sorted(r["bucket"] for r in means.collect())
    assert got == [dt.datetime(2026, 3, 8, 3, 0), dt.datetime(2026, 3, 8, 23, 45)]


def test_utc_helpers_ignore_session_zone(new_york):
    df = new_york.createDataFrame([(1772510399000000,)], "us long").selectExpr("timestamp_micros(us) AS t")
    r = df.select(utc_date("t").alias("d"), utc_floor("t", 60_000_000).alias("m")).first()
    assert r["d"] == dt.date(2026, 3, 3)
    out = df.select(F.unix_micros(utc_floor("t", 3_600_000_000)).alias("h")).first()["h"]
    assert out == 1772506800000000
