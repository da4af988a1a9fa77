"""Smaller building blocks: readers, positions, filling and the design matrix."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import regression as R
from tickwise.sources.bar_store import read_bars

SCHEMA = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def test_read_bars_from_csv_and_json(spark, odd):
    raw = spark.read.parquet(f"{odd}/vendor_bars.parquet")
    folder = tempfile.mkdtemp(prefix="bars-")
    raw.write.option("header", True).csv(f"{folder}/csv")
    raw.write.json(f"{folder}/json")
    want = read_bars(spark, f"{odd}/vendor_bars.parquet").count()
    assert read_bars(spark, f"{folder}/csv", "csv").count() == want
    assert read_bars(spark, f"{folder}/json", "json").count() == want
    one = raw.select("ticker").first()["ticker"]
    assert read_bars(spark, f"{odd}/vendor_bars.parquet", symbols=[one]).filter(F.col("ticker") != one).count() == 0


def test_add_position_counts_across_days(spark):
    rows = [("P", dt.datetime(2024, 3, d, 10, m), 1.0, 1.0, 1.0, 1.0, 1.0) for d in (4, 5) for m in (0, 1, 2)]
    got = sorted((r["ts"], r["pos"]) for r in B.add_position(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [p for _, p in got] == [0, 1, 2, 3, 4, 5]


def test_fill_missing_and_design_matrix(spark):
    df = spark.createDataFrame([("A", 0, None, 2), ("A", 1, 0.5, None)], "ticker string, pos int, x double, y int")
    filled = B.fill_missing(df, 0.0, ["x"]).orderBy("pos").collect()
    assert filled[0]["x"] == 0.0 and filled[1]["y"] is None
    m = R.design_matrix(df).orderBy("pos").collect()
    assert m[1]["const"] == 1.0 and isinstance(m[0]["y"], float)
