"""Jobs that write tables: outputs partition their input and read back unchanged."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickwise.plans import bar_jobs, feed_jobs
from tickwise.plans.bar_jobs import import_exports
from tickwise.sources.bar_store import latest_bars, read_bars, upsert_fetch


def test_quarantine_and_trades_partition_the_records(spark, odd):
    out = tempfile.mkdtemp(prefix="quarantine-")
    feed_jobs.quarantine_bad_frames(spark, odd, output_dir=out)
    trades = spark.read.parquet(f"{out}/trades")
    bad = spark.read.parquet(f"{out}/quarantine")
    records = feed_jobs.trade_records(spark, odd).select("partition", "offset").distinct()
    keys = ["partition", "offset"]
    assert trades.join(bad, keys).count() == 0
    assert trades.select(*keys).unionByName(bad.select(*keys)).distinct().count() == records.count()
    assert trades.count() + bad.count() == records.count()
    complete = feed_jobs.decode_trades(spark, odd).na.drop()
    assert complete.exceptAll(trades.select(*complete.columns)).count() == 0
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_bar_history_is_partitioned_by_ticker_and_complete(spark, odd):
    out = tempfile.mkdtemp(prefix="history-") + "/bars"
    table = bar_jobs.load_bar_history(spark, odd, symbols=None, output_dir=out)
    raw = spark.read.parquet(f"{odd}/vendor_bars.parquet")
    assert table.count() == raw.count()
    some = [r["ticker"] for r in raw.select("ticker").distinct().limit(2).collect()]
    picked = bar_jobs.load_bar_history(spark, odd, symbols=some, output_dir=out + "2")
    assert picked.count() == raw.filter(F.col("ticker").isin(some)).count()


def bars_of(spark, rows):
    """Bars (ticker, time, close, day of the fetch), all made up for the test."""
    return spark.createDataFrame(
        [(t, datetime.fromisoformat(ts), c, c, c, c, 1.0, datetime(2024, 3, day)) for t, ts, c, day in rows],
        "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double, "
        "fetched_at timestamp")


def test_a_fetch_rewrites_only_the_partitions_it_touches(spark):
    root = tempfile.mkdtemp(prefix="store-") + "/bars"
    upsert_fetch(spark, root, bars_of(spark, [
        ("", "2024-01-02T10:00", 1.0, 1), ("A", "2024-01-02T10:00", 2.0, 1), ("A", "2024-02-02T10:00", 3.0, 1),
        (None, "2024-01-02T10:00", 4.0, 1)]))
    fetch = bars_of(spark, [("A", "2024-02-02T10:00", 3.5, 2), ("", "2024-01-02T10:01", 5.0, 2)])
    want = {("", "10:00", 1.0), ("", "10:01", 5.0), ("A", "10:00", 2.0), ("A", "10:00", 3.5), (None, "10:00", 4.0)}
    for _ in range(2):
        table = upsert_fetch(spark, root, fetch).collect()
        assert len(table) == 5 and {(r["ticker"], f"{r['ts']:%H:%M}", r["close"]) for r in table} == want
    written = {f"{s}/{m}" for s in os.listdir(f"{root}/snapshot=1") if s.startswith("symbol=")
               for m in os.listdir(f"{root}/snapshot=1/{s}")}
    assert written == {"symbol=_A/month=2024-02", "symbol=_/month=2024-01"}
    assert latest_bars(spark, root).count() == 5


def test_numbered_vendor_names_load_from_csv_and_json(spark):
    folder = tempfile.mkdtemp(prefix="vendor-")
    # Made up for the test; volume comes first to show that order does not matter.
    with open(f"{folder}/bars.csv", "w") as f:
        f.write("5. volume,ticker,date,1. open,2. high,3. low,4. close\n70,A,2024-01-02 10:00:00,1.5,4,1,2.5\n")
    with open(f"{folder}/bars.json", "w") as f:
        f.write('{"ticker":"A","date":"2024-01-02T10:00:00","1. open":1.5,"2. high":4.0,"3. low":1.0,'
                '"4. close":2.5,"5. volume":70.0}\n')
    for fmt in ("csv", "json"):
        assert [tuple(r) for r in read_bars(spark, f"{folder}/bars.{fmt}", fmt).collect()] == [
            ("A", datetime(2024, 1, 2, 10), 1.5, 4.0, 1.0, 2.5, 70.0, None)]
    read_bars(spark, f"{folder}/bars.csv", "csv").withColumnsRenamed({"ts": "date", "close": "4. close"}) \
        .write.parquet(f"{folder}/numbered")
    assert read_bars(spark, f"{folder}/numbered").first()["close"] == 2.5


def test_a_missing_price_column_is_named(spark):
    folder = tempfile.mkdtemp(prefix="vendor-")
    rows = spark.sql("SELECT 'A' ticker, timestamp_ntz'2024-01-02 10:00' date, 1D open, 1D high, 1D low, 7D volume")
    rows.write.parquet(f"{folder}/parquet")
    rows.write.option("header", True).csv(f"{folder}/csv")
    for fmt in ("parquet", "csv"):
        with pytest.raises(ValueError, match="close"):
            read_bars(spark, f"{folder}/{fmt}", fmt)


def write_export(root, ticker, fetched, text):
    os.makedirs(folder := f"{root}/symbol=_{ticker}/fetched={fetched}")
    with open(f"{folder}/export.csv", "w") as f:
        f.write(text)


def test_vendor_exports(spark):
    # Exports made up for the test; the second has its columns in another order, the third no rows.
    root = tempfile.mkdtemp(prefix="exports-")
    write_export(root, "A", 1000000, "date,1. open,2. high,3. low,4. close,5. volume\n"
                 "2024-01-02 10:00:00,1.5,4,1,2.5,70\n2024-01-02 10:01:00,1.5,4,1,,NaN\n")
    write_export(root, "A", 2000000, "5. volume,4. close,date,1. open,2. high,3. low\r\n71,2.6,2024-01-02T10:00:00,1.5,4,1\r\n")
    write_export(root, "", 1000000, "date,1. open,2. high,3. low,4. close,5. volume\n")
    got = sorted((r["ticker"], f"{r['ts']:%H:%M}", r["close"], str(r["volume"])) for r in import_exports(spark, root).collect())
    assert got == [("A", "10:00", 2.6, "71.0"), ("A", "10:01", None, "nan")]
    write_export(root, "B", 1000000, "date,1. open,2. high,3. low,5. volume\n2024-01-02 10:00:00,1,1,1,1\n")
    with pytest.raises(Exception, match="4. close"):
        import_exports(spark, root)
