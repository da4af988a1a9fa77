"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps column types stable whatever the files
were written with, and lets Spark prune columns and push filters into the
parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's message-topic envelope, as a topic source delivers it.
FEED_FRAMES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

VENDOR_BARS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

CAPTURE_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("streams", T.ArrayType(T.StringType())),
    T.StructField("ended_at", T.TimestampType()),
])

SEND_RECEIPTS_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("acked_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

SCHEMAS = {
    "feed_frames": FEED_FRAMES_SCHEMA,
    "vendor_bars": VENDOR_BARS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "capture_runs": CAPTURE_RUNS_SCHEMA,
    "send_receipts": SEND_RECEIPTS_SCHEMA,
}

# Topic names of the live feed and of the delivery round-trip check.
TRADE_TOPIC = "trades.live"
CHECK_TOPIC = "feed.check"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
