"""Continuously maintained aggregates over the live trade stream.

Each micro-batch's trades are reduced to one partial row per key, and the
partials are written to a batch log (see :mod:`tickwise.streaming.common`).
Every aggregate here -- counts, sums, extremes, first and last by an
ordering key -- is associative, so merging the partials of all batches gives
exactly the result over the whole stream however late a trade arrives, and a
batch replayed after a restart replaces its own partial.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import (MICROS_PER_MINUTE, MICROS_PER_SECOND, VENDOR_ZONE, calendar_day, utc_floor,
                                         wall_clock_minute)
from tickwise.operators import trades as TR
from tickwise.operators.bars import merge_fetches
from tickwise.sources.bar_store import read_bars
from tickwise.sources.storage import job_dir
from tickwise.sources.tables import TRADE_TOPIC, table_path
from tickwise.sources.topic import landed_stream_source
from tickwise.streaming.common import decoded_stream, ordering_key, read_output, run_trades

BAR_PARTIAL = ("ticker string, ts timestamp, open_key struct<date_time:timestamp,partition:int,offset:bigint>, "
               "open double, close_key struct<date_time:timestamp,partition:int,offset:bigint>, close double, "
               "high double, low double, volume bigint, trades bigint, batch int")


def priced(trades: DataFrame) -> DataFrame:
    """Trades with a time and a price."""
    return trades.filter(F.col("date_time").isNotNull() & F.col("price").isNotNull())


def run_stream(spark: SparkSession, source: dict, root: str, write) -> None:
    """Reduce what is available of the topic, batch by batch."""
    run_trades(decoded_stream(spark, source), f"{root}/checkpoint", write, source.get("format") == "kafka")


def _minute_partials(trades: DataFrame) -> DataFrame:
    key = ordering_key()
    return (trades.withColumn("ts", utc_floor(F.col("date_time"), MICROS_PER_MINUTE))
            .groupBy("ticker", "ts")
            .agg(F.min(key).alias("open_key"), F.min_by("price", key).alias("open"),
                 F.max(key).alias("close_key"), F.max_by("price", key).alias("close"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.sum(F.col("trade_size").cast("long")).alias("volume"), F.count(F.lit(1)).alias("trades")))


def merge_minute_partials(partials: DataFrame) -> DataFrame:
    """Combine per-batch bar partials into final one-minute bars."""
    return (partials.groupBy("ticker", "ts")
            .agg(F.min_by("open", "open_key").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "close_key").alias("close"),
                 F.sum("volume").alias("volume"), F.sum("trades").alias("trades")))


def too_late(lateness_minutes: float) -> F.Column:
    """Arrival more than the lateness bound after the trade time."""
    delay = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("date_time"))
    return delay > F.lit(int(lateness_minutes * 60 * MICROS_PER_SECOND))


def stream_minute_bars(spark: SparkSession, data_dir: str, lateness_minutes: float = 10,
                       root: str | None = None, source: dict | None = None) -> DataFrame:
    """Maintain one-minute bars from the trade stream; too-late trades go to a side output.

    Returns the bars after all available input has been processed.  The
    too-late trades are in ``<root>/too_late``.
    """
    root = root or job_dir(spark, "minute_bars")
    source = source or landed_stream_source(data_dir, TRADE_TOPIC, spark)
    bars_log, late_log = f"{root}/partials", f"{root}/too_late"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = priced(batch).persist()
        late = too_late(lateness_minutes)
        batch.filter(late).write.mode("overwrite").parquet(f"{late_log}/batch={batch_id}")
        _minute_partials(batch.filter(~late)).write.mode("overwrite").parquet(f"{bars_log}/batch={batch_id}")
        batch.unpersist()

    run_stream(spark, source, root, write)
    return read_minute_bars(spark, bars_log)


def read_minute_bars(spark: SparkSession, bars_log: str) -> DataFrame:
    return merge_minute_partials(read_output(spark, bars_log, BAR_PARTIAL)) \
        .select("ticker", "ts", "open", "high", "low", "close", "volume", "trades")


LATEST_PARTIAL = ("ticker string, latest struct<key:struct<date_time:timestamp,partition:int,offset:bigint>,"
                  "price:double,trade_size:int,exchange_id:int,date_time:timestamp>, trades bigint, batch int")


def stream_latest_trade_per_ticker(spark: SparkSession, data_dir: str, root: str | None = None,
                                   source: dict | None = None) -> DataFrame:
    """Keep the latest trade per symbol; a trade dated earlier never replaces a newer one."""
    root = root or job_dir(spark, "latest_trade")
    source = source or landed_stream_source(data_dir, TRADE_TOPIC, spark)
    key = ordering_key()
    latest = F.struct(key.alias("key"), "price", "trade_size", "exchange_id", "date_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        (priced(batch).groupBy("ticker").agg(F.max_by(latest, key).alias("latest"), F.count(F.lit(1)).alias("trades"))
         .write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}"))

    run_stream(spark, source, root, write)
    parts = read_output(spark, f"{root}/partials", LATEST_PARTIAL)
    merged = parts.groupBy("ticker").agg(F.max_by("latest", "latest.key").alias("l"),
                                         F.sum("trades").alias("trades"))
    return merged.select("ticker", F.col("l.price").alias("price"), F.col("l.trade_size").alias("trade_size"),
                         F.col("l.exchange_id").alias("exchange_id"), F.col("l.date_time").alias("date_time"),
                         F.col("trades").cast("long").alias("trades"))


COUNTS_PARTIAL = ("ticker string, trades bigint, volume bigint, notional double, first_trade timestamp, "
                  "last_trade timestamp, batch int")


def stream_run_date_ticker_counts(spark: SparkSession, data_dir: str, run_date=dt.date(2026, 3, 19),
                                  root: str | None = None, source: dict | None = None) -> DataFrame:
    """Running per-symbol trade count, volume and notional of the run date's trades."""
    root = root or job_dir(spark, "run_date_counts")
    source = source or landed_stream_source(data_dir, TRADE_TOPIC, spark)
    notional = F.when(F.col("price").isNotNull() & F.col("trade_size").isNotNull(),
                      F.col("price") * F.col("trade_size"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (TR.on_run_date(batch, run_date).groupBy("ticker").agg(F.count(F.lit(1)).alias("trades"),
                                     F.sum(F.col("trade_size").cast("long")).alias("volume"),
                                     F.sum(notional).alias("notional"),
                                     F.min("date_time").alias("first_trade"), F.max("date_time").alias("last_trade"))
         .write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}"))

    run_stream(spark, source, root, write)
    parts = read_output(spark, f"{root}/partials", COUNTS_PARTIAL)
    return parts.groupBy("ticker").agg(
        F.sum("trades").cast("long").alias("trades"), F.sum("volume").cast("long").alias("volume"),
        F.sum("notional").alias("notional"), F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"))


MOVERS_PARTIAL = ("ticker string, day date, latest struct<key:struct<date_time:timestamp,partition:int,offset:bigint>,"
                  "price:double>, batch int")


def earlier_closes(board: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``prev_close``: the ticker's last vendor close of a date before ``day``.

    Closes that are NULL or NaN don't count.  Both sides are first reduced to one
    row per ticker and date, so a window over a ticker is bounded by the calendar.
    """
    closes = bars.filter(F.col("close").isNotNull() & ~F.isnan("close")) \
        .groupBy("ticker", calendar_day(bars, "ts").alias("day")).agg(F.max_by("close", "ts").alias("close"))
    both = board.select("ticker", "day", F.struct(*board.columns).alias("row"), F.lit(None).cast("double").alias("close")) \
        .unionByName(closes.withColumn("row", F.lit(None)), allowMissingColumns=True)
    before = Window.partitionBy("ticker").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date"))) \
        .rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumn("prev_close", F.last("close", ignorenulls=True).over(before)) \
        .filter(F.col("row").isNotNull()).select("row.*", "prev_close")


def stream_day_movers(spark: SparkSession, data_dir: str, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Keep a movers board: each symbol's latest trade of a day against its last close of an earlier day.

    Days are New York calendar dates.  A late trade counts on its own day and never
    replaces a newer one.  Symbols without vendor bars stay on the board.
    """
    root = root or job_dir(spark, "day_movers")
    source = source or landed_stream_source(data_dir, TRADE_TOPIC, spark)
    key = ordering_key()

    def write(batch: DataFrame, batch_id: int) -> None:
        (priced(batch).groupBy("ticker", F.to_date(wall_clock_minute("date_time", VENDOR_ZONE)).alias("day"))
         .agg(F.max_by(F.struct(key.alias("key"), "price"), key).alias("latest"))
         .write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}"))

    run_stream(spark, source, root, write)
    board = read_output(spark, f"{root}/partials", MOVERS_PARTIAL).groupBy("ticker", "day") \
        .agg(F.max_by("latest", "latest.key").alias("latest")) \
        .select("ticker", "day", F.col("latest.price").alias("last_price"), F.col("latest.key.date_time").alias("last_trade"))
    moved = earlier_closes(board, merge_fetches(read_bars(spark, table_path(data_dir, "vendor_bars"))))
    return moved.withColumn("change", F.when(F.col("prev_close") != 0, F.col("last_price") / F.col("prev_close") - 1))
