"""Price alerts from the live trade stream.

Each trade is compared with its ticker's trades of the minutes before it.  Trades may
arrive in any order, so a batch looks again at the hours that its own trades can
affect, and logs the minutes whose alert is new or has grown.  More trades can only
raise a minute's largest rise and lower its smallest fall: an alert is never taken
back, and the log's extremes are the same however the records are split over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div, utc_floor
from tickwise.operators.sequences import trailing_extremes
from tickwise.sources.storage import job_dir
from tickwise.sources.tables import TRADE_TOPIC
from tickwise.sources.topic import landed_stream_source
from tickwise.streaming.aggregates import priced, too_late
from tickwise.streaming.common import decoded_stream, read_output, run_trades

TRADES = "ticker string, at bigint, price double, hour bigint, batch bigint"
ALERTS = "ticker string, minute timestamp, rise double, fall double, hour bigint, batch bigint"


def price_alerts(trades: DataFrame, span_us: int, threshold: float) -> DataFrame:
    """Minutes in which a price jumps or drops (``ticker``, ``at`` in microseconds, ``price``).

    ``rise`` and ``fall`` are a minute's extreme changes against the lowest and highest price
    of the span before each trade.
    """
    moves = trailing_extremes(trades, ["ticker"], "at", "price", span_us).select(
        "ticker", utc_floor(F.timestamp_micros("at"), MICROS_PER_MINUTE).alias("minute"),
        (F.col("price") / F.col("lowest") - 1).alias("rise"), (F.col("price") / F.col("highest") - 1).alias("fall"))
    return moves.groupBy("ticker", "minute").agg(F.max("rise").alias("rise"), F.min("fall").alias("fall")) \
        .filter((F.round("rise", 9) >= threshold) | (F.round("fall", 9) <= -threshold))


def merged_alerts(log: DataFrame) -> DataFrame:
    """One row per ticker and minute of the alert log."""
    return log.groupBy("ticker", "minute").agg(F.max("rise").alias("rise"), F.min("fall").alias("fall"))


def append_by_hour(rows: DataFrame, path: str) -> None:
    """Write a batch's rows into its own folder of each hour; a replayed batch replaces them."""
    rows.hint("rebalance", F.col("hour")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("hour", "batch").parquet(path)


def start_price_alerts(spark: SparkSession, source: dict, root: str, span_minutes: float = 5, threshold: float = 0.003,
                       lateness_minutes: float = 10, until_stopped: bool = True):
    """Log alerts under ``<root>/alerts`` as trades arrive, until the query is stopped; returns the query.

    Trades that arrive more than the lateness after their own time are left out, so only
    the last hours are ever read again.  Started again on the same ``root``, it goes on
    where it ended and logs no alert twice.
    """
    span = int(span_minutes * MICROS_PER_MINUTE)

    def write(batch: DataFrame, batch_id: int) -> None:
        usable = priced(batch).filter((F.col("price") > 0) & ~too_late(lateness_minutes))
        at = F.unix_micros("date_time")
        append_by_hour(usable.select("ticker", at.alias("at"), "price", floor_div(at, MICROS_PER_HOUR).alias("hour"),
                                     F.lit(batch_id).alias("batch")), f"{root}/trades")
        known = read_output(spark, f"{root}/trades", TRADES).filter(F.col("batch") <= batch_id)
        # The calendar bounds the hours; as literals they keep other folders from being read.
        new = [r["hour"] for r in known.filter(F.col("batch") == batch_id).select("hour").distinct().collect()]
        reach = -(-span // MICROS_PER_HOUR)
        judged = sorted({hour + i for hour in new for i in range(reach + 1)})
        read = sorted({hour - i for hour in judged for i in range(reach + 1)})
        hour = floor_div(F.unix_micros("minute"), MICROS_PER_HOUR)
        found = price_alerts(known.filter(F.col("hour").isin(read)), span, threshold) \
            .withColumn("hour", hour).filter(F.col("hour").isin(judged))
        logged = merged_alerts(read_output(spark, f"{root}/alerts", ALERTS).filter(
            F.col("hour").isin(judged) & (F.col("batch") < batch_id)))
        same = [F.col(f"found.{c}").eqNullSafe(F.col(f"logged.{c}")) for c in ("ticker", "minute", "rise", "fall")]
        grown = found.alias("found").join(logged.alias("logged"), same, "left_anti")
        append_by_hour(grown.withColumn("batch", F.lit(batch_id)), f"{root}/alerts")

    return run_trades(decoded_stream(spark, source), f"{root}/checkpoint", write, source.get("format") == "kafka", until_stopped)


def stream_price_alerts(spark: SparkSession, data_dir: str, span_minutes: float = 5, threshold: float = 0.003,
                        lateness_minutes: float = 10, root: str | None = None, source: dict | None = None) -> DataFrame:
    """Bring the alerts up to date with the topic and return them, one row per ticker and minute."""
    root = root or job_dir(spark, "price_alerts")
    start_price_alerts(spark, source or landed_stream_source(data_dir, TRADE_TOPIC, spark), root, span_minutes, threshold,
                       lateness_minutes, until_stopped=False)
    return merged_alerts(read_output(spark, f"{root}/alerts", ALERTS))
