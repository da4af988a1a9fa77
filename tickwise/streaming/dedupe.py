"""Deduplicate the trade stream by trade identity within a bounded horizon.

A trade's identity is (ticker, exchange_id, trade_id, date_time), NULLs
comparing equal.  A record is dropped when an earlier record with the same
identity (by arrival time, then partition, then offset) arrived at most
``horizon`` before it, whether that one was emitted or dropped.

Records may land in any order, so a decision can change when an earlier copy
lands late.  Each batch therefore logs the decisions that are new or changed, and
a record's latest decision holds: the result is the same however the records are
split over batches.  Copies of a trade share its time, so the log is kept by the
hour of the trade, and a batch reads only the hours that its own trades fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div
from tickwise.sources.storage import job_dir
from tickwise.sources.tables import TRADE_TOPIC
from tickwise.sources.topic import landed_stream_source
from tickwise.streaming.common import decoded_stream, read_output, run_trades

OUTPUT_COLUMNS = ["partition", "offset", "ticker", "exchange_id", "trade_id", "date_time", "price", "trade_size"]
IDENTITY = ["ticker", "exchange_id", "trade_id", "date_time"]
DECISIONS = ("partition int, offset bigint, ticker string, exchange_id int, trade_id string, date_time timestamp, "
             "price double, trade_size int, arrived bigint, emitted boolean, hour bigint, batch bigint")


def latest_decisions(log: DataFrame) -> DataFrame:
    """One row per record, as its latest batch left it."""
    row = F.struct(*[c for c in log.columns if c not in ("partition", "offset")])
    return log.groupBy("partition", "offset").agg(F.max_by(row, "batch").alias("row")).select("partition", "offset", "row.*")


def first_within_horizon(records: DataFrame, horizon_us: int) -> DataFrame:
    """Add ``first``: whether no copy arrived (``arrived``, in microseconds) at most the horizon earlier.

    Arrivals are cut into spans as long as the horizon.  The copy before a record is
    in its own span, or the last one of the span before, so that no window holds all
    copies of a trade that is sent for ever.
    """
    span = floor_div(F.col("arrived"), max(horizon_us, 1))
    records = records.withColumn("_span", span)
    ends = records.groupBy(*IDENTITY, "_span").agg(F.max("arrived").alias("arrived")) \
        .withColumns({"_span": F.col("_span") + 1, "_end": F.lit(True)})
    copies = Window.partitionBy(*IDENTITY, "_span").orderBy("arrived", F.col("_end").desc(), "partition", "offset")
    before = F.lag("arrived").over(copies)
    return records.withColumn("_end", F.lit(False)).unionByName(ends, allowMissingColumns=True) \
        .withColumn("first", before.isNull() | (F.col("arrived") - before > horizon_us)).filter("not _end").drop("_end", "_span")


def stream_trade_dedupe(spark: SparkSession, data_dir: str, horizon_minutes: float = 10,
                        root: str | None = None, source: dict | None = None) -> DataFrame:
    """Emit each trade once per horizon from the live stream; returns the emitted records."""
    root = root or job_dir(spark, "trade_dedupe")
    source = source or landed_stream_source(data_dir, TRADE_TOPIC, spark)
    horizon_us, log = int(horizon_minutes * 60 * MICROS_PER_SECOND), f"{root}/decisions"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("date_time").isNotNull()).select(
            *OUTPUT_COLUMNS, F.unix_micros("timestamp").alias("arrived"), F.lit(None).cast("boolean").alias("emitted"),
            floor_div(F.unix_micros("date_time"), MICROS_PER_HOUR).alias("hour"))
        # The calendar bounds the hours; as literals they keep other folders from being read.
        hours = [r["hour"] for r in new.select("hour").distinct().collect()]
        known = latest_decisions(read_output(spark, log, DECISIONS).filter(F.col("hour").isin(hours) & (F.col("batch") < batch_id)))
        decided = first_within_horizon(new.unionByName(known.drop("batch")), horizon_us)
        (decided.filter(~F.col("emitted").eqNullSafe(F.col("first")))
         .withColumns({"emitted": F.col("first"), "batch": F.lit(batch_id)}).drop("first")
         .hint("rebalance", F.col("hour"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(log))

    run_trades(decoded_stream(spark, source, trade_id=True), f"{root}/checkpoint", write, source.get("format") == "kafka")
    return latest_decisions(read_output(spark, log, DECISIONS)).filter("emitted").select(*OUTPUT_COLUMNS)
