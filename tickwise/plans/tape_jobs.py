"""Jobs over all trades in one order: a tape for replays, and misprints among their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import utc_date
from tickwise.operators.sequences import OFFSET_BLOCK, numbered, with_neighbours, write_in_order
from tickwise.plans.feed_jobs import dedupe_trades
from tickwise.sources.storage import job_dir

TAPE = ["ticker", "exchange_id", "trade_id", "date_time", "price", "trade_size"]


def build_trade_tape(spark: SparkSession, data_dir: str, tape_dir: str | None = None) -> DataFrame:
    """One tape of all symbols' trades in time order, to replay past days.

    The tape is written to ``<tape_dir>/day=<UTC date>``: a day's files, in order of their
    names and row by row, hold its trades in order.  Equal times are ordered by ticker,
    exchange and trade id.  Returns the tape with ``seq``, each trade's number, and
    ``wait_us``, the microseconds since the trade before it on the same date.
    """
    path = tape_dir or job_dir(spark, "trade_tape")
    trades = dedupe_trades(spark, data_dir).select(*TAPE, utc_date("date_time").alias("day"))
    write_in_order(trades, ["day", "date_time", "ticker", "exchange_id", "trade_id"], path, by="day")
    return read_tape(spark, path)


def read_tape(spark: SparkSession, path: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """The whole tape, with ``seq`` and ``wait_us`` (see :func:`build_trade_tape`)."""
    schema = ("ticker string, exchange_id int, trade_id string, date_time timestamp, price double, trade_size int, "
              "place bigint, day date")
    tape = with_neighbours(numbered(spark.read.schema(schema).parquet(path)), 1, block)
    before = F.lag("date_time").over(Window.partitionBy("_block", "day").orderBy("seq"))
    wait = F.coalesce(F.unix_micros("date_time") - F.unix_micros(before), F.lit(0))
    return tape.withColumn("wait_us", wait).filter("_own").select("seq", *TAPE, "wait_us")


def median(values: Column) -> Column:
    """Median of an array without NULLs; NULL if it is empty."""
    def middle(ordered: Column) -> Column:
        size = F.size(ordered)
        low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
        return (F.get(ordered, low) + F.get(ordered, high)) / 2

    # The sorted array is bound once, as the only element of a list.
    return F.get(F.transform(F.array(F.array_sort(values)), middle), F.lit(0))


def judge_prices(trades: DataFrame, reach: int = 10, spreads: float = 10.0, slack: float = 0.02,
                 block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``typical`` and ``misprint`` to numbered trades (``seq``, ``ticker``, ``day``, ``price``).

    ``typical`` is the median price of the ``reach`` trades before and after within the ticker's
    day.  A trade is a misprint if it is farther from that than ``spreads`` times the
    neighbours' own median distance, and ``slack``.  A lone trade is credible.
    """
    series = Window.partitionBy("_block", "ticker", "day").orderBy("seq")
    around = F.concat(F.collect_list("price").over(series.rowsBetween(-reach, -1)),
                      F.collect_list("price").over(series.rowsBetween(1, reach)))
    near = with_neighbours(trades, reach, block).withColumn("_around", around).filter("_own") \
        .withColumn("typical", median(F.col("_around")))
    spread = median(F.transform("_around", lambda price: F.abs(price - F.col("typical"))))
    far = F.round(F.abs(F.col("price") - F.col("typical")), 6) > F.round(spreads * spread + slack, 6)
    return near.withColumn("misprint", F.coalesce(far, F.lit(False))).drop("_around", "_own", "_block")


def separate_misprints(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Put trades priced far from the trades around them into a table of their own.

    ``<output_dir>/misprint=false`` holds the credible trades and ``<output_dir>/misprint=true``
    the misprints; one pass writes both, so that each trade lands in exactly one.  Trades
    without a finite price above 0 are left out.  Returns both tables.
    """
    out = output_dir or job_dir(spark, "misprints")
    trades = dedupe_trades(spark, data_dir).filter((F.col("price") > 0) & (F.col("price") < float("inf"))) \
        .select("ticker", utc_date("date_time").alias("day"), "date_time", "exchange_id", "trade_id", "price")
    ordered = job_dir(spark, "ordered_trades")
    write_in_order(trades, ["ticker", "day", "date_time", "exchange_id", "trade_id"], ordered)
    columns = ["ticker", "exchange_id", "trade_id", "date_time", "price", "typical", "misprint"]
    judge_prices(numbered(spark.read.schema(trades.schema.add("place", "long")).parquet(ordered))).select(*columns) \
        .write.mode("errorifexists").partitionBy("misprint").parquet(out)
    schema = ("ticker string, exchange_id int, trade_id string, date_time timestamp, price double, typical double, "
              "misprint boolean")
    return spark.read.schema(schema).parquet(out).select(*columns)
