"""Jobs that learn from all symbols together: which move alike, and what a day's bars say about the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import calendar_day
from tickwise.operators.correlation import closest_series
from tickwise.operators.factors import common_factors
from tickwise.operators.regression import design_matrix, ridge_fit
from tickwise.plans.bar_jobs import merged_bars, resample_15min_means
from tickwise.sources.storage import cut_lineage

#: Day returns beyond this size are taken as this size in what the model learns from.
LARGEST_RETURN = 0.2
#: What the model knows of a day: the ticker's last return, its mean over a week, and the market's last mean return.
FEATURES = ("last_return", "week_return", "market_return")


def bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute mean returns as series: ``ticker``, ``bucket`` (minutes since 1970), ``value``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return resample_15min_means(spark, data_dir).select(
        "ticker", F.timestamp_diff("MINUTE", epoch, F.col("bucket")).alias("bucket"), F.col("ret").alias("value"))


def most_correlated_symbols(spark: SparkSession, data_dir: str, k: int = 10, min_buckets: int = 30) -> DataFrame:
    """For each symbol, the ``k`` others whose 15-minute returns move most closely with its own."""
    return closest_series(cut_lineage(bucket_returns(spark, data_dir)), k, min_buckets)


def market_factors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` common movements behind all symbols' 15-minute returns, and how strongly each symbol follows them."""
    return common_factors(bucket_returns(spark, data_dir), k)


def day_returns(bars: DataFrame) -> DataFrame:
    """``ticker``, ``day``, ``actual``: return of each day's last usable close on that of the ticker's day before.

    Usable closes are finite and positive.  Windows run over one row per ticker and day.
    """
    usable = bars.filter((F.col("close") > 0) & (F.col("close") < float("inf")))
    closes = usable.groupBy("ticker", calendar_day(bars, "ts").alias("day")).agg(F.max_by("close", "ts").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    return closes.withColumn("actual", F.col("close") / before - 1).select("ticker", "day", "actual")


def earlier_returns(returns: DataFrame) -> DataFrame:
    """Add the features of each ticker and day, all from earlier days; unknown ones are 0."""
    size = F.lit(LARGEST_RETURN)
    bounded = returns.withColumn("bounded", F.greatest(-size, F.least(size, "actual")))
    series = Window.partitionBy("ticker").orderBy("day")
    market = bounded.groupBy("day").agg(F.avg("bounded").alias("mean"))
    # One row per trading date.
    market = market.select("day", F.lag("mean").over(Window.orderBy("day")).alias("market_return"))
    features = bounded.withColumns({"last_return": F.lag("bounded").over(series),
                                    "week_return": F.avg("bounded").over(series.rowsBetween(-5, -1))}).join(market, "day")
    return features.na.fill(0.0, list(FEATURES))


def learn_next_day_returns(spark: SparkSession, data_dir: str, test_from=dt.date(2026, 3, 20)) -> DataFrame:
    """Learn one model over all symbols before ``test_from`` and predict each later day's return from earlier bars."""
    days = cut_lineage(earlier_returns(day_returns(merged_bars(spark, data_dir))).filter(F.col("actual").isNotNull()))
    start = F.lit(test_from).cast("date")
    # A large penalty: daily returns are mostly noise, and 0 is the best guess without evidence.
    model = ridge_fit(design_matrix(days.filter(F.col("day") < start), FEATURES, "bounded", ("ticker", "day")), FEATURES, 100.0)
    predicted = F.lit(model["const"])
    for name in FEATURES:
        predicted = predicted + F.lit(model[name]) * F.col(name)
    return days.filter(F.col("day") >= start).select("ticker", "day", "actual", predicted.alias("predicted"))
