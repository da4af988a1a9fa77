"""Jobs over vendor one-minute bar history.

All jobs except loading and profiling read "merged bars": one bar per
(ticker, minute), the latest fetch winning (see :func:`merge_bar_fetches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import calendar_day
from tickwise.operators import bars as B
from tickwise.sources.bar_store import read_bars, upsert_fetch, write_bar_table
from tickwise.sources.tables import read_table, table_path
from tickwise.sources.storage import job_dir
from tickwise.sources.vendor_exports import read_exports

OHLCV = list(B.BAR_VALUES)


def vendor_bars(spark: SparkSession, data_dir: str, symbols=None) -> DataFrame:
    """Vendor rows as a long bar table, nothing removed or merged."""
    return read_bars(spark, table_path(data_dir, "vendor_bars"), "parquet", symbols)


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.merge_fetches(vendor_bars(spark, data_dir))


def load_bar_history(spark: SparkSession, data_dir: str, symbols=None, output_dir: str | None = None) -> DataFrame:
    """Load landed vendor bars of the requested symbols into a bar table partitioned by ticker.

    Values are unchanged (NULL and NaN kept, repeated rows kept).  Returns
    the table as read back from ``output_dir``.
    """
    out = output_dir or job_dir(spark, "bar_history")
    return write_bar_table(vendor_bars(spark, data_dir, symbols), out)


def merge_bar_fetches(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the landed vendor fetches into the bar table; one bar per (ticker, ts).

    The latest ``fetched_at`` wins.  The merge is associative and idempotent,
    so all landed fetches go in as one upsert; later fetches can be upserted
    one at a time into the same store (:func:`tickwise.sources.bar_store.upsert_fetch`).
    Returns the stored table.
    """
    return upsert_fetch(spark, store_dir or job_dir(spark, "bar_store"), vendor_bars(spark, data_dir))


def import_exports(spark: SparkSession, exports: str, store_dir: str | None = None) -> DataFrame:
    """Import raw vendor exports (see :mod:`tickwise.sources.vendor_exports`) into the bar table and return it.

    One bar per (ticker, ts), from the latest fetch.  An export that lacks a column fails the job.
    """
    return upsert_fetch(spark, store_dir or job_dir(spark, "bar_store"), read_exports(spark, exports))


def profile_bar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column of the vendor table, its type and non-NULL count."""
    raw = read_table(spark, data_dir, "vendor_bars")
    return profile_columns(raw)


def profile_columns(df: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per column: position, column, type, rows, non_null (and distinct_values).

    One aggregation pass computes every count; the result is unpivoted from
    that single row, so the table is scanned once.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if distinct:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_nd{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, (c, t) in enumerate(df.dtypes):
        fields = [F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(t).alias("type"),
                  F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null")]
        if distinct:
            fields.append(F.col(f"_nd{i}").alias("distinct_values"))
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def bar_history_preview(spark: SparkSession, data_dir: str, n: int = 21600) -> DataFrame:
    """The first ``n`` bars of each ticker, oldest first, with 0-based ``pos``."""
    head = B.head_per_ticker(merged_bars(spark, data_dir), n)
    return head.select("ticker", "pos", "ts", *OHLCV)


def bar_simple_returns(spark: SparkSession, data_dir: str, order: str = "asc") -> DataFrame:
    """Simple return of each bar's close against the preceding bar of its ticker."""
    r = B.simple_returns(merged_bars(spark, data_dir), order=order)
    return r.select("ticker", "ts", "pos", "close", "prev_close", "ret")


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars with ascending returns; each ticker's first bar dropped."""
    return B.simple_returns(merged_bars(spark, data_dir), order="asc")


def day_of_month_bars(spark: SparkSession, data_dir: str, day: int = 20) -> DataFrame:
    """Bars whose wall-clock day of month is ``day``, any month or year."""
    return B.filter_day_of_month(merged_bars(spark, data_dir), day).select("ticker", "ts", *OHLCV)


def resample_15min_means(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Means of bar values and returns per ticker and 15-minute bucket aligned to midnight."""
    return B.resample_mean(bar_returns(spark, data_dir), minutes) \
        .select("ticker", "bucket", "bars", *OHLCV, "ret")


def hourly_mean_bars(spark: SparkSession, data_dir: str, day: int | None = 20) -> DataFrame:
    """Means of bar values and returns per ticker and hour of day (``day=None``: every day)."""
    r = B.filter_day_of_month(bar_returns(spark, data_dir), day)
    return B.hourly_mean(r).select("ticker", F.col("hour").cast("int").alias("hour"), "bars", *OHLCV, "ret")


def day_grid(returns: DataFrame, day: int, minutes: int = 15, value_cols=("close", "ret")) -> DataFrame:
    """A ticker's bucket grid for one day of month: means, zero-filled, first to last bucket."""
    means = B.resample_mean(B.filter_day_of_month(returns, day), minutes, value_cols)
    return B.densify(means, minutes, value_cols=value_cols)


def densify_buckets(spark: SparkSession, data_dir: str, day: int = 20) -> DataFrame:
    """Each ticker's zero-filled 15-minute grid for one day of month."""
    g = day_grid(bar_returns(spark, data_dir), day)
    return g.select("ticker", "bucket", "pos", "observed", "close", "ret")


def empty_bucket_report(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Empty 15-minute buckets inside each ticker's observed span, per date."""
    return B.bucket_span_counts(merged_bars(spark, data_dir), minutes)


def bar_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per ticker and wall-clock date."""
    return B.daily_bars(merged_bars(spark, data_dir))


def day_pairs(returns: DataFrame, feature_day: int = 19, target_day: int = 20,
              on_mismatch: str = "truncate", minutes: int = 15) -> DataFrame:
    """Feature-day mean returns paired by bucket position with target-day mean closes.

    Both days run through one pipeline -- one day filter, one resample, one
    grid keyed by (ticker, side) and one pairing aggregation -- so the bars are
    read and shuffled once.
    """
    if feature_day == target_day:
        grid = day_grid(returns, feature_day, minutes, value_cols=("close", "ret"))
        return B.pair_by_position(grid, grid, x="ret", y="close", on_mismatch=on_mismatch)
    days = returns.filter(F.dayofmonth("_day").isin(int(feature_day), int(target_day)))
    means = B.resample_mean(days, minutes, ("close", "ret"))
    side = F.when(F.dayofmonth(calendar_day(means, "bucket")) == int(feature_day), "f").otherwise("t")
    grid = B.densify(means.withColumn("side", side), minutes, keys=("ticker", "side"), value_cols=("close", "ret"))
    return B.pair_sides(grid, x="ret", y="close", on_mismatch=on_mismatch)


def pair_days_by_position(spark: SparkSession, data_dir: str, on_mismatch: str = "truncate",
                          feature_day: int = 19, target_day: int = 20) -> DataFrame:
    """The i-th feature-day bucket matched with the i-th target-day bucket, per ticker."""
    return day_pairs(bar_returns(spark, data_dir), feature_day, target_day, on_mismatch) \
        .select("ticker", "pos", "x", "y")


def bar_fetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars a later vendor fetch revised: earliest and latest fetched values per (ticker, ts).

    One row per (ticker, ts) fetched at two or more distinct times whose
    earliest and latest values differ in any of open, high, low, close or volume
    (NULL and NaN compare equal to themselves).  ``changed`` lists the columns
    that differ.  A single aggregation, combined map-side.
    """
    bars = vendor_bars(spark, data_dir)
    first = [F.min_by(c, "fetched_at").alias(f"first_{c}") for c in OHLCV]
    last = [F.max_by(c, "fetched_at").alias(f"last_{c}") for c in OHLCV]
    g = bars.groupBy("ticker", "ts").agg(
        F.count_distinct("fetched_at").alias("fetches"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"), *first, *last)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"first_{c}").eqNullSafe(F.col(f"last_{c}")), F.lit(c)) for c in OHLCV]))
    out = g.filter(F.col("fetches") > 1).withColumn("changed", changed).filter(F.size("changed") > 0)
    return out.select("ticker", "ts", "fetches", "first_fetched_at", "last_fetched_at",
                      *[f"first_{c}" for c in OHLCV], *[f"last_{c}" for c in OHLCV], "changed")
