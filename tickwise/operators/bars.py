"""Bar-series operators: merge fetches, returns, resampling, gridding, pairing.

Bars are a long table ``ticker, ts, open, high, low, close, volume`` with
``ts`` either a wall-clock ``timestamp_ntz`` (vendor bars) or a UTC instant
(bars built from trades).

Ordered, per-symbol operators (returns, positions, previews) never use a
window over a whole symbol: one symbol can hold a large share of all bars.
They run windows over (symbol, calendar day), which a bar series bounds to
one day of bars, and stitch days together through a small per-day summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import bucket_start, calendar_day, hour_of_day, interval_minutes

BAR_VALUES = ("open", "high", "low", "close", "volume")
KEY = "ticker"
TS = "ts"


def normalize_vendor_bars(raw: DataFrame) -> DataFrame:
    """Vendor rows -> long bar table: ``date`` becomes ``ts``, values unchanged."""
    return raw.select(KEY, F.col("date").alias(TS), *BAR_VALUES, "fetched_at")


def select_symbols(bars: DataFrame, symbols=None) -> DataFrame:
    """Keep requested tickers (matched exactly); ``None`` keeps all."""
    if symbols is None:
        return bars
    return bars.filter(F.col(KEY).isin(list(symbols)))


def merge_fetches(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, ts): the row of the latest ``fetched_at`` wins.

    Identical re-landed rows collapse.  The reduction is associative, so
    merging fetches one at a time in ``fetched_at`` order gives the same table
    as merging them all at once, and re-merging a fetch changes nothing.  It is
    a plain aggregation, so Spark combines map-side before the shuffle.
    """
    # Rows sharing (ticker, ts, fetched_at) are identical copies, so taking each
    # column at the latest fetched_at separately picks one consistent row, and
    # the fixed-width buffers keep this a hash aggregation.
    latest = [F.max_by(c, "fetched_at").alias(c) for c in BAR_VALUES]
    return bars.groupBy(KEY, TS).agg(*latest, F.max("fetched_at").alias("fetched_at"))


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def with_previous_close(bars: DataFrame, order: str = "asc") -> DataFrame:
    """Add ``prev_close`` (close of the preceding bar of the ticker) and ``pos``.

    ``order='asc'`` orders by ts ascending, ``'desc'`` descending; the
    preceding bar may lie on an earlier day or across a gap.  ``pos`` is the
    0-based rank of the bar in that order.  Requires (ticker, ts) unique.
    """
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc' or 'desc'")
    asc = order == "asc"
    day = calendar_day(bars, TS)
    b = bars.withColumn("_day", day)
    ts_order = F.col(TS).asc() if asc else F.col(TS).desc()
    in_day = Window.partitionBy(KEY, "_day").orderBy(ts_order)
    b = (b.withColumn("_rn", F.row_number().over(in_day))
          .withColumn("_lag", F.lag("close").over(in_day)))
    # One row per ticker-day: bar count and close of the day's last bar in this order.
    # Built from the window's output, which is already partitioned by (ticker, day),
    # so it shares the window's shuffle instead of re-reading the bars.
    days = b.groupBy(KEY, "_day").agg(F.max("_rn").alias("_n"), F.max_by("close", "_rn").alias("_last"))
    day_order = F.col("_day").asc() if asc else F.col("_day").desc()
    across = Window.partitionBy(KEY).orderBy(day_order)
    days = (days.withColumn("_prev_day_close", F.lag("_last").over(across))
                .withColumn("_before", F.coalesce(
                    F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    out = b.join(days.select(KEY, "_day", "_prev_day_close", "_before"), [KEY, "_day"])
    return (out.withColumn("prev_close", F.when(F.col("_rn") == 1, F.col("_prev_day_close"))
                                          .otherwise(F.col("_lag")))
               .withColumn("pos", (F.col("_before") + F.col("_rn") - 1).cast("int"))
               .withColumn("_day_first", (F.col("_before") == 0) & (F.col("_rn") == 1))
               .drop("_rn", "_lag", "_prev_day_close", "_before"))


def add_position(bars: DataFrame, order: str = "asc") -> DataFrame:
    """Add ``pos``, the 0-based rank of each bar within its ticker by ts.

    Ranks within each (ticker, day) are offset by the bar counts of the
    ticker's earlier days, so no window spans a whole ticker.
    """
    return with_previous_close(bars, order).drop("prev_close", "_day_first", "_day")


def fill_missing(df: DataFrame, value: float = 0.0, subset=None) -> DataFrame:
    """Replace NULL in numeric columns (or ``subset``) with ``value``."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def simple_return(close: Column, prev_close: Column) -> Column:
    """(close - prev) / prev; NULL when either is NULL or NaN, or prev is 0."""
    c, p = _nan_to_null(close), _nan_to_null(prev_close)
    return F.when(p != 0, (c - p) / p)


def simple_returns(bars: DataFrame, order: str = "asc", drop_first: bool = True) -> DataFrame:
    """Bars with ``pos``, ``prev_close`` and ``ret``; each ticker's first bar dropped.

    The intermediate ``_day`` column (calendar day of ts) is kept so that a
    later day filter can be pushed below the per-day window.
    """
    r = with_previous_close(bars, order).withColumn("ret", simple_return(F.col("close"), F.col("prev_close")))
    if drop_first:
        r = r.filter(~F.col("_day_first"))
    return r.drop("_day_first")


def filter_day_of_month(bars: DataFrame, day, col: str = TS) -> DataFrame:
    """Keep rows whose wall-clock day of month equals ``day``, any month or year."""
    if day is None:
        return bars
    if "_day" in bars.columns:
        return bars.filter(F.dayofmonth("_day") == F.lit(int(day)))
    return bars.filter(F.dayofmonth(calendar_day(bars, col)) == F.lit(int(day)))


def resample_mean(bars: DataFrame, minutes: int = 15, value_cols=BAR_VALUES + ("ret",)) -> DataFrame:
    """Unweighted means per ticker and ``minutes``-wide bucket aligned to midnight.

    Buckets are left-closed and labelled by their start.  NULL and NaN are
    skipped; a mean with nothing left is NULL.  ``bars`` counts rows.
    """
    b = bars.withColumn("bucket", bucket_start(bars, TS, minutes))
    means = [F.avg(_nan_to_null(F.col(c))).alias(c) for c in value_cols]
    return b.groupBy(KEY, "bucket").agg(F.count(F.lit(1)).alias("bars"), *means)


def hourly_mean(bars: DataFrame, value_cols=BAR_VALUES + ("ret",)) -> DataFrame:
    """Means per ticker and hour of day (0-23); hours without bars have no row."""
    b = bars.withColumn("hour", hour_of_day(bars, TS))
    means = [F.avg(_nan_to_null(F.col(c))).alias(c) for c in value_cols]
    return b.groupBy(KEY, "hour").agg(F.count(F.lit(1)).alias("bars"), *means)


def densify(means: DataFrame, minutes: int = 15, keys=(KEY,), value_cols=("close", "ret"),
            fill=0.0) -> DataFrame:
    """Fill every bucket from each group's first to last observed bucket.

    Emits ``pos`` (0-based in bucket order), ``observed`` (false for filled
    buckets) and the value columns with NULL replaced by ``fill``.  The grid is
    not padded beyond the observed span.

    Each observed bucket fills the gap up to the next one, so the work is linear
    in the buckets returned.  Windows run over a group's observed buckets, which
    the calendar bounds (at most 96 per day for 15-minute buckets).
    """
    keys, step = list(keys), interval_minutes(minutes)
    series = Window.partitionBy(*keys).orderBy("bucket")
    upto = F.greatest(F.lead("bucket").over(series) - step, F.col("bucket"))
    gaps = means.filter("bucket is not null").select(
        *keys, *value_cols, F.sequence("bucket", upto, step).alias("_gap"), F.col("bucket").alias("_seen"))
    before = F.sum(F.size("_gap")).over(
        Window.partitionBy(*keys).orderBy("_seen").rowsBetween(Window.unboundedPreceding, -1))
    grid = gaps.withColumn("_before", F.coalesce(before, F.lit(0))) \
        .select(*keys, *value_cols, "_before", F.posexplode("_gap").alias("_step", "bucket"))
    observed = F.col("_step") == 0
    values = [F.when(observed, F.col(c)).alias(c) for c in value_cols]
    if fill is not None:
        values = [F.coalesce(v, F.lit(fill)).alias(c) for v, c in zip(values, value_cols)]
    return grid.select(*keys, "bucket", (F.col("_before") + F.col("_step")).cast("int").alias("pos"),
                       observed.alias("observed"), *values)


def pair_by_position(features: DataFrame, targets: DataFrame, x: str = "ret", y: str = "close",
                     keys=(KEY,), on_mismatch: str = "truncate") -> DataFrame:
    """Match the i-th feature bucket with the i-th target bucket per group.

    ``'truncate'`` keeps positions present on both sides.  ``'error'`` fails
    the job when any group's sides differ in length, naming those groups.
    """
    keys = list(keys)
    f = features.select(*keys, "pos", F.col(x).alias("x"))
    t = targets.select(*keys, "pos", F.col(y).alias("y"))
    pairs = f.join(t, keys + ["pos"])
    if on_mismatch == "truncate":
        return pairs
    if on_mismatch != "error":
        raise ValueError("on_mismatch must be 'truncate' or 'error'")
    fl = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nf"))
    tl = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nt"))
    return _fail_on_length_mismatch(pairs, fl.join(tl, keys, "inner"), keys)


def pair_sides(grid: DataFrame, x: str = "ret", y: str = "close", keys=(KEY,), side: str = "side",
               feature: str = "f", target: str = "t", on_mismatch: str = "truncate") -> DataFrame:
    """Pair the feature and target rows of one grid by position, without a join.

    ``grid`` holds both sides, told apart by ``side``; one aggregation per
    (keys, pos) takes x from the feature row and y from the target row, and
    keeps positions present on both sides.  Same result as
    :func:`pair_by_position` on the two sides, with one pass over the grid.
    """
    keys = list(keys)
    is_f, is_t = F.col(side) == feature, F.col(side) == target
    pairs = grid.groupBy(*keys, "pos").agg(
        F.max(F.when(is_f, F.col(x))).alias("x"), F.max(F.when(is_t, F.col(y))).alias("y"),
        F.max(is_f.cast("int")).alias("_f"), F.max(is_t.cast("int")).alias("_t"))
    if on_mismatch not in ("truncate", "error"):
        raise ValueError("on_mismatch must be 'truncate' or 'error'")
    both = pairs.filter((F.col("_f") == 1) & (F.col("_t") == 1)).select(*keys, "pos", "x", "y")
    if on_mismatch == "truncate":
        return both
    lengths = pairs.groupBy(*keys).agg(F.sum("_f").alias("_nf"), F.sum("_t").alias("_nt")) \
        .filter((F.col("_nf") > 0) & (F.col("_nt") > 0))
    return _fail_on_length_mismatch(both, lengths, keys)


def _fail_on_length_mismatch(pairs: DataFrame, lengths: DataFrame, keys) -> DataFrame:
    """``pairs``, failing when evaluated if any group's ``_nf`` and ``_nt`` differ.

    The check is lazy: one aggregate collects the names of all mismatched
    groups (bounded by the number of groups) into the error message.
    """
    bad = (lengths.filter(F.col("_nf") != F.col("_nt"))
           .agg(F.count(F.lit(1)).alias("_bad"),
                F.array_join(F.sort_array(F.collect_list(F.concat_ws("/", *keys))), ", ").alias("_names"))
           .filter(F.col("_bad") > 0))
    message = F.concat(F.lit("feature and target sides differ in length for: "), F.col("_names"))
    failing = bad.select(*[F.lit(None).cast(pairs.schema[k].dataType).alias(k) for k in keys],
                         F.lit(None).cast("int").alias("pos"), F.raise_error(message).cast("double").alias("x"),
                         F.lit(None).cast("double").alias("y"))
    return pairs.unionByName(failing)


def ohlcv(trades: DataFrame, bucket: Column, price: str = "price", size: str = "trade_size",
          order_cols=("date_time", "partition", "offset"), keys=(KEY,)) -> DataFrame:
    """OHLCV bars per key and bucket from trades.

    open/close are the prices of the first/last trade by ``order_cols``; high
    and low the extremes; volume sums sizes (NULL skipped, NULL if all are);
    trades counts rows.  Partial aggregation keeps hot symbols cheap.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return (trades.withColumn("_bucket", bucket)
            .groupBy(*keys, "_bucket")
            .agg(F.min_by(price, order).alias("open"),
                 F.max(price).alias("high"),
                 F.min(price).alias("low"),
                 F.max_by(price, order).alias("close"),
                 F.sum(F.col(size).cast("long")).alias("volume"),
                 F.count(F.lit(1)).alias("trades"),
                 F.min("date_time").alias("first_trade"),
                 F.max("date_time").alias("last_trade")))


def daily_bars(bars: DataFrame) -> DataFrame:
    """Roll bars up to one per ticker and calendar day of ts.

    open/close come from the earliest/latest bar whatever their value; high
    and low are extremes and volume a sum, NULL and NaN skipped.
    """
    b = bars.withColumn("day", calendar_day(bars, TS))
    return (b.groupBy(KEY, "day")
            .agg(F.min_by("open", TS).alias("open"),
                 F.max(_nan_to_null(F.col("high"))).alias("high"),
                 F.min(_nan_to_null(F.col("low"))).alias("low"),
                 F.max_by("close", TS).alias("close"),
                 F.sum(_nan_to_null(F.col("volume"))).alias("volume"),
                 F.count(F.lit(1)).alias("bars"),
                 F.min(TS).alias("first_ts"),
                 F.max(TS).alias("last_ts")))


def head_per_ticker(bars: DataFrame, n: int) -> DataFrame:
    """The ``n`` earliest bars of each ticker with their 0-based ``pos``.

    Day-level bar counts decide which days can hold a bar of rank < n, so only
    those days are ranked; no window spans a whole ticker.
    """
    b = bars.withColumn("_day", calendar_day(bars, TS))
    days = b.groupBy(KEY, "_day").agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n").over(across), F.lit(0))) \
               .filter(F.col("_before") < F.lit(int(n)))
    kept = b.join(days.select(KEY, "_day", "_before"), [KEY, "_day"])
    in_day = Window.partitionBy(KEY, "_day").orderBy(TS)
    kept = kept.withColumn("pos", (F.col("_before") + F.row_number().over(in_day) - 1).cast("int"))
    return kept.filter(F.col("pos") < F.lit(int(n))).drop("_day", "_before")


def bucket_span_counts(bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Per ticker and calendar day: buckets in the first-to-last span, observed and empty."""
    b = bars.withColumn("day", calendar_day(bars, TS)).withColumn("_b", bucket_start(bars, TS, minutes))
    per = b.groupBy(KEY, "day").agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"),
                                     F.count_distinct("_b").alias("observed"))
    span_minutes = F.timestamp_diff("MINUTE", F.col("_lo"), F.col("_hi"))
    buckets = (F.floor(span_minutes / F.lit(minutes)) + 1).cast("long")
    return per.select(KEY, "day", buckets.alias("buckets"), F.col("observed").cast("long").alias("observed"),
                      (buckets - F.col("observed")).cast("long").alias("empty"))
