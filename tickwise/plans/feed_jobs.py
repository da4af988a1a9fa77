"""Jobs over the landed feed topic: record filters, decoding and trade analytics.

Trade-topic jobs count each landed record once: re-landed copies share
(topic, partition, offset) and are identical, so they are removed after the
record has been filtered and narrowed.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.frames import (TRADE_FIELD_KEYS, frame_text, is_control_frame, payload_field,
                                       with_parsed_frame)
from tickwise.functions.numbers import nanos_text_to_long, nanos_to_timestamp
from tickwise.functions.timecols import (MICROS_PER_MINUTE, MICROS_PER_SECOND, VENDOR_ZONE, bucket_start, floor_div,
                                         millis_between, utc_date, utc_floor, wall_clock_minute, wall_clock_to_instant)
from tickwise.operators import bars as B
from tickwise.operators import frames as FR
from tickwise.operators import regression as R
from tickwise.operators import sequences as SQ
from tickwise.operators import trades as TR
from tickwise.operators.feed_schema import field_paths
from tickwise.plans.bar_jobs import day_pairs, merged_bars
from tickwise.sources.storage import cut_lineage, job_dir
from tickwise.sources.tables import CHECK_TOPIC, TRADE_TOPIC, read_table
from tickwise.sources.topic import landed_records, publish_frames

DEFAULT_RUN_DATE = dt.date(2026, 3, 19)
RECORD = ["partition", "offset"]


def _complete(frame):
    """True when the payload carries all five trade fields (what decoding keeps)."""
    ok = F.lit(True)
    for _, key in TRADE_FIELD_KEYS:
        ok = ok & payload_field(frame, key).isNotNull()
    return ok


def zero(c: str):
    """Count column ``c`` with 0 where an outer join found nothing."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the trade topic (copies not yet removed)."""
    return FR.of_topic(landed_records(spark, data_dir), TRADE_TOPIC)


def decoded_trades(spark: SparkSession, data_dir: str, arrival: bool = False, trade_id: bool = False) -> DataFrame:
    """Decoded trades, one row per distinct record."""
    keep = ["partition", "offset"] + (["timestamp"] if arrival else [])
    t = TR.decode_trades(trade_records(spark, data_dir), keep=keep, trade_id=trade_id)
    return FR.distinct_records(t, RECORD)


# ---- record-level jobs -----------------------------------------------------------------

def replay_topic_text(spark: SparkSession, data_dir: str, topic: str = CHECK_TOPIC) -> DataFrame:
    """Every landed record of one topic, from the earliest offset, with its text."""
    r = FR.of_topic(landed_records(spark, data_dir), topic)
    r = r.select("partition", "offset", "timestamp", frame_text(F.col("value")).alias("value_text"))
    return FR.distinct_records(r, RECORD)


def drop_control_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-topic records without subscription control replies."""
    r = FR.drop_control_frames(trade_records(spark, data_dir)).select("partition", "offset", "value")
    return FR.distinct_records(r, RECORD)


def select_watchlist_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records on the trade channel of an active watch-list symbol."""
    wl = read_table(spark, data_dir, "watchlist").filter(F.col("active"))
    r = FR.select_streams(trade_records(spark, data_dir), wl).select("partition", "offset", "stream", "value")
    return FR.distinct_records(r, RECORD)


def capture_window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records arriving inside a capture run's window, tagged with the run."""
    recs = FR.distinct_records(trade_records(spark, data_dir).select("partition", "offset", "timestamp", "value"),
                               RECORD)
    runs = read_table(spark, data_dir, "capture_runs")
    return FR.frames_in_runs(recs, runs).select("run_id", "partition", "offset", "timestamp", "value")


def relay_feed_to_topic(spark: SparkSession, data_dir: str, sink: dict | None = None) -> DataFrame:
    """Relay each run's subscribed, non-control frames into the trade topic.

    Frames are published unchanged as unkeyed UTF-8 values.  Without a
    ``sink`` they go to a topic-shaped folder under the checkpoint root, and
    the published rows are read back.
    """
    recs = FR.distinct_records(trade_records(spark, data_dir).select("partition", "offset", "timestamp", "value"),
                               RECORD)
    relayed = FR.relay_frames(recs, read_table(spark, data_dir, "capture_runs")) \
        .select("run_id", "value", F.col("timestamp").alias("arrival"))
    target = sink or {"format": "parquet", "path": job_dir(spark, "relay")}
    publish_frames(relayed, target)
    if target.get("format") == "kafka":
        return relayed
    return spark.read.parquet(target["path"]).select("run_id", "value", "arrival")


def capture_run_stats(spark: SparkSession, data_dir: str, late_seconds: int = 10,
                      accuracy: int = 1000) -> DataFrame:
    """Per capture run: records by fate, plus arrival-delay sketches of the kept trades.

    Records are tagged while still narrow (control marker, stream, complete
    payload, arrival delay), matched to run windows extended by the late
    margin in one range join, reduced to one row per record (its in-window
    run, or the late zones it falls in when no window holds it), and counted
    per run.  The feed is read and shuffled once; columns a caller does not
    select are pruned from the plan.
    """
    text = frame_text(F.col("value"))
    frame = F.col("_frame")
    trade_time = nanos_to_timestamp(nanos_text_to_long(payload_field(frame, "t")))
    tagged = with_parsed_frame(trade_records(spark, data_dir), text).select(
        "partition", "offset", "timestamp",
        F.coalesce(is_control_frame(text), F.lit(False)).alias("_control"),
        frame.getField("stream").alias("_stream"),
        F.coalesce(_complete(frame), F.lit(False)).alias("_complete"),
        millis_between(F.col("timestamp"), trade_time).alias("_delay_ms"))
    tagged = FR.distinct_records(tagged, RECORD)
    runs = read_table(spark, data_dir, "capture_runs")
    w = FR.run_windows(runs.select("run_id", "started_at", "window_seconds", "streams"), late_seconds)
    hits = FR.assign_windows(tagged, w.select("run_id", "streams", "deadline", "start", "end"))
    inside = F.col("timestamp") < F.col("deadline")
    subscribed = F.coalesce(F.array_contains(F.col("streams"), F.col("_stream")), F.lit(False))
    per_record = hits.groupBy(*RECORD).agg(
        F.max(F.when(inside, F.col("run_id"))).alias("_in_run"),
        F.max(F.when(inside, subscribed)).alias("_sub"),
        F.collect_set(F.when(~inside, F.col("run_id"))).alias("_late_runs"),
        F.first("_control").alias("_control"), F.first("_complete").alias("_complete"),
        F.first("_delay_ms").alias("_delay_ms"))
    role = F.when(F.col("_in_run").isNotNull(),
                  F.array(F.struct(F.col("_in_run").alias("run_id"), F.lit(True).alias("inside")))) \
        .otherwise(F.transform("_late_runs", lambda r: F.struct(r.alias("run_id"), F.lit(False).alias("inside"))))
    c = per_record.select(F.inline(role), "_control", "_sub", "_complete", "_delay_ms")
    ins, ctl, sub = F.col("inside"), F.col("_control"), F.coalesce(F.col("_sub"), F.lit(False))
    counts = c.groupBy("run_id").agg(
        F.count(F.when(ins, 1)).alias("in_window"),
        F.count(F.when(~ins, 1)).alias("late"),
        F.count(F.when(ins & ctl, 1)).alias("control"),
        F.count(F.when(ins & ~ctl & ~sub, 1)).alias("unsubscribed"),
        F.count(F.when(ins & ~ctl & sub, 1)).alias("kept"),
        F.count(F.when(ins & ~ctl & sub & F.col("_complete"), 1)).alias("trades"),
        F.percentile_approx(F.when(ins & ~ctl & sub & F.col("_complete"), F.col("_delay_ms")),
                            [0.5, 0.9, 0.99], accuracy).alias("_delay_q"))
    return runs.select("run_id", "started_at").join(counts, "run_id", "left")


def capture_run_summary(spark: SparkSession, data_dir: str, late_seconds: int = 10) -> DataFrame:
    """Per capture run: records by fate (in window, late, control, unsubscribed, kept, trades)."""
    out = capture_run_stats(spark, data_dir, late_seconds)
    return out.select("run_id", "started_at", zero("in_window"), zero("late"), zero("control"),
                      zero("unsubscribed"), zero("kept"), zero("trades"))


def capture_run_latency_report(spark: SparkSession, data_dir: str, late_seconds: int = 10) -> DataFrame:
    """Per capture run: how late its kept trades arrived, and how much came after the deadline.

    ``trades`` counts the run's kept records that decode to a complete trade;
    ``p50_delay_ms``, ``p90_delay_ms`` and ``p99_delay_ms`` are approximate
    percentiles (rank error at most 0.1%) of arrival minus trade time over those
    trades that have a trade time; ``late_share`` is the share of the run's
    records that arrived within ``late_seconds`` after the deadline, out of all
    it received in the window or then (NULL when none).  Use it to size capture
    windows.
    """
    out = capture_run_stats(spark, data_dir, late_seconds)
    received = F.coalesce(F.col("in_window"), F.lit(0)) + F.coalesce(F.col("late"), F.lit(0))
    return out.select("run_id", "started_at", zero("trades"),
                      F.col("_delay_q")[0].alias("p50_delay_ms"), F.col("_delay_q")[1].alias("p90_delay_ms"),
                      F.col("_delay_q")[2].alias("p99_delay_ms"),
                      F.when(received > 0, F.coalesce(F.col("late"), F.lit(0)) / received).alias("late_share"))


def infer_capture_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Capture sessions rebuilt from arrival times, split where arrivals pause longer than the gap.

    Records are first reduced to cells one gap wide (a gap cannot open inside
    a cell), then cells are chained into sessions; no step orders the whole feed.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col("timestamp"))
    tagged = with_parsed_frame(trade_records(spark, data_dir), frame_text(F.col("value"))).select(
        "partition", "offset", micros.alias("_us"), F.coalesce(_complete(F.col("_frame")), F.lit(False)).alias("_trade"))
    r = FR.distinct_records(tagged, RECORD).drop("offset")
    r = r.withColumn("_cell", floor_div(F.col("_us"), gap))
    # One row per (cell, partition): bounded by the time span, not by the
    # number of records, and read by several steps below, so it is materialized once.
    per_part = cut_lineage(r.groupBy("_cell", "partition").agg(
        F.min("_us").alias("_min"), F.max("_us").alias("_max"),
        F.count(F.lit(1)).alias("_records"), F.count(F.when(F.col("_trade"), 1)).alias("_trades")))
    cells = per_part.groupBy("_cell").agg(F.min("_min").alias("_min"), F.max("_max").alias("_max"))
    sessions = SQ.sessionize(cells, gap).select("_cell", "_session")
    j = per_part.join(sessions, "_cell")
    out = j.groupBy("_session").agg(
        F.min("_min").alias("_start"), F.max("_max").alias("_end"), F.sum("_records").alias("records"),
        F.count_distinct("partition").alias("partitions"), F.sum("_trades").alias("trade_frames"))
    return out.select(F.timestamp_micros("_start").alias("session_start"),
                      F.timestamp_micros("_end").alias("session_end"),
                      F.col("records").cast("long").alias("records"), F.col("partitions").cast("long"),
                      F.col("trade_frames").cast("long").alias("trade_frames"))


def partition_minute_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes landed per topic partition and UTC arrival minute."""
    recs = landed_records(spark, data_dir).select(
        "topic", "partition", "offset", utc_floor(F.col("timestamp"), MICROS_PER_MINUTE).alias("minute"),
        F.coalesce(F.length("value"), F.lit(0)).alias("_bytes"))
    distinct = recs.distinct()
    return distinct.groupBy("topic", "partition", "minute").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("long").alias("bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each landed topic partition."""
    offs = landed_records(spark, data_dir).select("topic", "partition", "offset").distinct()
    return SQ.offset_gaps(offs)


# ---- decoding jobs ---------------------------------------------------------------------

def extract_trade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trade fields of every trade-topic record as text; nothing dropped.

    Numbers keep their literal text as written in the frame.
    """
    return FR.distinct_records(TR.extract_trade_fields(trade_records(spark, data_dir), literal_numbers=True), RECORD)


def frame_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's epoch-nanosecond trade time as an exact microsecond timestamp."""
    return TR.frame_trade_times(extract_trade_fields(spark, data_dir))


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades, one per distinct record that carries all five fields."""
    return decoded_trades(spark, data_dir).select("partition", "offset", *TR.TRADE_COLUMNS)


def validate_trade_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades, after checking their column types against the trade schema."""
    return TR.check_trade_schema(decode_trades(spark, data_dir))


def quarantine_bad_frames(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split trade-topic records into a trades table and a quarantine table.

    Each distinct record is classified once and lands in exactly one table:
    ``<output_dir>/trades`` holds complete trades (no NULL field) and
    ``<output_dir>/quarantine`` the rest with the first reason that applies.
    Returns the quarantine table as written.
    """
    out = output_dir or job_dir(spark, "quarantine")
    classified = FR.distinct_records(TR.classify_records(trade_records(spark, data_dir)), RECORD)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    complete = F.lit(True)
    for c in TR.TRADE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    classified.filter(complete).select("partition", "offset", *TR.TRADE_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{out}/trades")
    classified.filter(~complete).select("partition", "offset", "value_text", "reason") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    classified.unpersist()
    return spark.read.parquet(f"{out}/quarantine").select("partition", "offset", "value_text", "reason")


def discover_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path that the live feed sends, with its types, how often and since when."""
    return field_paths(trade_records(spark, data_dir))


def run_date_trades(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Decoded trades whose UTC trade date is the run date."""
    return TR.on_run_date(decode_trades(spark, data_dir), run_date)


def index_documents(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Run-date trades in the search-index document shape."""
    return TR.to_index_documents(run_date_trades(spark, data_dir, run_date))


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trade identity, with the number of records merged."""
    return TR.dedupe_trades(decoded_trades(spark, data_dir, trade_id=True))


def late_trade_report(spark: SparkSession, data_dir: str, min_delay_ms: float = 60000) -> DataFrame:
    """Trades that arrived at least ``min_delay_ms`` after their trade time, or on another date."""
    t = decoded_trades(spark, data_dir, arrival=True).filter(F.col("date_time").isNotNull())
    t = t.select("partition", "offset", "ticker", "date_time", F.col("timestamp").alias("arrival"),
                 millis_between("timestamp", "date_time").alias("delay_ms"),
                 (utc_date(F.col("timestamp")) != utc_date(F.col("date_time"))).alias("other_date"))
    return t.filter((F.col("delay_ms") >= F.lit(float(min_delay_ms))) | F.col("other_date"))


def profile_trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded-trade column: type, row count, non-NULL and distinct counts."""
    from tickwise.plans.bar_jobs import profile_columns
    return profile_columns(decode_trades(spark, data_dir), distinct=True) \
        .select("column", "type", "rows", "non_null", "distinct_values")


def unknown_ticker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades whose ticker text is not on the watch list, grouped by ticker."""
    wl = read_table(spark, data_dir, "watchlist").select("ticker").distinct()
    t = decoded_trades(spark, data_dir, arrival=True).join(wl, "ticker", "left_anti")
    return t.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen")).withColumn("ticker_length", F.char_length("ticker"))


def watchlist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch-list symbol: trade and bar activity, zeros where there is none."""
    wl = read_table(spark, data_dir, "watchlist").select("ticker", "active")
    t = decoded_trades(spark, data_dir).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct(utc_date(F.col("date_time"))).alias("trade_days"),
        F.max("date_time").alias("last_trade"))
    b = merged_bars(spark, data_dir).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.count_distinct(F.to_date("ts")).alias("bar_days"))
    out = wl.join(t, "ticker", "left").join(b, "ticker", "left")
    return out.select("ticker", "active", zero("trades"), zero("trade_days"), "last_trade", zero("bars"),
                      zero("bar_days"))


def dated_trades(spark: SparkSession, data_dir: str, arrival: bool = False) -> DataFrame:
    t = decoded_trades(spark, data_dir, arrival=arrival).filter(F.col("date_time").isNotNull())
    return t.withColumn("day", utc_date(F.col("date_time")))


def exchange_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, volume, distinct tickers and share of the day's trades per exchange and date."""
    t = dated_trades(spark, data_dir)
    g = t.groupBy("exchange_id", "day").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("trade_size").cast("long")).alias("volume"),
        F.count_distinct("ticker").alias("tickers"))
    day_total = F.sum("trades").over(Window.partitionBy("day"))
    return g.withColumn("share", F.col("trades") / day_total)


def top_tickers_by_trades(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most traded tickers per UTC trade date."""
    t = dated_trades(spark, data_dir)
    g = t.groupBy("day", "ticker").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.col("trade_size").cast("long")), F.lit(0)).alias("volume"))
    w = Window.partitionBy("day").orderBy(F.col("trades").desc(), F.col("volume").desc(), F.col("ticker").asc())
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("day", F.col("rank").cast("int"), "ticker", "trades", "volume")


def trade_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per ticker from the decoded trades."""
    t = decoded_trades(spark, data_dir).filter(F.col("date_time").isNotNull() & F.col("price").isNotNull())
    bars = B.ohlcv(t, utc_floor(F.col("date_time"), MICROS_PER_MINUTE))
    return bars.select("ticker", F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume", "trades")


def trade_vwap_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price and notional per ticker and UTC minute.

    Over decoded trades with a trade time, price and size: ``volume`` sums
    sizes, ``notional`` sums price * size, and ``vwap`` = notional / volume
    (NULL when the volume is 0).  A plain aggregation, combined map-side.
    """
    t = decoded_trades(spark, data_dir).filter(
        F.col("date_time").isNotNull() & F.col("price").isNotNull() & F.col("trade_size").isNotNull())
    g = t.groupBy("ticker", utc_floor(F.col("date_time"), MICROS_PER_MINUTE).alias("ts")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("trade_size").cast("long")).alias("volume"),
        F.sum(F.col("price") * F.col("trade_size")).alias("notional"))
    return g.withColumn("vwap", F.when(F.col("volume") != 0, F.col("notional") / F.col("volume")))


def trade_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per ticker and UTC trade date from the decoded trades."""
    t = decoded_trades(spark, data_dir).filter(F.col("date_time").isNotNull() & F.col("price").isNotNull())
    bars = B.ohlcv(t, utc_date(F.col("date_time")))
    return bars.select("ticker", F.col("_bucket").alias("day"), "open", "high", "low", "close", "volume",
                       "trades", "first_trade", "last_trade")




def bar_trade_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 0.01,
                             vendor_zone: str = VENDOR_ZONE) -> DataFrame:
    """Vendor one-minute closes against closes of bars built from the live trades.

    Vendor bar times are wall-clock times in ``vendor_zone`` and are turned
    into UTC instants; one row per ticker and minute present on both sides:
    vendor_close, trade_close, diff = trade_close - vendor_close, rel_diff =
    diff / vendor_close (NULL when the vendor close is 0, NULL or NaN) and
    mismatch = |rel_diff| > tolerance.  Both sides are aggregates keyed by
    (ticker, minute), so the join is an equi-join of two bar tables.
    """
    vendor = merged_bars(spark, data_dir).select(
        "ticker", wall_clock_to_instant(F.col("ts"), vendor_zone).alias("minute"),
        F.col("close").alias("vendor_close"))
    trades = trade_minute_bars(spark, data_dir).select("ticker", F.col("ts").alias("minute"),
                                                       F.col("close").alias("trade_close"))
    j = vendor.join(trades, ["ticker", "minute"])
    vc = F.col("vendor_close")
    diff = F.col("trade_close") - vc
    rel = F.when((vc != 0) & ~F.isnan(vc), diff / vc)
    return j.select("ticker", "minute", "vendor_close", "trade_close", diff.alias("diff"), rel.alias("rel_diff"),
                    F.coalesce(F.abs(rel) > F.lit(float(tolerance)), F.lit(False)).alias("mismatch"))


def next_day_regression_from_trades(spark: SparkSession, data_dir: str, feature_day: int = 19,
                                    target_day: int = 20) -> DataFrame:
    """The next-day regression over one-minute bars built from the live trades (UTC times)."""
    bars = trade_minute_bars(spark, data_dir)
    returns = B.simple_returns(bars, order="asc")
    return R.ols_fit(day_pairs(returns, feature_day, target_day))


# ---- approximate summaries ---------------------------------------------------------------

def approx_distinct_tickers_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trade count and HyperLogLog++ estimate of distinct tickers per UTC date."""
    t = dated_trades(spark, data_dir)
    return t.groupBy("day").agg(F.count(F.lit(1)).alias("trades"),
                                F.approx_count_distinct("ticker", rsd).alias("tickers"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per ticker and UTC date.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most 1/accuracy (0.1% by default); sketches combine map-side.
    """
    t = dated_trades(spark, data_dir).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    g = t.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return g.select("ticker", "day", "trades", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"))


def approx_arrival_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival delay per ticker and UTC date.

    Rank error at most 1/accuracy (0.1% by default), from mergeable sketches.
    """
    t = dated_trades(spark, data_dir, arrival=True) \
        .withColumn("delay_ms", millis_between("timestamp", "date_time"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return g.select("ticker", "day", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_tickers(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Tickers carrying at least ``share`` of all decoded trades.

    Per-ticker counts are combined map-side, so the shuffle carries one row
    per ticker and partition; the counts are exact, which meets any error bound.
    """
    counts = decoded_trades(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("est_trades"))
    total = counts.agg(F.sum("est_trades").alias("_n"))  # one row
    return counts.crossJoin(F.broadcast(total)).filter(F.col("est_trades") >= F.lit(share) * F.col("_n")) \
        .select("ticker", "est_trades")


def complete_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars, completed with bars built from live trades in minutes for which the vendor has none.

    Trades are grouped by the vendor's wall-clock minute, daylight saving included.
    A vendor bar counts whatever its values, and values are never mixed in one row.
    """
    vendor = merged_bars(spark, data_dir).select("ticker", "ts", *B.BAR_VALUES, F.lit("vendor").alias("source"))
    t = decoded_trades(spark, data_dir).filter(F.col("date_time").isNotNull() & F.col("price").isNotNull())
    built = B.ohlcv(t, wall_clock_minute("date_time", VENDOR_ZONE)).select(
        "ticker", F.col("_bucket").alias("ts"), "open", "high", "low", "close", F.col("volume").cast("double").alias("volume"),
        F.lit("trades").alias("source"))
    taken = vendor.select("ticker", bucket_start(vendor, "ts", 1).alias("ts")).distinct()
    return vendor.unionByName(built.join(taken, ["ticker", "ts"], "left_anti"))


def audit_run_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture run and channel: whether it was requested, confirmed by the feed, and delivered trades.

    A confirmation is a control frame that lists the run's channels.  Frames are
    reduced to their channels before they are matched to the runs' windows.
    """
    parsed = with_parsed_frame(trade_records(spark, data_dir).select("partition", "offset", "timestamp", "value"),
                               frame_text(F.col("value")))
    frame = F.col("_frame")
    listed = F.when(frame.getField("stream") == "listening", F.from_json(payload_field(frame, "streams"), "array<string>"))
    records = parsed.select("partition", "offset", "timestamp",
                            F.when(_complete(frame), frame.getField("stream")).alias("delivered"), listed.alias("confirmed"))
    records = FR.distinct_records(records.filter("delivered is not null or confirmed is not null"), RECORD)
    runs = read_table(spark, data_dir, "capture_runs")
    inside = FR.frames_in_runs(records, runs).drop("streams")

    delivered = inside.filter("delivered is not null").groupBy("run_id", F.col("delivered").alias("stream")).agg(
        F.count(F.lit(1)).alias("trades"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
    confirmed = inside.select("run_id", F.explode("confirmed").alias("stream"), F.lit(True).alias("confirmed"))
    requested = runs.select("run_id", F.explode("streams").alias("stream"), F.lit(True).alias("requested"))
    channels = delivered.unionByName(confirmed, allowMissingColumns=True).unionByName(requested, allowMissingColumns=True)
    return channels.filter(F.col("stream").isNotNull()).groupBy("run_id", "stream").agg(
        F.coalesce(F.max("requested"), F.lit(False)).alias("requested"),
        F.coalesce(F.max("confirmed"), F.lit(False)).alias("confirmed"),
        F.coalesce(F.sum("trades"), F.lit(0)).cast("long").alias("trades"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))
