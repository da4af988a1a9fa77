"""Record-level operators on landed topic records (the message envelope).

Landed records are ``topic, partition, offset, timestamp, timestampType, key,
value``.  A (topic, partition, offset) names one record; the landing process
may write a record twice, as identical rows, so operators that count records
deduplicate on that key.  Deduplication runs after filters and projections,
so the shuffle carries only the columns still needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.frames import frame_text, is_control_frame, parse_frame
from tickwise.functions.timecols import MICROS_PER_SECOND, floor_div

RECORD_KEY = ("topic", "partition", "offset")


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the filter reaches the parquet scan."""
    return records.filter(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame, keys=RECORD_KEY) -> DataFrame:
    """One row per record key.

    Re-landed copies are identical rows, and every column here is derived
    from the record alone, so a distinct over the (already narrowed) columns
    removes exactly the copies.  Unlike ``dropDuplicates(keys)``, whose
    ``first()`` buffers force a sort-based aggregation for string and binary
    columns, a distinct is a hash aggregation that also combines map-side.
    """
    missing = [k for k in keys if k not in records.columns and k != "topic"]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return records.distinct()


def frame_stream(value: Column) -> Column:
    """Top-level ``stream`` of a frame; NULL for NULL, non-JSON or stream-less values."""
    return parse_frame(frame_text(value)).getField("stream")


def drop_control_frames(records: DataFrame) -> DataFrame:
    """Remove records whose first line contains ``authorized`` (NULL values are kept)."""
    return records.filter(~F.coalesce(is_control_frame(frame_text(F.col("value"))), F.lit(False)))


def select_streams(records: DataFrame, streams: DataFrame) -> DataFrame:
    """Keep records whose top-level ``stream`` equals one of ``streams.stream`` exactly.

    Spark broadcasts ``streams`` if it is small enough.
    """
    tagged = records.withColumn("stream", frame_stream(F.col("value")))
    return tagged.join(streams.select("stream").distinct(), "stream", "left_semi")


def assign_windows(records: DataFrame, windows: DataFrame, ts: str = "timestamp",
                   start: str = "start", end: str = "end", bucket_seconds: int = 10) -> DataFrame:
    """Range join: attach every window ``[start, end)`` that contains ``records.ts``.

    Windows and records meet on time buckets of ``bucket_seconds``: each window
    is exploded to the few buckets it overlaps, the sides are equi-joined on the
    bucket, and the exact bounds are checked after the join.  No side needs to be
    broadcast, and AQE can split a hot bucket.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    rb = floor_div(F.unix_micros(F.col(ts)), width)
    first = floor_div(F.unix_micros(F.col(start)), width)
    last = floor_div(F.unix_micros(F.col(end)) - 1, width)
    w = windows.withColumn("_bucket", F.explode(F.sequence(first, last)))
    r = records.withColumn("_bucket", rb)
    joined = r.join(w, "_bucket")
    return joined.filter((F.col(ts) >= F.col(start)) & (F.col(ts) < F.col(end))).drop("_bucket")


def run_windows(runs: DataFrame, extra_seconds: int = 0) -> DataFrame:
    """Capture runs with ``deadline`` and a join window ``[started_at, deadline + extra)``."""
    deadline = F.col("started_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("window_seconds"))
    r = runs.withColumn("deadline", deadline)
    return r.withColumn("start", F.col("started_at")) \
            .withColumn("end", F.col("deadline") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(extra_seconds)))


def frames_in_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Records arriving inside a run's capture window, tagged with ``run_id`` and ``streams``.

    Arrival (the record timestamp) decides; an arrival exactly at the deadline
    is out.  Windows do not overlap, so a record matches at most one run.
    """
    w = run_windows(runs.select("run_id", "started_at", "window_seconds", "streams"))
    return assign_windows(records, w.select("run_id", "streams", "start", "end")).drop("start", "end")


def relay_frames(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Frames a capture relays: in a run's window, not control, on a subscribed channel."""
    inside = drop_control_frames(frames_in_runs(records, runs))
    stream = frame_stream(F.col("value"))
    return inside.filter(F.coalesce(F.array_contains(F.col("streams"), stream), F.lit(False)))
