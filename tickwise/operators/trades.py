"""Trade decoding and trade-level operators.

Decoding follows the ingest rules: take ``T, p, x, s, t`` from the payload
object as text, drop the record when any is missing or JSON null, then
convert -- price to double, exchange id and size truncated to int, trade
time from epoch nanoseconds to a microsecond timestamp.  A value that does
not convert becomes NULL and the row stays.  Every operator is a plain
projection or filter, so it runs the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.frames import (CONTROL_STREAMS, TRADE_FIELD_KEYS, TRADE_ID_KEY, frame_text,
                                       literal_number_text, payload_field, with_parsed_frame)
from tickwise.functions.numbers import nanos_text_to_long, nanos_to_timestamp, to_double, to_int_truncated
from tickwise.functions.timecols import MICROS_PER_SECOND, utc_date, utc_floor

TRADE_COLUMNS = ("ticker", "price", "exchange_id", "trade_size", "date_time")

# Types of a decoded trade row, checked before a stream starts.
TRADE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("exchange_id", T.IntegerType()),
    T.StructField("trade_size", T.IntegerType()),
    T.StructField("date_time", T.TimestampType()),
])

# Longest ticker the exact-match index field accepts (characters).
KEYWORD_MAX_CHARS = 256


def extract_trade_fields(records: DataFrame, keep=("partition", "offset"), trade_id: bool = False,
                         literal_numbers: bool = False) -> DataFrame:
    """The five trade fields as text (NULL when absent or JSON null); no row dropped.

    With ``literal_numbers`` an unquoted number keeps its exact literal text
    (``1e3`` rather than ``1000.0``); the decoded values are the same either way.
    """
    parsed = with_parsed_frame(records.select(*keep, "value"), frame_text(F.col("value")))
    frame = F.col("_frame")
    if literal_numbers:
        text = frame_text(F.col("value"))
        fields = [literal_number_text(text, key, payload_field(frame, key)).alias(name)
                  for name, key in TRADE_FIELD_KEYS]
    else:
        fields = [payload_field(frame, key).alias(name) for name, key in TRADE_FIELD_KEYS]
    if trade_id:
        fields.append(payload_field(frame, TRADE_ID_KEY).alias("trade_id"))
    return parsed.select(*keep, *fields)


def drop_incomplete(fields: DataFrame) -> DataFrame:
    """Drop rows lacking any of the five trade fields (before any cast)."""
    return fields.na.drop(how="any", subset=list(TRADE_COLUMNS))


def cast_trade_fields(fields: DataFrame) -> DataFrame:
    """Convert text fields to trade types; text that does not convert becomes NULL."""
    return (fields.withColumn("price", to_double(F.col("price")))
                  .withColumn("exchange_id", to_int_truncated(F.col("exchange_id")))
                  .withColumn("trade_size", to_int_truncated(F.col("trade_size")))
                  .withColumn("date_time", nanos_to_timestamp(nanos_text_to_long(F.col("date_time")))))


def decode_trades(records: DataFrame, keep=("partition", "offset"), trade_id: bool = False) -> DataFrame:
    """Records -> typed trades: extract, drop incomplete, cast."""
    return cast_trade_fields(drop_incomplete(extract_trade_fields(records, keep, trade_id)))


def decode_records(records: DataFrame, keep=("partition", "offset"), trade_id: bool = False) -> DataFrame:
    """Every record with typed trade fields, and ``complete``: whether :func:`decode_trades` keeps it."""
    fields = extract_trade_fields(records, keep, trade_id)
    complete = F.lit(True)
    for name in TRADE_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    return cast_trade_fields(fields.withColumn("complete", complete))


def check_trade_schema(trades: DataFrame) -> DataFrame:
    """Fail fast unless the five trade columns have the trade types (nullability ignored)."""
    got = {f.name: f.dataType for f in trades.schema.fields}
    bad = [f"{f.name}: expected {f.dataType.simpleString()}, got "
           f"{got[f.name].simpleString() if f.name in got else 'nothing'}"
           for f in TRADE_SCHEMA.fields if got.get(f.name) != f.dataType]
    if bad:
        raise TypeError("trade schema mismatch: " + "; ".join(bad))
    return trades


def frame_trade_times(fields: DataFrame) -> DataFrame:
    """Text trade time -> ``trade_ns`` (64-bit) and exact microsecond ``date_time``."""
    ns = nanos_text_to_long(F.col("date_time"))
    return fields.select("partition", "offset", ns.alias("trade_ns"), nanos_to_timestamp(ns).alias("date_time"))


def on_run_date(trades: DataFrame, run_date) -> DataFrame:
    """Trades whose UTC trade date is ``run_date``; NULL trade times are dropped."""
    return trades.filter(utc_date(F.col("date_time")) == F.lit(run_date).cast("date"))


def to_index_documents(trades: DataFrame) -> DataFrame:
    """Index document shape: float price, long integers, millisecond time, keyword ticker."""
    return trades.select(
        *[c for c in ("partition", "offset") if c in trades.columns],
        "ticker",
        F.when(F.char_length("ticker") <= KEYWORD_MAX_CHARS, F.col("ticker")).alias("ticker_keyword"),
        F.col("price").cast("float").alias("price"),
        F.col("exchange_id").cast("long").alias("exchange_id"),
        F.col("trade_size").cast("long").alias("trade_size"),
        utc_floor(F.col("date_time"), MICROS_PER_SECOND // 1000).alias("date_time"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded trade fields and ``reason`` (NULL for a complete trade).

    Reasons, first that applies: null_value, not_json, control, missing_field,
    bad_number, bad_time.  One parse serves both the trade fields and the reason.
    """
    text = frame_text(F.col("value"))
    records = with_parsed_frame(records, text)
    frame = F.col("_frame")
    raw = {name: payload_field(frame, key) for name, key in TRADE_FIELD_KEYS}
    missing = F.lit(False)
    for c in raw.values():
        missing = missing | c.isNull()
    bad_number = (to_double(raw["price"]).isNull() | to_int_truncated(raw["exchange_id"]).isNull()
                  | to_int_truncated(raw["trade_size"]).isNull())
    bad_time = nanos_to_timestamp(nanos_text_to_long(raw["date_time"])).isNull()
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(frame.isNull(), "not_json")
              .when(frame.getField("stream").isin(*CONTROL_STREAMS), "control")
              .when(missing, "missing_field")
              .when(bad_number, "bad_number")
              .when(bad_time, "bad_time"))
    return records.select(
        "partition", "offset", text.alias("value_text"), reason.alias("reason"),
        raw["ticker"].alias("ticker"), to_double(raw["price"]).alias("price"),
        to_int_truncated(raw["exchange_id"]).alias("exchange_id"),
        to_int_truncated(raw["trade_size"]).alias("trade_size"),
        nanos_to_timestamp(nanos_text_to_long(raw["date_time"])).alias("date_time"))


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records that cannot become complete trades, with the first reason that applies.

    Records that decode with no NULL field get no row.
    """
    return classify_records(records).filter(F.col("reason").isNotNull()) \
        .select("partition", "offset", "value_text", "reason")


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade identity (ticker, exchange_id, trade_id, date_time), NULLs equal.

    Keeps price and size of the copy with the smallest (partition, offset) and
    counts the distinct records merged.  Rows without a trade time are dropped.
    """
    first = F.min_by(F.struct("price", "trade_size"), F.struct("partition", "offset"))
    return (trades.filter(F.col("date_time").isNotNull())
            .groupBy("ticker", "exchange_id", "trade_id", "date_time")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("ticker", "exchange_id", "trade_id", "date_time",
                    F.col("_f.price").alias("price"), F.col("_f.trade_size").alias("trade_size"), "copies"))
