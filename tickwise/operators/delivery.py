"""Delivery audits: sender receipts reconciled with records landed from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timecols import MICROS_PER_HOUR, millis_between, utc_floor

KEY = ["topic", "partition", "offset"]


def acked_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter(F.col("partition").isNotNull() & F.col("offset").isNotNull())


def landed_offsets(records: DataFrame) -> DataFrame:
    """Distinct landed record keys with the number of rows each landed as."""
    return records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))


def lost_acked(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Acknowledged receipts whose record never landed."""
    landed = records.select(*KEY)
    return acked_receipts(receipts).join(landed, KEY, "left_anti") \
        .select("msg_id", "topic", "partition", "offset", "sent_at", "acked_at")


def round_trip_audit(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Per (topic, partition): acknowledgements reconciled with landed offsets.

    One full outer join on the record key, then one aggregation per topic
    partition.  Offsets are compared within a partition only.
    """
    sent = acked_receipts(receipts).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_receipts"))
    got = landed_offsets(records)
    j = sent.join(got, KEY, "full_outer")
    has_receipt = F.col("_receipts").isNotNull()
    landed = F.col("copies").isNotNull()
    agg = j.groupBy("topic", "partition").agg(
        F.coalesce(F.sum("_receipts"), F.lit(0)).cast("long").alias("acked"),
        F.max(F.when(has_receipt, F.col("offset"))).alias("last_acked_offset"),
        F.count(F.when(landed, F.lit(1))).alias("received"),
        F.max(F.when(landed, F.col("offset"))).alias("max_received_offset"),
        F.count(F.when(has_receipt & ~landed, F.lit(1))).alias("missing"),
        F.count(F.when(landed & ~has_receipt, F.lit(1))).alias("unacked"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("duplicated"),
    )
    ok = F.coalesce((F.col("last_acked_offset") == F.col("max_received_offset")) & (F.col("missing") == 0),
                    F.lit(False))
    return agg.withColumn("ok", ok)


def send_outcomes(receipts: DataFrame) -> DataFrame:
    """Publish attempts per topic, UTC send hour and error text, with ack latency."""
    ack_ms = F.when(F.col("acked_at").isNotNull(), millis_between("acked_at", "sent_at"))
    return (receipts.withColumn("hour", utc_floor(F.col("sent_at"), MICROS_PER_HOUR))
            .groupBy("topic", "hour", "error")
            .agg(F.count(F.lit(1)).alias("sends"), F.max(ack_ms).alias("max_ack_ms"),
                 F.avg(ack_ms).alias("mean_ack_ms")))


def duplicate_values(records: DataFrame) -> DataFrame:
    """Topic values written more than once, compared as exact bytes.

    A first pass groups a 64-bit hash and length of each value -- a narrow
    shuffle -- to find candidate values; only candidate rows are then grouped
    by their full bytes, which also resolves hash collisions exactly.
    """
    v = records.filter(F.col("value").isNotNull()) \
        .select("topic", "partition", "offset", "value",
                F.xxhash64("value").alias("_h"), F.length("value").alias("_len"))
    cand = v.groupBy("topic", "_h", "_len").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    dup = v.join(cand, ["topic", "_h", "_len"], "left_semi")
    out = dup.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("partition", "offset").alias("offsets"),
        F.count_distinct("partition").alias("partitions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    ).filter(F.col("rows") > 1)
    return out.select("topic", F.col("value").cast("string").alias("value_text"), "rows", "offsets",
                      "partitions", "first_offset", "last_offset")
