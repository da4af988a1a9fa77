"""Delivery audits over sender receipts and the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import delivery as D
from tickwise.sources.tables import read_table, table_path
from tickwise.sources.topic import landed_records, read_topic


def topic_round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: acknowledged sends reconciled with records read back.

    Every landed topic is read back from its earliest offset.
    """
    received = read_topic(spark, {"format": "parquet", "path": table_path(data_dir, "feed_frames"),
                                  "topics": None})
    return D.round_trip_audit(read_table(spark, data_dir, "send_receipts"), received)


def lost_acked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged sends whose record never reached the landed topic."""
    return D.lost_acked(read_table(spark, data_dir, "send_receipts"), landed_records(spark, data_dir))


def send_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish attempts per topic, UTC send hour and outcome, with acknowledgement latency."""
    return D.send_outcomes(read_table(spark, data_dir, "send_receipts"))


def duplicate_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic values written more than once: re-landed records and retried sends."""
    return D.duplicate_values(landed_records(spark, data_dir))
