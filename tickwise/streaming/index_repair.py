"""Bring a search index in line with its topic.

Documents have no id, so they are compared by how often each one occurs.  Only dates
with a difference are written anew, each in one step; a repair that is cut short can
simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timecols import utc_date
from tickwise.sources.storage import job_dir
from tickwise.streaming.common import read_output
from tickwise.streaming.index import DOCUMENT_COLUMNS

DATED_INDEX = "ticker string, price double, exchange_id int, trade_size int, date_time timestamp, trade_date date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def compare_documents(found: DataFrame, right: DataFrame) -> DataFrame:
    """How often each distinct document occurs in both tables: ``found`` and ``expected``."""
    both = found.select("trade_date", *DOCUMENT_COLUMNS, F.lit(1).alias("found"), F.lit(0).alias("expected")) \
        .unionByName(right.select("trade_date", *DOCUMENT_COLUMNS, F.lit(0).alias("found"), F.lit(1).alias("expected")))
    return both.groupBy("trade_date", *DOCUMENT_COLUMNS).agg(F.sum("found").alias("found"), F.sum("expected").alias("expected"))


def repair_index(right: DataFrame, index_root: str) -> DataFrame:
    """Make a dated index hold exactly the documents of ``right``, each as often as there.

    The index has a folder ``trade_date=<UTC date>`` for each date.  Missing documents are
    added and surplus copies removed.  Returns the documents whose number had to change,
    with ``found`` copies before and ``expected`` copies after.
    """
    spark = right.sparkSession
    counted = job_dir(spark, "index_counts")
    compare_documents(read_output(spark, index_root, DATED_INDEX),
                      right.filter(F.col("date_time").isNotNull()).withColumn("trade_date", utc_date("date_time"))) \
        .write.parquet(counted)
    counts = spark.read.parquet(counted)
    changes = counts.filter("found != expected")
    # One row per date that has to change.
    days: dict[dt.date | None, int] = dict(
        counts.groupBy("trade_date").agg(F.sum("expected"), F.count_if(F.col("found") != F.col("expected")).alias("changed"))
        .filter("changed > 0").drop("changed").collect())
    kept = [day for day, documents in days.items() if documents]
    if kept:
        counts.filter(F.col("trade_date").isin(kept) & (F.col("expected") > 0)) \
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("expected").cast("int")))) \
            .select(*DOCUMENT_COLUMNS, "trade_date").hint("rebalance", F.col("trade_date")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(index_root)
    for day in days.keys() - set(kept):  # a date without documents is in no partition of a write
        spark.createDataFrame([], right.select(*DOCUMENT_COLUMNS).schema) \
            .write.mode("overwrite").parquet(f"{index_root}/trade_date={day or NO_DATE}")
    return changes.select(*DOCUMENT_COLUMNS, "found", "expected")
