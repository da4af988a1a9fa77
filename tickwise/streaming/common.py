"""Shared pieces of the streaming jobs.

A broker source delivers each offset once.  Landed folders may hold copies of a
record, which carry the same (partition, offset) and are removed however late
they land: each batch leaves a small table with the ranges of offsets seen so
far, one row per topic partition as long as its offsets have no gaps.

Results are kept as *batch logs*: every micro-batch writes its rows or partial
aggregates into folders named for the batch, with mode ``overwrite``, so a
batch replayed after a restart replaces its own output instead of adding to
it.  Readers combine the partials with associative aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import trades as TR
from tickwise.sources.topic import read_topic_stream

#: Offsets are compared in blocks of ``2 ** BLOCK_BITS``, so that a long topic partition is spread over tasks.
BLOCK_BITS = 16
RANGES = "partition int, first bigint, last bigint"


def decoded_stream(spark: SparkSession, source: dict, trade_id: bool = False) -> DataFrame:
    """Every record of the topic stream, decoded; ``complete`` tells which are trades."""
    return TR.decode_records(read_topic_stream(spark, source), ("partition", "offset", "timestamp"), trade_id)


def offset_ranges(offsets: DataFrame) -> DataFrame:
    """Ranges (partition, first, last) without gaps, of distinct offsets, cut at block ends."""
    block = F.shiftright("offset", BLOCK_BITS).alias("block")
    place = F.row_number().over(Window.partitionBy("partition", "block").orderBy("offset"))
    return offsets.select("partition", "offset", block).withColumn("island", F.col("offset") - place) \
        .groupBy("partition", "block", "island").agg(F.min("offset").alias("first"), F.max("offset").alias("last")) \
        .select("partition", "first", "last")


def join_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap become one."""
    series = Window.partitionBy("partition").orderBy("first", "last")
    reach = F.max("last").over(series.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1))
    return ranges.withColumn("opens", opens).withColumn("run", F.sum("opens").over(series)) \
        .groupBy("partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .select("partition", "first", "last")


def not_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset is in none of the ranges."""
    spans = records.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = ranges.join(spans, "partition").select(
        "partition", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last")).filter("first <= last")
    near = near.select(F.col("partition").alias("_partition"), "first", "last", F.explode(F.sequence(
        F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS))).alias("_block"))
    same = (F.col("partition") == F.col("_partition")) & (F.shiftright("offset", BLOCK_BITS) == F.col("_block"))
    return records.join(near, same & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches whose folder under ``path`` was written to the end."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("batch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")))


def run_trades(records: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
               once_per_offset: bool = False, until_stopped: bool = False):
    """Hand each micro-batch of new trades to ``write(trades, batch_id)``; returns the streaming query.

    ``records`` is a :func:`decoded_stream`.  A source that delivers no offset twice
    (``once_per_offset``) needs no look at earlier ones.  The call processes what is
    available and waits for it, or, with ``until_stopped``, returns while the query goes on.
    """
    seen = f"{checkpoint}/seen"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if once_per_offset:
            return write(batch.filter("complete").drop("complete"), batch_id)
        batch = batch.distinct().persist()  # copies are equal in every column
        earlier = [n for n in finished_batches(spark, seen) if n < batch_id]
        ranges = spark.read.schema(RANGES).parquet(f"{seen}/batch={earlier[-1]}") if earlier \
            else spark.createDataFrame([], RANGES)
        write(not_in_ranges(batch, ranges).filter("complete").drop("complete"), batch_id)
        join_ranges(ranges.union(offset_ranges(batch.select("partition", "offset")))).coalesce(1) \
            .write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        batch.unpersist()

    stream = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    if until_stopped:
        return stream.start()
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder a stream wrote, with its declared schema; empty if nothing was written yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ordering_key() -> F.Column:
    """Order of trades within a symbol: trade time, then partition, then offset."""
    return F.struct("date_time", "partition", "offset")
