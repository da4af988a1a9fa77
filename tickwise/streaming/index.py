"""Trade ingest into a search index, as streams and as a dated batch backfill.

A stream reads the trade topic with the declared envelope schema, decodes it
(dropping records that lack a required field before any cast), checks the trade
column types before the query starts, and writes one document per record.
Offsets, and what each batch has seen, live in the checkpoint.  A batch writes
its documents into folders of its own, so a restart repeats and skips nothing.

Two jobs share this: one keeps the trades of a run date fixed when it starts, the
other runs without end and delivers every trade to the index of its own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import utc_date
from tickwise.operators import frames as FR
from tickwise.operators import trades as TR
from tickwise.sources.storage import job_dir
from tickwise.sources.tables import FEED_FRAMES_SCHEMA, TRADE_TOPIC, table_path
from tickwise.sources.topic import landed_stream_source
from tickwise.streaming.common import decoded_stream, read_output, run_trades

DOCUMENT_COLUMNS = list(TR.TRADE_COLUMNS)
DEFAULT_RUN_DATE = dt.date(2026, 3, 19)
DATED_DOCUMENTS = ("partition int, offset bigint, ticker string, price double, exchange_id int, trade_size int, "
                   "date_time timestamp, day date, batch bigint")


def index_stream(spark: SparkSession, source: dict) -> DataFrame:
    """Decoded records of the topic stream, schema checked."""
    records = decoded_stream(spark, source)
    TR.check_trade_schema(records.select(*DOCUMENT_COLUMNS))
    return records


def write_documents(documents: DataFrame, sink: dict, batch_id: int) -> None:
    """Write one batch of documents to an index sink.

    ``sink`` is ``{"format": ..., "path": ..., "options": ...}``.  Parquet and JSON go into a
    folder of the batch, which a replayed batch replaces.  Other formats, such as a
    search-index connector on the classpath, are appended to.
    """
    fmt = sink.get("format", "parquet")
    writer = documents.write.format(fmt).options(**sink.get("options", {}))
    if fmt in ("parquet", "json"):
        writer.mode("overwrite").save(f"{sink['path']}/batch={batch_id}")
    else:
        writer.mode("append").save(*[sink["path"]] if sink.get("path") else [])


def write_index(records: DataFrame, run_date, sink: dict, checkpoint: str, once_per_offset: bool = False,
                until_stopped: bool = False):
    """Deliver the run date's trades of an :func:`index_stream` to an index sink; returns the streaming query."""
    def write(trades: DataFrame, batch_id: int) -> None:
        write_documents(TR.on_run_date(trades, run_date).select(*DOCUMENT_COLUMNS), sink, batch_id)

    return run_trades(records, checkpoint, write, once_per_offset, until_stopped)


def ingest_trades_to_index(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, index_dir: str | None = None,
                           checkpoint: str | None = None, source: dict | None = None,
                           sink: dict | None = None) -> DataFrame:
    """Stream the trade topic into the run date's index and return the documents.

    A live run passes the date on which it starts.  ``sink`` defaults to a parquet
    folder (see :func:`write_documents`).
    """
    base = job_dir(spark, "index")
    sink = sink or {"format": "parquet", "path": index_dir or f"{base}/documents"}
    source = source or landed_stream_source(data_dir, TRADE_TOPIC, spark)
    write_index(index_stream(spark, source), run_date, sink, checkpoint or f"{base}/checkpoint",
                source.get("format") == "kafka")
    if sink.get("format", "parquet") == "parquet":
        return read_output(spark, sink["path"], TR.TRADE_SCHEMA).select(*DOCUMENT_COLUMNS)
    return spark.read.format(sink["format"]).schema(TR.TRADE_SCHEMA).options(**sink.get("options", {})) \
        .load(*[sink["path"]] if sink.get("path") else []).select(*DOCUMENT_COLUMNS)


def start_dated_ingest(spark: SparkSession, source: dict, root: str, until_stopped: bool = True):
    """Deliver every trade to the index of its own UTC date, ``<root>/documents/day=<date>``; returns the query.

    The query takes in records as they arrive until it is stopped, across midnights, and
    however late a trade comes.  Started again on the same ``root``, on whatever day, it
    goes on where it ended.
    """
    def write(trades: DataFrame, batch_id: int) -> None:
        # Only the folders of this batch are replaced, each within the index of its date.
        (trades.filter(F.col("date_time").isNotNull())
         .select("partition", "offset", *DOCUMENT_COLUMNS, utc_date("date_time").alias("day"), F.lit(batch_id).alias("batch"))
         .hint("rebalance", F.col("day"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(f"{root}/documents"))

    return run_trades(index_stream(spark, source), f"{root}/checkpoint", write, source.get("format") == "kafka", until_stopped)


def ingest_trades_continuously(spark: SparkSession, data_dir: str, root: str | None = None,
                               source: dict | None = None) -> DataFrame:
    """Bring the dated indexes up to date with the topic and return their documents.

    This processes what has arrived; :func:`start_dated_ingest` does the same without end.
    """
    root = root or job_dir(spark, "dated_index")
    start_dated_ingest(spark, source or landed_stream_source(data_dir, TRADE_TOPIC, spark), root, until_stopped=False)
    return read_output(spark, f"{root}/documents", DATED_DOCUMENTS).select("day", "partition", "offset", *DOCUMENT_COLUMNS)


def backfill_documents(records: DataFrame, run_date) -> DataFrame:
    """Batch form of the stream: decoded, distinct records, trades dated ``run_date``."""
    t = FR.distinct_records(TR.decode_trades(records), ["partition", "offset"])
    return TR.on_run_date(t, run_date).select(*DOCUMENT_COLUMNS)


def write_date_partition(docs: DataFrame, index_root: str, run_date) -> None:
    """Replace the ``trade_date=<run_date>`` partition of the index, leaving other dates alone.

    Dynamic partition overwrite stages the new files and swaps in only the
    partitions present in the output, so other dates are never touched.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    (docs.withColumn("trade_date", F.lit(day))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date").parquet(index_root))


def backfill_index_for_date(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                            index_root: str | None = None) -> DataFrame:
    """Rebuild one past date's index documents from the landed topic, in batch.

    Documents go to a folder partitioned by trade date; only the run date's
    partition is replaced, so re-running the backfill leaves one copy of each
    document and other dates untouched.  Returns that date's documents.
    """
    index_root = index_root or job_dir(spark, "index_by_date")
    records = spark.read.schema(FEED_FRAMES_SCHEMA).parquet(table_path(data_dir, "feed_frames")) \
        .filter(F.col("topic") == F.lit(TRADE_TOPIC))
    write_date_partition(backfill_documents(records, run_date), index_root, run_date)
    day = (run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))).isoformat()
    return spark.read.parquet(index_root).filter(F.col("trade_date") == F.lit(day).cast("date")) \
        .select(*DOCUMENT_COLUMNS)
