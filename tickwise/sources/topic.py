"""Topic sources and sinks.

A topic is read either live through Spark's ``kafka`` source or from a
folder of landed records with the same envelope columns.  Sinks write
unkeyed UTF-8 values either to a topic or to a topic-shaped folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.tables import FEED_FRAMES_SCHEMA, TRADE_TOPIC, read_table, table_path


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed copy of the topics (table ``feed_frames``)."""
    return read_table(spark, data_dir, "feed_frames")


def read_topic(spark: SparkSession, source: dict) -> DataFrame:
    """Read a whole topic from the earliest offset, as a batch.

    ``source`` is ``{"format": "kafka", "options": {...}, "topics": ...}`` for a
    live broker (``startingOffsets`` defaults to ``earliest``), or
    ``{"format": "parquet", "path": ..., "topics": ...}`` for landed records;
    ``topics`` is one name, a list, or ``None`` for every topic landed.
    """
    topics = source.get("topics", TRADE_TOPIC)
    if source.get("format") == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest"}
        if topics is None:
            opts["subscribePattern"] = ".*"
        else:
            opts["subscribe"] = topics if isinstance(topics, str) else ",".join(topics)
        opts.update(source.get("options", {}))
        return spark.read.format("kafka").options(**opts).load()
    df = spark.read.schema(FEED_FRAMES_SCHEMA).parquet(source["path"])
    if topics is None:
        return df
    return df.filter(F.col("topic").isin([topics] if isinstance(topics, str) else list(topics)))


def read_topic_stream(spark: SparkSession, source: dict) -> DataFrame:
    """Subscribe to a topic as an unbounded table with the envelope schema.

    For landed records, ``source`` names a folder and a file-name filter; new
    files become new micro-batches.
    """
    topic = source.get("topic", TRADE_TOPIC)
    if source.get("format") == "kafka":
        opts = {"subscribe": topic}
        opts.update(source.get("options", {}))
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(FEED_FRAMES_SCHEMA)
    if source.get("glob"):
        reader = reader.option("pathGlobFilter", source["glob"])
    if source.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", int(source["max_files_per_trigger"]))
    return reader.parquet(source["path"]).filter(F.col("topic") == F.lit(topic))


def landed_stream_source(data_dir: str, topic: str = TRADE_TOPIC, spark: SparkSession | None = None) -> dict:
    """Stream source over the landed ``feed_frames`` table of a data folder.

    A table stored as a folder of part files (the usual layout at scale) is
    streamed as that folder, each new part file becoming new input; a table
    stored as a single file is picked out of the data folder by name.
    """
    path = table_path(data_dir, "feed_frames")
    if spark is not None and _is_directory(spark, path):
        return {"format": "parquet", "path": path, "topic": topic}
    return {"format": "parquet", "path": data_dir, "glob": "feed_frames.parquet", "topic": topic}


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def publish_frames(frames: DataFrame, sink: dict) -> None:
    """Append frames (column ``value``, bytes or text) to a topic as unkeyed UTF-8 records.

    Extra columns are kept in a folder sink, which has the envelope's
    ``key``, ``value`` and ``topic`` columns.
    """
    value = F.col("value")
    if dict(frames.dtypes)["value"] != "binary":
        value = F.encode(value, "UTF-8")
    out = frames.withColumn("value", value).withColumn("key", F.lit(None).cast("binary")) \
        .withColumn("topic", F.lit(sink.get("topic", TRADE_TOPIC)))
    if sink.get("format") == "kafka":
        out.select("key", "value", "topic").write.format("kafka").options(**sink.get("options", {})).save()
        return
    out.write.mode("append").parquet(sink["path"])
