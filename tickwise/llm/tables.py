"""Reading text tables, and intermediate tables that several steps share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tickwise.sources.storage import job_dir

#: With it, Spark deletes shuffle files when a query ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and Spark then knows the table's real size when it plans joins.  What was
    shuffled for it is deleted at once, so a long job holds one step's shuffles.
    """
    path, conf = job_dir(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_id(docs: DataFrame, columns: str) -> StructType:
    """A schema that starts with the ``doc_id`` of ``docs``, whatever its type."""
    return StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(columns)])


def free_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has."""
    return "_" * (1 + max(map(len, df.columns), default=0))
