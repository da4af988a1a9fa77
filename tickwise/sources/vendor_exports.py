"""Raw vendor exports: one CSV file per symbol and fetch, with the vendor's numbered column names.

Ticker and fetch time belong to an export, not to its rows, and stand in its folder:
``symbol=_<ticker>/fetched=<microseconds since 1970>/<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.bar_store import NUMBERED_NAMES

TIME_COLUMN = "date"


def export_column(header: Column, name: str) -> Column:
    """Place of a column in an export, from 1; fails the job, naming the column, if the export lacks it."""
    place = F.array_position(header, F.lit(name)).cast("int")
    missing = F.concat(F.lit(f"column missing in vendor export: {name}; found: "), F.array_join(header, ", "))
    return F.when(place > 0, place).otherwise(F.raise_error(missing).cast("int"))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """All exports under ``root`` as a long bar table; columns are found by name, in any order.

    Each file is read by its own header.  An empty field is NULL.  A file holds one
    symbol's fetch, so it is small enough for a task.
    """
    files = spark.read.schema("value string, symbol string, fetched bigint").text(root, wholetext=True)
    lines = F.split(F.rtrim("value", F.lit("\r\n")), "\r?\n")
    files = files.select("symbol", "fetched", lines.alias("lines"), F.split(lines[0], ",").alias("header"))
    names = {"ts": TIME_COLUMN, **NUMBERED_NAMES}
    places = F.struct(*[export_column(F.col("header"), name).alias(plain) for plain, name in names.items()])
    rows = files.select("symbol", "fetched", places.alias("places"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")) \
        .select("symbol", "fetched", "places", F.split("line", ",", -1).alias("fields"))

    def value(plain: str, kind: str) -> Column:
        text = F.get("fields", F.col("places")[plain] - 1)
        return F.when(text != "", text).cast(kind).alias(plain)

    return rows.select(F.substring("symbol", 2, 2**31 - 1).alias("ticker"), value("ts", "timestamp_ntz"),
                       *[value(plain, "double") for plain in NUMBERED_NAMES], F.timestamp_micros("fetched").alias("fetched_at"))
