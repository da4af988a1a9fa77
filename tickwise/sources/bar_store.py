"""A bar table on shared storage, partitioned by ticker and month, with fetch upserts.

An upsert merges a vendor fetch by (ticker, ts), the latest ``fetched_at``
winning, and writes only the partitions that the fetch touches, as the next
``<root>/snapshot=<n>``.  The newest snapshot of a partition holds all of its
bars.  Snapshots never change and count only once committed, so a failed write
never leaves a half-merged table behind, and re-applying a fetch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.bars import BAR_VALUES, merge_fetches, normalize_vendor_bars, select_symbols
from tickwise.sources.tables import VENDOR_BARS_SCHEMA

#: Names that vendor files may use instead of the plain ones.
NUMBERED_NAMES = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}
PARTITIONS = ["symbol", "month"]
COLUMNS = ["ticker", "ts", *BAR_VALUES, "fetched_at"]
BAR_TABLE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
    T.StructField("fetched_at", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in PARTITIONS],
])


def _by_name(found: DataFrame) -> DataFrame:
    """The declared columns of vendor rows, under plain or numbered names; a missing one is an error.

    Only ``fetched_at`` may be absent, in files of a single fetch.
    """
    columns = []
    for field in VENDOR_BARS_SCHEMA:
        name = next((n for n in (field.name, NUMBERED_NAMES.get(field.name)) if n in found.columns), None)
        if name is None and field.name != "fetched_at":
            raise ValueError(f"column missing in vendor bars: {field.name}; found: {', '.join(found.columns)}")
        value = F.lit(None) if name is None else F.col(f"`{name}`")
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return found.select(*columns)


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet", symbols=None) -> DataFrame:
    """Read landed vendor bars (parquet, CSV with header, or JSON lines) with the declared types.

    Returns the long bar table ``ticker, ts, open, high, low, close, volume,
    fetched_at``; ``symbols`` keeps only those tickers (matched exactly).  Files may
    name prices as vendors do (``1. open``), and parquet and CSV columns may come in
    any order; one that is missing there fails the call, naming the column.  JSON rows
    may leave out NULL values.  CSV text that does not fit its type is NULL.
    """
    if fmt == "csv":
        raw = _by_name(spark.read.option("header", True).csv(path))
    elif fmt == "json":
        numbered = [T.StructField(name, T.DoubleType()) for name in NUMBERED_NAMES.values()]
        raw = spark.read.schema(T.StructType(VENDOR_BARS_SCHEMA.fields + numbered)).json(path) \
            .withColumns({plain: F.coalesce(plain, f"`{name}`") for plain, name in NUMBERED_NAMES.items()})
    elif fmt == "parquet":
        raw = _by_name(spark.read.parquet(path))
    else:
        raise ValueError(f"unsupported bar format: {fmt}")
    return select_symbols(normalize_vendor_bars(raw), symbols)


def _with_partitions(bars: DataFrame) -> DataFrame:
    """Add the folder names: ticker behind an underscore, as an empty name would read back as NULL, and month."""
    return bars.select(*COLUMNS).withColumns({
        "symbol": F.concat(F.lit("_"), F.coalesce("ticker", F.lit(""))),
        "month": F.coalesce(F.substring(F.col("ts").cast("string"), 1, 7), F.lit("none"))})


def _write(bars: DataFrame, path: str) -> None:
    # Few files per folder; a large one is still split over tasks.
    _with_partitions(bars).hint("rebalance", *map(F.col, PARTITIONS)) \
        .write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(path)


def write_bar_table(bars: DataFrame, path: str) -> DataFrame:
    """Write bars partitioned by ticker and month and return the table read back."""
    _write(bars, path)
    return bars.sparkSession.read.schema(BAR_TABLE_SCHEMA).parquet(path).select(*COLUMNS)


def _snapshots(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Snapshot numbers under ``root``; by default only those whose write committed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("snapshot=")):
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _newest_partitions(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame | None:
    """Bars of the newest snapshot of every partition, or of those of some months."""
    snapshots = _snapshots(spark, root)
    if not snapshots:
        return None
    bars = spark.read.schema(T.StructType(BAR_TABLE_SCHEMA.fields + [T.StructField("snapshot", T.LongType())])) \
        .option("basePath", root).parquet(*[f"{root}/snapshot={n}" for n in snapshots])
    if months is not None:
        bars = bars.filter(F.col("month").isin(months))
    if len(snapshots) == 1:
        return bars
    # Reads folder names and file footers only.
    newest = bars.groupBy(*PARTITIONS).agg(F.max("snapshot").alias("snapshot"))
    return bars.join(newest, [*PARTITIONS, "snapshot"])


def latest_bars(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored bars, or None where nothing was stored yet."""
    bars = _newest_partitions(spark, root)
    return None if bars is None else bars.select(*COLUMNS)


def upsert_fetch(spark: SparkSession, root: str, fetch: DataFrame) -> DataFrame:
    """Merge one fetch into the store by (ticker, ts) and return the new table."""
    incoming = fetch.select(*COLUMNS)
    if _snapshots(spark, root):
        touched = _with_partitions(incoming).select(*PARTITIONS).distinct()
        # The calendar bounds the months; as literals they keep other folders from being read.
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        current = _newest_partitions(spark, root, months).join(touched, PARTITIONS, "left_semi")
        incoming = current.select(*COLUMNS).unionByName(incoming)
    # Number past every attempt, committed or not, so a write that died
    # halfway is never reused or read.
    attempts = _snapshots(spark, root, complete_only=False)
    _write(merge_fetches(incoming), f"{root}/snapshot={attempts[-1] + 1 if attempts else 0}")
    return latest_bars(spark, root)
