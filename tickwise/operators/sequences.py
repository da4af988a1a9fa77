"""Ordered-sequence operators that stay distributed.

The operators below need an element's neighbours in a long ordered sequence
(offsets of a topic partition, arrival times of a feed, trades of all symbols).
A window over the whole sequence would put it in one task.  Instead the sequence
is cut into fixed blocks, and a window runs inside each block.  What lies beyond
its ends comes from a small per-block summary, or from copies of the nearest rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import floor_div

OFFSET_BLOCK = 1 << 16
#: A written row's place holds its partition above this many bits, and its number in the partition below.
PLACE_BITS = 33


def offset_gaps(offsets: DataFrame, keys=("topic", "partition"), col: str = "offset",
                block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing ranges strictly between the smallest and largest present value per key.

    ``offsets`` must be distinct on ``keys + [col]``.  One row per gap:
    ``gap_start``, ``gap_end`` (inclusive) and ``missing``.
    """
    keys = list(keys)
    o = offsets.select(*keys, col).withColumn("_blk", floor_div(F.col(col), block))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(col)
    o = o.withColumn("_prev", F.lag(col).over(in_block))
    blocks = o.groupBy(*keys, "_blk").agg(F.max(col).alias("_bmax"))
    blocks = blocks.withColumn("_prev_bmax", F.lag("_bmax").over(Window.partitionBy(*keys).orderBy("_blk")))
    firsts = o.filter(F.col("_prev").isNull()).join(blocks.select(*keys, "_blk", "_prev_bmax"), keys + ["_blk"])
    rest = o.filter(F.col("_prev").isNotNull())
    prevs = rest.select(*keys, col, "_prev").unionByName(
        firsts.select(*keys, col, F.col("_prev_bmax").alias("_prev")))
    gaps = prevs.filter(F.col("_prev").isNotNull() & (F.col(col) - F.col("_prev") > 1))
    return gaps.select(*keys, (F.col("_prev") + 1).alias("gap_start"), (F.col(col) - 1).alias("gap_end"),
                       (F.col(col) - F.col("_prev") - 1).alias("missing"))


def sessionize(cells: DataFrame, gap_micros: int, block: int = 4096) -> DataFrame:
    """Assign time cells to gap-separated sessions.

    ``cells`` has one row per non-empty cell ``_cell`` (cell width equal to the
    gap, so no gap can open inside a cell) with its ``_min`` and ``_max``
    instants in epoch microseconds.  A cell starts a session when the previous
    cell is empty or its last instant is more than ``gap_micros`` earlier.
    Returns the cells with ``_session``, the index of the session's first cell.
    """
    prev = cells.select((F.col("_cell") + 1).alias("_cell"), F.col("_max").alias("_prev_max"))
    c = cells.join(prev, "_cell", "left")
    c = c.withColumn("_start", F.col("_prev_max").isNull() | (F.col("_min") - F.col("_prev_max") > F.lit(gap_micros)))
    c = c.withColumn("_blk", floor_div(F.col("_cell"), block))
    start_cell = F.when(F.col("_start"), F.col("_cell"))
    in_block = Window.partitionBy("_blk").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.max(start_cell).over(in_block))
    # Per block, the last session start; carried into later blocks (one row per block).
    blocks = c.groupBy("_blk").agg(F.max(start_cell).alias("_blk_last"))
    carried = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_blk_last").over(carried))
    c = c.join(blocks.select("_blk", "_carry"), "_blk", "left")
    return c.withColumn("_session", F.coalesce(F.col("_local"), F.col("_carry"))) \
            .drop("_prev_max", "_start", "_blk", "_local", "_carry")


def write_in_order(rows: DataFrame, order: list[str], path: str, by: str | None = None) -> None:
    """Write rows so that the files, in order of their names, hold them in the given order.

    ``order`` must leave no ties between different rows.  With ``by``, its first
    column, there is a folder for each of that column's values.  An added column
    ``place`` rises from row to row, with gaps between files.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("place", F.monotonically_increasing_id())
    writer = ordered.write.mode("errorifexists")
    (writer.partitionBy(by) if by else writer).parquet(path)


def numbered(written: DataFrame) -> DataFrame:
    """Rows of :func:`write_in_order` with ``seq``, their number from 0, instead of ``place``."""
    written = written.withColumn("_part", F.shiftright("place", PLACE_BITS))
    # One row per written partition.
    sizes = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    seq = F.col("_start") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return written.join(starts, "_part").withColumn("seq", seq).drop("_part", "_start", "place")


def with_neighbours(rows: DataFrame, reach: int, block: int = OFFSET_BLOCK) -> DataFrame:
    """Cut numbered rows into blocks (``_block``) that also hold the ``reach`` rows before and after.

    ``seq`` must have no gaps.  A window over a block sees all neighbours of the rows
    with ``_own``; the others are copies, to be dropped after it.
    """
    if reach > block:
        raise ValueError("a block must be at least as long as the reach")
    home = floor_div(F.col("seq"), block)
    at = F.pmod("seq", F.lit(block))
    blocks = F.array(home, F.when(at < reach, home - 1), F.when(at >= block - reach, home + 1))
    return rows.withColumn("_block", F.explode(F.array_compact(blocks))).withColumn("_own", F.col("_block") == home)


def trailing_extremes(rows: DataFrame, keys: list[str], at: str, value: str, span: int) -> DataFrame:
    """Add ``lowest`` and ``highest``: extremes of ``value`` among the key's rows from ``at - span`` to before ``at``.

    ``at`` is an integer; both are NULL where there are no such rows.  Time is cut into
    blocks as long as the span.  A trailing span is then the end of one block and the
    beginning of the next, and each is a running extreme: the work grows with the
    number of rows, however many fall into one span.
    """
    block = floor_div(F.col(at), span)
    own = rows.select("*", block.alias("_block"), F.col(at).alias("_at"), F.col(value).alias("_new"),
                      F.lit(None).cast(rows.schema[value].dataType).alias("_old"))
    # A row of the block before counts up to one span after its own time.
    older = rows.select(*keys, (block + 1).alias("_block"), (F.col(at) + span).alias("_at"), F.col(value).alias("_old"))
    both = own.withColumn("_own", F.lit(True)).unionByName(older.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    series = Window.partitionBy(*keys, "_block")
    earlier = series.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    still = series.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, 0)
    return both.select("*", F.least(F.min("_new").over(earlier), F.min("_old").over(still)).alias("lowest"),
                       F.greatest(F.max("_new").over(earlier), F.max("_old").over(still)).alias("highest")) \
        .filter("_own").drop("_own", "_block", "_at", "_new", "_old")
