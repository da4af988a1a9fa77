"""Even shards of documents, equal texts together.

Texts are dealt by hash over an ordered row of ``GROUPS`` atomic groups.  Groups
above a fair share, as of a text with very many copies, get shards of their own.
For the others, the smallest capacity that lets the remaining shards hold them
all as consecutive runs is found by binary search, each capacity being tried
greedily.  The row is then cut into runs as even as this capacity allows.  The
driver sees only the sizes of the groups, a fixed number.

A shard is then a range of the hash, so documents find theirs without a join.
Places within a shard are numbered from the partitions of a written table, a
piece at a time, so neither a large shard nor a text with very many copies is
ever sorted in one task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import materialize, read_table

GROUPS = 65_536
ROW_BYTES = 16


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The least capacity with which ``shards`` runs hold all sizes in order, and where each run ends.

    Each run takes about an equal part of what is left, within the capacity.
    """
    if shards < 1:
        raise ValueError("there must be a shard at least")
    total = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        ends, at = [], 0
        while at < len(sizes):
            at = bisect_right(total, total[at] + capacity) - 1
            ends.append(at)
        return ends

    low, high = max(max(sizes, default=0), -(-total[-1] // shards)), total[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(cuts(middle)) <= shards else (middle + 1, high)
    if not total[-1]:
        return low, []
    # From the last run back: the first place from which the runs after it can hold the rest.
    least = [len(sizes)]
    for _ in range(shards - 1):
        least.append(bisect_left(total, total[least[-1]] - low))
    ends, at = [], 0
    for left in range(shards, 0, -1):
        if total[at] == total[-1]:
            break
        fair = total[at] + (total[-1] - total[at]) / left
        end = bisect_right(total, fair) - 1
        if end < len(sizes) and total[end + 1] - fair < fair - total[end]:
            end += 1
        end = max(end, least[left - 1], bisect_right(total, total[at]))  # a group at least
        at = min(end, bisect_right(total, total[at] + low) - 1)
        ends.append(at)
    return low, [*ends[:-1], len(sizes)]


def large_groups(sizes: list[int], shards: int) -> list[int]:
    """Groups that exceed an equal part of what the larger ones leave, largest first; a shard is left for the others."""
    found, rest = [], sum(sizes)
    for group in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)[:max(0, shards - 1)]:
        if sizes[group] * (shards - len(found)) <= rest:
            break
        found.append(group)
        rest -= sizes[group]
    return found


def text_group(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards whose byte sizes are nearly equal.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 16), ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0
    without gaps).  A null text counts as an empty one.  Repeated rows get places of their own.  If one text's copies exceed a
    fair share, their shard is that large and the others share the rest.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sized = materialize(texts.select(
        "doc_id", (F.octet_length("text").cast("bigint") + ROW_BYTES).alias("size"),
        F.crc32("text").alias("text_crc32"), text_group(F.col("text")).alias("part")), "shards")
    sizes = [0] * GROUPS
    for row in sized.groupBy("part").agg(F.sum("size").alias("size")).collect():
        sizes[row["part"]] = row["size"]
    own = large_groups(sizes, shards)
    _, ends = smallest_capacity([0 if i in own else size for i, size in enumerate(sizes)], shards - len(own))
    cut = F.array(*map(F.lit, ends or [GROUPS]))
    shard = F.size(F.filter(cut, lambda end: end <= F.col("part")))
    for i, group in enumerate(own, 1):
        shard = F.when(F.col("part") == group, shards - i).otherwise(shard)
    placed = materialize(sized.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                                      F.monotonically_increasing_id().alias("row")), "shards")
    # The upper bits of the row number are the partition that wrote it.
    piece = F.shiftright("row", 33).alias("piece")
    counts = placed.groupBy("shard", piece).count()
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("row")) - 1
    return placed.withColumn("piece", piece).withColumn("within", within).join(offsets, ["shard", "piece"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
