"""A Merkle tree over the rows of a dataset, with an inclusion proof for each row.

Each row is a leaf.  The leaves of a group, in order, are hashed in runs of
``FANOUT`` until one subroot is left, and the subroots in the same way into the
root.  Whoever holds the root can check any single row against it.

At each level, windows with fixed-offset ``lag`` and ``lead`` columns supply a
node's siblings; its slot in the run and the run's length say which of them
count.  The first child of each run then hashes the parent.  Windows run over
blocks of a few thousand neighbours, so that no group is ever sorted in one
task, and each level has an eighth of the nodes of the one below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import materialize, read_table

FANOUT = 8
#: Nodes in one window; a multiple of ``FANOUT``.
WINDOW_NODES = 4096
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def lower_case(text: Column) -> Column:
    """The text with A-Z in lower case, other letters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def digits(digests: Column) -> Column:
    """Digests as hexadecimal text."""
    return F.lower(F.hex(digests))


def folded(digest: Column, path: Column) -> Column:
    """The root that a digest, as hexadecimal text, leads to with the siblings on its path."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(
        F.concat(digits(level["before"]), own, digits(level["after"])), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(digits(level["before"]), digits(level["after"]))), ""), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) and ``nodes`` (their number) of each row in its group.

    The rows are sorted by range over all tasks, however large a group is.  Then
    each range's rows of a group are counted, and only these counts are summed up.
    """
    keys = [group, *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The row number has the partition in its upper bits, from 33 on.
    ranges = materialize(ranges.withColumn("at", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("at", 33)
    counts = ranges.groupBy(group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col(group).alias("_group"), F.col("part").alias("_part"), F.sum("n").over(whole).alias("nodes"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranges.join(counts, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))) \
        .withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift", "_group", "_part")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the joined digests of the other nodes in each node's run.

    ``nodes`` has ``family``, ``place``, ``nodes`` and ``digest``.
    """
    block = F.floor(F.col("place") / WINDOW_NODES)
    series = Window.partitionBy("family", block).orderBy("place")
    slot = F.col("place") % FANOUT
    left = F.col("nodes") - F.col("place")  # this node and all behind it
    none = F.lit(b"")
    before = [F.when(slot >= i, F.lag("digest", i).over(series)).otherwise(none) for i in range(FANOUT - 1, 0, -1)]
    after = [F.when((slot + i < FANOUT) & (left > i), F.lead("digest", i).over(series)).otherwise(none)
             for i in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def parents(nodes: DataFrame) -> DataFrame:
    """The runs' parents, each hashed by its first child."""
    together = F.sha2(F.concat(digits(F.col("digest")), digits(F.col("after"))), 256)
    return nodes.filter(F.col("place") % FANOUT == 0).select(
        "family", (F.col("place") / FANOUT).cast("long").alias("place"),
        F.ceil(F.col("nodes") / FANOUT).cast("long").alias("nodes"), F.unhex(together).alias("digest"))


def tree_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash each family of leaves into its root.

    ``leaves`` has ``family`` (never null), ``place``, ``nodes`` and ``digest``.
    Returns the roots (``family``, ``digest``), and the paths above the lowest
    level (``family``, ``place`` of the run, ``path``), for the families that have any.
    """
    spark, levels, roots = leaves.sparkSession, [], []
    nodes = leaves
    while True:
        roots.append(nodes.filter("nodes = 1").select("family", "digest"))
        nodes = nodes.filter("nodes > 1")
        if levels and nodes.isEmpty():
            break
        hashed = with_siblings(nodes)
        if levels:
            hashed = materialize(hashed, "merkle")
            levels.append(hashed)
        else:
            levels.append(None)  # the leaves' own siblings are found again by the caller, next to the result
        nodes = materialize(parents(hashed), "merkle")
    top = roots[0]
    for more in roots[1:]:
        top = top.unionByName(more)
    kind = "array<struct<before:binary,after:binary>>"
    above = spark.createDataFrame([], f"family string, up bigint, above {kind}")
    for level in reversed(levels[1:]):
        own = F.array(F.struct("before", "after"))
        above = level.withColumn("up", (F.col("place") / FANOUT).cast("long")).join(above, ["family", "up"], "left") \
            .select("family", F.col("place").alias("up"), F.concat(own, F.coalesce("above", F.array().cast(kind))).alias("above"))
        above = materialize(above, "merkle")
    return materialize(top, "merkle"), above


def with_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The roots of all families, and the leaves with ``path``: their siblings, level by level, from the lowest."""
    roots, above = tree_paths(leaves)
    kind = "array<struct<before:binary,after:binary>>"
    own = F.when(F.col("nodes") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(kind))
    placed = with_siblings(leaves).withColumn("up", (F.col("place") / FANOUT).cast("long")) \
        .join(above, ["family", "up"], "left").withColumn("path", F.concat(own, F.coalesce("above", F.array().cast(kind))))
    return roots, placed.drop("up", "above", "before", "after", "place", "nodes")


def manifest(docs: DataFrame, digest: Column, group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """The tree over all rows, whose leaves are the ``digest`` of each (hexadecimal text).

    Returns one row per input row: ``leaf``, ``subroot`` (of its group), ``root``,
    ``path`` (siblings from the leaf to the root, as ``folded`` takes them) and the
    columns ``keep`` names.

    The leaves of a group ascend by ``order``, nulls first; rows with equal values
    by their digest.  A null group is a group, and comes first.  A group of one row
    has its leaf as subroot, and a single subroot is the root.  Repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    own = {"leaf": F.unhex(digest), "group": F.col(group), "order": F.col(order)} | {
        f"keep_{name}": value for name, value in (keep or {}).items()}
    rows = docs.select(*[value.alias(name) for name, value in own.items()]) \
        .withColumn("row", F.monotonically_increasing_id())  # parts equal rows, which may be many
    placed = numbered(rows, "group", ["order", "leaf", "row"])
    # Groups may be null, and joins want a value that never is.
    family = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = placed.withColumnRenamed("leaf", "digest").withColumn("family", family).drop("group", "order", "row")
    subroots, leaves = with_paths(leaves)
    tops = numbered(subroots.withColumn("all", F.lit("")), "all", ["family"]) \
        .select(F.col("all").alias("family"), "place", "nodes", "digest", F.col("family").alias("member"))
    roots, tops = with_paths(tops)
    # All groups lie in one tree, so that there is one root.
    tops = tops.join(roots.select("family", F.col("digest").alias("root")), "family") \
        .select(F.col("member").alias("family"), F.col("digest").alias("subroot"), "root", F.col("path").alias("rest"))
    tops = materialize(tops, "merkle")
    return leaves.join(tops, "family").select(
        *[F.col(f"keep_{name}").alias(name) for name in keep or {}], digits(F.col("digest")).alias("leaf"),
        digits(F.col("subroot")).alias("subroot"), digits(F.col("root")).alias("root"), F.concat("path", "rest").alias("path"))


def tamper_check(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether it notices texts that lost their capital letters.

    About a third of the rows, by a checksum of the id, are changed in this way after
    the manifest was made.  ``folded_root`` is what the row, as it is now, leads to.
    """
    values = [F.col(name) for name in COLUMNS]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    now = F.when(changed, leaf_hash(*values[:-1], lower_case(F.col("text"))))
    rows = manifest(docs, leaf_hash(*values), "lang", "doc_id", {"doc_id": F.col("doc_id"), "now": F.unhex(now)})
    rows = rows.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"),
                       folded(F.coalesce(digits(F.col("now")), "leaf"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against changed texts."""
    return tamper_check(read_table(spark, data_dir, "documents"))
