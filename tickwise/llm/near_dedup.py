"""Near-duplicate documents by bottom-k sketches from one hash function.

1. Each text becomes the set of its 5-word shingle hashes.  Texts with equal
   sets form one class; only classes are compared.
2. A class's sketch holds its ``SKETCH`` smallest hashes.  The ``LISTED``
   smallest of them are the keys of inverted lists.  Each list elects one of
   its classes and pairs the others with it, so a list of any length gives as
   many pairs as it has members, never their square.
3. The sketch of the union of a pair estimates its similarity.  Pairs far
   below the threshold go; the others join classes into neighbourhoods.
   Where a list is left in several neighbourhoods, as with texts put together
   from common passages, the sketches of all its classes are compared.
4. Within a neighbourhood every pair of classes is compared on its full sets.
   Large neighbourhoods are compared block by block in separate tasks, and a
   task returns only links that join what was not joined yet.
5. Distributed union-find turns the links into components.

Two texts at the threshold share none of their 16 listed hashes with a
probability under 1e-9, so the search is exact in practice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import block_links, connected_components, elected_pairs, unsettled_groups
from tickwise.llm.tables import materialize, read_table, with_id
from tickwise.llm.words import WordHashes, shingle_set

SKETCH = 64
LISTED = 16
NEIGHBOUR = 0.4
BLOCK = 512
#: Sketches of two texts at the threshold have half of their hashes or more in common, give or take
#: a few; they are compared in larger blocks, being small.
SKETCH_PERCENT, SKETCH_BLOCK = 30, 4096


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> (id, set size, digest of the set, sketch)."""
    hashes = WordHashes()
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for text in batch.column(1):
            found = shingle_set(text.as_py(), hashes)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            sketches.append(found[:SKETCH])
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                               pa.array(sketches, pa.list_(pa.int64()))],
                              names=["doc_id", "n_shingles", "digest", "sketch"])


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, place, text) -> (digest, place, full set as bytes), where the digest is that of the text."""
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(text.as_py(), hashes).tobytes() for text in batch.column(2)]
        own = [xxhash.xxh3_128_digest(s) == digest for s, digest in zip(sets, batch.column(0).to_pylist())]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                              names=["digest", "place", "hashes"]).filter(pa.array(own, pa.bool_()))


def candidate_neighbourhoods(classes: DataFrame) -> DataFrame:
    """(class, near): the neighbourhood of each class that may have a similar one.

    ``classes`` has a 64-bit ``class`` and its ``sketch``.
    """
    listed = classes.select("class", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    pairs = materialize(elected_pairs(listed), "near-dedup")
    other = classes.select(F.col("class").alias("elected"), F.col("sketch").alias("other"))
    union = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "other"), union))
    near = pairs.join(classes, "class").join(other, "elected") \
        .filter(shared >= NEIGHBOUR * F.size(union)).select("class", "elected")
    joined = connected_components(near)
    rest = materialize(unsettled_groups(pairs, joined, SKETCH_BLOCK), "near-dedup")
    groups = rest.select("near", "block").distinct().count()
    # Half of each hash tells the members of a group apart.
    halves = F.transform("sketch", lambda h: h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("body")
    members = rest.join(classes.select("class", halves), "class").withColumnRenamed("class", "node")
    more = block_links(members, groups, SKETCH_PERCENT, np.asarray)
    below = materialize(connected_components(joined.union(more)), "near-dedup")
    return below.union(below.select("root", "root").distinct()).toDF("class", "near")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether it is that document).

    A null text, or one without words, has an empty set and is linked with
    nothing.  A text of one to four words is one shingle.  Rows that repeat an
    id are each grouped by their own text.  A row without an id is returned as
    kept, with a null component, and links nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sets = materialize(texts.mapInArrow(
        sketch_batches, with_id(texts, "n_shingles bigint, digest binary, sketch array<bigint>")), "near-dedup")
    named = sets.filter("digest is not null and doc_id is not null")
    first = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint").alias("class")
    owners = materialize(named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "near-dedup")
    classes = materialize(named.select(first, "digest", "sketch").dropDuplicates(["digest"]), "near-dedup")
    places = candidate_neighbourhoods(classes.select("class", "sketch"))

    # Neighbourhoods of more than a block are compared block against block.
    blocks = places.groupBy("near").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = materialize(blocks, "near-dedup")
    groups = max(1, blocks.agg(F.sum("blocks")).first()[0] or 0)
    members = classes.select("class", "digest").join(places, "class").join(blocks, "near").join(owners, "digest") \
        .select("digest", "doc_id", F.struct(
            "near", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int").alias("block"), "blocks").alias("place"))
    members = materialize(members, "near-dedup")
    # Members grow with the documents, so they are never broadcast, however few they are.
    full = texts.join(members.hint("merge"), "doc_id").select("digest", "place", "text")
    full = full.mapInArrow(set_batches, full.drop("text").schema.add("hashes", "binary"))
    full = full.dropDuplicates(["digest"]).select("digest", "hashes", "place.*")
    links = block_links(full.withColumnsRenamed({"digest": "node", "hashes": "body"}), groups, percent,
                        lambda body: np.frombuffer(body, dtype=np.int64))

    joined = materialize(connected_components(links), "near-dedup")
    rooted = owners.join(joined.withColumnRenamed("node", "digest"), "digest", "left") \
        .withColumn("root", F.coalesce("root", "digest"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = materialize(rooted.join(smallest, "root").select("digest", "component_id"), "near-dedup")
    own = F.when(F.col("digest").isNull(), F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left") \
        .select("doc_id", "n_shingles", own.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
