"""Find passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the bytes of a text, and a place whose hash is the
smallest for ``REACH`` bytes on either side ends a chunk.  Cuts depend on the
text around them only, so text inserted before a passage leaves its chunks the
same.  Chunks are deduplicated by digest; neighbouring chunks that all occur in
several documents form a passage.  A passage is split where the first document
that has its chunks changes, so that one copy of every part is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import materialize, read_table, with_id

#: Chunks have over 20 bytes and about 41 on average.  Where a text repeats itself at a shorter
#: distance, each repeat is a chunk of its own, or several are, of 8 bytes together.
REACH, LEAST_CHUNK = 20, 8
#: Stretches both shorter and of fewer words are no passages but turns of phrase.
LEAST_BYTES, LEAST_WORDS = 170, 30
ROWS_AT_ONCE = 100_000

#: Whether each byte is part of a word, and not ASCII white space.
WORD_BYTE = np.array([not bytes([b]).isspace() for b in range(256)])
GEAR = np.random.default_rng(2016).integers(0, 2**32, size=256, dtype=np.uint32)


def rolling_hashes(text: np.ndarray) -> np.ndarray:
    """Gear hash at each byte: every byte's random number, shifted left once for each byte after it."""
    h, width = GEAR[text], 1
    while width < 32:
        h[width:] += h[:-width] << np.uint32(width)  # the right side is computed before it is added
        width *= 2
    return h


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end; the last one ends with the text."""
    n = len(text)
    if n <= 2 * REACH:
        return np.array([n] if n else [], dtype=np.int64)
    h = rolling_hashes(np.frombuffer(text, dtype=np.uint8))
    least, width = h, 1
    while 2 * width <= REACH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    around = np.minimum(least[:n - REACH + 1], least[REACH - width:])  # over REACH bytes from each place on
    middle = h[REACH:n - REACH]
    cuts = np.flatnonzero((middle <= around[:n - 2 * REACH]) & (middle <= around[REACH + 1:])) + REACH + 1
    if len(cuts) > 1 and np.diff(cuts).min() < LEAST_CHUNK:
        spaced = [int(cuts[0])]
        for cut in cuts.tolist():
            if cut - spaced[-1] >= LEAST_CHUNK:
                spaced.append(cut)
        cuts = np.array(spaced)
    return np.append(cuts, n)


def word_starts(text: bytes) -> np.ndarray:
    """Number of words that begin before each place of a text."""
    inside = WORD_BYTE[np.frombuffer(text, dtype=np.uint8)]
    return np.append(0, np.cumsum(inside & ~np.append(False, inside[:-1])))


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> a row for each chunk: id, number, start, end, words that begin in it, and digest."""
    for batch in batches:
        ends, words, digests, owners = [], [], [], []

        def chunks() -> pa.RecordBatch:
            sizes = np.array(list(map(len, ends)), dtype=np.int64)
            number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            return pa.record_batch([batch.column(0).take(pa.array(np.repeat(owners, sizes))),
                                    pa.array(number.astype(np.int32)),
                                    pa.array(np.concatenate([np.append(0, e[:-1]) for e in ends]).astype(np.int32)),
                                    pa.array(np.concatenate(ends).astype(np.int32)),
                                    pa.array(np.concatenate(words).astype(np.int32)),
                                    pa.array(np.array(digests, dtype=np.uint64).view(np.int64))],
                                   names=["doc_id", "number", "start", "end", "words", "digest"])

        for i, text in enumerate(batch.column(1)):
            text = text.as_py() or b""
            if not len(cuts := chunk_ends(text)):
                continue
            ends.append(cuts)
            words.append(np.diff(word_starts(text)[cuts], prepend=0))
            owners.append(i)
            start = 0
            for end in cuts.tolist():
                digests.append(xxhash.xxh3_64_intdigest(text[start:end]))
                start = end
            if len(digests) >= ROWS_AT_ONCE:
                yield chunks()
                ends, words, digests, owners = [], [], [], []
        if ends:
            yield chunks()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that occur in more than one document.

    Returns one row per document and part of a passage: ``doc_id``, ``start`` and
    ``end`` in bytes of the UTF-8 text, ``first_doc_id`` (the smallest id of a
    document with the part's chunks) and ``kept`` (whether it is this one).  Parts
    of one passage follow each other and differ in their first document.  Passages
    of 50 words or more are found; up to a chunk at either end may be missing, so that
    words of one or two letters have to be about twice as many.

    Documents without such a passage have no row, nor have null or empty texts or
    rows without an id.  Rows that repeat an id count as one document, so a text
    does not repeat itself.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).dropna()
    chunks = materialize(texts.mapInArrow(
        chunk_batches, with_id(texts, "number int, start int, end int, words int, digest bigint")), "chunk-dedup")
    shared = materialize(chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .filter("first != last").select("digest", "first"), "chunk-dedup")
    found = chunks.join(shared.hint("merge"), "digest").select("doc_id", "number", "start", "end", "words", "first").distinct()
    # Neighbouring chunks differ from their place in the document's list by the same number, and so
    # do neighbours with the same first document from their place among the chunks that share it.
    own = Window.partitionBy("doc_id").orderBy("number", "end")
    alike = Window.partitionBy("doc_id", "run", "first").orderBy("number", "end")
    parts = found.withColumn("run", F.col("number") - F.dense_rank().over(own)) \
        .withColumn("part", F.col("number") - F.dense_rank().over(alike)).groupBy("doc_id", "run", "first", "part") \
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
    run = Window.partitionBy("doc_id", "run")
    return parts.withColumn("length", F.max("end").over(run) - F.min("start").over(run)) \
        .withColumn("words", F.sum("words").over(run)) \
        .filter((F.col("length") >= LEAST_BYTES) | (F.col("words") >= LEAST_WORDS)) \
        .select("doc_id", "start", "end", F.col("first").alias("first_doc_id"), (F.col("doc_id") == F.col("first")).alias("kept"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that all documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
