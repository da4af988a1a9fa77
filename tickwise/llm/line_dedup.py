"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are sets of 8-character shingles.  One hash per shingle, dealt over 40
bins, gives the smallest value of each bin: a MinHash signature.  Its 10 bands
of 4 values find over 99 in 100 pairs at the threshold.  Each band's list
elects a line for the others to be compared with.  Where that does not join the
whole list, as with lines made from one template, all its lines are compared
with each other.  Exact Jaccard similarity on the lines' own text confirms a
pair, distributed union-find joins pairs into components, and each component
keeps the first of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import block_links, connected_components, elected_pairs, unsettled_groups
from tickwise.llm.tables import free_name, materialize, read_table, with_id
from tickwise.llm.words import MULTIPLIER, mix

SHINGLE = 8
BANDS, BAND_ROWS = 10, 4
SIMILAR = 80
LINES_AT_ONCE = 2000
#: Hashes of so many lines, or characters, fit the processor's cache.
LINES_HASHED, CHARS_HASHED = 256, 100_000
#: Columns of fixed width, which Spark can group without sorting.
BAND_COLUMNS = [f"band{i}" for i in range(BANDS)]
BLOCK = 2048


def shingle_hashes(text: str) -> np.ndarray:
    """Hash of the characters from each place on; the last ``SHINGLE - 1`` places have none."""
    h = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    power, width = MULTIPLIER, 1
    while width < SHINGLE:
        h = h[:-width] * np.uint64(power) + h[width:]
        power, width = power * power % 2**64, 2 * width
    return mix(h)


def spans(lines: list[str]) -> list[slice]:
    """Runs of lines to hash at once; a longer line than fits is in one with few others."""
    sizes = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
    run = np.cumsum(sizes) // CHARS_HASHED + np.arange(len(lines)) // LINES_HASHED
    ends = [*(np.flatnonzero(np.diff(run)) + 1).tolist(), len(lines)]
    return [slice(a, b) for a, b in zip([0, *ends], ends) if a < b]


def band_hashes(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` values for each line of ``SHINGLE`` characters or more."""
    bins = BANDS * BAND_ROWS
    sizes = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(lines)), sizes - SHINGLE + 1)
    places = np.arange(len(owner)) + owner * (SHINGLE - 1)
    h = shingle_hashes("".join(lines))[places]
    none = np.uint32(0xFFFFFFFF)
    least = np.full(len(lines) * bins, none, dtype=np.uint32)
    high = (h >> np.uint64(40)).astype(np.uint32)
    np.minimum.at(least, owner * bins + (high - high // np.uint32(bins) * np.uint32(bins)), h.astype(np.uint32))
    least = least.reshape(-1, bins)
    # A bin without shingles borrows from the next that has some.
    filled, steps = least.copy(), 0
    while (empty := filled == none).any() and steps < bins:
        steps += 1
        filled[empty] = np.roll(least, -steps, axis=1)[empty]
    out = np.zeros((len(lines), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        out = out * np.uint64(MULTIPLIER) + filled[:, i::BAND_ROWS]
    return (mix(out) >> np.uint64(20)).view(np.int64)  # 44 bits: chance matches are rare, and are checked


def comparable_lines(text: str | None) -> Iterator[tuple[int, str]]:
    """(number, trimmed line) of the lines that aren't blank."""
    for number, line in enumerate((text or "").split("\n")):
        if line := line.strip():
            yield number, line


def digest(line: str) -> bytes:
    return xxhash.xxh3_128_digest(line.encode("utf-8", "replace"))


def sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text key, text) -> a row for each comparable line, with its digest, its digest's ends as numbers, and bands."""
    for batch in batches:
        rows: list[tuple] = []

        def signed() -> pa.RecordBatch:
            ids, keys, numbers, lines = zip(*rows)
            short = np.array([len(line) < SHINGLE for line in lines])  # these have no bands, only equals
            bands = np.zeros((len(lines), BANDS), dtype=np.int64)
            long = [line for line in lines if len(line) >= SHINGLE]
            if long:
                bands[~short] = np.concatenate([band_hashes(long[span]) for span in spans(long)])
            digests = [digest(line) for line in lines]
            halves = np.frombuffer(b"".join(digests), dtype=">u8").astype(np.uint64).reshape(-1, 2)
            return pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(keys, pa.int64()),
                                    pa.array(numbers, pa.int32()), pa.array(digests, pa.binary()),
                                    pa.array((halves[:, 0] >> np.uint64(16)).view(np.int64)), pa.array(halves[:, 1].view(np.int64)),
                                    *(pa.array(column, mask=short) for column in bands.T)],
                                   names=["doc_id", "text_key", "line", "digest", "class", "tail", *BAND_COLUMNS])

        for own, key, text in zip(*(batch.column(i) for i in range(3))):
            own, key = own.as_py(), key.as_py()
            for number, line in comparable_lines(text.as_py()):
                rows.append((own, key, number, line))
                if len(rows) == LINES_AT_ONCE:
                    yield signed()
                    rows = []
        if rows:
            yield signed()


def pick_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, digests) -> (digest, line) for the text's lines with those digests."""
    for batch in batches:
        found = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            wanted = set(wanted.as_py())
            found += {d: line for _, line in comparable_lines(text.as_py()) if (d := digest(line)) in wanted}.items()
        digests, lines = zip(*found) if found else ([], [])
        yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(lines, pa.string())], names=["digest", "body"])


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(values[1:] != values[:-1], True)] if len(values) else values


def line_set(line: str) -> np.ndarray:
    return distinct_sorted(shingle_hashes(line))


def numbered_shingles(lines: list[str]) -> np.ndarray:
    """Distinct (line, shingle) of up to 256 lines: the line's number in 8 bits, then 56 bits of the hash."""
    sizes = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines)) - SHINGLE + 1
    owner = np.repeat(np.arange(len(lines)), sizes)
    h = shingle_hashes("".join(lines))[np.arange(len(owner)) + owner * (SHINGLE - 1)]
    return distinct_sorted(owner.astype(np.uint64) << np.uint64(56) | h >> np.uint64(8))


@lru_cache(maxsize=8)  # pairs with the same elected line follow each other, and lines may be long
def shingles(line: str) -> frozenset[str]:
    return frozenset(line[i:i + SHINGLE] for i in range(len(line) - SHINGLE + 1))


def alike(line: str, other: str) -> bool:
    """Whether the exact similarity of two lines is at the threshold or above."""
    b = shingles(other)
    # At the threshold, a line has most of the other's shingles and few that the other lacks.
    if 100 * (len(line) - SHINGLE + 1) < SIMILAR * len(b):
        return False
    some = {line[i:i + SHINGLE] for i in range(0, len(line) - SHINGLE + 1, 3)}
    if SIMILAR * len(some - b) > (100 - SIMILAR) * len(b):
        return False
    a = shingles(line)
    common = len(a & b)
    return 100 * common >= SIMILAR * (len(a) + len(b) - common)


def alike_pairs(lines: list[str], others: list[str]) -> np.ndarray:
    """``alike`` for each of up to 256 pairs, by hashes; where chance could decide, by the text."""
    a, b = numbered_shingles(lines), numbered_shingles(others)
    both = np.sort(np.concatenate([a, b]))
    count = lambda found: np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=len(lines))
    common = count(both[1:][both[1:] == both[:-1]])
    above = 100 * common - SIMILAR * (count(both) - common)
    near = above >= 0
    # Two shingles with one hash move this by 100 + SIMILAR at most.
    for i in np.flatnonzero(np.abs(above) <= 100 + SIMILAR).tolist():
        near[i] = alike(lines[i], others[i])
    return near


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, root, line, other line) -> the pairs whose shingle sets are similar enough."""
    for batch in batches:
        lines, others = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for span in spans([max(pair, key=len) for pair in zip(lines, others)]):
            near = alike_pairs(lines[span], others[span])
            yield batch.select([0, 1]).slice(span.start, len(near)).filter(pa.array(near))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``text_key``, ``lines``): numbers of the lines to remove from a document, from 0.

    Of each component of similar lines, the one with the smallest id and line
    number stays.  Documents that lose nothing, or have no id or text, are absent.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                        F.col(text_col).cast("string").alias("text")).dropna()
    lines = materialize(texts.mapInArrow(
        sign_lines, with_id(texts, "text_key bigint, line int, digest binary, class bigint, tail bigint, "
                            + ", ".join(f"{band} bigint" for band in BAND_COLUMNS))), "line-dedup")
    short = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("bigint").alias("class")
    # Stated here, the filter is the same wherever the lines are read, and Spark deals them out once.
    distinct = lines.filter(F.col("class").isNotNull() & F.col(BAND_COLUMNS[0]).isNotNull()).groupBy("class", "tail") \
        .agg(*[F.first(band).alias(band) for band in BAND_COLUMNS])
    pairs = materialize(elected_pairs(distinct.select("class", F.explode(F.array(*BAND_COLUMNS)).alias("value"))), "line-dedup")

    compared = pairs.select("class").union(pairs.select("elected")).distinct()
    places = lines.select("digest", "doc_id", "text_key").groupBy("digest") \
        .agg(F.min(F.struct("doc_id", "text_key")).alias("place")).select(short, "digest", "place.*") \
        .join(compared, "class").groupBy("doc_id", "text_key").agg(F.collect_list("digest").alias("digests"))
    # Places grow with the documents, so they are never broadcast, however few they are.
    bodies = materialize(texts.join(places.hint("merge"), ["doc_id", "text_key"]).select("text", "digests")
                         .mapInArrow(pick_lines, "digest binary, body string"), "line-dedup")
    one = bodies.select(short, F.col("digest").alias("node"), "body")
    other = bodies.select(short.alias("elected"), F.col("digest").alias("root"), F.col("body").alias("other"))
    links = pairs.join(one, "class").join(other, "elected").select("node", "root", "body", "other") \
        .mapInArrow(confirm, "node binary, root binary")
    joined = connected_components(links)

    named = [F.conv(F.hex(F.substring(c, 1, 6)), 16, 10).cast("bigint") for c in ("node", "root")]
    rest = materialize(unsettled_groups(pairs, joined.select(*named), BLOCK), "line-dedup")
    groups = rest.select("near", "block").distinct().count()
    more = block_links(rest.join(one, "class"), groups, SIMILAR, line_set)
    joined = connected_components(joined.union(more)).withColumnRenamed("node", "digest")

    place = F.struct("doc_id", "text_key", "line")
    labelled = materialize(lines.select("digest", "doc_id", "text_key", "line").join(joined, "digest", "left")
                           .select(F.coalesce("root", "digest").alias("root"), place.alias("place")), "line-dedup")
    first = materialize(labelled.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                        .filter("first != last").select("root", "first"), "line-dedup")
    return labelled.join(first, "root").filter("place != first").select("place.*") \
        .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, without repeated lines in their text.

    A line repeats if 80 % of its 8-character shingles are those of a line that
    comes earlier by id and line number, over any chain of such lines.  Lines of
    under 8 characters repeat if they are equal.  Blank lines stay.  Rows stay even
    if all their lines go.  A null text stays null; a row without an id stays as it
    is.  Rows that repeat both id and text are treated alike.
    """
    gone = repeated_lines(docs, id_col, text_col)
    place, lines = free_name(docs), free_name(docs) + "lines"
    gone = gone.select(F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).alias(place), F.col("lines").alias(lines))
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1), lambda _, i: ~F.array_contains(lines, i)), "\n")
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("key"))
    return docs.withColumn(place, own).join(gone.hint("merge"), place, "left") \
        .withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(kept)).drop(place, lines)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat in the corpus."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
