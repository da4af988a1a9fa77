"""Find benchmark passages in documents.

Texts are normalised to words: runs of digits, letters and non-ASCII
characters, A-Z in lower case.  Every window of 13 consecutive words of a test
item goes into one Aho-Corasick automaton over word numbers; an item of fewer
words is one window.  A document's words run through the automaton once.
Normalising replaces single bytes by single bytes, so that a word's place in
the normalised text is its place in the original.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, with_id

WINDOW_WORDS = 13
#: Words of benchmark text in one automaton; more are dealt over several, which a document passes in turn.
AUTOMATON_WORDS = 250_000
#: ASCII letters and digits and all non-ASCII bytes stay, in lower case; everything else becomes a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

HITS = "array<struct<item:string,first:int,last:int>>"


def normalised_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WindowFinder:
    """The automaton over the windows of (item id, text) pairs."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normalised_words(text)]
            size = min(WINDOW_WORDS, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                windows[tuple(words[i:i + size])].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in windows.items():
            self.automaton.add_word(window, (len(window), sorted(names)))
        self.automaton.make_automaton()
        self.empty = not windows

    def hits(self, words: list[bytes]) -> list[dict]:
        """Every item's window in the words: item, number of its first and last word."""
        if self.empty or not words:
            return []
        number = self.numbers.get
        return [{"item": item, "first": last - size + 1, "last": last}
                for last, (size, items) in self.automaton.iter(tuple([number(w, 0) for w in words]))
                for item in items]


#: The finder of this Python process, kept from task to task, by the id of its broadcast.
_FINDERS: dict[str, WindowFinder] = {}


def finding(items, key: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _FINDERS:
            _FINDERS.clear()
            _FINDERS[key] = WindowFinder(items.value)
        for batch in batches:
            found = [_FINDERS[key].hits(normalised_words(text.as_py())) for text in batch.column(1)]
            before = batch.column(2).to_pylist()
            hits = pa.array([a + b for a, b in zip(before, found)], batch.schema.field(2).type)
            yield pa.record_batch([batch.column(0), batch.column(1), hits], schema=batch.schema)
    return find


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, hits) -> words, hit words, items and passages in the original text."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = []
        for text, hits in zip(batch.column(1), batch.column(2)):
            text = (text.as_py() or b"").translate(WORD_BYTES)
            if not (hits := hits.as_py()):
                rows.append((len(text.split()), 0, [], []))
                continue
            places = [m.span() for m in re.finditer(rb"[^ ]+", text)]
            passages: list[list[int]] = []
            for first, last in sorted({(h["first"], h["last"]) for h in hits}):
                if passages and first <= passages[-1][1] + 1:
                    passages[-1][1] = max(last, passages[-1][1])
                else:
                    passages.append([first, last])
            rows.append((len(places), sum(b - a + 1 for a, b in passages), sorted({h["item"] for h in hits}),
                         [{"start": places[a][0], "end": places[b][1]} for a, b in passages]))
        n_words, n_hit, items, passages = zip(*rows) if rows else ([], [], [], [])
        yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                               pa.array(items, pa.list_(pa.string())), pa.array(passages, span)],
                              names=["doc_id", "n_words", "n_hit", "items", "passages"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``items`` (ids, as sorted strings, whose windows
    occur), ``passages`` (start and end of the hit stretches, in bytes of the
    original UTF-8 text) and ``contaminated`` (hit words are a twentieth or more).

    A null text has no words.  Test items without an id or words match nothing,
    repeated items count once, and an empty benchmark leaves every document clean.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("binary").alias("text")).dropna().distinct()
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (2 * AUTOMATON_WORDS)  # a word takes two bytes at least
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.array().cast(HITS).alias("hits"))
    for part in range(parts):
        own = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        items = spark.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in own.toLocalIterator()])
        texts = texts.mapInArrow(finding(items, f"{spark.sparkContext.applicationId}-{items._jbroadcast.id()}"),
                                 texts.schema)
    found = texts.mapInArrow(summarise, with_id(
        texts, "n_words bigint, n_hit bigint, items array<string>, passages array<struct<start:int,end:int>>"))
    return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of all documents with the benchmark."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "passages")
