"""Score texts by the total probability of all their segmentations into subwords.

A word's probability is summed over every way to cut it into pieces of a
published vocabulary, by a forward recursion in log space.  The vocabulary's
own scores start the pieces' probabilities; one round of
expectation-maximisation over the words of the training texts refines them.
Words seen in training are pieces too, as likely as they are frequent there;
the subwords share out what Witten and Bell's rule leaves for other words.
Pieces never span a space, so a text's probability is the product of its
words' and of its end's.

Words are counted over all texts, and each distinct word runs through the
lattice once.  Words that make up a millionth of all tokens, of which there can
be no more than a million, are looked up in a broadcast table; the others, none
of them frequent, are joined by a 64-bit hash.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.piece_counts import SPACE, VOCABULARY, read_pieces
from tickwise.llm.tables import materialize, read_table, with_id
from tickwise.llm.words import WordHashes

END = b""  # no word is empty
FREQUENT = 1_000_000
#: Share of the subwords' probability for characters that no piece has, dealt over their UTF-8 bytes.
UNKNOWN = 1e-6


class PieceLattice:
    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        self.size = len(pieces)
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, (i, len(piece), math.log(probabilities[i])))
        self.automaton.make_automaton()

    def arcs(self, word: bytes) -> list[list[tuple[int, int, float]]]:
        """Pieces (number, length, log probability) that end at each character."""
        text = SPACE + word.decode("utf-8", "replace")
        ends: list[list[tuple[int, int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ends[end].append(piece)
        for char, pieces in zip(text, ends):
            if not pieces or pieces[-1][1] > 1:
                pieces.append((self.size, 1, math.log(UNKNOWN) - len(char.encode()) * math.log(256)))
        return ends

    def forward(self, arcs) -> list[float]:
        """Log probability of all segmentations up to each place."""
        logs = [0.0]
        for end, pieces in enumerate(arcs):
            terms = [logs[end + 1 - length] + p for _, length, p in pieces]
            top = max(terms)
            logs.append(top + math.log(sum([math.exp(t - top) for t in terms])) if len(terms) > 1 else top)
        return logs

    def expect(self, word: bytes, counts: np.ndarray) -> None:
        """Add how often each piece is expected in the word."""
        arcs = self.arcs(word)
        logs = self.forward(arcs)
        share = [0.0] * len(arcs) + [1.0]  # the part of the probability that passes each place
        for end in range(len(arcs) - 1, -1, -1):
            if whole := share[end + 1]:
                for i, length, p in arcs[end]:
                    part = whole * math.exp(logs[end + 1 - length] + p - logs[end + 1])
                    share[end + 1 - length] += part
                    counts[i] += part


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, learn) -> (word, count); words of texts that don't teach count 0."""
    for batch in batches:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for text, learn in zip(batch.column(0), batch.column(1)):
            words = (text.as_py() or b"").lower().split() + [END]
            if learn.as_py():
                counts.update(words)
            else:
                others.update(words)
        counts.update(dict.fromkeys(others, 0))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                              names=["word", "n"])


def refine(words: DataFrame, pieces: list[str], probabilities: np.ndarray) -> np.ndarray:
    """One round of expectation-maximisation; each distinct word counts once, as new words will."""
    shared = words.sparkSession.sparkContext.broadcast((pieces, probabilities))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = PieceLattice(*shared.value), np.zeros(len(pieces) + 1)
        for batch in batches:
            for word in batch.column(0):
                lattice.expect(word.as_py(), counts)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["piece", "n"])

    counts = np.zeros(len(pieces) + 1)
    for row in words.select("word").mapInArrow(expect, "piece bigint, n double").groupBy("piece").sum("n").collect():
        counts[row[0]] = row[1]
    counts = counts[:-1] + 1e-3
    return counts / counts.sum() * (1 - UNKNOWN)


def score_texts(docs: DataFrame, learn: Column, vocabulary: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``learn`` holds, and score all.

    Words are runs of characters other than ASCII white space, A-Z in lower case,
    and every text has an end besides; both are tokens.  Returns one row per input
    row: ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens`` (all tokens there), ``base_score`` (log10 probability
    under word counts plus one) and ``score`` (log10 probability of the text).

    A null text is empty: it has an end only.  Without training texts, the subwords
    alone score.  Repeated rows count and are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    words = materialize(texts.select("text", "learn").mapInArrow(count_words, "word binary, n bigint")
                        .groupBy("word").agg(F.sum("n").alias("n")), "lattice")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    scored = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = [piece for piece, _ in scored]
    # The scores fall by one from piece to piece, and frequencies about as one over the place.
    start = 1 / (1 - np.array([score for _, score in scored]))
    probabilities = refine(words.filter("n > 0 and word != x''"), pieces, start / start.sum())
    shared = spark.sparkContext.broadcast((pieces, probabilities))
    new = kinds / (total + kinds) if total else 1.0

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, hashes = PieceLattice(*shared.value), WordHashes()
        for batch in batches:
            found, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            subwords = np.array([lattice.forward(lattice.arcs(w))[-1] if w else -math.inf for w in found])
            seen = np.log(np.maximum(counts, 1e-300) * ((1 - new) / max(total, 1)) + 1e-320)
            score = np.logaddexp(np.where(counts > 0, seen, -np.inf), math.log(new) + subwords)
            # An end that no training text has shown is taken as certain.
            score = np.where(np.isneginf(score), 0.0, score) / math.log(10)
            yield pa.record_batch([batch.column(0), pa.array(hashes.of(found).view(np.int64)), batch.column(1),
                                   pa.array(score)], names=["word", "key", "n", "score"])

    weighed = materialize(words.mapInArrow(weigh, "word binary, key bigint, n bigint, score double"), "lattice")
    base = F.log10((F.col("n") + 1) / F.lit(float(total + kinds + 1)))
    weighed = weighed.select("word", "key", (F.col("n") > 0).cast("int").alias("known"), base.alias("base"), "score",
                             "n")
    frequent = F.col("n") * FREQUENT >= max(total, 1)
    top = weighed.filter(frequent).drop("n", "key").toArrow()
    table = spark.sparkContext.broadcast((
        top.column("word").to_pylist(), np.stack([top.column(c).to_numpy() for c in ("known", "base", "score")])))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {word: i for i, word in enumerate(table.value[0])}
        values, hashes = table.value[1], WordHashes()
        for batch in batches:
            sizes, sums, keys, times = [], [], [], []
            for text in batch.column(1):
                found = (text.as_py() or b"").lower().split() + [END]
                at = np.array([places.get(w, -1) for w in found])
                rare = np.flatnonzero(at < 0)
                key, n = np.unique(hashes.of([found[i] for i in rare]).view(np.int64), return_counts=True)
                sizes.append(len(found))
                sums.append(values[:, at[at >= 0]].sum(axis=1))
                keys.append(key)
                times.append(n.astype(np.int32))
            known, base, score = np.array(sums).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(known),
                                   pa.array(base), pa.array(score), pa.array(keys, pa.list_(pa.int64())),
                                   pa.array(times, pa.list_(pa.int32()))],
                                  names=["doc_id", "learn", "n_tokens", "known", "base", "score", "keys", "times"])

    partial = materialize(texts.mapInArrow(look_up, with_id(
        texts, "learn boolean, n_tokens bigint, known double, base double, score double, keys array<bigint>, "
               "times array<int>")).withColumn("row", F.monotonically_increasing_id()), "lattice")
    rare = partial.select("row", F.explode(F.arrays_zip("keys", "times")).alias("own")) \
        .select("row", F.col("own.keys").alias("key"), F.col("own.times").alias("times"))
    others = weighed.filter(~frequent).select("key", "known", "base", "score")
    sums = rare.join(others.hint("merge"), "key").groupBy("row").agg(
        *(F.sum(F.col(c) * F.col("times")).alias(f"rare_{c}") for c in ("known", "base", "score")))
    both = lambda c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))
    return partial.drop("keys", "times").join(sums, "row", "left").select(
        "doc_id", "learn", "n_tokens", both("known").cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), both("base").alias("base_score"),
        both("score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of all documents, learnt from six sevenths of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_table(spark, data_dir, "documents"), learn).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
