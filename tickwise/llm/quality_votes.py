"""Document quality by weak supervision.

Rules look at counts of a text and each votes "good" or "bad", or abstains.
Expectation-maximisation finds, without labels, how often each rule is right
about good and about bad documents, and the posterior probability that a
document is good replaces a filter that all rules must pass.

Documents with equal votes share one posterior, so the estimate runs on the
counts of vote patterns: at most 3 to the number of rules, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import materialize, read_table, with_id
from tickwise.llm.words import MULTIPLIER, WordHashes

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES_AND_CONTINUATION = b"\t\n\x0b\x0c\r " + bytes(range(0x80, 0xC0))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_capitals", "n_marks", "n_digits"]

GOOD, BAD, ABSTAIN = 1, -1, 0


def repeated_words(codes: np.ndarray) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that occur twice or more, the first included."""
    n = len(codes) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(REPEAT_WINDOW):
        windows = windows * np.uint64(MULTIPLIER) + codes[i:n + i]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    return int(np.minimum(np.diff(starts, append=starts[-1] + REPEAT_WINDOW), REPEAT_WINDOW).sum())


def count_text(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; a word is a run of characters other than ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text.translate(None, SPACES_AND_CONTINUATION)), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(hashes.of(words)), len(lines), len(set(words)),
            without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without(b"!?"), without(b"0123456789"))


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows = np.array([count_text(text.as_py() or b"", hashes) for text in batch.column(1)],
                        dtype=np.int64).reshape(-1, len(COUNTS))
        yield pa.record_batch([batch.column(0), *(pa.array(c) for c in rows.T)], names=["doc_id", *COUNTS])


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def vote(value: Column, good: tuple[float, float], bad_below: float, bad_above: float) -> Column:
    """Good within the range ``good``, bad beyond the outer bounds, else abstain."""
    return F.when(value.between(*good), GOOD).when((value < bad_below) | (value > bad_above), BAD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """Votes by rule name, over the columns ``COUNTS``."""
    none = float("-inf")
    return {
        "length": vote(F.col("n_words"), (50, 100_000), 20, 1_000_000),
        "word_length": vote(share("word_chars", "n_words"), (3, 10), 2, 15),
        "symbols": vote(share("n_symbols", "n_words"), (0, 0.02), none, 0.1),
        "marks": vote(share("n_marks", "n_words"), (0, 0.05), none, 0.2),
        "capitals": vote(share("n_capitals", "word_chars"), (0, 0.1), none, 0.3),
        # One rule for both kinds of repetition: rules are taken to err independently.
        "repetition": vote(F.greatest(share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")),
                           (0, 0.1), none, 0.3),
        # The share of distinct words falls with length; their number grows about as the root does.
        "variety": vote(F.col("n_distinct_words") / F.sqrt(F.greatest("n_words", F.lit(1))), (4, 1e6), 2.5, 1e9),
        "digits": vote(share("n_digits", "word_chars"), (0, 0.1), none, 0.3),
    }


def good_probability(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of "good" for each vote pattern.

    ``votes`` has a row for each pattern and a column for each rule, ``counts``
    the number of documents.  Most junk breaks a single rule, so the estimate
    starts from doubt about documents with any "bad" vote, not from the
    majority, and holds rules to be right about 99 in 100 good documents, with the
    weight of a twentieth of all documents.  A rule that never votes, or a class
    without documents, thereby stays defined.
    """
    good, bad = votes == GOOD, votes == BAD
    posterior = 0.999 * 0.1 ** bad.sum(axis=1)
    trust = 2 + 0.05 * counts.sum()
    for _ in range(rounds):
        weights = np.stack([counts * posterior, counts * (1 - posterior)])
        said_good, said_bad = weights @ good, weights @ bad
        said_good, said_bad = said_good + [[0.99 * trust], [1]], said_bad + [[0.01 * trust], [1]]
        rate = said_good / (said_good + said_bad)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.log(rate) @ good.T + np.log(1 - rate) @ bad.T
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(posterior - before).max(initial=0) < 1e-9:
            break
    return posterior


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Counts, votes and posterior quality of each document.

    Returns one row per input row: ``doc_id``, the ``COUNTS``, ``votes`` (rule
    name to 1, -1 or 0), ``quality`` (posterior probability), ``base_failed``
    (under 20 words, or over 30 % of them in repeated windows) and ``kept``
    (not failed, and a quality of ``least`` or more).  A null text counts as
    empty and so fails.  Null or repeated ids stay as they are; other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = with_id(texts, ", ".join(f"{name} bigint" for name in COUNTS))
    named = rules()
    counted = materialize(texts.mapInArrow(count_batches, schema).withColumn("votes", F.array(*named.values())),
                          "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Documents that fail outright need no estimate, and would drown the subtler kinds of junk in it.
    patterns = counted.groupBy("votes").agg(F.count_if(~failed).alias("documents")).collect()
    quality = good_probability(np.array([p["votes"] for p in patterns]).reshape(-1, len(named)),
                               np.array([p["documents"] for p in patterns], dtype=float))
    judged = spark.createDataFrame([(p["votes"], float(q)) for p, q in zip(patterns, quality)],
                                   "votes array<int>, quality double")
    return counted.join(F.broadcast(judged), "votes").select(
        "doc_id", *COUNTS, F.map_from_arrays(F.array(*map(F.lit, named)), "votes").alias("votes"), "quality",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= least)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
