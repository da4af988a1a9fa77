"""Count the tokens of texts under a unigram vocabulary, without building them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character.  Dynamic programming keeps, for each place, the best score of a
segmentation up to there and its number of pieces, and nothing else.  Of equal
scores the one whose last piece is longest wins, as in the usual tokenizers,
which try pieces by where they start.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, with_id

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: A character without a piece scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces of a vocabulary file, with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter(dict):
    """Number of pieces of a word; remembers up to ``CACHED_WORDS`` words."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def best(self, word: str) -> int:
        """Pieces of the best segmentation; an unknown character counts as its UTF-8 bytes."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for end, piece in self.automaton.iter(word):
                ends[end].append(piece)  # longest first
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ends):
            best, count = -math.inf, 0
            for length, score in pieces:
                if (total := scores[end + 1 - length] + score) > best:
                    best, count = total, counts[end + 1 - length] + 1
            if (not pieces or pieces[-1][0] > 1) and (total := scores[end] + self.unknown) > best:
                best, count = total, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self.best(SPACE + word)
        if len(word) < 100:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Pieces of a text; each space begins a word, and so does the text."""
        return sum(map(self.__getitem__, text.removeprefix(" ").split(" "))) if text else 0


#: The counter of this Python process, kept from task to task, by its vocabulary's digest.
_COUNTERS: dict[str, PieceCounter] = {}


def count_pieces(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token counts of whole texts under a vocabulary of (piece, score).

    Returns one row (``doc_id``, ``n_pieces``) per input row; null and empty texts
    have none.  Repeated rows and null ids stay as they are; other columns are
    ignored.
    """
    key = hashlib.sha256(repr(pieces).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = PieceCounter(shared.value)
        for batch in batches:
            counts = [_COUNTERS[key].count(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_pieces"])

    return texts.mapInArrow(count, with_id(texts, "n_pieces bigint"))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k vocabulary in the folder ``TOKENIZER_DIR``."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_pieces(read_table(spark, data_dir, "documents"), pieces)
