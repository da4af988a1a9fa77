"""Byte-level BPE encoding and decoding.

A text is split by a pattern and every part is encoded on its own.  An
Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1
characters) lists all tokens that occur in the part.  Encoding then takes the
longest token that may follow the one before it, and steps back where none
may.  Two tokens may follow each other exactly if merging their joined bytes
by rank gives these two tokens again.  A position from which no token goes on
is never entered twice, so the time is linear in the length of the part.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, with_id

#: Splits texts as the published vocabulary file asks for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
CACHED_PARTS = 400_000
CACHED_PAIRS = 2_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, in order of rank (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [base64.b64decode(token) for token, _ in pairs]
    if [int(rank) for _, rank in pairs] != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return tokens


class BytePairEncoder(dict):
    """Encoder and decoder; as a dictionary, it remembers the ids of parts as packed bytes."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.follows: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def merge(self, text: bytes) -> list[bytes]:
        """Merge neighbours by lowest rank, leftmost first; for short texts only."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) >= CACHED_PAIRS:
                self.follows.clear()
            pair = [self.tokens[left], self.tokens[right]]
            known = self.follows[left, right] = self.merge(pair[0] + pair[1]) == pair
        return known

    def encode_part(self, part: bytes) -> list[int]:
        if part in self.ranks:
            return [self.ranks[part]]
        starts: list[list[int]] = [[] for _ in part]
        for end, rank in self.automaton.iter(part.decode("latin-1")):
            starts[end + 1 - len(self.tokens[rank])].append(rank)
        out: list[int] = []
        dead, at = bytearray(len(part) + 1), 0
        while at < len(part):
            while starts[at]:
                rank = starts[at].pop()  # the longest that is left
                if not dead[at + len(self.tokens[rank])] and (not out or self.may_follow(out[-1], rank)):
                    out.append(rank)
                    at += len(self.tokens[rank])
                    break
            else:
                if not out:
                    raise ValueError("the vocabulary lacks a byte of the text")
                dead[at] = 1
                at -= len(self.tokens[out.pop()])
        return out

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.clear()
        ids = np.array(self.encode_part(part.encode()), dtype="<u4").tobytes()
        if len(part) < 100:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


#: The encoder of this Python process, kept from task to task, by its vocabulary's digest.
_ENCODERS: dict[str, BytePairEncoder] = {}


def process_encoder(key: str, tokens) -> BytePairEncoder:
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BytePairEncoder(tokens.value)
    return _ENCODERS[key]


def tokenize(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    ``vocabulary`` is the path of a rank file, by default the 50k file in the
    folder that ``TOKENIZER_DIR`` names; it is read once, on the driver.
    Returns one row per input row: ``doc_id``, ``ids`` (token ids as little-endian
    unsigned 32-bit integers, the usual form of token files) and ``decoded`` (the
    bytes that the ids stand for).  A null or empty text has no ids.
    Repeated rows and null ids stay as they are; other columns are ignored.
    """
    tokens = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    key = hashlib.sha256(b"\n".join(map(base64.b64encode, tokens))).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(key, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [encoder.encode(text.as_py() or "") for text in rows.column(1)]
                yield pa.record_batch([rows.column(0), pa.array(ids, pa.binary()),
                                       pa.array(map(encoder.decode, ids), pa.binary())],
                                      names=["doc_id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, with_id(texts, "ids binary, decoded binary"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    return tokenize(read_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
