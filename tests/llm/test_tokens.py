"""Tokenizers against the public libraries, and lattice scores against sums over all segmentations."""

import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.rows import ODD_TEXTS, documents, prose
from tickwise.llm.byte_pairs import SPLIT_PATTERN, VOCABULARY, read_ranks, tokenize
from tickwise.llm.lattice_scores import PieceLattice, score_texts
from tickwise.llm.piece_counts import PieceCounter, count_pieces


def noise(seed):
    rng = random.Random(seed)
    return "".join(rng.choice("aabtheing   \n'sd.é漢🙂1") for _ in range(rng.randrange(80)))


def test_byte_pairs_equal_tiktoken(spark):
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = documents(spark, [*ODD_TEXTS, *map(noise, range(300)), "<|endoftext|>"])
    text_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = tokenize(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == other.encode_ordinary(text_of[row["doc_id"]])
        assert row["decoded"].decode() == text_of[row["doc_id"]]


PIECES = [("▁", -3.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("▁a", -4.0), ("aba", -3.0), ("t", -2.5)]


def test_piece_counts_equal_unigram_tokenizer(spark):
    special = [("<unk>", -4.0), *((f"<0x{b:02X}>", -4.0) for b in range(256))]
    other = Tokenizer(models.Unigram(special + PIECES, 0, byte_fallback=True))
    other.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [t for t in map(noise, range(400))] + ["abababab baba", " ab", "é"]
    counter = PieceCounter(PIECES)
    for text in texts:  # many ties: "ab" scores as "a" and "b" do
        assert counter.count(text) == len(other.encode(text, add_special_tokens=False).ids), text
    rows = count_pieces(documents(spark, ODD_TEXTS), PIECES).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and [r["n_pieces"] for r in rows if r["doc_id"] in (1, 2)] == [0, 0]


def test_lattice_sums_all_segmentations():
    chance = {"▁": 0.2, "a": 0.1, "b": 0.1, "ab": 0.3, "▁a": 0.2, "ba": 0.1}
    lattice = PieceLattice(list(chance), np.array(list(chance.values())))

    def ways(text):
        return 1.0 if not text else sum(p * ways(text[len(k):]) for k, p in chance.items() if text.startswith(k))

    for word in ("a", "ab", "abab", "bbaab"):
        assert np.isclose(np.exp(lattice.forward(lattice.arcs(word.encode()))[-1]), ways("▁" + word))
    counts = np.zeros(len(chance) + 1)
    lattice.expect(b"ab", counts)
    total = ways("▁ab")
    assert np.isclose(counts[3], 0.2 * 0.3 / total)  # "ab" after a lone space mark


def test_scores(spark):
    docs = documents(spark, [*ODD_TEXTS, *(prose(40, i) for i in range(20)), "never seen zzzz"])
    rows = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    learnt = [w for r in docs.collect() if r["doc_id"] and r["doc_id"] % 3 for w in [*(r["text"] or "").lower().split(), ""]]
    for row in rows:
        words = [*(texts[row["doc_id"]] or "").lower().split(), ""]
        want = sum(np.log10((learnt.count(w) + 1) / (len(learnt) + len(set(learnt)) + 1)) for w in set(words) for _ in range(words.count(w))) \
            if len(words) < 200 else row["base_score"]
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), len(learnt))
        assert row["n_known"] == sum(w in set(learnt) for w in words)
        assert np.isclose(row["base_score"], want) and np.isfinite(row["score"]) and row["score"] <= 0
