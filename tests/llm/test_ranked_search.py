"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from tickwise.llm import ranked_search
from tickwise.llm.ranked_search import best_places, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain(docs, queries, k):
    own = [(doc, Counter(terms(text))) for doc, text in docs]
    texts, total = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    spread = Counter(t for _, c in own for t in c)
    out = []
    for query, text in queries:
        ranked = []
        for doc, counts in own:
            m = 100 - 75 + 75 * sum(counts.values()) * texts // total
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * spread[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            if score > 0:
                ranked.append((-score, doc is not None, doc or 0, doc))
        out += [(query, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words,wanted", [(2_000_000, 1_000_000), (3000, 1_000_000), (3000, 0)])
def test_equals_scoring_every_document(spark, monkeypatch, shard_words, wanted):
    monkeypatch.setattr(ranked_search, "WANTED_TERMS", wanted)
    texts = [*ODD_TEXTS, *(prose(5 + i % 90, i % 500) for i in range(1500)), "THE the The", "the-quick_onion", "zürich Zürich"]
    docs = documents(spark, texts).withColumnRenamed("kept", "shard").repartition(3)
    asked = [(1, "The quick onion17 stirs; a calm river3 and bread5 bread5"), (2, prose(40, 3)), (3, "zürich"), (4, None),
             (5, "... !"), (6, "unheard of"), (7, prose(60, 1))]
    queries = spark.createDataFrame(asked + asked[:2] + [(None, "the")], "item_id int, text string")
    got = [(r["query"], r["rank"], r["doc_id"], r["score"]) for r in search(docs, queries, 10, shard_words=shard_words).collect()]
    want = plain([(r["doc_id"], r["text"]) for r in docs.collect()], asked, 10)
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_blocks_stay_packed():
    rng = np.random.default_rng(5)
    shard = ranked_search.Shard(None)
    for i in range(20_000):
        rare = b" rare" * 5 if i in (40, 41, 42) else b""
        shard.add(pa.scalar(i), b" ".join([b"common"] * int(rng.integers(0, 3)) + [b"filler"] * 20) + rare)
    _, lists = shard.lists(20_000, 420_000, pa.int64())
    postings = {term: ranked_search.Postings(top, blocks) for term, _, top, blocks in lists}
    places, scores = best_places([(9000, postings[b"rare"]), (1, postings[b"common"])], 20_000, 3)
    assert sorted(places.tolist()) == [40, 41, 42] and (np.diff(scores) <= 0).all()
    assert len(postings[b"common"].unpacked) < 20 < len(postings[b"common"].blocks)


def test_empty_tables(spark):
    docs, queries = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.limit(0), queries).collect() == search(docs, queries.limit(0)).collect() == []
