"""Quality votes, shards and benchmark overlap against plain Python."""

import re
from collections import Counter

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tickwise.llm.decontaminate import benchmark_overlap
from tickwise.llm.quality_votes import good_probability, judge_quality
from tickwise.llm.sharding import assign_shards, smallest_capacity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(spark):
    texts = [*ODD_TEXTS, prose(30, 3) + "\n" + prose(30, 3) + "\n\n" + prose(9, 4), "one | two ## three"]
    docs = documents(spark, texts)
    got = judge_quality(docs).collect()
    assert len(got) == docs.count()
    text_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in got:
        text = text_of[row["doc_id"]]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_votes_find_the_bad_class():
    votes = np.array([[1, 1, 1], [1, 1, -1], [1, 0, -1]])
    quality = good_probability(votes, np.array([900.0, 80.0, 20.0]))
    assert quality[0] > 0.9 and quality[1] < 0.5 and quality[2] < 0.5


def test_smallest_capacity_is_minimal():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.integers(0, 30, size=12).tolist()
        shards = int(rng.integers(1, 6))

        def fits(capacity):
            runs, filled = 1, 0
            for size in sizes:
                if filled + size > capacity:
                    runs, filled = runs + 1, 0
                filled += size
            return runs <= shards and max(sizes) <= capacity

        capacity, ends = smallest_capacity(sizes, shards)
        assert fits(capacity) and not fits(capacity - 1)
        runs = [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]
        assert len(runs) <= shards and max(runs, default=0) <= capacity and sum(runs) == sum(sizes)


def test_shards(spark):
    docs = documents(spark, [*ODD_TEXTS, *(prose(50, i) for i in range(200))])
    rows = assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))
    shard_of = {}
    for row in rows:
        assert shard_of.setdefault((row["size"], row["text_crc32"]), row["shard"]) == row["shard"]
    assert assign_shards(docs.limit(0)).collect() == []


def test_a_hot_text_leaves_even_shards(spark):
    docs = spark.createDataFrame([(i, prose(50, 7 if i % 3 == 0 else i)) for i in range(3000)], "doc_id bigint, text string")
    sizes = [r["size"] for r in assign_shards(docs, 10).groupBy("shard").agg({"size": "sum"})
             .withColumnRenamed("sum(size)", "size").orderBy("size").collect()]
    assert len(sizes) == 10 and sizes[-2] < 1.05 * sizes[0]


def test_benchmark_overlap(spark):
    item = prose(20, 7)
    tests = spark.createDataFrame([(1, item), (1, item), (2, "Short one!"), (3, None), (None, "a"), (4, "...")],
                                  "item_id bigint, text string")
    inside = "Say: " + item.upper().replace(" ", ", ", 3) + " - end"
    docs = documents(spark, [*ODD_TEXTS, inside, prose(300, 8) + " short, ONE", item[:40]])
    rows = {r["text"]: r for r in docs.select("doc_id", "text").distinct().join(benchmark_overlap(docs, tests), "doc_id").collect()}
    hit = rows[inside]
    assert (hit["n_words"], hit["n_hit"], hit["items"], hit["contaminated"]) == (22, 20, ["1"], True)
    (start, end), = hit["passages"]
    assert inside.encode()[start:end].decode() == inside[5:-6]
    short = rows[prose(300, 8) + " short, ONE"]
    assert (short["n_hit"], short["items"], short["contaminated"]) == (2, ["2"], False)
    assert rows[item[:40]]["n_hit"] == 0
    assert benchmark_overlap(docs, tests.limit(0)).filter("n_hit > 0").count() == 0
