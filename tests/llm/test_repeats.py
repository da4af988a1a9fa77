"""Repeated lines and passages, and toxicity."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from tickwise.llm.chunk_dedup import repeated_passages
from tickwise.llm.line_dedup import alike, alike_pairs, drop_repeated_lines, spans
from tickwise.llm.tables import SHUFFLE_CLEANUP, materialize
from tickwise.llm.toxicity import fit_toxicity, score_toxicity, train


def test_repeated_lines_go(spark):
    line = prose(40, 11)
    near = line.replace(line.split()[20], "changed")
    texts = [*ODD_TEXTS[:7], f"{line}\nshort\n\n{prose(30, 12)}", f"{prose(30, 13)}\n{near}\nshort\n", f"  {line}  "]
    docs = documents(spark, texts).withColumnsRenamed({"kept": "_place"}).withColumn("_lines", F.lit(1)) \
        .withColumn("source url", F.lit(2))
    rows = drop_repeated_lines(docs).collect()
    assert len(rows) == docs.count() and list(rows[0].asDict()) == docs.columns and all(r["_place"] == "x" for r in rows)
    got = {r["doc_id"]: r["text"] for r in rows}
    assert [got[i + 1] for i in range(8)] == texts[:8]
    assert got[9] == f"{prose(30, 13)}\n" and got[10] == ""
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_lines_equal_all_pairs(spark):
    # Lines of 1 to 60 characters, some of them changed a little, against comparing every pair.
    rng = np.random.default_rng(8)
    lines = ["".join(rng.choice(list("abcde f"), int(n))) for n in rng.integers(1, 60, 150)]
    lines += [line[:-1] + "x" for line in lines[::3]] + [line[:9] + "y" + line[10:] for line in lines[::4]] + lines[::5]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i::20]) for i in range(20)]
    own = [(doc, n, line.strip()) for doc, text in enumerate(texts, 1) for n, line in enumerate(text.split("\n")) if line.strip()]
    sets = [{line[i:i + 8] for i in range(len(line) - 7)} or {line} for _, _, line in own]
    group = list(range(len(own)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {own[i][:2] for i, g in enumerate(group) if g != i}
    want = {doc: "\n".join(line for n, line in enumerate(text.split("\n")) if (doc, n) not in gone) for doc, text in enumerate(texts, 1)}
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id int, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == want


def test_passages_of_very_short_words(spark):
    letters = " ".join(np.random.default_rng(6).choice(list("abcdefghijklmnopqrstuvwxyz"), 80))
    texts = [f"{prose(40, 1)} {letters} {prose(40, 2)}", f"{prose(40, 3)} {letters} {prose(40, 4)}", "last"]
    assert {r["doc_id"] for r in repeated_passages(documents(spark, texts)).collect()} == {1, 2}


def test_near_copies_among_lines_of_one_template(spark):
    # Two lines of the template are 78 % similar, and 84 % if their codes begin alike.
    template = "This item is listed in the public register of the old harbour town, as it was sent in by the member nr. "
    code = lambda seed, n: "".join(map(chr, np.random.default_rng(seed).integers(0x4E00, 0x9000, n)))
    first = [template + code(i, 4) + code(10_000 + i, 10) for i in range(1000)]
    near = [template + code(i, 4) + code(20_000 + i, 10) for i in range(0, 1000, 25)]
    rows = drop_repeated_lines(documents(spark, ["\n".join(first), "\n".join(near), "last"])).collect()
    got = {r["doc_id"]: r["text"] for r in rows}
    assert got[1] == "\n".join(first) and got[2] == ""


def test_passages_survive_insertions(spark):
    found = 0
    for seed in range(3):
        passage = prose(51, 100 + seed)
        texts = [prose(80, 200 + seed) + " " + passage + " " + prose(70, 300 + seed), prose(33, 400 + seed),
                 "new start " + passage + " " + prose(20, 500 + seed)]
        rows = repeated_passages(documents(spark, [*ODD_TEXTS[:4], *texts, "last"])).collect()
        assert {r["doc_id"] for r in rows} <= {5, 7}
        found += {r["doc_id"] for r in rows} == {5, 7}
        for row in rows:
            assert texts[row["doc_id"] - 5].encode()[row["start"]:row["end"]].decode() in passage
            assert row["first_doc_id"] == 5 and row["kept"] == (row["doc_id"] == 5)
    assert found == 3


def test_every_shared_part_is_kept_once(spark):
    quote, more = prose(60, 21), prose(60, 22)
    texts = [f"{prose(20, 23)} {quote} {prose(20, 24)}", f"{prose(20, 25)} {quote} {more} {prose(20, 26)}",
             f"{prose(20, 27)} {quote} {more} {prose(20, 28)}"]
    left = {i: text.encode() for i, text in enumerate(texts, 1)}
    rows = repeated_passages(documents(spark, [*texts, "last"])).collect()
    for row in sorted(rows, key=lambda r: -r["start"]):
        if not row["kept"]:
            left[row["doc_id"]] = left[row["doc_id"]][:row["start"]] + left[row["doc_id"]][row["end"]:]
    assert quote.encode() in left[1] and more[60:-60].encode() in left[2]
    assert quote[60:-60].encode() not in left[2] + left[3] and more[60:-60].encode() not in left[3]


def test_toxicity_learns_spellings(spark):
    # "grumblo..." stands for an insult with many endings.
    rng = np.random.default_rng(5)
    insult = lambda: "grumblo" + "".join(rng.choice(list("abcde"), 3))
    text = lambda i, toxic: " ".join([prose(int(rng.integers(5, 90)), i), *[insult()] * toxic, prose(10, i + 9000)])
    labels = [i % 2 for i in range(600)]
    network = train([text(i, y).encode() for i, y in enumerate(labels)], labels)
    scores = network.score([text(i, y).encode() for i, y in enumerate(labels, 5000)])
    assert ((scores >= 0.5) == np.array(labels, dtype=bool)).mean() > 0.95
    docs = documents(spark, ODD_TEXTS)
    rows = score_toxicity(docs, network).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    none = fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(docs, none).filter("score >= 0.5").count() == 0


def test_alike_equals_jaccard():
    rng = random.Random(4)
    verdicts = []
    for _ in range(3000):
        line = "".join(rng.choice("ab c") for _ in range(rng.randrange(8, 120))) * rng.choice([1, 1, 3])
        cut = rng.randrange(len(line))
        other = (line[:cut] + "".join(rng.choice("ab c") for _ in range(rng.randrange(20))) + line[cut + rng.randrange(9):]).ljust(8, "x")
        a, b = ({x[i:i + 8] for i in range(len(x) - 7)} for x in (line, other))
        verdicts.append(100 * len(a & b) >= 80 * len(a | b))
        assert alike(line, other) == verdicts[-1]
    assert 300 < sum(verdicts) < 2700


def test_pairs_at_once_equal_single_pairs():
    rng = random.Random(5)
    lines = ["".join(rng.choice("ab ç🙂") for _ in range(rng.randrange(8, 90))) for _ in range(700)]
    others = [(line[:(cut := rng.randrange(len(line)))] + "x" * rng.randrange(3) + line[cut:]) for line in lines]
    lines[300] *= 4000
    parts = spans(lines)
    assert [i for part in parts for i in range(700)[part]] == list(range(700)) and all(len(lines[part]) <= 256 for part in parts)
    got = [near for part in parts for near in alike_pairs(lines[part], others[part]).tolist()]
    assert got == [alike(a, b) for a, b in zip(lines, others)] and 100 < sum(got) < 600


def test_shuffled_rows_go_once_a_table_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := f.split("/")[-1]).startswith("shuffle_")}
    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = materialize(spark.range(5000).selectExpr("id % 700 AS k").groupBy("k").count(), "test-shuffles")
    assert shuffles() <= before and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert counts.count() == 700
