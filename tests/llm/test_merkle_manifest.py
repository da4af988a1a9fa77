"""Merkle manifests against a plain recursive tree."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, prose
from tickwise.llm import merkle_manifest
from tickwise.llm.merkle_manifest import COLUMNS, folded, leaf_hash, manifest, tamper_check


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of some digests, and each one's siblings by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // 8 * 8
            path.append((nodes[start:i], nodes[i + 1:start + 8]))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    subroots, own = [], []
    for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode())):
        made = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf(*[r[c] for c in COLUMNS]), r) for r in groups[lang]),
                      key=lambda x: x[:3])
        subroot, paths = climb([x[2] for x in made])
        own += [(len(subroots), x[2], x[3], path) for x, path in zip(made, paths)]
        subroots.append(subroot)
    root, tops = climb(subroots)
    out = []
    for group, digest, row, path in own:
        path = path + tops[group]
        now = digest
        if row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None:
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            now = leaf(*[row[c] for c in COLUMNS[:-1]], lowered)
        for before, after in path:
            now = h(*before, now, *after)
        out.append((row["doc_id"], digest, subroots[group], root, h(*[x for a, b in path for x in a + b]), now, now == root))
    return out


def table(spark, langs, copies=1):
    texts = [*ODD_TEXTS, *(prose(5, i).title() for i in range(600))]
    rows = [(i if i % 50 else None, t, langs[i * i % len(langs)], "web" if i % 3 else None, len(t or ""), "extra")
            for i, t in enumerate(texts)]
    return spark.createDataFrame((rows + rows[:3]) * copies,
                                 "doc_id bigint, text string, lang string, source string, n_chars int, leaf string")


@pytest.mark.parametrize("langs", [["en"], [None, "de", "en", "én", ""], [str(i) for i in range(100)]])
def test_equals_a_plain_tree(spark, langs):
    docs = table(spark, langs)
    got = [tuple(r) for r in tamper_check(docs).collect()]
    assert sorted(got, key=str) == sorted(plain(docs.collect()), key=str)
    assert {r[-1] for r in got} == {True, False}


def test_windows_smaller_than_groups(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "WINDOW_NODES", 16)
    docs = table(spark, ["en", "de"], copies=3)
    assert sorted(map(tuple, tamper_check(docs).collect()), key=str) == sorted(plain(docs.collect()), key=str)


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "en", "A")], "id int, lang string, text string")
    row, = manifest(docs, leaf_hash(F.col("text")), "lang", "id").collect()
    assert row["leaf"] == row["subroot"] == row["root"] == h("1:A") and row["path"] == []
    assert manifest(docs.limit(0), leaf_hash(F.col("text")), "lang", "id").collect() == []


def test_a_path_proves_its_row(spark):
    docs = table(spark, ["en", "de"])
    rows = manifest(docs, leaf_hash(F.col("text")), "lang", "doc_id", {"text": F.col("text")})
    own, other = leaf_hash(F.col("text")), leaf_hash(F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    proven = rows.select((folded(own, F.col("path")) == F.col("root")).alias("own"),
                         (folded(other, F.col("path")) == F.col("root")).alias("other"))
    assert proven.filter("not own or other").count() == 0
