"""Licence scans against plain Python, and how overlapping notices are settled."""

import re

from tests.llm.rows import ODD_TEXTS, documents, prose
from tickwise.llm.license_rules import LONGEST, RULES, Rule
from tickwise.llm.license_scan import document_licenses, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}

# Notices made up for the test, with the labels they should get.
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "GNU Lesser General Public License": {"gpl", "lgpl"},
    "All rights reserved.": {"proprietary"},
    "The permitted licenses of the public library": set(),
    "mit licensees": set(),
}


def labels(rows):
    return {r["doc_id"]: {d["label"] for d in r["detections"]} for r in rows}


def test_notices(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id int, text string")
    assert labels(scan_licenses(docs).collect()) == dict(enumerate(NOTICES.values()))


def test_phrases_equal_a_plain_search(spark, tmp_path):
    long = " ".join(f"{prose(30, i)} MIT\n* License, mit LICENSE; Apache-license" for i in range(300))
    texts = [*ODD_TEXTS, *NOTICES, long, "general\tpublic   license", "mit\x01license", "mit license", "Kmit license",
             "general public general public license mit license license"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r)[:6] for r in document_licenses(spark, str(tmp_path)).collect()), key=str)
    want = []
    for row in docs.collect():
        words = WORD.findall((row["text"] or "").translate(UPPER))
        places = [(i, r.label) for r in RULES if r.base for i in range(len(words))
                  if words[i:i + r.pattern.count(" ") + 1] == r.pattern.split()]
        starts = [i for i, _ in places]
        want.append((row["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({name for _, name in places}))))
    assert got == sorted(want, key=str)


def test_containment_and_priority(spark):
    rules = [Rule("b", ("b",), "a b c", "long", 1, 0.5), Rule("b", ("b", "e"), "b", "strong", 2, 0.9),
             Rule("b", ("c",), "b c", "weak", 1, 0.4), Rule("b", ("b",), "a b c", "second", 1, 0.5),
             Rule("c", ("d",), "c d", "across", 1, 0.3), Rule("e", ("a",), "a b", "absent", 3, 1.0)]
    docs = spark.createDataFrame([(1, "x A, b c d"), (1, "x A, b c d"), (2, "a b c " * 5000)], "doc_id int, text string")
    rows = scan_licenses(docs, rules).collect()
    assert [[(d["first"], d["last"], d["label"]) for d in r["detections"]] for r in rows[:2]] == [
        [(1, 3, "long"), (2, 2, "strong"), (3, 4, "across")]] * 2
    assert len(rows[2]["detections"]) == 10000


def test_rules_are_bounded_and_name_their_keyword():
    for rule in RULES:
        assert not re.search(r"[*+]|,\}", rule.pattern), rule
        assert {rule.keyword, *rule.beside} <= set(re.findall(r"[a-z0-9]+", rule.pattern)), rule
    assert len(set(RULES)) == len(RULES) > 300 and LONGEST == 40


def test_empty_table(spark):
    assert scan_licenses(documents(spark, ["a"]).limit(0)).collect() == []
