from tests.llm.rows import ODD_TEXTS, documents, prose
from tickwise.llm.near_dedup import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Every pair compared: smallest id of each component, by id."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_equal_comparing_all_pairs(spark):
    base = prose(150, 2).split()
    texts = list(ODD_TEXTS)
    for i in range(60):  # copies that drift from the base, many of them near the threshold
        words = list(base)
        for at in range(i % 9):
            words[(at * 37 + i * 11) % len(words)] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    got = near_duplicates(docs).collect()
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None])
    assert len(got) == docs.count()
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert row["component_id"] == want[row["doc_id"]]
            assert row["kept"] == (row["doc_id"] == want[row["doc_id"]])


def test_copies_made_of_common_passages(spark):
    texts, want = [], {}
    for pair in range(4):
        passages = [prose(100, 1000 + 4 * pair + i) for i in range(4)]
        want[len(texts) + 2] = len(texts) + 1
        texts += [" ".join(passages), " ".join(passages) + " end"]
        for passage in passages:  # each in many documents that have nothing else in common
            texts += [f"{prose(120, 10_000 + i)} {passage} {prose(120, 20_000 + i)}" for i in range(len(texts), len(texts) + 100)]
    rows = near_duplicates(documents(spark, texts)).filter("not kept").distinct().collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []
