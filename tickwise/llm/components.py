"""Candidate pairs from inverted lists, comparison in blocks, and distributed union-find over links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import materialize


class UnionFind(dict):
    """Node -> parent; the smallest node of a component is its root."""

    def root(self, node):
        parent = self.setdefault(node, node)
        while parent != self[parent]:
            self[node] = self[parent]
            node, parent = parent, self[parent]
        return parent

    def join(self, a, b) -> bool:
        """Unite two components; False if they were one already."""
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)
        return a != b


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by (node, root), which join the same nodes."""
    found, schema = UnionFind(), None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found.join(a, b)
    nodes = [n for n in found if found.root(n) != n]
    if nodes:
        yield pa.record_batch([pa.array(nodes, schema.field(0).type),
                               pa.array([found.root(n) for n in nodes], schema.field(1).type)], schema=schema)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the rows (node, root).

    Returns one row (node, root) for every node that is not itself the root,
    the smallest node, of its component.  Each partition first shrinks its
    links to a forest.  Then every node takes its smallest neighbour as parent,
    its other neighbours are linked with that parent, and parents are replaced
    by grandparents, until nothing changes.  A node with very many neighbours
    is only ever aggregated, or joined in a way that Spark can split.
    """
    links = links.toDF("node", "root").filter("node is not null and root is not null and node != root")
    links = materialize(links.mapInArrow(forest, links.schema), "components")
    while True:
        parents = materialize(links.groupBy("node").agg(F.min("root").alias("root")), "components")
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        rest = links.join(parents.withColumnRenamed("root", "parent"), "node").filter("root != parent") \
            .select(F.greatest("root", "parent").alias("node"), F.least("root", "parent").alias("root"),
                    F.lit(True).alias("changed"))
        jumped = parents.join(above, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("changed"))
        step = materialize(jumped.union(rest).groupBy("node", "root").agg(F.max("changed").alias("changed")),
                           "components")
        if step.filter("changed").isEmpty():
            return parents
        links = step.select("node", "root")


def elected_pairs(listed: DataFrame) -> DataFrame:
    """Pairs (class, elected) of classes that share a value; ``listed`` has (class, value).

    Each value elects one of its classes, another for each value, and pairs the
    others with it: as many pairs as members, however long the list.
    """
    # XOR with a hash of the value orders each list anew and can be undone.
    order = F.col("class").bitwiseXOR(F.xxhash64("value"))
    elected = listed.groupBy("value").agg(F.min(order).alias("first"), F.max(order).alias("last")) \
        .filter("first != last").select("value", F.col("first").bitwiseXOR(F.xxhash64("value")).alias("elected"))
    return listed.join(elected, "value").filter("class != elected").select("class", "elected").distinct()


def unsettled_groups(pairs: DataFrame, roots: DataFrame, block: int) -> DataFrame:
    """Groups of classes that still have to be compared with each other, not just with an elected one.

    ``pairs`` are those of ``elected_pairs`` and ``roots`` the components (class,
    root) they led to.  A group is an elected class with all that were paired with
    it, so it holds every list that elected it.  It is settled if all are in one
    component, or if it is a single pair.  Returns (class, near, label, block,
    blocks): the group, the component, and one of the group's blocks of about
    ``block`` members.
    """
    members = pairs.select("class", F.col("elected").alias("near")) \
        .union(pairs.select("elected", "elected").distinct()).join(roots.toDF("class", "label"), "class", "left") \
        .select("class", "near", F.coalesce("label", "class").alias("label"))
    unsettled = members.groupBy("near").agg(F.count("*").alias("n"), F.min("label").alias("low"),
                                            F.max("label").alias("high")).filter("n > 2 and low != high")
    blocks = F.ceil(F.col("n") / block).cast("int")
    return members.join(unsettled.select("near", blocks.alias("blocks")), "near").select(
        "class", "near", "label", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("block"), "blocks")


def similar_pairs(sets: list[np.ndarray], sides: list[int], percent: int, labels: list | None = None) -> list[tuple[int, int]]:
    """Pairs of sets at or above the similarity, as few as join all that belong together.

    When both sides occur, only pairs across them are compared.  Sets with equal
    labels are joined already.
    """
    sizes = np.array([len(s) for s in sets])
    sides = np.array(sides)
    across = len(set(sides.tolist())) > 1
    joined, pairs, apart, rows = UnionFind(), [], len(sets), range(len(sets))
    if labels is not None:
        _, first, label, times = np.unique(labels, return_index=True, return_inverse=True, return_counts=True)
        for i in rows:
            joined.join(i, int(first[label[i]]))
        # Every pair of two labels has a member outside the most frequent one.
        apart, rows = len(first), np.flatnonzero(label != times.argmax()).tolist()
    if apart == 1:
        return []
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, postings, code = values[order], owner[order], np.empty_like(order)
    code[order] = np.cumsum(np.append(False, values[1:] != values[:-1])[:len(values)])
    lengths = np.bincount(code)
    starts = np.cumsum(lengths) - lengths
    ends, everywhere = np.cumsum(sizes), int((lengths == len(sets)).sum())
    shared = np.bincount(owner, weights=lengths[code] > 1, minlength=len(sets))
    able = 100 * shared >= percent * sizes  # the others have too little in common with all sets together
    for i in rows:
        if not able[i]:
            continue
        if apart == 1:
            break
        own = code[ends[i] - sizes[i]:ends[i]]
        own = own[lengths[own] < len(sets)]  # what all sets have is counted once for all
        n = lengths[own]
        at = np.arange(n.sum()) + np.repeat(starts[own] - np.cumsum(n) + n, n)
        common = np.bincount(postings[at], minlength=len(sets)) + everywhere
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        if across:
            near &= sides != sides[i]
        for j in np.flatnonzero(near).tolist():
            if j != i and joined.join(i, j):
                pairs.append((i, j))
                apart -= 1
    return pairs


def block_links(members: DataFrame, groups: int, percent: int, set_of: Callable[..., np.ndarray]) -> DataFrame:
    """Links (node, root) that join the similar members of each group, every pair being compared.

    ``members`` has ``node``, ``body`` (of which ``set_of`` makes the set to compare),
    ``near`` (the group), ``block`` and ``blocks``, and maybe ``label``.  ``groups`` is
    about the number of blocks in all: small groups share tasks.
    """
    kind = members.schema["node"].dataType.simpleString()
    labelled = "label" in members.columns

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby("near", sort=False):
            nodes, sets = part["node"].tolist(), [set_of(body) for body in part["body"]]
            labels = part["label"].tolist() if labelled else None
            found += [(nodes[i], nodes[j]) for i, j in similar_pairs(sets, part["block"].tolist(), percent, labels)]
        return pd.DataFrame(found, columns=["node", "root"])

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return members.select("*", other).select(
        "node", "body", "near", "block", *["label"] * labelled,
        F.when(F.col("blocks") == 1, F.pmod("near", F.lit(max(1, groups // 64)))).otherwise(F.col("near")).alias("task"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .groupBy("task", "low", "high").applyInPandas(links, f"node {kind}, root {kind}")
