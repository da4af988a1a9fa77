"""Ranked lexical search over sharded inverted lists, by Block-Max MaxScore.

A shard holds neighbouring documents of a task, up to ``SHARD_WORDS`` words.
Each of its lists is cut into compressed blocks that know their highest impact.
For every query, a shard scores its documents in order:

- Lists whose highest possible scores together can't beat the worst document
  found so far are non-essential: they bring up no candidates of their own.
- A candidate meets non-essential lists from the strongest on.  The maximum of
  the block it falls into often rules it out, and the block stays compressed.

Each shard returns its best documents, and merging those gives the result, which
equals that of scoring every document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.decontaminate import normalised_words
from tickwise.llm.tables import materialize, read_table

SHARD_WORDS = 2_000_000
BLOCK = 128
#: Documents scored together, and queries that one task answers.
SPAN, QUERIES = 1024, 256
#: So many different query terms are looked up while indexing; beyond, all terms are indexed.
WANTED_TERMS = 1_000_000
#: Groups over which queries are dealt on their way to the shards.
WAYS = 64

BLOCKS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("top", pa.int32()), ("data", pa.binary())]))


def size_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) -> number of texts with a term, and of their terms."""
    for batch in batches:
        sizes = [len(normalised_words(text.as_py())) for text in batch.column(0)]
        yield pa.record_batch([pa.array([sum(map(bool, sizes))], pa.int64()), pa.array([sum(sizes)], pa.int64())],
                              names=["texts", "terms"])


def term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query, text) -> a row for each different term, with its repeats."""
    for batch in batches:
        rows = [(query, term, n) for query, text in zip(batch.column(0), batch.column(1))
                for term, n in Counter(normalised_words(text.as_py())).items()]
        queries, terms, times = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array([q.as_py() for q in queries], batch.schema.field(0).type),
                               pa.array(terms, pa.binary()), pa.array(times, pa.int64())], names=["query", "term", "times"])


class Numbers(dict):
    """Number of each term, in order of appearance."""

    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


class Shard:
    """Documents gathered for one shard, as the numbers of their terms."""

    def __init__(self, wanted: list[bytes] | None):
        self.numbers = Numbers() if wanted is None else dict(zip(wanted, range(len(wanted))))
        self.every = wanted is None
        self.ids, self.codes, self.sizes, self.words = [], [], [], 0

    def add(self, doc: pa.Scalar, text: bytes | None) -> None:
        words = normalised_words(text)
        own = map(self.numbers.__getitem__, words) if self.every else filter(
            lambda code: code is not None, map(self.numbers.get, words))
        self.ids.append(doc.as_py())
        self.codes.append(np.fromiter(own, dtype=np.int64))
        self.sizes.append(len(words))
        self.words += len(words)

    def lists(self, texts: int, terms: int, kind: pa.DataType) -> tuple[pa.Array, list[tuple]]:
        """The ids in ascending order, and (term, size, top, blocks) of each list."""
        ids = pa.array(self.ids, kind)
        order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
        sizes = np.array(self.sizes, dtype=np.int64)[order]
        codes = [self.codes[i] for i in order]
        place = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        pairs, times = np.unique(np.concatenate(codes) << 32 | place, return_counts=True)
        term, place = pairs >> 32, pairs & 0xFFFFFFFF
        shares = 100 - 75 + 75 * sizes * texts // max(terms, 1)
        impact = 1_000_000_000 * times // (1000 * times + 8 * shares[place])
        names = list(self.numbers)
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        found = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(term)]):
            blocks = []
            for a in range(start, end, BLOCK):
                b = min(a + BLOCK, end)
                data = np.concatenate([np.diff(place[a:b], prepend=place[a]), impact[a:b]]).astype(np.uint32)
                blocks.append({"first": int(place[a]), "last": int(place[b - 1]), "top": int(impact[a:b].max()),
                               "data": zlib.compress(data.tobytes(), 1)})
            found.append((names[term[start]], end - start, max(x["top"] for x in blocks), blocks))
        return ids.take(pa.array(order)), found


def indexing(texts: int, terms: int, wanted, shard_words: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, text) -> the shards' lists, and for each shard a row without a term that holds its ids."""
        number, kind = TaskContext.get().partitionId() << 32, None

        def written(shard: Shard) -> pa.RecordBatch:
            ids, found = shard.lists(texts, terms, kind)
            names, sizes, tops, blocks = zip(*found) if found else ((), (), (), ())
            return pa.record_batch([
                pa.array([number] * (len(found) + 1), pa.int64()), pa.array([None, *names], pa.binary()),
                pa.array([len(ids), *sizes], pa.int64()), pa.array([None, *tops], pa.int32()), pa.array([None, *blocks], BLOCKS),
                pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                                  pa.nulls(len(found), pa.list_(kind))])],
                names=["shard", "term", "size", "top", "blocks", "ids"])

        terms_wanted = wanted.value if wanted else None
        shard = Shard(terms_wanted)
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                shard.add(doc, text.as_py())
                if shard.words >= shard_words:
                    yield written(shard)
                    shard, number = Shard(terms_wanted), number + 1
        if shard.ids:
            yield written(shard)
    return index


class Postings:
    """One list of a shard; blocks are unpacked when first used."""

    def __init__(self, top: int, blocks: list[dict]):
        self.top, self.blocks, self.unpacked = top, blocks, {}
        self.first, self.last, self.tops = (np.array([b[k] for b in blocks], dtype=np.int64) for k in ("first", "last", "top"))

    def unpack(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and impacts in some blocks."""
        for i in numbers.tolist():
            if i not in self.unpacked:
                steps, impact = np.frombuffer(zlib.decompress(self.blocks[i]["data"]), dtype=np.uint32).astype(np.int64).reshape(2, -1)
                self.unpacked[i] = np.cumsum(steps) + self.first[i], impact
        if len(numbers) == 1:
            return self.unpacked[int(numbers[0])]
        places, impacts = zip(*[self.unpacked[i] for i in numbers.tolist()])
        return np.concatenate(places), np.concatenate(impacts)


def best_places(lists: list[tuple[int, Postings]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best of ``size`` documents, for (weight, postings) of a query's terms.

    Places are seen in ascending order, so that one with an equal score never replaces another.
    """
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: x[0] * x[1].top)
    bounds = np.cumsum([0, *(weight * postings.top for weight, postings in lists)])  # of all lists before each
    places, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for start in range(0, size, SPAN):
        essential = int(np.searchsorted(bounds[1:], least, side="right"))
        total = np.zeros(SPAN, np.int64)
        for weight, postings in lists[essential:]:
            a, b = np.searchsorted(postings.last, start), np.searchsorted(postings.first, start + SPAN)
            if a < b:
                at, impact = postings.unpack(np.arange(a, b))
                inside = slice(*np.searchsorted(at, [start, start + SPAN]))
                total[at[inside] - start] += weight * impact[inside]
        found = np.flatnonzero(total)
        total, found = total[found], found + start
        for i in range(essential - 1, -1, -1):
            weight, postings = lists[i]
            block = np.searchsorted(postings.last, found)
            inside = block < len(postings.last)
            inside[inside] = postings.first[block[inside]] <= found[inside]
            highest = np.zeros(len(found), np.int64)
            highest[inside] = weight * postings.tops[block[inside]]
            able = total + highest + bounds[i] > least
            found, total, block, inside = found[able], total[able], block[able], inside[able]
            if inside.any():
                at, impact = postings.unpack(np.unique(block[inside]))
                place = np.minimum(np.searchsorted(at, found), len(at) - 1)
                total += np.where(at[place] == found, weight * impact[place], 0)
        better = total > least
        places, scores = np.concatenate([places, found[better]]), np.concatenate([scores, total[better]])
        order = np.lexsort((places, -scores))[:k]
        places, scores = places[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 0
    return places, scores


def searching(k: int):
    def search(lists: pa.Table, asked: pa.Table) -> pa.Table:
        """A shard's lists and some queries -> the best documents for each query."""
        wanted = set(asked["term"].to_pylist())
        postings, ids = {}, None
        for batch in lists.to_batches():
            for i, term in enumerate(batch["term"].to_pylist()):
                if term is None:
                    ids = batch["ids"][i].values
                elif term in wanted:
                    postings[term] = Postings(batch["top"][i].as_py(), batch["blocks"][i].as_py())
        queries: dict = {}
        for query, term, weight in zip(*(asked[c].to_pylist() for c in ("query", "term", "weight"))):
            own = queries.setdefault(query, [])
            if term in postings:
                own.append((weight, postings[term]))
        names, docs, scores = [], [], []
        for query, own in queries.items() if ids is not None else ():
            places, found = best_places(own, len(ids), k)
            names += [query] * len(places)
            docs += ids.take(pa.array(places)).to_pylist()
            scores += found.tolist()
        return pa.table([pa.array(names, asked.schema.field("query").type), pa.array(docs, lists.schema.field("ids").type.value_type),
                         pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])
    return search


def build_index(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                shard_words: int = SHARD_WORDS) -> tuple[DataFrame, int]:
    """Inverted lists of all documents, or of those ``terms`` only, and the number of documents with a term.

    The index has a row for each shard and term (``shard``, ``term``, ``size``, ``top``,
    ``blocks``), and one for each shard with the ``ids`` of its documents.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    count = texts.select("text").mapInArrow(size_batches, "texts bigint, terms bigint").agg(F.sum("texts"), F.sum("terms")).first()
    wanted = None
    if terms is not None and terms.count() <= WANTED_TERMS:
        wanted = docs.sparkSession.sparkContext.broadcast([bytes(r[0]) for r in terms.toLocalIterator()])
    kind = texts.schema["doc_id"].dataType.simpleString()
    index = texts.mapInArrow(indexing(count[0] or 0, count[1] or 0, wanted, shard_words), (
        "shard bigint, term binary, size bigint, top int, "
        f"blocks array<struct<first:int,last:int,top:int,data:binary>>, ids array<{kind}>"))
    return materialize(index, "ranked-search"), count[0] or 0


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``k`` highest-scoring documents for each query.

    Returns ``query``, ``rank`` (from 1), ``doc_id`` and ``score``, equal scores by
    ascending id.  A document scores if it shares a term with the query; rare terms,
    frequent use and short documents count for more.

    Null and blank texts have no terms, so such documents are never found and such
    queries find nothing.  Repeated documents are each ranked, and a null id comes
    first among equal scores.  Queries without an id are left out, and texts that
    share an id are one query; repeated rows count once.  Other columns are ignored.
    """
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).cast("binary").alias("text")).dropna().distinct()
    kind = asked.schema["query"].dataType.simpleString()
    asked = materialize(asked.mapInArrow(term_batches, f"query {kind}, term binary, times bigint")
                        .groupBy("query", "term").agg(F.sum("times").alias("times")), "ranked-search")
    index, texts = build_index(docs, asked.select("term").distinct(), id_col, text_col, shard_words)

    # Weights count a term's documents over all shards.
    spread = index.filter("term is not null").groupBy("term").agg(F.sum("size").alias("documents"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * texts + 2) / (2 * F.col("documents") + 1)))
    blocks = max(1, -(-asked.select("query").distinct().count() // QUERIES))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    asked = asked.join(spread, "term").select("query", "term", (rarity * F.col("times")).alias("weight"), block.alias("block"))

    # Every shard answers every query, a block of queries at a time.
    way = F.pmod(F.xxhash64("shard"), F.lit(WAYS)).cast("int").alias("way")
    everywhere = index.filter("term is null").select(F.col("shard").alias("part"), way) \
        .join(asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(WAYS - 1))).alias("way")), "way").drop("way")
    lists = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = lists.groupBy("shard", "block").cogroup(everywhere.groupBy("part", "block")).applyInArrow(
        searching(k), f"query {kind}, doc_id {docs.schema[id_col].dataType.simpleString()}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    found = search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query", "item_id")
