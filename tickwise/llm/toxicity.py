"""Toxicity by a small bidirectional gated recurrent network, trained in numpy.

Each word enters as the mean embedding of its character trigrams, so spellings
never seen still mean something, next to an embedding of the whole word.  The
network reads windows of 32 words that overlap by half, attention pools its
states, and a logistic unit scores the window.  A document is as toxic as its
worst window; in training, that window alone answers for the document's label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, with_id

WINDOW, STRIDE = 32, 16
WIDTH, STATE = 8, 8
TRIGRAMS, WORDS = 1 << 14, 1 << 14
#: At most so many labelled documents of each class, of so many bytes each, train the network.
TRAIN_DOCUMENTS, TRAIN_BYTES = 2000, 20_000
WINDOWS_AT_ONCE = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class WordInputs:
    """Numbers the distinct words of some texts from 1; 0 is the padding of short texts."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}

    def windows(self, text: bytes | None) -> np.ndarray:
        """Word numbers of all windows of a text; the last one ends with the text."""
        words = (text or b"").lower().split()
        numbers = self.numbers
        codes = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.int32)
        if not len(codes):
            return codes.reshape(0, WINDOW)
        if len(codes) < WINDOW:
            return np.pad(codes, (0, WINDOW - len(codes)))[None]
        starts = np.arange(0, len(codes) - WINDOW + 1, STRIDE)
        if starts[-1] + WINDOW < len(codes):
            starts = np.append(starts, len(codes) - WINDOW)
        return codes[starts[:, None] + np.arange(WINDOW)]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trigram buckets of all words, where each word's begin, and each word's own bucket."""
        joined = np.frombuffer(b"<" + b"><".join(self.numbers) + b">", dtype=np.uint8).astype(np.uint32)
        lengths = np.fromiter(map(len, self.numbers), dtype=np.int64, count=len(self.numbers)) + 2
        starts = np.cumsum(lengths) - lengths
        codes = (joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]) * np.uint32(2654435761)
        # Trigrams that reach into the next word belong to neither.
        inside = np.ones(len(codes), dtype=bool)
        inside[starts[1:] - 1] = inside[starts[1:] - 2] = False
        first = starts - 2 * np.arange(len(starts))
        powers = np.uint32(31) ** (np.arange(len(joined), dtype=np.uint32) - np.repeat(starts, lengths).astype(np.uint32))
        whole = np.add.reduceat(joined * powers, starts, dtype=np.uint32) * np.uint32(2654435761)
        return codes[inside] >> np.uint32(18), first, whole >> np.uint32(18)


class ToxicityNetwork:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        gates = 3 * STATE
        self.weights = {
            "trigrams": normal(TRIGRAMS, WIDTH, scale=0.1), "words": normal(WORDS, WIDTH, scale=0.1),
            "enter": normal(2 * WIDTH, 2 * gates, scale=0.4), "enter_bias": np.zeros(2 * gates, np.float32),
            "forward": normal(STATE, gates, scale=0.3), "backward": normal(STATE, gates, scale=0.3),
            "attend": normal(2 * STATE, scale=0.3), "judge": normal(2 * STATE, scale=0.3),
            "judge_bias": np.zeros(1, np.float32)}

    def word_vectors(self, features) -> np.ndarray:
        """Inputs by word number; padding is all zeros."""
        trigrams, first, whole = features
        w = self.weights
        counts = np.diff(first, append=len(trigrams))[:, None]
        mean = np.add.reduceat(w["trigrams"][trigrams], first) / counts.astype(np.float32)
        vectors = np.concatenate([mean, w["words"][whole]], axis=1)
        return np.concatenate([np.zeros((1, 2 * WIDTH), np.float32), vectors])

    def read(self, gates: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States after each word; ``gates`` has the words' part by place and window."""
        u, h = self.weights[way], np.zeros((gates.shape[1], STATE), np.float32)
        order = range(len(gates)) if way == "forward" else range(len(gates) - 1, -1, -1)
        out = np.empty((*gates.shape[:2], STATE), np.float32)
        for t in order:
            own = h @ u
            both = sigmoid(gates[t][:, :2 * STATE] + own[:, :2 * STATE])
            z, r = both[:, :STATE], both[:, STATE:]
            c = np.tanh(gates[t][:, 2 * STATE:] + r * own[:, 2 * STATE:])
            if steps is not None:
                steps.append((t, h, z, r, c, own[:, 2 * STATE:]))
            h = out[t] = h + z * (c - h)
        return out

    def logits(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each window; ``inputs`` has each word's part of the gates."""
        gates = inputs[windows.T]
        steps = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self.read(gates[:, :, :3 * STATE], "forward", steps[0]),
                                 self.read(gates[:, :, 3 * STATE:], "backward", steps[1])], axis=2)
        weight = states @ self.weights["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["judge"] + self.weights["judge_bias"][0]

    def enter(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["enter"] + self.weights["enter_bias"]

    def gradients(self, vectors, features, windows, labels) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows."""
        w, kept = self.weights, {}
        error = ((sigmoid(self.logits(self.enter(vectors), windows, kept)) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        d_pooled = error[:, None] * w["judge"]
        pull = weight * ((states - pooled) * d_pooled).sum(axis=2)
        d_states = weight[:, :, None] * d_pooled + pull[:, :, None] * w["attend"]
        out = {"judge": pooled.T @ error, "judge_bias": error.sum(keepdims=True),
               "attend": np.einsum("tb,tbs->s", pull, states)}
        d_gates = np.empty((*windows.T.shape, 6 * STATE), np.float32)
        for side, way in enumerate(("forward", "backward")):
            u, d_u, d_h = w[way], np.zeros_like(w[way]), 0
            for t, h, z, r, c, own in reversed(kept["steps"][side]):
                d_h = d_h + d_states[t][:, side * STATE:(side + 1) * STATE]
                d_z, d_c = d_h * (c - h) * z * (1 - z), d_h * z * (1 - c * c)
                d_r, d_own = d_c * own * r * (1 - r), d_c * r
                d_gates[t][:, side * 3 * STATE:(side + 1) * 3 * STATE] = np.concatenate([d_z, d_r, d_c], axis=1)
                inner = np.concatenate([d_z, d_r, d_own], axis=1)
                d_u += h.T @ inner
                d_h = d_h * (1 - z) + inner @ u.T
            out[way] = d_u
        used, place = np.unique(windows.T, return_inverse=True)
        d_word = np.zeros((len(used), 6 * STATE), np.float32)
        np.add.at(d_word, place.ravel(), d_gates.reshape(-1, 6 * STATE))
        out["enter"], out["enter_bias"] = vectors[used].T @ d_word, d_word.sum(axis=0)
        d_vectors = d_word @ w["enter"].T
        trigrams, first, whole = features
        ends = np.append(first[1:], len(trigrams))
        out["trigrams"], out["words"] = np.zeros_like(w["trigrams"]), np.zeros_like(w["words"])
        real = used > 0
        words, d_vectors = used[real] - 1, d_vectors[real]
        np.add.at(out["words"], whole[words], d_vectors[:, WIDTH:])
        counts = ends[words] - first[words]
        places = np.repeat(first[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        np.add.at(out["trigrams"], trigrams[places], np.repeat(d_vectors[:, :WIDTH] / counts[:, None], counts, axis=0))
        return out

    def worst_windows(self, inputs: np.ndarray, windows: np.ndarray, owner: np.ndarray, n: int):
        """(score, window) of the highest-scored window of each of ``n`` documents; without one, minus infinity."""
        scores = np.concatenate([np.empty(0, np.float32), *(
            self.logits(inputs, windows[i:i + WINDOWS_AT_ONCE]) for i in range(0, len(windows), WINDOWS_AT_ONCE))])
        order = np.lexsort((scores, owner))
        last = np.flatnonzero(np.diff(owner[order], append=n))
        best, at = np.full(n, -np.inf), np.zeros(n, dtype=np.int64)
        best[owner[order[last]]], at[owner[order[last]]] = scores[order[last]], order[last]
        return best, at

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        words = WordInputs()
        windows = [words.windows(text) for text in texts]
        owner = np.repeat(np.arange(len(texts)), list(map(len, windows)))
        if not len(owner):
            return np.zeros(len(texts))
        inputs = self.enter(self.word_vectors(words.features()))
        return sigmoid(np.clip(self.worst_windows(inputs, np.concatenate(windows), owner, len(texts))[0], -700, None))


def train(texts: list[bytes], labels: list[int], steps: int = 500, batch: int = 64, rate: float = 0.01,
          least_documents: int = 10, stem_bytes: int = 6, seed: int = 7) -> ToxicityNetwork:
    """Fit a network by Adam, in about ``steps`` steps, so that few documents are seen more often.

    The first quarter takes random windows, the rest each document's worst.
    A word is masked if fewer than ``least_documents`` texts have words with
    its first ``stem_bytes`` bytes: rare words would let the network learn
    single documents by heart.
    """
    spread = Counter(stem for text in texts for stem in {word[:stem_bytes] for word in text.lower().split()})
    net, rng, batches, step = ToxicityNetwork(seed), np.random.default_rng(seed), [], 0
    order = [i for i in rng.permutation(len(texts)) if texts[i].split()]
    for start in range(0, len(order), batch):
        own, words = order[start:start + batch], WordInputs()
        windows = [words.windows(texts[i]) for i in own]
        common = np.array([False] + [spread[word[:stem_bytes]] >= least_documents for word in words.numbers])
        windows = [np.where(common[w], w, 0) for w in windows]
        batches.append((words.features(), windows, np.array([labels[i] for i in own], dtype=np.float32)))
    if not batches:
        net.weights["judge_bias"][:] = -5
        return net
    epochs = -(-steps // len(batches))
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    for epoch in range(epochs):
        for i in rng.permutation(len(batches)):
            features, windows, y = batches[i]
            vectors = net.word_vectors(features)
            if 4 * epoch < epochs:
                chosen = np.concatenate([w[rng.integers(len(w), size=4)] for w in windows])
                y = np.repeat(y, 4)
            else:
                together, owner = np.concatenate(windows), np.repeat(np.arange(len(windows)), list(map(len, windows)))
                chosen = together[net.worst_windows(net.enter(vectors), together, owner, len(windows))[1]]
            step += 1
            pace = rate * min(1, 2 * (1 - epoch / epochs)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for k, g in net.gradients(vectors, features, chosen, y).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                net.weights[k] -= pace * mean[k] / (np.sqrt(square[k]) + 1e-7)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityNetwork:
    """Train on up to ``TRAIN_DOCUMENTS`` labelled documents of each class, picked by a hash of the id.

    Rows whose id, text or label is null, and texts of over ``TRAIN_BYTES``, teach nothing.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .filter(F.octet_length("text") <= TRAIN_BYTES)
    order = F.xxhash64("doc_id")
    # Some of the picked rows may have no fitting text, so twice as many are looked up.
    picked = [known.filter(F.col("toxic") == y).orderBy(order, "doc_id").limit(2 * TRAIN_DOCUMENTS) for y in (0, 1)]
    rows = texts.join(F.broadcast(picked[0].union(picked[1]).distinct()), "doc_id").select("doc_id", "text", "toxic")
    sample = [r for y in (0, 1)
              for r in rows.filter(F.col("toxic") == y).orderBy(order, "doc_id").limit(TRAIN_DOCUMENTS).collect()]
    return train([bytes(r["text"]) for r in sample], [r["toxic"] for r in sample])


def score_toxicity(docs: DataFrame, network: ToxicityNetwork, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score whole texts: one row (``doc_id``, ``score``) per input row.

    Scores run from 0 to 1; texts that are null or have no words score 0.  Null
    and repeated ids stay as they are; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network.weights)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityNetwork()
        own.weights = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                yield pa.record_batch([rows.column(0), pa.array(own.score(rows.column(1).to_pylist()),
                                                                pa.float64())], names=["doc_id", "score"])

    return texts.mapInArrow(score, with_id(texts, "score double"))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether an id is kept from training: crc32 of its text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out(5, 0)))
    return score_toxicity(docs, network).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
