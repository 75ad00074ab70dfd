"""Score texts for toxicity with a small bidirectional gated recurrent network, written in numpy.

The network reads a window of words.  Each word enters as the sum of a vector for
the word and vectors for its character runs, so endings and spellings never seen
in training still count.  A gated recurrent unit reads the window in each
direction, attention pools its states, and one output scores the window.  Windows
overlap and cover the whole text; a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.llm.words import groups, split_words

#: Words in a window, and from one window's start to the next one's.
WINDOW, STRIDE = 48, 40
#: Sizes of word vectors and of the states of each direction.
VECTOR, STATE = 8, 8
#: Rows of the vector table, shared by words and character runs by their hash.
ROWS = 1 << 16
RUNS = (3, 5)
#: At most so many labelled documents of each class are learnt from, of at most so many characters on average.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
#: Parts that stand for a longer document.
PARTS = 20
THRESHOLD = 0.3
HELD_OUT_FOLD, FOLDS = 2, 4


def spread32(x: np.ndarray) -> np.ndarray:
    """Spread 32-bit values over the rows of the vector table."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return (x ^ (x >> np.uint32(16))) & np.uint32(ROWS - 1)


def vector_rows(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, starts, scale): the vector rows of each word's character runs and of the word itself.

    Row ROWS is empty; it stands where a run would leave its word.
    """
    words = pc.utf8_lower(vocabulary)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    codes = np.frombuffer(("<" + "><".join(words.to_pylist()) + ">").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    padded = np.append(codes, np.zeros(max(RUNS), np.uint32))
    rows = np.empty((len(codes), len(RUNS) + 1), np.int32)
    total = np.zeros(len(codes), np.uint32)
    for k in range(max(RUNS)):
        total = total * np.uint32(0x01000193) + padded[k : k + len(codes)]
        if k + 1 in RUNS:
            rows[:, RUNS.index(k + 1)] = np.where(left > k, spread32(total + np.uint32(k)), ROWS)
    place = np.arange(len(codes), dtype=np.uint32) - np.repeat(starts, sizes).astype(np.uint32)
    whole = np.add.reduceat((codes + np.uint32(1)) * (place * np.uint32(0x9E3779B1) | np.uint32(1)), starts)
    rows[:, -1] = ROWS
    rows[starts, -1] = spread32(whole)
    return rows, starts, (1 / np.sqrt(len(RUNS) * sizes)).astype(np.float32)


def windows(starts: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, owners): the word places of each text's overlapping windows; ``pad`` fills up short ones.

    A text without words has one window of padding.
    """
    lengths = np.diff(starts)
    counts = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
    owners = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE + starts[owners]
    places = first[:, None] + np.arange(WINDOW)
    return np.where(places < starts[owners + 1][:, None], places, pad), owners


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """The weights.  ``inputs`` and ``bias`` feed both directions' gates: update, reset, candidate."""

    table: np.ndarray
    inputs: np.ndarray
    bias: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    @staticmethod
    def new(rng: np.random.Generator) -> Network:
        draw = lambda *shape, by=0.3: (rng.standard_normal(shape) * by).astype(np.float32)
        table = np.vstack([draw(ROWS, VECTOR, by=0.1), np.zeros((1, VECTOR), np.float32)])
        zeros = lambda *shape: np.zeros(shape, np.float32)
        return Network(table, draw(VECTOR, 6 * STATE), zeros(6 * STATE), draw(2, STATE, 3 * STATE), draw(2 * STATE), draw(2 * STATE), zeros(1))

    def word_vectors(self, rows: np.ndarray, starts: np.ndarray, scale: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(self.table[rows[:, 0]], starts, axis=0)
        for k in range(1, rows.shape[1] - 1):
            total += np.add.reduceat(self.table[rows[:, k]], starts, axis=0)
        return (total * scale[:, None]) + self.table[rows[starts, -1]]

    def run(self, gates: np.ndarray, words: np.ndarray, pad: int, keep: list | None = None) -> np.ndarray:
        """Scores (logits) of the windows ``words``, which number the rows of ``gates``.  ``keep`` gets what learning needs."""
        n, size = words.shape[0], STATE
        hidden = np.empty((WINDOW, n, 2 * size), np.float32)
        real = (words != pad).T[:, :, None]
        full, columns = bool(real.all()), np.ascontiguousarray(words.T)
        for d in (0, 1):
            h = np.zeros((n, size), np.float32)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                x = np.take(gates[d], columns[t], axis=0)
                u = h @ self.states[d]
                zr = x[:, : 2 * size] + u[:, : 2 * size]
                zr *= 0.5
                np.tanh(zr, out=zr)
                zr += 1
                zr *= 0.5
                z, r = zr[:, :size], zr[:, size:]
                c = r * u[:, 2 * size :]
                c += x[:, 2 * size :]
                np.tanh(c, out=c)
                new = h - c
                new *= z
                new += c
                if not full:
                    new = np.where(real[t], new, h)
                if keep is not None:
                    keep.append((d, t, h, z, r, c, u[:, 2 * size :]))
                h = new
                hidden[t, :, d * size : (d + 1) * size] = h
        weights = hidden @ self.attention
        if not full:
            weights = np.where(real[:, :, 0], weights, -30)
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = (weights[:, :, None] * hidden).sum(axis=0)
        if keep is not None:
            keep.append((hidden, weights, pooled, real))
        return pooled @ self.output + self.offset[0]

    def gates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's input to the gates of either direction, worked out once a word; the last row is padding."""
        full = np.vstack([vectors, np.zeros((1, VECTOR), np.float32)]) @ self.inputs + self.bias
        return np.ascontiguousarray(full[:, : 3 * STATE]), np.ascontiguousarray(full[:, 3 * STATE :])

    def text_logits(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        numbers, starts, vocabulary = split_words(texts)
        vectors = [np.zeros((0, VECTOR), np.float32)]
        for i in range(0, len(vocabulary), 20_000):
            vectors.append(self.word_vectors(*vector_rows(vocabulary[i : i + 20_000])))
        gates, pad = self.gates(np.concatenate(vectors)), len(vocabulary)
        places, owners = windows(starts, len(numbers))
        numbers = np.append(numbers, pad)
        logits = np.empty(len(places), np.float32)
        padded = places[:, -1] == len(numbers) - 1
        for part in (np.flatnonzero(padded), np.flatnonzero(~padded)):
            for i in range(0, len(part), 512):
                logits[part[i : i + 512]] = self.run(gates, numbers[places[part[i : i + 512]]], pad)
        return np.maximum.reduceat(logits, np.searchsorted(owners, np.arange(len(starts) - 1)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.text_logits(texts).astype(float) + self.level)


class Learner:
    """Fits a network to windows of labelled texts with step sizes by each weight's past gradients."""

    def __init__(self, texts: pa.Array, rng: np.random.Generator):
        self.rng, self.net = rng, Network.new(rng)
        self.numbers, self.starts, vocabulary = split_words(texts)
        self.rows, self.first, self.scale = vector_rows(vocabulary)
        self.sizes = np.diff(np.append(self.first, len(self.rows)))
        self.pad = len(vocabulary)
        self.places, self.owners = windows(self.starts, len(self.numbers))
        self.numbers = np.append(self.numbers, self.pad)
        self.past = {name: np.full_like(getattr(self.net, name), 1e-6) for name in ("table", "inputs", "bias", "states", "attention", "output", "offset")}

    def word_odds(self, toxic: np.ndarray) -> np.ndarray:
        """How much more often each word, or its most telling character run, is in toxic texts; 0 for padding."""
        docs = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        seen = np.unique(self.numbers[:-1].astype(np.int64) * len(self.starts) + docs)
        word, doc = seen // len(self.starts), seen % len(self.starts)
        share = [np.bincount(word[toxic[doc] == k], minlength=self.pad) for k in (0, 1)]
        counts = [np.zeros(ROWS + 1) for _ in share]
        for own, count in zip(share, counts, strict=True):
            for k in range(self.rows.shape[1]):
                count += np.bincount(self.rows[:, k], np.repeat(own, self.sizes), ROWS + 1)
        n = [max(int((toxic == k).sum()), 1) for k in (0, 1)]
        telling = (counts[1] / n[1] - counts[0] / n[0]) / np.sqrt(counts[1] / n[1] ** 2 + counts[0] / n[0] ** 2 + 1 / min(n) ** 2)
        telling[ROWS] = -9
        return np.append(np.maximum.reduceat(telling[self.rows].max(axis=1), self.first), 0)

    def learn(self, chosen: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step on the windows ``chosen``."""
        net, size = self.net, STATE
        words = self.numbers[self.places[chosen]]
        used, words = np.unique(words, return_inverse=True)
        words = words.reshape(len(chosen), WINDOW)
        real_words = used[used != self.pad]
        pad = len(real_words)
        span = np.repeat(self.first[real_words] - (np.cumsum(self.sizes[real_words]) - self.sizes[real_words]), self.sizes[real_words]) + np.arange(self.sizes[real_words].sum())
        rows, starts = self.rows[span], np.cumsum(self.sizes[real_words]) - self.sizes[real_words]
        vectors = net.word_vectors(rows, starts, self.scale[real_words])
        keep: list = []
        logits = net.run(net.gates(vectors), words, pad, keep)
        hidden, weights, pooled, real = keep.pop()
        error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grads = {"output": error @ pooled, "offset": np.array([error.sum()]), "states": np.zeros_like(net.states)}
        to_pooled = error[:, None] * net.output
        to_weights = (hidden * to_pooled).sum(axis=2)
        to_weights = weights * (to_weights - (weights * to_weights).sum(axis=0))
        grads["attention"] = np.tensordot(to_weights, hidden, 2)
        to_hidden = weights[:, :, None] * to_pooled + to_weights[:, :, None] * net.attention
        to_gates = np.zeros((WINDOW, len(chosen), 6 * size), np.float32)
        back = np.zeros((len(chosen), size), np.float32)
        for i, (d, t, h, z, r, c, u) in enumerate(reversed(keep)):
            if i == WINDOW:
                back = np.zeros_like(back)
            g = to_hidden[t, :, d * size : (d + 1) * size] + back
            live = g * real[t]
            to_c = live * (1 - z) * (1 - c * c)
            to_z = live * (h - c) * z * (1 - z)
            to_r = to_c * u * r * (1 - r)
            own = np.concatenate([to_z, to_r, to_c], axis=1)
            to_gates[t, :, d * 3 * size : (d + 1) * 3 * size] = own
            inner = np.concatenate([to_z, to_r, to_c * r], axis=1)
            grads["states"][d] += h.T @ inner
            back = live * z + inner @ net.states[d].T + g * ~real[t]
        by_word = np.stack([np.bincount(words.T.ravel(), g, pad + 1) for g in to_gates.reshape(-1, 6 * size).T], axis=1)[:pad]
        grads["inputs"], grads["bias"] = vectors.T @ by_word, by_word.sum(axis=0)
        to_vectors = by_word @ net.inputs.T
        spread = np.repeat(to_vectors * self.scale[real_words][:, None], self.sizes[real_words], axis=0)
        ids = np.concatenate([*(rows[:, k] for k in range(rows.shape[1] - 1)), rows[starts, -1]])
        touched, at = np.unique(ids, return_inverse=True)
        table = np.stack([np.bincount(at, np.concatenate([*[s] * (rows.shape[1] - 1), v]), len(touched)) for s, v in zip(spread.T, to_vectors.T, strict=True)], axis=1)
        table[touched == ROWS] = 0
        self.past["table"][touched] += table**2
        net.table[touched] -= rate * table / np.sqrt(self.past["table"][touched])
        for name, grad in grads.items():
            self.past[name] += grad**2
            getattr(net, name)[...] -= rate * grad / np.sqrt(self.past[name])

    def fit(self, toxic: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.05) -> Network:
        """Learn in rounds: each takes a toxic text's most suspicious window as toxic, and any window of others as clean.

        The first round goes by word statistics, later ones by the network.  Half
        of the clean windows are the most suspicious ones of their texts.
        """
        odds = self.word_odds(toxic)
        suspicion = odds[self.numbers[self.places]].max(axis=1)
        first = np.searchsorted(self.owners, np.arange(len(toxic)))
        clean = np.flatnonzero(toxic[self.owners] == 0)
        for part in range(3):
            if part:
                gates = self.net.gates(self.net.word_vectors(self.rows, self.first, self.scale))
                suspicion = np.concatenate([self.net.run(gates, self.numbers[self.places[i : i + 2048]], self.pad) for i in range(0, len(self.places), 2048)])
            top = np.maximum.reduceat(suspicion, first)
            worst = np.flatnonzero(suspicion >= top[self.owners])
            bad, hard = worst[toxic[self.owners[worst]] == 1], worst[toxic[self.owners[worst]] == 0]
            for _ in range(steps // (1 if part == 0 else 2)):
                chosen = np.concatenate([self.rng.choice(bad, batch // 2), self.rng.choice(hard, batch // 4), self.rng.choice(clean, batch // 4)])
                self.learn(chosen, (toxic[self.owners[chosen]] == 1).astype(np.float32), rate / (1 + part))
        return self.net


def trained(texts: pa.Array, toxic: np.ndarray, toxic_share: float, seed: int = 0) -> Network:
    """A network learnt from three quarters of the texts; the rest set how its scores become probabilities.

    ``toxic_share`` is the share of toxic texts among all labelled ones.  With
    only one class, every score is that share.
    """
    rng = np.random.default_rng(seed)
    if len(set(toxic.tolist())) < 2:
        share = min(max(toxic_share, 0.01), 0.99)
        return Network(*(np.zeros_like(w) for w in list(vars(Network.new(rng)).values())[:7]), slope=0.0, level=float(np.log(share / (1 - share))))
    part = rng.permutation(len(toxic)) % 4
    part[np.flatnonzero(toxic == 1)[0]] = part[np.flatnonzero(toxic == 0)[0]] = 1
    net = Learner(texts.filter(pa.array(part > 0)), rng).fit(toxic[part > 0])
    use = part == 0 if len(set(toxic[part == 0].tolist())) == 2 else part >= 0
    x, y = net.text_logits(texts.filter(pa.array(use))).astype(float), toxic[use]
    weight = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    goal = np.where(y == 1, 1 - 1 / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    centre, spread = x.mean(), x.std() + 1e-6
    a, b = 1.0, 0.0
    design = np.stack([(x - centre) / spread, np.ones(len(x))], axis=1)
    for _ in range(50):
        p = sigmoid(design @ (a, b))
        slope = design.T @ (weight * (p - goal)) + (0.01 * a, 0)
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([0.01, 1e-6])
        step = np.clip(np.linalg.solve(bend, slope), -1, 1)
        a, b = a - step[0], b - step[1]
    net.slope, net.level = max(a, 0.01) / spread, b - max(a, 0.01) * centre / spread
    return net


def fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def excerpt(text: Column, most: Column) -> Column:
    """``text``, or parts spread evenly from its start to its end if it has more than ``most`` characters."""
    size = F.floor(most / PARTS).cast("int")
    step = (F.length(text) - size) / (PARTS - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.substring(text, F.floor(i * step).cast("int") + 1, size))
    return F.when(F.length(text) <= most, text).otherwise(F.array_join(parts, " "))


def learnt(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit a network to a bounded sample of labelled documents outside the held-out fold.

    Of several labels of one document the highest counts.  The sample's ids are
    few, so they are sent to the documents rather than shuffling these.  The
    fewer documents a class has, the more of each long one is learnt from.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold() != HELD_OUT_FOLD)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order).limit(SAMPLE).union(known.where("toxic = 0").orderBy(order).limit(SAMPLE))
    of_class = lambda toxic: F.lit(SAMPLE * SAMPLE_CHARS // min(max(counts.get(toxic, 0), 1), SAMPLE))
    most = F.when(F.col("toxic") == 1, of_class(1)).otherwise(of_class(0))
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id").select("doc_id", excerpt(F.col("text"), most).alias("text"), "toxic")
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    return trained(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(np.int64), share)


def scored(docs: DataFrame, network: Network, name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: toxicity from 0 to 1.  NULL and empty texts get the score of a text without words."""
    at, kept = docs.columns.index("text"), [i for i, c in enumerate(docs.columns) if c != name]
    schema = docs.select(*(F.col(f"`{docs.columns[i]}`") for i in kept), F.lit(0.5).alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in groups(batch, at, 2048):
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), pa.array(network.scores(rows.column(at)))], names=schema.names)

    return docs.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, whatever its columns are called, without those that score THRESHOLD or more."""
    free = max(docs.columns, key=len) + "_toxicity"
    return scored(docs, learnt(docs, labels), free).where(F.col(f"`{free}`") < THRESHOLD).drop(free)


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    network = learnt(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = F.col("toxicity")
    return scored(docs, network).select("doc_id", (fold() == HELD_OUT_FOLD).alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
