"""Remove passages that earlier documents hold already, found by anchors at difference-cover positions.

A passage counts from WINDOW words on.  Hashing every window of the corpus would
move far more data than the texts themselves.  Instead, windows of ANCHOR words
are hashed, and only at positions whose remainder by PERIOD is in COVER.  For any
two positions there is a shift below PERIOD after which both remainders are in
the cover, so two equal passages always share an anchor at the same place within
them.  Only around shared anchors are the full windows then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.llm.words import groups, mixed, split_words, window_hashes, word_hashes

WINDOW, ANCHOR = 13, 7
PERIOD, COVER = 7, (0, 1, 3)
#: Bytes of text whose hashes meet in one task.
BUCKET_BYTES = 48_000_000
LEAST_BUCKETS = 16
#: Anchors only choose where to compare full windows, so 48 of their bits do.
ANCHOR_BITS = np.uint64(0xFFFFFFFFFFFF)
#: Stands for a missing doc_id: such documents come last.
NO_ID = 2**63 - 1


def anchors(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, documents, positions among all words) of the anchors of documents that hold a window."""
    lengths = np.diff(starts)
    docs = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.arange(len(words)) - starts[docs]
    chosen = np.isin(inside % PERIOD, COVER) & (inside + ANCHOR <= lengths[docs]) & (lengths[docs] >= WINDOW)
    at = np.flatnonzero(chosen)
    return window_hashes(words, ANCHOR)[at] & ANCHOR_BITS if len(at) else np.empty(0, np.uint64), docs[at], at


def windows_near(words: np.ndarray, starts: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, documents, positions) of the full windows that contain an anchor at one of the ``shared`` positions."""
    lengths = np.diff(starts)
    docs = np.repeat(np.arange(len(lengths)), lengths)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.maximum(shared - (WINDOW - ANCHOR), 0), 1)
    np.add.at(change, shared + 1, -1)
    near = np.cumsum(change[:-1]) > 0
    inside = np.arange(len(words)) - starts[docs]
    at = np.flatnonzero(near & (inside + WINDOW <= lengths[docs]))
    return window_hashes(words, WINDOW)[at] if len(at) else np.empty(0, np.uint64), docs[at], at


def packed(keys: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of ``keys``, each as one binary value."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * 8
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary())


def first_sights(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort distinct (key, doc) pairs; tell each key's first one and whether the key has several documents."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new = new_key.copy()
    new[1:] |= docs[1:] != docs[:-1]
    keys, docs, first = keys[new], docs[new], new_key[new]
    counts = np.diff(np.append(np.flatnonzero(first), len(keys)))
    return keys, docs, first, np.repeat(counts > 1, counts)


def by_document(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(documents, packed keys): one entry for each document."""
    order = np.argsort(docs, kind="stable")
    keys, docs = keys[order], docs[order]
    ends = np.append(np.flatnonzero(docs[1:] != docs[:-1]) + 1, len(docs)) if len(docs) else np.empty(0, np.int64)
    return docs[ends - 1] if len(ends) else docs, packed(keys, ends)


#: ``settled`` rows already are answers; the others ask for each key's documents.
SIGHTS = "bucket int, settled boolean, keys binary, docs binary, many binary"


def sights(keys: np.ndarray, docs: np.ndarray, buckets: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Rows that carry one slice's keys to their buckets, each key once, with its smallest document.

    What the slice itself shows is settled here, so a key that a third of all
    documents hold reaches its bucket once a slice.
    """
    keys, docs, first, many = first_sights(keys, docs)
    done = many & ~first if earlier else many
    who, lists = by_document(keys[done], docs[done])
    if len(who):
        nothing = pa.nulls(len(who), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(who % buckets, pa.int32()), pa.array(np.ones(len(who), bool)), lists, packed(who, np.arange(1, len(who) + 1)), nothing], names=SIGHT_NAMES
        )
    keys, docs, many = keys[first], docs[first], many[first]
    home = (mixed(keys) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((docs, home))
    keys, docs, many, home = keys[order], docs[order], many[order], home[order]
    cuts = np.searchsorted(home, np.arange(buckets + 1))
    rows = [(i, False, keys[a:b].tobytes(), docs[a:b].tobytes(), np.packbits(many[a:b]).tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    if rows:
        kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=SIGHT_NAMES)


SIGHT_NAMES = [c.split()[0] for c in SIGHTS.split(", ")]


def answers(seen: DataFrame, earlier: bool) -> DataFrame:
    """(doc, keys): each document's keys that another document holds too; with ``earlier``, one with a smaller id."""

    def run(table: pa.Table) -> pa.Table:
        settled = table.filter(table["settled"])
        asked = table.filter(pc.invert(table["settled"]))
        keys = np.frombuffer(b"".join(asked["keys"].to_pylist()), np.uint64)
        docs = np.frombuffer(b"".join(asked["docs"].to_pylist()), np.int64)
        counts = [len(k) // 8 for k in asked["keys"].to_pylist()]
        many = [np.unpackbits(np.frombuffer(m, np.uint8), count=n) for m, n in zip(asked["many"].to_pylist(), counts, strict=True)]
        known = np.concatenate(many).astype(bool) if many else np.empty(0, bool)
        order = np.lexsort((docs, keys))
        keys, docs, known = keys[order], docs[order], known[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        if earlier:
            found = docs > np.repeat(docs[starts], sizes)
        else:
            several = docs[starts] != docs[starts + sizes - 1]
            if len(starts):
                several |= np.logical_or.reduceat(known, starts)
            found = np.repeat(several, sizes) & ~known
        who, lists = by_document(keys[found], docs[found])
        own = np.frombuffer(b"".join(settled["docs"].to_pylist()), np.int64)
        return pa.table({"doc": np.concatenate([own, who]), "keys": pa.chunked_array([*settled["keys"].chunks, lists], pa.binary())})

    return seen.groupBy("bucket").applyInArrow(run, "doc long, keys binary")


def listed(keys: pa.Array, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, documents): what the lists of packed keys hold, by row."""
    found, docs = [], []
    for i, lists in enumerate(keys.to_pylist()):
        if lists:
            own = np.frombuffer(b"".join(lists), np.uint64)
            found.append(own)
            docs.append(np.full(len(own), i))
    return (np.concatenate(found), np.concatenate(docs)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))


def among(keys: np.ndarray, docs: np.ndarray, held: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Whether each (key, document) is one of the (held, holders)."""
    salt = lambda d: mixed(d.astype(np.uint64) + np.uint64(1))
    return np.isin(keys ^ salt(docs), held ^ salt(holders))


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    numbers, starts, vocabulary = split_words(texts)
    return (word_hashes(vocabulary)[numbers] if len(numbers) else np.empty(0, np.uint64)), starts


def mapped(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on each slice of bounded text size; column 1 is the text."""
    return lambda batches: (out for batch in batches for rows in groups(batch, 1) for out in work(rows))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text); kept has the remaining words.

    A word goes if a window of 13 words around it also starts in a document with
    a smaller doc_id, as the texts were given.  Passages repeated within one
    document stay, and so do rows that repeat a doc_id.  Texts without words give
    an empty ``kept``.  Rows without a doc_id come after all others and lose what
    those hold.  Texts are shuffled once; both comparisons read that shuffle.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))

    def anchor_sights(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, starts = hashed(rows.column(1))
        keys, own, _ = anchors(words, starts)
        yield from sights(keys, rows.column(0).to_numpy()[own], buckets, earlier=False)

    def window_sights(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        held, holders = listed(rows.column(2), rows.num_rows)
        if len(held):
            words, starts = hashed(rows.column(1))
            keys, own, at = anchors(words, starts)
            keys, own, _ = windows_near(words, starts, at[among(keys, own, held, holders)])
            yield from sights(keys, rows.column(0).to_numpy()[own], buckets, earlier=True)

    def cut(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        held, holders = listed(rows.column(2), rows.num_rows)
        gone: dict[int, np.ndarray] = {}
        if len(held):
            touched = np.unique(holders)
            words, starts = hashed(rows.column(1).take(pa.array(touched)))
            own = np.repeat(np.arange(len(touched)), np.diff(starts))[: max(len(words) - WINDOW + 1, 0)]
            inside = np.arange(len(own)) - starts[own]
            whole = inside + WINDOW <= np.diff(starts)[own]
            hit = np.flatnonzero(whole & among(window_hashes(words, WINDOW), touched[own], held, holders))
            change = np.zeros(len(words) + 1, np.int64)
            change[hit] += 1
            change[hit + WINDOW] -= 1
            covered = np.cumsum(change[:-1]) > 0
            gone = {int(d): covered[starts[i] : starts[i + 1]] for i, d in enumerate(touched)}
        counts, removed, kept = [], [], []
        for i, text in enumerate(rows.column(1)):
            parts = (text.as_py() or "").encode().split()
            counts.append(len(parts))
            if i in gone:
                parts = [parts[k] for k in np.flatnonzero(~gone[i])]
            removed.append(counts[-1] - len(parts))
            kept.append(b" ".join(parts))
        ids = rows.column(0)
        ids = pc.if_else(pc.equal(ids, NO_ID), pa.scalar(None, pa.int64()), ids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    def told(found: DataFrame) -> DataFrame:
        lists = found.groupBy("doc").agg(F.collect_list("keys").alias("keys"))
        return texts.join(lists, "doc", "left")

    near = told(answers(texts.mapInArrow(mapped(anchor_sights), SIGHTS), earlier=False))
    near = near.select("doc", F.when(F.col("keys").isNotNull(), F.col("text")).alias("text"), "keys")
    repeats = told(answers(near.mapInArrow(mapped(window_sights), SIGHTS), earlier=True))
    return repeats.select("doc", "text", "keys").mapInArrow(mapped(cut), "doc_id long, n_words long, n_removed long, kept string")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are repeats of earlier documents, and a digest of the words that stay."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
