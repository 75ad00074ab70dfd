"""Rank documents for many short texts at once: one automaton of all their terms reads every document."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A term is a run of digits, Latin letters and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How each byte of a UTF-8 text is read: those of terms in lower case, all others as a blank.
READ = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Pairs of item and term that are searched for at once, about; more of them take several passes over the documents.
MOST_PAIRS = 500_000
#: Scores of documents and terms that are added up at once, about.
AT_ONCE = 2_000_000
#: How strongly a document's length counts, in per cent.
LENGTH_WEIGHT = 90
FOUND = "item_id long, doc_id long, score long"
#: Keys of the counts that belong to no term.
DOCUMENTS, TERMS = -1, -2


@dataclass(frozen=True)
class Items:
    """Items and their terms: those of item i are terms[starts[i]:starts[i + 1]], as numbers of the automaton."""

    ids: list[int | None]
    starts: np.ndarray
    terms: np.ndarray
    automaton: ahocorasick.Automaton
    count: int


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): the distinct terms of each item; rows that repeat an id are read as one item."""
    term = F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    return items.select(F.col("item_id").cast("long"), term.alias("term")).select("item_id", F.translate("term", ascii_uppercase, ascii_lowercase).alias("term")).distinct()


def compiled(pairs: list[tuple[int | None, str]]) -> Items:
    """The automaton finds terms between blanks, so that no part of a longer term matches."""
    numbers: dict[str, int] = {}
    by_item: dict[int | None, list[int]] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for item, term in pairs:
        if term not in numbers:
            numbers[term] = len(numbers)
            automaton.add_word(f" {term} ", numbers[term])
        by_item.setdefault(item, []).append(numbers[term])
    automaton.make_automaton()
    starts = np.cumsum([0, *map(len, by_item.values())])
    return Items(list(by_item), starts[:-1], np.concatenate(list(by_item.values())), automaton, len(numbers))


def occurrences(items: Items, text: str) -> tuple[int, dict[int, int]]:
    """(number of terms in the text, how often each of the items' terms occurs)."""
    read = b" " + text.encode().translate(READ) + b" "
    blank = np.frombuffer(read, np.uint8) == 32
    return int(np.count_nonzero(blank[:-1] & ~blank[1:])), Counter(map(itemgetter(1), items.automaton.iter(read.decode())))


def best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` first rows of each item; ``found`` has item, falling score, whether the id is missing, and id."""
    order = np.lexsort(found[::-1])
    found = [column[order] for column in found]
    first = np.arange(len(order)) - np.searchsorted(found[0], found[0]) < k
    return [column[first] for column in found]


def search_part(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """Each item's ``k`` best documents, as FOUND, from each task: one pass counts terms over all documents, one scores."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(shared.value.count, np.int64), 0, 0
        for batch in batches:
            for text in batch.column(1):
                n, hits = occurrences(shared.value, text.as_py() or "")
                holding[list(hits)] += 1
                documents, terms = documents + (n > 0), terms + n
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, TERMS, *held]), pa.array([documents, terms, *holding[held]])], names=["term", "n"])

    counts = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, terms = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(items.count)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        rows = max(AT_ONCE // len(asked.terms), 1)
        least = np.ones(len(asked.ids), np.int64)
        kept = [np.empty(0, np.int64)] * 4
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                values = np.zeros((part.num_rows, asked.count), np.int64)
                for row, text in enumerate(part.column(1)):
                    n, hits = occurrences(asked, text.as_py() or "")
                    if hits:
                        at, tf = np.fromiter(hits, np.int64, len(hits)), np.fromiter(hits.values(), np.int64, len(hits))
                        length = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * documents // terms
                        values[row, at] = weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                scores = np.add.reduceat(values[:, asked.terms], asked.starts, axis=1)
                row, item = np.nonzero(scores >= least)
                ids = part.column(0).cast(pa.int64())
                missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                kept = best([np.concatenate(c) for c in zip(kept, (item, -scores[row, item], missing[row].astype(np.int64), ids[row]), strict=True)], k)
                full, size = np.unique(kept[0], return_counts=True)
                last = np.cumsum(size) - 1
                least[full[size == k]] = -kept[1][last[size == k]]
        item, below, missing, ids = kept
        yield pa.RecordBatch.from_arrays([pa.array(asked.ids, pa.int64()).take(pa.array(item)), pa.array(ids, mask=missing == 1), pa.array(-below)], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A document scores
    for each distinct term of the item that it holds: more for rare terms, for
    more occurrences and in shorter documents.  Equal scores go by doc_id, a NULL
    id last.  NULL and empty texts have no terms; an item without terms, or whose
    terms occur nowhere, has no row.  Each row of ``docs`` is a document of its own.

    The automaton goes to every task, so it holds at most about MOST_PAIRS terms
    of items; further items take further passes.
    """
    docs = docs.select("doc_id", "text")
    pairs = item_terms(items)
    parts = -(-pairs.count() // MOST_PAIRS)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for i in range(parts):
        part = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == i).orderBy("item_id", "term").collect()
        if part:
            found = found.union(search_part(docs, compiled(part), k))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def corpus_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
