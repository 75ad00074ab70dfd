"""Find near-duplicate documents by min-max hashing of their word shingles, confirmed on the full sets."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agingledger.llm.words import groups, mixed, split_words, window_hashes, word_hashes
from agingledger.operators.components import connected_components
from agingledger.session import materialise

#: Words in a shingle, and the similarity in per cent from which documents are linked.
WIDTH, LEAST = 5, 75
#: Each band joins so many minima and maxima.  At similarity 0.75 all 40 bands miss a pair once in 50,000.
BANDS, ROWS = 40, 5
#: A permutation gives two values of a signature: its minimum and its maximum.
PERMUTATIONS = BANDS * ROWS // 2
#: Documents compared with one centre in one task; larger groups are split.
GROUP = 512
#: Documents left with many candidates get a sketch of so many minima and maxima, each cut to PLANES bits.
#: At similarity 0.75 two sketches differ in 224 values on average, and in more than 290 once in a million pairs.
SKETCH_VALUES, PLANES, MOST_DIFFERENT = 1024, 3, 290


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts): the distinct shingles of text i are hashes[starts[i]:starts[i + 1]], ascending.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle as
    a whole; one without words has none.
    """
    numbers, starts, vocabulary = split_words(pc.ascii_lower(texts))
    words = word_hashes(vocabulary)[numbers] if len(numbers) else np.empty(0, np.uint64)
    lengths = np.diff(starts)
    found, owners = [], []
    for width in range(1, WIDTH + 1):
        windows = window_hashes(words, width)
        if width < WIDTH:
            docs = np.flatnonzero(lengths == width)
            found.append(mixed(windows[starts[docs]] + np.uint64(width)) if len(docs) else np.empty(0, np.uint64))
            owners.append(docs)
        else:
            counts = np.maximum(lengths - width + 1, 0)
            docs = np.repeat(np.arange(len(lengths)), counts)
            at = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[:-1], counts)
            found.append(windows[at] if len(at) else np.empty(0, np.uint64))
            owners.append(docs)
    all_hashes, all_owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(all_hashes, kind="stable")
    order = order[np.argsort(all_owners[order].astype(np.uint16 if len(lengths) < 65536 else np.int64), kind="stable")]
    h, o = all_hashes[order], all_owners[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    h, o = h[new], o[new]
    return h, np.searchsorted(o, np.arange(len(lengths) + 1))


def signature(hashes: np.ndarray, starts: np.ndarray, values: int, seed: int) -> np.ndarray:
    """(documents, values): each permutation's minima and maxima; all documents given have shingles."""
    factors = np.random.default_rng(seed).integers(1, 2**63, values // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.empty((len(starts) - 1, values), np.uint64)
    for i, factor in enumerate(factors):
        order = ((hashes ^ factor) * factor) >> np.uint64(32)
        found[:, i] = np.minimum.reduceat(order, starts[:-1])
        found[:, values // 2 + i] = np.maximum.reduceat(order, starts[:-1])
    return found


def band_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(documents, BANDS) hashes of the signature bands.  A band mixes minima and maxima of different permutations."""
    found = signature(hashes, starts, 2 * PERMUTATIONS, 7)
    picked = np.random.default_rng(8).permutation(2 * PERMUTATIONS).reshape(BANDS, ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for row in range(ROWS):
        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + found[:, picked[:, row]])
    return bands


def sketches(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, sketch array<long>) for the documents that ``nodes`` names."""
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(nodes.hint("merge"), "node").select("node", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in groups(batch, 1, 512):
                hashes, starts = shingles(rows.column(1))
                full = np.flatnonzero(np.diff(starts))
                if len(full):
                    found = signature(hashes, np.append(starts[full], starts[-1]), SKETCH_VALUES, 9)
                    bits = np.stack([(found >> np.uint64(plane)).astype(np.uint8) & 1 for plane in range(PLANES)], axis=1)
                    longs = np.packbits(bits, axis=2).reshape(len(full), -1).view(np.int64)
                    yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(full)), pa.array(list(longs), pa.list_(pa.int64()))], names=["node", "sketch"])

    return texts.mapInArrow(run, "node long, sketch array<long>")


def may_be_near(a: str, b: str) -> Column:
    """Whether two documents' sketches allow the similarity."""
    differ = lambda word: functools.reduce(
        Column.bitwiseOR, (F.col(a)[plane * SKETCH_VALUES // 64 + word].bitwiseXOR(F.col(b)[plane * SKETCH_VALUES // 64 + word]) for plane in range(PLANES))
    )
    return functools.reduce(Column.__add__, (F.bit_count(differ(word)) for word in range(SKETCH_VALUES // 64))) <= MOST_DIFFERENT


SIGNED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_hash", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole shingle set, and the band hashes; both NULL without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in groups(batch, 1):
                hashes, starts = shingles(rows.column(1))
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                digests = np.full(len(sizes), None, object)
                bands = np.full(len(sizes), None, object)
                if len(full):
                    own = np.append(starts[full], starts[-1])
                    sums = [np.add.reduceat(mixed(hashes ^ np.uint64(salt)), own[:-1]) for salt in (1, 2)]
                    packed = np.stack([*sums], axis=1).tobytes()
                    digests[full] = [packed[i * 16 : i * 16 + 16] for i in range(len(full))]
                    bands[full] = list(band_hashes(hashes, own).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=SIGNED.names,
                )

    return docs.select("doc_id", "text").mapInArrow(run, SIGNED)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (centre, other) whose full shingle sets reach the similarity.

    Each text is shuffled once to its pairs.  The documents of a centre with many
    pairs are split into groups, each with its own copy of the centre's text.
    """
    counted = pairs.groupBy("centre").count().select("centre", F.ceil(F.col("count") / GROUP).cast("int").alias("parts"))
    others = pairs.join(counted, "centre").select(F.col("other").alias("doc_id"), "centre", F.pmod(F.hash("other"), F.col("parts")).alias("part"), F.lit(1).alias("place"))
    centres = counted.select(F.col("centre").alias("doc_id"), "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("place"))
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    # The same plan at any size: the documents that have a pair grow with the corpus.
    routed = texts.join(others.union(centres).hint("merge"), "doc_id").select("centre", "part", "place", "doc_id", "text")
    routed = routed.repartition("centre", "part").sortWithinPartitions("centre", "part", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sets = None, []
        for batch in batches:
            for rows in groups(batch, 4, 512):
                hashes, starts = shingles(rows.column(4))
                out = []
                for i, (centre, part, place, doc) in enumerate(zip(*(rows.column(c).to_pylist() for c in range(4)), strict=True)):
                    own = hashes[starts[i] : starts[i + 1]]
                    if (centre, part) != group:
                        group, sets = (centre, part), []
                    if place == 0:
                        sets.append(own.copy())
                    elif any(alike(s, own) for s in sets):
                        out.append((centre, doc))
                yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return routed.mapInArrow(run, "a long, b long")


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets have at least LEAST per cent of their union in common."""
    if not len(a) or not len(b):
        return False
    places = np.searchsorted(a, b)
    both = int(np.count_nonzero(a[np.minimum(places, len(a) - 1)] == b))
    return 100 * both >= LEAST * (len(a) + len(b) - both)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach.  Documents with equal
    shingle sets are one node of the graph.  In each bucket of a band, all others
    are first compared with the smallest id.  Pairs of a bucket that this leaves
    in different components are then compared too if their sketches allow a link, so
    no link between components is lost, while a group of copies costs one
    comparison each.

    NULL and empty texts have no shingles and link with nothing.  Rows that
    repeat a doc_id count as one document.  Rows with a NULL doc_id link with
    nothing, have a NULL component and are kept.
    """
    found = materialise(signed(docs), "signatures")
    sets = found.where("doc_id is not null and set_hash is not null")
    # The set's first document stands for it.  All its rows agree on the bands.
    nodes = sets.groupBy("set_hash").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    nodes = materialise(nodes, "shingle-sets")
    members = nodes.select(F.posexplode("bands").alias("band", "bucket"), "node", "n")
    lone = members.groupBy("band", "bucket").agg(F.min(F.struct("node", "n")).alias("centre"), F.count("*").alias("size")).where("size > 1")
    shared = materialise(members.join(lone, ["band", "bucket"]), "shared-buckets")
    near_size = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * LEAST
    stars = shared.where((F.col("node") != F.col("centre.node")) & near_size(F.col("n"), F.col("centre.n")))
    first = materialise(stars.select(F.col("centre.node").alias("centre"), F.col("node").alias("other")).distinct(), "centre-pairs")
    links = materialise(confirmed(first, docs), "links")
    grouped = connected_components(links)

    placed = shared.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    middle = grouped.select(F.col("node").alias("centre_node"), F.col("component").alias("centre_component"))
    placed = placed.withColumn("centre_node", F.col("centre.node")).join(middle, "centre_node", "left").withColumn("centre_component", F.coalesce("centre_component", "centre_node"))
    placed = materialise(placed.select("band", "bucket", "node", "n", "component", "centre_node", "centre_component"), "placed")
    outside = placed.where("component != centre_component")
    open_ = materialise(placed.join(outside.select("band", "bucket").distinct(), ["band", "bucket"]), "open-buckets")
    sketched = open_.join(materialise(sketches(docs, open_.select("node").distinct()).distinct(), "sketches"), "node").join(nodes.select("node", "bands"), "node")
    # A pair that shares several buckets is looked at in the first.
    first_shared = F.array_position(F.zip_with("x.bands", "y.bands", lambda p, q: p == q), True) == F.col("x.band") + 1
    others_in_bucket = (F.col("x.band") == F.col("y.band")) & (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
    rest = sketched.where("component != centre_component").alias("x").join(
        sketched.where("node != centre_node").alias("y"), others_in_bucket & near_size(F.col("x.n"), F.col("y.n")) & first_shared & may_be_near("x.sketch", "y.sketch")
    )
    rest = materialise(rest.select(F.least("x.node", "y.node").alias("centre"), F.greatest("x.node", "y.node").alias("other")).distinct(), "other-pairs")
    if not rest.isEmpty():
        links = materialise(links.union(confirmed(rest, docs)), "links")
    same = sets.join(nodes.select("set_hash", "node"), "set_hash").where("doc_id != node").select("doc_id", "node")
    components = connected_components(links.union(same))
    joined = found.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat a kept doc_id are reduced to one.
    """
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(dropped, F.col("doc_id") == F.col("_gone"), "left_anti")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.length("text").desc(), F.xxhash64("text")))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again"))
    if repeated.isEmpty():
        return kept
    marked = kept.join(repeated, F.col("doc_id") == F.col("_again"), "left")
    single = marked.where("_again is not null").withColumn("_first", first).where("_first = 1").drop("_first")
    return marked.where("_again is null").union(single).drop("_again")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
