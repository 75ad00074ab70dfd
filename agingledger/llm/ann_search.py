"""Approximate nearest neighbours by hierarchical small-world graphs, one for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agingledger.llm.vector_graph import BATCH, build, comparable, search
from agingledger.session import materialise

#: Vectors in a shard, about.
SHARD = 8192
#: Neighbours of a node on the lowest level and above; nodes that searches keep; nodes for each one on the next level.
DEGREE, UPPER_DEGREE, WIDTH, BUILD_WIDTH, FACTOR = 32, 16, 256, 64, 16
INDEX = "shard int, ids binary, vectors binary, levels array<struct<nodes: binary, neighbours: binary, entry: int>>"


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors, with one more component, whose nearness to a query's direction orders as the inner product does."""
    scaled = points / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.concatenate([scaled, rest[:, None]], axis=1).astype(np.float32)


def closed(points: np.ndarray) -> np.ndarray:
    """``points`` and a zero row, which stands for missing nodes."""
    return np.vstack([points, np.zeros((1, points.shape[1]), points.dtype)])


def index(vectors: DataFrame, shards: int, copies: int, longest: float) -> DataFrame:
    """A row for each shard: its ids, its vectors and its graph's levels as flat arrays, lowest level first.

    Equal vectors share a shard.  Of these only the ``copies`` smallest ids can
    be among a query's nearest, so no more are stored, and the graph holds one.
    """
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = vectors.withColumn("copy", order).where(F.col("copy") <= copies).withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(part["embedding"].to_numpy())
        _, distinct = np.unique(points, axis=0, return_index=True)
        units = lifted(points[distinct], longest)
        height = np.minimum(np.random.default_rng(len(part)).geometric(1 - 1 / FACTOR, len(distinct)), 8)
        levels = []
        for level in range(1, height.max() + 1):
            nodes = np.flatnonzero(height >= level)
            neighbours, entry = build(closed(units[nodes]), DEGREE if level == 1 else UPPER_DEGREE, 1.0, BUILD_WIDTH)
            levels.append({"nodes": nodes.astype(np.int32).tobytes(), "neighbours": neighbours.astype(np.int32).tobytes(), "entry": entry})
        # Copies follow the distinct vectors, in the order of these.
        row = {"shard": part["shard"].iloc[0], "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "vectors": points.tobytes(), "levels": levels}
        return pd.DataFrame([row])

    return rows.select("shard", "vec_id", "embedding").groupBy("shard").applyInPandas(run, INDEX)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = WIDTH) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with the largest inner product.

    Both tables have vec_id and embedding; a query's own id is no result.  Ties
    go to the smaller vec_id.  With fewer than ``k`` other vectors all are given.
    Vectors that ``comparable`` leaves out neither ask nor answer.  Blocks of
    queries meet every shard's stored graph, and the shards' results are merged.
    """
    spark = vectors.sparkSession
    usable = materialise(comparable(vectors), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = usable.agg(F.count("*"), F.max(norm)).first()
    result = "query_id long, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = -(-count // SHARD)
    graphs = materialise(index(usable, shards, k + 1, longest), "vector-graphs")
    asked = comparable(queries)
    blocks = -(-asked.count() // BATCH) or 1
    size = usable.select(F.size("embedding")).first()[0]
    packed = (
        asked.where(F.size("embedding") == size)
        .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("vec_id", "embedding"))).alias("queries"))
        .select("queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield answers(row.queries, row.ids, row.vectors, row.levels, longest, k, width)

    found = packed.join(graphs, "shard").mapInPandas(run, result)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def answers(queries: list[dict], ids: bytes, vectors: bytes, levels: list, longest: float, k: int, width: int) -> pd.DataFrame:
    """(query_id, vec_id, score): the ``k`` best vectors of one shard for each query of a block, in one table."""
    ids = np.frombuffer(ids, np.int64)
    points = np.frombuffer(vectors).reshape(len(ids), -1)
    _, distinct, same = np.unique(points, axis=0, return_index=True, return_inverse=True)
    units = closed(lifted(points[distinct], longest))
    asked = np.array([q["embedding"] for q in queries])
    # All stored copies of the vectors found, scored on the original vectors.
    order = np.argsort(same.ravel(), kind="stable")
    starts = np.searchsorted(same.ravel()[order], np.arange(len(distinct) + 1))
    rows = []
    for own, query, nodes in zip([q["vec_id"] for q in queries], asked, descend(units, levels, asked, width), strict=True):
        nodes = nodes[nodes >= 0]
        copies = starts[nodes + 1] - starts[nodes]
        at = order[np.repeat(starts[nodes + 1] - np.cumsum(copies), copies) + np.arange(copies.sum())]
        at = at[ids[at] != own]
        scores = np.array([float(np.dot(points[i], query)) for i in at]) if len(at) < k else points[at] @ query
        best = np.lexsort((ids[at], -scores))[:k]
        rows.append((np.full(len(best), own), ids[at][best], scores[best]))
    query_id, vec_id, score = map(np.concatenate, zip(*rows, strict=True))
    return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})


def descend(units: np.ndarray, levels: list, queries: np.ndarray, width: int) -> np.ndarray:
    """(queries, width) nodes nearest to the queries: each level's best node is where the next one starts."""
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    unit = np.concatenate([unit, np.zeros((len(unit), 1))], axis=1).astype(np.float32)
    out = np.empty((len(unit), width), np.int64)
    for i in range(0, len(unit), BATCH):
        part, start = unit[i : i + BATCH], None
        for level in reversed(range(len(levels))):
            nodes = np.frombuffer(levels[level]["nodes"], np.int32)
            neighbours = np.frombuffer(levels[level]["neighbours"], np.int32).reshape(len(nodes) + 1, -1)
            entries = np.full(len(part), levels[level]["entry"]) if start is None else np.searchsorted(nodes, start)
            found, _ = search(closed(units[nodes]), neighbours, part, entries, 1 if level else width)
            start = nodes[found[:, 0]]
        out[i : i + BATCH] = found
    return out


def corpus_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
