"""Find near-duplicate vectors by range search in a flat graph with pruned neighbour lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.llm.vector_graph import BATCH, build, comparable, search
from agingledger.operators.components import connected_components
from agingledger.session import materialise

LEAST = 0.95
#: Vectors that the cluster centres are fitted on, and centres at most.
SAMPLE, MOST_CENTRES = 20_000, 2048
#: Vectors of a cluster, about; larger clusters are split into blocks of at most half of SHARD, which meet in pairs.
CLUSTER, SHARD = 1500, 8192
#: Clusters whose graphs a vector joins.
OVERLAP = 2
#: Vectors of a cluster, and vectors near its border, that are compared at once.
OWN, NEAR = 8192, 32_768
DEGREE, SLACK, WIDTH = 24, 1.2, 32


def centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``count`` clusters of unit vectors."""
    rng = np.random.default_rng(0)
    found = points[rng.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(points @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 0, sums / np.maximum(norms, 1e-12), found)
    return found


def in_clusters(units: DataFrame, found: np.ndarray) -> DataFrame:
    """``units`` with ``cluster``: a row for each of the nearest OVERLAP clusters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(np.stack(batch["unit"].to_numpy()) @ found.T), axis=1)[:, :OVERLAP]
                yield pd.concat([batch.assign(cluster=near[:, i]) for i in range(near.shape[1])])

    return units.mapInPandas(run, "vec_id long, unit array<double>, cluster int")


def graph_shards(members: DataFrame, most: int = SHARD) -> DataFrame:
    """``members`` with ``first`` and ``second``: blocks of each cluster in pairs, so any two members share a shard."""
    sizes = members.groupBy("cluster").count().select("cluster", F.ceil(F.col("count") * 2 / most).cast("int").alias("blocks"))
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "cluster").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("vec_id", "unit", "cluster", "block", other).select(
        "vec_id", "unit", "cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )


def shard_edges(part: pd.DataFrame) -> pd.DataFrame:
    """The neighbour lists of one shard's graph, as (a, b) pairs."""
    units = np.stack(part["unit"].to_numpy())
    ids = part["vec_id"].to_numpy()
    neighbours, _ = build(np.vstack([units, np.zeros(units.shape[1])]).astype(np.float32), DEGREE, SLACK, WIDTH)
    sources, places = np.nonzero(neighbours[:-1] >= 0)
    return pd.DataFrame({"a": ids[sources], "b": ids[neighbours[sources, places]]})


def smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``count`` nodes that links between ``a`` and ``b`` reach from each node."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def groups_found(members: DataFrame, edges: DataFrame, least: float) -> DataFrame:
    """(a, b): each linked vector with the smallest one of its group in a shard.

    Links are found by range search in the union of the shards' graphs: each
    shard walks the united neighbour lists of its own vectors, so what another
    shard linked is followed here too.  A group of near copies gives a row for
    each member, not for each pair.
    """
    keys = ["cluster", "first", "second"]
    lists = edges.groupBy("a").agg(F.collect_set("b").alias("near")).withColumnRenamed("a", "vec_id")
    rows = members.join(lists, "vec_id")

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        ids = part["vec_id"].to_numpy()
        exact = np.stack(part["unit"].to_numpy())
        units = np.vstack([exact, np.zeros(exact.shape[1])]).astype(np.float32)
        sizes = part["near"].map(len).to_numpy()
        near = np.concatenate(part["near"].to_numpy())
        places = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        places = np.where(ids[places] == near, places, -1)
        neighbours = np.full((len(ids) + 1, max(int(sizes.max()), 1)), -1)
        span = np.arange(neighbours.shape[1]) < sizes[:, None]
        neighbours[:-1][span] = places
        medoid = int(np.argmax(exact @ exact.mean(axis=0)))
        out = []
        for i in range(0, len(ids), BATCH):
            asked = np.arange(i, min(i + BATCH, len(ids)))
            nodes, sims = search(units, neighbours, units[asked], np.full(len(asked), medoid), WIDTH, radius=least - 0.01)
            query, at = np.nonzero((sims >= least - 1e-4) & (nodes != asked[:, None]))
            a, b = asked[query], nodes[query, at]
            sure = np.einsum("pd,pd->p", exact[a], exact[b]) >= least
            out.append(np.stack([a[sure], b[sure]]))
        root = smallest_reached(len(ids), *np.concatenate(out, axis=1))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return rows.groupBy(*keys).applyInPandas(run, "a long, b long").distinct()


def near_borders(units: DataFrame, found: np.ndarray, least: float) -> DataFrame:
    """``units`` with ``cluster`` and ``own``: a row for the nearest cluster, and one for each whose border is near.

    Two vectors with a cosine of ``least`` lie at most sqrt(2 - 2 * least) apart.
    If their nearest clusters differ, one of them is within half of that of the
    border between the two clusters, so it has a row in the other's cluster.
    """
    half = np.sqrt((1 - least) / 2)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = np.sqrt(np.maximum((found**2).sum(axis=1)[:, None] + (found**2).sum(axis=1) - 2 * found @ found.T, 0))
        for batch in batches:
            for i in range(0, len(batch), 1024):
                some = batch.iloc[i : i + 1024]
                sims = np.stack(some["unit"].to_numpy()) @ found.T
                nearest = np.argmax(sims, axis=1)
                rows, clusters = np.nonzero(sims >= sims.max(axis=1, keepdims=True) - half * apart[nearest] - 1e-9)
                yield some.iloc[rows].assign(cluster=clusters, own=clusters == nearest[rows])

    return units.mapInPandas(run, "vec_id long, unit array<double>, cluster int, own boolean")


def groups_across(placed: DataFrame, least: float) -> DataFrame:
    """(a, b): vectors linked across a border, each with the smallest one of its group; ``placed`` is from near_borders.

    All vectors near a cluster's border are compared with all of the cluster's own.
    """
    count = lambda test, most: F.ceil(F.count(F.when(test, 1)) / most).cast("int")
    sizes = placed.groupBy("cluster").agg(count(F.col("own"), OWN).alias("blocks"), count(~F.col("own"), NEAR).alias("parts"))
    here, there = F.when(F.col("own"), F.col("blocks")).otherwise(F.col("parts")), F.when(F.col("own"), F.col("parts")).otherwise(F.col("blocks"))
    dealt = (
        placed.join(F.broadcast(sizes.where("blocks > 0 AND parts > 0")), "cluster")
        .withColumn("here", F.pmod(F.xxhash64("vec_id"), here).cast("int"))
        .withColumn("there", F.explode(F.sequence(F.lit(0), there - 1)))
    )
    block, part = F.when(F.col("own"), F.col("here")).otherwise(F.col("there")), F.when(F.col("own"), F.col("there")).otherwise(F.col("here"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, units, own = rows["vec_id"].to_numpy(), np.stack(rows["unit"].to_numpy()), rows["own"].to_numpy()
        inside, outside = np.flatnonzero(own), np.flatnonzero(~own)
        root = np.arange(len(ids))
        for i in range(0, len(outside), 1024):
            asked = outside[i : i + 1024]
            a, b = np.nonzero(units[asked] @ units[inside].T >= least)
            if len(a):
                root = smallest_reached(len(ids), np.concatenate([asked[a], np.arange(len(ids))]), np.concatenate([inside[b], root]))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return dealt.select("vec_id", "unit", "own", "cluster", block.alias("block"), part.alias("part")).groupBy("cluster", "block", "part").applyInPandas(run, "a long, b long")


def linked_counts(units: DataFrame, components: DataFrame, least: float, block: int = 1024) -> DataFrame:
    """(vec_id, n_near): how many vectors of its component link with each one, itself and all copies included.

    A component is compared block by block; each pair of blocks is a row of its own, so that a large one is shared out.
    """
    placed = units.join(components, F.col("vec_id") == F.col("node")).select("vec_id", "unit", "copies", "component")
    blocks = placed.groupBy("component").count().select("component", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    packed = (
        placed.join(blocks, "component")
        .groupBy("component", "blocks", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "unit", "copies")).alias("rows"))
    )
    packed = materialise(packed, "component-blocks")
    others = packed.select("component", "block", F.col("rows").alias("others"))
    asked = packed.select("component", "rows", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = asked.join(others, ["component", "block"]).select("rows", "others")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, others in zip(batch["rows"], batch["others"], strict=True):
                a, b = (np.stack([r["unit"] for r in side]) for side in (rows, others))
                copies = np.array([r["copies"] for r in others])
                yield pd.DataFrame({"vec_id": [r["vec_id"] for r in rows], "n": (a @ b.T >= least) @ copies})

    return pairs.mapInPandas(run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_near"))


def vector_links(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Vectors are linked from a cosine of ``least`` on.  n_links counts a vector's
    links, component_id is the smallest vec_id that links reach, and the vector
    of that id is kept.  Vectors that ``comparable`` leaves out link with
    nothing; one without a vec_id has no component and is kept.

    Equal vectors are searched for once and counted as often as they occur.
    Every vector joins the graphs of its nearest clusters, the neighbour lists
    are united, and range searches from each shard's medoid find the links.
    Links between clusters are found by comparing the vectors near a border with
    all on its other side.  Within the components found, all pairs are then
    counted exactly.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    each = comparable(vectors).withColumn("norm", norm).select("vec_id", F.transform("embedding", lambda x: x / F.col("norm")).alias("unit"))
    each = materialise(each, "unit-vectors")
    distinct = materialise(each.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    lone = vectors.select(F.col("vec_id").cast("long"))
    if not total:
        return lone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    units = distinct.select("vec_id", "unit")
    sample = np.stack([r.unit for r in units.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("unit").collect()])
    count = min(MOST_CENTRES, max(1, total // CLUSTER), len(sample))
    middles = centres(sample, count)
    members = materialise(graph_shards(in_clusters(units, middles)), "graph-shards")
    edges = members.groupBy("cluster", "first", "second").applyInPandas(shard_edges, "a long, b long")
    groups = groups_found(members, edges, least)
    if count > 1:
        groups = groups.union(groups_across(materialise(near_borders(units, middles, least), "near-borders"), least)).distinct()
    components = materialise(connected_components(groups), "vector-components")
    # Each vector's first copy stands for it.
    first = distinct.where("copies > 1").select("unit", F.col("vec_id").alias("first"))
    stands = each.join(first, "unit", "left").select("vec_id", F.coalesce("first", "vec_id").alias("first"))
    found = (
        distinct.select(F.col("vec_id").alias("first"), "copies")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .join(linked_counts(distinct, components, least).withColumnRenamed("vec_id", "first"), "first", "left")
        .select("first", "component", (F.coalesce("n_near", "copies") - 1).alias("n_links"))
    )
    joined = lone.join(stands, "vec_id", "left").join(found, "first", "left")
    component = F.coalesce("component", "first", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def audited_recall(vectors: DataFrame, found: DataFrame, every: int = 100, least: float = LEAST) -> float:
    """Share of the true links of every ``every``-th vector that ``found`` counts; compares with all rows in blocks."""
    usable = comparable(vectors)
    asked = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).limit(10_000).toPandas()
    if not len(asked):
        return 1.0
    unit = lambda column: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(np.stack(column.to_numpy()))
    queries, ids = unit(asked["embedding"]), asked["vec_id"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = (queries @ unit(batch["embedding"]).T >= least) & (ids[:, None] != batch["vec_id"].to_numpy())
                yield pd.DataFrame({"vec_id": ids, "n": near.sum(axis=1)})

    true = usable.mapInPandas(run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    all_, hit = true.join(found, "vec_id").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
    return hit / all_ if all_ else 1.0


def corpus_vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group and the number of links of every vector, and the share of true links found by the audit."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = materialise(vector_links(vectors), "vector-links")
    return found.withColumn("audited_recall", F.lit(audited_recall(vectors, found)))
