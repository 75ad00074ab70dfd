"""Neighbour graphs over unit vectors as flat arrays, and greedy search in them for many queries at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nodes added, and queries answered, at once.
BATCH = 512
#: A search step looks at the neighbours of at least so many nodes, or of this part of the nodes that it keeps.
AT_ONCE, PART_AT_ONCE = 4, 16


def comparable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>): vectors that take part in comparisons.

    Left out are NULL ids and vectors, vectors with NULL, infinite or undefined
    components, zero vectors, and those of another length than most.  Of rows
    that repeat a vec_id, the smallest vector counts.
    """
    usable: Column = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & usable)
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("embedding") == (common.length if common else 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, radius: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, similarities), each (queries, width), best first: greedy search from one entry node for each query.

    Follows the neighbours of the best nodes not yet looked at until all of the
    best ``width`` are.  Missing results are -1.  With a ``radius``, a query's
    list grows as long as all of it lies within that similarity.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows[:, 0], entries] = True
    nodes = np.full((n, width), -1)
    nodes[:, 0] = entries
    sims = np.full((n, width), -np.inf, np.float32)
    sims[:, 0] = np.einsum("qd,qd->q", queries, vectors[entries])
    looked = np.ones((n, width), bool)
    looked[:, 0] = False
    busy = np.arange(n)
    while len(busy):
        if radius <= 1 and (sims[:, -1] >= radius).any():
            grow = nodes.shape[1]
            nodes = np.pad(nodes, ((0, 0), (0, grow)), constant_values=-1)
            sims = np.pad(sims, ((0, 0), (0, grow)), constant_values=-np.inf)
            looked = np.pad(looked, ((0, 0), (0, grow)), constant_values=True)
        best = np.argsort(looked[busy], axis=1, kind="stable")[:, : max(AT_ONCE, nodes.shape[1] // PART_AT_ONCE)]
        open_ = ~looked[busy[:, None], best]
        looked[busy[:, None], best] = True
        found = np.where(open_[:, :, None], neighbours[nodes[busy[:, None], best]], -1).reshape(len(busy), -1)
        found = np.where(seen[busy[:, None], found], -1, found)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[busy[:, None], found] = True
        # Most neighbours were seen before; room is kept only for the new ones.
        found = np.sort(found, axis=1)[:, -max(1, (found >= 0).sum(axis=1).max()) :]
        near = np.einsum("qkd,qd->qk", vectors.take(found, axis=0), queries[busy])
        near[found < 0] = -np.inf
        all_sims = np.concatenate([sims[busy], near], axis=1)
        order = np.argsort(-all_sims, axis=1, kind="stable")[:, : nodes.shape[1]]
        at = np.arange(len(busy))[:, None]
        nodes[busy] = np.concatenate([nodes[busy], found], axis=1)[at, order]
        looked[busy] = np.concatenate([looked[busy], found < 0], axis=1)[at, order]
        sims[busy] = all_sims[at, order]
        busy = busy[~looked[busy].all(axis=1)]
    return nodes, sims


def pruned(vectors: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """(owners, degree) neighbours chosen from ``candidates`` (-1: none): near ones in different directions.

    Takes the nearest candidate and drops those that are closer to it than to
    the owner, by the factor ``slack``, and so on.  Free places go to the nearest
    of the dropped.
    """
    candidates = np.sort(np.where(candidates == owners[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates = np.sort(candidates, axis=1)[:, -max(1, (candidates >= 0).sum(axis=1).max()) :]
    points = vectors.take(candidates, axis=0)
    sims = np.einsum("ocd,od->oc", points, vectors[owners])
    sims[candidates < 0] = -np.inf
    score, rows = sims.copy(), np.arange(len(owners))
    taken = np.zeros(sims.shape, bool)
    for _ in range(min(degree, sims.shape[1])):
        pick = np.argmax(score, axis=1)
        live = score[rows, pick] > -np.inf
        if not live.any():
            break
        taken[rows[live], pick[live]] = True
        close = slack * (1 - np.einsum("ocd,od->oc", points, points[rows, pick])) <= 1 - sims
        score[close & live[:, None]] = -np.inf
        score[rows, pick] = -np.inf
    order = np.argsort(-(sims + 4 * taken), axis=1, kind="stable")[:, :degree]
    chosen = candidates[rows[:, None], order]
    return np.pad(chosen, ((0, 0), (0, degree - chosen.shape[1])), constant_values=-1)


def build(vectors: np.ndarray, degree: int, slack: float, width: int, seed: int = 0) -> tuple[np.ndarray, int]:
    """(neighbours, entry): a flat graph over ``vectors`` (a zero row at the end), built by adding nodes in batches.

    Each batch is searched in the graph so far and compared within itself; the
    nodes found are pruned to ``degree`` and linked back.  The entry is the
    node nearest to the mean.
    """
    n = len(vectors) - 1
    neighbours = np.full((n + 1, degree), -1)
    order = np.random.default_rng(seed).permutation(n)
    entry = int(np.argmax(vectors[:n] @ vectors[:n].mean(axis=0)))
    order = np.concatenate([[entry], order[order != entry]])
    done = 0
    while done < n:
        batch = order[done : done + min(max(done, 2 * degree), BATCH)]
        peers = vectors[batch] @ vectors[batch].T
        close = batch[np.argsort(-peers, axis=1)[:, : degree + 1]]
        if done:
            found, _ = search(vectors, neighbours, vectors[batch], np.full(len(batch), entry), width)
            close = np.concatenate([close, found], axis=1)
        neighbours[batch] = pruned(vectors, batch, close, degree, slack)
        sources, targets = np.repeat(batch, degree), neighbours[batch].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        by = np.argsort(targets, kind="stable")
        sources, targets = sources[by], targets[by]
        linked, first, counts = np.unique(targets, return_index=True, return_counts=True)
        # Nodes with like numbers of new links are pruned together, so that one hub doesn't widen all rows.
        for few, many in ((0, 8), (8, 64), (64, len(batch) + 1)):
            some = np.flatnonzero((counts > few) & (counts <= many))
            if len(some):
                span = np.arange(counts[some].max())
                new = np.where(span < counts[some][:, None], sources[np.minimum(first[some][:, None] + span, len(sources) - 1)], -1)
                neighbours[linked[some]] = pruned(vectors, linked[some], np.concatenate([neighbours[linked[some]], new], axis=1), degree, slack)
        done += len(batch)
    return neighbours, entry
