"""Vector operators against all pairs on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from agingledger.llm import ann_search, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, cluster int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, a group of near copies, equal vectors, and ones that take no part."""
    rng = np.random.default_rng(0)
    points = rng.standard_normal((600, 16)).astype(np.float32)
    points[100:180] = points[100] + 0.05 * rng.standard_normal((80, 16))
    points[200:240] = points[200]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    return [(i, p.tolist(), i) for i, p in enumerate(points)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]


def test_links_equal_all_pairs(spark, rows):
    got = {r.vec_id: r for r in vector_dedup.vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    points = np.array([v for _, v, _ in rows[:600]], np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = points @ points.T >= 0.95
    group = np.arange(600)
    for _ in range(20):
        group = np.where(near, group, 600).min(axis=1)
    assert [got[i].n_links for i in range(600)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(600)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1006))


def test_links_between_clusters_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CLUSTER", 100)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((6000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    aside = rng.standard_normal((3000, 64))
    aside -= (aside * points[:3000]).sum(axis=1, keepdims=True) * points[:3000]
    points[3000:] = 0.951 * points[:3000] + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, cluster int")
    found = vector_dedup.vector_links(table).cache()
    recall = vector_dedup.audited_recall(table, found, every=1)
    lost = found.where("n_links = 0").count()
    assert (recall, lost) == (1.0, 0)


def test_nearest_reach_most_of_the_true_ones(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got: dict[int, list] = {}
    for r in ann_search.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    points = np.array([v for _, v, _ in rows[:600]], np.float64)
    hits = 0
    for i in range(0, 600, 20):
        scores = points @ points[i]
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:20]) & set(got[i]))
    assert set(got) == set(range(0, 600, 20))
    assert hits >= 0.9 * 600


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert [tuple(r) for r in vector_dedup.vector_links(table).collect()] == [(1, 0, 1, True)]
    assert ann_search.nearest(table, table).count() == 0


def test_a_block_of_queries_is_answered_in_one_table():
    points = np.random.default_rng(2).standard_normal((200, 8))
    points[50:60] = points[50]
    ids = np.arange(200)[::-1].copy()
    longest = np.linalg.norm(points, axis=1).max()
    _, distinct = np.unique(points, axis=0, return_index=True)
    neighbours, entry = ann_search.build(ann_search.closed(ann_search.lifted(points[distinct], longest)), 32, 1.0, 64)
    level = {"nodes": np.arange(len(distinct), dtype=np.int32).tobytes(), "neighbours": neighbours.astype(np.int32).tobytes(), "entry": entry}
    queries = [{"vec_id": int(ids[i]), "embedding": points[i]} for i in (0, 50, 7)] + [{"vec_id": 900, "embedding": points[55]}]
    got = ann_search.answers(queries, ids.tobytes(), points.tobytes(), [level], longest, k=12, width=256)
    want = []
    for q in queries:
        others = np.flatnonzero(ids != q["vec_id"])
        best = others[np.lexsort((ids[others], -(points[others] @ q["embedding"])))[:12]]
        want += [(q["vec_id"], int(i)) for i in ids[best]]
    assert list(zip(got.query_id.tolist(), got.vec_id.tolist(), strict=True)) == want
