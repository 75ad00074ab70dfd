"""URL filter, hard negatives and lexical search against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from agingledger.llm import hard_negatives, lexical_search, url_filter

PAGES = "page_id long, url string, html string, host int, verdict string"
RULES = "host string, path string, verdict string"
VECTORS = "vec_id long, embedding array<float>, label int, score string, size int"
DOCS = "doc_id long, text string, score int, rank string"


def plain_verdict(url: str | None) -> tuple[str, str, str | None, str | None]:
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_longest_fitting_rule_decides(spark):
    urls = [
        None, "", "no scheme", "http://", "https://Sub.Example.ORG/es/1?x=/en/", "https://example.org/en/12", "https://example.org/en/21", "https://notexample.org/es/x",
        "http://a.com/fr/", "http://a.com/de/", "http://a.com/de", "http://org/", "http://org", "http://a.org?q=/es/", "x://y://example.org/es/", "http://ÉA.com/fr/\n/x#/", "http://" + "a." * 100_000 + "com/fr/", "http://a.org/" + "b" * 100_000,
    ]
    pages = [(i, u, None, 0, "x") for i, u in enumerate([*urls, urls[4]])]
    got = {r.page_id: r for r in url_filter.judged_pages(spark.createDataFrame(pages, PAGES), spark.createDataFrame([tuple(vars(r).values()) for r in url_filter.RULES], RULES)).collect()}
    assert len(got) == len(pages)
    for i, url, *_ in pages:
        host, path, rule, verdict = plain_verdict(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (verdict or "allow") or rule is None


def test_trust_spreads_along_links_and_distrust_against_them(spark):
    link = lambda *hosts: "".join(f"<a class=x\nhref = 'https://{h}/x'>x</a> <a href=/own>y</a>" for h in hosts)
    pages = [
        (0, "http://good.com/fr/1", link("friend.net", "friend.net")),
        (1, "http://bad.com/de/1", link("victim.net")),
        (2, "http://farm.net/1", link("BAD.com")),
        (3, "http://friend.net/1", None),
        (4, "http://victim.net/1", ""),
        (5, "http://alone.net/1", "<a <a <a" * 1000 + "href=" + " " * 20_000),
        (6, "http://blog.farm.net/1", None),
        (7, None, link("bad.com")),
    ]
    rows = spark.createDataFrame([(*p, 0, "") for p in pages], PAGES)
    got = {r.page_id: r for r in url_filter.judged_pages(rows, spark.createDataFrame([tuple(vars(r).values()) for r in url_filter.RULES], RULES)).collect()}
    assert [got[i].verdict for i in range(8)] == ["allow", "block", "block", "allow", "allow", "allow", "block", "allow"]
    # farm.net links once to bad.com and once to its own blog, and gets half of the blog's distrust back.
    seed, passed = 1 - url_filter.DAMPING, url_filter.DAMPING
    assert got[3].trust == pytest.approx(passed * seed, abs=1e-5)
    assert got[1].distrust == pytest.approx(seed, abs=1e-5)
    assert got[2].distrust > got[6].distrust > 0


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with a frequent label, equal vectors, NULL labels, and ones that take no part."""
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((900, 8)) / 3).astype(np.float32)
    points[100:140] = points[100]
    labels = [None if i % 50 == 7 else int(x) for i, x in enumerate(np.minimum(rng.integers(0, 8, 900), 4))]
    odd = [None, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, p.tolist(), label, "s", 0) for i, (p, label) in enumerate(zip(points, labels, strict=True))]
    return [*rows, rows[0], rows[3], *((1000 + i, v, 1, None, None) for i, v in enumerate(odd)), (1100, [1.0], 1, None, None), (1200, [2.0], 2, None, None), (1300, [2.5], 1, None, None)]


def test_hard_negatives_equal_a_scan_of_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 200)
    usable = {i: (np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, *_ in vectors if v and label is not None and None not in v and np.isfinite(v).all()}
    want = []
    for anchor in (i for i in usable if i % 20 == 0):
        point, label = usable[anchor]
        scores = sorted((-int(p @ point), i) for i, (p, _) in usable.items() if i != anchor and len(p) == len(point))
        for below, positive in [s for s in scores if usable[s[1]][1] == label][:5]:
            fits = [(s, i) for s, i in scores if usable[i][1] != label and 80 * -below <= 100 * -s <= 100 * -below]
            want += [(anchor, positive, rank, i, -below, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    got = hard_negatives.mined(spark.createDataFrame(vectors, VECTORS), hard_negatives.F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert len({r[0] for r in want}) > 30


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mined(empty, hard_negatives.F.col("vec_id") % 20 == 0).collect() == []


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(lexical_search.TERM, text or "")]


def plain_ranking(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    found = [(i, Counter(terms(t))) for i, t, *_ in docs]
    count, total = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, wanted in items.items():
        scores = []
        for i, c in found:
            m = 10 + 90 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return out


@pytest.mark.parametrize("most_pairs", [10**6, 20])
def test_ranking_equals_a_plain_count(spark, monkeypatch, most_pairs):
    monkeypatch.setattr(lexical_search, "MOST_PAIRS", most_pairs)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 500)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("the", "Über", "x1", "É", "o") for b in ("", "a", "the", "9", "ß")]
    docs = [(i, rng.choice(" .,-\n\x00").join(rng.choices(words, k=rng.randint(1, 40))), 0, "r") for i in range(150)]
    docs += [docs[0], (None, docs[1][1], 0, None), (200, None, 0, ""), (201, "", 0, ""), (202, "... \t", 0, ""), (203, "the " * 50_000, 0, "")]
    items = [(i, " ".join(rng.choices(words, k=5))) for i in range(12)] + [(12, None), (13, "nowhere"), (14, "?!"), (None, "THE x1"), (0, "o-the")]
    wanted: dict = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    got = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_ranking(docs, wanted, 7)))


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b", 0, "")], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
