"""The whole pipeline on made-up documents, and what single operators return for plain and for empty tables."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

import corpus_pipeline
from agingledger.llm import bpe_tokens, chat_format, html_text, source_mixing, toxicity

WORDS = [f"w{i}" for i in range(400)]
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture()
def tokenizer(tmp_path, monkeypatch):
    """A folder with the ranks of all single bytes and one pair."""
    lines = [base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)] + [base64.b64encode(b" w") + b" 256"]
    (tmp_path / bpe_tokens.RANK_FILE).write_bytes(b"\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    return bpe_tokens.encoding(bpe_tokens.read_ranks(str(tmp_path / bpe_tokens.RANK_FILE)))


def test_pipeline_drops_redacts_and_encodes(spark, tmp_path, tokenizer):
    # Made-up words stand for insults, and the credential is made up as well.
    rng = random.Random(0)
    texts = {}
    for i in range(400):
        w = rng.choices(WORDS, k=rng.randint(30, 150))
        if i % 2:
            w[rng.randrange(len(w))] = "zugh" + rng.choice("abcdefgh") + rng.choice("klmn")
        texts[i] = " ".join(w)
    credential = "q7Zt0pLx93VbNw2K"
    labels = [(i, 1, i % 2) for i in texts]
    texts[1000] = texts[0]
    texts[1002] = texts[2] + " w1"
    texts[1004] = f"{texts[4]} w2 {' '.join(rng.choices(WORDS, k=60))} password = {credential}"
    texts[1006] = None
    docs = spark.createDataFrame([(i, t, "en", "one", None) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id: tokenizer.decode_bytes(r.token_ids).decode() for r in rows}
    assert len(rows) == len(got) and all(r.n_tokens == len(r.token_ids) for r in rows)
    clean, toxic = {i for i in range(400) if i % 2 == 0}, {i for i in range(400) if i % 2}
    assert len(clean & set(got)) > 0.95 * len(clean) and len(toxic & set(got)) < 0.1 * len(toxic)
    assert all(not {i, i + 1000} <= set(got) for i in (0, 2))
    assert credential not in got[1004] and got[1004].startswith(texts[4])
    assert all(got[i] == texts[i] for i in clean & set(got))


def test_mix_targets_equal_a_search_for_the_level(spark):
    sizes = {"a": 20, "b": 900, "c": 70, "d": 300, None: 5}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    rows = [(n, s, "x " * size) for n, (s, size) in enumerate(sizes.items())]
    low, high = 0.0, 1e6
    for _ in range(200):
        level = (low + high) / 2
        shared = sum(min(3 * sizes[s], weights[s] * level) for s in sizes)
        low, high = (level, high) if shared < sum(sizes.values()) else (low, level)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.source: r.target for r in source_mixing.mix(docs, source_mixing.word_count("text")).collect()}
    assert got == pytest.approx({s: min(3 * sizes[s], weights[s] * low) for s in sizes})


def test_token_digests_are_those_of_the_whole_text(spark, tmp_path, tokenizer):
    texts = ["it's w1 w2", "", None, "é１ \x00\n\n  w", "w " * 60_000, "it's w1 w2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for r in bpe_tokens.token_digests(docs, str(tmp_path / bpe_tokens.RANK_FILE)).collect():
        text = texts[r.doc_id] or ""
        ids = tokenizer.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode()))


def test_tables_without_rows(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], LABELS)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = (
        bpe_tokens.token_digests(docs, str(tmp_path / bpe_tokens.RANK_FILE)),
        toxicity.without_toxic(docs, labels),
        chat_format.conversation_digests(turns),
        html_text.extract_pages(pages),
    )
    assert all(r.isEmpty() for r in results)
    # without a label nothing can be told apart, so documents stay
    one = spark.createDataFrame([(1, "w1 w2")], docs.schema)
    assert toxicity.without_toxic(one, labels).count() == 1
