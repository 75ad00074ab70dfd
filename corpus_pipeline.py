"""Turn raw documents into token digests: filter, deduplicate, redact, mix, encode.

STAGES lists (name, function) in order.  Each function takes the session, the
documents that the stage before has kept, and the tables folder, and returns the
documents that go on; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agingledger.llm import bpe_tokens, minmax_dedup, secret_scan, source_mixing, toxicity
from agingledger.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minmax_dedup.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace live-looking credentials inside the texts."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source reaches its share."""
    return source_mixing.repeat_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as token ids, with the count of ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe_tokens.RANK_FILE)
    encoded = bpe_tokens.encode_texts(docs.select("doc_id", "source", "text"), ranks)
    return encoded.selectExpr("doc_id", "source", "size(token_ids) AS n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
