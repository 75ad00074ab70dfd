"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters handed to the encoder at once.
CHUNK = 100_000
#: No match of the split pattern holds a white-space character after another kind of character,
#: so a text may be cut there without changing its tokens.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")
#: The encoder's matcher overflows on very long runs of white space; these are encoded apart.
LONG_GAP = re.compile(r"[ \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


def read_ranks(path: str) -> bytes:
    """The rank file's bytes: about 1 MB whatever the corpus, so it may travel with each task."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoding(rank_bytes: bytes):
    """The tokenizer for a rank file's content; one for each worker process."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_bytes.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text into (part, is one match of the split pattern), which encode to the text's own tokens.

    A long gap followed by other text is one match without its last character,
    which the pattern leaves to the next match.
    """
    start = 0
    gaps = LONG_GAP.finditer(text) if len(text) >= 5000 else ()
    for gap in gaps:
        yield from ((part, False) for part in chunks(text[start : gap.start()]))
        start = gap.end() if gap.end() == len(text) else gap.end() - 1
        yield text[gap.start() : start], True
    yield from ((part, False) for part in chunks(text[start:] if start else text))


def chunks(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK:
        cut = SAFE_CUT.search(text, start + CHUNK)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode(enc, text: str) -> list[int]:
    """The ids that the tokenizer gives the whole text, for texts of any length; no special tokens."""
    if len(text) <= 5000:
        return enc.encode_ordinary(text)
    ids: list[int] = []
    for part, single in pieces(text):
        ids += enc._encode_single_piece(part) if single else enc.encode_ordinary(part)
    return ids


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` array<int>: the whole text's ids.  A NULL text gives no ids."""
    ranks = read_ranks(ranks_path)
    at = docs.columns.index(text)
    out = T.StructType([f for f in docs.schema if f.name != "token_ids"] + [T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    kept = [i for i, c in enumerate(docs.columns) if c != "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks)
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = pa.array([encode(enc, t or "") for t in rows.column(at).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), ids], names=out.names)

    return docs.mapInArrow(run, out)


def decode_ids(enc, ids: list[int]) -> bytes:
    """The raw bytes of the ids; a cut inside a character stays as it is."""
    return enc.decode_bytes(ids)


DIGEST = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are those of the decimal ids joined by one space and of the
    decoded bytes.  A NULL text counts as empty and has 0 tokens.  Rows are
    handled one by one, so repeated rows give repeated results.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks)
        names = [str(i) for i in range(enc.n_vocab)]
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = encode(enc, text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(decode_ids(enc, ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], names=DIGEST.names)

    return docs.select("doc_id", "text").mapInArrow(run, DIGEST)


def corpus_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the rank file in the folder TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
