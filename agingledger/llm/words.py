"""Words of many texts as arrays: split, numbered and hashed without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are handled in groups of about so many bytes, which bounds a task's memory; a longer text makes a group of its own.
GROUP_BYTES = 8_000_000
#: Odd factors that combine the hashes of neighbouring words.
STEP = np.uint64(0x9E3779B97F4A7C15)


def groups(batch: pa.RecordBatch, text: int, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about GROUP_BYTES together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (total + size > GROUP_BYTES or i - start == most_rows):
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if batch.num_rows > start:
        yield batch.slice(start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(numbers, starts, vocabulary): the words of text i are numbers[starts[i]:starts[i + 1]] of the vocabulary.

    Words are what lies between blanks, tabs and line ends; a NULL text has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:
        real = numbers != empty
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        numbers = numbers[real]
    return numbers, np.concatenate([[0], ends]), coded.dictionary


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: the last steps of a common hash function."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, width):
        total *= STEP
        total += hashes[i : n + i]
    return mixed(total)
