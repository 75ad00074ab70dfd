"""Find hard negatives: vectors of another label that are nearly as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agingledger.session import materialise

#: Positives of an anchor, negatives of a positive, and the least part, in per cent, of the positive's score that a negative has.
POSITIVES, NEGATIVES, LEAST = 5, 5, 80
#: Components are rounded down to multiples of 1 / SCALE, so that scores are exact integers.
SCALE = 256
#: Vectors of a block; a block of anchors meets each block of rows.  Anchors that are scored at once.
BLOCK, AT_ONCE = 4096, 256
SCORED = "anchor_id long, score long, positive boolean, vec_id long"
MINED = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()), ("positive_score", pa.int64()), ("negative_score", pa.int64())])


def labelled(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, points, size): usable vectors with integer components.

    Left out are NULL ids, labels and vectors, and vectors with NULL, infinite
    or undefined components.  Of rows that repeat a vec_id, the one with the
    smallest label and vector counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    points = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    first = rows.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), points.alias("points"))).alias("r"))
    return first.select("vec_id", "r.label", "r.points", F.size("r.points").alias("size"))


def matrix(rows: pa.Table) -> np.ndarray:
    size = rows["size"][0].as_py()
    return rows["points"].combine_chunks().flatten().to_numpy().reshape(len(rows), size)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point adds them up faster where it is exact too."""
    x, y = a.astype(float), b.astype(float)
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * a.shape[1] < 2**53:
        return (x @ y.T).astype(np.int64)
    return a @ b.T


def first_of_each(groups: np.ndarray, test: np.ndarray, most: int) -> np.ndarray:
    """Marks the first ``most`` rows of each group that pass ``test``; rows of a group lie together, and groups ascend."""
    seen = np.cumsum(test)
    start = np.searchsorted(groups, groups)
    return test & (seen - seen[start] + test[start] <= most)


def scored(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], near: bool) -> DataFrame:
    """The pairs of anchors and rows that can matter, as SCORED: blocks of anchors meet blocks of rows of their length.

    With ``near``, a block gives each anchor's first positives.  Otherwise
    ``anchors`` has ``tops``, the scores of all its positives, and a block gives
    the first negatives below each of these.  No other row of the block can be
    in the result.
    """

    def dealt(table: DataFrame, own: str, other: str, own_blocks: int, other_blocks: int) -> DataFrame:
        block: Column = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        # Renamed to themselves, so that both sides can come from one table.
        return table.toDF(*table.columns).withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def run(asked: pa.Table, found: pa.Table) -> pa.Table:
        parts = []
        if len(asked) and len(found):
            found = found.sort_by("vec_id")
            ids, labels, points = found["vec_id"].to_numpy(), found["label"].to_numpy(), matrix(found)
            anchor_ids, anchor_labels, anchor_points = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), matrix(asked)
            for i in range(0, len(asked), AT_ONCE):
                part = slice(i, i + AT_ONCE)
                scores = inner_products(anchor_points[part], points)
                same = anchor_labels[part, None] == labels
                if near:
                    fits = same & (anchor_ids[part, None] != ids)
                else:
                    tops = asked["tops"][i : i + AT_ONCE].to_pylist()
                    tops = np.array([t + t[-1:] * (POSITIVES - len(t)) for t in tops])
                    fits = ~same & (100 * scores >= LEAST * tops.min(axis=1)[:, None]) & (scores <= tops.max(axis=1)[:, None])
                anchor, row = np.nonzero(fits)
                score = scores[anchor, row]
                order = np.lexsort((row, -score, anchor))
                anchor, row, score = anchor[order], row[order], score[order]
                if near:
                    keep = first_of_each(anchor, np.ones(len(anchor), bool), POSITIVES)
                else:
                    keep = np.zeros(len(anchor), bool)
                    for top in tops.T:
                        keep |= first_of_each(anchor, (score <= top[anchor]) & (100 * score >= LEAST * top[anchor]), NEGATIVES)
                parts.append((anchor_ids[part][anchor[keep]], score[keep], ids[row[keep]]))
        anchor, score, row = (np.concatenate(c) for c in zip(*parts, strict=True)) if parts else (np.empty(0, np.int64),) * 3
        return pa.table({"anchor_id": anchor, "score": score, "positive": np.full(len(row), near), "vec_id": row})

    keys = ["size", "anchor_block", "block"]
    left = dealt(anchors, "anchor_block", "block", *blocks).groupBy(*keys)
    return left.cogroup(dealt(rows, "block", "anchor_block", *reversed(blocks)).groupBy(*keys)).applyInArrow(run, SCORED)


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads pairs by anchor and falling score: a positive opens a window, and the negatives that follow go to the open ones.

    Only the open windows of one anchor are held.
    """
    here, opened = None, []
    for batch in batches:
        out = []
        for anchor, score, positive, vec_id in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "positive", "vec_id")), strict=True):
            if anchor != here:
                here, opened = anchor, []
            if positive:
                opened.append([vec_id, score, 0])
                continue
            for window in opened:
                if window[2] < NEGATIVES and 100 * score >= LEAST * window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], vec_id, window[1], score))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * len(MINED), MINED.types, strict=True)], schema=MINED)


def mined(vectors: DataFrame, anchors: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``vectors`` that ``anchors`` selects.

    ``vectors`` has vec_id, embedding and label.  A score is the integer inner
    product with the anchor; higher ones come first, ties by smaller vec_id.  An
    anchor's positives are its first POSITIVES other vectors of the same label.
    Each gets the first NEGATIVES vectors of other labels that score no higher
    than it and at least LEAST per cent of that.  Positives without any have no
    row.  Vectors that ``labelled`` leaves out take no part, and vectors of
    different lengths are not compared.

    Scores are worked out twice, so that only pairs which can be in the result
    are shuffled.  These are sorted by (anchor, falling score, id) within their
    partitions and read as a stream.
    """
    rows = materialise(labelled(vectors), "labelled-vectors")
    asked = rows.where(anchors)
    count, asked_count = rows.agg(F.count("*"), F.count(F.when(anchors, 1))).first()
    blocks = (-(-asked_count // BLOCK) or 1, -(-count // BLOCK) or 1)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    positives = materialise(scored(asked, rows, blocks, near=True).withColumn("place", place).where(F.col("place") <= POSITIVES).drop("place"), "positives")
    tops = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))
    negatives = scored(asked.join(tops, "vec_id"), rows, blocks, near=False)
    pairs = positives.union(negatives).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "vec_id")
    return pairs.mapInArrow(windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
