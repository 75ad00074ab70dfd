"""Status, aging bucket and grain-key expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default aging bucket edges in days past due: current below 0, then 0-30,
# 31-60 and 61 or more.
DEFAULT_EDGES = (0, 31, 61)

# Report column of each bucket, in bucket order.
BUCKET_COLUMNS = ("AR_current", "AR_0_30", "AR_31_60", "AR_61plus")

SUBMITTED, PARTIALLY_PAID, PAID = "Submitted", "PartiallyPaid", "Paid"


def payment_status(paid: Column, total: Column) -> Column:
    """First match wins: nothing paid, fully paid, else partly paid."""
    return (
        F.when(paid == 0, F.lit(SUBMITTED))
        .when(paid >= total, F.lit(PAID))
        .otherwise(F.lit(PARTIALLY_PAID))
    )


def check_edges(edges: Sequence[int]) -> tuple[int, int, int]:
    e = tuple(int(x) for x in edges)
    if len(e) != 3 or not (e[0] < e[1] < e[2]):
        raise ValueError(f"bucket edges must be three increasing integers, got {edges!r}")
    return e[0], e[1], e[2]


def bucket_index(days_past_due: Column, edges: Sequence[int] = DEFAULT_EDGES) -> Column:
    """Bucket 0..3 of a day count; a NULL count (no due date) is bucket 3."""
    e1, e2, e3 = check_edges(edges)
    n = days_past_due
    return (
        F.when(n < e1, F.lit(0))
        .when(n < e2, F.lit(1))
        .when(n < e3, F.lit(2))
        .otherwise(F.lit(3))
    )


def bucket_name(days_past_due: Column) -> Column:
    """Report column a balance falls in, for the default edges."""
    idx = bucket_index(days_past_due)
    return (
        F.when(idx == 0, F.lit(BUCKET_COLUMNS[0]))
        .when(idx == 1, F.lit(BUCKET_COLUMNS[1]))
        .when(idx == 2, F.lit(BUCKET_COLUMNS[2]))
        .otherwise(F.lit(BUCKET_COLUMNS[3]))
    )


def grain_key(key: Column, day: Column) -> Column:
    """Key text joined to the day as ``yyyy-MM-dd``; NULL if either is NULL."""
    return F.concat(key, day.cast("string"))
