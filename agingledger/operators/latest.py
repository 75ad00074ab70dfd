"""Keeping the newest snapshot of each invoice.

Snapshots of one id rank by batch name (newest first), then by
``modifiedDate`` compared as raw text (greatest first, NULL lowest).  Rows
still tied are ordered by their remaining columns, so the winner is the same
on every rerun and in every operator that ranks snapshots (batch, merge and
streaming).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns that break ties between snapshots with the same batch and edit time,
# in the order they are compared.
TIEBREAK_COLUMNS = (
    "invoiceNumber",
    "customerRef",
    "issueDate",
    "dueDate",
    "sourceModifiedDate",
    "paidOnDate",
    "totalAmount",
    "amountDue",
    "status",
    "paymentAllocations",
)


def precedence_columns() -> list[str]:
    """Columns that decide precedence, most significant first."""
    return ["load_suffix", "modifiedDate", *TIEBREAK_COLUMNS]


def precedence_desc() -> list[Column]:
    """Sort order that puts the winning snapshot first."""
    return [F.col(c).desc_nulls_last() for c in precedence_columns()]


def precedence_asc() -> list[Column]:
    """Sort order from lowest to highest precedence."""
    return [F.col(c).asc_nulls_first() for c in precedence_columns()]


def precedence_key() -> Column:
    """One comparable value per snapshot: the greater key wins.

    Struct comparison is field by field with NULL lowest, which is the same
    order as :func:`precedence_desc`, so ``max`` of this key picks the same row
    as ranking.
    """
    return F.struct(*[F.col(c) for c in precedence_columns()])


def latest_per_id(rows: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """The winning snapshot of each key (one column or several); all NULL keys form one group.

    ``row_number`` filtered to 1 lets Spark keep only the top row per key on
    both sides of the shuffle, so repeated snapshots, even for a key that
    holds many rows, never reach one task in full.
    """
    w = Window.partitionBy(key).orderBy(*precedence_desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
