"""Aging report by a sweep over balance changes.

The report holds, for every group (customer name or id) and every day, the
outstanding amount of the group's invoices split into four buckets by days
past due.  Building it from daily invoice rows costs invoices x days; here
each invoice's balance segments are cut at the bucket boundaries into pieces
with a constant amount, each piece becomes two change events (``+amount`` on
its first day, ``-amount`` the day after its last), the changes are summed
per group and day (with map-side partial aggregation, so a group that holds a
large share of the invoices is pre-aggregated before the shuffle), and a
running sum per group yields the report.  The cost is
O(invoices + payments + groups x days), and daily rows are generated only
when the final runs are expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.classify import BUCKET_COLUMNS, DEFAULT_EDGES, check_edges
from agingledger.types import MONEY

_CHANGE = "array<struct<day:date,bucket:int,amount:decimal(38,9)>>"


def _bounds(due: Column, edges: tuple[int, int, int]) -> list[tuple[Column | None, Column | None]]:
    """First day and first day after each bucket's span, relative to the due date."""
    e1, e2, e3 = edges
    return [
        (None, F.date_add(due, e1)),
        (F.date_add(due, e1), F.date_add(due, e2)),
        (F.date_add(due, e2), F.date_add(due, e3)),
        (F.date_add(due, e3), None),
    ]


def _piece_changes(seg: Column, bucket: int, lo: Column | None, hi: Column | None,
                   due: Column, outstanding: Column, as_of: Column) -> Column:
    first = seg["from_date"] if lo is None else F.greatest(seg["from_date"], lo)
    last = seg["to_date"] if hi is None else F.least(seg["to_date"], F.date_sub(hi, 1))
    valid = first <= last
    if bucket < 3:
        valid = valid & due.isNotNull()
    else:
        first = F.when(due.isNull(), seg["from_date"]).otherwise(first)
        last = F.when(due.isNull(), seg["to_date"]).otherwise(last)
    b = F.lit(bucket)
    up = F.struct(first.alias("day"), b.alias("bucket"), outstanding.alias("amount"))
    down = F.struct(
        F.date_add(last, 1).alias("day"), b.alias("bucket"), money.neg(outstanding).alias("amount")
    )
    return (
        F.when(valid & (last < as_of), F.array(up, down))
        .when(valid, F.array(up))
        .otherwise(F.array().cast(_CHANGE))
        .cast(_CHANGE)
    )


def bucket_changes(
    due: Column,
    total: Column,
    segments: Column,
    as_of: Column,
    edges: Sequence[int] = DEFAULT_EDGES,
) -> Column:
    """Per-bucket change events of one invoice: ``array<struct<day, bucket, amount>>``."""
    e = check_edges(edges)
    bounds = _bounds(due, e)

    def per_segment(seg: Column) -> Column:
        outstanding = money.sub(total, seg["paid"])
        return F.concat(
            *[
                _piece_changes(seg, b, lo, hi, due, outstanding, as_of)
                for b, (lo, hi) in enumerate(bounds)
            ]
        )

    return F.flatten(F.transform(segments, per_segment))


def group_changes(
    invoices: DataFrame,
    group: str,
    as_of: Column,
    first_day: Column,
    edges: Sequence[int] = DEFAULT_EDGES,
    null_group_counts: bool = True,
) -> DataFrame:
    """Summed bucket changes per group and day: ``group, day, AR_* deltas``.

    ``invoices`` has one row per invoice with history: ``group``,
    ``invoice_due_date``, ``total`` (NULL already read as 0) and ``segments``.
    Every group also gets a zero change on ``first_day``, the report's first
    day, so that its series covers every report day.  With
    ``null_group_counts`` false, the NULL group's amounts are zero.
    """
    changes = bucket_changes(
        F.col("invoice_due_date"), F.col("total"), F.col("segments"), as_of, edges
    )
    opening = F.array(
        F.struct(first_day.alias("day"), F.lit(0).alias("bucket"), money.zero().alias("amount"))
    ).cast(_CHANGE)
    ev = invoices.select(F.col(group), F.explode_outer(F.concat(opening, changes)).alias("c")).where(
        F.col("c.day") <= as_of
    )
    amount = F.col("c.amount")
    if not null_group_counts:
        amount = F.when(F.col(group).isNull(), money.zero()).otherwise(amount)
    sums = [
        money.total(F.when(F.col("c.bucket") == i, amount).otherwise(money.zero())).alias(name)
        for i, name in enumerate(BUCKET_COLUMNS)
    ]
    return ev.groupBy(F.col(group), F.col("c.day").alias("day")).agg(*sums)


def group_runs(changes: DataFrame, group: str, as_of: Column) -> DataFrame:
    """Running bucket totals per group as runs ``group, from_date, to_date, AR_*``.

    Partitioned by group; each group carries at most one row per report day,
    so the partition size is bounded by the calendar, not by the data.
    """
    w = Window.partitionBy(group).orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(c).over(upto).cast(MONEY).alias(c) for c in BUCKET_COLUMNS]
    nxt = F.lead("day").over(w)
    return changes.select(
        F.col(group),
        F.col("day").alias("from_date"),
        F.coalesce(F.date_sub(nxt, 1), as_of).alias("to_date"),
        *running,
    )


def expand_runs(runs: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per day of each run: ``report_date, *key, *values``.

    Empty runs (``from_date > to_date``) are dropped first, since ``sequence``
    would count down over them.
    """
    return runs.where(F.col("from_date") <= F.col("to_date")).select(
        F.explode_outer(F.sequence("from_date", "to_date")).alias("report_date"),
        *[F.col(k) for k in key],
        *[F.col(v) for v in values],
    )
