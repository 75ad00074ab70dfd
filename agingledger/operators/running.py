"""Running totals over groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agingledger.functions import money


def running_totals(rows: DataFrame, group: list[str], day: str, order: list[Column], values: list[str]) -> DataFrame:
    """Replace each value by its running sum within ``group``, in the order of ``day`` and then ``order``.

    Days ascend with NULL last.  A group that holds a large share of all rows
    is split by day: one pass adds up the rows of each day, a second carries
    the sums of the earlier days, of which there is one row for each day.
    Decimal values are money and stay exact to their last digit.
    """
    keys = [*group, day]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = (
        Window.partitionBy(*[f"_{k}" for k in group])
        .orderBy(F.col(f"_{day}").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    types = {v: rows.schema[v].dataType for v in values}
    per_day = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        *[F.sum(v).cast(types[v]).alias(f"_{v}") for v in values]
    )
    carried = per_day.select(
        *[f"_{k}" for k in keys],
        *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).cast(types[v]).alias(f"_{v}") for v in values],
    )
    summed = rows.select(
        *[c for c in rows.columns if c not in values], *[F.sum(v).over(within).alias(v) for v in values]
    )

    def added(value: str) -> Column:
        both = F.col(value), F.col(f"_{value}")
        return money.add(*both) if isinstance(types[value], T.DecimalType) else (both[0] + both[1]).cast(types[value])

    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return summed.join(carried, same).select(
        *[added(c).alias(c) if c in values else F.col(c) for c in rows.columns]
    )
