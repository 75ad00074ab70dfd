"""Month-end close: balances per customer name as they were known when each month closed.

A month closes ``close_day`` days into the next one.  What lands later never
changes it; the difference is booked as restated in the next month that closes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.dates import date_lit, suffix_date
from agingledger.operators.balances import paid_on
from agingledger.operators.latest import latest_per_id
from agingledger.plans.marts import invoice_segments
from agingledger.plans.staging import flatten_snapshot
from agingledger.session import materialise, read_or_empty, spread_for_writing
from agingledger.sources.landing import v1_columns

CLOSED = (
    "month date, customer_name string, opening decimal(38,9), restated decimal(38,9), "
    "activity decimal(38,9), closing decimal(38,9)"
)


def known_at_close(load_suffix: str, close_day: int) -> Column:
    """First day of the earliest month whose close still takes in a batch."""
    return F.trunc(F.date_sub(suffix_date(load_suffix), close_day), "month")


def month_end_views(landing: DataFrame, after: dt.date | None, last: dt.date, close_day: int) -> DataFrame:
    """Per month after ``after`` up to ``last`` and name: owed at its start and its end, as known at its close.

    An invoice's snapshot counts from the first close that knew it until one
    knows a newer one.  All snapshots are therefore ranked once, whatever the
    number of months.
    """
    months = landing.select(*v1_columns()).withColumn("known", known_at_close("load_suffix", close_day))
    newest = latest_per_id(months.where(F.col("known") <= F.lit(last)), ["id", "known"])
    following = F.lead("known").over(Window.partitionBy("id").orderBy("known"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last))
    since = F.col("known") if after is None else F.greatest("known", F.lit(after) + F.expr("INTERVAL 1 MONTH"))
    versions = flatten_snapshot(
        newest.withColumn("until", until).withColumn("since", since.cast("date")).where("since <= until"),
        keep=("since", "until"),
    )
    month_end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    # balances of the last month end need the payments of that day too
    inv = invoice_segments(versions, month_end, ("since", "until"))
    monthly = inv.select(
        "customer_name",
        "total",
        "segments",
        F.explode_outer(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )

    def owed(day: Column) -> Column:
        # no paid amount on a day before the invoice's history
        return money.or_zero(money.sub(F.col("total"), paid_on(F.col("segments"), day)))

    return monthly.groupBy("month", "customer_name").agg(
        money.total(owed(F.date_sub("month", 1))).alias("before"),
        money.total(owed(F.last_day("month"))).alias("closing"),
    )


def close_months(spark: SparkSession, landing: DataFrame, path: str, close_day: int = 5) -> DataFrame:
    """Close every month that is due and not closed yet, and return all closed months.

    ``landing`` holds the snapshots of all schema versions.  Closed months are
    only read.  A run that stopped halfway left no entry in the list of closes,
    so the next one writes its months again.
    """
    done = read_or_empty(spark, f"{path}/closes", "month date")
    after = done.agg(F.max("month")).first()[0]
    newest = landing.agg(F.max("load_suffix").alias("s")).select(known_at_close("s", close_day)).first()[0]
    last = None if newest is None else (newest - dt.timedelta(days=1)).replace(day=1)
    if last is not None and (after is None or last > after):
        views = materialise(month_end_views(landing, after, last, close_day), "month-views")
        zero = money.zero()
        carried = views.where(F.col("month") < F.lit(last)).select(
            F.add_months("month", 1).alias("month"), "customer_name", F.col("closing").alias("opening")
        )
        if after is not None:
            carried = carried.unionByName(
                closed_months(spark, path)
                .where(F.col("month") == F.lit(after))
                .select(F.add_months("month", 1).alias("month"), "customer_name", F.col("closing").alias("opening"))
            )
        both = (
            views.withColumn("opening", zero)
            .unionByName(carried.withColumn("before", zero).withColumn("closing", zero))
            .groupBy("month", "customer_name")
            .agg(*[money.total(F.col(c)).alias(c) for c in ("opening", "before", "closing")])
        )
        closed = both.select(
            "month",
            "customer_name",
            "opening",
            money.sub(F.col("before"), F.col("opening")).alias("restated"),
            money.sub(F.col("closing"), F.col("before")).alias("activity"),
            "closing",
        ).where("opening <> 0 OR restated <> 0 OR activity <> 0 OR closing <> 0")
        stored = materialise(closed.withColumn("close_month", F.col("month")), "closed-months")
        spread_for_writing(stored, "close_month", "customer_name").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("close_month").parquet(f"{path}/months")
        spark.range(1).select(F.lit(last).alias("month")).write.mode("append").parquet(f"{path}/closes")
    return closed_months(spark, path)


def closed_months(spark: SparkSession, path: str) -> DataFrame:
    """The stored months, without those of a close that has not finished."""
    last = read_or_empty(spark, f"{path}/closes", "month date").agg(F.max("month")).first()[0]
    stored = read_or_empty(spark, f"{path}/months", CLOSED).select("month", "customer_name", "opening", "restated", "activity", "closing")
    return stored.where(F.col("month") <= F.lit(last).cast("date"))
