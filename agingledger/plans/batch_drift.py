"""Batches whose amounts are distributed unlike those before them.

Each batch is summarised once, as a quantile sketch of its amounts.  Sketches
merge, so a later run reads only new batches and the stored summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agingledger.session import read_or_empty
from agingledger.sources.batches import BatchLog, rows_of

#: Size of a sketch: shares read from it are off by about 0.3 per cent.
SKETCH_SIZE = 1000
#: The two distributions are compared at so many evenly spaced quantiles of each.
STEPS = 400
#: Chance alone exceeds this factor times the spread of the two samples in one comparison of a hundred.
CHANCE = 1.63
SUMMARIES = "load_suffix string, amounts long, sketch binary"


def summarised(rows: DataFrame) -> DataFrame:
    """``load_suffix, amounts, sketch`` for every batch with amounts."""
    amount = F.col("totalAmount").cast("double")
    known = rows.where(F.col("totalAmount").isNotNull())
    return known.groupBy("load_suffix").agg(
        F.count(F.lit(1)).alias("amounts"), F.kll_sketch_agg_double(amount, F.lit(SKETCH_SIZE)).alias("sketch")
    )


def amount_drift(summaries: DataFrame) -> DataFrame:
    """How far each batch's amounts depart from those of all batches before it.

    ``drift`` is the greatest difference between the shares of amounts up to any
    value: 0 for equal distributions, 1 for ones that don't overlap.  Earlier
    days are merged in one window, which has a row for each day, however many
    batches there are.  The batches of a day are merged apart from other days.
    """
    day = F.substring("load_suffix", 1, 10)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        summaries.groupBy(day.alias("day"))
        .agg(F.sum("amounts").alias("amounts"), F.kll_merge_agg_double("sketch").alias("sketch"))
        .select("day", F.sum("amounts").over(before).alias("past_amounts"), F.kll_merge_agg_double("sketch").over(before).alias("past"))
    )
    same_day = Window.partitionBy("day").orderBy("load_suffix").rowsBetween(Window.unboundedPreceding, -1)
    # sketches are small but take time to compare, so the number of tasks is stated instead of left to the size
    tasks = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = summaries.withColumn("day", day).repartition(tasks, "day").select(
        "*", F.sum("amounts").over(same_day).alias("day_amounts"), F.kll_merge_agg_double("sketch").over(same_day).alias("today")
    )
    past, today = F.col("past_amounts"), F.col("day_amounts")
    earlier = (
        F.when(today.isNull(), F.col("past")).when(past.isNull(), F.col("today")).otherwise(F.kll_sketch_merge_double("past", "today"))
    )
    pairs = (
        batches.join(days, "day")
        .where(past.isNotNull() | today.isNotNull())
        .select("load_suffix", "amounts", "sketch", (F.coalesce(past, F.lit(0)) + F.coalesce(today, F.lit(0))).alias("earlier_amounts"), earlier.alias("earlier"))
    )
    ranks = F.array(*(F.lit(i / STEPS) for i in range(STEPS + 1)))

    def quantiles(sketch: str, weight: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("amount"), F.lit(weight).alias("weight")))

    def step(state: Column, q: Column) -> Column:
        # equal steps of both distributions are added up before they count
        passed = F.when(state["amount"] == q["amount"], state["most"]).otherwise(F.greatest(state["most"], F.abs(state["apart"])))
        return F.struct(q["amount"].alias("amount"), (state["apart"] + q["weight"]).alias("apart"), passed.alias("most"))

    start = F.struct(F.lit(None).cast("double").alias("amount"), F.lit(0).alias("apart"), F.lit(0).alias("most"))
    steps = F.array_sort(F.concat(quantiles("sketch", 1), quantiles("earlier", -1)))
    drift = F.aggregate(steps, start, step, lambda state: state["most"] / (STEPS + 1))
    a, b = F.col("amounts"), F.col("earlier_amounts")
    return pairs.select(
        "load_suffix", "amounts", "earlier_amounts", drift.alias("drift"), (CHANCE * F.sqrt((a + b) / (a.cast("double") * b))).alias("chance_limit")
    )


def batch_amount_drift(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Summarise the batches that ``root`` lacks and compare each one with all before it."""
    stored = f"{root.rstrip('/')}/summaries"
    with BatchLog(spark, f"{root.rstrip('/')}/batches").taking({"invoices_v1": landing}) as taken:
        summarised(rows_of(landing, taken)).write.mode("append").parquet(stored)
    # a batch that has grown is summarised again, and its fullest summary counts
    latest = read_or_empty(spark, stored, SUMMARIES).groupBy("load_suffix").agg(
        F.max("amounts").alias("amounts"), F.max_by("sketch", "amounts").alias("sketch")
    )
    return amount_drift(latest)
