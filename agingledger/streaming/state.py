"""Invoice state kept current while landed snapshots stream in.

Two stateful jobs:

* the winning snapshot of every invoice;
* what each customer name owes on ``as_of``, by the winning snapshots.

Both are streaming aggregations whose state holds the greatest precedence key
per id: late snapshots of older batches simply lose the comparison, and nothing
is dropped for lateness.  Changed winners go to a changelog partitioned by
micro-batch.  A batch replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agingledger.functions import money
from agingledger.functions.dates import date_lit
from agingledger.operators.balances import with_paid_segments
from agingledger.operators.latest import precedence_columns, precedence_key
from agingledger.plans.staging import flatten_snapshot
from agingledger.sources.landing import v1_columns
from agingledger.sources.schemas import LANDING


def snapshot_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed v1 snapshots arriving as files in ``folder``."""
    reader = spark.readStream.schema(LANDING["v1"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(winners: DataFrame, changelog: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append each micro-batch's changed rows of a streaming aggregation to ``changelog``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changelog)
        )

    w = winners.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def _current(spark: SparkSession, changelog: str) -> DataFrame:
    """``id, w``: the newest winner of every id.

    Each emitted winner is the running maximum for its id, so the greatest
    emitted winner is the current one, however batches were replayed.
    """
    return spark.read.parquet(changelog).groupBy("id").agg(F.max("winner").alias("w"))


# Latest snapshot per invoice


def start_latest_state(
    snapshots: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the winning snapshot per id; each micro-batch's changed winners go to ``changelog``."""
    winners = snapshots.groupBy("id").agg(F.max(precedence_key()).alias("winner"))
    return _start(winners, changelog, checkpoint, available_now)


def read_latest_state(spark: SparkSession, changelog: str) -> DataFrame:
    """Current staging rows from the changelog."""
    rows = _current(spark, changelog).select("id", *[F.col(f"w.{c}").alias(c) for c in precedence_columns()])
    return flatten_snapshot(rows.select(*v1_columns()))


# Outstanding per customer name


def contributions(snapshots: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per snapshot: its precedence key and what it would contribute on ``as_of``."""
    cutoff = date_lit(as_of)
    keyed = snapshots.withColumn("key", precedence_key())
    flat = flatten_snapshot(keyed, keep=("key",)).select(
        F.col("invoice_id").alias("id"),
        "key",
        "customer_name",
        "invoice_issue_date",
        money.or_zero(F.col("invoice_amount_total")).alias("total"),
        "payment_allocations",
    )
    has_history = F.coalesce(F.col("invoice_issue_date") < cutoff, F.lit(False))
    seg = with_paid_segments(flat, "id", "invoice_issue_date", "payment_allocations", cutoff)
    last_paid = F.get(F.col("segments"), F.size("segments") - 1)["paid"]
    return seg.select(
        "id",
        "key",
        "customer_name",
        F.when(has_history, money.sub(F.col("total"), last_paid)).alias("outstanding"),
        has_history.alias("counted"),
    )


def start_customer_outstanding(
    snapshots: DataFrame, as_of, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep what each invoice's winning snapshot adds to its customer's balance on ``as_of``."""
    winner = F.max(F.struct("key", "customer_name", "outstanding", "counted"))
    winners = contributions(snapshots, as_of).groupBy("id").agg(winner.alias("winner"))
    slim = winners.select("id", "winner")
    return _start(slim, changelog, checkpoint, available_now)


def read_customer_outstanding(spark: SparkSession, changelog: str) -> DataFrame:
    """Current totals per name, summed over the current winners."""
    counted = _current(spark, changelog).where("w.counted").select("w.customer_name", "w.outstanding")
    return counted.groupBy("customer_name").agg(
        money.total(F.col("outstanding")).alias("outstanding"), F.count(F.lit(1)).alias("invoices")
    )
