"""Staging: the current, typed version of each invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agingledger.functions.dates import iso_date
from agingledger.operators.latest import latest_per_id, precedence_key
from agingledger.sources.landing import v1_columns

STG_COLUMNS = [
    "invoice_id",
    "invoice_number",
    "customer_id",
    "customer_name",
    "invoice_issue_date",
    "invoice_due_date",
    "last_modified_date",
    "invoice_paid_date",
    "invoice_amount_total",
    "current_invoice_amount_due",
    "invoice_status",
    "payment_allocations",
]


def flatten_snapshot(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type a v1-shaped snapshot; ``sourceModifiedDate`` is dropped.

    ``keep`` names further columns to carry along unchanged.
    """
    return rows.select(
        F.col("id").alias("invoice_id"),
        F.col("invoiceNumber").alias("invoice_number"),
        F.col("customerRef.id").alias("customer_id"),
        F.col("customerRef.companyName").alias("customer_name"),
        iso_date("issueDate").alias("invoice_issue_date"),
        iso_date("dueDate").alias("invoice_due_date"),
        iso_date("modifiedDate").alias("last_modified_date"),
        iso_date("paidOnDate").alias("invoice_paid_date"),
        F.col("totalAmount").alias("invoice_amount_total"),
        F.col("amountDue").alias("current_invoice_amount_due"),
        F.col("status").alias("invoice_status"),
        F.col("paymentAllocations").alias("payment_allocations"),
        *keep,
    )


def stg_invoices(landing: DataFrame) -> DataFrame:
    """Newest snapshot of each invoice across all batches, flattened.

    A later batch wins even when its ``modifiedDate`` is older; within a
    batch the greatest ``modifiedDate`` (raw text, NULL lowest) wins.  All
    NULL ids form one group.  No filter may run before the ranking: it would
    revive superseded snapshots.
    """
    return flatten_snapshot(latest_per_id(landing.select(*v1_columns())))


def stg_invoices_as_of_load(landing: DataFrame, cutoff: str) -> DataFrame:
    """Staging as it stood after batch ``cutoff``: only batches named ``<= cutoff``.

    The filter is on the batch name, so it prunes whole batches at the scan
    and cannot revive a superseded snapshot of a batch that is kept.
    """
    return stg_invoices(landing.where(F.col("load_suffix") <= F.lit(cutoff)))


def snapshots_as_of_loads(landing: DataFrame, first: str, second: str) -> DataFrame:
    """The landed rows that staging keeps as of batch ``first`` or ``second``: one or two for each invoice.

    They are dealt out by id, so that ranking them for either batch needs no
    further shuffle.
    """
    earlier, later = F.least(F.lit(first), F.lit(second)), F.greatest(F.lit(first), F.lit(second))
    loaded = F.col("load_suffix")
    newest = landing.where(loaded <= later).groupBy("id").agg(
        F.max(F.when(loaded <= earlier, precedence_key())).alias("old"),
        F.max(F.when(loaded > earlier, precedence_key())).alias("new"),
    )
    rows = newest.select("id", F.explode(F.array("old", "new")).alias("row")).where(F.col("row").isNotNull())
    return rows.select("id", "row.*").select(*v1_columns())
