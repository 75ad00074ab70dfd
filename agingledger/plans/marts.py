"""Marts: invoice dimension, payments fact and daily balance history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.classify import payment_status
from agingledger.functions.dates import date_lit, iso_date
from agingledger.operators.balances import with_paid_segments
from agingledger.plans.staging import STG_COLUMNS

DIM_COLUMNS = [c for c in STG_COLUMNS if c != "payment_allocations"]

PAYMENT_COLUMNS = [
    "payment_id",
    "invoice_id",
    "invoice_number",
    "customer_id",
    "customer_name",
    "payment_date",
    "payment_amount",
]

HISTORY_COLUMNS = [
    "report_date",
    "customer_name",
    "invoice_issue_date",
    "invoice_due_date",
    "invoice_id",
    "invoice_payment_status",
    "invoice_amount_total",
    "invoice_amount_paid_to_date",
    "invoice_amount_outstanding",
]


def dim_invoices(stg: DataFrame) -> DataFrame:
    """One row per current invoice, without its nested payments."""
    return stg.select(*DIM_COLUMNS)


def fct_invoice_payments(stg: DataFrame) -> DataFrame:
    """One row per identified allocation of each current invoice.

    An allocation counts when its payment struct and payment id are present;
    repeated payment ids stay separate rows.  ``explode`` (not the outer form)
    gives no row for a NULL or empty allocation list.
    """
    a = stg.select(
        "invoice_id",
        "invoice_number",
        "customer_id",
        "customer_name",
        F.explode("payment_allocations").alias("a"),
    ).where(F.col("a.payment").isNotNull() & F.col("a.payment.id").isNotNull())
    return a.select(
        F.col("a.payment.id").alias("payment_id"),
        "invoice_id",
        "invoice_number",
        "customer_id",
        "customer_name",
        iso_date("a.payment.paidOnDate").alias("payment_date"),
        F.col("a.payment.totalAmount").alias("payment_amount"),
    )


def invoices_with_payments(dim: DataFrame, payments: DataFrame) -> DataFrame:
    """Staging rows put together again from the stored invoice dimension and payments fact.

    Only what balances need comes back: payments without an invoice are left out.
    """
    allocation = F.struct(
        F.struct(
            F.col("payment_id").alias("id"),
            F.col("payment_date").cast("string").alias("paidOnDate"),
            F.col("payment_amount").alias("totalAmount"),
        ).alias("payment")
    )
    per_invoice = payments.groupBy("invoice_id").agg(F.collect_list(allocation).alias("payment_allocations"))
    return dim.join(per_invoice, "invoice_id", "left").select(*STG_COLUMNS)


def invoice_segments(
    stg: DataFrame, as_of: dt.date | str | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Invoices with a history at ``as_of`` and their paid-amount runs.

    Columns: the invoice's ids, names and dates, ``invoice_amount_total`` with
    NULL read as 0, ``total`` (the same) and ``segments``
    (``array<struct<from_date, to_date, paid>>``).  Only invoices issued
    before ``as_of`` have a history; the work stays inside each invoice row.
    ``extra`` names further staging columns to carry along.
    """
    cutoff = date_lit(as_of)
    issued = stg.where(
        F.col("invoice_issue_date").isNotNull() & (F.col("invoice_issue_date") < cutoff)
    )
    total = money.or_zero(F.col("invoice_amount_total"))
    base = issued.select(
        "invoice_id",
        "invoice_number",
        "customer_id",
        "customer_name",
        "invoice_issue_date",
        "invoice_due_date",
        total.alias("total"),
        "payment_allocations",
        *extra,
    )
    return with_paid_segments(
        base, "invoice_id", "invoice_issue_date", "payment_allocations", cutoff
    ).drop("payment_allocations")


def history_runs(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Balance history in compact form: one row per invoice and run of equal paid amount."""
    inv = invoice_segments(stg, as_of)
    runs = inv.select(
        "invoice_id",
        "customer_id",
        "customer_name",
        "invoice_issue_date",
        "invoice_due_date",
        "total",
        F.inline_outer("segments"),
    )
    return runs.select(
        "invoice_id",
        "customer_id",
        "customer_name",
        "invoice_issue_date",
        "invoice_due_date",
        "from_date",
        "to_date",
        payment_status(F.col("paid"), F.col("total")).alias("invoice_payment_status"),
        F.col("total").alias("invoice_amount_total"),
        F.col("paid").alias("invoice_amount_paid_to_date"),
        money.sub(F.col("total"), F.col("paid")).alias("invoice_amount_outstanding"),
    )


def fct_invoice_balance_history(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Paid, outstanding and status of every invoice on every day after issue up to ``as_of``.

    Runs are expanded into days as the last step, inside the same task, so no
    daily row is ever shuffled.
    """
    runs = history_runs(stg, as_of)
    return runs.select(
        F.explode_outer(F.sequence("from_date", "to_date")).alias("report_date"),
        *[c for c in HISTORY_COLUMNS if c != "report_date"],
    )
