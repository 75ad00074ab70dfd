"""Per-invoice and per-payment reports.

All of them start from staging and stay inside each invoice's row (its
payment runs are computed from its own allocations), so none of them joins
payments back to invoices or shuffles daily rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.classify import PAID, bucket_name, payment_status
from agingledger.functions.dates import date_lit, days_past, iso_date
from agingledger.plans.marts import HISTORY_COLUMNS, fct_invoice_payments, history_runs, invoice_segments


def invoice_balance_on_date(
    stg: DataFrame, day: dt.date | str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Every invoice's balance history row for one day (none after ``as_of``)."""
    d = date_lit(day)
    runs = history_runs(stg, as_of).where(
        (F.col("from_date") <= d) & (F.col("to_date") >= d) & (d <= date_lit(as_of))
    )
    return runs.select(d.alias("report_date"), *[c for c in HISTORY_COLUMNS if c != "report_date"])


def open_invoices_on_date(
    stg: DataFrame, day: dt.date | str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Statement lines: invoices with a non-zero balance on ``day``, aged."""
    rows = invoice_balance_on_date(stg, day, as_of).where(F.col("invoice_amount_outstanding") != 0)
    n = days_past(F.col("report_date"), F.col("invoice_due_date"))
    return rows.select(
        "invoice_id",
        "customer_name",
        "invoice_due_date",
        n.alias("days_past_due"),
        bucket_name(n).alias("bucket"),
        "invoice_amount_outstanding",
    )


def overpaid_invoices_on_date(
    stg: DataFrame, day: dt.date | str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Credit balances: invoices paid beyond their total on ``day``."""
    rows = invoice_balance_on_date(stg, day, as_of).where(F.col("invoice_amount_outstanding") < 0)
    return rows.select(
        "invoice_id",
        "customer_name",
        "invoice_amount_total",
        "invoice_amount_paid_to_date",
        money.neg(F.col("invoice_amount_outstanding")).alias("credit"),
    )


def invoice_payment_segments(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Compact balance history: maximal runs of days with one paid amount."""
    return history_runs(stg, as_of).select(
        "invoice_id",
        "from_date",
        "to_date",
        F.col("invoice_amount_paid_to_date").alias("paid"),
        F.col("invoice_amount_outstanding").alias("outstanding"),
        F.col("invoice_payment_status").alias("status"),
    )


def invoice_settlement_dates(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """First day each invoice was fully paid, how long it took, and whether it still is."""
    inv = invoice_segments(stg, as_of)
    paid_runs = F.filter("segments", lambda s: payment_status(s["paid"], F.col("total")) == PAID)
    first_paid = F.get(paid_runs, 0)["from_date"]
    last = F.get(F.col("segments"), F.size("segments") - 1)
    return inv.select(
        "invoice_id",
        "customer_name",
        first_paid.alias("first_paid_date"),
        days_past(first_paid, F.col("invoice_issue_date")).alias("days_to_settle"),
        days_past(first_paid, F.col("invoice_due_date")).alias("days_past_due_at_settlement"),
        (payment_status(last["paid"], F.col("total")) == PAID).alias("paid_at_as_of"),
    )


def invoice_source_reconciliation(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Invoices whose source status or amount due disagrees with the rebuilt balance at ``as_of``."""
    inv = invoice_segments(
        stg.where(F.col("invoice_id").isNotNull()),
        as_of,
        extra=("invoice_status", "current_invoice_amount_due"),
    )
    last = F.get(F.col("segments"), F.size("segments") - 1)
    rows = inv.select(
        "invoice_id",
        "invoice_status",
        payment_status(last["paid"], F.col("total")).alias("derived_status"),
        "current_invoice_amount_due",
        money.sub(F.col("total"), last["paid"]).alias("outstanding"),
    )
    rows = rows.select(
        "*",
        (~F.col("invoice_status").eqNullSafe(F.col("derived_status"))).alias("status_differs"),
        (~F.col("current_invoice_amount_due").eqNullSafe(F.col("outstanding"))).alias("amount_differs"),
    )
    return rows.where(F.col("status_differs") | F.col("amount_differs"))


def payment_date_anomalies(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Payments that count oddly: undated, dated before issue, or after ``as_of``."""
    cutoff = date_lit(as_of)
    pays = stg.where(F.col("invoice_id").isNotNull()).select(
        "invoice_id", "invoice_issue_date", F.explode("payment_allocations").alias("a")
    ).where(F.col("a.payment").isNotNull() & F.col("a.payment.id").isNotNull())
    pays = pays.select(
        F.col("a.payment.id").alias("payment_id"),
        "invoice_id",
        iso_date("a.payment.paidOnDate").alias("payment_date"),
        "invoice_issue_date",
        F.col("a.payment.totalAmount").alias("payment_amount"),
    )
    reason = (
        F.when(F.col("payment_date").isNull(), F.lit("undated"))
        .when(F.col("payment_date") < F.col("invoice_issue_date"), F.lit("before_issue"))
        .when(F.col("payment_date") > cutoff, F.lit("after_as_of"))
    )
    return pays.withColumn("reason", reason).where(F.col("reason").isNotNull())


def dropped_allocations(stg: DataFrame) -> DataFrame:
    """Allocations the payments fact drops: no payment, or a payment without id."""
    a = stg.select("invoice_id", "customer_id", "customer_name", F.posexplode("payment_allocations").alias("position", "a"))
    reason = (
        F.when(F.col("a.payment").isNull(), F.lit("null_payment"))
        .when(F.col("a.payment.id").isNull(), F.lit("null_payment_id"))
    )
    return a.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "invoice_id",
        "customer_id",
        "customer_name",
        F.col("position").cast("int").alias("position"),
        "reason",
        iso_date("a.payment.paidOnDate").alias("payment_date"),
        F.col("a.payment.totalAmount").alias("amount"),
    )


def unidentified_payment_allocations(stg: DataFrame) -> DataFrame:
    """Money that the payments fact leaves out, by invoice and position."""
    return dropped_allocations(stg).drop("customer_id")


def cash_receipts_daily(stg: DataFrame) -> DataFrame:
    """Cash received per payment date, refunds apart."""
    p = fct_invoice_payments(stg).where(F.col("payment_date").isNotNull())
    amt = F.col("payment_amount")
    received = money.total(F.when(amt > 0, amt).otherwise(money.zero()))
    refunded = money.total(F.when(amt < 0, money.neg(amt)).otherwise(money.zero()))
    agg = p.groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("payments"), received.alias("received"), refunded.alias("refunded")
    )
    return agg.withColumn("net", money.sub(F.col("received"), F.col("refunded")))
