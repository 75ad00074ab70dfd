"""Reports for those who collect the money: unmatched payments, refunds, notices, collection curves, subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.classify import BUCKET_COLUMNS, bucket_name
from agingledger.functions.dates import date_lit, days_past, to_date_value
from agingledger.operators.balances import paid_on
from agingledger.plans.invoice_reports import dropped_allocations
from agingledger.plans.marts import fct_invoice_payments, history_runs, invoice_segments
from agingledger.session import read_or_empty


def match_unidentified_payments(stg: DataFrame, as_of: dt.date | str | None = None, window: int = 30) -> DataFrame:
    """Open invoices that payments without an id probably settle.

    Both belong to one customer, the amount is exactly what is open, and the
    payment is at most ``window`` days from the due date.  Days fall into bins
    as wide as the whole window, so a payment looks into two of them at most.
    The join key holds customer, amount and bin, which also spreads out a
    customer with very many invoices.
    """
    cutoff = date_lit(as_of)
    width = 2 * window + 1
    since_1970 = lambda day: F.datediff(day, F.lit(dt.date(1970, 1, 1)))
    bin_of = lambda days: F.floor(days / width)
    paid = since_1970(F.col("payment_date"))
    payments = (
        dropped_allocations(stg)
        .where((F.col("reason") == "null_payment_id") & (F.col("amount") > 0) & (F.col("payment_date") <= cutoff))
        .select(
            F.col("invoice_id").alias("listed_invoice_id"),
            "position",
            "customer_id",
            "payment_date",
            "amount",
            F.explode(F.sequence(bin_of(paid - window), bin_of(paid + window))).alias("bin"),
        )
    )
    debts = invoice_segments(stg, as_of).where(F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").alias("open_invoice_id"),
        "customer_id",
        "invoice_due_date",
        money.sub(F.col("total"), paid_on(F.col("segments"), cutoff)).alias("amount"),
        bin_of(since_1970(F.col("invoice_due_date"))).alias("bin"),
    )
    matches = payments.join(debts, ["customer_id", "amount", "bin"]).where(
        F.abs(F.datediff("payment_date", "invoice_due_date")) <= window
    )
    return matches.select(
        "listed_invoice_id",
        "position",
        "open_invoice_id",
        "customer_id",
        "payment_date",
        "amount",
        F.col("listed_invoice_id").eqNullSafe(F.col("open_invoice_id")).alias("same_invoice"),
        F.count(F.lit(1)).over(Window.partitionBy("listed_invoice_id", "position")).alias("choices"),
    )


def refunded_and_repaid_invoices(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every run of refund days of an invoice with money received before and after it.

    Payments are added up by day; days that come to 0 don't count.  Runs of
    receipt days and of refund days take turns.  Staging is already laid out by
    invoice, so neither the sums nor the windows shuffle again.
    """
    known = F.col("invoice_id").isNotNull() & (F.col("payment_date") <= date_lit(as_of))
    days = (
        fct_invoice_payments(stg)
        .where(known)
        .groupBy("invoice_id", "payment_date")
        .agg(money.total(money.or_zero(F.col("payment_amount"))).alias("amount"), F.first("customer_name").alias("customer_name"))
        .where("amount <> 0")
        .withColumn("refund", F.col("amount") < 0)
    )
    by_day = Window.partitionBy("invoice_id").orderBy("payment_date")
    turns = days.withColumn("turns", ~F.col("refund").eqNullSafe(F.lag("refund").over(by_day)))
    runs = (
        turns.withColumn("run", F.sum(F.col("turns").cast("int")).over(by_day))
        .groupBy("invoice_id", "run")
        .agg(
            F.first("customer_name").alias("customer_name"),
            F.first("refund").alias("refund"),
            F.min("payment_date").alias("refund_from"),
            F.max("payment_date").alias("refund_until"),
            money.total(F.col("amount")).alias("amount"),
        )
    )
    by_run = Window.partitionBy("invoice_id").orderBy("run")
    before = by_run.rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("paid_before", F.sum("amount").over(before).cast("decimal(38,9)"))
        .withColumn("repaid", F.lead("amount").over(by_run))
        .where("refund AND paid_before IS NOT NULL AND repaid IS NOT NULL")
        .select(
            "invoice_id", "customer_name", "refund_from", "refund_until", "paid_before", money.neg(F.col("amount")).alias("refunded"), "repaid"
        )
    )


def receivables_subtotals_monthly(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Month-end receivables by customer name and bucket, with all subtotals.

    Balances are summed by month, name and bucket first; the grouping sets then
    work on these sums.  ``level`` tells the missing name from a subtotal.
    """
    runs = history_runs(stg, as_of).where("invoice_amount_outstanding <> 0")
    first, last = F.trunc("from_date", "month"), F.add_months(F.trunc(F.date_add("to_date", 1), "month"), -1)
    ends = runs.select(
        "customer_name",
        "invoice_due_date",
        "invoice_amount_outstanding",
        F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).alias("month"),
    )
    base = (
        ends.withColumn("bucket", bucket_name(days_past(F.last_day("month"), F.col("invoice_due_date"))))
        .groupBy("month", "customer_name", "bucket")
        .agg(money.total(F.col("invoice_amount_outstanding")).alias("owed"), F.count(F.lit(1)).alias("rows"))
        .withColumn("name", F.struct("customer_name"))
    )
    m, c, b = F.col("month"), F.col("customer_name"), F.col("bucket")
    totals = base.groupingSets([[m, c, b], [m, c], [m, b], [m]], m, c, b).agg(
        F.grouping("customer_name").alias("all_names"),
        F.grouping("bucket").alias("all_buckets"),
        money.total(F.col("owed")).alias("outstanding"),
        F.sum("rows").alias("invoices"),
        F.count_distinct("name").alias("customers"),
    )
    level = F.when(F.col("all_names") + F.col("all_buckets") == 2, "total").when(F.col("all_names") == 1, "bucket")
    level = level.when(F.col("all_buckets") == 1, "customer").otherwise("customer_bucket")
    return totals.select("month", level.alias("level"), "customer_name", "bucket", "outstanding", "invoices", "customers")


def collection_vintages(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """How much of each month's billing was collected by the end of that month and of every later one.

    Only changes of the paid amounts are added up, at the first month end that
    shows them; a running sum over one row per month and age gives the curve.
    """
    at = to_date_value(as_of)
    # the last month that has ended by then
    last = (at + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    month = F.trunc("invoice_issue_date", "month")
    age = lambda day: F.round(F.months_between(F.trunc(day, "month"), F.col("issue_month"))).cast("int")
    billed = (
        stg.where(F.col("invoice_issue_date").isNotNull())
        .groupBy(month.alias("issue_month"))
        .agg(F.count(F.lit(1)).alias("invoices"), money.total(money.or_zero(F.col("invoice_amount_total"))).alias("billed"))
    )
    final = age(F.lit(last))
    curves = billed.select("*", F.explode(F.when(final >= 0, F.sequence(F.lit(0), final))).alias("age_months"))
    changes = F.transform(
        "segments",
        lambda s, i: F.struct(
            s["from_date"].alias("day"),
            money.sub(s["paid"], F.when(i == 0, money.zero()).otherwise(F.get(F.col("segments"), i - 1)["paid"])).alias("paid"),
        ),
    )
    collected = (
        invoice_segments(stg, at)
        .select(month.alias("issue_month"), F.inline_outer(changes))
        .groupBy("issue_month", age(F.col("day")).alias("age_months"))
        .agg(money.total(F.col("paid")).alias("paid"))
    )
    upto = Window.partitionBy("issue_month").orderBy("age_months")
    total = F.coalesce(F.sum("paid").over(upto), F.lit(0)).cast("decimal(38,9)")
    share = F.when(F.col("billed") != 0, F.col("collected").cast("double") / F.col("billed").cast("double"))
    return (
        curves.join(collected, ["issue_month", "age_months"], "left")
        .withColumn("collected", total)
        .select("issue_month", "age_months", "invoices", "billed", "collected", share.alias("collected_share"))
    )


#: First and last day past due of each overdue bucket.
OVERDUE = {BUCKET_COLUMNS[1]: (0, 30), BUCKET_COLUMNS[2]: (31, 60), BUCKET_COLUMNS[3]: (61, None)}


def overdue_notices(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One notice per invoice and overdue bucket, on the first day it is open there.

    The days are found in the invoice's own runs of equal balance; nothing is shuffled.
    """
    due = F.col("invoice_due_date")

    def notice(bucket: str, first: int, last: int | None):
        start = F.date_add(due, first)
        fits = lambda s: (s["paid"] < F.col("total")) & (s["to_date"] >= start) & (F.lit(True) if last is None else s["from_date"] <= F.date_add(due, last))
        run = F.get(F.filter("segments", fits), 0)
        return F.struct(
            F.greatest(run["from_date"], F.when(run.isNotNull(), start)).alias("notice_date"),
            F.lit(bucket).alias("bucket"),
            money.sub(F.col("total"), run["paid"]).alias("outstanding"),
        )

    notices = F.array(*(notice(b, *days) for b, days in OVERDUE.items()))
    found = invoice_segments(stg, as_of).where(due.isNotNull()).select(
        "customer_id", "customer_name", "invoice_id", "invoice_due_date", F.inline_outer(notices)
    )
    return found.where(F.col("notice_date").isNotNull()).select(*NOTICE_COLUMNS)


NOTICE_COLUMNS = ["notice_date", "customer_id", "customer_name", "invoice_id", "invoice_due_date", "bucket", "outstanding"]
SENT = "notice_date date, customer_id string, invoices array<struct<invoice_id:string,bucket:string,customer_name:string,invoice_due_date:date,outstanding:decimal(38,9)>>, run date"


def send_notices(spark: SparkSession, notices: DataFrame, root: str, run: dt.date | str) -> DataFrame:
    """Write the notices that no earlier run has sent, one letter per customer id and day; returns all letters so far.

    The letters are also the log of what was sent.  A run is named by its day
    and replaces only its own letters, so repeating it sends nothing twice.
    """
    day = to_date_value(run)
    letters = read_or_empty(spark, root, SENT)
    sent = letters.where(F.col("run") < F.lit(day)).select(F.inline("invoices")).select(
        F.col("invoice_id").alias("sent_id"), F.col("bucket").alias("sent_bucket")
    )
    known = F.col("invoice_id").eqNullSafe(F.col("sent_id")) & (F.col("bucket") == F.col("sent_bucket"))
    listed = F.array_sort(F.collect_list(F.struct("invoice_id", "bucket", "customer_name", "invoice_due_date", "outstanding")))
    new = notices.join(sent, known, "left_anti").groupBy("notice_date", "customer_id").agg(listed.alias("invoices"))
    new.withColumn("run", F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(root)
    return read_or_empty(spark, root, SENT)
