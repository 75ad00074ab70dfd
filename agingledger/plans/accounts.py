"""Customer accounts: agreed terms, credit limits, netting, statements and bad debts.

``terms`` has one row per agreement with a customer: ``terms_id``,
``customer_id``, ``valid_from``, ``payment_days`` and ``credit_limit``.  The
agreement in force on a day is the one with the greatest ``valid_from`` on or
before it, and among equals the greatest ``terms_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.classify import bucket_name
from agingledger.functions.dates import date_lit, days_past, iso_date, to_date_value
from agingledger.operators.balances import identified_payments, paid_on
from agingledger.operators.running import running_totals
from agingledger.plans.marts import invoice_segments
from agingledger.plans.reporting import ar_aging_by_customer_id
from agingledger.types import MONEY


def with_agreed_due_dates(stg: DataFrame, terms: DataFrame) -> DataFrame:
    """Staging with each due date set by the terms in force on the issue date.

    Without an agreement by then, or with one that leaves the days open, the
    invoice keeps its own due date.  A customer's agreements are joined as one
    list, so no invoice is repeated.
    """
    agreed = terms.groupBy("customer_id").agg(
        F.collect_list(F.struct("valid_from", "terms_id", "payment_days")).alias("_agreements")
    )
    in_force = F.array_max(F.filter("_agreements", lambda a: a["valid_from"] <= F.col("invoice_issue_date")))
    due = F.date_add("invoice_issue_date", in_force["payment_days"])
    return (
        stg.join(agreed, "customer_id", "left")
        .withColumn("invoice_due_date", F.coalesce(due, "invoice_due_date"))
        .select(*stg.columns)
    )


def ar_aging_agreed_terms(stg: DataFrame, terms: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily aging per customer id, counted from the due dates that the agreed terms give.

    Invoices are dealt to a stated number of tasks after the join.  Each task
    adds up changes per customer and day in memory, and tasks cut by the size of
    the invoices alone would hold ever more of them.
    """
    tasks = int(stg.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ar_aging_by_customer_id(with_agreed_due_dates(stg, terms).repartition(tasks, "invoice_id", "invoice_number"), as_of)


def credit_limit_breaches(stg: DataFrame, terms: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every unbroken period in which a customer id owed more than its credit limit.

    Balance changes are summed per customer and day before they meet the
    limits, so each customer brings at most one row per day to the window.
    Days before the customer's first balance don't count.  No limit agreed
    means no breach, and 0 is a limit.
    """
    cutoff = date_lit(as_of)
    known = F.col("customer_id").isNotNull()
    changes = F.transform(
        "segments",
        lambda s, i: F.struct(
            s["from_date"].alias("day"),
            money.sub(
                F.when(i == 0, F.col("total")).otherwise(F.get(F.col("segments"), i - 1)["paid"]), s["paid"]
            ).alias("change"),
        ),
    )
    no_limit = F.lit(None).cast("struct<terms_id:bigint,credit_limit:decimal(38,9)>")
    owed = invoice_segments(stg, as_of).where(known).select(
        "customer_id", F.inline_outer(changes), no_limit.alias("agreement")
    )
    limits = terms.where(known & (F.col("valid_from") <= cutoff)).select(
        "customer_id",
        F.col("valid_from").alias("day"),
        F.lit(None).cast(MONEY).alias("change"),
        F.struct(F.col("terms_id").cast("long").alias("terms_id"), F.col("credit_limit").cast(MONEY).alias("credit_limit")).alias("agreement"),
    )
    days = owed.unionByName(limits).groupBy("customer_id", "day").agg(
        money.total(F.col("change")).alias("change"), F.max("agreement").alias("agreement")
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = days.select(
        "customer_id",
        F.col("day").alias("from_date"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), cutoff).alias("to_date"),
        F.sum("change").over(upto).cast(MONEY).alias("exposure"),  # NULL before the first balance
        F.last("agreement", ignorenulls=True).over(upto)["credit_limit"].alias("credit_limit"),
    )
    over = F.coalesce(F.col("exposure") > F.col("credit_limit"), F.lit(False))
    # runs follow each other without gaps, so breaches with no other run between them are one period
    periods = runs.withColumn("over", over).withColumn(
        "period", F.sum((~F.col("over")).cast("int")).over(Window.partitionBy("customer_id").orderBy("from_date"))
    )
    return (
        periods.where("over")
        .groupBy("customer_id", "period")
        .agg(
            F.min("from_date").alias("over_from"),
            F.max("to_date").alias("over_until"),
            F.max("exposure").alias("peak_exposure"),
            F.max(money.sub(F.col("exposure"), F.col("credit_limit"))).alias("peak_excess"),
        )
        .select(
            "customer_id",
            "over_from",
            "over_until",
            (F.datediff("over_until", "over_from") + 1).alias("days"),
            "peak_exposure",
            "peak_excess",
        )
    )


def credit_netting_proposal(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Which open invoices each customer's credit balances should settle, oldest first.

    Credits and debts are laid end to end on one line per customer, credits by
    issue date and debts by due date.  Each stretch between two neighbouring
    ends belongs to one credit and one debt, so pairs are never enumerated.
    Only items that take part reach the last window, where a customer's items
    stream through in order.
    """
    cutoff = date_lit(as_of)
    balance = money.sub(F.col("total"), paid_on(F.col("segments"), cutoff))
    items = (
        invoice_segments(stg, as_of)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "invoice_id", "invoice_issue_date", "invoice_due_date", balance.alias("balance"))
        .where("balance <> 0")
        .select(
            "customer_id",
            "invoice_id",
            (F.col("balance") < 0).alias("is_credit"),
            F.when(F.col("balance") < 0, F.col("invoice_issue_date")).otherwise(F.col("invoice_due_date")).alias("day"),
            F.abs("balance").cast(MONEY).alias("amount"),
            F.abs("balance").cast(MONEY).alias("end"),
        )
    )
    placed = running_totals(items, ["customer_id", "is_credit"], "day", [F.col("invoice_id").asc_nulls_last()], ["end"])
    credits = money.or_zero(F.sum(F.when(F.col("is_credit"), F.col("amount"))))
    debts = money.or_zero(F.sum(F.when(~F.col("is_credit"), F.col("amount"))))
    settled = items.groupBy("customer_id").agg(F.least(credits, debts).alias("settled")).where("settled > 0")
    ends = (
        placed.join(settled, "customer_id")
        .where(money.sub(F.col("end"), F.col("amount")) < F.col("settled"))
        .groupBy("customer_id", F.least("end", "settled").alias("end"))
        .agg(
            F.max(F.when(F.col("is_credit"), F.struct("invoice_id"))).alias("credit"),
            F.max(F.when(~F.col("is_credit"), F.struct("invoice_id"))).alias("debt"),
        )
    )
    down = Window.partitionBy("customer_id").orderBy(F.desc("end"))
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select(
        cutoff.alias("report_date"),
        "customer_id",
        F.last("credit", ignorenulls=True).over(seen)["invoice_id"].alias("credit_invoice_id"),
        F.last("debt", ignorenulls=True).over(seen)["invoice_id"].alias("debt_invoice_id"),
        money.sub(F.col("end"), F.coalesce(F.lead("end").over(down), money.zero())).alias("amount"),
    )


_POSTING = "struct<kind:string,day:date,payment_id:string,amount:decimal(38,9)>"


def _posting(kind: str, day: Column, payment_id: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), day.alias("day"), payment_id.alias("payment_id"), amount.alias("amount")
    ).cast(_POSTING)


def customer_account_ledger(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every invoice and payment on each customer's account in date order, with the running balance.

    An invoice is posted the day after its issue.  A payment is posted on the
    first day it counts: not before its invoice, and an undated one with the
    invoice's first dated payment.  The NULL customer id is one account.
    """
    cutoff = date_lit(as_of)
    invoices = stg.where(F.col("invoice_issue_date") < cutoff).select(
        "customer_id",
        "invoice_id",
        F.date_add("invoice_issue_date", 1).alias("start"),
        money.or_zero(F.col("invoice_amount_total")).alias("total"),
        F.when(F.col("invoice_id").isNotNull(), identified_payments(F.col("payment_allocations"))).alias("payments"),
    )
    first_dated = F.array_min(F.transform("payments", lambda a: iso_date(a["payment"]["paidOnDate"])))
    posted = invoices.withColumn("first_dated", first_dated).select(
        "customer_id",
        "invoice_id",
        "start",
        F.explode_outer(
            F.concat(
                F.array(_posting("invoice", F.col("start"), F.lit(None), F.col("total"))),
                F.coalesce(
                    F.transform(
                        "payments",
                        lambda a: _posting(
                            "payment",
                            F.coalesce(iso_date(a["payment"]["paidOnDate"]), F.col("first_dated")),
                            a["payment"]["id"],
                            money.neg(money.or_zero(a["payment"]["totalAmount"])),
                        ),
                    ),
                    F.array().cast(f"array<{_POSTING}>"),
                ),
            )
        ).alias("p"),
    )
    postings = posted.where(F.col("p.day") <= cutoff).select(
        "customer_id",
        F.lit(1).alias("posting_no"),
        F.greatest("p.day", "start").alias("posting_date"),
        "p.kind",
        "invoice_id",
        "p.payment_id",
        "p.amount",
        F.col("p.amount").alias("balance"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("kind", "invoice_id", "payment_id", "amount")]
    return running_totals(postings, ["customer_id"], "posting_date", order, ["posting_no", "balance"])


def doubtful_debt_allowance(
    stg: DataFrame, as_of: dt.date | str | None = None, loss_days: int = 365
) -> DataFrame:
    """How much of each name's open balance will probably never be paid, by aging bucket.

    A bucket's loss rate is the share of the money open at past month ends
    that was still open ``loss_days`` later, over all customers.  It is NULL
    for a bucket without such history.  Credit balances don't count.
    """
    at = to_date_value(as_of)
    cutoff = date_lit(at)
    last = date_lit(at - dt.timedelta(days=loss_days))
    inv = invoice_segments(stg, at)

    def owed(day):
        return money.sub(F.col("total"), paid_on(F.col("segments"), day))

    first_month = F.trunc(F.date_add("invoice_issue_date", 1), "month")
    months = F.when(first_month <= last, F.sequence(first_month, F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))
    past = (
        inv.select("total", "segments", "invoice_due_date", F.explode(months).alias("month"))
        .withColumn("day", F.last_day("month"))
        .where(F.col("day") <= last)
        .select(
            bucket_name(days_past("day", "invoice_due_date")).alias("bucket"),
            owed(F.col("day")).alias("exposure"),
            owed(F.date_add("day", loss_days)).alias("later"),
        )
        .where("exposure > 0")
    )
    lost = F.greatest(F.least("later", "exposure"), money.zero())
    rates = past.groupBy("bucket").agg(
        (F.sum(lost).cast("double") / F.sum("exposure").cast("double")).alias("loss_rate")
    )
    now = (
        inv.select(
            "customer_name",
            bucket_name(days_past(cutoff, F.col("invoice_due_date"))).alias("bucket"),
            owed(cutoff).alias("outstanding"),
        )
        .where("outstanding > 0")
        .groupBy("customer_name", "bucket")
        .agg(money.total(F.col("outstanding")).alias("outstanding"))
    )
    return now.join(rates, "bucket", "left").select(
        cutoff.alias("report_date"),
        "customer_name",
        "bucket",
        "outstanding",
        "loss_rate",
        (F.col("outstanding").cast("double") * F.col("loss_rate")).alias("allowance"),
    )
