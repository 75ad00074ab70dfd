"""Reports on the daily aging of receivables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.classify import BUCKET_COLUMNS, DEFAULT_EDGES, bucket_index
from agingledger.functions.dates import date_lit, days_past
from agingledger.operators.aging import expand_runs, group_changes, group_runs
from agingledger.operators.balances import paid_on
from agingledger.operators.days import days_held, runs_held
from agingledger.plans.marts import history_runs, invoice_segments
from agingledger.types import MONEY

REPORT_COLUMNS = ["report_date", "customer_name", *BUCKET_COLUMNS]


def first_report_day(invoices: DataFrame) -> Column:
    """The report's first day, the day after the earliest issue, as a scalar subquery."""
    return invoices.select(F.date_add(F.min("invoice_issue_date"), 1)).scalar()


def aging_runs(
    stg: DataFrame,
    as_of: dt.date | str | None = None,
    group: str = "customer_name",
    edges: Sequence[int] = DEFAULT_EDGES,
    null_group_counts: bool = False,
) -> DataFrame:
    """Aging per group as runs of unchanged bucket totals: ``group, from_date, to_date, AR_*``."""
    cutoff = date_lit(as_of)
    inv = invoice_segments(stg, as_of)
    changes = group_changes(inv, group, cutoff, first_report_day(inv), edges, null_group_counts)
    return group_runs(changes, group, cutoff)


def ar_aging_history(
    stg: DataFrame, as_of: dt.date | str | None = None, ordered: bool = False
) -> DataFrame:
    """What each customer name owed on every report day, by aging bucket.

    Every name with a history gets every day from the day after the earliest
    issue through ``as_of``, with zeros before its first invoice.  Names are
    compared exactly; the NULL name's row is all zeros.
    """
    runs = aging_runs(stg, as_of)
    report = expand_runs(runs, ["customer_name"], list(BUCKET_COLUMNS))
    return report.orderBy("report_date", "customer_name") if ordered else report


def ar_aging_from_history(history: DataFrame) -> DataFrame:
    """The same report, summed from the rows of a stored balance history.

    An invoice's days with one balance are put together as runs before any
    shuffle, and the runs are summed like those of :func:`ar_aging_history`.
    """
    balance = ["customer_name", "invoice_id", "invoice_due_date", "invoice_amount_outstanding"]
    held = days_held(history, balance, "report_date")
    runs = F.transform(
        runs_held(F.col("stretch"), F.col("days")),
        lambda r: F.struct(r["from_date"].alias("from_date"), r["to_date"].alias("to_date"), money.zero().alias("paid")),
    )
    pieces = held.select(
        "customer_name", "invoice_due_date", money.or_zero(F.col("invoice_amount_outstanding")).alias("total"), runs.alias("segments")
    )
    first, last = (F.lit(d).cast("date") for d in history.agg(F.min("report_date"), F.max("report_date")).first())
    changes = group_changes(pieces, "customer_name", last, first, null_group_counts=False)
    return expand_runs(group_runs(changes, "customer_name", last), ["customer_name"], list(BUCKET_COLUMNS))


def ar_aging_by_customer_id(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily aging per customer id; the NULL id's money is summed like any other."""
    runs = aging_runs(stg, as_of, group="customer_id", null_group_counts=True)
    return expand_runs(runs, ["customer_id"], list(BUCKET_COLUMNS))


def ar_aging_by_entity(
    stg: DataFrame, entities: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Daily aging per customer entity: ``report_date, entity_id, AR_*``.

    ``entities`` maps ``customer_id`` to ``entity_id`` (one row per id, as
    from the entity resolution), so one debtor known under several ids and
    names is reported once.  An id missing from the map is its own entity;
    invoices without an id fall into the NULL entity, whose money is summed
    like any other's.  Bucket changes are summed per customer id and day
    before the join, so a large customer brings one row per day to it.
    """
    cutoff = date_lit(as_of)
    inv = invoice_segments(stg, as_of)
    by_id = group_changes(inv, "customer_id", cutoff, first_report_day(inv))
    changes = (
        by_id.join(entities.select("customer_id", "entity_id"), "customer_id", "left")
        .groupBy(F.coalesce("entity_id", "customer_id").alias("entity_id"), "day")
        .agg(*[money.total(F.col(c)).alias(c) for c in BUCKET_COLUMNS])
    )
    return expand_runs(group_runs(changes, "entity_id", cutoff), ["entity_id"], list(BUCKET_COLUMNS))


def ar_aging_custom_buckets(
    stg: DataFrame, as_of: dt.date | str | None = None, edges: Sequence[int] = DEFAULT_EDGES
) -> DataFrame:
    """Daily aging per customer name in long form, with caller-chosen bucket edges."""
    runs = aging_runs(stg, as_of, edges=edges)
    wide = expand_runs(runs, ["customer_name"], list(BUCKET_COLUMNS))
    pairs = ", ".join(f"{i}, `{c}`" for i, c in enumerate(BUCKET_COLUMNS))
    return wide.select(
        "report_date",
        "customer_name",
        F.expr(f"stack(4, {pairs}) as (bucket, amount)"),
    )


def ar_aging_month_end(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The report on the last calendar day of each month up to ``as_of``."""
    report = ar_aging_history(stg, as_of)
    return report.where(F.col("report_date") == F.last_day("report_date"))


def ar_aging_on_date(
    stg: DataFrame, report_date: dt.date | str, as_of: dt.date | str | None = None
) -> DataFrame:
    """The report for one day, computed directly for that day.

    Equal to the full report filtered to ``report_date``: one row per name of
    the report at ``as_of`` (NULL name included, zeros where nothing is owed),
    and no rows for a day after ``as_of`` or on or before the earliest issue.
    One aggregation over the invoices; no calendar is built.
    """
    day = date_lit(report_date)
    inv = invoice_segments(stg, as_of)
    counts = F.col("customer_name").isNotNull() & (F.col("invoice_issue_date") < day)
    outstanding = F.when(
        counts, money.sub(F.col("total"), paid_on(F.col("segments"), day))
    ).otherwise(money.zero())
    bucket = bucket_index(days_past(day, F.col("invoice_due_date")))
    sums = [
        money.total(F.when(bucket == i, outstanding).otherwise(money.zero())).alias(c)
        for i, c in enumerate(BUCKET_COLUMNS)
    ]
    in_range = (day <= date_lit(as_of)) & (day >= first_report_day(inv))
    return (
        inv.groupBy("customer_name")
        .agg(*sums)
        .where(in_range)
        .select(day.alias("report_date"), "customer_name", *BUCKET_COLUMNS)
    )


def _running_by_day(changes: DataFrame, values: list[str], as_of: Column, partition: list[str]) -> DataFrame:
    """Running totals of per-day changes as runs ``*partition, from_date, to_date, *values``.

    Without a partition the window holds one row per report day at most:
    its size is bounded by the calendar, not by the data.
    """
    w = Window.partitionBy(*partition).orderBy("day") if partition else Window.orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        *partition,
        F.col("day").alias("from_date"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), as_of).alias("to_date"),
        *[F.sum(v).over(upto).cast(changes.schema[v].dataType).alias(v) for v in values],
    )


def _run_edges(runs: DataFrame, values: list[str], as_of: Column, keys: list[str]) -> DataFrame:
    """Turn runs into changes: ``+value`` on the first day, ``-value`` the day after the last."""
    up = runs.select(*keys, F.col("from_date").alias("day"), *[F.col(v) for v in values])
    down = runs.where(F.col("to_date") < as_of).select(
        *keys,
        F.date_add("to_date", 1).alias("day"),
        *[(-F.col(v)).cast(runs.schema[v].dataType).alias(v) for v in values],
    )
    return up.unionByName(down)


def ar_totals_daily(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Company-wide aging per day, and how many names owe anything."""
    cutoff = date_lit(as_of)
    runs = aging_runs(stg, as_of)
    nonzero = F.greatest(*[(F.col(c) != 0).cast("long") for c in BUCKET_COLUMNS])
    runs = runs.withColumn("customer_count", nonzero)
    values = [*BUCKET_COLUMNS, "customer_count"]
    changes = _run_edges(runs, values, cutoff, []).groupBy("day").agg(
        *[F.sum(v).cast(runs.schema[v].dataType).alias(v) for v in values]
    )
    daily = expand_runs(_running_by_day(changes, values, cutoff, []), [], values)
    total = money.add(
        money.add(F.col(BUCKET_COLUMNS[0]), F.col(BUCKET_COLUMNS[1])),
        money.add(F.col(BUCKET_COLUMNS[2]), F.col(BUCKET_COLUMNS[3])),
    )
    return daily.select(
        "report_date", *BUCKET_COLUMNS, total.alias("total_outstanding"), "customer_count"
    )


def ar_daily_movements(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per day: newly invoiced, collected (change in paid) and total outstanding.

    outstanding(d) = outstanding(d-1) + invoiced(d) - collected(d).
    """
    cutoff = date_lit(as_of)
    inv = invoice_segments(stg, as_of)
    moves = F.transform(
        "segments",
        lambda s, i: F.struct(
            s["from_date"].alias("day"),
            F.when(i == 0, F.col("total")).otherwise(money.zero()).alias("invoiced"),
            money.sub(
                s["paid"], F.coalesce(F.get(F.col("segments"), i - 1)["paid"], money.zero())
            ).alias("collected"),
        ),
    )
    ev = inv.select(F.inline_outer(moves))
    spine = inv.agg(F.date_add(F.min("invoice_issue_date"), 1).alias("first")).select(
        F.explode(F.sequence("first", cutoff)).alias("day"),
        money.zero().alias("invoiced"),
        money.zero().alias("collected"),
    )
    per_day = ev.unionByName(spine).groupBy("day").agg(
        money.total(F.col("invoiced")).alias("invoiced"),
        money.total(F.col("collected")).alias("collected"),
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = money.sub(F.col("invoiced"), F.col("collected"))
    return per_day.select(
        F.col("day").alias("report_date"),
        "invoiced",
        "collected",
        F.sum(net).over(w).cast(MONEY).alias("outstanding"),
    )


def invoice_status_daily_counts(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per day and payment status: how many invoices and what they still owe."""
    cutoff = date_lit(as_of)
    runs = history_runs(stg, as_of).select(
        F.col("invoice_payment_status"),
        "from_date",
        "to_date",
        F.lit(1).cast("long").alias("invoices"),
        F.col("invoice_amount_outstanding").alias("outstanding"),
    )
    values = ["invoices", "outstanding"]
    changes = _run_edges(runs, values, cutoff, ["invoice_payment_status"]).groupBy(
        "invoice_payment_status", "day"
    ).agg(F.sum("invoices").alias("invoices"), money.total(F.col("outstanding")).alias("outstanding"))
    status_runs = _running_by_day(changes, values, cutoff, ["invoice_payment_status"])
    return expand_runs(
        status_runs.where(F.col("invoices") > 0), ["invoice_payment_status"], values
    )


def ar_rollforward_monthly(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per customer name and month: opening, invoiced, collected and closing balance."""
    cutoff = date_lit(as_of)
    inv = invoice_segments(stg, as_of)
    deltas = F.transform(
        "segments",
        lambda s, i: F.struct(
            F.trunc(s["from_date"], "month").alias("month"),
            F.when(i == 0, F.col("total")).otherwise(money.zero()).alias("invoiced"),
            money.sub(
                F.coalesce(F.get(F.col("segments"), i - 1)["paid"], money.zero()), s["paid"]
            ).alias("change"),
        ),
    )
    ev = inv.select("customer_name", F.inline_outer(deltas)).select(
        "customer_name", "month", "invoiced",
        money.add(F.col("invoiced"), F.col("change")).alias("change"),
    )
    first_month = F.trunc(first_report_day(inv), "month")
    spine = inv.select("customer_name").distinct().select(
        "customer_name",
        F.explode(
            F.sequence(first_month, F.trunc(cutoff, "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
        money.zero().alias("invoiced"),
        money.zero().alias("change"),
    )
    monthly = ev.unionByName(spine).groupBy("customer_name", "month").agg(
        money.total(F.col("invoiced")).alias("invoiced"),
        money.total(F.col("change")).alias("change"),
    )
    w = Window.partitionBy("customer_name").orderBy("month")
    closing = F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = monthly.select(
        "customer_name", "month", "invoiced", closing.cast(MONEY).alias("closing")
    ).withColumn("opening", F.coalesce(F.lag("closing").over(w), money.zero()))
    collected = money.sub(money.add(F.col("opening"), F.col("invoiced")), F.col("closing"))
    return out.select(
        "customer_name", "month", "opening", "invoiced", collected.alias("collected"), "closing"
    )



def dso_monthly(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Days sales outstanding per customer name and month.

    ``customer_name, month, closing, invoiced, days, dso`` where ``days`` is
    the number of report days in the month (the month of the cutoff ends at
    the cutoff) and ``dso = closing * days / invoiced``: how many days of the
    month's billing are still owed at its close.  ``dso`` is NULL for a
    month without positive billing, where the ratio has no meaning.  It is
    one projection over the monthly roll-forward, so it adds no shuffle.
    """
    cutoff = date_lit(as_of)
    rf = ar_rollforward_monthly(stg, as_of)
    days = F.datediff(F.least(F.last_day("month"), cutoff), F.col("month")) + 1
    ratio = F.col("closing").cast("double") * days / F.col("invoiced").cast("double")
    return rf.select(
        "customer_name", "month", "closing", "invoiced",
        days.alias("days"),
        F.when(F.col("invoiced") > 0, ratio).alias("dso"),
    )

def top_debtors_on_date(
    stg: DataFrame, day: dt.date | str, as_of: dt.date | str | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` customer names owing the most on ``day``, with their bucket split.

    ``orderBy(...).limit(k)`` keeps only ``k`` rows per partition before the
    final merge, so no task sees more than ``k`` rows per input partition.
    """
    total = money.add(
        money.add(F.col(BUCKET_COLUMNS[0]), F.col(BUCKET_COLUMNS[1])),
        money.add(F.col(BUCKET_COLUMNS[2]), F.col(BUCKET_COLUMNS[3])),
    )
    rows = ar_aging_on_date(stg, day, as_of).where(F.col("customer_name").isNotNull())
    top = rows.withColumn("total", total).orderBy(F.desc("total"), F.asc("customer_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("customer_name")))
    return top.select(rank.alias("rank"), "customer_name", "total", *BUCKET_COLUMNS)


def ar_restatement_between_loads(
    report_before: DataFrame, report_after: DataFrame
) -> DataFrame:
    """Report cells that differ between two reports, or exist in only one.

    Most cells are equal.  An amount's days are therefore first put together as
    bits for each report, and only days on which the reports differ are compared
    cell by cell.  NULL names fall into one group.
    """
    names = {"AR_current": "current", "AR_0_30": "0_30", "AR_31_60": "31_60", "AR_61plus": "61plus"}
    tagged = report_before.withColumn("_side", F.lit(0)).unionByName(
        report_after.withColumn("_side", F.lit(1))
    )
    held = days_held(tagged, ["customer_name", *names, "_side"], "report_date")
    sides = [F.coalesce(F.max(F.when(F.col("_side") == i, F.col("days"))), F.lit(0)) for i in (0, 1)]
    amounts = held.groupBy("customer_name", "stretch", *names).agg(F.array(*sides).alias("_days"))
    unequal = F.bit_or(F.col("_days")[0].bitwiseXOR(F.col("_days")[1]))
    restated = amounts.withColumn("_unequal", unequal.over(Window.partitionBy("customer_name", "stretch")))
    cells = (
        restated.where("_unequal != 0")
        .select("customer_name", *names, "stretch", "_unequal", F.posexplode("_days").alias("_side", "days"))
        .withColumn("days", F.col("days").bitwiseAND(F.col("_unequal")))
        .where("days != 0")
        .select("customer_name", *names, "_side", F.inline(runs_held(F.col("stretch"), F.col("days"))))
    )
    aggs = [F.max(F.col("_side") == 0).alias("_in_before"), F.max(F.col("_side") == 1).alias("_in_after")]
    for c, n in names.items():
        aggs.append(F.max(F.when(F.col("_side") == 0, F.col(c))).alias(f"before_{n}"))
        aggs.append(F.max(F.when(F.col("_side") == 1, F.col(c))).alias(f"after_{n}"))
    compared = expand_runs(cells, ["customer_name", "_side"], list(names)).groupBy("report_date", "customer_name").agg(*aggs)
    differs = (F.col("_in_before") != F.col("_in_after"))
    for n in names.values():
        differs = differs | ~F.col(f"before_{n}").eqNullSafe(F.col(f"after_{n}"))
    cols = [f"before_{n}" for n in names.values()] + [f"after_{n}" for n in names.values()]
    return compared.where(differs).select("report_date", "customer_name", *cols)
