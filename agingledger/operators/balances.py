"""Balance segments of an invoice, computed inside its own row.

An invoice's paid amount changes only on payment days, so its daily history
is a short list of segments ``(from_date, to_date, paid)``.  The segments are
derived from the invoice's own allocation array with higher-order functions:
no join to the payments and no shuffle, and daily rows are only generated
(by ``explode``) at the very end.

Rules, for an invoice issued on ``issue`` and a report day ``d`` with
``issue < d <= as_of``:

* paid(d) is 0 when none of the invoice's identified payments is dated on or
  before d; otherwise it is the sum of the non-NULL amounts of the payments
  dated on or before d plus all undated ones;
* a payment dated before the first history day counts from that day;
* the invoice with a NULL id has no payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.dates import iso_date

_EVENT = "array<struct<day:date,amount:decimal(38,9)>>"
_ALLOCS = "array<struct<payment:struct<id:string,paidOnDate:string,totalAmount:decimal(38,9)>>>"


def identified_payments(allocations: Column) -> Column:
    """Allocations whose payment and payment id are both present."""
    return F.filter(
        F.coalesce(allocations, F.array().cast(_ALLOCS)),
        lambda a: a["payment"].isNotNull() & a["payment"]["id"].isNotNull(),
    )


def _sum_amounts(events: Column) -> Column:
    return F.aggregate(events, money.zero(), lambda acc, e: money.add(acc, e["amount"]))


def _as_event(a: Column) -> Column:
    return F.struct(
        iso_date(a["payment"]["paidOnDate"]).alias("day"),
        money.or_zero(a["payment"]["totalAmount"]).alias("amount"),
    )


def payment_events(invoice_id: Column, issue: Column, allocations: Column, as_of: Column) -> Column:
    """Dated changes of the paid amount, including a zero change on the first day."""
    start = F.date_add(issue, 1)
    pays = F.when(invoice_id.isNull(), F.array().cast(_ALLOCS)).otherwise(
        identified_payments(allocations)
    )
    all_events = F.transform(pays, _as_event)
    dated = F.filter(all_events, lambda e: e["day"].isNotNull())
    undated = _sum_amounts(F.filter(all_events, lambda e: e["day"].isNull()))
    first_day = F.array_min(F.transform(dated, lambda e: e["day"]))
    counted = F.transform(
        F.filter(dated, lambda e: e["day"] <= as_of),
        lambda e: F.struct(F.greatest(e["day"], start).alias("day"), e["amount"].alias("amount")),
    )
    undated_event = F.when(
        first_day <= as_of,
        F.array(F.struct(F.greatest(first_day, start).alias("day"), undated.alias("amount"))),
    ).otherwise(F.array().cast(_EVENT))
    opening = F.array(F.struct(start.alias("day"), money.zero().alias("amount")))
    return F.concat(opening.cast(_EVENT), counted.cast(_EVENT), undated_event.cast(_EVENT))


_RUN = "struct<day:date,paid:decimal(38,9)>"
_FOLD = f"struct<runs:array<{_RUN}>,day:date,paid:decimal(38,9)>"


def _close_day(state: Column) -> Column:
    """The fold's runs, with its pending day appended when that day changes the paid amount."""
    runs = state["runs"]
    last_paid = F.get(runs, F.size(runs) - 1)["paid"]
    changes = state["day"].isNotNull() & (last_paid.isNull() | (last_paid != state["paid"]))
    pending = F.array(F.struct(state["day"].alias("day"), state["paid"].alias("paid")))
    return F.when(changes, F.concat(runs, pending)).otherwise(runs)


def with_paid_segments(
    rows: DataFrame, invoice_id: str, issue: str, allocations: str, as_of: Column, name: str = "segments"
) -> DataFrame:
    """Add the invoice's maximal runs of days with one paid amount.

    The new column is ``array<struct<from_date, to_date, paid>>``.  Runs cover
    every day from ``issue + 1`` to ``as_of`` without gaps; a run ends the day
    before the paid amount next changes, the last at ``as_of``.  Only
    meaningful for invoices with ``issue < as_of``.

    One fold over the events in date order keeps the running paid amount and
    the runs so far; a day becomes a new run only when its closing amount
    differs from the last run's.  No lambda reads another array column by
    index, so when the optimiser inlines this expression into several
    consumers (filters pushed through projections, inferred generator
    filters), each copy still costs one pass over the events.
    """
    events = F.array_sort(payment_events(F.col(invoice_id), F.col(issue), F.col(allocations), as_of))
    start = F.struct(
        F.array().cast(f"array<{_RUN}>").alias("runs"),
        F.lit(None).cast("date").alias("day"),
        money.zero().alias("paid"),
    ).cast(_FOLD)

    def step(state: Column, e: Column) -> Column:
        same_day = F.coalesce(state["day"] == e["day"], F.lit(False))
        return F.struct(
            F.when(same_day, state["runs"]).otherwise(_close_day(state)).alias("runs"),
            e["day"].alias("day"),
            money.add(state["paid"], e["amount"]).alias("paid"),
        ).cast(_FOLD)

    def finish(state: Column) -> Column:
        runs = _close_day(state)
        return F.zip_with(
            runs,
            F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
            lambda run, nxt: F.struct(
                run["day"].alias("from_date"),
                F.coalesce(F.date_sub(nxt["day"], 1), as_of).alias("to_date"),
                run["paid"].alias("paid"),
            ),
        )

    return rows.withColumn(name, F.aggregate(events, start, step, finish))


def paid_on(segments: Column, day: Column) -> Column:
    """Paid amount on ``day`` from an invoice's segments (NULL outside them)."""
    hit = F.filter(segments, lambda s: (s["from_date"] <= day) & (s["to_date"] >= day))
    return F.get(hit, 0)["paid"]
