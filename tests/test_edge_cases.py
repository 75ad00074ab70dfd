"""Rules of staging, balances and aging on small made-up invoices.

Unless stated: one invoice issued 2024-01-01, due 2024-01-10, total 100, no
payments, reported as of 2024-03-31 (90 history days).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from agingledger.plans import incremental, marts, reporting, staging
from tests.builders import LOAD_A, LOAD_B, landing, money, pay, snapshot

AS_OF = dt.date(2024, 3, 31)
D = dt.date


def build(spark, rows):
    return staging.stg_invoices(landing(spark, rows))


def history(spark, rows, as_of=AS_OF):
    return marts.fct_invoice_balance_history(build(spark, rows), as_of)


def paid_by_day(spark, rows, invoice="I1"):
    h = history(spark, rows).where(F.col("invoice_id") == invoice)
    return {r.report_date: r for r in h.collect()}


def report(spark, rows, as_of=AS_OF):
    return {(r.report_date, r.customer_name): r for r in reporting.ar_aging_history(build(spark, rows), as_of).collect()}


def test_later_load_wins_even_if_older_edit(spark):
    rows = [
        snapshot(total=100, modified="2024-02-01T00:00:00", load=LOAD_A),
        snapshot(total=80, modified="2024-01-15T00:00:00", load=LOAD_B),
    ]
    assert build(spark, rows).first().invoice_amount_total == Decimal("80")


def test_edit_time_compared_as_text_null_lowest(spark):
    rows = [
        snapshot(total=1, modified="2024-02-01T09:00:00"),
        snapshot(total=2, modified="2024-02-01T17:00:00"),
        snapshot(total=3, modified=None),
    ]
    assert build(spark, rows).first().invoice_amount_total == Decimal("2")


def test_ties_resolve_the_same_in_any_order(spark):
    a = snapshot(amount_due=10)
    b = snapshot(amount_due=20)
    first = build(spark, [a, b]).first()
    second = build(spark, [b, a]).first()
    assert first == second


def test_winner_replaces_payments_and_missing_invoices_stay(spark):
    rows = [
        snapshot(id="X", payments=[pay("P1", "01-05", 10)], load=LOAD_A),
        snapshot(id="Y", load=LOAD_A),
        snapshot(id="X", payments=[], load=LOAD_B),
    ]
    stg = build(spark, rows)
    assert sorted(r.invoice_id for r in marts.dim_invoices(stg).collect()) == ["X", "Y"]
    assert marts.fct_invoice_payments(stg).count() == 0


def test_history_starts_day_after_issue(spark):
    rows = [
        snapshot(id="A", issue="2024-03-30"),
        snapshot(id="B", issue="2024-03-31"),
        snapshot(id="C", issue="2024-04-01"),
        snapshot(id="D", issue=None),
    ]
    counts = {r.invoice_id: r["count"] for r in history(spark, rows).groupBy("invoice_id").count().collect()}
    assert counts == {"A": 1}


def test_no_invoices_gives_empty_outputs_with_schemas(spark):
    stg = build(spark, [])
    h = marts.fct_invoice_balance_history(stg, AS_OF)
    r = reporting.ar_aging_history(stg, AS_OF)
    assert h.count() == 0 and r.count() == 0
    assert h.columns == marts.HISTORY_COLUMNS
    assert r.columns == reporting.REPORT_COLUMNS


def test_prepayment_counts_from_first_day_and_late_payment_never(spark):
    rows = [snapshot(payments=[pay("P1", "2023-12-20", 10), pay("P2", "01-05", 20), pay("P3", "04-02", 70)])]
    days = paid_by_day(spark, rows)
    assert days[D(2024, 1, 2)].invoice_amount_paid_to_date == 10
    assert days[D(2024, 1, 4)].invoice_amount_paid_to_date == 10
    assert all(days[D(2024, 1, 5) + dt.timedelta(n)].invoice_amount_paid_to_date == 30 for n in range(87))


def test_same_day_payments_give_one_row(spark):
    days = paid_by_day(spark, [snapshot(payments=[pay("P1", "01-05", 30), pay("P2", "01-05", 20)])])
    assert len(days) == 90
    assert days[D(2024, 1, 5)].invoice_amount_paid_to_date == 50


def test_unidentified_payments_drop_out(spark):
    rows = [snapshot(payments=[pay(None, "01-05", 40), {"payment": None}])]
    stg = build(spark, rows)
    assert marts.fct_invoice_payments(stg).count() == 0
    assert paid_by_day(spark, rows)[D(2024, 3, 31)].invoice_amount_paid_to_date == 0


def test_undated_payment_counts_from_first_dated_payment(spark):
    days = paid_by_day(spark, [snapshot(payments=[pay("P1", None, 40), pay("P2", "01-05", 10)])])
    assert days[D(2024, 1, 4)].invoice_amount_paid_to_date == 0
    assert days[D(2024, 1, 5)].invoice_amount_paid_to_date == 50
    alone = paid_by_day(spark, [snapshot(payments=[pay("P1", None, 40)])])
    assert {r.invoice_amount_paid_to_date for r in alone.values()} == {0}


def test_null_total_is_zero_and_null_amount_adds_nothing(spark):
    days = paid_by_day(spark, [snapshot(total=None, payments=[pay("P1", "01-03", None), pay("P2", "01-05", 10)])])
    assert days[D(2024, 1, 4)].invoice_payment_status == "Submitted"
    assert days[D(2024, 1, 5)].invoice_payment_status == "Paid"
    assert days[D(2024, 1, 5)].invoice_amount_outstanding == -10
    dim = marts.dim_invoices(build(spark, [snapshot(total=None)])).first()
    assert dim.invoice_amount_total is None


def test_status_follows_net_paid(spark):
    zero = paid_by_day(spark, [snapshot(total=0)])
    assert {r.invoice_payment_status for r in zero.values()} == {"Submitted"}
    days = paid_by_day(
        spark, [snapshot(payments=[pay("P1", "01-05", 50), pay("P2", "01-06", -50), pay("P3", "01-07", -5)])]
    )
    assert days[D(2024, 1, 5)].invoice_payment_status == "PartiallyPaid"
    assert days[D(2024, 1, 6)].invoice_payment_status == "Submitted"
    assert days[D(2024, 1, 7)].invoice_payment_status == "PartiallyPaid"


def test_overpayment_ages_as_negative_balance(spark):
    rows = [snapshot(payments=[pay("P1", "01-05", 120)])]
    assert paid_by_day(spark, rows)[D(2024, 3, 31)].invoice_payment_status == "Paid"
    assert report(spark, rows)[(D(2024, 3, 31), "Acme")].AR_61plus == -20


def test_source_status_and_amount_due_are_ignored(spark):
    days = paid_by_day(spark, [snapshot(status="Paid", amount_due=0)])
    assert days[D(2024, 3, 31)].invoice_payment_status == "Submitted"
    assert days[D(2024, 3, 31)].invoice_amount_outstanding == 100


def test_bucket_edges(spark):
    rep = report(spark, [snapshot()])

    def bucket(day):
        r = rep[(day, "Acme")]
        return [c for c in reporting.BUCKET_COLUMNS if r[c] == 100]

    assert bucket(D(2024, 1, 2)) == bucket(D(2024, 1, 9)) == ["AR_current"]
    assert bucket(D(2024, 1, 10)) == bucket(D(2024, 2, 9)) == ["AR_0_30"]
    assert bucket(D(2024, 2, 10)) == bucket(D(2024, 3, 10)) == ["AR_31_60"]
    assert bucket(D(2024, 3, 11)) == bucket(D(2024, 3, 31)) == ["AR_61plus"]


def test_missing_due_date_is_oldest_bucket(spark):
    rep = report(spark, [snapshot(due=None)])
    assert len(rep) == 90
    assert all(r.AR_61plus == 100 and r.AR_current == 0 for r in rep.values())


def test_grouped_by_name_and_null_name_is_all_zero(spark):
    rows = [
        snapshot(id="A", customer=("C1", "Acme")),
        snapshot(id="B", customer=("C2", "Acme")),
        snapshot(id="C", customer=("C3", None)),
    ]
    rep = report(spark, rows)
    names = {n for _, n in rep}
    assert names == {"Acme", None}
    assert rep[(D(2024, 3, 31), "Acme")].AR_61plus == 200
    assert all(sum(r[c] for c in reporting.BUCKET_COLUMNS) == 0 for (d, n), r in rep.items() if n is None)


def test_every_name_gets_every_day(spark):
    rows = [snapshot(id="A"), snapshot(id="B", customer=("C2", "Bolt"), issue="2024-03-01", due="2024-03-20")]
    rep = report(spark, rows)
    assert len(rep) == 180
    bolt = sorted((d, r) for (d, n), r in rep.items() if n == "Bolt")
    assert all(sum(r[c] for c in reporting.BUCKET_COLUMNS) == 0 for d, r in bolt if d <= D(2024, 3, 1))
    assert rep[(D(2024, 3, 2), "Bolt")].AR_current == 100


def test_sub_cent_amounts_stay_exact(spark):
    rows = [snapshot(total="1.000000005", payments=[pay("P1", "01-05", "0.000000002")])]
    days = paid_by_day(spark, rows)
    assert days[D(2024, 3, 31)].invoice_amount_outstanding == Decimal("1.000000003")


def test_restatement_compares_every_cell_of_two_reports(spark):
    def cell(offset, name, *amounts):
        return (D(2024, 1, 1) + dt.timedelta(days=offset), name, *map(money, amounts))

    same = [cell(i, name, i // 50, 0, 0, 5) for i in range(130) for name in ("Acme", None)]
    before = same + [
        cell(130, "Acme", 1, 0, 0, 5),
        cell(131, None, 1, 0, 0, None),
        cell(3, "Bolt", 9, 0, 0, 0),
        # a cell that comes twice counts with its largest amounts
        cell(9, "Cora", 1, 2, 0, 0),
        cell(9, "Cora", 3, 1, 0, 0),
    ]
    after = same + [
        cell(130, "Acme", 0, 1, 0, 5),
        cell(131, None, 1, 0, 0, 0),
        cell(70, "Dora", 0, 0, 0, 0),
        cell(9, "Cora", 3, 2, 0, 0),
    ]
    reports = [spark.createDataFrame(rows, incremental.STORED_REPORT) for rows in (before, after)]
    got = reporting.ar_restatement_between_loads(*reports).collect()
    missing = [None] * 4
    assert len(got) == 4 and set(map(tuple, got)) == {
        cell(130, "Acme", 1, 0, 0, 5, 0, 1, 0, 5),
        cell(131, None, 1, 0, 0, None, 1, 0, 0, 0),
        cell(3, "Bolt", 9, 0, 0, 0, *missing),
        cell(70, "Dora", *missing, 0, 0, 0, 0),
    }


def test_snapshots_for_two_loads_give_the_staging_of_either_without_another_shuffle(spark):
    load_c = "2024_01_03_00_00_00"
    rows = [
        snapshot(id="X", load=LOAD_A),
        snapshot(id="X", load=LOAD_A, total=None, modified="2024-03-01T00:00:00"),
        snapshot(id="X", load=LOAD_B, total=50, modified="2023-12-01T00:00:00"),
        snapshot(id="X", load=load_c, total=7),
        snapshot(id=None, load=LOAD_B, customer=None, payments=None),
        snapshot(id=None, load=LOAD_A, number="N-2"),
        snapshot(id="Y", load=LOAD_B, payments=[pay("P1", "01-05", 1)]),
        snapshot(id="Z", load=None),
        *[snapshot(id="W", load=LOAD_A)] * 2,
    ]
    land = landing(spark, rows)
    for first, second in ((LOAD_A, LOAD_B), (LOAD_B, LOAD_A), (LOAD_B, LOAD_B)):
        snapshots = staging.snapshots_as_of_loads(land, first, second)
        for load in (first, second):
            got, want = staging.stg_invoices_as_of_load(snapshots, load), staging.stg_invoices_as_of_load(land, load)
            assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
