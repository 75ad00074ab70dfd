"""The sample of six snapshots of four invoices, reported as of 2022-04-04.

Invoices, customers and payments are made up; the dates and amounts follow
the sample that the aging report is usually demonstrated with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agingledger.plans import marts, reporting, staging
from tests.builders import landing, pay, snapshot

AS_OF = dt.date(2022, 4, 4)
LOAD = "2022_04_04_00_00_00"


def d(md: str) -> str:
    return f"2021-{md}"


def sample(spark):
    rows = [
        snapshot("I1", ("A", "A"), d("05-04"), d("06-24"), 500, [], f"{d('05-06')}T00:00:00", LOAD),
        snapshot("I1", ("A", "A"), d("05-04"), d("06-24"), 500, [pay("P1", d("06-30"), 500)], f"{d('07-01')}T00:00:00", LOAD, "Paid", 0),
        snapshot("I2", ("B", "B"), d("05-04"), d("06-08"), 400, [pay("P2", d("06-18"), 400)], f"{d('07-08')}T00:00:00", LOAD, "Paid", 0),
        snapshot("I3", ("A", "A"), d("07-04"), d("07-08"), 900, [], f"{d('07-08')}T00:00:00", LOAD),
        snapshot(
            "I3", ("A", "A"), d("07-04"), d("07-08"), 900,
            [pay("P3", d("07-06"), 300), pay("P4", d("07-08"), 300), pay("P5", d("07-16"), 300)],
            f"{d('07-17')}T00:00:00", LOAD, "Paid", 0,
        ),
        snapshot("I4", ("B", "B"), d("06-04"), d("07-10"), 600, [pay("P6", d("06-10"), 300)], f"{d('07-18')}T00:00:00", LOAD, "PartiallyPaid", 300),
    ]
    return staging.stg_invoices(landing(spark, rows))


# (customer, first day, last day, AR_current, AR_0_30, AR_31_60, AR_61plus), dates in 2021 unless shown
EXPECTED = [
    ("A", "05-05", "06-23", 500, 0, 0, 0),
    ("A", "06-24", "06-29", 0, 500, 0, 0),
    ("A", "06-30", "07-04", 0, 0, 0, 0),
    ("A", "07-05", "07-05", 900, 0, 0, 0),
    ("A", "07-06", "07-07", 600, 0, 0, 0),
    ("A", "07-08", "07-15", 0, 300, 0, 0),
    ("A", "07-16", "2022-04-04", 0, 0, 0, 0),
    ("B", "05-05", "06-04", 400, 0, 0, 0),
    ("B", "06-05", "06-07", 1000, 0, 0, 0),
    ("B", "06-08", "06-09", 600, 400, 0, 0),
    ("B", "06-10", "06-17", 300, 400, 0, 0),
    ("B", "06-18", "07-09", 300, 0, 0, 0),
    ("B", "07-10", "08-09", 0, 300, 0, 0),
    ("B", "08-10", "09-08", 0, 0, 300, 0),
    ("B", "09-09", "2022-04-04", 0, 0, 0, 300),
]


def _day(s: str) -> dt.date:
    return dt.date.fromisoformat(s if len(s) == 10 else f"2021-{s}")


def test_row_counts(spark):
    stg = sample(spark)
    assert marts.dim_invoices(stg).count() == 4
    assert marts.fct_invoice_payments(stg).count() == 6
    hist = marts.fct_invoice_balance_history(stg, AS_OF)
    assert hist.count() == 1248
    status = {r.invoice_payment_status: r["count"] for r in hist.groupBy("invoice_payment_status").count().collect()}
    assert status == {"Submitted": 106, "PartiallyPaid": 309, "Paid": 833}
    assert reporting.ar_aging_history(stg, AS_OF).count() == 670


def test_report_values(spark):
    rep = {(r.customer_name, r.report_date): r for r in reporting.ar_aging_history(sample(spark), AS_OF).collect()}
    seen = 0
    for name, first, last, *values in EXPECTED:
        day = _day(first)
        while day <= _day(last):
            row = rep[(name, day)]
            assert [row[c] for c in reporting.BUCKET_COLUMNS] == values, (name, day)
            day += dt.timedelta(days=1)
            seen += 1
    assert seen == len(rep) == 670


def test_report_is_ordered(spark):
    rows = reporting.ar_aging_history(sample(spark), AS_OF, ordered=True).select("report_date", "customer_name").collect()
    assert rows == sorted(rows, key=lambda r: (r.report_date, r.customer_name))


def test_day_lookup_equals_report_rows(spark):
    stg = sample(spark)
    full = reporting.ar_aging_history(stg, AS_OF)
    for day in [dt.date(2021, 5, 4), dt.date(2021, 5, 5), dt.date(2021, 6, 8), AS_OF, AS_OF + dt.timedelta(1)]:
        direct = sorted(reporting.ar_aging_on_date(stg, day, AS_OF).collect())
        filtered = sorted(full.where(F.col("report_date") == F.lit(day)).collect())
        assert direct == filtered, day
