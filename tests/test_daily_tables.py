"""Reports and checks on tables with a row for every day.

All invoices and customers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from agingledger.plans import marts, reporting, staging
from agingledger.plans.incremental import report_grain_ok
from tests.builders import landing, pay, snapshot
from tests.canonical import diff, spark_rows


def shuffled_by_day(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"Exchange hashpartitioning\([^)]*report_date", plan))


def test_the_report_from_a_stored_history_shuffles_no_daily_rows(spark, tmp_path):
    # A is paid, refunded and paid again, so it owes one amount in several separate periods
    rows = [
        snapshot("A", payments=[pay("P1", "01-20", 100), pay("P2", "02-10", -100), pay("P3", "02-12", 100), pay("P4", "05-01", -100)]),
        snapshot("B", ("C1", "Acme"), issue="2023-11-05", due=None, total="0.333333333"),
        snapshot("C", ("C2", "Late"), issue="2024-04-01", due="2024-04-02", total=-5),
        snapshot("D", ("C3", None)),
        snapshot(None, total=None, payments=None),
    ]
    stg = staging.stg_invoices(landing(spark, rows))
    marts.fct_invoice_balance_history(stg, "2024-06-30").write.parquet(f"{tmp_path}/history")
    got = reporting.ar_aging_from_history(spark.read.parquet(f"{tmp_path}/history"))
    assert not shuffled_by_day(got)
    got, want = spark_rows(got), spark_rows(reporting.ar_aging_history(stg, "2024-06-30"))
    assert got == want, diff(got, want)
