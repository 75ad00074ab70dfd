"""Field-level change audit of invoice snapshots and monthly days sales outstanding."""

from __future__ import annotations

import datetime as dt

from agingledger.plans import reporting, staging
from tests.builders import LOAD_A, landing, snapshot

D = dt.date


def test_dso_is_closing_times_report_days_over_billing(spark):
    rows = [
        snapshot(id="A", customer=("C1", "Acme"), issue="2024-01-01", due="2024-01-10", total=100),
        snapshot(id="B", customer=("C1", "Acme"), issue="2024-01-31", due="2024-02-15", total=50),
        snapshot(id="C", customer=("C2", "Bolt"), issue="2024-01-05", due="2024-01-20", total=40),
    ]
    stg = staging.stg_invoices(landing(spark, rows))
    got = {(r.customer_name, r.month): r for r in reporting.dso_monthly(stg, D(2024, 2, 10)).collect()}
    assert set(got) == {("Acme", D(2024, 1, 1)), ("Acme", D(2024, 2, 1)), ("Bolt", D(2024, 1, 1)), ("Bolt", D(2024, 2, 1))}
    jan = got[("Acme", D(2024, 1, 1))]
    assert (jan.closing, jan.invoiced, jan.days, jan.dso) == (100, 100, 31, 31.0)
    feb = got[("Acme", D(2024, 2, 1))]
    assert (feb.closing, feb.invoiced, feb.days, feb.dso) == (150, 50, 10, 30.0)
    quiet = got[("Bolt", D(2024, 2, 1))]
    assert (quiet.closing, quiet.invoiced, quiet.dso) == (40, 0, None)
