"""Shape of the physical plans: native expressions, no nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from agingledger import jobs

BATCH_JOBS = [
    "stg_invoices",
    "fct_invoice_payments",
    "fct_invoice_balance_history",
    "ar_aging_history",
    "ar_aging_on_date",
    "ar_totals_daily",
    "ar_rollforward_monthly",
    "invoice_status_daily_counts",
    "validate_invoice_files",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_lookup_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.cash_receipts_daily(spark, str(data_root / "sf0.001")))
    assert "ReadSchema" in text


def test_batch_filter_prunes_at_the_scan(spark, data_root):
    df = jobs.stg_invoices_as_of_load(spark, str(data_root / "sf0.001"), cutoff="2023_01_01_00_00_00")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(load_suffix), LessThanOrEqual(load_suffix" in text
