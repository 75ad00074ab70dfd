"""Month close over several runs, refreshing single warehouse objects, folders of JSON files, running totals.

All customers, amounts and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from agingledger.operators.running import running_totals
from agingledger.plans import accounts, month_close, staging
from tests.builders import landing, money, pay, snapshot
from tests.canonical import diff, spark_rows

TERMS = "terms_id long, customer_id string, valid_from date, payment_days int, credit_limit decimal(38,9)"


def test_running_totals_cross_days_and_null_groups(spark):
    rows = [(g, d, i, i) for g in ("a", None) for d in (3, 1, None) for i in (1, 2)]
    df = spark.createDataFrame(rows, "g string, d int, i int, v int")
    got = {(r.g, r.d, r.i): r.v for r in running_totals(df, ["g"], "d", [F.col("i")], ["v"]).collect()}
    want = {}
    for g in ("a", None):
        upto = 0
        for d in (1, 3, None):
            for i in (1, 2):
                upto += i
                want[g, d, i] = upto
    assert got == want


def test_invoices_by_agreed_terms_are_dealt_to_a_stated_number_of_tasks(spark):
    stg = staging.stg_invoices(landing(spark, [snapshot(id="A", due="2024-01-02"), snapshot(id="B", customer=("C2", "Other"))]))
    terms = spark.createDataFrame([(1, "C1", dt.date(2024, 1, 1), 20, None)], TERMS)
    report = accounts.ar_aging_agreed_terms(stg, terms, "2024-01-15")
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    last = {r.customer_id: (r.AR_current, r.AR_0_30) for r in report.where("report_date = '2024-01-15'").collect()}
    assert last == {"C1": (100, 0), "C2": (0, 100)}


def test_balances_keep_their_last_digit(spark):
    third = "0.333333333"
    rows = [
        snapshot(id="A", total="-" + third, issue="2024-01-01"),
        snapshot(id="B", total=1, issue="2024-01-02", due="2024-01-05", payments=[pay("P1", "01-05", "0.1"), pay("P2", "01-06", "0.000000001")]),
        snapshot(id="C", total=third, issue="2024-01-03", due="2024-01-20"),
    ]
    stg = staging.stg_invoices(landing(spark, rows))
    ledger = accounts.customer_account_ledger(stg, "2024-02-01").orderBy("posting_no").collect()
    assert [r.balance for r in ledger] == [money(x) for x in ("-0.333333333", "0.666666667", "1.000000000", "0.900000000", "0.899999999")]
    netted = accounts.credit_netting_proposal(stg, "2024-02-01").collect()
    assert [tuple(r)[2:] for r in netted] == [("A", "B", money(third))]


def test_change_of_limit_does_not_end_a_breach(spark):
    stg = staging.stg_invoices(landing(spark, [snapshot(total=100, payments=[pay("P1", "01-20", 100)])]))
    day = dt.date(2024, 1, 5)
    terms = spark.createDataFrame(
        [(1, "C1", dt.date(2023, 1, 1), 30, money(90)), (2, "C1", day, 30, money(50)), (3, "C1", day, 30, money(40))], TERMS
    )
    rows = accounts.credit_limit_breaches(stg, terms, "2024-02-01").collect()
    assert [tuple(r) for r in rows] == [
        ("C1", dt.date(2024, 1, 2), dt.date(2024, 1, 19), 18, money(100), money(60))
    ]
    unlimited = terms.withColumn("credit_limit", F.lit(None).cast("decimal(38,9)"))
    assert accounts.credit_limit_breaches(stg, unlimited, "2024-02-01").isEmpty()


def test_closed_months_stay_and_late_batches_are_restated(spark, tmp_path):
    first = [snapshot(total=100, load="2024_01_02_00_00_00"), snapshot(id="I2", total=5, load="2024_02_06_00_00_00")]
    late = [snapshot(total=70, load="2024_02_07_00_00_00"), snapshot(id="I3", load="2024_03_06_00_00_00", total=1)]
    path = str(tmp_path / "close")
    january = spark_rows(month_close.close_months(spark, landing(spark, first), path))
    name, day = "Acme", dt.date(2024, 1, 1)
    assert january == spark_rows(
        spark.createDataFrame([(day, name, money(0), money(0), money(100), money(100))], month_close.CLOSED)
    )
    assert spark_rows(month_close.close_months(spark, landing(spark, first), path)) == january
    both = month_close.close_months(spark, landing(spark, first + late), path)
    assert spark_rows(both.where("month = '2024-01-01'")) == january
    february = both.where("month = '2024-02-01'").first()
    assert tuple(february)[2:] == (money(100), money(-25), money(0), money(75))
    at_once = month_close.close_months(spark, landing(spark, first + late), str(tmp_path / "anew"))
    assert spark_rows(both) == spark_rows(at_once)
