"""Withdrawing batches, archiving superseded snapshots and erasing customers.

All customers and invoices here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from agingledger import jobs
from agingledger.plans import reporting, staging
from agingledger.sources.landing import v1_columns
from agingledger.sources.schemas import LANDING
from tests.builders import landing, money, pay, snapshot, ts
from tests.canonical import diff, spark_rows

OLD, MID, NEW = "2024_01_05_02_15_00", "2024_01_06_02_15_00", "2024_02_01_02_15_00"


def v2_row(id, customer, name, load):
    return (id, f"N-{id}", customer, name, ts("2024-01-01"), ts("2024-01-10"), "m", "m", None, money(5), money(5), "Submitted", [], load)


@pytest.fixture()
def tables(spark, tmp_path):
    rows = [
        snapshot("A", ("C1", "Acme"), load=OLD, total="0.333333333"),
        snapshot("A", ("C1", "ACME "), load=MID, total=110, payments=[pay("P1", "01-08", 10)]),
        snapshot("A", ("C1", "Acme"), load=NEW, total=120),
        snapshot("B", (None, "Acme"), load=OLD),
        snapshot("B", (None, "Acme"), load=OLD),
        snapshot("C", ("C2", "Acme"), load=MID),
        snapshot("C", ("C2", "Acme"), load=MID, amount_due=1),
        snapshot("D", ("C1", None), load=NEW),
        snapshot("D", ("C1", None), load=NEW),
        snapshot("E", None, load=OLD),
        snapshot(None, ("C3", "it's \\ odd"), load=OLD, number="X1"),
        snapshot(None, ("C3", "it's \\ odd"), load=MID, number="X2", modified=None),
    ]
    v2 = [v2_row("A", "C1", "Acme", MID), v2_row("F", None, "ACME ", OLD), v2_row("G", None, None, OLD), v2_row("G", "C4", "Four", MID)]
    landing(spark, rows).write.parquet(f"{tmp_path}/invoice_versions.parquet")
    spark.createDataFrame(v2, LANDING["v2"]).write.parquet(f"{tmp_path}/invoice_versions_v2.parquet")
    spark.sql(
        "SELECT * FROM VALUES (1L, 'C1', DATE'2024-01-01', 30, 5.0BD), (2L, 'C2', DATE'2024-01-01', NULL, NULL)"
        " AS t(terms_id, customer_id, valid_from, payment_days, credit_limit)"
    ).write.parquet(f"{tmp_path}/customer_terms.parquet")
    return str(tmp_path)


def published(spark):
    names = ("staging.stg_invoices", "marts.dim_invoices", "marts.fct_invoice_payments", "reporting.ar_aging_history")
    return {n: spark_rows(spark.table(n)) for n in names}


def test_a_withdrawn_batch_leaves_all_published_objects_and_can_come_back(spark, tables, tmp_path):
    root = f"{tmp_path}/warehouse"
    got = jobs.withdraw_batches(spark, tables, [NEW], root=root)
    columns = ("invoice_id", "withdrawn_from", "restored_from", "total_before", "total_after")
    assert spark_rows(got.select(*columns)) == Counter(
        [("A", NEW, MID, money("120.000000000"), money("110.000000000")), ("D", NEW, None, money("100.000000000"), None)]
    )
    without = published(spark)
    rest = jobs.landing_v1(spark, tables).where(f"load_suffix <> '{NEW}'")
    assert without["staging.stg_invoices"] == spark_rows(staging.stg_invoices(rest))
    assert without["reporting.ar_aging_history"] == spark_rows(reporting.ar_aging_history(staging.stg_invoices(rest), "2024-01-06"))

    again = jobs.withdraw_batches(spark, tables, [NEW], root=root)
    assert spark_rows(again) == spark_rows(got)
    assert published(spark) == without

    second = jobs.withdraw_batches(spark, tables, [MID], root=root)
    assert {(r.invoice_id, r.restored_from) for r in second.collect()} == {("A", OLD), ("C", None), (None, OLD)}

    jobs.put_back_batches(spark, tables, [NEW, MID], root)
    assert published(spark)["staging.stg_invoices"] == spark_rows(staging.stg_invoices(jobs.landing_v1(spark, tables)))


def test_compacting_loses_no_row_and_changes_no_current_report(spark, tables, tmp_path):
    compact = f"{tmp_path}/compact"
    kept = jobs.compact_landing(spark, tables, "2024_02", compact)
    archived = jobs.landing_archive(spark, compact)
    assert spark_rows(kept) + spark_rows(archived) == spark_rows(jobs.landing_v1(spark, tables))
    assert Counter((r.id, r.load_suffix) for r in archived.collect()) == Counter([("A", OLD), ("B", OLD), (None, OLD)])
    for job in (jobs.stg_invoices_all_versions, jobs.stg_invoices):
        before, after = spark_rows(job(spark, tables)), spark_rows(job(spark, compact))
        assert before == after, diff(before, after)
    report = {(r.landing, r.place): r.row_count for r in spark.read.parquet(f"{compact}/compaction_report.parquet").collect()}
    assert report == {
        ("invoice_versions", "kept"): 9,
        ("invoice_versions", "archived"): 3,
        ("invoice_versions_v2", "kept"): 3,
        ("invoice_versions_v2", "archived"): 1,
    }

    twice = jobs.compact_landing(spark, compact, "2024_02", f"{tmp_path}/twice")
    assert spark_rows(twice) == spark_rows(kept)
    assert spark_rows(jobs.landing_archive(spark, f"{tmp_path}/twice")) == spark_rows(archived)


def test_erased_customers_are_found_nowhere_and_balances_stay(spark, tables, tmp_path):
    compact, erased = f"{tmp_path}/compact", f"{tmp_path}/erased"
    jobs.compact_landing(spark, tables, "2024_02", compact)
    got = jobs.erase_customers(spark, compact, ["C1"], target=erased, root=f"{tmp_path}/warehouse")
    before = jobs.union_schema_versions(spark, compact)
    others = [c for c in before.columns if c != "customerRef"]
    assert spark_rows(got.select(others)) == spark_rows(before.select(others))

    text = next(r.customerRef.id for r in got.where("id = 'D'").collect())
    assert text.startswith("erased-")
    refs = {(r.id, r.customerRef and tuple(r.customerRef)) for r in got.collect()}
    assert refs == {
        ("A", (text, text)),
        ("B", (None, text)),
        ("C", ("C2", "Acme")),
        ("D", (text, None)),
        ("E", None),
        (None, ("C3", "it's \\ odd")),
        ("F", (None, text)),
        ("G", ("C4", "Four")),
    }
    archive = jobs.landing_archive(spark, erased)
    assert {tuple(r.customerRef) for r in archive.where("id IN ('A', 'B')").collect()} == {(text, text), (None, text)}
    assert {r.customer_id for r in jobs.customer_terms(spark, erased).collect()} == {text, "C2"}
    assert "C1" not in {r.customer_id for r in spark.table("marts.dim_invoices").collect()}
    changed = {(r.schema_version, r.load_suffix): r.rows_changed for r in spark.read.parquet(f"{erased}/erasure_report.parquet").collect()}
    assert changed == {("v1", OLD): 1, ("v1", MID): 1, ("v1", NEW): 3, ("v2", OLD): 1, ("v2", MID): 1}
    sums = [spark_rows(jobs.ar_totals_daily(spark, t).drop("customer_count")) for t in (erased, compact)]
    assert sums[0] == sums[1]


def test_empty_landings(spark, tmp_path):
    source = f"{tmp_path}/empty"
    spark.createDataFrame([], LANDING["v1"]).write.parquet(f"{source}/invoice_versions.parquet")
    spark.createDataFrame([], LANDING["v2"]).write.parquet(f"{source}/invoice_versions_v2.parquet")
    spark.sql("SELECT 1L AS terms_id, 'C1' AS customer_id").write.parquet(f"{source}/customer_terms.parquet")
    assert jobs.withdraw_batches(spark, source, as_of="2024-01-01").isEmpty()
    assert jobs.compact_landing(spark, source).columns == v1_columns()
    assert jobs.erase_customers(spark, source, as_of="2024-01-01").isEmpty()
