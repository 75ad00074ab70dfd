"""Laws that tie the jobs together, checked on the smallest delivered tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agingledger import jobs
from agingledger.functions.classify import BUCKET_COLUMNS
from agingledger.plans import invoice_reports, marts, reporting, staging
from agingledger.sources.landing import union_schema_versions


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def stg_and_as_of(spark, tables):
    landing = jobs.landing_v1(spark, tables)
    return staging.stg_invoices(landing).checkpoint(), jobs.newest_load_date(landing)


def test_sweep_equals_grouping_the_daily_history(stg_and_as_of):
    stg, at = stg_and_as_of
    hist = marts.fct_invoice_balance_history(stg, at)
    n = F.datediff("report_date", "invoice_due_date")
    bucket = F.when(n < 0, 0).when(n <= 30, 1).when(n <= 60, 2).otherwise(3)
    amount = F.when(F.col("customer_name").isNull(), 0).otherwise(F.col("invoice_amount_outstanding"))
    brute = hist.groupBy("report_date", "customer_name").agg(
        *[F.sum(F.when(bucket == i, amount).otherwise(0)).alias(c) for i, c in enumerate(BUCKET_COLUMNS)]
    )
    sweep = reporting.ar_aging_history(stg, at)
    # the sweep also has rows for names before their first invoice; they are all zero
    joined = sweep.join(brute, (sweep.report_date == brute.report_date) & sweep.customer_name.eqNullSafe(brute.customer_name), "left")
    for c in BUCKET_COLUMNS:
        bad = joined.where(~F.coalesce(brute[c], F.lit(0)).eqNullSafe(sweep[c]))
        assert bad.count() == 0, c
    assert brute.count() <= sweep.count()


def test_buckets_add_up_to_each_names_outstanding(stg_and_as_of):
    stg, at = stg_and_as_of
    day = at - dt.timedelta(days=45)
    rep = {r.customer_name: r for r in reporting.ar_aging_on_date(stg, day, at).collect()}
    bal = invoice_reports.invoice_balance_on_date(stg, day, at).groupBy("customer_name").agg(
        F.sum("invoice_amount_outstanding").alias("o")
    )
    for r in bal.collect():
        if r.customer_name is not None:
            assert sum(rep[r.customer_name][c] for c in BUCKET_COLUMNS) == r.o


def test_custom_buckets_with_default_edges_equal_the_report(stg_and_as_of):
    stg, at = stg_and_as_of
    wide = reporting.ar_aging_history(stg, at)
    long = reporting.ar_aging_custom_buckets(stg, at)
    pivot = long.groupBy("report_date", "customer_name").pivot("bucket", [0, 1, 2, 3]).agg(F.first("amount"))
    pivot = pivot.select("report_date", "customer_name", *[F.col(str(i)).alias(c) for i, c in enumerate(BUCKET_COLUMNS)])
    assert pivot.exceptAll(wide).count() == 0 and wide.exceptAll(pivot).count() == 0


def test_movements_roll_forward(stg_and_as_of):
    stg, at = stg_and_as_of
    rows = sorted(reporting.ar_daily_movements(stg, at).collect())
    prev = 0
    for r in rows:
        assert r.outstanding == prev + r.invoiced - r.collected
        prev = r.outstanding


def test_status_counts_add_up_to_history_rows(stg_and_as_of):
    stg, at = stg_and_as_of
    counts = reporting.invoice_status_daily_counts(stg, at).groupBy("report_date").agg(F.sum("invoices").alias("n"))
    hist = marts.fct_invoice_balance_history(stg, at).groupBy("report_date").count()
    assert counts.join(hist, "report_date").where(F.col("n") != F.col("count")).count() == 0


def test_segments_expand_back_to_the_history(stg_and_as_of):
    stg, at = stg_and_as_of
    seg = invoice_reports.invoice_payment_segments(stg, at)
    days = seg.select("invoice_id", F.explode(F.sequence("from_date", "to_date")).alias("report_date"), "paid")
    hist = marts.fct_invoice_balance_history(stg, at).select(
        "invoice_id", "report_date", F.col("invoice_amount_paid_to_date").alias("paid")
    )
    assert days.exceptAll(hist).count() == 0 and hist.exceptAll(days).count() == 0


def test_both_versions_with_empty_v2_equal_staging(spark, tables):
    v1 = jobs.landing_v1(spark, tables)
    v2 = jobs.landing_v2(spark, tables).limit(0)
    a = staging.stg_invoices(union_schema_versions(v1, v2))
    b = staging.stg_invoices(v1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_time_travel_to_the_last_batch_is_staging(spark, tables):
    landing = jobs.landing_v1(spark, tables)
    newest = landing.agg(F.max("load_suffix")).first()[0]
    a = staging.stg_invoices_as_of_load(landing, newest)
    b = staging.stg_invoices(landing)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reloading_the_newest_batch_changes_nothing(spark, tables, stg_and_as_of):
    stg, at = stg_and_as_of
    landing = jobs.landing_v1(spark, tables)
    newest = landing.agg(F.max("load_suffix")).first()[0]
    again = landing.unionByName(landing.where(F.col("load_suffix") == newest))
    a = reporting.ar_aging_history(staging.stg_invoices(again), at)
    b = reporting.ar_aging_history(stg, at)
    assert a.exceptAll(b).count() == 0


def test_entity_groups_are_closed_under_shared_names(spark, tables):
    ent = jobs.customer_entity_resolution(spark, tables)
    dim = jobs.dim_invoices(spark, tables).where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
    pairs = dim.select("customer_id", "customer_name").distinct().join(ent, "customer_id")
    per_name = pairs.groupBy("customer_name").agg(F.countDistinct("entity_id").alias("n"))
    assert per_name.where(F.col("n") > 1).count() == 0


def test_approximate_distinct_counts_within_five_percent(spark, tables):
    est = jobs.approx_distinct_invoices_per_customer(spark, tables)
    exact = jobs.landing_v1(spark, tables).groupBy(F.col("customerRef.companyName").alias("customer_name")).agg(
        F.countDistinct("id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    j = est.join(exact, est.customer_name.eqNullSafe(exact.customer_name))
    for r in j.collect():
        assert r.snapshots == r.rows
        assert abs(r.invoices_estimate - r.exact) <= 0.05 * r.exact


def test_quantiles_are_values_near_the_requested_rank(spark, tables):
    q = {r.customer_name: r for r in jobs.approx_days_past_due_quantiles(spark, tables).collect()}
    stg = jobs.stg_invoices(spark, tables).where(F.col("invoice_id").isNotNull())
    pays = marts.fct_invoice_payments(stg).join(stg.select("invoice_id", "invoice_due_date"), "invoice_id")
    vals = pays.where((F.col("payment_amount") > 0) & F.col("payment_date").isNotNull() & F.col("invoice_due_date").isNotNull())
    vals = vals.select("customer_name", F.datediff("payment_date", "invoice_due_date").alias("n"))
    grouped = vals.groupBy("customer_name").agg(F.sort_array(F.collect_list("n")).alias("ns")).collect()
    import math

    for r in grouped:
        got = q[r.customer_name]
        assert got.payments == len(r.ns)
        for p, v in ((0.5, got.p50), (0.9, got.p90)):
            target = math.ceil(p * len(r.ns))
            slack = math.ceil(0.01 * len(r.ns))
            allowed = set(r.ns[max(0, target - 1 - slack): target + slack])
            assert v in allowed
