"""Jobs over a folder of delivered tables.

Each job takes a Spark session and the folder holding the input tables
(``invoice_versions``, ``invoice_versions_v2``, ``invoice_files``,
``customer_terms``, one Parquet dataset each) and returns the job's result as a DataFrame.

Unless given, ``as_of`` is the load date of the newest batch the job reads:
the report is as of the latest data.  Day parameters default to ``as_of``,
and landing cutoffs to the end of the month before ``as_of``'s month.  Jobs
that write (ingest, warehouse, merges, streams) write below a new folder in
the cluster's shared folder (see :func:`agingledger.session.work_folder`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.functions.dates import batch_name, suffix_date, to_date_value
from agingledger.plans import (
    accounts,
    batch_drift,
    checks,
    collecting,
    customers,
    invoice_reports,
    landing_audit,
    landing_care,
    marts,
    month_close,
    reporting,
    staging,
    warehouse,
)
from agingledger.session import read_or_empty, shared_folder, stored, work_folder
from agingledger.sources import documents, ingest
from agingledger.sources.batches import BatchLog, rows_of
from agingledger.sources.landing import read_landing, union_schema_versions as union_versions
from agingledger.sources.schemas import LANDING


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landing_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing(spark, table_path(tables_dir, "invoice_versions"), "v1")


def landing_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing(spark, table_path(tables_dir, "invoice_versions_v2"), "v2")


def customer_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "customer_terms"))


def invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "invoice_files"))


def newest_load_date(*landings: DataFrame) -> dt.date:
    """Load date of the newest batch: one scalar read on the driver."""
    dates = [l.agg(F.max(suffix_date("load_suffix"))).first()[0] for l in landings]
    dates = [d for d in dates if d is not None]
    return max(dates) if dates else to_date_value(None)


def _as_of(as_of, *landings: DataFrame) -> dt.date:
    return to_date_value(as_of) if as_of is not None else newest_load_date(*landings)


def month_cutoff(as_of: dt.date) -> str:
    """Batch name bound that keeps every batch loaded before ``as_of``'s month."""
    last = as_of.replace(day=1) - dt.timedelta(days=1)
    return last.strftime("%Y_%m_%d_23_59_59")


def _stg_at(spark: SparkSession, tables_dir: str, as_of=None, reused: bool = False):
    """Staging and the resolved ``as_of``.

    With ``reused``, staging is checkpointed once to the shared folder: jobs
    that read it in several branches then rank the snapshots only once.
    """
    landing = landing_v1(spark, tables_dir)
    stg = staging.stg_invoices(landing)
    if reused:
        shared_folder(spark)
        stg = stg.checkpoint(eager=True)
    return stg, _as_of(as_of, landing)


# Staging and marts, published in the catalog: staging as a view, all others as
# tables below ``root`` that replace their old contents


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_invoices(landing_v1(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str, root: str | None) -> DataFrame:
    namespace = warehouse.Namespaces().of(layer)
    return warehouse.publish_table(spark, df, namespace, name, root or work_folder(spark, "warehouse"))


def stg_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.publish_staging(spark, {"v1": table_path(tables_dir, "invoice_versions")})


def dim_invoices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return _publish(spark, marts.dim_invoices(_staging(spark, tables_dir)), "marts", "dim_invoices", root)


def fct_invoice_payments(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    payments = marts.fct_invoice_payments(_staging(spark, tables_dir))
    return _publish(spark, payments, "marts", "fct_invoice_payments", root)


def fct_invoice_balance_history(
    spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None
) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    history = marts.fct_invoice_balance_history(stg, at)
    return _publish(spark, history, "marts", "fct_invoice_balance_history", root)


# Aging reports


def ar_aging_history(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """The daily aging report, published as a table and returned in order."""
    stg, at = _stg_at(spark, tables_dir, as_of)
    report = _publish(spark, reporting.ar_aging_history(stg, at), "reporting", "ar_aging_history", root)
    return report.orderBy("report_date", "customer_name")


def ar_aging_on_date(spark: SparkSession, tables_dir: str, report_date=None, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    day = to_date_value(report_date) if report_date is not None else at
    return reporting.ar_aging_on_date(stg, day, at)


def ar_aging_month_end(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.ar_aging_month_end(stg, at)


def ar_aging_by_customer_id(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.ar_aging_by_customer_id(stg, at)


def ar_totals_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.ar_totals_daily(stg, at)


def ar_aging_custom_buckets(
    spark: SparkSession, tables_dir: str, as_of=None, edges=(0, 31, 61)
) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.ar_aging_custom_buckets(stg, at, edges)


def top_debtors_on_date(spark: SparkSession, tables_dir: str, day=None, as_of=None, k: int = 10) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.top_debtors_on_date(stg, to_date_value(day) if day else at, at, k)


def ar_daily_movements(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.ar_daily_movements(stg, at)


def ar_rollforward_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.ar_rollforward_monthly(stg, at)



def dso_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.dso_monthly(stg, at)

def invoice_status_daily_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return reporting.invoice_status_daily_counts(stg, at)


# Invoice and payment reports


def invoice_balance_on_date(spark: SparkSession, tables_dir: str, day=None, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.invoice_balance_on_date(stg, to_date_value(day) if day else at, at)


def open_invoices_on_date(spark: SparkSession, tables_dir: str, day=None, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.open_invoices_on_date(stg, to_date_value(day) if day else at, at)


def overpaid_invoices_on_date(spark: SparkSession, tables_dir: str, day=None, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.overpaid_invoices_on_date(stg, to_date_value(day) if day else at, at)


def invoice_payment_segments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.invoice_payment_segments(stg, at)


def invoice_settlement_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.invoice_settlement_dates(stg, at)


def invoice_source_reconciliation(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.invoice_source_reconciliation(stg, at)


def payment_date_anomalies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return invoice_reports.payment_date_anomalies(stg, at)


def unidentified_payment_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_reports.unidentified_payment_allocations(_staging(spark, tables_dir))


def match_unidentified_payments(spark: SparkSession, tables_dir: str, as_of=None, window: int = 30) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return collecting.match_unidentified_payments(stg, at, window)


def refunded_and_repaid_invoices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return collecting.refunded_and_repaid_invoices(stg, at)


def receivables_subtotals_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return collecting.receivables_subtotals_monthly(stg, at)


def collection_vintages(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return collecting.collection_vintages(stg, at)


def overdue_notices(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Send the notices due by ``as_of`` that the letters below ``root`` lack; returns all notices up to then."""
    stg, at = _stg_at(spark, tables_dir, as_of)
    letters = collecting.send_notices(spark, collecting.overdue_notices(stg, at), root or work_folder(spark, "notices"), at)
    return letters.select("notice_date", "customer_id", F.inline("invoices")).select(*collecting.NOTICE_COLUMNS)


def cash_receipts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_reports.cash_receipts_daily(_staging(spark, tables_dir))


# Customers


def customer_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_name_conflicts(marts.dim_invoices(_staging(spark, tables_dir)))


def customer_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_folder(spark, "entities")
    return customers.customer_entity_resolution(spark, marts.dim_invoices(_staging(spark, tables_dir)))


def similar_customer_names(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    stg, _ = _stg_at(spark, tables_dir, reused=True)
    return customers.similar_customer_names(marts.dim_invoices(stg), threshold)


def dim_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    history = customers.dim_customers(union_schema_versions(spark, tables_dir))
    return _publish(spark, history, "marts", "dim_customers", root)


def ar_aging_by_entity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily aging per resolved customer entity; staging is read in two branches."""
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    entities = customers.customer_entity_resolution(spark, marts.dim_invoices(stg))
    return reporting.ar_aging_by_entity(stg, entities, at)


def ar_aging_agreed_terms(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return accounts.ar_aging_agreed_terms(stg, customer_terms(spark, tables_dir), at)


def credit_limit_breaches(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return accounts.credit_limit_breaches(stg, customer_terms(spark, tables_dir), at)


def credit_netting_proposal(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return accounts.credit_netting_proposal(stg, at)


def customer_account_ledger(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return accounts.customer_account_ledger(stg, at)


def doubtful_debt_allowance(spark: SparkSession, tables_dir: str, as_of=None, loss_days: int = 365) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return accounts.doubtful_debt_allowance(stg, at, loss_days)


def month_end_close(spark: SparkSession, tables_dir: str, close_day: int = 5, root: str | None = None) -> DataFrame:
    """Close every month that is due in the stored table below ``root``; returns all closed months."""
    landing = union_schema_versions(spark, tables_dir)
    return month_close.close_months(spark, landing, root or work_folder(spark, "month-close"), close_day)


def approx_days_past_due_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_days_past_due_quantiles(_staging(spark, tables_dir))


def approx_distinct_invoices_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.approx_distinct_invoices_per_customer(landing_v1(spark, tables_dir))


# Checks


def payment_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.payment_id_duplicates(marts.fct_invoice_payments(_staging(spark, tables_dir)))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = _staging(spark, tables_dir)
    return checks.orphan_payments(marts.fct_invoice_payments(stg), marts.dim_invoices(stg))


def null_invoice_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.null_invoice_id_rows(marts.dim_invoices(_staging(spark, tables_dir)))


def report_grain_violations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of)
    return checks.report_grain_violations(reporting.ar_aging_history(stg, at))


def warehouse_check_suite(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return checks.warehouse_check_suite(
        stg,
        marts.dim_invoices(stg),
        marts.fct_invoice_payments(stg),
        marts.fct_invoice_balance_history(stg, at),
        reporting.ar_aging_history(stg, at),
    )


# Landing audits and time travel


def load_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.load_receipts(
        {"invoices_v1": landing_v1(spark, tables_dir), "invoices_v2": landing_v2(spark, tables_dir)}
    )


def unprocessed_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Batches that the log below ``root`` lacks; :meth:`BatchLog.taking` logs them when a job has processed them."""
    landings = {"invoices_v1": landing_v1(spark, tables_dir), "invoices_v2": landing_v2(spark, tables_dir)}
    return BatchLog(spark, root or work_folder(spark, "batches")).unprocessed(landings).drop("row_count")


def batch_amount_drift(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return batch_drift.batch_amount_drift(spark, landing_v1(spark, tables_dir), root or work_folder(spark, "drift"))


def landing_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.landing_exact_duplicates(landing_v1(spark, tables_dir))


def stale_version_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.stale_version_replays(landing_v1(spark, tables_dir))


def version_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.version_arrival_lag(landing_v1(spark, tables_dir))


def invoice_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.invoice_version_history(landing_v1(spark, tables_dir))



def invoice_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_audit.invoice_field_changes(landing_v1(spark, tables_dir))

def stg_invoices_as_of_load(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    landing = landing_v1(spark, tables_dir)
    bound = cutoff or month_cutoff(newest_load_date(landing))
    return staging.stg_invoices_as_of_load(landing, bound)


def ar_restatement_between_loads(
    spark: SparkSession, tables_dir: str, before: str | None = None, after: str | None = None, as_of=None
) -> DataFrame:
    landing = landing_v1(spark, tables_dir)
    at = _as_of(as_of, landing)
    a = before or month_cutoff(at)
    b = after or landing.agg(F.max("load_suffix")).first()[0]
    snapshots = staging.snapshots_as_of_loads(landing, a, b)
    rep_a = reporting.ar_aging_history(staging.stg_invoices_as_of_load(snapshots, a), at)
    rep_b = reporting.ar_aging_history(staging.stg_invoices_as_of_load(snapshots, b), at)
    return reporting.ar_restatement_between_loads(rep_a, rep_b)


# Both schema versions


def union_schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_versions(landing_v1(spark, tables_dir), landing_v2(spark, tables_dir))


def stg_invoices_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_invoices(union_schema_versions(spark, tables_dir))


def ar_aging_history_all_versions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    v1, v2 = landing_v1(spark, tables_dir), landing_v2(spark, tables_dir)
    stg = staging.stg_invoices(union_versions(v1, v2))
    return reporting.ar_aging_history(stg, _as_of(as_of, v1, v2), ordered=True)


# Documents and ingest


def read_invoice_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.read_invoice_envelopes(invoice_files(spark, tables_dir))


def validate_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.validate_invoice_files(invoice_files(spark, tables_dir))


def ingest_invoice_files(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the delivered documents in a landing root; returns the landed v1 rows."""
    root = landing_root or work_folder(spark, "landing")
    ingest.ingest_invoice_files(spark, invoice_files(spark, tables_dir), root)
    return ingest.read_landed(spark, root, "v1")


def files_to_aging_report(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Delivered documents to the daily aging report, through landing and the warehouse."""
    base = root or work_folder(spark, "files-to-report")
    files = invoice_files(spark, tables_dir)
    landing_root = f"{base}/landing"
    ingest.ingest_invoice_files(spark, files, landing_root)
    paths = ingest.LandingPaths(landing_root)
    v1 = ingest.read_landed(spark, landing_root, "v1")
    v2 = ingest.read_landed(spark, landing_root, "v2")
    at = _as_of(as_of, v1, v2)
    landings = {name: paths.landing(name) for name, df in (("v1", v1), ("v2", v2)) if not df.isEmpty()}
    if not landings:
        return reporting.ar_aging_history(staging.stg_invoices(v1), at)
    names = warehouse.Namespaces("files_landing", "files_staging", "files_marts", "files_reporting")
    warehouse.build_warehouse(spark, landings, f"{base}/warehouse", at, names, stop_downstream=False)
    return spark.table(f"{names.reporting}.ar_aging_history")


def build_warehouse(
    spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None, buckets: int = 0
) -> DataFrame:
    landing = landing_v1(spark, tables_dir)
    at = _as_of(as_of, landing)
    return warehouse.build_warehouse(
        spark,
        {"v1": table_path(tables_dir, "invoice_versions")},
        root or work_folder(spark, "warehouse"),
        at,
        buckets=buckets,
    )


def refresh_models(
    spark: SparkSession, tables_dir: str, models=None, as_of=None, root: str | None = None, buckets: int = 0
) -> DataFrame:
    """Rebuild chosen warehouse objects (default: all five) without building the others."""
    return warehouse.refresh_models(
        spark,
        {"v1": table_path(tables_dir, "invoice_versions")},
        root or work_folder(spark, "warehouse"),
        models,
        _as_of(as_of, landing_v1(spark, tables_dir)),
        buckets=buckets,
    )


def newest_arrival_suffix(files: DataFrame) -> str:
    return files.agg(F.max(batch_name("arrived_at"))).first()[0]


# Streaming


def _stream_source(tables_dir: str, table: str) -> str:
    """The table as a stream source, be it one file or a folder of part files.

    A file stream takes a plain path for a folder.  A pattern, here one that only
    the table's own name matches, finds either.
    """
    return f"{tables_dir}/{table}.parque[t]"


def stream_ingest_invoice_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the delivered documents through the exactly-once stream; returns the landed v1 rows."""
    from agingledger.streaming.ingest import run_stream_ingest

    base = root or work_folder(spark, "stream-ingest")
    run_stream_ingest(spark, _stream_source(tables_dir, "invoice_files"), f"{base}/landing", f"{base}/checkpoints")
    return ingest.read_landed(spark, f"{base}/landing", "v1")


def stream_redelivery_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the delivered documents and alert on those delivered again within a week."""
    from agingledger.streaming import redelivery
    from agingledger.streaming.ingest import document_stream

    base = root or work_folder(spark, "redelivery")
    documents = document_stream(spark, _stream_source(tables_dir, "invoice_files"))
    redelivery.start_redelivery_alerts(documents, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return redelivery.read_redelivery_alerts(spark, f"{base}/alerts")


def streaming_latest_invoice_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed snapshots through the per-invoice state; returns the current rows."""
    from agingledger.streaming import state

    base = root or work_folder(spark, "latest-state")
    snapshots = state.snapshot_stream(spark, _stream_source(tables_dir, "invoice_versions"))
    q = state.start_latest_state(snapshots, f"{base}/changelog", f"{base}/checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return state.read_latest_state(spark, f"{base}/changelog")


def streaming_customer_outstanding(
    spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None
) -> DataFrame:
    """Stream the landed snapshots into per-name totals owed on ``as_of``."""
    from agingledger.streaming import state

    at = _as_of(as_of, landing_v1(spark, tables_dir))
    base = root or work_folder(spark, "customer-outstanding")
    snapshots = state.snapshot_stream(spark, _stream_source(tables_dir, "invoice_versions"))
    q = state.start_customer_outstanding(snapshots, at, f"{base}/deltas", f"{base}/checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return state.read_customer_outstanding(spark, f"{base}/deltas")


# Incremental maintenance


def incremental_stg_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert every landed batch that the staging store lacks; returns the staging rows.

    With a ``root`` that an earlier run has filled, only batches are read that
    are new or have grown since.
    """
    from agingledger.plans.incremental import StagingStore

    base = root or work_folder(spark, "staging-merge")
    store, landing = StagingStore(spark, base), landing_v1(spark, tables_dir)
    with BatchLog(spark, f"{base.rstrip('/')}/_taken").taking({"invoices_v1": landing}) as taken:
        store.merge(rows_of(landing, taken))
    return store.current()


def incremental_aging_refresh(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Store the report as of the end of last month, then refresh it to ``as_of`` over all batches."""
    from agingledger.plans import incremental

    landing = landing_v1(spark, tables_dir)
    at = _as_of(as_of, landing)
    cutoff = month_cutoff(at)
    earlier = at.replace(day=1) - dt.timedelta(days=1)
    path = f"{root or work_folder(spark, 'aging-refresh')}/ar_aging_history"
    stg_before = staging.stg_invoices_as_of_load(landing, cutoff)
    incremental.write_report(spark, reporting.ar_aging_history(stg_before, earlier), path, replace_all=True)
    refreshed = incremental.refresh_report(
        spark, path, stg_before, staging.stg_invoices(landing), earlier, at
    )
    if not incremental.report_grain_ok(refreshed):
        raise RuntimeError("refreshed report repeats a customer-and-day key")
    return refreshed


# Looking after landed batches


def _restate(spark: SparkSession, tables_dir: str, root: str, as_of, withdrawn: list[str]) -> DataFrame:
    landing = landing_v1(spark, tables_dir).where(~F.col("load_suffix").isin(withdrawn))
    landings = {"v1": table_path(tables_dir, "invoice_versions")}
    return warehouse.refresh_models(spark, landings, root, None, _as_of(as_of, landing), without=withdrawn)


def withdraw_batches(spark: SparkSession, tables_dir: str, batches=None, as_of=None, root: str | None = None) -> DataFrame:
    """Withdraw landed v1 batches (default: the largest) and restate all published objects without them.

    Returns the invoices that fall back to an earlier snapshot or vanish.
    Batches withdrawn before from the same ``root`` stay withdrawn.
    """
    base = root or work_folder(spark, "warehouse")
    landing = landing_v1(spark, tables_dir)
    named = landing_care.largest_batch(landing) if batches is None else list(batches)
    quarantine = landing_care.Quarantine(spark, f"{base.rstrip('/')}/_withdrawn")
    quarantine.withdraw(named)
    withdrawn = quarantine.withdrawn()
    _restate(spark, tables_dir, base, as_of, withdrawn)
    earlier = sorted(set(withdrawn) - set(named))
    return landing_care.fallen_back_invoices(landing.where(~F.col("load_suffix").isin(earlier)), named)


def put_back_batches(spark: SparkSession, tables_dir: str, batches, root: str, as_of=None) -> DataFrame:
    """Put withdrawn batches back and restate all published objects with them; returns those objects."""
    quarantine = landing_care.Quarantine(spark, f"{root.rstrip('/')}/_withdrawn")
    quarantine.put_back(batches)
    return _restate(spark, tables_dir, root, as_of, quarantine.withdrawn())


ARCHIVES = {"v1": "invoice_versions_archive", "v2": "invoice_versions_v2_archive"}
LANDINGS = {"v1": "invoice_versions", "v2": "invoice_versions_v2"}


def landing_archive(spark: SparkSession, tables_dir: str, schema_name: str = "v1") -> DataFrame:
    """The superseded snapshots that :func:`compact_landing` has taken out of a landing."""
    return read_or_empty(spark, table_path(tables_dir, ARCHIVES[schema_name]), LANDING[schema_name])


def compact_landing(spark: SparkSession, tables_dir: str, before: str | None = None, target: str | None = None) -> DataFrame:
    """Move superseded snapshots of batches named below ``before`` (default: this month's first) to an archive.

    Landings, archives and agreements are written to the new tables folder
    ``target``, and staging is published from there.  The table
    ``compaction_report`` in it comes last: without it, a stopped run is
    repeated into another folder.  Returns the v1 rows that stay.
    """
    folder = target or work_folder(spark, "compacted")
    if before is None:
        before = (landing_v1(spark, tables_dir).agg(F.max("load_suffix")).first()[0] or "")[:7]
    customer_terms(spark, tables_dir).write.parquet(table_path(folder, "customer_terms"))
    for version, name in LANDINGS.items():
        landing = read_landing(spark, table_path(tables_dir, name), version)
        with stored(landing_care.superseded_copies(landing, before), "superseded") as older:
            stay = landing_care.copies(older, "kept", landing.columns).unionByName(landing.where(F.col("load_suffix") >= before))
            stay.write.parquet(table_path(folder, name))
            archived = landing_care.copies(older, "archived", landing.columns)
            archived.unionByName(landing_archive(spark, tables_dir, version)).write.parquet(table_path(folder, ARCHIVES[version]))
    places = [(n, "kept", v, n) for v, n in LANDINGS.items()] + [(LANDINGS[v], "archived", v, n) for v, n in ARCHIVES.items()]
    report = [
        read_landing(spark, table_path(folder, table), version).agg(
            F.lit(landing).alias("landing"), F.lit(place).alias("place"), F.count(F.lit(1)).alias("row_count")
        )
        for landing, place, version, table in places
    ]
    warehouse.publish_staging(spark, {"v1": table_path(folder, "invoice_versions")})
    reduce(DataFrame.unionByName, report).write.parquet(table_path(folder, "compaction_report"))
    return landing_v1(spark, folder)


def erase_customers(
    spark: SparkSession, tables_dir: str, ids=None, as_of=None, target: str | None = None, root: str | None = None
) -> DataFrame:
    """Replace customers' ids and names (default: of the largest customer) by made-up texts, everywhere at once.

    Landings, archives and agreements are written to the new tables folder
    ``target``, and all published objects below ``root`` are replaced from
    there.  The table ``erasure_report`` in it, with the rows changed in each
    batch, comes last: without it, a stopped run is repeated into another
    folder.  The erased values are gone once the old tables folder is removed,
    which is left to the owner of the storage.  Returns the landed rows of both
    schema versions.
    """
    folder = target or work_folder(spark, "erased")
    landed = union_schema_versions(spark, tables_dir)
    archived = union_versions(landing_archive(spark, tables_dir, "v1"), landing_archive(spark, tables_dir, "v2"))
    chosen = landing_care.largest_customer(landed) if ids is None else list(ids)
    with stored(landing_care.made_up_names(landed.unionByName(archived), chosen), "made-up-names") as names:
        for version, erased in (("v1", landing_care.erased_v1), ("v2", landing_care.erased_v2)):
            landing = read_landing(spark, table_path(tables_dir, LANDINGS[version]), version)
            erased(landing, names).write.parquet(table_path(folder, LANDINGS[version]))
            erased(landing_archive(spark, tables_dir, version), names).write.parquet(table_path(folder, ARCHIVES[version]))
        terms = landing_care.erased_terms(customer_terms(spark, tables_dir), names)
        terms.write.parquet(table_path(folder, "customer_terms"))
        _restate(spark, folder, root or work_folder(spark, "warehouse"), as_of, [])
        result = union_schema_versions(spark, folder)
        landing_care.rows_erased(result, names).write.parquet(table_path(folder, "erasure_report"))
    return result


# Forecasting


def late_payment_risk(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    from agingledger.plans import forecasting

    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return forecasting.late_payment_risk(stg, at)


def collections_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    from agingledger.plans import forecasting

    stg, at = _stg_at(spark, tables_dir, as_of, reused=True)
    return forecasting.collections_forecast(stg, at)
