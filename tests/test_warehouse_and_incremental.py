"""Layer-by-layer builds, incremental merges and refreshes, and the streaming state jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agingledger import jobs
from agingledger.plans import forecasting, incremental, marts, reporting, staging
from agingledger.streaming import state
from tests.builders import LOAD_A, LOAD_B, landing, pay, snapshot

AS_OF = dt.date(2024, 3, 31)


def _write(df, path):
    df.write.mode("overwrite").parquet(path)
    return path


def test_each_object_is_published_on_its_own(spark, tmp_path):
    rows = [snapshot(id="A", payments=[pay("P1", "01-05", 10)]), snapshot(id="B", customer=("C2", "Bolt"))]
    _write(landing(spark, rows), str(tmp_path / "invoice_versions.parquet"))
    for name, layer, root in (
        ("stg_invoices", "staging", None),
        ("dim_invoices", "marts", "a"),
        ("fct_invoice_payments", "marts", "b"),
        ("fct_invoice_balance_history", "marts", "c"),
        ("ar_aging_history", "reporting", "d"),
    ):
        options = {"root": str(tmp_path / root)} if root else {}
        if root in ("c", "d"):
            options["as_of"] = AS_OF
        for _ in range(2):  # the second run replaces the first one's contents
            got = getattr(jobs, name)(spark, str(tmp_path), **options)
        assert got.count() == spark.table(f"{layer}.{name}").count() > 0


def test_documents_without_a_valid_one_give_an_empty_report(spark, tmp_path):
    made_up = [(1, "in/v1.json", dt.datetime(2024, 1, 1), "v1", "{not json")]  # corrupted on purpose
    columns = "file_id long, file_path string, arrived_at timestamp, schema_name string, content string"
    _write(spark.createDataFrame(made_up, columns), str(tmp_path / "invoice_files.parquet"))
    report = jobs.files_to_aging_report(spark, str(tmp_path))
    assert report.columns == reporting.REPORT_COLUMNS and report.count() == 0


def test_merging_batches_one_by_one_equals_staging(spark, tmp_path):
    rows = [
        snapshot(id="X", total=100, load=LOAD_A),
        snapshot(id="Y", total=50, load=LOAD_A),
        snapshot(id="X", total=80, load=LOAD_B, modified="2023-12-01T00:00:00"),
        snapshot(id=None, total=1, load=LOAD_B),
    ]
    land = landing(spark, rows)
    store = incremental.StagingStore(spark, str(tmp_path / "stg"))
    assert store.merge(land.where(F.col("load_suffix") == LOAD_A)) == 1
    assert store.merge(land.where(F.col("load_suffix") == LOAD_B)) == 1
    assert store.merge(land) == 0
    want = staging.stg_invoices(land)
    got = store.current()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_second_load_of_the_same_second_is_merged(spark, tmp_path):
    store = incremental.StagingStore(spark, str(tmp_path / "stg"))
    first = landing(spark, [snapshot(id="X", load=LOAD_A)])
    second = landing(spark, [snapshot(id="Y", load=LOAD_A)])
    assert store.merge(first) == 1
    assert store.merge(second) == 1
    assert store.merge(second) == 0
    store.compact()
    assert store.merge(landing(spark, [snapshot(id="X", total=7, load=LOAD_B)])) == 1
    got = {(r.invoice_id, int(r.invoice_amount_total)) for r in store.current().collect()}
    assert got == {("X", 7), ("Y", 100)}


def test_merge_that_stopped_before_its_log_is_repeated(spark, tmp_path):
    rows = landing(spark, [snapshot(id="X"), snapshot(id=None)])
    store = incremental.StagingStore(spark, str(tmp_path / "stg"))
    rows.write.parquet(store._table(0))  # the rows arrived, the log entry didn't
    assert store.merge(rows) == 1
    assert store.current().count() == 2


OLD_AS_OF = dt.date(2024, 2, 29)
REFRESHES = {
    "changed and new invoices": (
        [snapshot(id="X"), snapshot(id="Y", customer=("C2", "Bolt"))],
        [
            snapshot(id="X", payments=[pay("P1", "01-20", 60)], load=LOAD_B, modified="2024-02-15T00:00:00"),
            snapshot(id="Z", customer=("C3", "Cora"), issue="2024-02-01", due="2024-02-20", load=LOAD_B),
        ],
    ),
    "the invoice without an id changes": (
        [snapshot(id=None), snapshot(id="Y", customer=("C2", "Bolt"), issue="2024-02-03")],
        [snapshot(id=None, total=70, load=LOAD_B)],
    ),
    "the first day moves later": (
        [snapshot(id="X"), snapshot(id="Y", customer=("C2", "Bolt"), issue="2024-02-03")],
        [snapshot(id="X", issue="2024-02-01", load=LOAD_B)],
    ),
    "a customer is renamed": (
        [snapshot(id="X"), snapshot(id="Y", customer=("C2", "Bolt"))],
        [snapshot(id="Y", customer=("C2", None), load=LOAD_B)],
    ),
    "only the date advances": (
        [
            snapshot(id="X", payments=[pay("P1", "03-10", 60)]),
            snapshot(id="Y", customer=("C2", "Bolt"), issue="2024-03-05", due=None),
        ],
        [],
    ),
}


@pytest.mark.parametrize("case", REFRESHES)
def test_refresh_equals_a_full_rebuild_and_can_be_repeated(spark, tmp_path, case):
    earlier, later = REFRESHES[case]
    before = staging.stg_invoices(landing(spark, earlier))
    after = staging.stg_invoices(landing(spark, earlier + later))
    path = str(tmp_path / "report")
    incremental.write_report(spark, reporting.ar_aging_history(before, OLD_AS_OF), path, replace_all=True)
    want = sorted(map(str, reporting.ar_aging_history(after, AS_OF).collect()))
    for _ in range(2):
        got = incremental.refresh_report(spark, path, before, after, OLD_AS_OF, AS_OF)
        assert sorted(map(str, got.collect())) == want


def test_streamed_state_equals_staging(spark, tmp_path):
    rows = [
        snapshot(id="X", total=80, load=LOAD_B),
        snapshot(id="Y", total=50, load=LOAD_A),
        snapshot(id="X", total=100, load=LOAD_A, modified="2024-03-01T00:00:00"),
        snapshot(id="X", total=70, load=LOAD_B, amount_due=1),
    ]
    src = tmp_path / "landed"
    for i, r in enumerate(rows):
        landing(spark, [r]).coalesce(1).write.parquet(str(src / f"part{i}"))
    q = state.start_latest_state(
        state.snapshot_stream(spark, str(src / "*"), max_files_per_trigger=1),
        str(tmp_path / "log"), str(tmp_path / "ck"),
    )
    q.awaitTermination()
    got = state.read_latest_state(spark, str(tmp_path / "log"))
    want = staging.stg_invoices(landing(spark, rows))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_risk_scores_tell_later_outcomes_apart(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    stg, at = jobs._stg_at(spark, str(data_root / "sf0.01"), reused=True)
    earlier = at - dt.timedelta(days=120)
    risk = forecasting.late_payment_risk(stg, earlier).where(~F.col("risk_band").isin("late", "no due date"))
    truth = forecasting.invoice_outcomes(stg, at).select("invoice_id", "late").where("late is not null")
    scored = risk.join(truth, "invoice_id").withColumn("late_risk", F.col("late_risk").cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="late_risk").evaluate(scored)
    assert auc > 0.6


def test_every_open_invoice_has_a_risk_row(spark, data_root):
    stg, at = jobs._stg_at(spark, str(data_root / "sf0.001"), reused=True)
    risk = forecasting.late_payment_risk(stg, at)
    owing = jobs.invoice_reports.invoice_balance_on_date(stg, at, at).where("invoice_amount_outstanding > 0")
    assert risk.count() == owing.count()
    decided = F.col("days_past_due") >= forecasting.LATE_AFTER_DAYS
    assert risk.where(decided & (F.col("risk_band") != "late")).count() == 0


def test_risk_without_any_decided_invoice(spark):
    stg = staging.stg_invoices(landing(spark, [snapshot(id="A", due="2024-03-30"), snapshot(id="B", due=None)]))
    got = {r.invoice_id: (r.late_risk, r.risk_band) for r in forecasting.late_payment_risk(stg, AS_OF).collect()}
    assert got == {"A": (None, "unknown"), "B": (None, "no due date")}


def test_forecast_never_exceeds_open_balances(spark, data_root):
    stg, at = jobs._stg_at(spark, str(data_root / "sf0.01"), reused=True)
    fc = forecasting.collections_forecast(stg, at)
    owing = jobs.invoice_reports.invoice_balance_on_date(stg, at, at).where("invoice_amount_outstanding > 0")
    open_bal = {r[0]: r[1] for r in owing.groupBy("customer_name").agg(F.sum("invoice_amount_outstanding")).collect()}
    cash = {r[0]: r[1] for r in fc.groupBy("customer_name").agg(F.sum("expected_cash")).collect()}
    assert cash.keys() == open_bal.keys()
    assert all(0 <= cash[n] <= open_bal[n] for n in cash)
    assert None in cash and cash[None] > 0


def test_forecast_of_the_past_beats_a_simple_average(spark, data_root):
    stg, at = jobs._stg_at(spark, str(data_root / "sf0.01"), reused=True)
    earlier = at - dt.timedelta(days=120)
    end = F.lit(earlier + dt.timedelta(days=56))
    segments = forecasting.invoice_segments(stg, at).where(F.col("invoice_issue_date") < F.lit(earlier))
    paid = [forecasting.paid_on(F.col("segments"), day) for day in (F.lit(earlier), end)]
    was_open = segments.where(F.col("total") > paid[0])
    collected = was_open.groupBy("customer_name").agg(
        F.sum(F.least(paid[1], F.col("total")) - paid[0]).cast("double").alias("cash"),
        F.sum(F.col("total") - paid[0]).cast("double").alias("open"),
    )
    actual = {r.customer_name: (max(r.cash, 0.0), r.open) for r in collected.collect()}
    fc = forecasting.collections_forecast(stg, earlier).groupBy("customer_name").agg(F.sum("expected_cash"))
    forecast = {r[0]: float(r[1]) for r in fc.collect()}
    # the average: every name pays the share of its balance that all names together paid
    share = sum(c for c, _ in actual.values()) / sum(o for _, o in actual.values())
    error = sum(abs(forecast.get(n, 0.0) - c) for n, (c, _) in actual.items())
    plain = sum(abs(share * o - c) for c, o in actual.values())
    assert error < plain


def test_a_month_with_many_names_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("agingledger.session.TASK_ROWS", 100)
    # small parts would be put together again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = spark.range(1000).selectExpr("date'2024-01-31' AS report_date", "concat('name ', id) AS customer_name")
        incremental.write_report(spark, report, str(tmp_path / "report"), replace_all=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "report" / "report_month=2024-01").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "report")).select("customer_name").distinct().count() == 1000
