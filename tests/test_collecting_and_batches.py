"""Similar names, redelivery alerts, batch logs, amount drift and notices on made-up input."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from agingledger import jobs
from agingledger.plans import batch_drift, collecting, staging
from agingledger.sources.batches import BatchLog, rows_of
from agingledger.streaming import redelivery
from tests.builders import LOAD_A, LOAD_B, landing, pay, snapshot


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alerts_are_the_same_however_documents_arrive(spark, tmp_path):
    day = lambda d, h=0: dt.datetime(2024, 1, 1) + dt.timedelta(days=d, hours=h)
    rows = [(1, day(0), "a"), (2, day(3), "a"), (3, day(3), "b"), (4, day(10), "a"), (5, day(10, 1), "b"), (6, day(17, 1), "a"), (7, day(18), "a"), (8, day(18), "a")]
    want = {(2, 1), (4, 2), (7, 6), (8, 7)}
    files = spark.createDataFrame([(i, f"in/{i}", at, "v1", c) for i, at, c in rows], "file_id long, file_path string, arrived_at timestamp, schema_name string, content string")
    for name, runs in {"at once": [rows], "one by one": [[r] for r in rows], "late": [rows[1:5:2], rows[:1], rows[2:5:2], rows[6:], rows[5:6]]}.items():
        base = str(tmp_path / name)
        for run, part in enumerate(runs):
            files.where(F.col("file_id").isin([r[0] for r in part])).coalesce(1).write.parquet(f"{base}/in/{run}")
            stream = jobs_stream(spark, f"{base}/in/*")
            redelivery.start_redelivery_alerts(stream, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
        got = redelivery.read_redelivery_alerts(spark, f"{base}/alerts").collect()
        assert sorted((r.file_id, r.previous_file_id) for r in got) == sorted(want), name
        assert {r.file_id: r.previous_arrived_at for r in got}[4] == day(3)


def jobs_stream(spark, folder):
    from agingledger.streaming.ingest import document_stream

    return document_stream(spark, folder)


def test_only_new_and_grown_batches_are_listed(spark, tmp_path):
    root = tmp_path / "landing"
    write = lambda rows: landing(spark, rows).write.mode("append").partitionBy("load_suffix").parquet(str(root))
    read = lambda: {"v1": spark.read.schema(landing(spark, []).schema).parquet(str(root))}
    log = BatchLog(spark, str(tmp_path / "log"))
    listed = lambda: sorted((r.load_suffix, r.status) for r in log.unprocessed(read()).collect())
    write([snapshot(load=LOAD_B)])
    with pytest.raises(RuntimeError), log.taking(read()):
        raise RuntimeError("the job failed")
    assert listed() == [(LOAD_B, "new")]
    with log.taking(read()) as taken:
        assert rows_of(read()["v1"], taken).count() == 1
    assert listed() == []
    write([snapshot(load=LOAD_A), snapshot(id="I2", load=LOAD_B)])
    assert listed() == [(LOAD_A, "new"), (LOAD_B, "grown")]
    # counting reads no column, and a job that takes up one batch reads its folder only
    plan = log.unprocessed(read())._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan
    with log.taking({"v1": read()["v1"].where(F.col("load_suffix") == LOAD_B)}) as taken:
        plan = rows_of(read()["v1"], taken)._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"PartitionFilters: \[[^]]*>= {LOAD_B}", plan)
    assert listed() == [(LOAD_A, "new")]
    with log.taking(read()) as taken:
        pass
    with log.taking(read()) as taken:
        assert rows_of(read()["v1"], taken).count() == 0


def test_drift_is_near_the_exact_distance_and_reads_old_batches_once(spark, tmp_path):
    rng = np.random.default_rng(0)
    amounts = [("2024_01_01_00_00_00", rng.integers(1, 50, 3000) * 10.0), ("2024_01_02_00_00_00", rng.integers(1, 50, 2000) * 10.0)]
    amounts += [("2024_01_03_00_00_00", rng.normal(400, 90, 4000).round(2)), ("2024_01_04_00_00_00", np.array([-5.0])), ("2024_01_05_00_00_00", np.array([10.0] * 500))]
    table = spark.createDataFrame([(b, float(x)) for b, xs in amounts for x in xs] + [("2024_01_06_00_00_00", None)], "load_suffix string, totalAmount double")
    root = str(tmp_path / "drift")
    batch_drift.batch_amount_drift(spark, table.where("load_suffix < '2024_01_03'"), root)
    got = {r.load_suffix: r for r in batch_drift.batch_amount_drift(spark, table, root).collect()}
    assert set(got) == {b for b, _ in amounts[1:]}
    assert spark.read.parquet(f"{root}/summaries").count() == len(amounts)
    for i, (batch, own) in enumerate(amounts[1:], 1):
        earlier = np.concatenate([xs for _, xs in amounts[:i]])
        at = np.union1d(own, earlier)
        share = lambda xs: np.searchsorted(np.sort(xs), at, side="right") / len(xs)
        assert abs(got[batch].drift - np.abs(share(own) - share(earlier)).max()) <= 0.02
        assert (got[batch].amounts, got[batch].earlier_amounts) == (len(own), len(earlier))


def test_batches_of_different_days_are_compared_apart(spark):
    days = [f"2024_01_{d:02d}_0{h}_15_00" for d in range(1, 21) for h in range(3)]
    amounts = spark.createDataFrame([(b, float(i)) for i, b in enumerate(days)], "load_suffix string, totalAmount double")
    drift = batch_drift.amount_drift(batch_drift.summarised(amounts))
    assert drift.rdd.getNumPartitions() > 1
    got = drift.orderBy("load_suffix").collect()
    assert [(r.load_suffix, r.amounts, r.earlier_amounts) for r in got] == [(b, 1, i) for i, b in enumerate(days)][1:]
    assert all(abs(r.drift - 1) <= 0.02 for r in got)


def test_no_notice_is_sent_twice(spark, tmp_path):
    rows = [snapshot(id="A", payments=[pay("P1", "02-01", 100)]), snapshot(id="B", due="2024-01-20"), snapshot(id=None, total=-5), snapshot(id="C", due=None)]
    stg, root = staging.stg_invoices(landing(spark, rows)), str(tmp_path / "letters")

    def run(day):
        letters = collecting.send_notices(spark, collecting.overdue_notices(stg, day), root, day)
        return sorted((r.run.isoformat(), r.notice_date.isoformat(), r.invoice_id, r.bucket) for r in letters.select("run", "notice_date", F.inline("invoices")).collect())

    first = [("2024-01-15", "2024-01-10", "A", "AR_0_30")]
    assert run("2024-01-15") == run("2024-01-15") == first
    second = first + [("2024-02-25", "2024-01-20", "B", "AR_0_30"), ("2024-02-25", "2024-02-20", "B", "AR_31_60")]
    assert run("2024-02-25") == second
    assert run("2024-02-26") == second


def test_a_merge_reads_only_new_batches(spark, tmp_path):
    tables, root = tmp_path / "tables", str(tmp_path / "store")
    write = lambda rows: landing(spark, rows).write.mode("append").parquet(str(tables / "invoice_versions.parquet"))
    write([snapshot(id="X", load=LOAD_A)])
    assert jobs.incremental_stg_merge(spark, str(tables), root).count() == 1
    write([snapshot(id="X", total=7, load=LOAD_B), snapshot(id="Y", load=LOAD_A)])
    got = jobs.incremental_stg_merge(spark, str(tables), root)
    assert sorted((r.invoice_id, int(r.invoice_amount_total)) for r in got.collect()) == [("X", 7), ("Y", 100)]
