"""Incremental maintenance of staging and of the stored aging report.

Staging merge: the store keeps, for every merged batch, its winning snapshot
of each invoice, and readers take the invoice's newest one.  A merge therefore
only appends; it costs as much as the new batches, whatever the store holds.
Appending a batch twice changes nothing, so a merge that stopped halfway is
simply run again.  ``compact`` rewrites the store to one snapshot per invoice.

Report refresh: names whose invoices changed are computed anew from staging
and replace their stored rows.  All other names keep their past; their new days
start from their last stored balance.  Nothing is added to stored rows, so a
refresh can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.functions.classify import BUCKET_COLUMNS
from agingledger.functions.dates import date_lit, to_date_value
from agingledger.operators.aging import expand_runs, group_changes, group_runs
from agingledger.operators.latest import latest_per_id
from agingledger.plans import checks
from agingledger.plans.marts import invoice_segments
from agingledger.plans.reporting import REPORT_COLUMNS, ar_aging_history
from agingledger.plans.staging import flatten_snapshot
from agingledger.session import materialise, read_or_empty, spread_for_writing
from agingledger.sources.landing import v1_columns
from agingledger.sources.schemas import LANDING

MERGED = "load_suffix string, row_count long, digest decimal(38,0)"
STORED_REPORT = "report_date date, customer_name string, " + ", ".join(f"{c} decimal(38,9)" for c in BUCKET_COLUMNS)


class StagingStore:
    """A staging table kept current by merging landed batches into it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merged_batches(self) -> DataFrame:
        """The batches merged so far, each with the count and digest of the rows it had then."""
        return read_or_empty(self.spark, f"{self.root}/_merged", MERGED)

    def _generation(self) -> int:
        done = read_or_empty(self.spark, f"{self.root}/_compacted", "generation int")
        return done.agg(F.max("generation")).first()[0] or 0

    def _table(self, generation: int) -> str:
        return f"{self.root}/snapshots-{generation}"

    def snapshots(self) -> DataFrame:
        """The winning landed snapshot of every invoice."""
        stored = read_or_empty(self.spark, self._table(self._generation()), LANDING["v1"])
        return latest_per_id(stored.select(*v1_columns()))

    def current(self) -> DataFrame:
        """The staging rows."""
        return flatten_snapshot(self.snapshots())

    def merge(self, batches: DataFrame) -> int:
        """Upsert each landed batch that is new or has grown; returns how many there were.

        A batch is known by its name and its rows: two loads of the same second
        share a name, and the second is merged too.  Precedence is decided when
        reading, so many batches merge in one job, in any order, with the result
        of merging them one after the other.
        """
        rows = batches.select(*v1_columns())
        row_hash = F.xxhash64(*rows.columns).cast("decimal(38,0)")
        seen = rows.groupBy("load_suffix").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(row_hash).cast("decimal(38,0)").alias("digest")
        )
        new = materialise(
            seen.join(self.merged_batches(), ["load_suffix", "row_count", "digest"], "left_anti"), "new-batches"
        )
        count = new.count()
        if count:
            fresh = rows.join(new.select("load_suffix"), "load_suffix", "left_semi").select(*v1_columns())
            winners = latest_per_id(fresh, ["load_suffix", "id"])
            winners.write.mode("append").parquet(self._table(self._generation()))
            # last, so that a merge that stops before is repeated
            new.select("load_suffix", "row_count", "digest").write.mode("append").parquet(f"{self.root}/_merged")
        return count

    def compact(self) -> None:
        """Rewrite the store to one snapshot per invoice, in a new folder that readers switch to at the end."""
        following = self._generation() + 1
        self.snapshots().write.mode("overwrite").parquet(self._table(following))
        self.spark.range(1).select(F.lit(following).alias("generation")).write.mode("append").parquet(
            f"{self.root}/_compacted"
        )


def changed_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    """``customer_name, invoice_issue_date`` of every invoice that differs between two staging tables.

    Both its old and its new values are listed.  The invoice without an id counts like any other.
    """
    sides = before.select(F.lit(0).alias("side"), F.struct(*before.columns).alias("row")).unionByName(
        after.select(F.lit(1).alias("side"), F.struct(*before.columns).alias("row"))
    )
    pairs = sides.groupBy("row.invoice_id").agg(
        F.max(F.when(F.col("side") == 0, F.col("row"))).alias("b"), F.max(F.when(F.col("side") == 1, F.col("row"))).alias("a")
    )
    versions = pairs.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.explode_outer(F.array("a", "b")).alias("v"))
    return versions.where(F.col("v").isNotNull()).select("v.customer_name", "v.invoice_issue_date")


def _of_names(rows: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """Rows whose customer name is (``left_semi``) or isn't (``left_anti``) among ``names``; NULL is a name."""
    other = names.select(F.col("customer_name").alias("_name"))
    return rows.join(other, F.col("customer_name").eqNullSafe(F.col("_name")), how)


def refresh_report(
    spark: SparkSession,
    report_path: str,
    stg_before: DataFrame,
    stg_after: DataFrame,
    as_of_before: dt.date | str,
    as_of_after: dt.date | str,
) -> DataFrame:
    """Bring a stored report (month-partitioned) from one staging and date to another.

    Names are computed anew if one of their invoices changed or their stored
    past has gaps, as for a new name or after a refresh that stopped.  The
    report is rebuilt when its first day moves.  Returns the refreshed report
    as read back from storage.
    """
    old_at, new_at = to_date_value(as_of_before), to_date_value(as_of_after)
    old_end, cutoff = date_lit(old_at), date_lit(new_at)
    inv = invoice_segments(stg_after, new_at)
    first_issue = inv.agg(F.min("invoice_issue_date")).first()[0]
    first_before = invoice_segments(stg_before, old_at).agg(F.min("invoice_issue_date")).first()[0]
    if first_issue is None or first_issue != first_before or new_at < old_at:
        write_report(spark, ar_aging_history(stg_after, new_at), report_path, replace_all=True)
        return read_report(spark, report_path)

    first_day = first_issue + dt.timedelta(days=1)
    stored = read_report(spark, report_path).where(F.col("report_date") <= old_end)
    changed = materialise(changed_invoices(stg_before, stg_after), "changed-invoices")
    # names whose stored past doesn't cover each report day once, or that have no invoices any more
    days = (old_at - first_day).days + 1
    names = inv.select("customer_name", F.lit(0).alias("stored"), F.lit(1).alias("wanted"))
    coverage = (
        stored.select("customer_name", F.lit(1).alias("stored"), F.lit(0).alias("wanted"))
        .unionByName(names)
        .groupBy("customer_name")
        .agg(F.sum("stored").alias("stored"), F.max("wanted").alias("wanted"))
    )
    uneven = materialise(
        coverage.where((F.col("stored") != days) | (F.col("wanted") == 0)).select("customer_name"), "uneven-names"
    )
    affected = materialise(changed.select("customer_name").union(uneven).distinct(), "affected-names")

    redone = group_changes(
        _of_names(inv, affected, "left_semi"), "customer_name", cutoff, date_lit(first_day), null_group_counts=False
    )
    redone_days = expand_runs(group_runs(redone, "customer_name", cutoff), ["customer_name"], list(BUCKET_COLUMNS))

    kept = _of_names(stored, affected, "left_anti").select(*REPORT_COLUMNS)
    later = group_changes(
        _of_names(inv, affected, "left_anti"), "customer_name", cutoff, date_lit(first_day), null_group_counts=False
    ).where(F.col("day") > old_end)
    closing = kept.where(F.col("report_date") == old_end).withColumnRenamed("report_date", "day")
    runs = group_runs(closing.unionByName(later), "customer_name", cutoff)
    new_days = expand_runs(
        runs.where(F.col("to_date") > old_end).withColumn("from_date", F.greatest("from_date", F.date_add(old_end, 1))),
        ["customer_name"],
        list(BUCKET_COLUMNS),
    )

    if uneven.isEmpty():
        # an invoice changes nothing before its issue date
        earliest = changed.agg(F.min("invoice_issue_date")).first()[0]
        since = min(earliest or old_at, old_at + dt.timedelta(days=1)).replace(day=1)
    else:
        since = first_day.replace(day=1)
    refreshed = kept.unionByName(new_days).unionByName(redone_days).where(F.col("report_date") >= F.lit(since))
    write_report(spark, refreshed, report_path, replace_all=False)
    return read_report(spark, report_path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report; empty if a rebuild stopped before it wrote anything."""
    return read_or_empty(spark, path, STORED_REPORT).select(*REPORT_COLUMNS)


def write_report(spark: SparkSession, report: DataFrame, path: str, replace_all: bool) -> None:
    """Store report rows partitioned by month; replace only the months present unless ``replace_all``."""
    staged = materialise(report.withColumn("report_month", F.date_format("report_date", "yyyy-MM")), "report")
    w = spread_for_writing(staged, "report_month", "customer_name").write.mode("overwrite").partitionBy("report_month")
    if not replace_all:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def report_grain_ok(report: DataFrame) -> bool:
    """The refreshed report's grain check: no repeated name-and-day keys."""
    (results,) = checks.report_checks(report)
    return results.where("check_name = 'unique' AND NOT passed").isEmpty()
