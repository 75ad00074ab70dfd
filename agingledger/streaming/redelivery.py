"""Alerts on documents that arrive again shortly after an earlier delivery.

State per document holds its recent deliveries.  The event-time watermark
tells when none of them can matter any more, and the state is then dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from agingledger.session import read_or_empty

# Workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_DAYS = 7
#: A document may reach the stream so much later than ones that arrived after it.
LATENESS_DAYS = 30
DAY = 86_400_000_000

#: Times are microseconds since 1970.
ALERT = "file_id long, arrived long, previous_file_id long, previous_arrived long"
STATE = "arrived array<long>, file_ids array<long>"


def start_redelivery_alerts(
    documents: DataFrame, alerts: str, checkpoint: str, window_days: int = WINDOW_DAYS, interval: str | None = None
) -> StreamingQuery:
    """Write an alert for each delivery whose previous one of the same content is at most ``window_days`` older.

    Contents are compared by their SHA-256 digest.  A delivery that comes late
    may stand between two known ones; the later one's alert is then written
    again with its new predecessor, and readers take the newest.  Every
    micro-batch overwrites only its own partition, so a repeated one adds nothing.
    """
    window = window_days * DAY

    def redelivered(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = {(int(a), int(i)) for rows in batches for a, i in zip(rows["arrived"], rows["file_id"], strict=True)}
        known = set(zip(*state.get, strict=True)) if state.exists else set()
        deliveries = sorted(known | new)
        pairs = zip(deliveries, deliveries[1:])
        found = [(b[1], b[0], a[1], a[0]) for a, b in pairs if (a in new or b in new) and b[0] - a[0] <= window]
        passed = state.getCurrentWatermarkMs()
        recent = [d for d in deliveries if d[0] + window >= passed * 1000]
        state.update(([a for a, _ in recent], [i for _, i in recent]))
        state.setTimeoutTimestamp(max(deliveries[-1][0] + window, passed * 1000) // 1000 + 1)
        yield pd.DataFrame(found, columns=["file_id", "arrived", "previous_file_id", "previous_arrived"], dtype="int64")

    found = (
        documents.withWatermark("arrived_at", f"{LATENESS_DAYS} days")
        .select("arrived_at", F.sha2("content", 256).alias("digest"), F.unix_micros("arrived_at").alias("arrived"), "file_id")
        .groupBy("digest")
        .applyInPandasWithState(redelivered, ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.withColumn("batch", F.lit(number)).write.mode("overwrite")
        rows.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(alerts)

    writer = found.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def read_redelivery_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """``file_id, arrived_at, previous_file_id, previous_arrived_at``, one row per alerted delivery."""
    written = read_or_empty(spark, alerts, f"{ALERT}, batch long")
    newest = written.groupBy("file_id").agg(F.max_by(F.struct("arrived", "previous_file_id", "previous_arrived"), "batch").alias("a"))
    return newest.select(
        "file_id",
        F.timestamp_micros("a.arrived").alias("arrived_at"),
        "a.previous_file_id",
        F.timestamp_micros("a.previous_arrived").alias("previous_arrived_at"),
    )
