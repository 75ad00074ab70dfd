"""Loading folders of JSON invoice files, each file once, in one run or as files arrive.

A folder holds documents of one schema version, one to a file.  Both ways of
loading are the same stream over the folder: one run takes what is there and
stops, the continuous one goes on.  The stream's checkpoint, below the landing
root, knows the files already landed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agingledger.sources.ingest import load_receipts
from agingledger.sources.schemas import record_schema
from agingledger.streaming.ingest import start_landing


def start_folder_load(
    spark: SparkSession,
    folder: str,
    schema_version: str,
    landing_root: str,
    interval: str | None = None,
    max_files_per_load: int | None = None,
) -> StreamingQuery:
    """Land the files of ``folder`` that no earlier load has landed.

    Without an ``interval`` the query stops when all present files are landed;
    with one, such as ``1 minute``, it keeps looking for new files.  An unknown
    schema version is refused.  A file's batch is named by the time of its load.
    """
    record_schema(schema_version)
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    # files count however old they are when they appear
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_load:
        reader = reader.option("maxFilesPerTrigger", max_files_per_load)
    files = reader.text(folder, wholetext=True).select(
        F.lit(None).cast("long").alias("file_id"),
        F.concat(F.lit(f"{folder.rstrip('/')}/"), F.col("_metadata.file_name")).alias("file_path"),
        # fixed for each load, also when it is repeated
        F.current_timestamp().alias("arrived_at"),
        F.lit(schema_version).alias("schema_name"),
        F.col("value").alias("content"),
    )
    return start_landing(files, landing_root, f"{landing_root.rstrip('/')}/_checkpoints/{source}", interval)


def load_json_folder(
    spark: SparkSession, folder: str, schema_version: str, landing_root: str, max_files_per_load: int | None = None
) -> DataFrame:
    """Land what is new in ``folder`` in one run; returns the receipts of all loads so far."""
    query = start_folder_load(spark, folder, schema_version, landing_root, max_files_per_load=max_files_per_load)
    query.awaitTermination()
    return load_receipts(spark, landing_root)
