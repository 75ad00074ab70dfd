"""Session settings the jobs expect, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "agingledger", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and UTC time.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when set, or the context's checkpoint
    directory.  Without either, a session on a local master uses a folder below
    its warehouse directory; on a cluster that folder could lie on the driver's
    own disk, where executors don't see it, so the call fails instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_agingledger"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job below the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _write_work_folder(df: DataFrame, name: str):
    """(table read back, its path, its file system) after ``df`` is written to a new folder that goes when the session's JVM ends."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path), jvm_path, system


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and read it from there.

    Later steps then neither recompute it nor depend on the executors that made
    it.  The folder goes when the session's JVM ends.
    """
    return _write_work_folder(df, name)[0]


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as :func:`materialise` gives it, for steps that finish inside the ``with`` block; the folder goes at its end.

    Jobs that run for as long as the session, such as streams, leave nothing behind.
    """
    table, path, system = _write_work_folder(df, name)
    try:
        yield table
    finally:
        system.delete(path, True)
        system.cancelDeleteOnExit(path)


#: Rows of one value of a partition column that one task writes, about.
TASK_ROWS = 1_000_000


def spread_for_writing(stored: DataFrame, key: str, within: str) -> DataFrame:
    """``stored`` dealt out for a table partitioned by ``key``: a value with many rows goes to several tasks, by ``within``."""
    tasks = stored.groupBy(key).agg(F.ceil(F.count("*") / TASK_ROWS).alias("_tasks"))
    dealt = stored.join(F.broadcast(tasks), key, "left").withColumn("_task", F.pmod(F.xxhash64(within), F.col("_tasks")))
    return dealt.repartition(key, "_task").select(*stored.columns)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing is written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
