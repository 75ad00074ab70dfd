"""Landing documents as they arrive: each micro-batch is one load.

The stream's checkpoint knows which files are done, and a micro-batch that is
repeated after a stop has the same documents and the same name.  It replaces
its own half-written output, so every document lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from agingledger.sources.ingest import land_documents

DOCUMENTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)


def document_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered documents arriving as Parquet files in folder ``source``, oldest files first."""
    reader = spark.readStream.schema(DOCUMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_landing(documents: DataFrame, landing_root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Land a stream of documents.

    Without an ``interval`` the query stops when all present documents are
    landed; with one, such as ``1 minute``, it keeps looking for new ones.
    """

    def land(batch: DataFrame, number: int) -> None:
        # the id stays with the checkpoint, across restarts
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        land_documents(batch, landing_root, f"{stream}-{number}")

    writer = documents.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def run_stream_ingest(
    spark: SparkSession,
    source: str,
    landing_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land everything that has arrived in ``source`` so far, then stop."""
    query = start_landing(document_stream(spark, source, max_files_per_trigger), landing_root, checkpoint)
    query.awaitTermination()
