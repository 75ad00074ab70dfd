"""Which landed batches a job has taken up, so that its next run reads only new ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.session import materialise, read_or_empty

TAKEN = "landing string, load_suffix string, row_count long"


class BatchLog:
    """The batches that one downstream job has processed, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def unprocessed(self, landings: dict[str, DataFrame]) -> DataFrame:
        """``landing, load_suffix, status, row_count`` of every batch still to be processed.

        A batch is ``new`` if the log lacks it, whatever its name, and ``grown``
        if it has received rows since it was logged, as loads of one second
        share a name.  Rows are only counted: of landings that keep each batch
        in a folder, nothing but file footers is read.
        """
        counts = [
            rows.groupBy("load_suffix").agg(F.count(F.lit(1)).alias("row_count")).withColumn("landing", F.lit(name))
            for name, rows in landings.items()
        ]
        logged = read_or_empty(self.spark, self.path, TAKEN)
        logged = logged.groupBy("landing", "load_suffix").agg(F.max("row_count").alias("logged"))
        present = reduce(DataFrame.unionByName, counts).join(logged, ["landing", "load_suffix"], "left")
        status = F.when(F.col("logged").isNull(), "new").when(F.col("row_count") > F.col("logged"), "grown")
        return present.select("landing", "load_suffix", status.alias("status"), "row_count").where("status IS NOT NULL")

    @contextmanager
    def taking(self, landings: dict[str, DataFrame]) -> Iterator[DataFrame]:
        """The unprocessed batches, logged as they are now once the ``with`` block has ended without an error."""
        taken = materialise(self.unprocessed(landings), "batches")
        yield taken
        taken.select("landing", "load_suffix", "row_count").write.mode("append").parquet(self.path)


def rows_of(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """The landed rows of the given batches; others are pruned where batches are folders or lie in order."""
    first = batches.agg(F.min("load_suffix")).first()[0]
    if first is None:
        return landing.where(F.lit(False))
    names = batches.select("load_suffix").distinct()
    return landing.where(F.col("load_suffix") >= first).join(names, "load_suffix", "left_semi").select(*landing.columns)
