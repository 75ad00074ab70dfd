"""Reading landed batches and bringing schema versions together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.sources.schemas import LANDING, landing_schema


def read_landing(spark: SparkSession, path: str, schema_name: str = "v1") -> DataFrame:
    """All batches of one landing as a single scan.

    ``path`` is either a table of landed rows or a landing folder partitioned
    by ``load_suffix``; either way it is one scan with a stated schema, so
    filters on ``load_suffix`` prune whole batches.
    """
    schema = landing_schema(schema_name)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def v1_columns() -> list[str]:
    return LANDING["v1"].fieldNames()


def v2_as_v1(v2: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reshape v2 rows to the v1 layout: the flat customer becomes ``customerRef``.

    The struct is NULL when both flat fields are NULL.  ``keep`` names further
    columns to carry along in front.
    """
    ref = F.when(
        F.col("customerId").isNull() & F.col("customerName").isNull(), F.lit(None)
    ).otherwise(
        F.struct(F.col("customerId").alias("id"), F.col("customerName").alias("companyName"))
    )
    cols = [ref.alias("customerRef") if c == "customerRef" else F.col(c) for c in v1_columns()]
    return v2.select(*keep, *cols)


def union_schema_versions(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """v1 and v2 landed rows in one v1-shaped set, tagged with their version.

    Repeats are kept, so the row count is the sum of both inputs; the batch
    name is kept, so later batches of either version rank later.
    """
    left = v1.select(*v1_columns()).withColumn("schema_version", F.lit("v1"))
    right = v2_as_v1(v2).withColumn("schema_version", F.lit("v2"))
    return left.unionByName(right)
