"""Streams over tables of any layout, strict documents, and links of any length."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agingledger import jobs
from agingledger.operators.components import connected_components
from tests.canonical import spark_rows


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    """The tables as folders of three part files each."""
    folder = tmp_path_factory.mktemp("parts")
    for table in ("invoice_versions", "invoice_versions_v2", "invoice_files"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.stream_ingest_invoice_files, jobs.streaming_latest_invoice_state, jobs.streaming_customer_outstanding])
def test_streams_read_single_files_and_folders_alike(spark, data_root, in_parts, job):
    whole = spark_rows(job(spark, f"{data_root}/sf0.001"))
    assert whole
    assert spark_rows(job(spark, in_parts)) == whole


def test_components_ignore_missing_ends_and_loops(spark):
    links = spark.createDataFrame([(3, 1), (3, 2), (3, 2), (9, 9), (None, 4), (7, 8)], "a long, b long")
    found = {tuple(r) for r in connected_components(links).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
