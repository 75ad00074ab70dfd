"""Every job with a plain-SQL statement of its result equals that statement in DuckDB.

The SQL follows the definitions literally (daily rows, cross joins), so it
shares nothing with the Spark plans but the input tables.
"""

from __future__ import annotations

import pytest

from agingledger import jobs
from agingledger.plans import duckdb_sql
from tests.canonical import diff, duckdb_rows, spark_rows
from tests.conftest import duck_for

NAMES = sorted(n.lower() for n in dir(duckdb_sql) if n.isupper() and not n.startswith("_"))
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    path = data_root / folder
    if not path.exists():
        path = data_root.parent / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    got = spark_rows(getattr(jobs, name)(spark, str(path)))
    want = duckdb_rows(duck_for(path), getattr(duckdb_sql, name.upper()))
    assert got == want, diff(got, want)
