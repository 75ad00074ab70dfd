"""Small landing tables built in the tests.

All invoices, customers and payments here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from agingledger.sources.schemas import LANDING

LOAD_A = "2024_01_01_00_00_00"
LOAD_B = "2024_01_02_00_00_00"


def money(x):
    return None if x is None else Decimal(str(x))


def pay(pid, day, amount):
    """An allocation; ``day`` is ``MM-DD`` in 2024, a full date, or None."""
    if day is not None and len(day) == 5:
        day = f"2024-{day}"
    return {"payment": {"id": pid, "paidOnDate": None if day is None else f"{day}T00:00:00", "totalAmount": money(amount)}}


def ts(day):
    return None if day is None else f"{day}T00:00:00"


def snapshot(
    id="I1",
    customer=("C1", "Acme"),
    issue="2024-01-01",
    due="2024-01-10",
    total=100,
    payments=(),
    modified="2024-01-01T00:00:00",
    load=LOAD_A,
    status="Submitted",
    amount_due=None,
    number=None,
):
    ref = None if customer is None else {"id": customer[0], "companyName": customer[1]}
    return (
        id,
        number or f"N-{id}",
        ref,
        ts(issue),
        ts(due),
        modified,
        modified,
        None,
        money(total),
        money(total if amount_due is None else amount_due),
        status,
        None if payments is None else list(payments),
        load,
    )


def landing(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), LANDING["v1"])
