"""Exact decimal arithmetic on money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agingledger.types import MONEY, MONEY_OPERAND


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def add(a: Column, b: Column) -> Column:
    """``a + b`` as an exact decimal(38,9)."""
    return (a.cast(MONEY_OPERAND) + b.cast(MONEY_OPERAND)).cast(MONEY)


def sub(a: Column, b: Column) -> Column:
    """``a - b`` as an exact decimal(38,9), negative allowed."""
    return (a.cast(MONEY_OPERAND) - b.cast(MONEY_OPERAND)).cast(MONEY)


def neg(a: Column) -> Column:
    return (-a.cast(MONEY_OPERAND)).cast(MONEY)


def or_zero(a: Column) -> Column:
    """A missing amount counts as 0."""
    return F.coalesce(a.cast(MONEY), zero())


def total(a: Column) -> Column:
    """Sum of a money column, kept at decimal(38,9)."""
    return F.sum(a).cast(MONEY)
