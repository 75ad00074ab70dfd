"""Accounts-receivable analytics on Spark.

Invoice snapshots land in append-only batches; the jobs keep the newest
version of each invoice, derive invoice and payment tables, rebuild every
invoice's balance for each day and report what each customer owes in four
aging buckets.  Everything is expressed with DataFrame operations so that
Catalyst plans the work and the data never passes through the driver.
"""

from agingledger.types import MONEY

__all__ = ["MONEY"]
