"""Date expressions over the text timestamps of the source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(col: Column | str) -> Column:
    """Calendar date of the leading ``yyyy-MM-dd`` of a text timestamp.

    NULL stays NULL, and text without a valid leading date gives NULL instead
    of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 10).try_cast("date")


def suffix_date(load_suffix: Column | str) -> Column:
    """Load date of a batch name ``yyyy_MM_dd_HH_mm_ss``."""
    c = F.col(load_suffix) if isinstance(load_suffix, str) else load_suffix
    return F.regexp_replace(F.substring(c, 1, 10), "_", "-").try_cast("date")


def batch_name(ts: Column | str) -> Column:
    """Batch name of an instant: its UTC wall clock as ``yyyy_MM_dd_HH_mm_ss``.

    The conversion to UTC is explicit, so the name does not depend on the
    session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), c), "yyyy_MM_dd_HH_mm_ss")


def days_past(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier)


def to_date_value(value: dt.date | str | None) -> dt.date:
    """Resolve a date parameter; ``None`` means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_lit(value: dt.date | str | None) -> Column:
    """A date parameter as a literal column, resolved once on the driver."""
    return F.lit(to_date_value(value))
