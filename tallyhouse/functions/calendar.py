"""Zone-free calendar parts of ``timestamp_ntz`` and ``date`` columns.

Names are spelled out in English through ``date_format`` patterns (``MMMM``, ``EEEE``), which do
not depend on the session time zone for zone-free values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(c: Column) -> Column:
    return F.date_format(c, "MMMM")


def day_name(c: Column) -> Column:
    return F.date_format(c, "EEEE")


def year_month(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_sunday_first(c: Column) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(c)


def weekday_monday_first(c: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(c) + 1


def round_ntz_to_second(ts: Column) -> Column:
    """Round a ``timestamp_ntz`` to the nearest second (half a second rounds up), zone-free."""
    shifted = F.timestamp_add("MICROSECOND", F.lit(500000), ts)
    return F.make_timestamp_ntz(
        F.year(shifted),
        F.month(shifted),
        F.dayofmonth(shifted),
        F.hour(shifted),
        F.minute(shifted),
        F.second(shifted).cast("decimal(8,6)"),
    )


def ntz_literal(ts: dt.datetime) -> Column:
    """A zone-free timestamp literal; a plain ``lit(datetime)`` would pass through the session zone."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
