"""Calendar period keys.

Reports are kept per hour, day and month. A period is the event time written
as ``yyyyMMddHH``, ``yyyyMMdd`` or ``yyyyMM`` in UTC (the session time zone is
pinned to UTC), so keys of one grain sort in time order as text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def hour_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMddHH")


def day_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def month_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMM")
