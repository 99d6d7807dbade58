"""Time expressions over epoch-millisecond columns.

All of them use integer arithmetic on the epoch value, so they do not depend
on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_hour(utc_ms: Column | str, offset_s: Column | str) -> Column:
    """Hour of day 0..23 after shifting ``utc_ms`` by ``offset_s`` seconds.

    The modulus is non-negative, so negative offsets and times before 1970
    still land in 0..23. Null when the offset is null.
    """
    shifted = _col(utc_ms) + _col(offset_s).cast("long") * F.lit(1000)
    return F.floor(F.pmod(shifted, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_day(utc_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    days = F.floor(_col(utc_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def hour_window_start(utc_ms: Column | str) -> Column:
    """Start of the UTC hour holding ``utc_ms``, as a ``timestamp``."""
    ms = _col(utc_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))
