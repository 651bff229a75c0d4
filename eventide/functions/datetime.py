"""Time helpers that do not depend on the session time zone.

Days and clock fields are derived from epoch arithmetic, so a job gives the
same UTC days whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def utc_day_of_millis(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond value; NULL where it is beyond the calendar."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).try_cast("int"))


def timestamp_of_millis(ms: Column) -> Column:
    """The timestamp of an epoch-millisecond value; NULL where its microseconds do not fit 64 bits."""
    most = ((1 << 63) - 1) // 1000
    return F.when(ms.between(-most, most), F.timestamp_millis(ms))


def timestamp_of_seconds(seconds: Column) -> Column:
    """The timestamp of an epoch-second value; NULL where its microseconds do not fit 64 bits."""
    most = ((1 << 63) - 1) // 1_000_000
    return F.when(seconds.between(-most, most), F.timestamp_seconds(seconds))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return utc_day_of_millis(F.unix_millis(ts))


def minute_second_of_millis(ms: Column) -> Column:
    """``mm:ss`` of an epoch-millisecond value (UTC clock)."""
    seconds = F.floor(ms / F.lit(1000)).cast("long")
    return F.format_string("%02d:%02d", F.pmod(F.floor(seconds / 60), F.lit(60)), F.pmod(seconds, F.lit(60)))
