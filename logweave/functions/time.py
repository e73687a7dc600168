"""Time arithmetic that does not depend on the session time zone.

Wall-clock values are kept as ``TIMESTAMP_NTZ`` and moved between zones with
``convert_timezone``, so a job gives the same hours and days whatever zone its session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


#: Epoch milliseconds from 0001-01-02 to 9999-12-30, so that no time zone leaves the calendar.
FIRST_MS, LAST_MS = -62135510400000, 253402214399999


def valid_epoch_ms(epoch_ms: Column) -> Column:
    """The value if it is a time of the calendar, else NULL (a time in nanoseconds, for example)."""
    return F.when(epoch_ms.between(FIRST_MS, LAST_MS), epoch_ms)


def epoch_ms_wall_clock(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Local wall-clock time (``TIMESTAMP_NTZ``) in ``tz`` of epoch milliseconds; NULL outside the years 1 to 9999."""
    utc = F.timestamp_add("MILLISECOND", valid_epoch_ms(epoch_ms), _epoch())
    return utc if tz.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_seconds(wall_clock_utc: Column) -> Column:
    """Epoch seconds of a ``TIMESTAMP_NTZ`` read as UTC wall-clock time."""
    return F.timestamp_diff("SECOND", _epoch(), wall_clock_utc.cast("timestamp_ntz"))


def hour_of(epoch_ms: Column, tz: str = "UTC") -> Column:
    return F.hour(epoch_ms_wall_clock(epoch_ms, tz))


def day_of(epoch_ms: Column, tz: str = "UTC") -> Column:
    return F.date_format(epoch_ms_wall_clock(epoch_ms, tz), "yyyy-MM-dd")


def wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``; NULL in any other form or for a time that does not exist."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def compact_wall_clock(text: Column) -> Column:
    """The time ``yyyyMMddHHmmss`` that a text begins with, as ``TIMESTAMP_NTZ``; NULL if there is none."""
    return wall_clock(F.regexp_replace(F.substring(text, 1, 14), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$",
                                       "$1-$2-$3 $4:$5:$6"))
