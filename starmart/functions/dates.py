"""Date arithmetic that is independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The range of a SQL DATE column: from the first second of year 1000 to the last second of 9999.
_MIN_EPOCH_SECONDS = -30_610_224_000
_MAX_EPOCH_SECONDS = 253_402_300_799


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside years 1000 to 9999 (e.g. a millisecond timestamp)."""
    epoch_days = F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    return F.when(
        epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.date_from_unix_date(epoch_days),
    )


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to whole epoch seconds."""
    epoch_days = F.unix_date(utc_time.cast("date")).cast("bigint")
    return (
        epoch_days * SECONDS_PER_DAY
        + F.hour(utc_time) * 3600
        + F.minute(utc_time) * 60
        + F.second(utc_time)
    )


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the calendar year, month, day and ISO week. For example, 2021-01-01 has year 2021 and week 53."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
    }


def ceil_month_index(date: Column | str) -> Column:
    """Return the sequential index of the first month that starts on or after the date."""
    return F.year(date) * 12 + F.month(date) + (F.dayofmonth(date) > 1).cast("int")
