"""Calendar parts of instants, computed in UTC whatever the session time zone.

Arithmetic on epoch milliseconds and microseconds keeps these exact (for any
instant within a few hundred thousand years) and independent of
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
US_PER_DAY = 86_400_000_000


FIRST_DAY, LAST_DAY = -719_162, 2_932_896
"""Days from 1970-01-01 to 0001-01-01 and to 9999-12-31."""


def _date(units: Column, per_day: int) -> Column:
    """Date of a count of units since 1970-01-01, in whole numbers; null outside years 1 to 9999."""
    inside = units.between(FIRST_DAY * per_day, (LAST_DAY + 1) * per_day - 1)
    day = F.call_function("div", units - F.pmod(units, F.lit(per_day)), F.lit(per_day))
    return F.when(inside, F.date_from_unix_date(day.cast("int")))


def utc_day_of_millis(ms: Column) -> Column:
    """Calendar date (UTC) of epoch milliseconds; 0 is 1970-01-01, negatives go back.

    Times outside years 1 to 9999 have no date.
    """
    return _date(ms, MS_PER_DAY)


def utc_hour_of_millis(ms: Column) -> Column:
    """Hour of day 0..23 (UTC) of epoch milliseconds."""
    return F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def utc_minute_of_day_of_millis(ms: Column) -> Column:
    """Minute of day 0..1439 (UTC) of epoch milliseconds, seconds dropped."""
    return F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_MINUTE).cast("int")


def utc_day_of_timestamp(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return _date(F.unix_micros(ts), US_PER_DAY)


def local_millis(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted to wall-clock time in ``tz`` (unchanged for UTC).

    Calendar parts of the result read as the local date and time in ``tz``.
    """
    if tz == "UTC":
        return ms
    shifted = F.from_utc_timestamp(F.timestamp_millis(ms), tz)
    return F.unix_millis(shifted)
