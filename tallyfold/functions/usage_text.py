"""Parse the raw text fields of a phone-usage export into an instant and seconds.

* Date: every character other than 0-9 becomes '-'; if the third character is
  then '-', the date is day-first and its three parts are reversed. The result
  must be a real calendar date written ``yyyy-MM-dd``.
* Start time: ``HH:mm:ss`` with an optional '.' and 1 to 9 fraction digits,
  HH 00-23, mm and ss 00-59. The session starts at that date and time in UTC
  (fractions beyond microseconds are truncated).
* Duration: ``H:M:S`` split at ':'; at least three parts, each of the first
  three an optional sign and ASCII digits; seconds = 3600*H + 60*M + S, further
  parts ignored. Hours may exceed 23 and parts may be negative.

All of it is built-in expressions with ``try_`` variants, so a bad row yields
null (and a reason) instead of failing the job, and reordering by the optimizer
can never raise on a row that a filter removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_DATE, BAD_TIME, BAD_DURATION = "bad_date", "bad_time", "bad_duration"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,9}))?\z"
_SIGNED_INT = r"^[+-]?[0-9]+\z"
US = 1_000_000


def dashed_date_text(usage_date_text: Column) -> Column:
    """The date text with every character other than 0-9 replaced by '-'."""
    return F.regexp_replace(F.coalesce(usage_date_text, F.lit("")), r"[^0-9]", "-")


def iso_date_text(dashed: Column) -> Column:
    """``yyyy-MM-dd`` text from dashed date text, reversing a day-first date's three parts."""
    parts = F.split(dashed, "-", -1)
    day_first = dashed.substr(3, 1) == "-"
    reversed_parts = F.when(F.size(parts) == 3, F.concat_ws("-", parts[2], parts[1], parts[0]))
    return F.when(day_first, reversed_parts).otherwise(dashed)


def calendar_date(iso: Column) -> Column:
    """The date of ``yyyy-MM-dd`` text, or null when it is not a real calendar date."""
    return F.when(iso.rlike(_ISO_DATE), F.try_to_date(iso, "yyyy-MM-dd"))


def start_micros_of_day(start_time: Column) -> Column:
    """Microseconds since midnight of a strict ``HH:mm:ss[.f]`` time, else null.

    Once the pattern has matched, every field sits at a fixed position.
    """
    t = F.coalesce(start_time, F.lit(""))
    h, m, s = (t.substr(pos, 2).try_cast("bigint") for pos in (1, 4, 7))
    frac = F.rpad(F.substring(t, 10, 6), 6, "0").try_cast("bigint")
    return F.when(t.rlike(_TIME), (h * 3600 + m * 60 + s) * US + frac)


def duration_parts(duration: Column) -> Column:
    return F.split(F.coalesce(duration, F.lit("")), ":", -1)


def duration_seconds_of_parts(parts: Column) -> Column:
    """Seconds of split ``H:M:S`` parts, or null when they do not parse."""
    ok = ((F.size(parts) >= 3)
          & parts[0].rlike(_SIGNED_INT) & parts[1].rlike(_SIGNED_INT) & parts[2].rlike(_SIGNED_INT))
    h, m, s = (parts[i].try_cast("bigint") for i in range(3))
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.when(ok, total)


def usage_date(usage_date_text: Column) -> Column:
    """Calendar date of the raw date text, or null when it is not a real date."""
    return calendar_date(iso_date_text(dashed_date_text(usage_date_text)))


def duration_seconds(duration: Column) -> Column:
    """Seconds of an ``H:M:S`` duration text, or null when it does not parse."""
    return duration_seconds_of_parts(duration_parts(duration))


def session_start(day: Column, micros_of_day: Column) -> Column:
    """UTC instant of a date plus microseconds since its midnight."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * (86_400 * US) + micros_of_day)
