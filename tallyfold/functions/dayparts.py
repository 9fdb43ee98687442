"""Part of the day of a comment time.

Two readings exist. The described one cuts the UTC day at 04:00, 12:00 and 17:00:
night [00:00, 04:00), morning [04:00, 12:00), day [12:00, 17:00), evening [17:00, 24:00).
The literal one reads the time as 12-hour clock text ``hh:mm`` (hours 0 and 12 read
12, 13 reads 1, seconds dropped) and uses strict bounds: morning when
04:00 < t < 12:00, day when 12:00 < t < 17:00, otherwise night. An evening
bound of "after 17:00 and before 00:00" can never hold on that clock, so
evening never occurs in this reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time_parts import local_millis, utc_hour_of_millis, utc_minute_of_day_of_millis

NIGHT, MORNING, DAY, EVENING = "night", "morning", "day", "evening"
DAY_PARTS = (NIGHT, MORNING, DAY, EVENING)


def day_part_of_hour(h: Column) -> Column:
    """Described bounds on an hour of day h: night h<4, morning h<12, day h<17, else evening."""
    return (F.when(h < 4, NIGHT).when(h < 12, MORNING).when(h < 17, DAY).otherwise(EVENING))


def day_part_described(time_ms: Column) -> Column:
    """Described bounds on the UTC hour of epoch milliseconds."""
    return day_part_of_hour(utc_hour_of_millis(time_ms))


def day_part_clock12(time_ms: Column) -> Column:
    """Strict bounds on the 12-hour clock reading hh:mm, as minutes since 00:00."""
    minute = utc_minute_of_day_of_millis(time_ms)
    hour24 = (minute / 60).cast("int")
    hour12 = F.when(F.pmod(hour24, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour24, F.lit(12)))
    t = hour12 * 60 + F.pmod(minute, F.lit(60))
    return (F.when((t > 4 * 60) & (t < 12 * 60), MORNING)
            .when((t > 12 * 60) & (t < 17 * 60), DAY)
            .otherwise(NIGHT))


def day_part(time_ms: Column, literal: bool = False, tz: str = "UTC") -> Column:
    """Day part under the described bounds, or the 12-hour-clock reading when ``literal``,
    of the wall-clock time in ``tz``."""
    local = local_millis(time_ms, tz)
    return day_part_clock12(local) if literal else day_part_described(local)
