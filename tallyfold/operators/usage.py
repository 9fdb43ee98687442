"""Phone-usage operators: Screen filter, parsing with quarantine, totals and windows.

Input rows carry the raw export text (seq, source_file, app_name, usage_date,
start_time, duration). System rows whose app name contains ``Screen`` are
dropped before any parsing, so they can never fail or be rejected. Clean rows
get a session start instant ``ts`` (UTC) and a duration in ``seconds``; rows
that do not parse go to :func:`usage_rejects` with a reason instead of failing
the job. Arrival order is ascending ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import report_text
from ..functions.dayparts import day_part_of_hour
from ..functions.time_parts import utc_day_of_timestamp
from ..functions.usage_text import (BAD_DATE, BAD_DURATION, BAD_TIME, calendar_date, dashed_date_text,
                                    duration_parts, duration_seconds_of_parts, iso_date_text, session_start,
                                    start_micros_of_day)
from ..session import cut_lineage
from .scans import DEFAULT_BLOCK_SPAN, running_agg, span_for_cores

SYSTEM_MARKER = "Screen"
WATERMARK_DELAY_SECONDS = 1
HOUR = "1 hour"
HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000
#: Start of the year 10000, the first instant that dates don't reach.
END_OF_DATES_US = 253_402_300_800_000_000
#: Seconds in over 12,000 years: a longer session ends after the last date as well.
LONGEST_SECONDS = 400_000_000_000


def usage_without_screen(log: DataFrame, marker: str = SYSTEM_MARKER) -> DataFrame:
    """Rows whose app name does not contain ``marker`` (case-sensitive); null name reads ''."""
    named = log.withColumn("app_name", F.coalesce(F.col("app_name"), F.lit("")))
    return named.filter(~F.col("app_name").contains(marker))


def parse_usage(log: DataFrame) -> DataFrame:
    """Kept rows with ``ts``, ``seconds`` and ``reason`` (null when the row is clean).

    Each intermediate value is its own column, so every regex runs once per row
    (the optimizer does not merge projections that would repeat such work).
    """
    kept = usage_without_screen(log)
    steps = (kept
             .withColumn("__dashed", dashed_date_text(F.col("usage_date")))
             .withColumn("__iso", iso_date_text(F.col("__dashed")))
             .withColumn("__day", calendar_date(F.col("__iso")))
             .withColumn("__micros", start_micros_of_day(F.col("start_time")))
             .withColumn("__parts", duration_parts(F.col("duration")))
             .withColumn("__seconds", duration_seconds_of_parts(F.col("__parts")))
             .withColumn("reason", F.when(F.col("__day").isNull(), BAD_DATE)
                         .when(F.col("__micros").isNull(), BAD_TIME)
                         .when(F.col("__seconds").isNull(), BAD_DURATION)))
    clean = F.col("reason").isNull()
    parsed = F.struct(
        F.when(clean, session_start(F.col("__day"), F.col("__micros"))).alias("ts"),
        F.when(clean, F.col("__seconds")).alias("seconds"),
        F.col("reason"),
    )
    # The parsed values leave through a one-row generator: a later filter on
    # reason (clean rows, rejects) cannot be pushed beneath it, so the optimizer
    # never inlines the whole parse into that filter and computes it twice.
    return steps.select(*kept.columns, F.inline(F.array(parsed)))


def clean_usage(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def usage_normalized(log: DataFrame, on_error: str = "reject") -> DataFrame:
    """One row per usable input row: seq, app_name, ts, seconds.

    With ``on_error="reject"`` unparseable rows are left to :func:`usage_rejects`;
    with ``on_error="fail"`` the first such row fails the job with its seq and
    reason (rows dropped as system rows never do, since they are removed first).
    """
    parsed = parse_usage(log)
    if on_error == "fail":
        bad = F.col("reason").isNotNull()
        message = F.concat(F.lit("unparseable usage row seq="), F.col("seq").cast("string"),
                           F.lit(": "), F.col("reason"))
        parsed = parsed.withColumn("reason", F.when(bad, F.raise_error(message)).otherwise(F.col("reason")))
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return clean_usage(parsed).select("seq", "app_name", "ts", "seconds")


def usage_rejects(log: DataFrame) -> DataFrame:
    """Kept rows that do not parse, with raw text and reason (bad_date, bad_time, bad_duration)."""
    return (parse_usage(log).filter(F.col("reason").isNotNull())
            .select("seq", "app_name", "usage_date", "start_time", "duration", "reason"))


def usage_duration_band(log: DataFrame, low: int = 1800, high: int = 3600) -> DataFrame:
    """Raw text of clean rows whose session lasted ``low`` to ``high`` seconds, bounds included."""
    return (clean_usage(parse_usage(log))
            .filter(F.col("seconds").between(low, high))
            .select("seq", "app_name", "usage_date", "start_time", "duration"))


def app_usage_totals(clean: DataFrame) -> DataFrame:
    """Per app: total seconds, sessions, and the ts of its earliest-arriving row."""
    return clean.groupBy("app_name").agg(
        F.sum("seconds").alias("total_seconds"),
        F.count(F.lit(1)).alias("sessions"),
        F.min_by("ts", "seq").alias("first_ts"),
    )


def app_usage_running_totals(clean: DataFrame, block_span: int | None = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """For each clean row in seq order, its app's seconds so far (inclusive)."""
    return (running_agg(clean, ["app_name"], "seq", "seconds", "running_seconds", block_span=block_span)
            .select("seq", "app_name", "seconds", "running_seconds"))


def app_hourly_sessions(clean: DataFrame) -> DataFrame:
    """Sessions per app per UTC clock hour of ``ts`` (batch: nothing is late)."""
    return (clean.groupBy("app_name", F.window("ts", HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .select("app_name", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "sessions"))


def app_hourly_report_lines(hourly: DataFrame) -> DataFrame:
    """``<app>: <sessions>`` for each hourly count."""
    return hourly.select("app_name", "window_start",
                         report_text.hourly_line(F.col("app_name"), F.col("sessions")).alias("line"))


def app_daily_usage(clean: DataFrame) -> DataFrame:
    """Sessions and seconds per app per UTC calendar day."""
    return (clean.groupBy("app_name", utc_day_of_timestamp(F.col("ts")).alias("usage_day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("seconds").alias("total_seconds")))


def approx_usage_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per app: exact session count and approximate p50, p90, p99 of seconds.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it is
    combined map-side and a hot app never gathers its rows in one place; its
    rank error is at most ``1 / accuracy`` of the app's rows.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("app_name")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("app_name", "sessions", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def with_watermark_flags(clean: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                         block_span: int | None = DEFAULT_BLOCK_SPAN, carried_max_us: int | None = None) -> DataFrame:
    """Add window_start, window_end and ``late`` under a per-row event-time watermark.

    Before each row (in seq order) the watermark is the largest ts among earlier
    clean rows minus ``delay_seconds``; a row is late when its hour's end is at
    or before it. The running maximum runs over all apps, computed by seq blocks
    so that no single task orders the whole log. ``carried_max_us`` is the
    largest ts (epoch microseconds) of rows before this input, for streams. Without
    a ``block_span`` the blocks keep all cores busy, also on a short part of a log.
    """
    if block_span is None:
        block_span = span_for_cores(clean, "seq")
    with_max = running_agg(clean, [], "seq", F.unix_micros("ts"), "__prev_max",
                           how="max", inclusive=False, block_span=block_span)
    if carried_max_us is not None:
        with_max = with_max.withColumn("__prev_max", F.greatest("__prev_max", F.lit(carried_max_us)))
    window_end_us = F.unix_micros(F.col("window_end"))
    watermark_us = F.col("__prev_max") - delay_seconds * 1_000_000
    return (with_max
            .withColumn("window_start", F.window("ts", HOUR).start)
            .withColumn("window_end", F.window("ts", HOUR).end)
            .withColumn("late", F.coalesce(window_end_us <= watermark_us, F.lit(False)))
            .drop("__prev_max"))


def usage_late_rows(clean: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                    block_span: int | None = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Clean rows whose hour had closed under the watermark when they arrived."""
    return (with_watermark_flags(clean, delay_seconds, block_span)
            .filter(F.col("late"))
            .select("seq", "app_name", "ts", "window_start"))


def app_usage_by_day_part(clean: DataFrame) -> DataFrame:
    """Sessions and seconds per app per part of the day of the session start (UTC hour,
    described bounds), to show when each app is used."""
    hour = (F.pmod(F.unix_micros("ts"), F.lit(86_400_000_000)) / 3_600_000_000).cast("int")
    return (clean.groupBy("app_name", day_part_of_hour(hour).alias("day_part"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("seconds").alias("total_seconds")))


def _start_us() -> Column:
    return F.unix_micros("ts").alias("start_us")


def _end_us() -> Column:
    """End of a session; one of negative length ends where it starts."""
    return F.unix_micros("ts") + F.greatest(F.least("seconds", F.lit(LONGEST_SECONDS)), F.lit(0)) * 1_000_000


def app_session_gaps(clean: DataFrame) -> DataFrame:
    """Per export file and app: idle seconds from the latest end so far to the next session.

    Repeated sessions count once, and overlapping ones leave no idle time. Ends are
    carried over from day to day and ranks from hour to hour of idle time, so no task
    orders all sessions of a hot app. Percentiles are exact.
    """
    keys = ["source_file", "app_name"]
    sessions = cut_lineage(clean.select(*keys, _start_us(), "seconds", _end_us().alias("end_us")).distinct())
    later = (running_agg(sessions, keys, "start_us", "end_us", "free_us", how="max", inclusive=False, block_span=DAY_US)
             .filter(F.col("free_us").isNotNull()))
    idle = cut_lineage(later.groupBy(*keys, F.greatest(F.col("start_us") - F.col("free_us"), F.lit(0)).alias("idle_us"))
                       .agg(F.count(F.lit(1)).alias("n")))
    totals = idle.groupBy(*keys).agg(F.sum("n").alias("gaps"), F.sum(F.col("idle_us") * F.col("n")).alias("total_us"))

    def percentile(q: int) -> Column:
        return (F.min(F.when(F.col("upto") * 100 >= F.col("gaps") * q, F.col("idle_us"))) / 1_000_000).alias(f"p{q}")

    return (running_agg(idle, keys, "idle_us", "n", "upto", block_span=HOUR_US).join(totals, keys)
            .groupBy(*keys, "gaps", (F.col("total_us") / F.col("gaps") / 1_000_000).alias("mean_idle"))
            .agg(percentile(50), percentile(90), percentile(99), (F.max("idle_us") / 1_000_000).alias("max_idle")))


def phone_daily_screen_time(clean: DataFrame) -> DataFrame:
    """Per export file (one phone) and UTC day: seconds covered by at least one session.

    A session adds only the time after the latest end of those before it, so the added
    spans never overlap and simply sum up. They are split at midnight.
    """
    ends = F.least(_end_us(), F.lit(END_OF_DATES_US))
    sessions = cut_lineage(clean.filter(F.col("seconds") > 0).groupBy("source_file", _start_us())
                           .agg(F.max(ends).alias("end_us")))
    begin, end, day_start = F.col("begin_us"), F.col("end_us"), F.col("day") * DAY_US

    def day_number(us: Column) -> Column:
        return ((us - F.pmod(us, F.lit(DAY_US))) / DAY_US).cast("bigint")

    added = (running_agg(sessions, ["source_file"], "start_us", "end_us", "covered_us", how="max", inclusive=False,
                         block_span=DAY_US)
             .select("source_file", F.greatest("start_us", "covered_us").alias("begin_us"), "end_us").filter(begin < end))
    return (added.withColumn("day", F.explode(F.sequence(day_number(begin), day_number(end - 1))))
            .groupBy("source_file", F.date_from_unix_date(F.col("day").cast("int")).alias("usage_day"))
            .agg((F.sum(F.least(end, day_start + DAY_US) - F.greatest(begin, day_start)) / 1_000_000).alias("screen_seconds")))
