"""Forum-comment operators: topic tap, acronym counts, day-part activity, rejects.

Input rows have the forum comment columns (comment_id, time_ms, user_name,
topic, acronym, seq). Every row counts, repeats included; text is compared as
stored (case, spaces and Unicode matter, null is its own value). Rows without
``time_ms`` cannot be placed in time: they are quarantined by
:func:`comment_rejects` and skipped by every counting output. Calendar days,
hours and day parts are read in UTC unless a ``tz`` (an IANA zone name) is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dayparts import day_part
from ..functions.time_parts import local_millis, utc_day_of_millis, utc_hour_of_millis
from .scans import DEFAULT_BLOCK_SPAN, DEFAULT_PIECE_ROWS, collapse_copies, expand_positions, running_agg, span_for_rows

HARDWARE = "Hardware"
NULL_TIME = "null_time"


def hardware_comments(comments: DataFrame, topic: str = HARDWARE) -> DataFrame:
    """Side output: comments whose topic is exactly ``topic``; the main flow is unchanged."""
    return comments.filter(F.col("topic") == topic)


def placed_comments(comments: DataFrame) -> DataFrame:
    """Comments that carry a time; the others go to :func:`comment_rejects`."""
    return comments.filter(F.col("time_ms").isNotNull())


def comment_rejects(comments: DataFrame) -> DataFrame:
    """Quarantine of comments without a time, with the reason."""
    return (comments.filter(F.col("time_ms").isNull())
            .select("seq", "comment_id", "topic", "acronym", F.lit(NULL_TIME).alias("reason")))


def acronym_mentions(comments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each placed comment as (seq, comment_day, acronym, n=1)."""
    return placed_comments(comments).select(
        "seq",
        utc_day_of_millis(local_millis(F.col("time_ms"), tz)).alias("comment_day"),
        "acronym",
        F.lit(1).cast("bigint").alias("n"),
    )


def acronym_daily_counts(comments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mentions per (comment_day, acronym)."""
    return (acronym_mentions(comments, tz)
            .groupBy("comment_day", "acronym")
            .agg(F.count(F.lit(1)).alias("n")))


def acronym_hourly_profile(comments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mentions per (acronym, hour of day), summed over all days."""
    return (placed_comments(comments)
            .groupBy("acronym", utc_hour_of_millis(local_millis(F.col("time_ms"), tz)).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n")))


def acronym_running_counts(comments: DataFrame, block_span: int | None = DEFAULT_BLOCK_SPAN,
                           piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """For each placed comment in seq order, its position among its (day, acronym).

    Copies of one log position are identical, so they are collapsed into one
    weighted row, ranked once, and expanded back into consecutive positions.
    """
    mentions = acronym_mentions(comments)
    if block_span is None:
        block_span = span_for_rows(mentions, "seq")
    runs = collapse_copies(mentions, ["seq", "comment_day", "acronym"], weight="copies")
    ranked = running_agg(runs, ["comment_day", "acronym"], "seq", "copies", "run_end",
                         block_span=block_span)
    firsts = ranked.withColumn("first", F.col("run_end") - F.col("copies") + 1).drop("run_end")
    return (expand_positions(firsts, "first", "copies", "running_n", piece_rows=piece_rows)
            .select("seq", "comment_day", "acronym", "running_n"))


def hardware_day_parts(comments: DataFrame, literal: bool = False, topic: str = HARDWARE,
                       tz: str = "UTC") -> DataFrame:
    """Each placed Hardware comment labelled with its part of the day."""
    return (placed_comments(hardware_comments(comments, topic))
            .select("seq", "comment_id", day_part(F.col("time_ms"), literal, tz).alias("day_part")))


def hardware_activity_by_day_part(comments: DataFrame, literal: bool = False,
                                  topic: str = HARDWARE, tz: str = "UTC") -> DataFrame:
    """Placed Hardware comments per part of the day."""
    return (hardware_day_parts(comments, literal, topic, tz)
            .groupBy("day_part").agg(F.count(F.lit(1)).alias("n")))


def hardware_peak_day_part(comments: DataFrame, literal: bool = False, topic: str = HARDWARE) -> DataFrame:
    """The day part(s) with the most Hardware comments; all of them on a tie.

    The per-part counts hold at most four rows, so comparing them with their
    maximum over one constant partition is bounded work.
    """
    counts = hardware_activity_by_day_part(comments, literal, topic)
    everything = Window.partitionBy(F.lit(0))
    return (counts.withColumn("__top", F.max("n").over(everything))
            .filter(F.col("n") == F.col("__top")).drop("__top"))


def approx_hardware_commenters_by_day_part(comments: DataFrame, literal: bool = False,
                                           topic: str = HARDWARE, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors of Hardware comments per day part (HyperLogLog++).

    The sketch is merged map-side, so memory per group is fixed whatever the
    number of authors; ``rsd`` is the relative standard deviation.
    """
    return (placed_comments(hardware_comments(comments, topic))
            .filter(F.col("user_name").isNotNull())
            .groupBy(day_part(F.col("time_ms"), literal).alias("day_part"))
            .agg(F.approx_count_distinct("user_name", rsd).cast("bigint").alias("users")))


def acronym_first_use(comments: DataFrame) -> DataFrame:
    """Per acronym (exact text): when and by whom it was first used, and its mentions.

    The first use is the placed comment with the smallest time (then seq). Time 0
    stands for a lost time, so such comments count as mentions but are never a
    first use. ``min_by`` keeps a mergeable partial per acronym, so a popular acronym is
    combined map-side rather than gathered in one place.
    """
    first = F.when(F.col("time_ms") != 0, F.struct("time_ms", "seq"))
    return (placed_comments(comments).groupBy("acronym")
            .agg(F.min_by("time_ms", first).alias("first_time_ms"),
                 F.min_by("user_name", first).alias("first_user"),
                 F.count(F.lit(1)).alias("mentions"))
            .select("acronym", utc_day_of_millis(F.col("first_time_ms")).alias("first_day"),
                    "first_user", "mentions"))
