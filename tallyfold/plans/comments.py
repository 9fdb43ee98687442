"""Comment queries over ``<folder>/forum_comments.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comments as ops
from ..sources.tables import forum_comments


def hardware_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments whose topic is exactly Hardware, all columns unchanged."""
    return ops.hardware_comments(forum_comments(spark, folder))


def acronym_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed comment as (seq, comment_day, acronym, n=1)."""
    return ops.acronym_mentions(forum_comments(spark, folder))


def acronym_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per calendar day and acronym."""
    return ops.acronym_daily_counts(forum_comments(spark, folder))


def acronym_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per acronym and hour of day, over all days."""
    return ops.acronym_hourly_profile(forum_comments(spark, folder))


def acronym_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's running position within its day and acronym, by seq."""
    return ops.acronym_running_counts(forum_comments(spark, folder))


def comment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Comments without a time, with reason 'null_time'."""
    return ops.comment_rejects(forum_comments(spark, folder))


def hardware_day_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed Hardware comment's part of the day (described bounds)."""
    return ops.hardware_day_parts(forum_comments(spark, folder))


def hardware_day_parts_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed Hardware comment's part of the day (12-hour-clock reading)."""
    return ops.hardware_day_parts(forum_comments(spark, folder), literal=True)


def hardware_activity_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Hardware comments per part of the day (described bounds)."""
    return ops.hardware_activity_by_day_part(forum_comments(spark, folder))


def hardware_activity_by_day_part_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Hardware comments per part of the day (12-hour-clock reading)."""
    return ops.hardware_activity_by_day_part(forum_comments(spark, folder), literal=True)


def hardware_peak_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """The part(s) of the day with the most Hardware comments."""
    return ops.hardware_peak_day_part(forum_comments(spark, folder))


def acronym_first_use(spark: SparkSession, folder: str) -> DataFrame:
    """Day and author of each acronym's first use, with its mentions."""
    return ops.acronym_first_use(forum_comments(spark, folder))


def approx_hardware_commenters_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct Hardware authors per part of the day."""
    return ops.approx_hardware_commenters_by_day_part(forum_comments(spark, folder))


# DuckDB SQL stating the same results over a view named forum_comments.

_PLACED = "(SELECT *, epoch_ms(time_ms) AS t FROM forum_comments WHERE time_ms IS NOT NULL)"
_DESCRIBED_PART = ("CASE WHEN hour(t) < 4 THEN 'night' WHEN hour(t) < 12 THEN 'morning' "
                   "WHEN hour(t) < 17 THEN 'day' ELSE 'evening' END")
_CLOCK12_PART = ("CASE WHEN c > 240 AND c < 720 THEN 'morning' WHEN c > 720 AND c < 1020 THEN 'day' "
               "ELSE 'night' END")
_CLOCK12_TIME = ("(CASE WHEN hour(t) % 12 = 0 THEN 12 ELSE hour(t) % 12 END) * 60 + minute(t)")

HARDWARE_COMMENTS_SQL = "SELECT * FROM forum_comments WHERE topic = 'Hardware'"

ACRONYM_MENTIONS_SQL = f"""
SELECT seq, CAST(t AS DATE) AS comment_day, acronym, CAST(1 AS BIGINT) AS n FROM {_PLACED}
"""

ACRONYM_DAILY_COUNTS_SQL = f"""
SELECT CAST(t AS DATE) AS comment_day, acronym, count(*) AS n FROM {_PLACED} GROUP BY ALL
"""

ACRONYM_HOURLY_PROFILE_SQL = f"""
SELECT acronym, CAST(hour(t) AS INTEGER) AS hour_of_day, count(*) AS n FROM {_PLACED} GROUP BY ALL
"""

ACRONYM_RUNNING_COUNTS_SQL = f"""
SELECT seq, CAST(t AS DATE) AS comment_day, acronym,
       row_number() OVER (PARTITION BY CAST(t AS DATE), acronym ORDER BY seq) AS running_n
FROM {_PLACED}
"""

COMMENT_REJECTS_SQL = """
SELECT seq, comment_id, topic, acronym, 'null_time' AS reason FROM forum_comments WHERE time_ms IS NULL
"""

HARDWARE_DAY_PARTS_SQL = f"""
SELECT seq, comment_id, {_DESCRIBED_PART} AS day_part FROM {_PLACED} WHERE topic = 'Hardware'
"""

HARDWARE_DAY_PARTS_LITERAL_SQL = f"""
SELECT seq, comment_id, {_CLOCK12_PART} AS day_part
FROM (SELECT *, {_CLOCK12_TIME} AS c FROM {_PLACED} WHERE topic = 'Hardware')
"""

HARDWARE_ACTIVITY_BY_DAY_PART_SQL = f"""
SELECT day_part, count(*) AS n FROM ({HARDWARE_DAY_PARTS_SQL}) GROUP BY ALL
"""

HARDWARE_ACTIVITY_BY_DAY_PART_LITERAL_SQL = f"""
SELECT day_part, count(*) AS n FROM ({HARDWARE_DAY_PARTS_LITERAL_SQL}) GROUP BY ALL
"""

HARDWARE_PEAK_DAY_PART_SQL = f"""
WITH c AS ({HARDWARE_ACTIVITY_BY_DAY_PART_SQL})
SELECT day_part, n FROM c WHERE n = (SELECT max(n) FROM c)
"""

ACRONYM_FIRST_USE_SQL = f"""
SELECT acronym, CAST(epoch_ms(min(time_ms) FILTER (WHERE time_ms <> 0)) AS DATE) AS first_day,
       first(user_name ORDER BY time_ms, seq) FILTER (WHERE time_ms <> 0) AS first_user, count(*) AS mentions
FROM {_PLACED} GROUP BY acronym
"""
