"""Phone-usage queries over ``<folder>/app_usage_log.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import usage as ops
from ..session import cut_lineage
from ..sources.tables import app_usage_log


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_usage(ops.parse_usage(app_usage_log(spark, folder)))


def usage_without_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows whose app name does not contain Screen."""
    return ops.usage_without_screen(app_usage_log(spark, folder))


def usage_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sessions: seq, app_name, ts, seconds."""
    return ops.usage_normalized(app_usage_log(spark, folder))


def usage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable usage rows with their raw text and reason."""
    return ops.usage_rejects(app_usage_log(spark, folder))


def usage_duration_band(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of sessions lasting 30 to 60 minutes, bounds included."""
    return ops.usage_duration_band(app_usage_log(spark, folder))


def app_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total seconds, sessions and first start per app."""
    return ops.app_usage_totals(_clean(spark, folder))


def app_usage_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running seconds per app, by seq."""
    return ops.app_usage_running_totals(cut_lineage(_clean(spark, folder).select("seq", "app_name", "seconds")))


def app_hourly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per app per UTC clock hour."""
    return ops.app_hourly_sessions(_clean(spark, folder))


def app_hourly_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'<app>: <sessions>' for each hourly count."""
    return ops.app_hourly_report_lines(ops.app_hourly_sessions(_clean(spark, folder)))


def app_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and seconds per app per UTC day."""
    return ops.app_daily_usage(_clean(spark, folder))


def approx_usage_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 session seconds per app."""
    return ops.approx_usage_duration_quantiles(_clean(spark, folder))


def app_usage_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and seconds per app per part of the day."""
    return ops.app_usage_by_day_part(_clean(spark, folder))


def usage_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose hour had closed under a one-second watermark when they arrived."""
    return ops.usage_late_rows(cut_lineage(_clean(spark, folder).select("seq", "app_name", "ts")))


def app_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of idle time between sessions, per export file and app."""
    return ops.app_session_gaps(_clean(spark, folder))


def phone_daily_screen_time(spark: SparkSession, folder: str) -> DataFrame:
    """Screen time per phone and UTC day, with overlapping sessions counted once."""
    return ops.phone_daily_screen_time(_clean(spark, folder))


# DuckDB SQL stating the same results over a view named app_usage_log.

PARSED_USAGE_SQL = r"""
WITH kept AS (
  SELECT seq, source_file, coalesce(app_name, '') AS app_name, usage_date, start_time, duration,
         regexp_replace(coalesce(usage_date, ''), '[^0-9]', '-', 'g') AS dashed,
         string_split(coalesce(duration, ''), ':') AS dp
  FROM app_usage_log WHERE NOT contains(coalesce(app_name, ''), 'Screen')
), iso AS (
  SELECT *, CASE WHEN substr(dashed, 3, 1) = '-'
                 THEN CASE WHEN len(string_split(dashed, '-')) = 3
                           THEN string_split(dashed, '-')[3] || '-' || string_split(dashed, '-')[2]
                                || '-' || string_split(dashed, '-')[1] END
                 ELSE dashed END AS iso_date
  FROM kept
), parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(iso_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(iso_date, '%Y-%m-%d') AS DATE) END AS day,
    CASE WHEN regexp_full_match(coalesce(start_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')
         THEN (CAST(substr(start_time, 1, 2) AS BIGINT) * 3600 + CAST(substr(start_time, 4, 2) AS BIGINT) * 60
               + CAST(substr(start_time, 7, 2) AS BIGINT)) * 1000000
              + CASE WHEN length(start_time) > 8 THEN CAST(rpad(substr(start_time, 10, 6), 6, '0') AS BIGINT)
                     ELSE 0 END END AS us,
    CASE WHEN len(dp) >= 3 AND regexp_full_match(dp[1], '[+-]?[0-9]+')
              AND regexp_full_match(dp[2], '[+-]?[0-9]+') AND regexp_full_match(dp[3], '[+-]?[0-9]+')
         THEN TRY_CAST(dp[1] AS BIGINT) * 3600 + TRY_CAST(dp[2] AS BIGINT) * 60 + TRY_CAST(dp[3] AS BIGINT)
         END AS secs
  FROM iso
)
SELECT seq, source_file, app_name, usage_date, start_time, duration,
       CASE WHEN day IS NULL THEN 'bad_date' WHEN us IS NULL THEN 'bad_time'
            WHEN secs IS NULL THEN 'bad_duration' END AS reason,
       TIMESTAMP '1970-01-01' + to_microseconds(date_diff('day', DATE '1970-01-01', day) * 86400000000 + us) AS ts,
       secs AS seconds
FROM parts
"""

_CLEAN = f"(SELECT * FROM ({PARSED_USAGE_SQL}) WHERE reason IS NULL)"

USAGE_WITHOUT_SCREEN_SQL = """
SELECT seq, source_file, coalesce(app_name, '') AS app_name, usage_date, start_time, duration
FROM app_usage_log WHERE NOT contains(coalesce(app_name, ''), 'Screen')
"""

USAGE_NORMALIZED_SQL = f"SELECT seq, app_name, ts, seconds FROM {_CLEAN}"

USAGE_REJECTS_SQL = f"""
SELECT seq, app_name, usage_date, start_time, duration, reason
FROM ({PARSED_USAGE_SQL}) WHERE reason IS NOT NULL
"""

USAGE_DURATION_BAND_SQL = f"""
SELECT seq, app_name, usage_date, start_time, duration FROM {_CLEAN} WHERE seconds BETWEEN 1800 AND 3600
"""

APP_USAGE_TOTALS_SQL = f"""
SELECT app_name, CAST(sum(seconds) AS BIGINT) AS total_seconds, count(*) AS sessions,
       arg_min(ts, seq) AS first_ts
FROM {_CLEAN} GROUP BY ALL
"""

APP_USAGE_RUNNING_TOTALS_SQL = f"""
SELECT seq, app_name, seconds,
       CAST(sum(seconds) OVER (PARTITION BY app_name ORDER BY seq) AS BIGINT) AS running_seconds
FROM {_CLEAN}
"""

APP_HOURLY_SESSIONS_SQL = f"""
SELECT app_name, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS sessions
FROM {_CLEAN} GROUP BY ALL
"""

APP_HOURLY_REPORT_LINES_SQL = f"""
SELECT app_name, window_start, app_name || ': ' || sessions AS line FROM ({APP_HOURLY_SESSIONS_SQL})
"""

APP_DAILY_USAGE_SQL = f"""
SELECT app_name, CAST(ts AS DATE) AS usage_day, count(*) AS sessions, CAST(sum(seconds) AS BIGINT) AS total_seconds
FROM {_CLEAN} GROUP BY ALL
"""

USAGE_LATE_ROWS_SQL = f"""
SELECT seq, app_name, ts, date_trunc('hour', ts) AS window_start
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 1 SECOND AS wm FROM {_CLEAN})
WHERE date_trunc('hour', ts) + INTERVAL 1 HOUR <= wm
"""

APP_USAGE_BY_DAY_PART_SQL = f"""
SELECT app_name,
       CASE WHEN hour(ts) < 4 THEN 'night' WHEN hour(ts) < 12 THEN 'morning'
            WHEN hour(ts) < 17 THEN 'day' ELSE 'evening' END AS day_part,
       count(*) AS sessions, CAST(sum(seconds) AS BIGINT) AS total_seconds
FROM {_CLEAN} GROUP BY ALL
"""

APP_SESSION_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT source_file, app_name, epoch_us(ts) AS b, seconds FROM {_CLEAN}),
e AS (SELECT *, max(b + greatest(seconds, 0)::HUGEINT * 1000000) OVER (
        PARTITION BY source_file, app_name ORDER BY b, seconds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free
      FROM s),
g AS (SELECT source_file, app_name, greatest(b - free, 0) AS idle FROM e WHERE free IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_file, app_name ORDER BY idle) AS place,
             count(*) OVER (PARTITION BY source_file, app_name) AS gaps FROM g)
SELECT source_file, app_name, gaps, CAST(sum(idle) AS DOUBLE) / gaps / 1000000 AS mean_idle,
       CAST(min(idle) FILTER (WHERE place * 100 >= gaps * 50) AS DOUBLE) / 1000000 AS p50,
       CAST(min(idle) FILTER (WHERE place * 100 >= gaps * 90) AS DOUBLE) / 1000000 AS p90,
       CAST(min(idle) FILTER (WHERE place * 100 >= gaps * 99) AS DOUBLE) / 1000000 AS p99,
       CAST(max(idle) AS DOUBLE) / 1000000 AS max_idle
FROM r GROUP BY source_file, app_name, gaps
"""

# Every start and end of a session cuts the phone's time into slices; a slice counts if any session covers it.
PHONE_DAILY_SCREEN_TIME_SQL = f"""
WITH s AS (SELECT DISTINCT source_file, epoch_us(ts) AS b,
             CAST(least(epoch_us(ts) + seconds::HUGEINT * 1000000, 253402300800000000) AS BIGINT) AS e
           FROM {_CLEAN} WHERE seconds > 0),
d AS (SELECT source_file, b, e, unnest(generate_series((b - (b % 86400000000 + 86400000000) % 86400000000) // 86400000000,
                                                       (e - 1) // 86400000000)) AS day FROM s),
part AS (SELECT source_file, day, greatest(b, day * 86400000000) AS b, least(e, (day + 1) * 86400000000) AS e FROM d),
step AS (SELECT source_file, day, edge, sum(change) AS change FROM (
           SELECT source_file, day, b AS edge, 1 AS change FROM part UNION ALL SELECT source_file, day, e, -1 FROM part)
         GROUP BY ALL),
slice AS (SELECT source_file, day, sum(change) OVER w AS open, lead(edge) OVER w - edge AS us FROM step
          WINDOW w AS (PARTITION BY source_file, day ORDER BY edge))
SELECT source_file, DATE '1970-01-01' + CAST(day AS INTEGER) AS usage_day, CAST(sum(us) AS DOUBLE) / 1000000 AS screen_seconds
FROM slice WHERE open > 0 GROUP BY ALL
"""
