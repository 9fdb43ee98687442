"""Raw CSV line queries over ``<folder>/comment_csv_lines.parquet`` and ``usage_csv_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import csv_lines
from ..sources.tables import read_table


def scan_comments_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw comment export lines parsed into five fields, bad lines flagged."""
    return csv_lines.scan_comment_lines(read_table(spark, folder, "comment_csv_lines"))


def scan_usage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw usage export lines parsed into four text fields, bad lines flagged."""
    return csv_lines.scan_usage_lines(read_table(spark, folder, "usage_csv_lines"))


# DuckDB SQL stating the same results over views named after the line tables.

_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'

_SPLIT_LINES = f"""
WITH bomless AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
  FROM {{table}}
), cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN ends_with(l0, chr(13)) THEN substr(l0, 1, length(l0) - 1) ELSE l0 END AS l
  FROM bomless
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(l, '(?:{_FIELD})(?:,(?:{_FIELD}))*')
            THEN list_transform(regexp_extract_all(',' || l, ',({_FIELD})', 1),
                                lambda x: CASE WHEN starts_with(x, '"')
                                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)
       END AS f
FROM cleaned WHERE l <> ''
"""

SCAN_COMMENTS_CSV_SQL = f"""
WITH s AS ({_SPLIT_LINES.format(table="comment_csv_lines")}),
g AS (SELECT file_name, line_no, CASE WHEN len(f) = 5 THEN f END AS f FROM s),
t AS (SELECT *, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS time_ms FROM g)
SELECT file_name, line_no, f[1] AS comment_id, time_ms, f[3] AS user_name, f[4] AS topic, f[5] AS acronym,
       CASE WHEN f IS NULL THEN 'field_count' WHEN time_ms IS NULL THEN 'bad_time' END AS error
FROM t
"""

SCAN_USAGE_CSV_SQL = f"""
WITH s AS ({_SPLIT_LINES.format(table="usage_csv_lines")}),
g AS (SELECT file_name, line_no, CASE WHEN len(f) = 4 THEN f END AS f FROM s)
SELECT file_name, line_no, f[1] AS app_name, f[2] AS usage_date, f[3] AS start_time, f[4] AS duration,
       CASE WHEN f IS NULL THEN 'field_count' END AS error
FROM g
"""
