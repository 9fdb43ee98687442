"""Daily results tables, and their recomputation for a range of days.

Late data changes days that were reported before. A backfill computes the days of a
range anew from the raw logs and replaces them in the tables; all other days keep
their files. So the tables are the same after one run over all days as after runs day
by day in any order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comments as comment_ops
from ..operators import store as store_ops
from ..operators import usage as usage_ops
from ..session import scratch_folder
from ..sources.tables import read_table

#: Each report's number, of which the day's total is kept.
TOTALS = {"acronym_daily_counts": "n", "app_daily_usage": "sessions", "store_daily_event_counts": "n"}


def _within(day: Column, first: dt.date | None, last: dt.date | None) -> Column:
    found = day.isNotNull()
    return found & (F.lit(first is None) | (day >= F.lit(first))) & (F.lit(last is None) | (day <= F.lit(last)))


def replace_days(report: DataFrame, path: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Replace the days from ``first`` to ``last`` of a table with those of ``report``, which has a column ``day``.

    A day that has rows in the table but none in the report gets a single row of nulls,
    since only days that are written are replaced; :func:`read_report` leaves it out.
    """
    spark = report.sparkSession
    rows = report.filter(_within(F.col("day"), first, last))
    try:
        # One value per folder of the table.
        written = {r.day for r in spark.read.parquet(path).select("day").distinct().filter(_within(F.col("day"), first, last)).collect()}
    except AnalysisException:
        written = set()
    rows = rows.withColumn("is_row", F.lit(True))
    if written:
        emptied = spark.createDataFrame([(day,) for day in sorted(written)], "day date").join(rows.select("day").distinct(), "day", "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a table that :func:`replace_days` keeps."""
    return spark.read.parquet(path).filter(F.col("is_row")).drop("is_row")


def backfill(spark: SparkSession, folder: str, output: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Recompute the daily reports of a folder's logs from ``first`` to ``last``, by default for all days.

    Writes acronym_daily_counts, app_daily_usage and store_daily_event_counts under
    ``output``, by day. Returns (output, day, row_count, total) of the days in the range
    that have rows; total sums up the counts, or the sessions of apps. Rows that have no
    day belong to no range.
    """
    clean = usage_ops.clean_usage(usage_ops.parse_usage(read_table(spark, folder, "app_usage_log")))
    reports = {
        "acronym_daily_counts": comment_ops.acronym_daily_counts(read_table(spark, folder, "forum_comments")).withColumnRenamed("comment_day", "day"),
        "app_daily_usage": usage_ops.app_daily_usage(clean).withColumnRenamed("usage_day", "day"),
        "store_daily_event_counts": store_ops.store_daily_event_counts(read_table(spark, folder, "store_events")).withColumnRenamed("event_day", "day")}
    written = []
    for name, report in reports.items():
        path = f"{output.rstrip('/')}/{name}"
        replace_days(report, path, first, last)
        written.append(read_report(spark, path).filter(_within(F.col("day"), first, last)).groupBy("day")
                       .agg(F.count(F.lit(1)).alias("row_count"), F.sum(TOTALS[name]).cast("bigint").alias("total"))
                       .select(F.lit(name).alias("output"), "day", "row_count", "total"))
    return reduce(DataFrame.unionByName, written)


def daily_reports_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily reports of all days of a folder; rows and totals per report and day."""
    return backfill(spark, folder, scratch_folder(spark, "daily-reports"))


DAILY_REPORTS_BACKFILL_SQL = """
SELECT 'acronym_daily_counts' AS output, day, count(*) AS row_count, CAST(sum(n) AS BIGINT) AS total
FROM (SELECT CAST(make_timestamp(time_ms * 1000) AS DATE) AS day, acronym, count(*) AS n FROM forum_comments
      WHERE time_ms IS NOT NULL GROUP BY ALL) GROUP BY day
UNION ALL
SELECT 'store_daily_event_counts', day, count(*), CAST(sum(n) AS BIGINT)
FROM (SELECT CAST(event_time AS DATE) AS day, store, event_type, count(*) AS n FROM store_events GROUP BY ALL) GROUP BY day
"""
