"""Daily results tables after backfills of all days, of single days, and of changed logs."""

import datetime as dt

from frames import assert_matches_sql, spark_rows
from pyspark.sql import functions as F

from tallyfold.plans import daily_reports
from tallyfold.plans import usage


def tables(spark, folder):
    return {name: spark_rows(daily_reports.read_report(spark, f"{folder}/{name}").select("*")) for name in daily_reports.TOTALS}


def test_all_days_match_sql(spark, sf0001):
    found = daily_reports.daily_reports_backfill_job(spark, sf0001)
    assert_matches_sql(found.filter("output <> 'app_daily_usage'"), sf0001, daily_reports.DAILY_REPORTS_BACKFILL_SQL)
    days = usage.app_daily_usage(spark, sf0001).groupBy("usage_day").agg(F.count("*"), F.sum("sessions"))
    assert spark_rows(found.filter("output = 'app_daily_usage'").drop("output")) == spark_rows(days)


def test_days_in_any_order_give_the_same_tables(spark, sf0001, scratch):
    daily_reports.backfill(spark, sf0001, scratch + "/whole")
    middle = dt.date(2023, 7, 30)
    for first, last in ((middle, middle), (middle + dt.timedelta(1), None), (None, middle), (middle, middle)):
        daily_reports.backfill(spark, sf0001, scratch + "/parts", first, last)
    assert tables(spark, scratch + "/parts") == tables(spark, scratch + "/whole")


def test_only_days_in_the_range_are_replaced(spark, scratch):
    day = [dt.date(2023, 7, n) for n in range(1, 5)]
    path, schema = scratch + "/report", "day date, app string, n bigint"
    daily_reports.replace_days(spark.createDataFrame([(day[0], "a", 1), (day[1], "a", 1), (day[2], "b", 1), (None, "c", 1)], schema), path)
    late = spark.createDataFrame([(day[0], "a", 9), (day[1], "a", 2), (day[1], None, 5), (day[3], "d", 1)], schema)
    for _ in range(2):
        daily_reports.replace_days(late, path, day[1], day[2])
        rows = daily_reports.read_report(spark, path).select("day", "app", "n")
        assert spark_rows(rows) == spark_rows(spark.createDataFrame([(day[0], "a", 1), (day[1], "a", 2), (day[1], None, 5)], schema))
