"""CSV exports that arrive as files, against the batch parse of the same lines."""

import os

import pytest
from frames import spark_rows
from pyspark.sql import functions as F

from tallyfold.operators import usage as usage_ops
from tallyfold.sources import csv_lines
from tallyfold.streaming import exports, sinks


def arrive(table, source, files):
    """Write the lines of some files, each as one file of its own."""
    os.makedirs(source, exist_ok=True)
    for name in files:
        lines = "".join(f"{r.line}\n" for r in table.where(F.col("file_name") == name).orderBy("line_no").collect())
        with open(os.path.join(source, name.replace("/", "_")), "w", encoding="utf-8", newline="") as out:
            out.write(lines)


def run_in_parts(spark, table, job, scratch, order):
    """Let files arrive in three parts and run the job after each."""
    files = sorted(r.file_name for r in table.select("file_name").distinct().collect())[::order]
    third = len(files) // 3
    for part in (files[:third], files[third:2 * third], files[2 * third:]):
        arrive(table, f"{scratch}/in", part)
        result = job(spark, f"{scratch}/in", f"{scratch}/sink", f"{scratch}/checkpoint", max_files=3)
    return result


@pytest.fixture(scope="module")
def made_lines(spark):
    # Invented lines: a byte-order mark, a header, CRLF, quotes, bad times and field counts, empty lines.
    lines = {"a.csv": ["﻿1,1689465600000,ann,Hardware,IMO", "", "2,1689465600000,bob,Hardware ,IMO\r", "3,x,bob,Gaming,LOL", "4,5"],
             "b.csv": ["commentId,time,user,topic,acronym", '5,-1,"smith, j",Hardware,"a ""b"""', "6,9999999999999999,c,Hardware,IMO", "\r"],
             "c.csv": ["7,0,,,"], "d.csv": ["8,1689465600000,ann,Hardware,IMO"]}
    rows = [(name, n + 1, line) for name, found in lines.items() for n, line in enumerate(found)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("order", [1, -1])
def test_comment_exports(spark, made_lines, sf0001, scratch, order):
    table = made_lines.union(spark.read.parquet(f"{sf0001}/comment_csv_lines.parquet").select("file_name", "line_no", "line"))
    found = run_in_parts(spark, table, exports.comment_exports_job, scratch, order)
    parsed = csv_lines.scan_comment_lines(table)
    hour = F.pmod(F.floor(F.col("time_ms") / 3_600_000), F.lit(24))
    part = F.when(hour < 4, "night").when(hour < 12, "morning").when(hour < 17, "day").otherwise("evening")
    good, no_day = parsed.where("error is null"), F.lit(None).cast("date")
    inside = F.col("time_ms").between(-62135596800000, 253402300799999)
    day = F.when(inside, F.expr("to_date(timestamp_millis(if(time_ms between -62135596800000 and 253402300799999, time_ms, 0)))"))
    expected = (good.select(F.lit("acronym_daily_counts").alias("output"), day.alias("day"), F.col("acronym").alias("value"))
                .union(good.where("topic = 'Hardware'").select(F.lit("hardware_activity_by_day_part"), no_day, part))
                .union(parsed.where("error is not null").select(F.lit("rejects"), no_day, "error"))
                .groupBy("output", "day", "value").count())
    assert spark_rows(found) == spark_rows(expected)
    quarantined = exports.read_table(spark, f"{scratch}/sink", "rejects")
    assert {r.raw for r in quarantined.collect()} >= {"4,5", "3,x,bob,Gaming,LOL", "commentId,time,user,topic,acronym"}


def test_usage_exports(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/usage_csv_lines.parquet").select("file_name", "line_no", "line")
    found = run_in_parts(spark, table, exports.usage_exports_job, scratch, -1)
    scanned = csv_lines.scan_usage_lines(table)
    parsed = usage_ops.parse_usage(scanned.where("error is null"))
    clean, no_hour = parsed.where("reason is null"), F.lit(None).cast("timestamp")
    one = F.lit(1).cast("bigint")
    expected = (clean.select(F.lit("hourly_sessions").alias("output"), F.col("app_name").alias("name"), F.date_trunc("hour", "ts").alias("window_start"), one.alias("n"))
                .union(clean.select(F.lit("total_seconds"), "app_name", no_hour, "seconds"))
                .union(clean.where("seconds between 1800 and 3600").select(F.lit("duration_band"), "app_name", no_hour, one))
                .union(parsed.where("reason is not null").select(F.lit("rejects"), "reason", no_hour, one))
                .union(scanned.where("error is not null").select(F.lit("rejects"), "error", no_hour, one))
                .groupBy("output", "name", "window_start").agg(F.sum("n")))
    assert spark_rows(found) == spark_rows(expected)


def test_sums_survive_compaction_and_replay(spark, scratch):
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        sums = spark.createDataFrame([("a", 10**batch_id), (None, 1)], "k string, n bigint")
        sinks.add_sums(sums, scratch + "/sums", ["k"], batch_id, compact_every=2)
    assert spark_rows(sinks.read_sums(spark, scratch + "/sums", "k string, n bigint", ["k"])) == [("a", 11111), (None, 5)]
