"""Jobs over CSV exports that arrive as files: comments, and phone usage.

Files may come in any order. So every result is a sum over lines: each micro-batch
parses its lines once, appends bad ones to a quarantine and adds its sums to keyed
tables. A replayed micro-batch replaces what it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comments as comment_ops
from ..operators import usage as usage_ops
from ..sources.csv_lines import FIELD_COUNT_ERROR, scan_comment_lines, scan_usage_lines, stream_lines
from .runner import finish, start
from .sinks import add_sums, read_batches, read_sums, write_batch

REJECTED = "file_name string, raw string, reason string"
BAND = "file_name string, app_name string, usage_date string, start_time string, duration string"
#: Keyed tables of each job: keys and sum.
COMMENT_TABLES = {"acronym_daily_counts": ("comment_day date, acronym string", "n"),
                  "hardware_activity_by_day_part": ("day_part string", "n")}
USAGE_TABLES = {"hourly_sessions": ("app_name string, window_start timestamp", "sessions"),
                "total_seconds": ("app_name string", "seconds")}


def _names(ddl: str) -> list[str]:
    return [column.split()[0] for column in ddl.split(", ")]


def start_comment_exports(lines: DataFrame, sink: str, checkpoint: str, literal: bool = False, available_now: bool = True):
    """Keep mentions per day and acronym, Hardware comments per part of the day, and rejected lines current under ``sink``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = scan_comment_lines(batch, "raw").persist()
        good = parsed.filter(F.col("error").isNull()).withColumn("seq", F.col("line_no"))
        write_batch(parsed.filter(F.col("error").isNotNull()).select("file_name", "raw", F.col("error").alias("reason")),
                    f"{sink}/rejects", batch_id)
        for name, counts in (("acronym_daily_counts", comment_ops.acronym_daily_counts(good)),
                             ("hardware_activity_by_day_part", comment_ops.hardware_activity_by_day_part(good, literal))):
            add_sums(counts, f"{sink}/{name}", _names(COMMENT_TABLES[name][0]), batch_id)
        parsed.unpersist()

    return start(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def start_usage_exports(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep hourly sessions and seconds per app, raw rows of 30 to 60 minutes, and rejected lines current under ``sink``.

    No row is late: files come in no fixed order, so no hour ever closes.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        scanned = scan_usage_lines(batch, "raw")
        bad = F.col("error").isNotNull()
        # Unparsed lines have no app name, so they pass the filter of system rows.
        parsed = (usage_ops.parse_usage(scanned)
                  .withColumn("reason", F.when(bad, FIELD_COUNT_ERROR).otherwise(F.col("reason"))).persist())
        clean = usage_ops.clean_usage(parsed)
        write_batch(parsed.filter(F.col("reason").isNotNull()).select(_names(REJECTED)), f"{sink}/rejects", batch_id)
        write_batch(clean.filter(F.col("seconds").between(1800, 3600)).select(_names(BAND)), f"{sink}/duration_band", batch_id)
        hourly = usage_ops.app_hourly_sessions(clean).select("app_name", "window_start", "sessions")
        add_sums(hourly, f"{sink}/hourly_sessions", ["app_name", "window_start"], batch_id)
        add_sums(clean.groupBy("app_name").agg(F.sum("seconds").alias("seconds")), f"{sink}/total_seconds", ["app_name"], batch_id)
        parsed.unpersist()

    return start(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def read_table(spark: SparkSession, sink: str, name: str) -> DataFrame:
    """Current contents of a keyed table, or all rows of ``rejects`` or ``duration_band``."""
    if name in ("rejects", "duration_band"):
        return read_batches(spark, f"{sink.rstrip('/')}/{name}", REJECTED if name == "rejects" else BAND)
    keys, amount = (COMMENT_TABLES | USAGE_TABLES)[name]
    return read_sums(spark, f"{sink.rstrip('/')}/{name}", f"{keys}, {amount} bigint", _names(keys))


def _report(outputs: dict[str, tuple[DataFrame, list[Column], Column]]) -> DataFrame:
    """Rows of all outputs, each under its name: key columns, then a number."""
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("output"), *keys, n.alias("n")) for name, (df, keys, n) in outputs.items()))


def comment_exports_job(spark: SparkSession, source: str, sink: str, checkpoint: str, literal: bool = False,
                        max_files: int | None = None, available_now: bool = True) -> DataFrame | None:
    """Run the comment job over CSV files under ``source``: commentId, time, user, topic, acronym.

    Returns (output, day, value, n) of all results tables once the files available are read:
    'acronym_daily_counts', 'hardware_activity_by_day_part' and 'rejects' by reason.
    """
    sink = sink.rstrip("/")
    query = start_comment_exports(stream_lines(spark, source, max_files), sink, checkpoint, literal, available_now)
    if not available_now:
        return None
    finish([query])
    no_day, n = F.lit(None).cast("date").alias("day"), F.col("n")
    rejects = read_table(spark, sink, "rejects").groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return _report({
        "acronym_daily_counts": (read_table(spark, sink, "acronym_daily_counts"), [F.col("comment_day").alias("day"), F.col("acronym").alias("value")], n),
        "hardware_activity_by_day_part": (read_table(spark, sink, "hardware_activity_by_day_part"), [no_day, F.col("day_part").alias("value")], n),
        "rejects": (rejects, [no_day, F.col("reason").alias("value")], n)})


def usage_exports_job(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None,
                      available_now: bool = True) -> DataFrame | None:
    """Run the usage job over CSV files under ``source``: app_name, date, time, duration.

    Returns (output, name, window_start, n) once the files available are read:
    'hourly_sessions' and 'duration_band' (sessions), 'total_seconds', and 'rejects' by reason.
    """
    sink = sink.rstrip("/")
    query = start_usage_exports(stream_lines(spark, source, max_files), sink, checkpoint, available_now)
    if not available_now:
        return None
    finish([query])
    app, no_window = F.col("app_name").alias("name"), F.lit(None).cast("timestamp").alias("window_start")
    band, rejects = (read_table(spark, sink, name).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                     for name, key in (("duration_band", "app_name"), ("rejects", "reason")))
    return _report({
        "hourly_sessions": (read_table(spark, sink, "hourly_sessions"), [app, F.col("window_start")], F.col("sessions")),
        "total_seconds": (read_table(spark, sink, "total_seconds"), [app, no_window], F.col("seconds")),
        "duration_band": (band, [app, no_window], F.col("n")),
        "rejects": (rejects, [F.col("reason").alias("name"), no_window], F.col("n"))})
