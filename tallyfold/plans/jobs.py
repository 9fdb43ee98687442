"""Whole batch jobs: read inputs, write every output, report what was written.

Each job takes an input path and an output folder; every output is written as
a Parquet table (or text for report lines) in its own subfolder, and the job
returns one row per output with the number of rows written, counted from the
written data. The ``*_report`` functions run a job over the tables of a folder
into a fresh output folder under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time_parts import utc_day_of_timestamp
from ..operators import comments as comment_ops
from ..operators import leaderboard as boards
from ..operators import store as store_ops
from ..operators import usage as usage_ops
from ..operators.trigger import INSTALL_THRESHOLD, UNINSTALL_THRESHOLD, trigger_scan
from ..session import cut_lineage, scratch_folder
from ..sources import csv_files, tables


#: Tasks that write a day of a table partitioned by day.
FILES_PER_DAY = 16


def _write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write report lines as UTF-8 text, each followed by a newline; return them as rows.

    A printed leaderboard holds a newline itself, so it takes several lines of text and
    can't be told from the text alone. The rows are computed once, for both uses.
    """
    lines = cut_lineage(lines.select("line"))
    lines.write.mode("overwrite").text(path)
    return lines


def written_counts_frames(outputs: dict[str, DataFrame]) -> DataFrame:
    """(output, row_count) per written output, given as DataFrames reading it back."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
              for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, frames)


def written_counts(spark: SparkSession, out: str, names: Iterable[str]) -> DataFrame:
    """(output, row_count) of Parquet outputs under ``out``, counted by reading back what was written."""
    return written_counts_frames({name: spark.read.parquet(f"{out}/{name}") for name in names})


def comments_job(spark: SparkSession, input_path: str, output_path: str, literal: bool = False,
                 input_format: str = "parquet", tz: str = "UTC") -> DataFrame:
    """Acronym counts per day, Hardware comments per day part, and rejects.

    ``input_format`` is 'parquet' (a forum_comments table) or 'csv' (headerless
    exports: comment_id, time_ms, user_name, topic, acronym, seq); ``literal``
    selects the 12-hour-clock day-part reading instead of the described bounds; days and
    day parts are read in the time zone ``tz``.
    """
    if input_format == "csv":
        comments = cut_lineage(csv_files.read_comment_csv(spark, input_path))
    else:
        comments = spark.read.schema(tables.TABLE_SCHEMAS["forum_comments"]).parquet(input_path)
    out = output_path.rstrip("/")
    outputs = {
        "acronym_daily_counts": comment_ops.acronym_daily_counts(comments, tz),
        "hardware_activity_by_day_part": comment_ops.hardware_activity_by_day_part(comments, literal, tz=tz),
        "comment_rejects": comment_ops.comment_rejects(comments),
    }
    for name, df in outputs.items():
        _write_table(df, f"{out}/{name}")
    return written_counts(spark, out, outputs)


def usage_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Hourly sessions, totals per app, 30-to-60-minute sessions, and rejects.

    The raw text is parsed once and materialized, since four outputs read it.
    """
    if input_format == "csv":
        log = csv_files.read_usage_csv(spark, input_path)
    else:
        log = spark.read.schema(tables.TABLE_SCHEMAS["app_usage_log"]).parquet(input_path)
    parsed = cut_lineage(usage_ops.parse_usage(log))
    clean = usage_ops.clean_usage(parsed)
    out = output_path.rstrip("/")
    outputs = {
        "app_hourly_sessions": usage_ops.app_hourly_sessions(clean),
        "app_usage_totals": usage_ops.app_usage_totals(clean),
        "usage_duration_band": clean.filter(F.col("seconds").between(1800, 3600))
        .select("seq", "app_name", "usage_date", "start_time", "duration"),
        "usage_rejects": parsed.filter(F.col("reason").isNotNull())
        .select("seq", "app_name", "usage_date", "start_time", "duration", "reason"),
    }
    for name, df in outputs.items():
        _write_table(df, f"{out}/{name}")
    return written_counts(spark, out, outputs)


def app_store_job(spark: SparkSession, input_path: str, output_path: str, literal: bool = False,
                  install_threshold: int = INSTALL_THRESHOLD, uninstall_threshold: int = UNINSTALL_THRESHOLD,
                  window: str = store_ops.TEN_SECONDS) -> DataFrame:
    """Leaderboard firings and rankings, error counts per window, and report lines.

    ``literal`` writes the mixed top three under 'store_top3_by_type'
    instead of the described per-type one.
    """
    events = spark.read.schema(tables.TABLE_SCHEMAS["store_events"]).parquet(input_path)
    scan = trigger_scan(events, install_threshold, uninstall_threshold)
    mixed = cut_lineage(boards.store_top3_mixed(scan))
    ranking = mixed if literal else boards.store_top3_by_type(scan)
    errors = cut_lineage(store_ops.errors_per_window(events, "arrival_ts", window))
    out = output_path.rstrip("/")
    tables_out = {
        "store_trigger_firings": boards.store_trigger_firings(scan),
        "store_top3_by_type": ranking,
        "store_errors_10s": errors,
    }
    for name, df in tables_out.items():
        _write_table(df, f"{out}/{name}")
    lines = {"store_top3_report_lines": boards.store_top3_report_lines(mixed),
             "store_error_report_lines": store_ops.store_error_report_lines(errors)}
    return written_counts(spark, out, tables_out).unionByName(
        written_counts_frames({name: _write_lines(df, f"{out}/{name}") for name, df in lines.items()}))


def write_report_lines(spark: SparkSession, usage_path: str, events_path: str, output_path: str) -> DataFrame:
    """Write every report line as UTF-8 text, one subfolder per kind; return (kind, line).

    Each kind's subfolder is replaced on a re-run, never appended to.
    """
    log = spark.read.schema(tables.TABLE_SCHEMAS["app_usage_log"]).parquet(usage_path)
    events = spark.read.schema(tables.TABLE_SCHEMAS["store_events"]).parquet(events_path)
    clean = usage_ops.clean_usage(usage_ops.parse_usage(log))
    lines = {
        "app_hourly": usage_ops.app_hourly_report_lines(usage_ops.app_hourly_sessions(clean)),
        "store_errors": store_ops.store_error_report_lines(store_ops.errors_per_window(events)),
        "store_top3": boards.store_top3_report_lines(boards.store_top3_mixed(trigger_scan(events))),
    }
    out = output_path.rstrip("/")
    return reduce(DataFrame.unionByName, [_write_lines(df, f"{out}/{kind}").select(F.lit(kind).alias("kind"), "line")
                                          for kind, df in lines.items()])


def ingest_store_events(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean events table partitioned by event day, plus a quarantine of misshapen events.

    Each seq is written once: copies of a log position are removed and the
    output folders are replaced, so a re-run never duplicates a row.
    """
    events = spark.read.schema(tables.TABLE_SCHEMAS["store_events"]).parquet(input_path)
    checked = cut_lineage(store_ops.store_events_ingest(events))
    out = output_path.rstrip("/")
    good = (checked.filter(F.col("reason").isNull()).drop("reason")
            .withColumn("event_day", utc_day_of_timestamp(F.col("event_time"))))
    # A day goes to a few tasks, so that it doesn't get one small file from every task.
    good = good.repartition("event_day", F.pmod(F.hash("seq"), F.lit(FILES_PER_DAY)))
    _write_table(good, f"{out}/events", partition_by=["event_day"])
    _write_table(checked.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return written_counts(spark, out, ["events", "quarantine"])


def comments_job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the comments job over a folder's forum_comments; rows written per output."""
    return comments_job(spark, tables.table_path(folder, "forum_comments"), scratch_folder(spark, "comments-job"))


def usage_job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the usage job over a folder's app_usage_log; rows written per output."""
    return usage_job(spark, tables.table_path(folder, "app_usage_log"), scratch_folder(spark, "usage-job"))


def app_store_job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the app-store job over a folder's store_events; rows written per output."""
    return app_store_job(spark, tables.table_path(folder, "store_events"), scratch_folder(spark, "app-store-job"))


def report_sink_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write all report lines of a folder's tables as text and read them back as (kind, line)."""
    return write_report_lines(spark, tables.table_path(folder, "app_usage_log"),
                              tables.table_path(folder, "store_events"), scratch_folder(spark, "reports"))


def store_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's store events as an events table by day and a quarantine; both read back, with the reason."""
    out = scratch_folder(spark, "ingest")
    ingest_store_events(spark, tables.table_path(folder, "store_events"), out)
    events = spark.read.schema(tables.TABLE_SCHEMAS["store_events"]).parquet(f"{out}/events")
    return (events.select(*store_ops.EVENT_COLUMNS, F.lit(None).cast("string").alias("reason"))
            .unionByName(spark.read.parquet(f"{out}/quarantine")))
