"""Phone-usage streams: live totals per app, 30-to-60-minute sessions, hourly
sessions under a one-second event-time watermark, late rows and rejects.

Hourly sessions follow a per-row watermark: before each row (in seq order) the
watermark is the largest earlier ts minus one second, and a row whose hour has
closed is late and not counted. Spark's own watermark advances only between
micro-batches, which would make the result depend on where batches are cut, so
this stream keeps the watermark itself: each micro-batch computes it row by row
from the carried maximum and the batch's own rows (by seq blocks, in parallel) and
writes its late rows to a per-batch folder. Hours that the watermark has passed are
written once, with their final counts; the maximum and the counts of hours still open
are carried over in a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import usage as ops
from ..plans.jobs import written_counts_frames
from ..session import kept
from ..sources.tables import read_stream
from .runner import finish, start
from .sinks import latest_version, read_batches, read_keyed_table, upsert_keyed, write_batch

TOTALS_SCHEMA = "app_name string, total_seconds bigint, sessions bigint, first_ts timestamp"
HOURLY_SCHEMA = "app_name string, window_start timestamp, window_end timestamp, sessions bigint"
HOURLY_COLUMNS = ["app_name", "window_start", "window_end", "sessions"]
LATE_SCHEMA = "seq bigint, app_name string, ts timestamp, window_start timestamp"


def start_totals(log: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keyed table of total seconds, sessions and first ts per app (streaming aggregation)."""
    totals = ops.app_usage_totals(ops.clean_usage(ops.parse_usage(log)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, table, ["app_name"], batch_id)

    return start(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def start_band(log: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append the raw text of 30-to-60-minute sessions (file sink, exactly once)."""
    band = ops.usage_duration_band(log)
    return start(band.writeStream.outputMode("append").format("parquet").option("path", path),
                 checkpoint, available_now)


def start_rejects(log: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append unparseable rows with their reason (file sink, exactly once)."""
    rejects = ops.usage_rejects(log)
    return start(rejects.writeStream.outputMode("append").format("parquet").option("path", path),
                 checkpoint, available_now)


def start_hourly(log: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 delay_seconds: int = ops.WATERMARK_DELAY_SECONDS):
    """Hourly sessions with a per-row watermark; late rows go to their own output.

    ``root``/hours gets each app's count of an hour once, when the watermark has passed
    the hour: every later row of it is late, so the count is final. ``root``/open has,
    per micro-batch, the counts of hours not yet passed, and one row with the largest ts.
    """
    root = root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest_version(spark, f"{root}/open", before=batch_id)
        carried = None if before is None else before.agg(F.max("max_ts_us")).first()[0]
        clean = ops.clean_usage(ops.parse_usage(batch)).select("seq", "app_name", "ts").persist()
        flagged = kept(ops.with_watermark_flags(clean, delay_seconds, carried_max_us=carried))
        write_batch(flagged.filter(F.col("late")).select("seq", "app_name", "ts", "window_start"),
                    f"{root}/late_rows", batch_id)
        found = clean.agg(F.max(F.unix_micros("ts"))).first()[0]
        newest = max((us for us in (carried, found) if us is not None), default=None)

        hours = flagged.filter(~F.col("late")).withColumn("sessions", F.lit(1).cast("bigint")).select(HOURLY_COLUMNS)
        if before is not None:
            hours = hours.unionByName(before.filter(F.col("window_start").isNotNull()).select(HOURLY_COLUMNS))
        hours = kept(hours.groupBy(*HOURLY_COLUMNS[:3]).agg(F.sum("sessions").cast("bigint").alias("sessions")))
        passed = F.coalesce(F.unix_micros("window_end") <= F.lit(newest).cast("bigint") - delay_seconds * 1_000_000, F.lit(False))
        write_batch(hours.filter(passed), f"{root}/hours", batch_id)
        mark = spark.createDataFrame([(newest,)], "max_ts_us bigint")
        (mark.unionByName(hours.filter(~passed), allowMissingColumns=True)
         .write.mode("overwrite").parquet(f"{root}/open/version={batch_id:012d}"))
        for df in (hours, flagged, clean):
            df.unpersist()

    return start(log.writeStream.foreachBatch(process), checkpoint, available_now)


def start_hourly_spark_watermark(log: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                                 delay: str = "1 second"):
    """Hourly sessions under Spark's own event-time watermark, appended once final.

    Spark advances the watermark between micro-batches, so a late row gets one
    more micro-batch of grace than the per-row rule of :func:`start_hourly`,
    and windows still open when the input ends are not emitted. State stays
    bounded by the open windows; the query progress reports the rows dropped
    as late (:func:`rows_dropped_by_watermark`).
    """
    clean = ops.clean_usage(ops.parse_usage(log)).withWatermark("ts", delay)
    hourly = ops.app_hourly_sessions(clean)
    writer = hourly.writeStream.outputMode("append").format("parquet").option("path", path)
    return start(writer, checkpoint, available_now)


def rows_dropped_by_watermark(query) -> int:
    """Rows a query's stateful operators dropped as late, over its recent progress."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress for op in progress.get("stateOperators", []))


def read_final_hours(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per app and hour that the watermark has passed; these rows never change."""
    return read_batches(spark, f"{root.rstrip('/')}/hours", HOURLY_SCHEMA)


def read_hourly_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Final hours and, as at the end of the input, those still open."""
    final, still_open = read_final_hours(spark, root), latest_version(spark, f"{root.rstrip('/')}/open")
    if still_open is None:
        return final
    return final.unionByName(still_open.filter(F.col("window_start").isNotNull()).select(HOURLY_COLUMNS))


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root.rstrip('/')}/late_rows", LATE_SCHEMA)


def read_totals(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed_table(spark, f"{sink.rstrip('/')}/app_usage_totals", TOTALS_SCHEMA, ["app_name"])


def usage_stream_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Run the usage stream over ``source`` (Parquet files of app_usage_log rows).

    Outputs under ``sink``: app_usage_totals (keyed table), duration_band and
    usage_rejects (appended), hourly/ (final hours, open hours, late rows).
    Returns (output, row_count) after draining the available input; the number
    of rows dropped as late is the row count of 'stream_late_rows'.
    """
    log = read_stream(spark, source, "app_usage_log", max_files)
    sink, checkpoint = sink.rstrip("/"), checkpoint.rstrip("/")
    queries = [
        start_hourly(log, f"{sink}/hourly", f"{checkpoint}/hourly", available_now),
        start_totals(log, f"{sink}/app_usage_totals", f"{checkpoint}/app_usage_totals", available_now),
        start_band(log, f"{sink}/duration_band", f"{checkpoint}/duration_band", available_now),
        start_rejects(log, f"{sink}/usage_rejects", f"{checkpoint}/usage_rejects", available_now),
    ]
    if not available_now:
        return None
    finish(queries)
    return written_counts_frames({
        "stream_app_hourly_sessions": read_hourly_sessions(spark, f"{sink}/hourly"),
        "stream_app_usage_totals": read_totals(spark, sink),
        "stream_usage_duration_band": spark.read.parquet(f"{sink}/duration_band"),
        "stream_late_rows": read_late_rows(spark, f"{sink}/hourly"),
        "usage_rejects": spark.read.parquet(f"{sink}/usage_rejects"),
    })
