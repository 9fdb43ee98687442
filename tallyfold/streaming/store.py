"""App-store streams: routing, ten-second error counts, live leaderboards.

A leaderboard stream keeps no group of rows per store. Each micro-batch runs the same
chunked trigger scan as a whole log does, so a busy store spreads over many tasks. What
the next micro-batch needs lies in tables, one version per micro-batch: where each
store's counters stand, and the all-time count of each app and event type. A replayed
micro-batch starts from the versions before it and writes the same rows again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import leaderboard as boards
from ..operators import store as ops
from ..operators.leaderboard import PAIR
from ..operators.trigger import INSTALL_THRESHOLD, PANE, UNINSTALL_THRESHOLD, counters_after, trigger_scan
from ..plans.jobs import written_counts_frames
from ..session import kept
from ..sources.tables import read_stream
from .runner import finish, start
from .sinks import (add_sums, batch_path, latest_version, read_addends, read_batches, read_keyed_table, read_sums,
                    upsert_keyed, write_batch)

TOP3_SCHEMA = "store string, fire_no bigint, event_type string, place int, app_id string, n bigint"
LEADERBOARD_SCHEMA = "store string, event_type string, place int, fire_no bigint, app_id string, n bigint"
ERRORS_SCHEMA = "store string, window_start timestamp, window_end timestamp, errors bigint"
ROUTES_SCHEMA = ("route string, seq bigint, id string, store string, app_id string, event_type string, "
                 "event_time timestamp, arrival_ts timestamp")
COUNTS_SCHEMA = "store string, app_id string, event_type string, n bigint"
MIXED_SCHEMA = "store string, fire_no bigint, place int, app_id string, event_type string, n bigint"
ERROR_KEYS = ["store", "window_start", "window_end"]
ERROR_COUNT_KEYS = ["store", "window_start"]
WATERMARK_DELAY = "10 seconds"
LEADERBOARD_SCHEMA_COLUMNS = ["store", "event_type", "place", "fire_no", "app_id", "n"]


class NewFirings(NamedTuple):
    """A micro-batch's trigger scan, and counts that add up to those of all events before it."""

    scan: DataFrame
    earlier: DataFrame


def scan_next(events: DataFrame, batch_id: int, root: str, install_threshold: int = INSTALL_THRESHOLD,
              uninstall_threshold: int = UNINSTALL_THRESHOLD) -> NewFirings:
    """Scan the next events of a log for firings, and write under ``root`` where the log then stands."""
    spark = events.sparkSession
    before = latest_version(spark, f"{root}/counters", before=batch_id)
    scan = trigger_scan(events, install_threshold, uninstall_threshold, counters=before)
    counters_after(scan, before).write.mode("overwrite").parquet(f"{root}/counters/version={batch_id:012d}")
    counts = scan.filter(F.col("record") == PANE).groupBy(*PAIR).agg(F.sum("n").alias("n"))
    earlier = read_addends(spark, f"{root}/counts", COUNTS_SCHEMA, before=batch_id)
    add_sums(counts, f"{root}/counts", PAIR, batch_id)
    return NewFirings(scan, earlier)


def start_leaderboards(events: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                       install_threshold: int = INSTALL_THRESHOLD, uninstall_threshold: int = UNINSTALL_THRESHOLD,
                       k: int = 3):
    """Append every firing's rows under ``root``/top3 and keep ``root``/leaderboard current.

    The leaderboard table holds, per store, the rows of its latest firing; a
    store's rows are replaced as a whole at each micro-batch holding a firing.
    """
    root = root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        scan, earlier = scan_next(batch, batch_id, root, install_threshold, uninstall_threshold)
        write_batch(boards.store_top3_by_type(scan, k, earlier=earlier), f"{root}/top3", batch_id)
        top = batch.sparkSession.read.schema(TOP3_SCHEMA).parquet(batch_path(f"{root}/top3", batch_id))
        latest = top.groupBy("store").agg(F.max("fire_no").alias("fire_no"))
        current = top.join(latest, ["store", "fire_no"]).select(*LEADERBOARD_SCHEMA_COLUMNS)
        upsert_keyed(current, f"{root}/leaderboard", ["store", "event_type", "place"], batch_id,
                     replace_by=["store"])

    return start(events.writeStream.foreachBatch(process), checkpoint, available_now)


def start_live_report(events: DataFrame, root: str, checkpoint: str, available_now: bool = True, print_lines: bool = False,
                      install_threshold: int = INSTALL_THRESHOLD, uninstall_threshold: int = UNINSTALL_THRESHOLD, k: int = 3):
    """Report each store's mixed top ``k`` at every firing, and its errors per ten seconds of arrival.

    Rows of the top ``k`` are appended under ``root``/mixed; ``root``/errors holds sums
    per store and window, which later events of a window raise. With ``print_lines``
    each micro-batch prints its new leaderboards and the changed error counts.
    """
    root = root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        scan, earlier = scan_next(batch, batch_id, root, install_threshold, uninstall_threshold)
        write_batch(boards.store_top3_mixed(scan, k, earlier=earlier), f"{root}/mixed", batch_id)
        errors = kept(ops.errors_per_window(batch, "arrival_ts"))
        add_sums(errors, f"{root}/errors", ERROR_KEYS, batch_id)
        if print_lines:
            mixed = batch.sparkSession.read.schema(MIXED_SCHEMA).parquet(batch_path(f"{root}/mixed", batch_id))
            counted = read_sums(batch.sparkSession, f"{root}/errors", ERRORS_SCHEMA, ERROR_KEYS).join(errors.select(*ERROR_KEYS), ERROR_KEYS, "left_semi")
            lines = _report_lines(mixed, counted).orderBy("store", "fire_no", "window_start")
            for line in lines.select("line").toLocalIterator():
                print(line.line, flush=True)
        errors.unpersist()

    return start(events.writeStream.foreachBatch(process), checkpoint, available_now)


def _report_lines(mixed: DataFrame, errors: DataFrame) -> DataFrame:
    no_fire, no_window = F.lit(None).cast("bigint").alias("fire_no"), F.lit(None).cast("timestamp").alias("window_start")
    tops = boards.store_top3_report_lines(mixed).select(F.lit("top3").alias("kind"), "store", "fire_no", no_window, "line")
    return tops.unionByName(ops.store_error_report_lines(errors).select(F.lit("errors").alias("kind"), "store", no_fire, "window_start", "line"))


def read_live_report(spark: SparkSession, root: str) -> DataFrame:
    """All lines reported so far: kind ('top3' or 'errors'), store, fire_no or window_start, and line."""
    root = root.rstrip("/")
    return _report_lines(read_batches(spark, f"{root}/mixed", MIXED_SCHEMA), read_sums(spark, f"{root}/errors", ERRORS_SCHEMA, ERROR_KEYS))


def live_report_job(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None,
                    available_now: bool = True, print_lines: bool = True) -> DataFrame | None:
    """Run the live report over ``source`` (Parquet files of store_events rows); return its lines after draining."""
    events = read_stream(spark, source, "store_events", max_files)
    query = start_live_report(events, sink, checkpoint, available_now, print_lines)
    if not available_now:
        return None
    finish([query])
    return read_live_report(spark, sink)


def start_error_counts(events: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                       time_column: str = "arrival_ts"):
    """Keyed table of errors per store per ten seconds of processing time.

    The table itself is the state: a micro-batch counts its own errors and adds the counts
    that their windows had before. It looks for those from its earliest window on. The log's
    arrival time never decreases along seq, so that is one window as a rule; events that
    come late are counted as well.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = kept(ops.errors_per_window(batch, time_column))
        earliest = counts.agg(F.unix_micros(F.min("window_start"))).first()[0]
        before = read_keyed_table(batch.sparkSession, table, ERRORS_SCHEMA, ERROR_COUNT_KEYS, before=batch_id)
        since = before.filter(F.col("window_start") >= F.timestamp_micros(F.lit(earliest).cast("bigint")))
        raised = (counts.withColumn("is_new", F.lit(True)).unionByName(since.withColumn("is_new", F.lit(False)))
                  .groupBy(*ERROR_KEYS).agg(F.sum("errors").alias("errors"), F.max("is_new").alias("is_new")))
        upsert_keyed(raised.filter("is_new").drop("is_new"), table, ERROR_COUNT_KEYS, batch_id)
        counts.unpersist()

    return start(events.writeStream.foreachBatch(merge), checkpoint, available_now)


def start_wall_clock_error_counts(events: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Errors per store per ten seconds of this machine's clock when each micro-batch runs."""
    stamped = events.withColumn("processing_ts", F.current_timestamp())
    counts = ops.errors_per_window(stamped, "processing_ts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, table, ["store", "window_start"], batch_id)

    return start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def start_routes(events: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Drop page views; write errors to ``root``/errors and all other events to ``root``/main."""
    root = root.rstrip("/")

    def route(batch: DataFrame, batch_id: int) -> None:
        kept = ops.events_without_page_views(batch).persist()
        write_batch(kept.filter(ops.is_type(ops.ERROR)), f"{root}/errors", batch_id)
        write_batch(kept.filter(~ops.is_type(ops.ERROR)), f"{root}/main", batch_id)
        kept.unpersist()

    return start(events.writeStream.foreachBatch(route), checkpoint, available_now)


def start_console_error_lines(events: DataFrame, checkpoint: str, available_now: bool = True):
    """Print each changed ten-second error count as its report line to the console."""
    counts = ops.errors_per_window(events.withWatermark("arrival_ts", WATERMARK_DELAY))
    lines = ops.store_error_report_lines(counts).select("line")
    writer = lines.writeStream.outputMode("update").format("console").option("truncate", "false")
    return start(writer, checkpoint, available_now)


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    root = root.rstrip("/")
    event_schema = ROUTES_SCHEMA.split(", ", 1)[1]
    errors = read_batches(spark, f"{root}/errors", event_schema).select(
        F.lit(ops.ERRORS_ROUTE).alias("route"), *ops.EVENT_COLUMNS)
    main = read_batches(spark, f"{root}/main", event_schema).select(
        F.lit(ops.MAIN_ROUTE).alias("route"), *ops.EVENT_COLUMNS)
    return errors.unionByName(main)


def read_top3(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root.rstrip('/')}/top3", TOP3_SCHEMA)


def read_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return read_keyed_table(spark, f"{root.rstrip('/')}/leaderboard", LEADERBOARD_SCHEMA, ["store"])


def read_error_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed_table(spark, table, ERRORS_SCHEMA, ERROR_COUNT_KEYS)


def app_store_stream_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True,
                         print_reports: bool = False) -> DataFrame:
    """Run the app-store stream over ``source`` (Parquet files of store_events rows).

    Outputs under ``sink``: leaderboards/ (every firing's top three per type and
    the current leaderboard per store), errors_10s (keyed table) and routes/
    (errors and main events). With ``print_reports`` the error report lines are
    also printed to the console. Returns (output, row_count) after draining.
    """
    events = read_stream(spark, source, "store_events", max_files)
    sink, checkpoint = sink.rstrip("/"), checkpoint.rstrip("/")
    queries = [
        start_leaderboards(events, f"{sink}/leaderboards", f"{checkpoint}/leaderboards", available_now),
        start_error_counts(events, f"{sink}/errors_10s", f"{checkpoint}/errors_10s", available_now),
        start_routes(events, f"{sink}/routes", f"{checkpoint}/routes", available_now),
    ]
    if print_reports:
        queries.append(start_console_error_lines(events, f"{checkpoint}/console", available_now))
    if not available_now:
        return None
    finish(queries)
    return written_counts_frames({
        "stream_store_top3": read_top3(spark, f"{sink}/leaderboards"),
        "stream_store_errors_10s": read_error_counts(spark, f"{sink}/errors_10s"),
        "stream_store_event_routes": read_routes(spark, f"{sink}/routes"),
    })
