"""Comment streams: live acronym counts per day, Hardware day-part counts, rejects.

The counts are Spark streaming aggregations (state in the checkpoint) in update
mode; every micro-batch merges the keys it changed into a keyed results table,
so the table always holds each key once with its current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comments as ops
from ..plans.jobs import written_counts_frames
from ..sources.tables import read_stream
from .runner import finish, start
from .sinks import read_keyed_table, upsert_keyed

DAILY_SCHEMA = "comment_day date, acronym string, n bigint"
DAY_PART_SCHEMA = "day_part string, n bigint"
DAILY_KEYS = ["comment_day", "acronym"]


def _merge_into(root: str, keys: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, root, keys, batch_id)
    return merge


def start_acronym_counts(comments: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keyed table of mentions per (comment_day, acronym), updated every micro-batch."""
    counts = ops.acronym_daily_counts(comments)
    writer = counts.writeStream.outputMode("update").foreachBatch(_merge_into(table, DAILY_KEYS))
    return start(writer, checkpoint, available_now)


def start_day_part_counts(comments: DataFrame, table: str, checkpoint: str, literal: bool = False,
                          available_now: bool = True):
    """Keyed table of Hardware comments per day part, updated every micro-batch."""
    counts = ops.hardware_activity_by_day_part(comments, literal)
    writer = counts.writeStream.outputMode("update").foreachBatch(_merge_into(table, ["day_part"]))
    return start(writer, checkpoint, available_now)


def start_rejects(comments: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append comments without a time to a quarantine (file sink, exactly once)."""
    writer = ops.comment_rejects(comments).writeStream.outputMode("append").format("parquet").option("path", path)
    return start(writer, checkpoint, available_now)


def comments_stream_job(spark: SparkSession, source: str, sink: str, checkpoint: str, literal: bool = False,
                        max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Run the comment stream over ``source`` (Parquet files of comment rows).

    Outputs under ``sink``: acronym_daily_counts and day_part_counts (keyed
    tables) and comment_rejects (appended). Returns (output, row_count) of the
    results tables after draining the available input.
    """
    comments = read_stream(spark, source, "forum_comments", max_files)
    sink, checkpoint = sink.rstrip("/"), checkpoint.rstrip("/")
    queries = [
        start_acronym_counts(comments, f"{sink}/acronym_daily_counts", f"{checkpoint}/acronym_daily_counts",
                             available_now),
        start_day_part_counts(comments, f"{sink}/day_part_counts", f"{checkpoint}/day_part_counts", literal,
                              available_now),
        start_rejects(comments, f"{sink}/comment_rejects", f"{checkpoint}/comment_rejects", available_now),
    ]
    if not available_now:
        return None
    finish(queries)
    return written_counts_frames({
        "stream_acronym_daily_counts": read_acronym_counts(spark, sink),
        "stream_hardware_activity_by_day_part": read_day_part_counts(spark, sink),
        "comment_rejects": spark.read.parquet(f"{sink}/comment_rejects"),
    })


def read_acronym_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed_table(spark, f"{sink.rstrip('/')}/acronym_daily_counts", DAILY_SCHEMA, DAILY_KEYS)


def read_day_part_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed_table(spark, f"{sink.rstrip('/')}/day_part_counts", DAY_PART_SCHEMA, ["day_part"])
