"""Streaming ingest of the store event log: clean events by day, quarantine the rest.

Each log position is written at most once, across micro-batches and restarts:
copies of a position are whole-row equal and carry the same arrival time, and
arrival time never decreases along the log, so Spark's deduplication within an
arrival-time watermark removes every copy while keeping its state bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time_parts import utc_day_of_timestamp
from ..operators import store as ops
from ..sources.tables import read_stream
from .runner import finish, start
from .sinks import write_batch

DEDUP_DELAY = "10 minutes"


def start_ingest(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Write checked events to ``sink``/events (by event_day) and ``sink``/quarantine."""
    sink = sink.rstrip("/")
    unique = (events.withWatermark("arrival_ts", DEDUP_DELAY)
              .dropDuplicatesWithinWatermark(["seq"])
              .select(*ops.EVENT_COLUMNS, ops.ingest_reason().alias("reason")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = (batch.filter(F.col("reason").isNull()).drop("reason")
                .withColumn("event_day", utc_day_of_timestamp(F.col("event_time"))))
        write_batch(good, f"{sink}/events", batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()), f"{sink}/quarantine", batch_id)
        batch.unpersist()

    return start(unique.writeStream.foreachBatch(write), checkpoint, available_now)


def ingest_stream_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Drain the event files available under ``source`` into the clean and quarantine tables."""
    events = read_stream(spark, source, "store_events", max_files)
    finish([start_ingest(events, sink, checkpoint)])
