"""Start and drive streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str = "10 seconds") -> StreamingQuery:
    """Start a query with its checkpoint: drain what is available, or run live."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for draining queries to end; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
