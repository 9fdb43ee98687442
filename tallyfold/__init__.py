"""tallyfold: event-log analytics on Spark DataFrames and Structured Streaming.

Three families of jobs share one set of operators:

* forum comments: acronym use per day and per hour, Hardware activity by part of day;
* phone usage exports: cleaning of raw text, hourly sessions, totals per app, late rows;
* app-store event logs: routing, error counts per ten seconds, and per-store
  leaderboards refreshed by a count trigger (100 installs or 50 uninstalls).

Operators are ``DataFrame -> DataFrame`` functions (``tallyfold.operators``);
``tallyfold.plans`` binds them to tables under a folder; ``tallyfold.streaming``
runs the same logic on live streams with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialize this package's functions by value into Python tasks.

    Pandas functions run by executors (the trigger scan, the streaming
    leaderboard) then work without installing the package on every worker.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
