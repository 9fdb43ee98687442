"""App-store event operators: routing, daily and windowed counts, all-time top apps, ingest.

Input rows have the store event columns (seq, id, store, app_id, event_type,
event_time, arrival_ts). Text is compared exactly and null is a value of its
own; every row counts, repeated log positions included, unless an operator
says otherwise. ``arrival_ts`` is the processing time recorded by the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import report_text
from ..functions.time_parts import utc_day_of_timestamp
from ..schemas import EVENT_TYPES, STORES
from .scans import running_agg

PAGE_VIEW, INSTALL, UNINSTALL, ERROR = "page_view", "install", "uninstall", "error"
ERRORS_ROUTE, MAIN_ROUTE = "errors", "main"
TEN_SECONDS = "10 seconds"
EVENT_COLUMNS = ["seq", "id", "store", "app_id", "event_type", "event_time", "arrival_ts"]


def is_type(event_type: str) -> Column:
    """Exact, null-safe test of the event type (null is never equal to a name)."""
    return F.col("event_type").eqNullSafe(event_type)


def events_without_page_views(events: DataFrame) -> DataFrame:
    """Drop rows whose type is exactly ``page_view``; null and variants stay."""
    return events.filter(~is_type(PAGE_VIEW))


def store_event_routes(events: DataFrame) -> DataFrame:
    """Each non-page-view event with its route: 'errors' for type ``error``, else 'main'."""
    kept = events_without_page_views(events)
    route = F.when(is_type(ERROR), ERRORS_ROUTE).otherwise(MAIN_ROUTE)
    return kept.select(route.alias("route"), *EVENT_COLUMNS)


def main_events(events: DataFrame) -> DataFrame:
    """The main route: neither ``page_view`` nor ``error``."""
    return events.filter(~is_type(PAGE_VIEW) & ~is_type(ERROR))


def error_events(events: DataFrame) -> DataFrame:
    return events.filter(is_type(ERROR))


def store_daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows per (store, UTC day of event_time, event_type)."""
    return (events.groupBy("store", utc_day_of_timestamp(F.col("event_time")).alias("event_day"), "event_type")
            .agg(F.count(F.lit(1)).alias("n")))


def store_event_repeats(events: DataFrame) -> DataFrame:
    """Log positions stored more than once, with their number of copies."""
    return (events.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def errors_per_window(events: DataFrame, time_column: str = "arrival_ts",
                      length: str = TEN_SECONDS) -> DataFrame:
    """Error rows per store per epoch-aligned tumbling window of ``time_column``.

    With ``arrival_ts`` this is the processing-time count; with ``event_time``
    the event-time count, which replays of the log repeat exactly.
    """
    return (error_events(events)
            .groupBy("store", F.window(time_column, length).alias("w"))
            .agg(F.count(F.lit(1)).alias("errors"))
            .select("store", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "errors"))


def store_error_report_lines(error_counts: DataFrame) -> DataFrame:
    """``<store> <errors>`` for each window count."""
    return error_counts.select("store", "window_start",
                               report_text.error_line(F.col("store"), F.col("errors")).alias("line"))


def top_apps(events: DataFrame, k: int, keys: tuple[str, ...] = ("store", "event_type"),
             types: tuple[str, ...] = (INSTALL, UNINSTALL)) -> DataFrame:
    """Per (store, event_type): the ``k`` apps with most main rows over the whole log.

    Counts are combined map-side; the rank filter lets Spark keep only the
    local top ``k`` of each partition before the final exchange, so the long
    tail of apps never reaches the ranking step. Ties go to the smaller app id,
    null first.
    """
    counted = (main_events(events).filter(F.col("event_type").isin(*types))
               .groupBy(*keys, "app_id").agg(F.count(F.lit(1)).alias("n")))
    rank = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("app_id").asc_nulls_first())
    return (counted.withColumn("place", F.row_number().over(rank))
            .filter(F.col("place") <= k))


def store_alltime_top3_by_type(events: DataFrame, k: int = 3) -> DataFrame:
    return (top_apps(events, k)
            .select("store", "event_type", F.col("place").cast("int").alias("place"), "app_id", "n"))


def approx_store_top_apps(events: DataFrame, k: int = 10) -> DataFrame:
    """Per store and type, the ``k`` most frequent apps with their counts.

    The counts are exact (map-side combined hash aggregation), which meets any
    error bound; the per-partition top-k limit keeps the ranking step small.
    """
    return (top_apps(events, k)
            .select("store", "event_type", "app_id", F.col("n").alias("n_est")))


def ingest_reason() -> Column:
    """Why an event does not have the described shape, or null when it does."""
    return (F.when(~F.col("store").isin(*STORES) | F.col("store").isNull(), "bad_store")
            .when(~F.col("event_type").isin(*EVENT_TYPES) | F.col("event_type").isNull(), "bad_event_type")
            .when(F.col("app_id").isNull(), "no_app_id"))


def store_events_ingest(events: DataFrame) -> DataFrame:
    """One row per distinct seq with the shape check's reason (null when good).

    Copies of a log position are whole-row equal, so keeping one per seq loses
    nothing; the deduplication is a map-side combined aggregation on seq.
    """
    return (events.dropDuplicates(["seq"])
            .select(*EVENT_COLUMNS, ingest_reason().alias("reason")))


def store_hourly_event_mix(events: DataFrame) -> DataFrame:
    """Per store and UTC hour of event time: rows of each described type, other types,
    and uninstalls per install (null without installs), for hourly dashboards."""
    def typed(name: str) -> Column:
        return F.count(F.when(is_type(name), 1)).alias(f"{name}s")

    known = F.col("event_type").isin(*EVENT_TYPES)
    counted = (events.groupBy("store", F.window("event_time", "1 hour").start.alias("window_start"))
               .agg(typed(PAGE_VIEW), typed(INSTALL), typed(UNINSTALL), typed(ERROR),
                    F.count(F.when(~known | F.col("event_type").isNull(), 1)).alias("other_events")))
    return counted.withColumn(
        "uninstalls_per_install",
        F.when(F.col("installs") > 0, F.col("uninstalls") / F.col("installs")))


def store_arrival_lag(events: DataFrame, minute_s: int = 60, hour_s: int = 3600) -> DataFrame:
    """Per store and UTC day of arrival: events, and how many arrived more than a minute
    or an hour after they happened, or before they happened (device clock ahead).

    Sizes the late data a watermark on event time would have to absorb.
    """
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("event_time")
    return (events.groupBy("store", utc_day_of_timestamp(F.col("arrival_ts")).alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(lag_us > minute_s * 1_000_000, 1)).alias("later_than_minute"),
                 F.count(F.when(lag_us > hour_s * 1_000_000, 1)).alias("later_than_hour"),
                 F.count(F.when(lag_us < 0, 1)).alias("ahead_of_arrival")))


def events_once(events: DataFrame) -> DataFrame:
    """Each event once: its delivery with the smallest seq, and how often it was delivered.

    Deliveries are one event if they agree in all that the producer sends; a log
    position stored twice is one delivery. Arrival times never fall as seq grows, so
    the smallest of each belong together and both steps are combined map-side.
    """
    sent = ["id", "store", "app_id", "event_type", "event_time"]
    return (events.groupBy(*sent, "seq").agg(F.min("arrival_ts").alias("arrival_ts"))
            .groupBy(*sent).agg(F.min("seq").alias("seq"), F.min("arrival_ts").alias("arrival_ts"),
                                F.count(F.lit(1)).alias("deliveries"))
            .select("seq", *sent, "arrival_ts", "deliveries"))


def store_app_churn(events: DataFrame) -> DataFrame:
    """Per store, app and UTC day of event time: installs, uninstalls, their difference,
    and the running installed base (the difference summed over all days so far).

    Events stored or sent again count once. Days are aggregated first, so the running sum orders one row per app and
    day, by blocks of days (a hot app never sorts its history in one task).
    """
    daily = (events_once(main_events(events).filter(F.col("event_type").isin(INSTALL, UNINSTALL)))
             .groupBy("store", "app_id", utc_day_of_timestamp(F.col("event_time")).alias("event_day"))
             .agg(F.count(F.when(is_type(INSTALL), 1)).alias("installs"),
                  F.count(F.when(is_type(UNINSTALL), 1)).alias("uninstalls"))
             .withColumn("net", F.col("installs") - F.col("uninstalls"))
             .withColumn("__day", F.unix_date("event_day").cast("bigint")))
    return (running_agg(daily, ["store", "app_id"], "__day", "net", "installed_base", block_span=366)
            .select("store", "app_id", "event_day", "installs", "uninstalls", "net", "installed_base"))


def store_install_funnel(events: DataFrame) -> DataFrame:
    """Per store and app: devices that viewed the page, then installed the app, then removed it.

    ``events`` has device_id, store, app_id, event_type and event_time; rows without a
    device are left out. A device installed if its last install isn't before its first
    view, and uninstalled if any install lies between its first view and its last
    uninstall. So only three times per device are kept, combined map-side, and no
    device's history is sorted.
    """
    device = ["store", "app_id", "device_id"]

    def time_of(event_type: str) -> Column:
        return F.when(is_type(event_type), F.col("event_time"))

    known = events.filter(F.col("device_id").isNotNull())
    viewers = (known.filter(F.col("event_type").isin(PAGE_VIEW, INSTALL, UNINSTALL)).groupBy(*device)
               .agg(F.min(time_of(PAGE_VIEW)).alias("viewed_at"), F.max(time_of(INSTALL)).alias("installed_at"),
                    F.max(time_of(UNINSTALL)).alias("removed_at"))
               .filter(F.col("viewed_at").isNotNull()))
    spans = (viewers.filter(F.col("removed_at") >= F.col("viewed_at"))
             .select(*[F.col(c).alias(f"__{c}") for c in device], "viewed_at", "removed_at"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in device]
    removed = (known.filter(is_type(INSTALL)).select(*device, "event_time")
               .join(spans, [*same, F.col("event_time").between(F.col("viewed_at"), F.col("removed_at"))])
               .select(*device).distinct())
    installed = F.coalesce(F.col("installed_at") >= F.col("viewed_at"), F.lit(False)).cast("int")
    steps = (viewers.select("store", "app_id", F.lit(1).alias("viewed"), installed.alias("installed"),
                            F.lit(0).alias("uninstalled"))
             .unionByName(removed.select("store", "app_id", F.lit(0).alias("viewed"), F.lit(0).alias("installed"),
                                         F.lit(1).alias("uninstalled"))))
    return steps.groupBy("store", "app_id").agg(*[F.sum(c).alias(c) for c in ("viewed", "installed", "uninstalled")])
