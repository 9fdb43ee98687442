"""App-store queries over ``<folder>/store_events.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import leaderboard as boards
from ..operators import store as ops
from ..operators.trigger import trigger_scan
from ..sources.tables import store_device_events, store_events


def events_without_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store events except exact page views."""
    return ops.events_without_page_views(store_events(spark, folder))


def store_event_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-page-view events with their route, 'errors' or 'main'."""
    return ops.store_event_routes(store_events(spark, folder))


def store_daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per store, UTC day and event type."""
    return ops.store_daily_event_counts(store_events(spark, folder))


def store_event_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Log positions stored more than once, with their copies."""
    return ops.store_event_repeats(store_events(spark, folder))


def store_errors_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per store per ten seconds of arrival time."""
    return ops.errors_per_window(store_events(spark, folder), "arrival_ts")


def store_errors_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per store per ten seconds of event time."""
    return ops.errors_per_window(store_events(spark, folder), "event_time")


def store_error_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'<store> <errors>' for each ten-second error count."""
    return ops.store_error_report_lines(ops.errors_per_window(store_events(spark, folder), "arrival_ts"))


def store_alltime_top3_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's top three installed and uninstalled apps over the whole log."""
    return ops.store_alltime_top3_by_type(store_events(spark, folder))


def approx_store_top_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's ten most installed and uninstalled apps with counts."""
    return ops.approx_store_top_apps(store_events(spark, folder))


def store_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log position with the event-shape check's reason."""
    return ops.store_events_ingest(store_events(spark, folder))


def store_hourly_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and event-time hour, counts per event type."""
    return ops.store_hourly_event_mix(store_events(spark, folder))


def store_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and arrival day, events arriving late or ahead."""
    return ops.store_arrival_lag(store_events(spark, folder))


def store_events_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each store event once, whether it was stored or sent again, with its number of deliveries."""
    return ops.events_once(store_events(spark, folder))


def store_app_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Installs, uninstalls and running installed base per store, app and day."""
    return ops.store_app_churn(store_events(spark, folder))


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return trigger_scan(store_events(spark, folder))


def store_trigger_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard refreshes: the 100th install or 50th uninstall since the last one."""
    return boards.store_trigger_firings(_scan(spark, folder))


def store_pane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per app and type within each refresh's pane."""
    return boards.store_pane_counts(_scan(spark, folder))


def store_pending_pane(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, the main events after its last refresh."""
    return boards.store_pending_pane(_scan(spark, folder))


def store_cumulative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every app and type's all-time count at each refresh."""
    return boards.store_cumulative_counts(_scan(spark, folder))


def store_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every app and type's all-time counts with the refreshes and times between which they held."""
    events = store_events(spark, folder)
    return boards.store_count_history(events, trigger_scan(events))


def store_top3_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Top three installed and uninstalled apps at each refresh."""
    return boards.store_top3_by_type(_scan(spark, folder))


def store_top3_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Top three (app, type) counts at each refresh, types competing."""
    return boards.store_top3_mixed(_scan(spark, folder))


def store_top3_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Printed leaderboard text of each refresh."""
    return boards.store_top3_report_lines(boards.store_top3_mixed(_scan(spark, folder)))


def store_top3_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apps that entered, left or moved in a top three at each refresh."""
    return boards.store_top3_changes(_scan(spark, folder))


def store_leader_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each store's three most installed apps while they led."""
    return boards.store_leader_errors(store_events(spark, folder), _scan(spark, folder))


def store_install_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that viewed, then installed, then removed each app of a store."""
    return ops.store_install_funnel(store_device_events(spark, folder))


# DuckDB SQL stating the same results over a view named store_events.

_ROUTED = """
SELECT CASE WHEN event_type IS NOT DISTINCT FROM 'error' THEN 'errors' ELSE 'main' END AS route, *
FROM store_events WHERE event_type IS DISTINCT FROM 'page_view'
"""
_MAIN = ("(SELECT * FROM store_events WHERE event_type IS DISTINCT FROM 'page_view' "
         "AND event_type IS DISTINCT FROM 'error')")

EVENTS_WITHOUT_PAGE_VIEWS_SQL = "SELECT * FROM store_events WHERE event_type IS DISTINCT FROM 'page_view'"

STORE_EVENT_ROUTES_SQL = _ROUTED

STORE_DAILY_EVENT_COUNTS_SQL = """
SELECT store, CAST(timezone('UTC', event_time) AS DATE) AS event_day, event_type, count(*) AS n
FROM store_events GROUP BY ALL
"""

STORE_EVENT_REPEATS_SQL = "SELECT seq, count(*) AS copies FROM store_events GROUP BY seq HAVING count(*) > 1"

_ERROR_WINDOWS = """
SELECT store, time_bucket(INTERVAL 10 SECOND, timezone('UTC', {col}), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 SECOND, timezone('UTC', {col}), TIMESTAMP '1970-01-01') + INTERVAL 10 SECOND
         AS window_end,
       count(*) AS errors
FROM store_events WHERE event_type = 'error' GROUP BY ALL
"""

STORE_ERRORS_10S_SQL = _ERROR_WINDOWS.format(col="arrival_ts")
STORE_ERRORS_BY_EVENT_TIME_SQL = _ERROR_WINDOWS.format(col="event_time")
STORE_ERROR_REPORT_LINES_SQL = f"""
SELECT store, window_start, store || ' ' || errors AS line FROM ({STORE_ERRORS_10S_SQL})
"""

STORE_ALLTIME_TOP3_BY_TYPE_SQL = f"""
SELECT store, event_type, CAST(place AS INTEGER) AS place, app_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY store, event_type ORDER BY n DESC, app_id ASC NULLS FIRST) AS place
  FROM (SELECT store, event_type, app_id, count(*) AS n FROM {_MAIN}
        WHERE event_type IN ('install', 'uninstall') GROUP BY ALL))
WHERE place <= 3
"""

STORE_EVENTS_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, id, store, app_id, event_type, event_time, arrival_ts,
  CASE WHEN store IS NULL OR store NOT IN ('GooglePlay', 'AppleAppStore', 'HuaweiAppStore', 'RuStore')
       THEN 'bad_store'
       WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'install', 'uninstall', 'error')
       THEN 'bad_event_type'
       WHEN app_id IS NULL THEN 'no_app_id' END AS reason
FROM store_events
"""

# Firings by a recursive walk over row positions (copies of one seq take
# consecutive positions): the next firing is the first position after the
# previous one at which the install or uninstall count since it reaches its threshold.
_POSITIONED = f"""
SELECT store, seq, app_id, event_type,
       row_number() OVER w AS pos,
       count(*) FILTER (WHERE event_type = 'install') OVER w AS i,
       count(*) FILTER (WHERE event_type = 'uninstall') OVER w AS u
FROM {_MAIN}
WINDOW w AS (PARTITION BY store ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_FIRINGS_AT = f"""
WITH RECURSIVE m AS ({_POSITIONED}),
f(store, fire_no, seq, reason, pos, i, u) AS (
  SELECT DISTINCT store, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM m
  UNION ALL
  SELECT f.store, f.fire_no + 1, n.seq, n.event_type, n.pos, n.i, n.u
  FROM f, LATERAL (
    SELECT * FROM m WHERE m.store = f.store AND m.pos > f.pos
      AND ((m.event_type = 'install' AND m.i = f.i + 100) OR (m.event_type = 'uninstall' AND m.u = f.u + 50))
    ORDER BY m.pos LIMIT 1) n
)
SELECT store, fire_no, seq, reason, pos FROM f WHERE fire_no > 0
"""

STORE_TRIGGER_FIRINGS_SQL = f"""
SELECT store, fire_no, seq, reason,
       pos - lag(pos, 1, 0) OVER (PARTITION BY store ORDER BY fire_no) AS pane_rows
FROM ({_FIRINGS_AT})
"""

_PANED = f"""
WITH fir AS ({_FIRINGS_AT}), m AS ({_POSITIONED})
SELECT m.*, (SELECT min(fire_no) FROM fir WHERE fir.store = m.store AND fir.pos >= m.pos) AS fire_no,
       (SELECT max(fire_no) FROM fir WHERE fir.store = m.store) AS last_fire_no
FROM m
"""

STORE_PANE_COUNTS_SQL = f"""
SELECT store, fire_no, app_id, event_type, count(*) AS n FROM ({_PANED}) WHERE fire_no IS NOT NULL GROUP BY ALL
"""

STORE_CUMULATIVE_COUNTS_SQL = f"""
WITH fir AS ({_FIRINGS_AT}), m AS ({_POSITIONED})
SELECT f.store, f.fire_no, m.app_id, m.event_type, count(*) AS n
FROM fir f JOIN m ON m.store = f.store AND m.pos <= f.pos
GROUP BY ALL
"""

STORE_COUNT_HISTORY_SQL = f"""
WITH changes AS (
  SELECT *, lead(from_fire_no) OVER (PARTITION BY store, app_id, event_type ORDER BY n) AS until_fire_no
  FROM (SELECT store, app_id, event_type, n, min(fire_no) AS from_fire_no
        FROM ({STORE_CUMULATIVE_COUNTS_SQL}) GROUP BY ALL)),
times AS (
  SELECT DISTINCT f.store, f.fire_no, e.arrival_ts FROM ({_FIRINGS_AT}) f JOIN store_events e USING (store, seq))
SELECT c.store, app_id, event_type, from_fire_no, until_fire_no, a.arrival_ts AS valid_from, b.arrival_ts AS valid_until, n
FROM changes c JOIN times a ON a.store = c.store AND a.fire_no = from_fire_no
LEFT JOIN times b ON b.store = c.store AND b.fire_no = until_fire_no
"""

STORE_TOP3_BY_TYPE_SQL = f"""
SELECT store, fire_no, event_type, CAST(place AS INTEGER) AS place, app_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY store, fire_no, event_type
                               ORDER BY n DESC, app_id ASC NULLS FIRST) AS place
  FROM ({STORE_CUMULATIVE_COUNTS_SQL}) WHERE event_type IN ('install', 'uninstall'))
WHERE place <= 3
"""

STORE_TOP3_MIXED_SQL = f"""
SELECT store, fire_no, CAST(place AS INTEGER) AS place, app_id, event_type, n FROM (
  SELECT *, row_number() OVER (PARTITION BY store, fire_no
                               ORDER BY n DESC, app_id ASC NULLS FIRST, event_type ASC NULLS FIRST) AS place
  FROM ({STORE_CUMULATIVE_COUNTS_SQL}))
WHERE place <= 3
"""

STORE_TOP3_REPORT_LINES_SQL = f"""
SELECT store, fire_no,
       coalesce(store, 'null') || ' ' || chr(10) || 'List(' ||
       string_agg('(' || coalesce(app_id, 'null') || coalesce(event_type, 'null') || ',' || n || ')', ', '
                  ORDER BY place) || ')' AS line
FROM ({STORE_TOP3_MIXED_SQL}) GROUP BY store, fire_no
"""

STORE_PENDING_PANE_SQL = f"""
SELECT store, coalesce(max(last_fire_no), 0) AS last_fire_no,
       count(*) FILTER (WHERE fire_no IS NULL) AS pending_rows,
       count(*) FILTER (WHERE fire_no IS NULL AND event_type = 'install') AS pending_installs,
       count(*) FILTER (WHERE fire_no IS NULL AND event_type = 'uninstall') AS pending_uninstalls
FROM ({_PANED}) GROUP BY store
"""

STORE_HOURLY_EVENT_MIX_SQL = """
SELECT store, time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS window_start,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'install') AS installs,
       count(*) FILTER (WHERE event_type = 'uninstall') AS uninstalls,
       count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(*) FILTER (WHERE event_type IS NULL
                        OR event_type NOT IN ('page_view', 'install', 'uninstall', 'error')) AS other_events,
       CASE WHEN count(*) FILTER (WHERE event_type = 'install') > 0
            THEN count(*) FILTER (WHERE event_type = 'uninstall') / count(*) FILTER (WHERE event_type = 'install')
       END AS uninstalls_per_install
FROM store_events GROUP BY ALL
"""

STORE_ARRIVAL_LAG_SQL = """
SELECT store, CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_time) > 60000000) AS later_than_minute,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_time) > 3600000000) AS later_than_hour,
       count(*) FILTER (WHERE epoch_us(arrival_ts) < epoch_us(event_time)) AS ahead_of_arrival
FROM store_events GROUP BY ALL
"""

STORE_APP_CHURN_SQL = """
SELECT store, app_id, event_day, installs, uninstalls, net,
       CAST(sum(net) OVER (PARTITION BY store, app_id ORDER BY event_day) AS BIGINT) AS installed_base
FROM (SELECT store, app_id, CAST(timezone('UTC', event_time) AS DATE) AS event_day,
             count(*) FILTER (WHERE event_type = 'install') AS installs,
             count(*) FILTER (WHERE event_type = 'uninstall') AS uninstalls,
             count(*) FILTER (WHERE event_type = 'install') - count(*) FILTER (WHERE event_type = 'uninstall') AS net
      FROM (SELECT DISTINCT id, store, app_id, event_type, event_time FROM store_events)
      WHERE event_type IN ('install', 'uninstall') GROUP BY ALL)
"""

STORE_EVENTS_ONCE_SQL = """
SELECT min(seq) AS seq, id, store, app_id, event_type, event_time, arg_min(arrival_ts, seq) AS arrival_ts,
       count(DISTINCT seq) AS deliveries
FROM store_events GROUP BY id, store, app_id, event_type, event_time
"""

STORE_TOP3_CHANGES_SQL = f"""
WITH t AS ({STORE_TOP3_BY_TYPE_SQL}), last AS (SELECT store, max(fire_no) AS last_no FROM t GROUP BY store)
SELECT coalesce(n.store, o.store) AS store, coalesce(n.fire_no, o.fire_no + 1) AS fire_no,
       coalesce(n.event_type, o.event_type) AS event_type, coalesce(n.app_id, o.app_id) AS app_id,
       o.place AS old_place, n.place AS new_place
FROM t n FULL JOIN t o ON n.store = o.store AND n.fire_no = o.fire_no + 1 AND n.event_type = o.event_type
                          AND n.app_id IS NOT DISTINCT FROM o.app_id
JOIN last ON last.store = coalesce(n.store, o.store) AND coalesce(n.fire_no, o.fire_no + 1) <= last_no
WHERE n.place IS DISTINCT FROM o.place
"""

STORE_LEADER_ERRORS_SQL = f"""
WITH l AS (SELECT * FROM ({STORE_TOP3_BY_TYPE_SQL}) WHERE event_type = 'install'),
fir AS (SELECT store, fire_no, seq, lead(seq) OVER (PARTITION BY store ORDER BY fire_no) AS next_seq FROM ({_FIRINGS_AT})),
e AS (SELECT store, seq, app_id FROM store_events WHERE event_type = 'error')
SELECT l.store, l.fire_no, l.place, l.app_id,
       count(e.seq) FILTER (WHERE e.app_id IS NOT DISTINCT FROM l.app_id) AS errors, count(e.seq) AS store_errors
FROM l JOIN fir ON l.store = fir.store AND l.fire_no = fir.fire_no
LEFT JOIN e ON e.store = l.store AND e.seq > fir.seq AND (fir.next_seq IS NULL OR e.seq < fir.next_seq)
GROUP BY ALL
"""

STORE_INSTALL_FUNNEL_SQL = """
WITH v AS (SELECT device_id, store, app_id, min(event_time) AS at FROM store_device_events
           WHERE event_type = 'page_view' AND device_id IS NOT NULL GROUP BY ALL),
i AS (SELECT v.device_id, v.store, v.app_id, min(d.event_time) AS at FROM v JOIN store_device_events d
      ON d.device_id = v.device_id AND d.store = v.store AND d.app_id IS NOT DISTINCT FROM v.app_id
         AND d.event_type = 'install' AND d.event_time >= v.at GROUP BY ALL),
u AS (SELECT DISTINCT i.device_id, i.store, i.app_id FROM i JOIN store_device_events d
      ON d.device_id = i.device_id AND d.store = i.store AND d.app_id IS NOT DISTINCT FROM i.app_id
         AND d.event_type = 'uninstall' AND d.event_time >= i.at),
s AS (SELECT store, app_id, 1 AS viewed, 0 AS installed, 0 AS uninstalled FROM v
      UNION ALL SELECT store, app_id, 0, 1, 0 FROM i UNION ALL SELECT store, app_id, 0, 0, 1 FROM u)
SELECT store, app_id, CAST(sum(viewed) AS BIGINT) AS viewed, CAST(sum(installed) AS BIGINT) AS installed,
       CAST(sum(uninstalled) AS BIGINT) AS uninstalled
FROM s GROUP BY ALL
"""
