"""Declared schemas of the input tables and of CSV exports; nothing is inferred."""

STORE_EVENTS = (
    "seq bigint, id string, store string, app_id string, event_type string, "
    "event_time timestamp, arrival_ts timestamp"
)
APP_USAGE_LOG = (
    "seq bigint, source_file string, app_name string, usage_date string, "
    "start_time string, duration string"
)
FORUM_COMMENTS = (
    "comment_id string, time_ms bigint, user_name string, topic string, "
    "acronym string, seq bigint"
)
CSV_LINES = "file_name string, line_no bigint, line string"

# Headerless CSV exports read by the batch jobs, columns by position.
COMMENT_CSV = FORUM_COMMENTS
USAGE_CSV = "app_name string, usage_date string, start_time string, duration string, seq bigint"

# Store names and event types of the described event shape.
STORES = ("GooglePlay", "AppleAppStore", "HuaweiAppStore", "RuStore")
EVENT_TYPES = ("page_view", "install", "uninstall", "error")
STORE_DEVICE_EVENTS = ("seq bigint, device_id string, store string, app_id string, event_type string, "
                       "event_time timestamp")
