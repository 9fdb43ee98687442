"""Text of the printed report lines.

* hourly sessions: ``<app>: <count>``, e.g. ``Mail: 2``;
* ten-second errors: ``<store> <count>``, e.g. ``RuStore 3``;
* leaderboard: ``<store> \\nList((<app><type>,<n>), ...)`` over the top three
  in place order, with null written ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def hourly_line(app_name: Column, sessions: Column) -> Column:
    return F.concat(_text(app_name), F.lit(": "), sessions.cast("string"))


def error_line(store: Column, errors: Column) -> Column:
    return F.concat(_text(store), F.lit(" "), errors.cast("string"))


def leaderboard_item(app_id: Column, event_type: Column, n: Column) -> Column:
    return F.concat(F.lit("("), _text(app_id), _text(event_type), F.lit(","), n.cast("string"), F.lit(")"))


def leaderboard_line(store: Column, items: Column) -> Column:
    """``items`` is an array of item texts already in place order."""
    return F.concat(_text(store), F.lit(" \nList("), F.array_join(items, ", "), F.lit(")"))
