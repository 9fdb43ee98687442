"""Small mergeable summaries of which apps occur most often.

A summary (Misra-Gries) keeps the counts of at most ``size`` apps, each lowered by the
same amount ``missed``. So an app occurred between n and n + missed times, where n is its
kept count, or 0 if it has none. Whatever is merged in whatever order, ``missed`` is at
most the number of rows divided by ``size`` + 1 (Agarwal et al., Mergeable summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time_parts import utc_day_of_timestamp
from .store import INSTALL, UNINSTALL

#: Apps that a summary keeps: counts are at most 0.05 % of all rows too high.
SIZE = 2000
KEYS = ["store", "event_type", "day"]


def _summaries(counts: DataFrame, missed: DataFrame | None, size: int) -> DataFrame:
    """Summaries of ``counts`` (keys, app_id, n), to whose ``missed`` (keys, missed) the new cut is added.

    The largest count without a place is taken off all counts, so it becomes the cut.
    """
    rank = Window.partitionBy(*KEYS).orderBy(F.col("n").desc(), F.col("app_id").asc_nulls_first())
    first = counts.withColumn("place", F.row_number().over(rank)).filter(F.col("place") <= size + 1)
    rows = first.select(*KEYS, F.struct("app_id", "n").alias("app"), F.when(F.col("place") > size, F.col("n")).alias("cut"),
                        F.lit(0).cast("bigint").alias("missed"))
    if missed is not None:
        rows = rows.unionByName(missed, allowMissingColumns=True)
    cut = F.coalesce(F.max("cut"), F.lit(0))
    return (rows.groupBy(*KEYS).agg(F.collect_list("app").alias("apps"), cut.alias("cut"), F.sum("missed").alias("missed"))
            .select(*KEYS, (F.col("missed") + F.col("cut")).alias("missed"), F.expr(
                "transform(filter(apps, a -> a.n > cut), a -> struct(a.app_id as app_id, a.n - cut as n))").alias("apps")))


def summarise_days(events: DataFrame, size: int = SIZE) -> DataFrame:
    """A summary of the installed and of the uninstalled apps per store and UTC day: store, event_type, day, missed, apps."""
    counts = (events.filter(F.col("event_type").isin(INSTALL, UNINSTALL))
              .groupBy("store", "event_type", utc_day_of_timestamp(F.col("event_time")).alias("day"), "app_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return _summaries(counts, None, size)


def merge_summaries(summaries: DataFrame, size: int = SIZE) -> DataFrame:
    """One summary for all ``summaries`` of the same store, event type and day."""
    counts = summaries.select(*KEYS, F.inline("apps")).groupBy(*KEYS, "app_id").agg(F.sum("n").alias("n"))
    return _summaries(counts, summaries.select(*KEYS, "missed"), size)


def rolling_top_apps(summaries: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` most frequent apps of each summarised day and the days before it, ``days`` in all.

    ``summaries`` has one row per store, event type and day. Each day's summary is handed
    to the days that it counts for, which merge a few bounded lists. ``n_est`` is never
    below an app's true count.
    """
    counted = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("after")
    spread = (summaries.select("*", counted)
              .select("store", "event_type", F.date_add("day", F.col("after")).alias("day"), "missed", "apps",
                      (F.col("after") == 0).alias("own")))
    merged = (spread.groupBy(*KEYS).agg(F.flatten(F.collect_list("apps")).alias("apps"), F.sum("missed").alias("missed"),
                                        F.max("own").alias("own"))
              .filter("own").select(*KEYS, "missed", F.inline("apps"))
              .groupBy(*KEYS, "missed", "app_id").agg(F.sum("n").alias("n")))
    rank = Window.partitionBy(*KEYS).orderBy(F.col("n").desc(), F.col("app_id").asc_nulls_first())
    return (merged.withColumn("place", F.row_number().over(rank)).filter(F.col("place") <= k)
            .select(*KEYS, "app_id", (F.col("n") + F.col("missed")).alias("n_est")))
