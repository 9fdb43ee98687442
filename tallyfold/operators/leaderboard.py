"""Store leaderboards at each trigger firing.

At every firing of a store (see :mod:`tallyfold.operators.trigger`) the pane's
events are counted per (app_id, event_type) and added to all-time totals that
are never reset; an app quiet in the latest pane keeps its total and is still
ranked. Two rankings exist: the described one, a top three per event type
(installs and uninstalls separately), and the mixed one, a single top three in
which installs and uninstalls compete (an app may then appear twice). Ties go
to the smaller app id (then event type), by code point, null first. Rankings
are computed from pane counts by :mod:`tallyfold.operators.topk`, never from
the (firings x apps) cumulative table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import report_text
from ..session import cut_lineage
from .scans import DEFAULT_BLOCK_SPAN, running_agg
from .store import INSTALL, UNINSTALL, error_events
from .topk import DEFAULT_BLOCK_FIRINGS, PANE_BLOCK_SPAN, firing_top_k
from .trigger import FIRING, PANE

PAIR = ["store", "app_id", "event_type"]
#: Firings that cumulative counts are listed for at a time.
STRETCH = 1024


def store_trigger_firings(scan: DataFrame) -> DataFrame:
    """One row per firing: store, fire_no, seq and reason of the firing row, pane_rows."""
    return (scan.filter(F.col("record") == FIRING)
            .select("store", "fire_no", "seq", "reason", "pane_rows"))


def _closed_panes(scan: DataFrame) -> DataFrame:
    return scan.filter((F.col("record") == PANE) & (F.col("fire_no") <= F.col("store_fires")))


def store_pane_counts(scan: DataFrame) -> DataFrame:
    """Rows per (store, fire_no, app_id, event_type) within each closed pane."""
    return (_closed_panes(scan)
            .groupBy("store", "fire_no", "app_id", "event_type")
            .agg(F.sum("n").alias("n")))


def store_pending_pane(scan: DataFrame) -> DataFrame:
    """Per store: last firing number and the main rows after it (installs, uninstalls)."""
    panes = scan.filter(F.col("record") == PANE)
    pending = F.col("fire_no") > F.col("store_fires")

    def pending_sum(cond):
        return F.sum(F.when(pending & cond, F.col("n")).otherwise(0)).cast("bigint")

    return panes.groupBy("store").agg(
        F.max("store_fires").alias("last_fire_no"),
        pending_sum(F.lit(True)).alias("pending_rows"),
        pending_sum(F.col("event_type").eqNullSafe(INSTALL)).alias("pending_installs"),
        pending_sum(F.col("event_type").eqNullSafe(UNINSTALL)).alias("pending_uninstalls"),
    )


def store_cumulative_counts(scan: DataFrame, block_span: int = PANE_BLOCK_SPAN, stretch: int = STRETCH) -> DataFrame:
    """At each firing, every (app_id, event_type) seen so far with its all-time count.

    Pane counts are turned into running totals per (store, app, type) over
    firing numbers; each total holds from its pane until the pair's next pane
    (or the store's last firing) and is expanded over that range.

    There are as many rows as firings times pairs, far more than events, so their order
    matters: written to files, they take little space if pairs follow each other and each
    repeats the firing numbers of the one before. Ranges are therefore cut at every
    ``stretch``-th firing, and a task lists one stretch for all its pairs, then the next.
    Pairs that begin within the stretch come last, since their numbers differ.
    """
    fires = _fires(scan)  # one row per store
    first, last = F.col("fire_no"), F.coalesce(F.col("next_fire") - 1, F.col("store_fires"))
    start = F.col("stretch") * stretch + 1
    pieces = (_count_spans(scan, block_span).join(F.broadcast(fires), "store")
              .select(*PAIR, F.col("total").alias("n"), first, last.alias("last"),
                      F.explode(F.sequence(F.floor((first - 1) / stretch), F.floor((last - 1) / stretch))).alias("stretch"))
              .select(*PAIR, "n", "stretch", F.greatest(first, start).alias("first"),
                      F.least("last", start + (stretch - 1)).alias("last")))
    begins = F.min("first").over(Window.partitionBy("stretch", *PAIR))
    return (pieces.repartition("stretch", "app_id").withColumn("begins", begins)
            .sortWithinPartitions("stretch", "store", "begins", "event_type", "app_id", "first")
            .select("store", F.explode(F.sequence("first", "last")).alias("fire_no"), "app_id", "event_type", "n"))


def _count_spans(scan: DataFrame, block_span: int) -> DataFrame:
    """Pane counts with the pair's all-time ``total`` and the firing ``next_fire`` of its next pane."""
    totals = running_agg(store_pane_counts(scan), PAIR, "fire_no", "n", "total", block_span=block_span)
    return running_agg(totals, PAIR, "fire_no", "fire_no", "next_fire", how="min",
                       inclusive=False, descending=True, block_span=block_span)


def store_count_history(events: DataFrame, scan: DataFrame, block_span: int = PANE_BLOCK_SPAN) -> DataFrame:
    """All-time counts with the firings and times from and until which they held.

    One row per changed count, where :func:`store_cumulative_counts` repeats every count
    at every firing. :func:`counts_as_of` looks counts up. The last count of a pair has no end.
    """
    times = (store_trigger_firings(scan).select("store", "seq", "fire_no")
             .join(events.select("store", "seq", "arrival_ts"), ["store", "seq"])
             .groupBy("store", "fire_no").agg(F.min("arrival_ts").alias("at")))
    began = times.select("store", F.col("fire_no").alias("from_fire_no"), F.col("at").alias("valid_from"))
    ended = times.select("store", F.col("fire_no").alias("until_fire_no"), F.col("at").alias("valid_until"))
    spans = _count_spans(scan, block_span).select(
        *PAIR, F.col("fire_no").alias("from_fire_no"), F.col("next_fire").alias("until_fire_no"), F.col("total").alias("n"))
    return (spans.join(began, ["store", "from_fire_no"]).join(ended, ["store", "until_fire_no"], "left")
            .select(*PAIR, "from_fire_no", "until_fire_no", "valid_from", "valid_until", "n"))


def counts_as_of(history: DataFrame, asked: DataFrame, block_span: int | None = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Add to each row of ``asked`` (store, app_id, event_type, at) the count ``n`` that held at the time ``at``.

    Counts only grow, so that is the largest count up to then: a running maximum, which
    doesn't compare every question with every period. It is 0 before the first count, and
    null if ``at`` is.
    """
    # At the same time, a count comes before a question.
    changes = history.select(*PAIR, (F.unix_micros("valid_from") * 2).alias("moment"), F.col("n").alias("changed"))
    moments = asked.select(*PAIR, "at", (F.unix_micros("at") * 2 + 1).alias("moment"), F.lit(True).alias("is_asked"))
    found = running_agg(changes.unionByName(moments, allowMissingColumns=True), PAIR, "moment", "changed", "n", how="max",
                        block_span=block_span)
    return found.filter("is_asked").select(*PAIR, "at", F.when(F.col("at").isNotNull(), F.coalesce("n", F.lit(0))).alias("n"))


def _fires(scan: DataFrame) -> DataFrame:
    return (scan.filter(F.col("record") == FIRING)
            .groupBy("store").agg(F.min("fire_no").alias("first_fire"), F.max("store_fires").alias("store_fires")))


def _ranked(panes: DataFrame, fires: DataFrame, earlier: DataFrame | None, group: list[str], item: list[str],
            k: int, block_firings: int) -> DataFrame:
    """Top ``k`` at each of a scan's firings. ``earlier`` has the counts of all events before it, if it continues a log.

    Counts only grow, so those before the scan act like one more pane, closed by the
    firing before the scan's first one. Firings are shifted by one, as that may be number 0.
    """
    fires = cut_lineage(fires)  # one row per store, used several times
    if earlier is None:
        return firing_top_k(panes, fires, group, item, k, block_firings)
    first = F.broadcast(fires.select("store", "first_fire"))
    seed = earlier.join(first, "store").select(*PAIR, F.col("first_fire").alias("fire_no"), "n")
    seeded = panes.select(*PAIR, (F.col("fire_no") + 1).alias("fire_no"), "n").unionByName(seed)
    ranked = firing_top_k(seeded, fires.withColumn("store_fires", F.col("store_fires") + 1), group, item, k, block_firings)
    return (ranked.withColumn("fire_no", F.col("fire_no") - 1).join(first, "store")
            .filter(F.col("fire_no") >= F.col("first_fire")).drop("first_fire"))


def store_top3_by_type(scan: DataFrame, k: int = 3, block_firings: int = DEFAULT_BLOCK_FIRINGS,
                       earlier: DataFrame | None = None) -> DataFrame:
    """Per firing, the top ``k`` installed and top ``k`` uninstalled apps of all time.

    ``earlier`` (store, app_id, event_type, n) counts the events before a scan that continues
    a log; several of its rows may add up to one count.
    """
    ranked_types = F.col("event_type").isin(INSTALL, UNINSTALL)
    ranked = _ranked(_closed_panes(scan).filter(ranked_types), _fires(scan), None if earlier is None else earlier.filter(ranked_types),
                     ["store", "event_type"], ["app_id"], k, block_firings)
    return ranked.select("store", "fire_no", "event_type", "place", "app_id", "n")


def store_top3_mixed(scan: DataFrame, k: int = 3, block_firings: int = DEFAULT_BLOCK_FIRINGS,
                     earlier: DataFrame | None = None) -> DataFrame:
    """Per firing, the ``k`` largest all-time counts over all (app_id, event_type) pairs; ``earlier`` as above."""
    ranked = _ranked(_closed_panes(scan), _fires(scan), earlier, ["store"], ["app_id", "event_type"], k, block_firings)
    return ranked.select("store", "fire_no", "place", "app_id", "event_type", "n")


def store_top3_report_lines(mixed: DataFrame) -> DataFrame:
    """The printed leaderboard of each firing: ``<store> \\nList((<app><type>,<n>), ...)``."""
    items = F.struct(F.col("place"),
                     report_text.leaderboard_item(F.col("app_id"), F.col("event_type"), F.col("n")).alias("text"))
    return (mixed.groupBy("store", "fire_no")
            .agg(F.sort_array(F.collect_list(items)).alias("items"))
            .select("store", "fire_no",
                    report_text.leaderboard_line(F.col("store"), F.col("items.text")).alias("line")))


def store_top3_changes(scan: DataFrame, k: int = 3) -> DataFrame:
    """Apps that entered, left or moved in a store's top ``k`` of a type, compared with the firing before.

    Each ranked app is a new place at its own firing and an old place at the next
    one, so both sides meet in one grouping, without joining firings to each other.
    """
    nowhere = F.lit(None).cast("int")
    sides = F.inline(F.array(
        F.struct(F.col("fire_no").alias("fire_no"), nowhere.alias("old_place"), F.col("place").alias("new_place")),
        F.struct((F.col("fire_no") + 1).alias("fire_no"), F.col("place").alias("old_place"), nowhere.alias("new_place"))))
    placed = (store_top3_by_type(scan, k).select("store", "event_type", "app_id", sides)
              .join(_fires(scan), "store").filter(F.col("fire_no") <= F.col("store_fires")))
    return (placed.groupBy("store", "fire_no", "event_type", "app_id")
            .agg(F.max("old_place").alias("old_place"), F.max("new_place").alias("new_place"))
            .filter(~F.col("old_place").eqNullSafe(F.col("new_place"))))


def store_leader_errors(events: DataFrame, scan: DataFrame, k: int = 3,
                        block_span: int | None = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Errors of each store's ``k`` most installed apps from one firing to the next.

    An error belongs to the latest firing before it, which a running maximum over
    the store's log finds by blocks. ``store_errors`` counts the errors of all apps.
    """
    firings = store_trigger_firings(scan).select("store", "seq", F.col("fire_no").alias("fired"))
    errors = error_events(events).select("store", "seq", "app_id", F.lit(True).alias("is_error"))
    merged = errors.unionByName(firings, allowMissingColumns=True)
    placed = (running_agg(merged, ["store"], "seq", "fired", "fire_no", how="max", block_span=block_span)
              .filter(F.col("is_error") & F.col("fire_no").isNotNull()))
    counted = cut_lineage(placed.groupBy("store", "fire_no", "app_id").agg(F.count(F.lit(1)).alias("errors")))
    totals = counted.groupBy("store", "fire_no").agg(F.sum("errors").alias("store_errors"))
    own = counted.select(F.col("store").alias("__store"), F.col("fire_no").alias("__fire_no"),
                         F.col("app_id").alias("__app_id"), "errors")
    leaders = store_top3_by_type(scan, k).filter(F.col("event_type") == INSTALL)
    same = ((F.col("store") == F.col("__store")) & (F.col("fire_no") == F.col("__fire_no"))
            & F.col("app_id").eqNullSafe(F.col("__app_id")))
    return (leaders.join(own, same, "left").join(totals, ["store", "fire_no"], "left")
            .select("store", "fire_no", "place", "app_id", F.coalesce("errors", F.lit(0)).alias("errors"),
                    F.coalesce("store_errors", F.lit(0)).alias("store_errors")))
