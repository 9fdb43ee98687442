"""Per-store count trigger: refresh at the 100th install or 50th uninstall since the last refresh.

Within a store the main events (neither ``page_view`` nor ``error``) are walked
in ascending seq. A counter per event type counts events since the previous
firing; an ``install`` row that brings its counter to the install threshold, or
an ``uninstall`` row that brings its counter to the uninstall threshold, fires.
A firing resets *all* counters and closes a pane: the rows since the previous
firing, the firing row included. Other types are counted and ranked but never
fire. Rows after a store's last firing belong to no pane.

Each firing depends on the previous one, so no window frame expresses this, and
a plain "sort each store and walk it" puts a whole store (a third of the log for
a popular store) in one task. The walk is therefore computed as a parallel
scan over chunks of the log (``chunk_span`` consecutive seq values, by default
sized to hold about two million rows):

1. **Summaries** (parallel, one group per chunk): the state entering a chunk is
   the pair of counters (i, u). The first firing in the chunk is at the
   (T_i - i)-th install or the (T_u - u)-th uninstall, whichever comes first,
   and after it the walk no longer depends on the entry state. So a chunk is
   summarised by the positions of its first T_i installs and T_u uninstalls and,
   for each of those T_i + T_u possible first firings, the resulting exit
   state (counters, rows since the last firing, firings), stored as flat
   arrays of four values per candidate: at most 150 small records, whatever
   the chunk size.
2. **Fold** (one task per store, but over chunk summaries only): combines the
   summaries in seq order into the exact entry state, pending-row count and
   firing number of every chunk.
3. **Walk** (parallel, one task per chunk): replays each chunk from its entry
   state and emits its firings and its per-pane counts.

When no store spans more than one chunk (a small log), steps 1 and 2 are
skipped: every chunk then starts from a fresh state.

Repeated log positions (whole-row copies with the same seq) are collapsed first
into weighted runs; a run of many copies may hold many firings, which are
computed arithmetically, so copies never multiply the work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .scans import span_for_cores
from .store import INSTALL, UNINSTALL, is_type, main_events

INSTALL_THRESHOLD = 100
UNINSTALL_THRESHOLD = 50
# Rows per chunk when the chunk span is sized from the data: enough chunks to
# keep every core busy (about four per core), each between these bounds.
DEFAULT_CHUNK_ROWS = 1 << 21
MIN_CHUNK_ROWS = 1 << 18

OTHER_KIND, INSTALL_KIND, UNINSTALL_KIND = 0, 1, 2
_NEVER = np.iinfo(np.int64).max
_UNSET = object()

SUMMARY_SCHEMA = (
    "store string, chunk bigint, installs bigint, uninstalls bigint, rows bigint, "
    "install_pos array<bigint>, uninstall_pos array<bigint>, "
    "install_exit array<bigint>, uninstall_exit array<bigint>"
)
ENTRY_SCHEMA = (
    "store string, chunk bigint, entry_installs bigint, entry_uninstalls bigint, "
    "entry_pending bigint, fire_base bigint, store_fires bigint"
)
SCAN_SCHEMA = (
    "record string, store string, fire_no bigint, seq bigint, reason string, pane_rows bigint, "
    "app_id string, event_type string, n bigint, store_fires bigint"
)
FIRING, PANE = "firing", "pane"
# Where a store's log stands between two parts of it: installs, uninstalls and rows
# since the last firing, and firings so far.
COUNTER_COLUMNS = ["open_installs", "open_uninstalls", "open_rows", "fires"]


class _Chunk:
    """Cumulative copy counts of one chunk's runs, in seq order (1-based copy positions)."""

    def __init__(self, kind: np.ndarray, copies: np.ndarray):
        self.ends = np.cumsum(copies)
        self.installs = np.cumsum(np.where(kind == INSTALL_KIND, copies, 0))
        self.uninstalls = np.cumsum(np.where(kind == UNINSTALL_KIND, copies, 0))
        self.rows = int(self.ends[-1])
        self.total_installs = int(self.installs[-1])
        self.total_uninstalls = int(self.uninstalls[-1])

    def locate(self, counts: np.ndarray, k: np.ndarray):
        """Run index and copy position of the k-th copy of a type; position ``_NEVER`` beyond."""
        valid = (k >= 1) & (k <= counts[-1])
        run = np.minimum(np.searchsorted(counts, np.where(valid, k, 1), side="left"), len(counts) - 1)
        pos = np.where(valid, self.ends[run] - (counts[run] - k), _NEVER)
        return run, pos, valid

    def step(self, ci, cu, ti: int, tu: int):
        """Advance each walk state to its next firing run.

        A state is (ci, cu): install and uninstall copies up to the last firing.
        Several firings inside one run of copies are taken together, since no
        other type can interleave with them.
        """
        ni, nu = ci + ti, cu + tu
        run_i, pos_i, ok_i = self.locate(self.installs, ni)
        run_u, pos_u, ok_u = self.locate(self.uninstalls, nu)
        ended = ~ok_i & ~ok_u
        by_install = ok_i & (~ok_u | (pos_i < pos_u))
        run = np.where(by_install, run_i, run_u)
        first = np.where(by_install, ni, nu)
        in_run = np.where(by_install, self.installs[run], self.uninstalls[run])
        period = np.where(by_install, ti, tu)
        count = np.where(ended, 0, (in_run - first) // period + 1)
        last = first + (count - 1) * period
        pos = self.ends[run] - (in_run - last)
        new_ci = np.where(by_install, last, self.installs[run])
        new_cu = np.where(by_install, self.uninstalls[run], last)
        return ended, new_ci, new_cu, pos, count, by_install, run, first, period, in_run

    def run_to_end(self, ci, cu, pos, ti: int, tu: int):
        """Exit (ci, cu, last firing position, firings) for each start state.

        Walks that reach the same firing position are identical from then on and
        are merged, so the loop does the work of about one walk.
        """
        n = len(ci)
        link = np.arange(n)
        base = np.zeros(n, np.int64)
        done = np.zeros(n, bool)
        out = np.zeros((4, n), np.int64)
        lci, lcu, lpos, lfires = ci.astype(np.int64), cu.astype(np.int64), pos.astype(np.int64), np.zeros(n, np.int64)
        while True:
            ended, nci, ncu, npos, count, *_ = self.step(lci, lcu, ti, tu)
            finishing = np.zeros(n, bool)
            finishing[~done] = ended[link[~done]]
            if finishing.any():
                j = link[finishing]
                out[0, finishing], out[1, finishing], out[2, finishing] = lci[j], lcu[j], lpos[j]
                out[3, finishing] = base[finishing] + lfires[j]
                done |= finishing
            if done.all():
                return out
            keep = ~ended
            kept_index = np.cumsum(keep) - 1
            kci, kcu, kpos, kfires = nci[keep], ncu[keep], npos[keep], lfires[keep] + count[keep]
            _, first, inverse = np.unique(kpos, return_index=True, return_inverse=True)
            active = ~done
            old = kept_index[link[active]]
            base[active] += kfires[old] - kfires[first[inverse[old]]]
            link[active] = inverse[old]
            lci, lcu, lpos, lfires = kci[first], kcu[first], kpos[first], kfires[first]


def _kind_column():
    return (F.when(is_type(INSTALL), INSTALL_KIND)
            .when(is_type(UNINSTALL), UNINSTALL_KIND)
            .otherwise(OTHER_KIND))


def trigger_runs(events: DataFrame, chunk_span: int | None = None) -> DataFrame:
    """Main events collapsed into weighted runs (one per log position) and cut into chunks.

    Without ``chunk_span`` the seq span of a chunk is sized from the log: about
    four chunks per core of the cluster, each holding between
    :data:`MIN_CHUNK_ROWS` and :data:`DEFAULT_CHUNK_ROWS` rows. The result is
    hash-partitioned by (store, chunk) and materialized once, since both the
    summary and the walk group by exactly those keys.
    """
    if chunk_span is None:
        chunk_span = span_for_cores(events, "seq", MIN_CHUNK_ROWS, DEFAULT_CHUNK_ROWS)
    runs = (main_events(events)
            .groupBy("store", "seq", "app_id", "event_type")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_span)))
            .withColumn("kind", _kind_column()))
    return cut_lineage(runs.repartition("store", "chunk"))


def _summarize(ti: int, tu: int):
    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        chunk = _Chunk(pdf["kind"].to_numpy(), pdf["copies"].to_numpy(np.int64))
        exits = {}
        positions = {}
        for name, counts, total, threshold in (
                ("install", chunk.installs, chunk.total_installs, ti),
                ("uninstall", chunk.uninstalls, chunk.total_uninstalls, tu)):
            k = np.arange(1, min(threshold, total) + 1, dtype=np.int64)
            _, pos, _ = chunk.locate(counts, k)
            positions[name] = pos
            if name == "install":
                start_ci, start_cu = k - ti, np.full(len(k), chunk.total_uninstalls)
            else:
                start_ci, start_cu = np.full(len(k), chunk.total_installs), k - tu
            if len(k):
                end = chunk.run_to_end(start_ci, start_cu, np.zeros(len(k), np.int64), ti, tu)
                exit_state = np.stack([chunk.total_installs - end[0], chunk.total_uninstalls - end[1],
                                       chunk.rows - end[2], end[3]], axis=1)
            else:
                exit_state = np.zeros((0, 4), np.int64)
            exits[name] = exit_state.reshape(-1).tolist()
        return pd.DataFrame({
            "store": [pdf["store"].iloc[0]], "chunk": [int(pdf["chunk"].iloc[0])],
            "installs": [chunk.total_installs], "uninstalls": [chunk.total_uninstalls], "rows": [chunk.rows],
            "install_pos": [positions["install"].tolist()], "uninstall_pos": [positions["uninstall"].tolist()],
            "install_exit": [exits["install"]], "uninstall_exit": [exits["uninstall"]],
        })
    return summarize


def _fold(ti: int, tu: int):
    """Combine chunk summaries of each store, in chunk order, into chunk entry states."""
    columns = ["store", "chunk", "entry_installs", "entry_uninstalls", "entry_pending", "fire_base", "store_fires"]

    def fold(batches):
        store, pending_rows, state = _UNSET, [], None
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                if r.store != store:
                    if pending_rows:
                        out.extend(row + [state[3]] for row in pending_rows)
                    store, pending_rows = r.store, []
                    state = [int(getattr(r, c)) for c in COUNTER_COLUMNS]
                i, u, p, fires = state
                pending_rows.append([r.store, int(r.chunk), i, u, p, fires])
                ki, ku = ti - i, tu - u
                pos_i = r.install_pos[ki - 1] if ki <= len(r.install_pos) else _NEVER
                pos_u = r.uninstall_pos[ku - 1] if ku <= len(r.uninstall_pos) else _NEVER
                if pos_i == _NEVER and pos_u == _NEVER:
                    state = [i + r.installs, u + r.uninstalls, p + r.rows, fires]
                else:
                    exits, k = (r.install_exit, ki) if pos_i < pos_u else (r.uninstall_exit, ku)
                    e = exits[4 * (k - 1): 4 * k]
                    state = [int(e[0]), int(e[1]), int(e[2]), fires + int(e[3])]
            if out:
                yield pd.DataFrame(out, columns=columns)
        if pending_rows:
            yield pd.DataFrame([row + [state[3]] for row in pending_rows], columns=columns)
    return fold


def _walk(ti: int, tu: int):
    """Replay one chunk from its entry state: firings and per-pane counts."""

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable").reset_index(drop=True)
        kind = pdf["kind"].to_numpy()
        copies = pdf["copies"].to_numpy(np.int64)
        chunk = _Chunk(kind, copies)
        head = pdf.iloc[0]
        store, base, store_fires = head["store"], int(head["fire_base"]), int(head["store_fires"])
        known_total = store_fires >= 0
        entry_pending = int(head["entry_pending"])
        ci = np.array([-int(head["entry_installs"])], np.int64)
        cu = np.array([-int(head["entry_uninstalls"])], np.int64)
        fire_pos, fire_run, fire_install = [], [], []
        while True:
            ended, ci, cu, _, count, by_install, run, first, period, in_run = chunk.step(ci, cu, ti, tu)
            if ended[0]:
                break
            ordinals = first[0] + period[0] * np.arange(count[0], dtype=np.int64)
            fire_pos.append(chunk.ends[run[0]] - (in_run[0] - ordinals))
            fire_run.append(np.full(count[0], run[0]))
            fire_install.append(np.full(count[0], bool(by_install[0])))
        positions = np.concatenate(fire_pos) if fire_pos else np.zeros(0, np.int64)
        runs = np.concatenate(fire_run) if fire_run else np.zeros(0, np.int64)
        installs = np.concatenate(fire_install) if fire_install else np.zeros(0, bool)
        if not known_total:
            store_fires = base + len(positions)

        seq = pdf["seq"].to_numpy(np.int64)
        firings = pd.DataFrame({
            "record": FIRING, "store": store,
            "fire_no": base + 1 + np.arange(len(positions), dtype=np.int64),
            "seq": seq[runs],
            "reason": np.where(installs, INSTALL, UNINSTALL),
            "pane_rows": np.diff(np.concatenate([[-entry_pending], positions])),
        })

        # Split each run of copies at the firings inside it; each piece lies in one pane.
        starts, ends = chunk.ends - copies, chunk.ends
        before = np.searchsorted(positions, starts, side="right")
        inside = np.searchsorted(positions, ends, side="left") - before
        pieces = inside + 1
        owner = np.repeat(np.arange(len(pdf)), pieces)
        offset = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        cut = before[owner] + offset
        lo = np.where(offset == 0, starts[owner], positions[np.maximum(cut - 1, 0)] if len(positions) else 0)
        hi = np.where(offset == inside[owner], ends[owner],
                      positions[np.minimum(cut, max(len(positions) - 1, 0))] if len(positions) else 0)
        panes = pd.DataFrame({
            "fire_no": base + cut + 1,
            "app_id": pdf["app_id"].to_numpy(object)[owner],
            "event_type": pdf["event_type"].to_numpy(object)[owner],
            "n": hi - lo,
        }).groupby(["fire_no", "app_id", "event_type"], dropna=False, sort=False)["n"].sum().reset_index()
        panes["record"], panes["store"] = PANE, store
        out = pd.concat([firings, panes], ignore_index=True)
        out["store_fires"] = store_fires
        for col in ("seq", "pane_rows", "n"):
            out[col] = out[col].astype("Int64")
        for col in ("reason", "app_id", "event_type"):
            text = out[col].astype(object)
            out[col] = text.where(text.notna(), None)
        return out[["record", "store", "fire_no", "seq", "reason", "pane_rows",
                    "app_id", "event_type", "n", "store_fires"]]
    return walk


def trigger_scan(events: DataFrame, install_threshold: int = INSTALL_THRESHOLD,
                 uninstall_threshold: int = UNINSTALL_THRESHOLD,
                 chunk_span: int | None = None, counters: DataFrame | None = None) -> DataFrame:
    """Firings and per-pane counts of every store, as records of :data:`SCAN_SCHEMA`.

    ``record`` is 'firing' (store, fire_no, seq, reason, pane_rows) or 'pane'
    (store, fire_no = pane number, app_id, event_type, n: a partial count of one
    chunk); ``store_fires`` is the store's number of firings, so pane numbers
    above it mark rows that no firing has reported yet.

    ``events`` may be the next part of a longer log: ``counters`` then has store and
    :data:`COUNTER_COLUMNS` as :func:`counters_after` gave them for the part before.
    """
    ti, tu = install_threshold, uninstall_threshold
    runs = trigger_runs(events, chunk_span)
    columns = ["store", "chunk", "seq", "app_id", "event_type", "kind", "copies",
               "entry_installs", "entry_uninstalls", "entry_pending", "fire_base", "store_fires"]
    summaries = (runs.select("store", "chunk", "seq", "kind", "copies")
                 .groupBy("store", "chunk").applyInPandas(_summarize(ti, tu), SUMMARY_SCHEMA))
    if counters is None:
        summaries = summaries.withColumns({c: F.lit(0) for c in COUNTER_COLUMNS})
    else:
        summaries = summaries.join(counters, "store", "left").fillna(0, COUNTER_COLUMNS)
    entries = (summaries.repartition("store").sortWithinPartitions("store", "chunk")
               .mapInPandas(_fold(ti, tu), ENTRY_SCHEMA))
    prepared = runs.join(entries, ["store", "chunk"]).select(*columns)
    walked = prepared.groupBy("store", "chunk").applyInPandas(_walk(ti, tu), SCAN_SCHEMA)
    return cut_lineage(walked)


def counters_after(scan: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Where each store's log stands after a scanned part, given where it stood ``before``."""
    pending = F.col("fire_no") > F.col("store_fires")

    def rows_of(condition):
        return F.sum(F.when(pending & condition, F.col("n")).otherwise(0)).cast("bigint")

    part = (scan.filter(F.col("record") == PANE).groupBy("store")
            .agg(rows_of(F.col("event_type").eqNullSafe(INSTALL)).alias("open_installs"),
                 rows_of(F.col("event_type").eqNullSafe(UNINSTALL)).alias("open_uninstalls"),
                 rows_of(F.lit(True)).alias("open_rows"), F.max("store_fires").alias("fires")))
    if before is None:
        return part
    # A store's counts add up until it fires; stores without new events stay as they were.
    newest = F.max("fires").over(Window.partitionBy("store"))
    return (part.unionByName(before).withColumn("newest", newest).filter(F.col("fires") == F.col("newest"))
            .groupBy("store").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS[:3]], F.max("fires").alias("fires")))
