import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import assert_matches_sql, canon_rows, spark_rows
from tallyfold.operators import leaderboard as boards
from tallyfold.operators import store as ops
from tallyfold.operators.trigger import trigger_scan
from tallyfold.plans import store as plans

ORACLE_QUERIES = [
    ("events_without_page_views", plans.EVENTS_WITHOUT_PAGE_VIEWS_SQL),
    ("store_event_routes", plans.STORE_EVENT_ROUTES_SQL),
    ("store_daily_event_counts", plans.STORE_DAILY_EVENT_COUNTS_SQL),
    ("store_event_repeats", plans.STORE_EVENT_REPEATS_SQL),
    ("store_errors_10s", plans.STORE_ERRORS_10S_SQL),
    ("store_errors_by_event_time", plans.STORE_ERRORS_BY_EVENT_TIME_SQL),
    ("store_error_report_lines", plans.STORE_ERROR_REPORT_LINES_SQL),
    ("store_alltime_top3_by_type", plans.STORE_ALLTIME_TOP3_BY_TYPE_SQL),
    ("store_events_ingest", plans.STORE_EVENTS_INGEST_SQL),
    ("store_hourly_event_mix", plans.STORE_HOURLY_EVENT_MIX_SQL),
    ("store_arrival_lag", plans.STORE_ARRIVAL_LAG_SQL),
    ("store_app_churn", plans.STORE_APP_CHURN_SQL),
    ("store_events_once", plans.STORE_EVENTS_ONCE_SQL),
    ("store_trigger_firings", plans.STORE_TRIGGER_FIRINGS_SQL),
    ("store_pane_counts", plans.STORE_PANE_COUNTS_SQL),
    ("store_pending_pane", plans.STORE_PENDING_PANE_SQL),
    ("store_cumulative_counts", plans.STORE_CUMULATIVE_COUNTS_SQL),
    ("store_count_history", plans.STORE_COUNT_HISTORY_SQL),
    ("store_top3_by_type", plans.STORE_TOP3_BY_TYPE_SQL),
    ("store_top3_mixed", plans.STORE_TOP3_MIXED_SQL),
    ("store_top3_report_lines", plans.STORE_TOP3_REPORT_LINES_SQL),
    ("store_top3_changes", plans.STORE_TOP3_CHANGES_SQL),
    ("store_leader_errors", plans.STORE_LEADER_ERRORS_SQL),
    ("store_install_funnel", plans.STORE_INSTALL_FUNNEL_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_QUERIES, ids=[q[0] for q in ORACLE_QUERIES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(getattr(plans, name)(spark, folder), folder, sql)


T0 = dt.datetime(2023, 7, 15, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """rows: (seq, store, app_id, event_type)."""
    return spark.createDataFrame(
        [(seq, "1", store, app, etype, T0 + dt.timedelta(seconds=seq), T0 + dt.timedelta(seconds=seq))
         for seq, store, app, etype in rows],
        "seq bigint, id string, store string, app_id string, event_type string, "
        "event_time timestamp, arrival_ts timestamp")


TRIGGER_FIXTURE = [
    (1, "S", "A", "install"), (2, "S", "A", "install"), (3, "T", "A", "uninstall"),
    (4, "S", "B", "uninstall"), (5, "S", "B", "install"), (6, "S", "B", "uninstall"),
    (7, "S", "C", "install"), (8, "S", "C", "uninstall"), (9, "T", "B", "install"),
    (10, "S", "D", "install"), (11, "S", "D", "install"),
]


@pytest.mark.parametrize("chunk_span,block_firings", [(1, 1), (3, 2), (1000, 1024)])
def test_trigger_fixture(spark, chunk_span, block_firings):
    scan = trigger_scan(_events(spark, TRIGGER_FIXTURE), 3, 2, chunk_span=chunk_span)
    firings = spark_rows(boards.store_trigger_firings(scan))
    assert firings == canon_rows([("S", 1, 5, "install", 4), ("S", 2, 8, "uninstall", 3)])
    by_type = spark_rows(boards.store_top3_by_type(scan, block_firings=block_firings))
    assert by_type == canon_rows([
        ("S", 1, "install", 1, "A", 2), ("S", 1, "install", 2, "B", 1), ("S", 1, "uninstall", 1, "B", 1),
        ("S", 2, "install", 1, "A", 2), ("S", 2, "install", 2, "B", 1), ("S", 2, "install", 3, "C", 1),
        ("S", 2, "uninstall", 1, "B", 2), ("S", 2, "uninstall", 2, "C", 1)])
    mixed = spark_rows(boards.store_top3_mixed(scan, block_firings=block_firings))
    assert mixed == canon_rows([
        ("S", 1, 1, "A", "install", 2), ("S", 1, 2, "B", "install", 1), ("S", 1, 3, "B", "uninstall", 1),
        ("S", 2, 1, "A", "install", 2), ("S", 2, 2, "B", "uninstall", 2), ("S", 2, 3, "B", "install", 1)])
    lines = spark_rows(boards.store_top3_report_lines(boards.store_top3_mixed(scan)))
    assert lines[0] == ("S", 1, "S \nList((Ainstall,2), (Binstall,1), (Buninstall,1))")
    pending = spark_rows(boards.store_pending_pane(scan))
    assert pending == canon_rows([("S", 2, 2, 2, 0), ("T", 0, 2, 1, 1)])


def brute_force(rows, ti, tu):
    """Plain per-row walk of the trigger: firings and pane counts."""
    firings, panes = [], {}
    by_store = {}
    for seq, store, app, etype in sorted(rows, key=lambda r: r[0]):
        by_store.setdefault(store, []).append((seq, app, etype))
    for store, events in by_store.items():
        counters, fire_no, since = {}, 0, 0
        current = {}
        for seq, app, etype in events:
            counters[etype] = counters.get(etype, 0) + 1
            since += 1
            current[(app, etype)] = current.get((app, etype), 0) + 1
            if (etype == "install" and counters[etype] == ti) or (etype == "uninstall" and counters[etype] == tu):
                fire_no += 1
                firings.append((store, fire_no, seq, etype, since))
                for (a, e), n in current.items():
                    panes[(store, fire_no, a, e)] = n
                counters, since, current = {}, 0, {}
    return firings, [(*k, v) for k, v in panes.items()]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trigger_matches_plain_loop(spark, seed):
    rng = random.Random(seed)
    rows = []
    seq = 0
    for _ in range(rng.randint(150, 400)):
        seq += rng.choice([1, 1, 1, 2, 5])
        row = (seq, rng.choice(["S", "S", "S", "T", "U"]), rng.choice(["a", "b", None, "c"]),
               rng.choice(["install", "install", "uninstall", "update", None, "page_view", "error"]))
        copies = 1 if rng.random() < 0.9 else rng.randint(2, 9)
        rows.extend([row] * copies)
    ti, tu = rng.choice([(3, 2), (5, 3), (7, 4)])
    main = [r for r in rows if r[3] not in ("page_view", "error")]
    want_firings, want_panes = brute_force(main, ti, tu)
    events = _events(spark, rows)
    for chunk_span in (rng.randint(1, 10), rng.randint(20, 80)):
        scan = trigger_scan(events, ti, tu, chunk_span=chunk_span)
        assert spark_rows(boards.store_trigger_firings(scan)) == canon_rows(want_firings)
        assert spark_rows(boards.store_pane_counts(scan)) == canon_rows(want_panes)


def test_heavy_copies_hold_many_firings(spark):
    # Made-up rows: one log position stored 25 times fires several times inside its run.
    rows = [(1, "S", "a", "uninstall")] + [(2, "S", "b", "install")] * 25 + [(3, "S", "c", "uninstall")]
    want_firings, want_panes = brute_force(rows, 4, 2)
    scan = trigger_scan(_events(spark, rows), 4, 2, chunk_span=2)
    assert spark_rows(boards.store_trigger_firings(scan)) == canon_rows(want_firings)
    assert spark_rows(boards.store_pane_counts(scan)) == canon_rows(want_panes)


def test_routes_keep_every_row(spark, sf001):
    events = plans.store_events(spark, sf001)
    routes = ops.store_event_routes(events)
    kept = ops.events_without_page_views(events)
    assert routes.count() == kept.count()
    assert routes.filter("route = 'main'").count() == ops.main_events(events).count()


def test_approx_top_apps_bounds(spark, sf001):
    import duckdb
    got = {}
    for r in plans.approx_store_top_apps(spark, sf001).collect():
        got.setdefault((r.store, r.event_type), {})[r.app_id] = r.n_est
    counts = duckdb.sql(f"""
        SELECT store, event_type, app_id, count(*) AS n
        FROM read_parquet('{sf001}/store_events.parquet')
        WHERE event_type IN ('install', 'uninstall') GROUP BY ALL""").fetchall()
    exact = {}
    for store_name, etype, app, n in counts:
        exact.setdefault((store_name, etype), {})[app] = n
    assert got.keys() == exact.keys()
    for group, apps in exact.items():
        total = sum(apps.values())
        c10 = sorted(apps.values(), reverse=True)[min(9, len(apps) - 1)]
        reported = got[group]
        assert len(reported) <= 10
        for app, n_est in reported.items():
            assert apps[app] <= n_est <= apps[app] + 0.001 * total
        for app, c in apps.items():
            if c > c10 + 0.002 * total:
                assert app in reported
            if c < c10 - 0.002 * total:
                assert app not in reported


def brute_top3(panes, by_type):
    """Rank all-time counts at every firing by a plain loop over pane counts."""
    out = []
    stores = {p[0] for p in panes}
    for s in stores:
        last = max(p[1] for p in panes if p[0] == s)
        totals = {}
        for f in range(1, last + 1):
            for p in panes:
                if p[0] == s and p[1] == f:
                    totals[(p[2], p[3])] = totals.get((p[2], p[3]), 0) + p[4]
            groups = ["install", "uninstall"] if by_type else [None]
            for g in groups:
                items = [(a, t, n) for (a, t), n in totals.items() if g is None or t == g]
                items.sort(key=lambda x: (-x[2], x[0] is not None, x[0] or "", x[1] is not None, x[1] or ""))
                for place, (a, t, n) in enumerate(items[:3], start=1):
                    out.append((s, f, t, place, a, n) if by_type else (s, f, place, a, t, n))
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_top3_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["S", "T"]), rng.choice(["a", "b", "c", "d", None]),
             rng.choice(["install", "install", "uninstall", "update"])) for i in range(1, 300)]
    _, panes = brute_force(rows, 4, 3)
    scan = trigger_scan(_events(spark, rows), 4, 3, chunk_span=rng.randint(5, 40))
    for block_firings in (1, 3, 1024):
        assert spark_rows(boards.store_top3_by_type(scan, block_firings=block_firings)) == \
            canon_rows(brute_top3(panes, True))
        assert spark_rows(boards.store_top3_mixed(scan, block_firings=block_firings)) == \
            canon_rows(brute_top3(panes, False))


def test_mixed_top3_when_other_types_crowd_a_pane(spark):
    # Made-up log: leader L gains one install in a pane where three 'update' items overtake it.
    rows, seq = [], 0

    def add(app, etype, times):
        nonlocal seq
        for _ in range(times):
            seq += 1
            rows.append((seq, "S", app, etype))

    add("L", "install", 5)
    add("x", "install", 1)          # 6th install fires (threshold 6)
    for app in ("u1", "u2", "u3", "u4"):
        add(app, "update", 10 if app != "u4" else 2)
    add("L", "install", 1)
    add("y", "install", 5)          # fires again
    add("z", "install", 6)          # fires again, nothing else changes
    _, panes = brute_force(rows, 6, 50)
    scan = trigger_scan(_events(spark, rows), 6, 50, chunk_span=7)
    for block_firings in (1, 2, 1024):
        assert spark_rows(boards.store_top3_mixed(scan, block_firings=block_firings)) == \
            canon_rows(brute_top3(panes, False))


def test_repeated_events_count_once(spark):
    # Made-up log: position 1 stored twice, its event sent again at 3; position 2 is another app's install.
    at = dt.datetime(2023, 8, 1, 12)
    row = lambda seq, app: (seq, "e1", "RuStore", app, "install", at, at + dt.timedelta(seconds=seq))
    events = spark.createDataFrame([row(1, "a"), row(1, "a"), row(3, "a"), row(2, None)],
                                   "seq long, id string, store string, app_id string, event_type string, "
                                   "event_time timestamp, arrival_ts timestamp")
    assert sorted((r.seq, r.app_id, r.deliveries) for r in ops.events_once(events).collect()) == [(1, "a", 2), (2, None, 1)]
    assert {(r.app_id, r.installs, r.installed_base) for r in ops.store_app_churn(events).collect()} == {("a", 1, 1), (None, 1, 1)}


def test_changes_and_leader_errors_by_hand(spark):
    # Made-up log: firings at 5 and 8 (3 installs or 2 uninstalls), errors before, between and after them.
    events = _events(spark, TRIGGER_FIXTURE + [
        (0, "S", "A", "error"), (12, "S", "A", "error"), (12, "S", "A", "error"), (13, "S", None, "error")])
    scan = trigger_scan(events, 3, 2)
    assert spark_rows(boards.store_top3_changes(scan)) == canon_rows([
        ("S", 1, "install", "A", None, 1), ("S", 1, "install", "B", None, 2), ("S", 1, "uninstall", "B", None, 1),
        ("S", 2, "install", "C", None, 3), ("S", 2, "uninstall", "C", None, 2)])
    assert spark_rows(boards.store_leader_errors(events, scan, block_span=3)) == canon_rows([
        ("S", 1, 1, "A", 0, 0), ("S", 1, 2, "B", 0, 0),
        ("S", 2, 1, "A", 2, 3), ("S", 2, 2, "B", 0, 3), ("S", 2, 3, "C", 0, 3)])


def test_funnel_steps_must_follow_each_other(spark):
    # Made-up devices: d1 goes all the way, d2 removed before it installed, d3 installed before it looked.
    rows = [("d1", "page_view", 1), ("d1", "install", 1), ("d1", "uninstall", 4), ("d1", "uninstall", 4),
            ("d2", "page_view", 1), ("d2", "uninstall", 2), ("d2", "install", 3),
            ("d3", "install", 1), ("d3", "page_view", 2), ("d3", "uninstall", 3), (None, "page_view", 1)]
    events = spark.createDataFrame([(d, "S", None, t, T0 + dt.timedelta(seconds=s)) for d, t, s in rows],
                                   "device_id string, store string, app_id string, event_type string, event_time timestamp")
    assert spark_rows(ops.store_install_funnel(events)) == [("S", None, 3, 2, 1)]


@pytest.mark.parametrize("block_span", [None, 4_000_000])
def test_counts_as_of_any_time(spark, block_span):
    events = _events(spark, TRIGGER_FIXTURE)
    history = boards.store_count_history(events, trigger_scan(events, 3, 2))
    at = [None, *[T0 + dt.timedelta(seconds=s) for s in (0, 5, 7, 8, 99)]]  # S fires at 5 and 8
    asked = [("S", "B", "uninstall", t) for t in at] + [("S", None, "install", at[-1]), ("S", "A", "install", at[2])] * 2
    found = boards.counts_as_of(history, spark.createDataFrame(asked, "store string, app_id string, event_type string, at timestamp"),
                                block_span)
    expected = [(*row, n) for row, n in zip(asked, [None, 0, 1, 1, 2, 2, 0, 2, 0, 2], strict=True)]
    assert spark_rows(found.withColumn("at", F.unix_seconds("at"))) == canon_rows(
        [(*row[:3], row[3] and int(row[3].timestamp()), row[4]) for row in expected])


def test_cumulative_counts_take_little_space_in_files(spark, scratch):
    # Every install fires, so each of 100 apps is listed at each of 6,000 firings.
    events = _events(spark, [(seq, "S", f"app{seq * 7919 % 6007 % 100}", "install") for seq in range(6000)])
    counts = boards.store_cumulative_counts(trigger_scan(events, 1, 1))
    counts.write.parquet(f"{scratch}/counts")
    rows = spark.read.parquet(f"{scratch}/counts").count()
    assert rows > 590_000
    assert sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet")) < rows / 2
