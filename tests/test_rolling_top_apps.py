"""Weekly top apps from daily summaries, against exact counts."""

import datetime as dt
import random
from collections import Counter

import pytest
from frames import duckdb_rows

from tallyfold.operators import app_summaries as ops
from tallyfold.plans import rolling_top_apps as plans

DAY = dt.datetime(2023, 7, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "store string, app_id string, event_type string, event_time timestamp"


def check(found, rows, share):
    """``rows``: (store, event_type, day, app_id, n) exact daily counts; estimates may be ``share`` of all rows too high."""
    reported = {}
    for r in found:
        reported.setdefault((r.store, r.event_type, r.day), {})[r.app_id] = r.n_est
    assert sum(map(len, reported.values())) == len(found)
    days = {row[:3] for row in rows}
    for store, kind, day in days:
        exact = Counter()
        for s, k, d, app, n in rows:
            if (s, k) == (store, kind) and 0 <= (day - d).days < 7:
                exact[app] += n
        total = sum(exact.values())
        tenth = sorted(exact.values(), reverse=True)[9] if len(exact) > 9 else 0
        top = reported.get((store, kind, day), {})
        assert len(top) <= 10
        assert all(exact[app] <= n <= exact[app] + share * total and exact[app] >= max(1, tenth - 2 * share * total)
                   for app, n in top.items())
        assert all(app in top for app, n in exact.items() if n > tenth + 2 * share * total)
    assert set(reported) <= days


def invented(n, seed):
    """Made-up events: a few frequent apps, null among them, and many rare ones; a gap of days."""
    rng = random.Random(seed)
    return [("S" if rng.random() < 0.8 else "T", None if rng.random() < 0.05 else f"a{int(rng.paretovariate(0.6)) % 900}",
             rng.choice(["install", "install", "uninstall", "Install", "error", None]),
             DAY + dt.timedelta(days=rng.choice([0, 1, 2, 5, 13]))) for _ in range(n)]


def exact_counts(rows):
    return [(s, k, t.date(), a, n) for (s, a, k, t), n in Counter(rows).items() if k in ("install", "uninstall")]


def test_late_events_keep_the_error_bound(spark, scratch):
    size, rows = 40, []
    for load in range(4):
        more = invented(3000, load)
        for _ in range(1 + (load == 2)):  # a load that runs again adds nothing
            plans.add_events(spark.createDataFrame(more, SCHEMA), scratch + "/days", f"load {load}", size)
        rows += more
    summaries = spark.read.parquet(scratch + "/days")
    assert max(len(r.apps) for r in summaries.collect()) <= size
    exact = exact_counts(rows)
    assert summaries.count() == len({row[:3] for row in exact})
    check(ops.rolling_top_apps(summaries).collect(), exact, 1 / (size + 1))


def test_no_events(spark, scratch):
    plans.add_events(spark.createDataFrame([], SCHEMA), scratch + "/days")
    plans.add_events(spark.createDataFrame(invented(50, 1), SCHEMA), scratch + "/days")
    plans.add_events(spark.createDataFrame([], SCHEMA), scratch + "/days")
    check(ops.rolling_top_apps(spark.read.parquet(scratch + "/days")).collect(), exact_counts(invented(50, 1)), 0)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_whole_logs(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    _, rows = duckdb_rows(folder, """
        SELECT store, event_type, CAST(timezone('UTC', event_time) AS DATE) AS day, app_id, count(*) AS n
        FROM store_events WHERE event_type IN ('install', 'uninstall') GROUP BY ALL""")
    check(plans.store_rolling_top_apps_job(spark, folder).collect(),
          [(s, k, dt.date.fromisoformat(d), a, n) for s, k, d, a, n in rows], 0.001)
