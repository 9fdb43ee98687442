import contextlib
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import canon_rows, spark_rows
from tallyfold.operators import leaderboard as boards
from tallyfold.operators import scans
from tallyfold.operators import usage as usage_ops
from tallyfold.operators.trigger import trigger_scan
from tallyfold.plans import comments, csv, store, usage
from test_store import _events, brute_force

EVENT = st.tuples(st.sampled_from(["S", "T"]), st.sampled_from(["a", "b", None]),
                  st.sampled_from(["install", "uninstall", "update", None, "error"]),
                  st.integers(min_value=1, max_value=4))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=60), chunk_span=st.integers(min_value=1, max_value=30),
       thresholds=st.sampled_from([(2, 1), (3, 2), (4, 3)]))
def test_trigger_matches_loop_whatever_the_chunks(spark, events, chunk_span, thresholds):
    rows = []
    for seq, (store_name, app, etype, copies) in enumerate(events, start=1):
        rows.extend([(seq, store_name, app, etype)] * copies)
    main = [r for r in rows if r[3] != "error"]
    want_firings, want_panes = brute_force(main, *thresholds)
    scan = trigger_scan(_events(spark, rows), *thresholds, chunk_span=chunk_span)
    assert spark_rows(boards.store_trigger_firings(scan)) == canon_rows(want_firings)
    assert spark_rows(boards.store_pane_counts(scan)) == canon_rows(want_panes)


def test_last_running_total_equals_total(spark, sf001):
    clean = usage_ops.usage_normalized(usage.app_usage_log(spark, sf001))
    running = usage_ops.app_usage_running_totals(clean, block_span=7)
    last = (running.groupBy("app_name").agg(F.max_by("running_seconds", "seq").alias("total_seconds")))
    totals = usage_ops.app_usage_totals(clean).select("app_name", "total_seconds")
    assert spark_rows(last) == spark_rows(totals)


def test_far_off_positions_do_not_join_the_others_in_one_block(spark):
    near = spark.range(40_000).selectExpr("id seq", "1 n", "cast(id % 3 as string) k")
    log = near.union(spark.createDataFrame([(10**15, 1, "0")], "seq bigint, n int, k string"))
    span = scans.span_for_rows(log, "seq", 5_000)
    assert 6 <= near.selectExpr(f"seq div {span}").distinct().count() <= 12
    total = scans.running_agg(log, ["k"], "seq", "n", "total", block_span=span)
    assert total.filter("total <> if(seq < 1000000, seq div 3 + 1, 13335)").count() == 0


PLAIN_QUERIES = [
    comments.acronym_daily_counts, comments.acronym_running_counts, comments.hardware_peak_day_part,
    usage.usage_normalized, usage.app_usage_running_totals, usage.usage_late_rows,
    usage.approx_usage_duration_quantiles, store.store_errors_10s, store.store_alltime_top3_by_type,
    store.approx_store_top_apps, csv.scan_comments_csv,
]


@pytest.mark.parametrize("query", PLAIN_QUERIES, ids=[q.__name__ for q in PLAIN_QUERIES])
def test_plans_stay_in_the_jvm(spark, sf0001, query):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        query(spark, sf0001).explain()
    plan = text.getvalue()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


PARTITION_SENSITIVE = [comments.acronym_running_counts, usage.usage_late_rows, store.store_trigger_firings,
                       store.store_top3_mixed, store.store_pending_pane]


@pytest.mark.parametrize("query", PARTITION_SENSITIVE, ids=[q.__name__ for q in PARTITION_SENSITIVE])
def test_results_do_not_depend_on_partitioning(spark, odd, query):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(spark_rows(query(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] and results[0]
