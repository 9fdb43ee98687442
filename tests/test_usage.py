import math

import pytest

from frames import assert_matches_sql, canon_rows, spark_rows
from tallyfold.operators import usage as ops
from tallyfold.plans import usage as plans

ORACLE_QUERIES = [
    ("usage_without_screen", plans.USAGE_WITHOUT_SCREEN_SQL),
    ("usage_normalized", plans.USAGE_NORMALIZED_SQL),
    ("usage_rejects", plans.USAGE_REJECTS_SQL),
    ("usage_duration_band", plans.USAGE_DURATION_BAND_SQL),
    ("app_usage_totals", plans.APP_USAGE_TOTALS_SQL),
    ("app_usage_running_totals", plans.APP_USAGE_RUNNING_TOTALS_SQL),
    ("app_hourly_sessions", plans.APP_HOURLY_SESSIONS_SQL),
    ("app_hourly_report_lines", plans.APP_HOURLY_REPORT_LINES_SQL),
    ("app_daily_usage", plans.APP_DAILY_USAGE_SQL),
    ("usage_late_rows", plans.USAGE_LATE_ROWS_SQL),
    ("app_usage_by_day_part", plans.APP_USAGE_BY_DAY_PART_SQL),
    ("app_session_gaps", plans.APP_SESSION_GAPS_SQL),
    ("phone_daily_screen_time", plans.PHONE_DAILY_SCREEN_TIME_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_QUERIES, ids=[q[0] for q in ORACLE_QUERIES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(getattr(plans, name)(spark, folder), folder, sql)


def _log(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "f.csv", *r) for i, r in enumerate(rows)],
        "seq bigint, source_file string, app_name string, usage_date string, start_time string, duration string")


FIXTURE = [
    ("Mail", "17/05/2019", "10:10:00", "00:29:59"),
    ("Mail", "2019-05-17", "10:59:59", "00:30:00"),
    ("Screen on", "17/05/2019", "10:20:00", "00:45:00"),
    ("Maps", "17.05.2019", "11:00:00", "01:00:00"),
    ("Mail", "2019/05/17", "11:00:01", "01:00:01"),
    ("Lock Screen", "bad", "bad", "bad"),
    ("screen saver", "05/06/2019", "09:05:00", "0:90:00"),
]


def test_fixture_cleaning_and_totals(spark):
    log = _log(spark, FIXTURE)
    clean = ops.usage_normalized(log)
    assert [r.seconds for r in sorted(clean.collect())] == [1799, 1800, 3600, 3601, 5400]
    assert sorted(r.seq for r in ops.usage_duration_band(log).collect()) == [2, 4]
    assert ops.usage_rejects(log).count() == 0
    totals = {r.app_name: r.total_seconds for r in ops.app_usage_totals(clean).collect()}
    assert totals == {"Mail": 7200, "Maps": 3600, "screen saver": 5400}
    running = sorted((r.seq, r.running_seconds) for r in
                     ops.app_usage_running_totals(clean, block_span=2).collect() if r.app_name == "Mail")
    assert [r[1] for r in running] == [1799, 3599, 7200]
    hourly = spark_rows(ops.app_hourly_sessions(clean).select("app_name", "window_start", "sessions"))
    assert hourly == canon_rows([("Mail", "2019-05-17 10:00:00", 2), ("Mail", "2019-05-17 11:00:00", 1),
                                 ("Maps", "2019-05-17 11:00:00", 1), ("screen saver", "2019-06-05 09:00:00", 1)])


def test_bad_and_odd_text(spark):
    rows = [
        ("A", "7/5/2019", "10:00:00", "00:01:00"),
        ("A", "05/17/2019", "10:00:00", "00:01:00"),
        ("A", "17/05/19", "10:00:00", "00:01:00"),
        ("A", "31/02/2019", "10:00:00", "00:01:00"),
        ("A", "", "10:00:00", "00:01:00"),
        ("A", "17/05/2019", "9:05:00", "00:01:00"),
        ("A", "17/05/2019", "09:05", "00:01:00"),
        ("A", "17/05/2019", "24:00:00", "00:01:00"),
        ("A", "17/05/2019", "23:59:60", "00:01:00"),
        ("A", "17/05/2019", "10:00:00", "30:00"),
        ("A", "17/05/2019", "10:00:00", "aa:00:00"),
        ("A", "17/05/2019", "10:00:00", "00: 1:00"),
        ("A", "17/05/2019", "09:05:00.250", "100:00:00"),
        ("A", "17/05/2019", "10:00:00", "00:10:05:99"),
        ("A", "17/05/2019", "10:00:00", "00:-1:00"),
        (None, "17/05/2019", "10:00:00", ""),
    ]
    log = _log(spark, rows)
    reasons = {r.seq: r.reason for r in ops.usage_rejects(log).collect()}
    assert reasons == {1: "bad_date", 2: "bad_date", 3: "bad_date", 4: "bad_date", 5: "bad_date",
                       6: "bad_time", 7: "bad_time", 8: "bad_time", 9: "bad_time",
                       10: "bad_duration", 11: "bad_duration", 12: "bad_duration", 16: "bad_duration"}
    clean = {r.seq: (r.ts.isoformat(), r.seconds) for r in ops.usage_normalized(log).collect()}
    assert clean == {13: ("2019-05-17T09:05:00.250000", 360000), 14: ("2019-05-17T10:00:00", 605),
                     15: ("2019-05-17T10:00:00", -60)}
    blank = ops.usage_rejects(log).filter("seq = 16").first()
    assert blank.app_name == ""


def test_quantiles_within_rank_error(spark, sf001):
    clean = ops.usage_normalized(plans.app_usage_log(spark, sf001))
    approx = {r.app_name: r for r in plans.approx_usage_duration_quantiles(spark, sf001).collect()}
    values: dict[str, list[int]] = {}
    for r in clean.select("app_name", "seconds").collect():
        values.setdefault(r.app_name, []).append(r.seconds)
    assert approx.keys() == values.keys()
    for app, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[app]
        assert row.sessions == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_fail_mode_raises_on_bad_rows_only(spark):
    good = _log(spark, FIXTURE)
    assert ops.usage_normalized(good, on_error="fail").count() == 5
    bad = _log(spark, FIXTURE + [("Mail", "31/02/2019", "10:00:00", "00:01:00")])
    with pytest.raises(Exception, match="unparseable usage row"):
        ops.usage_normalized(bad, on_error="fail").collect()


def test_gaps_and_screen_time_by_hand(spark):
    # Made-up sessions: the second lies within the first, the fourth repeats the third and passes midnight.
    log = _log(spark, [("Mail", "2019-05-17", "10:00:00", "01:00:00"), ("Mail", "2019-05-17", "10:10:00", "00:10:00"),
                       ("Mail", "2019-05-17", "23:59:00", "00:03:00"), ("Mail", "2019-05-17", "23:59:00", "00:03:00"),
                       ("Maps", "2019-05-17", "10:30:00", "01:00:00"), ("Maps", "2019-05-17", "12:00:00", "00:-1:00")])
    clean = ops.clean_usage(ops.parse_usage(log))
    wait = 12 * 3600 + 59 * 60
    assert spark_rows(ops.app_session_gaps(clean)) == canon_rows([
        ("f.csv", "Mail", 2, wait / 2, 0, wait, wait, wait), ("f.csv", "Maps", 1, 1800, 1800, 1800, 1800, 1800)])
    assert spark_rows(ops.phone_daily_screen_time(clean)) == canon_rows([
        ("f.csv", "2019-05-17", 5460), ("f.csv", "2019-05-18", 120)])


def test_watermark_of_a_short_log_keeps_cores_busy(spark, monkeypatch):
    spans, running_agg = [], ops.running_agg

    def noted(*args, block_span, **kwargs):
        spans.append(block_span)
        return running_agg(*args, block_span=block_span, **kwargs)

    monkeypatch.setattr(ops, "running_agg", noted)
    log = spark.range(400_000).selectExpr("id AS seq", "timestamp_seconds(id) AS ts")
    assert ops.with_watermark_flags(log).filter("late").count() == 0
    assert spans[0] is not None and spans[0] <= 110_000
