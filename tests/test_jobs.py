import os

from frames import assert_matches_sql, canon_rows, spark_rows
from tallyfold.plans import comments, jobs, store, usage


def _counts(df):
    return {r.output: r.row_count for r in df.collect()}


def test_comments_job_counts_equal_queries(spark, sf001, scratch):
    got = _counts(jobs.comments_job(spark, os.path.join(sf001, "forum_comments.parquet"), scratch))
    assert got == {
        "acronym_daily_counts": comments.acronym_daily_counts(spark, sf001).count(),
        "hardware_activity_by_day_part": comments.hardware_activity_by_day_part(spark, sf001).count(),
        "comment_rejects": comments.comment_rejects(spark, sf001).count(),
    }
    written = spark.read.parquet(os.path.join(scratch, "acronym_daily_counts"))
    assert spark_rows(written) == spark_rows(comments.acronym_daily_counts(spark, sf001))


def test_comments_job_reads_csv(spark, scratch):
    # Made-up export rows in the headerless comment CSV layout.
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1,1689379200000,ann,Hardware,IMO,1\n2,,"smith, j",Hardware,LOL,2\n3,1689440400000,bob,Software,IMO,3\n')
    got = _counts(jobs.comments_job(spark, path, os.path.join(scratch, "out"), input_format="csv"))
    assert got == {"acronym_daily_counts": 1, "hardware_activity_by_day_part": 1, "comment_rejects": 1}


def test_usage_job_counts_equal_queries(spark, sf001, scratch):
    got = _counts(jobs.usage_job(spark, os.path.join(sf001, "app_usage_log.parquet"), scratch))
    assert got == {
        "app_hourly_sessions": usage.app_hourly_sessions(spark, sf001).count(),
        "app_usage_totals": usage.app_usage_totals(spark, sf001).count(),
        "usage_duration_band": usage.usage_duration_band(spark, sf001).count(),
        "usage_rejects": usage.usage_rejects(spark, sf001).count(),
    }


def test_app_store_job_counts_equal_queries(spark, sf001, scratch):
    got = _counts(jobs.app_store_job(spark, os.path.join(sf001, "store_events.parquet"), scratch))
    assert got == {
        "store_trigger_firings": store.store_trigger_firings(spark, sf001).count(),
        "store_top3_by_type": store.store_top3_by_type(spark, sf001).count(),
        "store_errors_10s": store.store_errors_10s(spark, sf001).count(),
        "store_top3_report_lines": store.store_top3_report_lines(spark, sf001).count(),
        "store_error_report_lines": store.store_error_report_lines(spark, sf001).count(),
    }
    text = spark.read.text(os.path.join(scratch, "store_top3_report_lines"), lineSep="\n")
    assert spark_rows(text) == text_lines(store.store_top3_report_lines(spark, sf001).collect())


def text_lines(lines):
    """The lines of text that report lines take, as some hold newlines themselves."""
    return canon_rows((piece,) for r in lines for piece in r.line.split("\n"))


def test_report_sink_round_trip_and_rerun(spark, sf0001, scratch):
    usage_path = os.path.join(sf0001, "app_usage_log.parquet")
    events_path = os.path.join(sf0001, "store_events.parquet")
    first = spark_rows(jobs.write_report_lines(spark, usage_path, events_path, scratch))
    second = spark_rows(jobs.write_report_lines(spark, usage_path, events_path, scratch))
    assert first == second
    expected = (
        [("app_hourly", r.line) for r in usage.app_hourly_report_lines(spark, sf0001).collect()]
        + [("store_errors", r.line) for r in store.store_error_report_lines(spark, sf0001).collect()]
        + [("store_top3", r.line) for r in store.store_top3_report_lines(spark, sf0001).collect()])
    assert first == canon_rows(expected)
    for kind in ("app_hourly", "store_errors", "store_top3"):
        text = spark.read.text(os.path.join(scratch, kind), lineSep="\n")
        assert spark_rows(text) == canon_rows((piece,) for found, line in expected if found == kind for piece in line.split("\n"))


def test_ingest_writes_each_seq_once(spark, odd, scratch):
    path = os.path.join(odd, "store_events.parquet")
    jobs.ingest_store_events(spark, path, scratch)
    got = _counts(jobs.ingest_store_events(spark, path, scratch))
    distinct = spark.read.parquet(path).select("seq").distinct().count()
    assert got["events"] + got["quarantine"] == distinct


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    from tallyfold import cli
    cli.main(["usage-job", os.path.join(sf0001, "app_usage_log.parquet"), scratch])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["app_usage_totals"] == str(usage.app_usage_totals(spark, sf0001).count())


def test_usage_job_reads_csv_exports(spark, scratch):
    # Made-up export lines in the headerless usage CSV layout, one bad date.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "phone.csv"), "w", encoding="utf-8") as fh:
        fh.write('Mail,17/05/2019,10:10:00,00:29:59,1\n"Maps, offline",2019-05-17,11:00:00,01:00:00,2\n'
                 'Screen on,bad,bad,bad,3\nMail,31/02/2019,10:00:00,00:10:00,4\n')
    got = _counts(jobs.usage_job(spark, folder, os.path.join(scratch, "out"), input_format="csv"))
    assert got == {"app_hourly_sessions": 2, "app_usage_totals": 2, "usage_duration_band": 1, "usage_rejects": 1}
    rejects = spark.read.parquet(os.path.join(scratch, "out", "usage_rejects")).first()
    assert rejects.seq == 4 and rejects.reason == "bad_date"


def test_comment_csv_reads_empty_text_as_empty(spark, scratch):
    # Made-up export line with empty user, topic and acronym fields and no time.
    from tallyfold.sources.csv_files import read_comment_csv
    path = os.path.join(scratch, "c.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("7,,,,,3\n")
    row = read_comment_csv(spark, path).first()
    assert (row.comment_id, row.time_ms, row.user_name, row.topic, row.acronym, row.seq) == ("7", None, "", "", "", 3)


def test_ingest_tables_hold_every_event(spark, odd):
    assert_matches_sql(jobs.store_events_ingest(spark, odd), odd, store.STORE_EVENTS_INGEST_SQL)
