import os

from pyspark.sql import functions as F

from frames import spark_rows
from tallyfold.operators import comments as comment_ops
from tallyfold.operators import leaderboard as boards
from tallyfold.operators import store as store_ops
from tallyfold.operators import usage as usage_ops
from tallyfold.operators.trigger import trigger_scan
from tallyfold.session import kept
from tallyfold.sources.tables import read_stream, read_table
from tallyfold.streaming import comments, ingest, store, usage
from tallyfold.streaming.sinks import read_keyed_table, upsert_keyed


def stage(spark, folder, table, source, parts, which):
    """Append seq ranges ``which`` (of ``parts``) of a table as files, in seq order."""
    rows = read_table(spark, folder, table)
    lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // parts + 1
    for i in which:
        (rows.filter(F.col("seq").between(lo + i * width, lo + (i + 1) * width - 1))
         .coalesce(1).write.mode("append").parquet(source))


def counts(df):
    return {r.output: r.row_count for r in df.collect()}


def test_comments_stream_across_restart(spark, odd, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    stage(spark, odd, "forum_comments", source, 4, [0, 1])
    comments.comments_stream_job(spark, source, sink, ckpt, max_files=1)
    stage(spark, odd, "forum_comments", source, 4, [2, 3])
    result = counts(comments.comments_stream_job(spark, source, sink, ckpt, max_files=1))
    batch = read_table(spark, odd, "forum_comments")
    assert spark_rows(comments.read_acronym_counts(spark, sink)) == spark_rows(comment_ops.acronym_daily_counts(batch))
    assert spark_rows(comments.read_day_part_counts(spark, sink)) == \
        spark_rows(comment_ops.hardware_activity_by_day_part(batch))
    assert result["comment_rejects"] == comment_ops.comment_rejects(batch).count()


def test_usage_stream_across_restart(spark, odd, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    stage(spark, odd, "app_usage_log", source, 5, [0, 1, 2])
    usage.usage_stream_job(spark, source, sink, ckpt, max_files=1)
    stage(spark, odd, "app_usage_log", source, 5, [3, 4])
    result = counts(usage.usage_stream_job(spark, source, sink, ckpt, max_files=2))
    log = read_table(spark, odd, "app_usage_log")
    clean = usage_ops.usage_normalized(log)
    assert spark_rows(usage.read_totals(spark, sink)) == spark_rows(usage_ops.app_usage_totals(clean))
    late = usage_ops.usage_late_rows(clean)
    assert spark_rows(usage.read_late_rows(spark, f"{sink}/hourly")) == spark_rows(late)
    on_time = clean.join(late.select("seq"), "seq", "left_anti")
    assert spark_rows(usage.read_hourly_sessions(spark, f"{sink}/hourly")) == \
        spark_rows(usage_ops.app_hourly_sessions(on_time))
    assert result["stream_usage_duration_band"] == usage_ops.usage_duration_band(log).count()
    assert result["usage_rejects"] == usage_ops.usage_rejects(log).count()


def test_store_stream_across_restart(spark, odd, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    stage(spark, odd, "store_events", source, 6, [0, 1, 2])
    store.app_store_stream_job(spark, source, sink, ckpt, max_files=1)
    stage(spark, odd, "store_events", source, 6, [3, 4, 5])
    store.app_store_stream_job(spark, source, sink, ckpt, max_files=1)
    events = read_table(spark, odd, "store_events")
    ranked = boards.store_top3_by_type(trigger_scan(events))
    assert spark_rows(store.read_top3(spark, f"{sink}/leaderboards")) == spark_rows(ranked)
    assert spark_rows(store.read_error_counts(spark, f"{sink}/errors_10s")) == \
        spark_rows(store_ops.errors_per_window(events))
    assert spark_rows(store.read_routes(spark, f"{sink}/routes")) == spark_rows(store_ops.store_event_routes(events))


def test_stream_ingest_writes_each_seq_once(spark, odd, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    stage(spark, odd, "store_events", source, 3, [0, 1, 2])
    ingest.ingest_stream_job(spark, source, sink, ckpt, max_files=1)
    written = spark.read.parquet(f"{sink}/events").unionByName(
        spark.read.parquet(f"{sink}/quarantine").drop("reason"), allowMissingColumns=True)
    expected = store_ops.store_events_ingest(read_table(spark, odd, "store_events"))
    assert written.count() == expected.count() == written.select("seq").distinct().count()


def test_replayed_upsert_changes_nothing(spark, scratch):
    root = os.path.join(scratch, "table")
    schema = "k string, n bigint"
    upsert_keyed(spark.createDataFrame([("a", 1), (None, 2)], schema), root, ["k"], 0)
    upsert_keyed(spark.createDataFrame([("a", 3)], schema), root, ["k"], 1)
    first = spark_rows(read_keyed_table(spark, root, schema, ["k"]))
    upsert_keyed(spark.createDataFrame([("a", 3)], schema), root, ["k"], 1)
    assert spark_rows(read_keyed_table(spark, root, schema, ["k"])) == first == [("a", 3), (None, 2)]


def test_keyed_table_compaction_and_group_replacement(spark, scratch):
    root = os.path.join(scratch, "board")
    schema = "store string, place int, app string"
    batches = [
        [("S", 1, "a"), ("S", 2, "b"), ("T", 1, "x")],
        [("S", 1, "c")],
        [("T", 1, "y"), ("T", 2, "z")],
        [("S", 1, "d"), ("S", 2, "e")],
        [("U", 1, "u")],
    ]
    for batch_id, rows in enumerate(batches):
        upsert_keyed(spark.createDataFrame(rows, schema), root, ["store", "place"], batch_id,
                     replace_by=["store"], compact_every=2)
    assert os.path.isdir(os.path.join(root, "snapshot"))
    got = spark_rows(read_keyed_table(spark, root, schema, ["store"]))
    assert got == [("S", 1, "d"), ("S", 2, "e"), ("T", 1, "y"), ("T", 2, "z"), ("U", 1, "u")]


def test_leaderboard_stream_fixture_with_reordered_batch_and_restart(spark, scratch):
    # Made-up events; thresholds 3 installs / 2 uninstalls.
    schema = ("seq bigint, id string, store string, app_id string, event_type string, "
              "event_time timestamp, arrival_ts timestamp")
    fixture = [(1, "S", "A", "install"), (2, "S", "A", "install"), (3, "T", "A", "uninstall"),
               (4, "S", "B", "uninstall"), (5, "S", "B", "install"), (6, "S", "B", "uninstall"),
               (7, "S", "C", "install"), (8, "S", "C", "uninstall"), (9, "T", "B", "install"),
               (10, "S", "D", "install"), (11, "S", "D", "install")]

    def frame(rows):
        return spark.createDataFrame(
            [(s, "1", st, a, t, None, None) for s, st, a, t in rows], schema
        ).withColumn("event_time", F.timestamp_seconds("seq")).withColumn("arrival_ts", F.timestamp_seconds("seq"))

    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))

    def run():
        events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        q = store.start_leaderboards(events, sink, ckpt, install_threshold=3, uninstall_threshold=2)
        q.awaitTermination()

    frame(list(reversed(fixture[:4]))).coalesce(1).write.mode("append").parquet(source)
    frame(fixture[4:7]).coalesce(1).write.mode("append").parquet(source)
    run()
    frame(fixture[7:]).coalesce(1).write.mode("append").parquet(source)
    run()
    got = spark_rows(store.read_top3(spark, sink))
    want = spark_rows(boards.store_top3_by_type(trigger_scan(frame(fixture), 3, 2)))
    assert got == want and len(got) == 8
    leaderboard = spark_rows(store.read_leaderboard(spark, sink))
    assert [r[3] for r in leaderboard] == [2] * 5


def test_spark_watermark_hourly_sessions_follow_micro_batches(spark, scratch):
    # Made-up usage rows for one app, one file per micro-batch, staged before starting.
    schema = "seq bigint, source_file string, app_name string, usage_date string, start_time string, duration string"
    batches = [["10:10:00", "10:59:59"], ["11:00:01"], ["10:30:00"], ["10:40:00"], ["11:30:00"]]
    source = os.path.join(scratch, "src")
    seq = 0
    for times in batches:
        rows = []
        for t in times:
            seq += 1
            rows.append((seq, "f.csv", "Mail", "2019-05-17", t, "00:10:00"))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    log = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    sink = os.path.join(scratch, "hourly")
    query = usage.start_hourly_spark_watermark(log, sink, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    got = spark_rows(spark.read.parquet(sink).select("window_start", "sessions"))
    assert got == [("2019-05-17 10:00:00", 3)]
    assert usage.rows_dropped_by_watermark(query) == 1


def test_hours_are_final_once_written(spark, odd, scratch):
    source, root = os.path.join(scratch, "src"), os.path.join(scratch, "hourly")
    written = {}
    for part in range(4):
        stage(spark, odd, "app_usage_log", source, 4, [part])
        log = read_stream(spark, source, "app_usage_log", 1)
        usage.start_hourly(log, root, os.path.join(scratch, "ckpt")).awaitTermination()
        hours = [tuple(r) for r in usage.read_final_hours(spark, root).collect()]
        found = {row[:2]: row for row in hours}
        assert len(found) == len(hours) and written.items() <= found.items()
        written = found
    newest = usage_ops.usage_normalized(read_table(spark, odd, "app_usage_log")).agg(F.max("ts")).first()[0]
    still_open = {r[:2] for r in map(tuple, usage.read_hourly_sessions(spark, root).collect())} - written.keys()
    assert written and all(end <= newest for _, _, end, _ in written.values())
    assert still_open and all((newest - start).total_seconds() < 3601 or start > newest for _, start in still_open)


def test_live_report_equals_batch_lines(spark, odd, scratch, capsys):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    stage(spark, odd, "store_events", source, 5, [0, 1])
    store.live_report_job(spark, source, sink, ckpt, max_files=1)
    stage(spark, odd, "store_events", source, 5, [2, 3, 4])
    lines = store.live_report_job(spark, source, sink, ckpt, max_files=2)
    events = read_table(spark, odd, "store_events")
    tops = boards.store_top3_report_lines(boards.store_top3_mixed(trigger_scan(events)))
    errors = store_ops.store_error_report_lines(store_ops.errors_per_window(events))
    assert spark_rows(lines.filter("kind = 'top3'").select(*tops.columns)) == spark_rows(tops)
    assert spark_rows(lines.filter("kind = 'errors'").select(*errors.columns)) == spark_rows(errors)
    printed = capsys.readouterr().out
    assert all(printed.count(r.line + "\n") == 1 for r in tops.select("line").distinct().collect())


def made_up_events(spark, rows):
    """Made-up events of one store, from (seq, event type, second of arrival)."""
    return spark.createDataFrame([(seq, str(seq), "S", "A", kind, at) for seq, kind, at in rows],
                                 "seq bigint, id string, store string, app_id string, event_type string, at bigint").select(
        "seq", "id", "store", "app_id", "event_type", *[F.timestamp_seconds("at").alias(c) for c in ("event_time", "arrival_ts")])


def test_errors_that_come_late_are_counted(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, d) for d in ("src", "errors", "ckpt"))
    for rows in ([(1, "error", 100), (2, "error", 111)], [(3, "error", 1000)], [(4, "install", 1001)], [(5, "error", 101)]):
        made_up_events(spark, rows).coalesce(1).write.mode("append").parquet(source)
        store.start_error_counts(read_stream(spark, source, "store_events"), table, ckpt).awaitTermination()
    counted = store.read_error_counts(spark, table).select(F.unix_seconds("window_start"), "errors")
    assert spark_rows(counted) == [(100, 2), (1000, 1), (110, 1)]


def test_live_report_holds_no_events_in_memory(spark, scratch, monkeypatch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    made_up_events(spark, [(seq, "install", seq) for seq in range(100)] + [(100, "error", 100)]).write.parquet(source)
    persisted = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, *level: persisted.append(df.columns) or df)
    lines = store.live_report_job(spark, source, sink, ckpt, print_lines=False)
    assert sorted(r.kind for r in lines.collect()) == ["errors", "top3"] and not persisted


def test_kept_results_have_no_more_partitions_than_they_need(spark):
    counted = spark.range(1000).groupBy((F.col("id") % 3).alias("k")).count()
    assert kept(counted).rdd.getNumPartitions() == 1
