import pytest
from pyspark.sql import functions as F

from frames import assert_matches_sql, spark_rows
from tallyfold.operators import comments as ops
from tallyfold.plans import comments as plans

ORACLE_QUERIES = [
    ("hardware_comments", plans.HARDWARE_COMMENTS_SQL),
    ("acronym_mentions", plans.ACRONYM_MENTIONS_SQL),
    ("acronym_daily_counts", plans.ACRONYM_DAILY_COUNTS_SQL),
    ("acronym_hourly_profile", plans.ACRONYM_HOURLY_PROFILE_SQL),
    ("acronym_running_counts", plans.ACRONYM_RUNNING_COUNTS_SQL),
    ("comment_rejects", plans.COMMENT_REJECTS_SQL),
    ("hardware_day_parts", plans.HARDWARE_DAY_PARTS_SQL),
    ("hardware_day_parts_literal", plans.HARDWARE_DAY_PARTS_LITERAL_SQL),
    ("hardware_activity_by_day_part", plans.HARDWARE_ACTIVITY_BY_DAY_PART_SQL),
    ("hardware_activity_by_day_part_literal", plans.HARDWARE_ACTIVITY_BY_DAY_PART_LITERAL_SQL),
    ("hardware_peak_day_part", plans.HARDWARE_PEAK_DAY_PART_SQL),
    ("acronym_first_use", plans.ACRONYM_FIRST_USE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_QUERIES, ids=[q[0] for q in ORACLE_QUERIES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(getattr(plans, name)(spark, folder), folder, sql)


def _comments(spark, rows):
    return spark.createDataFrame(rows, "comment_id string, time_ms bigint, user_name string, "
                                       "topic string, acronym string, seq bigint")


FIXTURE = [
    ("1", 1689379200000, "ann", "Hardware", "IMO", 1),
    ("2", 1689381000000, "bob", "Hardware", "LOL", 2),
    ("3", 1689393600000, "ann", "Hardware", "IMO", 3),
    ("4", 1689393660000, "cy", "Hardware", "IMO", 4),
    ("5", 1689422400000, "bob", "Hardware", "LOL", 5),
    ("6", 1689424200000, "ann", "Hardware", "FYI", 6),
    ("7", 1689436800000, "cy", "Hardware", "IMO", 7),
    ("8", 1689438600000, "bob", "Hardware", "LOL", 8),
    ("9", 1689440400000, "ann", "Hardware", "FYI", 9),
    ("10", 1689465540000, "cy", "Hardware", "IMO", 10),
    ("11", 1689465600000, "bob", "hardware", "IMO", 11),
    ("12", 1689469200000, "ann", "Software", "IMO", 12),
]


def test_day_part_bounds(spark):
    df = _comments(spark, FIXTURE)
    described = dict(spark_rows(ops.hardware_day_parts(df).select("comment_id", "day_part")))
    clock12 = dict(spark_rows(ops.hardware_day_parts(df, literal=True).select("comment_id", "day_part")))
    assert [described[str(i)] for i in range(1, 11)] == [
        "night", "night", "morning", "morning", "day", "day", "day", "day", "evening", "evening"]
    assert [clock12[str(i)] for i in range(1, 11)] == [
        "night", "day", "night", "morning", "night", "day", "night", "morning", "morning", "morning"]
    assert "11" not in described and "12" not in described


def test_daily_counts_and_running_counts(spark):
    df = _comments(spark, FIXTURE)
    counts = spark_rows(ops.acronym_daily_counts(df))
    assert counts == [("2023-07-15", "FYI", 2), ("2023-07-15", "IMO", 5), ("2023-07-15", "LOL", 3),
                      ("2023-07-16", "IMO", 2)]
    running = sorted(ops.acronym_running_counts(df, block_span=4).select("seq", "running_n").collect())
    assert [r[1] for r in running] == [1, 1, 2, 3, 2, 1, 4, 3, 2, 5, 1, 2]


def test_running_counts_with_copies_and_tiny_blocks(spark):
    # Made-up rows: a heavily repeated log position, null acronym and null time.
    rows = [("a", 0, "u", "Hardware", "IMO", 1)] * 7 + [
        ("b", 1000, "u", "Hardware", "IMO", 2),
        ("c", 2000, "u", "Hardware", None, 3),
        ("d", 3000, "u", "Hardware", None, 4),
        ("e", None, "u", "Hardware", "IMO", 5),
        ("f", 86_400_000, "u", "Hardware", "IMO", 6),
    ]
    df = _comments(spark, rows)
    got = spark_rows(ops.acronym_running_counts(df, block_span=2, piece_rows=3))
    assert got == canon(
        [(1, "1970-01-01", "IMO", i) for i in range(1, 8)]
        + [(2, "1970-01-01", "IMO", 8), (3, "1970-01-01", None, 1), (4, "1970-01-01", None, 2),
           (6, "1970-01-02", "IMO", 1)])
    rejects = spark_rows(ops.comment_rejects(df))
    assert rejects == [(5, "e", "Hardware", "IMO", "null_time")]


def canon(rows):
    from frames import canon_rows
    return canon_rows(rows)


def test_approx_commenters_close_to_exact(spark, sf001):
    approx = dict(spark_rows(plans.approx_hardware_commenters_by_day_part(spark, sf001)))
    exact_df = (ops.placed_comments(ops.hardware_comments(plans.forum_comments(spark, sf001)))
                .filter(F.col("user_name").isNotNull())
                .groupBy(ops.day_part(F.col("time_ms")).alias("p"))
                .agg(F.countDistinct("user_name")))
    exact = dict(spark_rows(exact_df))
    assert approx.keys() == exact.keys()
    for part, n in exact.items():
        assert abs(approx[part] - n) <= max(1, 0.03 * n)


def test_time_zone_argument_shifts_calendar_parts(spark):
    df = _comments(spark, [("1", 1689379200000, "ann", "Hardware", "IMO", 1)])  # 2023-07-15 00:00 UTC
    utc = ops.acronym_mentions(df).first()
    local = ops.acronym_mentions(df, tz="America/New_York").first()
    assert str(utc.comment_day) == "2023-07-15" and str(local.comment_day) == "2023-07-14"
    assert ops.hardware_day_parts(df, tz="Asia/Tokyo").first().day_part == "morning"


def test_lost_and_out_of_range_times(spark):
    # Made-up comments: time 0 stands for a lost time, and one time is in nanoseconds.
    rows = [(1, 0, "bot", "IMO"), (2, 1_689_379_200_000, "ann", "IMO"), (3, 1_689_379_200_000_000_000, "eve", "LOL")]
    comments = spark.createDataFrame(
        [(str(seq), ms, user, "Hardware", acronym, seq) for seq, ms, user, acronym in rows],
        "comment_id string, time_ms long, user_name string, topic string, acronym string, seq long")
    first = {r.acronym: (str(r.first_day), r.first_user, r.mentions) for r in ops.acronym_first_use(comments).collect()}
    assert first == {"IMO": ("2023-07-15", "ann", 2), "LOL": ("None", "eve", 1)}
    assert {(str(r.comment_day), r.acronym, r.n) for r in ops.acronym_daily_counts(comments).collect()} == {
        ("1970-01-01", "IMO", 1), ("2023-07-15", "IMO", 1), ("None", "LOL", 1)}
