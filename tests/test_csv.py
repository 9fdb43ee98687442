import pytest

from frames import assert_matches_sql, spark_rows
from tallyfold.plans import csv as plans
from tallyfold.sources import csv_lines

ORACLE_QUERIES = [
    ("scan_comments_csv", plans.SCAN_COMMENTS_CSV_SQL),
    ("scan_usage_csv", plans.SCAN_USAGE_CSV_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_QUERIES, ids=[q[0] for q in ORACLE_QUERIES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd", "sf0001"])
def test_matches_duckdb_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(getattr(plans, name)(spark, folder), folder, sql)


def test_grammar_edges(spark):
    # Made-up export lines covering the CSV grammar's odd cases.
    lines = [
        ("a.csv", 1, "﻿commentId,time,user,topic,acronym\r"),
        ("a.csv", 2, '1,1689379200000,"smith, j",Hardware,IMO\r'),
        ("a.csv", 3, '2,1689379200000,"the ""admin""",Hardware,IMO'),
        ("a.csv", 4, ""),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, "3,1689379200000,ann,Hardware"),
        ("a.csv", 7, "4,1689379200000,ann,Hardware,IMO,extra"),
        ("a.csv", 8, "5,2023-07-16 10:00,ann,Hardware,IMO"),
        ("a.csv", 9, "6, 1689465600000,ann,Hardware,IMO"),
        ("a.csv", 10, '7,1,"unclosed,Hardware,IMO'),
        ("a.csv", 11, "8,-5,ann,,"),
        ("b.csv", 2, "﻿9,1,ann,Hardware,IMO"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): r for r in csv_lines.scan_comment_lines(df).collect()}
    assert ("a.csv", 4) not in got and ("a.csv", 5) not in got
    assert got[("a.csv", 1)].comment_id == "commentId" and got[("a.csv", 1)].error == "bad_time"
    assert got[("a.csv", 1)].acronym == "acronym"
    assert got[("a.csv", 2)].user_name == "smith, j" and got[("a.csv", 2)].error is None
    assert got[("a.csv", 3)].user_name == 'the "admin"'
    for line_no in (6, 7, 10):
        assert got[("a.csv", line_no)].error == "field_count" and got[("a.csv", line_no)].comment_id is None
    assert got[("a.csv", 8)].error == "bad_time" and got[("a.csv", 8)].time_ms is None
    assert got[("a.csv", 9)].error == "bad_time"
    assert got[("a.csv", 11)].time_ms == -5 and got[("a.csv", 11)].topic == "" and got[("a.csv", 11)].acronym == ""
    assert got[("b.csv", 2)].comment_id == "﻿9"
    usage = spark_rows(csv_lines.scan_usage_lines(spark.createDataFrame(
        [("u.csv", 1, '"Maps, offline",17/05/2019,10:00:00,00:30:00')], "file_name string, line_no bigint, line string")))
    assert usage == [("u.csv", 1, "Maps, offline", "17/05/2019", "10:00:00", "00:30:00", None)]


def test_very_long_fields_and_lines(spark):
    # Made-up lines: a long quoted field, many doubled quotes, and many commas.
    lines = [("a.csv", 2, '1,5,"' + "x," * 50_000 + '",Hardware,IMO'), ("a.csv", 3, '2,5,"' + '""' * 50_000 + '",Hardware,IMO'),
             ("a.csv", 4, "," * 100_000)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in csv_lines.scan_comment_lines(df).collect()}
    assert got[2].user_name == "x," * 50_000 and got[3].user_name == '"' * 50_000
    assert got[4].error == "field_count"
