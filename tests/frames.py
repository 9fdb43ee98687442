"""Helpers comparing Spark results with DuckDB SQL over the same tables or with Python lists."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("store_events", "app_usage_log", "forum_comments", "comment_csv_lines", "usage_csv_lines",
          "store_device_events")


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() else round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _canon(value.item())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return canon_rows(tuple(r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, canon_rows(rel.fetchall())


def assert_matches_sql(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
