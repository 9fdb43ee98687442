"""Parse raw CSV export lines (one row per line) into positional fields.

The grammar: fields are separated by ','; a field that starts with '"' is
quoted, ends at the next lone '"' (which must be followed by ',' or the end of
the line) and '""' inside stands for '"'; any other field is kept as is,
spaces included. A byte-order mark at the start of a file's first line and one
trailing carriage return per line are removed; lines then empty are skipped.

Everything is built from JVM-side string and regex expressions, so a scan of
billions of lines runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One field: quoted ("..." with "" escapes), unquoted (not starting with a quote), or empty.
# Possessive repeats (*+) keep the matcher's stack flat however long a field or line is.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
_LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Applied to ',' + line: every field is preceded by its own comma, so no match is empty.
_FIELD_PATTERN = rf",({_FIELD})"

FIELD_COUNT_ERROR = "field_count"
BAD_TIME_ERROR = "bad_time"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a byte-order mark on line 1 and one trailing carriage return."""
    bom = "\ufeff"
    no_bom = F.when((line_no == 1) & line.startswith(bom), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def split_fields(line: Column) -> Column:
    """Array of unquoted field values, or null when the line is not well formed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda x: F.when(x.startswith('"'),
                         F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .otherwise(x),
    )
    return F.when(line.rlike(_LINE_PATTERN), unquoted)


def stream_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Lines of CSV files as they arrive under ``path`` (a folder or pattern), a large file in parts.

    Returns file_name (the file's path), line_no (null: lines of a split file can't be
    numbered), line and ``raw``, the line as it stands. The reader itself removes a
    byte-order mark at the start of a file.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
                                    F.col("value").alias("line"), F.col("value").alias("raw"))


def scan_lines(lines: DataFrame, columns: list[str], *carried: str) -> DataFrame:
    """Split each non-empty line into ``columns``; wrong shapes get error 'field_count'.

    Input columns: file_name, line_no, line. Output: file_name, line_no, columns
    ``carried`` over as they are, the named text columns (null on a bad line) and
    error (null when good).
    """
    cleaned = lines.select(
        "file_name", "line_no", *carried,
        clean_line(F.col("line"), F.col("line_no")).alias("line"),
    ).filter(F.col("line") != "")
    fields = cleaned.select("file_name", "line_no", *carried, split_fields(F.col("line")).alias("fields"))
    good = F.col("fields").isNotNull() & (F.size("fields") == len(columns))
    return fields.select(
        "file_name", "line_no", *carried,
        *[F.when(good, F.col("fields")[i]).alias(name) for i, name in enumerate(columns)],
        F.when(~good, F.lit(FIELD_COUNT_ERROR)).alias("error"),
    )


def parse_epoch_millis(text: Column) -> Column:
    """64-bit integer from ASCII digits with an optional leading '-', else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def scan_comment_lines(lines: DataFrame, *carried: str) -> DataFrame:
    """Comment exports: comment_id, time_ms, user_name, topic, acronym (+ error)."""
    scanned = scan_lines(lines, ["comment_id", "time", "user_name", "topic", "acronym"], *carried)
    time_ms = parse_epoch_millis(F.col("time"))
    return scanned.select(
        "file_name", "line_no", *carried, "comment_id",
        time_ms.alias("time_ms"),
        "user_name", "topic", "acronym",
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(time_ms.isNull(), F.lit(BAD_TIME_ERROR)).alias("error"),
    )


def scan_usage_lines(lines: DataFrame, *carried: str) -> DataFrame:
    """Usage exports: app_name, usage_date, start_time, duration as text (+ error)."""
    return scan_lines(lines, ["app_name", "usage_date", "start_time", "duration"], *carried)
