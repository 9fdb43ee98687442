"""Command-line entry points for the batch and streaming jobs.

    python -m tallyfold.cli comments-job INPUT OUTPUT [--literal] [--csv] [--tz ZONE]
    python -m tallyfold.cli usage-job INPUT OUTPUT [--csv]
    python -m tallyfold.cli app-store-job INPUT OUTPUT [--literal]
    python -m tallyfold.cli ingest INPUT OUTPUT
    python -m tallyfold.cli reports USAGE_INPUT EVENTS_INPUT OUTPUT
    python -m tallyfold.cli daily-reports FOLDER OUTPUT [--first DAY] [--last DAY]
    python -m tallyfold.cli rolling-top-apps INPUT SUMMARIES OUTPUT [--load NAME]
    python -m tallyfold.cli comments-stream SOURCE SINK CHECKPOINT [--live]
    python -m tallyfold.cli usage-stream SOURCE SINK CHECKPOINT [--live]
    python -m tallyfold.cli comments-csv-stream SOURCE SINK CHECKPOINT [--live] [--literal]
    python -m tallyfold.cli usage-csv-stream SOURCE SINK CHECKPOINT [--live]
    python -m tallyfold.cli app-store-stream SOURCE SINK CHECKPOINT [--live] [--print]

Batch jobs print one line per output with the number of rows written. Stream
jobs drain the files available and stop, or with ``--live`` keep running.
"""

from __future__ import annotations

import argparse
import datetime as dt

from .plans import daily_reports, jobs, rolling_top_apps
from .session import build_session
from .streaming import comments, exports, store, usage


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, args, flags in (
            ("comments-job", ["input", "output"], ["--literal", "--csv"]),
            ("usage-job", ["input", "output"], ["--csv"]),
            ("app-store-job", ["input", "output"], ["--literal"]),
            ("ingest", ["input", "output"], []),
            ("reports", ["usage_input", "events_input", "output"], []),
            ("daily-reports", ["input", "output"], []),
            ("rolling-top-apps", ["input", "summaries", "output"], []),
            ("comments-stream", ["source", "sink", "checkpoint"], ["--live", "--literal"]),
            ("usage-stream", ["source", "sink", "checkpoint"], ["--live"]),
            ("comments-csv-stream", ["source", "sink", "checkpoint"], ["--live", "--literal"]),
            ("usage-csv-stream", ["source", "sink", "checkpoint"], ["--live"]),
            ("app-store-stream", ["source", "sink", "checkpoint"], ["--live", "--print"])):
        cmd = sub.add_parser(name)
        for arg in args:
            cmd.add_argument(arg)
        for flag in flags:
            cmd.add_argument(flag, action="store_true")
        if name == "daily-reports":
            for end in ("--first", "--last"):
                cmd.add_argument(end, type=dt.date.fromisoformat, help="day as YYYY-MM-DD, included")
        if name == "rolling-top-apps":
            cmd.add_argument("--load", help="name of this load; running it again under the same name adds nothing twice")
        if name == "comments-job":
            cmd.add_argument("--tz", default="UTC", help="time zone of calendar days and day parts")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"tallyfold-{args.command}")
    fmt = "csv" if getattr(args, "csv", False) else "parquet"
    if args.command == "comments-job":
        result = jobs.comments_job(spark, args.input, args.output, args.literal, fmt, args.tz)
    elif args.command == "usage-job":
        result = jobs.usage_job(spark, args.input, args.output, fmt)
    elif args.command == "app-store-job":
        result = jobs.app_store_job(spark, args.input, args.output, args.literal)
    elif args.command == "ingest":
        result = jobs.ingest_store_events(spark, args.input, args.output)
    elif args.command == "daily-reports":
        result = daily_reports.backfill(spark, args.input, args.output, args.first, args.last)
    elif args.command == "rolling-top-apps":
        result = rolling_top_apps.rolling_top_apps_job(spark, args.input, args.summaries, args.output, args.load)
    elif args.command == "reports":
        result = jobs.write_report_lines(spark, args.usage_input, args.events_input, args.output)
    else:
        runner = {"comments-stream": comments.comments_stream_job, "usage-stream": usage.usage_stream_job,
                  "comments-csv-stream": exports.comment_exports_job, "usage-csv-stream": exports.usage_exports_job,
                  "app-store-stream": store.app_store_stream_job}[args.command]
        extra = {"literal": args.literal} if hasattr(args, "literal") else {}
        if args.command == "app-store-stream":
            extra = {"print_reports": args.print}
        result = runner(spark, args.source, args.sink, args.checkpoint, available_now=not args.live, **extra)
        if args.live:
            spark.streams.awaitAnyTermination()
            return
    for row in result.collect():
        print("\t".join(str(v) for v in row))


if __name__ == "__main__":
    main()
