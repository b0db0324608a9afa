"""Command line: run the daily load or a backfill.

    python -m logbeam daily --text-root s3a://logs/raw --store s3a://logs/store --date 2025-09-28
    python -m logbeam backfill --tables /data/tables --store /data/store --first 2025-09-01 --last 2025-09-28

Lines come from raw text files (``--text-root``, laid out as
``year=YYYY/month=MM/day=DD/*.log``) or from a folder of tables holding
``access_lines.parquet`` (``--tables``).  The date defaults to yesterday in
UTC.  The run summary is printed; the exit status is non-zero when a date
has no files or fails the quality gate.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logbeam.functions.logformat import COMMON_FORMAT, FIELDS, LogFormat
from logbeam.plans.daily import QualityGateFailed, load_dates
from logbeam.session import use_utc
from logbeam.sinks.store import LogStore
from logbeam.sources.raw_logs import MissingLogDate, date_range, lines_for_dates, read_raw_text, yesterday_utc
from logbeam.sources.tables import LogTables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logbeam", description="Load access logs into the stored metric tables.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill"):
        s = sub.add_parser(name)
        src = s.add_mutually_exclusive_group(required=True)
        src.add_argument("--text-root", help="root of year=/month=/day= raw text folders")
        src.add_argument("--tables", help="folder holding access_lines.parquet")
        s.add_argument("--store", required=True, help="root folder of the stored tables")
        s.add_argument("--top-n", type=int, default=10)
        s.add_argument("--pattern", help=f"regular expression of a line, with groups for {', '.join(FIELDS)} in this order")
        if name == "daily":
            s.add_argument("--date", default=None, help="yyyy-MM-dd (default: yesterday in UTC)")
        else:
            s.add_argument("--first", required=True)
            s.add_argument("--last", required=True)
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logbeam-{args.command}").getOrCreate()
    use_utc(spark)
    dates = [args.date or yesterday_utc()] if args.command == "daily" else date_range(args.first, args.last)
    fmt = LogFormat("custom", args.pattern, {f: i for i, f in enumerate(FIELDS, 1)}) if args.pattern else COMMON_FORMAT
    try:
        if args.text_root:
            lines = read_raw_text(spark, args.text_root, dates)
        else:
            lines = lines_for_dates(LogTables(spark, args.tables).access_lines(), dates)
        summary = load_dates(spark, lines, LogStore(spark, args.store), dates, top_n=args.top_n, fmt=fmt)
    except (MissingLogDate, QualityGateFailed) as err:
        print(f"logbeam: {err}", file=sys.stderr)
        return 1
    summary.orderBy("log_date").show(len(dates), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
