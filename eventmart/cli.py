"""Command line for spark-submit: fetch and stage a raw day, run the daily load, or backfill days.

    python -m eventmart fetch --raw_root RAW --base_url https://archive.example.test/ \\
        --load_date 2024-03-09 [--strict]

    spark-submit --py-files eventmart.zip eventmart/cli.py raw-to-stage \\
        --input_path RAW --output_path STAGE --load_date 2024-03-09
    python -m eventmart daily-load --raw_root RAW --stage_root STAGE --mart_root MART \\
        --load_date '' [--start_from TABLES]
    python -m eventmart backfill --raw_root RAW --stage_root STAGE --mart_root MART \\
        --start 2024-03-01 --end 2024-03-14

    python -m eventmart run --base_url https://archive.example.test/ --raw_root RAW \\
        --stage_root STAGE --mart_root MART --start 2024-03-01 [--end 2024-03-14]
    python -m eventmart land --source_root DOWNLOADED --raw_root RAW --load_date 2024-03-09

``run`` fetches and loads every day from ``--start``, and stops at the first one that lacks a file;
``land`` brings a tree of already downloaded files into the raw area.  An empty ``--load_date`` means the day before today (UTC).  Raw days are read from
``<raw_root>/YYYY/MM/DD/*.json.gz`` with the declared schema; bad lines go to
``<stage_root>/_quarantine/<day>/``.  ``--start_from`` starts a new mart from the
``repo_dim``, ``actor_dim``, ``org_dim`` and ``fact_history`` Parquet tables of a folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from eventmart.functions.expressions import as_date, day_range
from eventmart.plans.jobs import backfill, daily_load, download_and_load, raw_records, stage_day, start_mart
from eventmart.schemas import DIM_ACTOR, DIM_ORG, DIM_REPO
from eventmart.session import build_session, configure
from eventmart.sources.raw import FETCHED, fetch_files, hourly_manifest, land_raw_files, require_complete
from eventmart.sources.tables import read_table


#: Days whose parsed records a backfill keeps at hand together.
DAYS_AT_ONCE = 7


def resolve_day(override: str | None, today: dt.date | None = None) -> dt.date:
    """The given day, or the day before ``today`` (UTC) when it is empty."""
    if override and override.strip():
        return as_date(override.strip())
    today = today or dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=1)


def _mart(spark: SparkSession, args):
    if args.start_from:
        tables = [read_table(spark, args.start_from, n)
                  for n in ("repo_dim", "actor_dim", "org_dim", "fact_history")]
    else:
        tables = [spark.createDataFrame([], s) for s in (DIM_REPO, DIM_ACTOR, DIM_ORG)] + [None]
    return start_mart(spark, args.mart_root, *tables, buckets=args.buckets)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventmart")
    sub = parser.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("raw-to-stage", help="split one raw day into stage folders")
    stage.add_argument("--input_path", required=True)
    stage.add_argument("--output_path", required=True)
    stage.add_argument("--load_date", default="")
    fetch = sub.add_parser("fetch", help="copy a day's hourly files into the raw area")
    fetch.add_argument("--raw_root", required=True)
    fetch.add_argument("--base_url", required=True)
    fetch.add_argument("--load_date", default="")
    fetch.add_argument("--strict", action="store_true", help="fail unless all 24 files were found")
    land = sub.add_parser("land", help="copy a tree of downloaded files into a day's raw folder")
    land.add_argument("--source_root", required=True)
    land.add_argument("--raw_root", required=True)
    land.add_argument("--load_date", default="")
    for name in ("daily-load", "backfill", "run"):
        p = sub.add_parser(name)
        p.add_argument("--raw_root", required=True)
        p.add_argument("--stage_root", required=True)
        p.add_argument("--mart_root", required=True)
        p.add_argument("--start_from", default=None)
        p.add_argument("--buckets", type=int, default=None)
        p.add_argument("--database", default=None)
        if name == "daily-load":
            p.add_argument("--load_date", default="")
        else:
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=name == "backfill", default="")
            if name == "run":
                p.add_argument("--base_url", required=True)
    args = parser.parse_args(argv)
    spark = configure(spark) if spark is not None else build_session()

    if args.command == "fetch":
        day = spark.createDataFrame([(resolve_day(args.load_date),)], "load_date date")
        fetched = fetch_files(hourly_manifest(day, args.base_url), args.raw_root).collect()  # 24 rows
        status = spark.createDataFrame(fetched, FETCHED)
        status.select("file_name", "status", "bytes", "message").show(24, truncate=False)
        if args.strict:
            require_complete(status)
    elif args.command == "land":
        land_raw_files(spark, args.source_root, args.raw_root, resolve_day(args.load_date)).show(10_000, truncate=False)
    elif args.command == "run":
        days = spark.createDataFrame([(day,) for day in day_range(args.start, resolve_day(args.end))], "load_date date")
        download_and_load(spark, hourly_manifest(days, args.base_url), args.raw_root, _mart(spark, args), args.stage_root,
                          database=args.database).orderBy("load_date").show(10_000, truncate=False)
    elif args.command == "raw-to-stage":
        day = resolve_day(args.load_date)
        with raw_records(spark, args.input_path, [day], f"{args.output_path}/_quarantine") as records:
            stage_day(records, args.output_path, day)
    elif args.command == "daily-load":
        day = resolve_day(args.load_date)
        with raw_records(spark, args.raw_root, [day], f"{args.stage_root}/_quarantine") as records:
            daily_load(spark, records, _mart(spark, args), args.stage_root, day, database=args.database)
    else:
        days, mart = day_range(args.start, args.end), _mart(spark, args)
        for i in range(0, len(days), DAYS_AT_ONCE):
            part = days[i:i + DAYS_AT_ONCE]
            with raw_records(spark, args.raw_root, part, f"{args.stage_root}/_quarantine") as records:
                backfill(spark, records, mart, args.stage_root, part[0], part[-1], database=args.database)


if __name__ == "__main__":
    main()
