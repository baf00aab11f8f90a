"""Command line: run the lake's jobs against a lake folder and a warehouse folder.

    python -m hostlake init    --warehouse W [--reset]
    python -m hostlake stage   --lake L --warehouse W --as-of 2025-04-29 [--bucket lake-bronze=s3://...]
    python -m hostlake model   --lake L --warehouse W [--from 2025-04-19 --to 2025-04-25]
    python -m hostlake update  --lake L --warehouse W    (the model, for what was staged since its last run)
    python -m hostlake land    --lake L --warehouse W --run-ts 2025-04-30T06:07:08 --bucket vendor-drop=s3://... --bucket lake-bronze=s3://...
    python -m hostlake daily   --lake L --warehouse W --run-ts ... --as-of ... --bucket ...
    python -m hostlake calendar --warehouse W

The lake folder holds the feed configuration as ``feeds.parquet``; the warehouse folder holds
the tables the jobs write. Landing lists the source buckets, and staging reads the landed
files. With ``--tables`` both read ``source_objects.parquet`` and ``bronze_lines.parquet`` of
the lake folder instead. With ``--changed``, landing leaves out files that it has copied since
they were last modified, and a daily run updates the model for the dates that it staged.
Spark settings (master, ``spark.checkpoint.dir``, time zone) come from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def _buckets(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs or []:
        name, _, root = p.partition("=")
        out[name] = root
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hostlake")
    parser.add_argument("command", choices=["init", "stage", "model", "update", "land", "daily", "calendar"])
    parser.add_argument("--lake")
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--run-ts", type=dt.datetime.fromisoformat)
    parser.add_argument("--from", dest="first", type=dt.date.fromisoformat)
    parser.add_argument("--to", dest="last", type=dt.date.fromisoformat)
    parser.add_argument("--bucket", action="append", help="bucket=root, once per bucket")
    parser.add_argument("--reset", action="store_true")
    parser.add_argument("--tables", action="store_true", help="read listings and lines from the lake's tables")
    parser.add_argument("--changed", action="store_true", help="land only new and changed files, model only changed dates")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from hostlake.feeds import load_feeds
    from hostlake.lake import Lake
    from hostlake.plans import calendar, jobs, modeling, staging
    from hostlake.warehouse import Warehouse

    spark = SparkSession.builder.appName(f"hostlake-{args.command}").getOrCreate()
    wh = Warehouse(spark, args.warehouse)
    lake = Lake(spark, args.lake) if args.lake else None
    if args.command == "init":
        print("created:", ", ".join(wh.init(reset=args.reset)) or "nothing")
    elif args.command == "calendar":
        print("calendar rows:", calendar.build_dim_date(wh).count())
    elif args.command == "stage":
        lines = lake.bronze_lines() if args.tables else jobs.landed_lines(spark, load_feeds(lake.feeds()), _buckets(args.bucket), args.as_of)
        for o in staging.stage_feeds(lines, lake.feeds(), wh, args.as_of, roots=_buckets(args.bucket)):
            print(o.feed.name, "ok" if o.is_success else o.error_message)
    elif args.command == "model":
        rng = (args.first, args.last) if args.first and args.last else None
        print("steps:", ", ".join(modeling.build_model(wh, lake.feeds(), date_range=rng)))
    elif args.command == "update":
        print("dates reloaded:", ", ".join(map(str, modeling.update_model(wh, lake.feeds()))) or "none")
    elif args.command == "land":
        listing = lake.source_objects() if args.tables else None
        out = jobs.land(load_feeds(lake.feeds()), _buckets(args.bucket), args.run_ts, wh, listing, args.changed)
        print({r["is_success"]: r["count"] for r in out.groupBy("is_success").count().collect()})
    elif args.command == "daily":
        tables = {"listing": lake.source_objects(), "bronze_lines": lake.bronze_lines()} if args.tables else {}
        print(jobs.daily_run(lake.feeds(), wh, _buckets(args.bucket), args.run_ts, args.as_of, only_changed=args.changed, **tables))
    return 0


if __name__ == "__main__":
    sys.exit(main())
