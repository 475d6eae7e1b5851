"""Command line for scheduled runs: one sub-command per layer job.

    spark-submit triplake/cli.py land    --feeds F --lake L --start 01/01/2023 --end 01/05/2023 --services yellow green
    spark-submit triplake/cli.py land    --template 'F/{service}_tripdata_{month}.parquet' --lake L --start .. --end ..
    spark-submit triplake/cli.py land    --requests R --feeds F --lake L
    spark-submit triplake/cli.py refine  --lake L [--services green] [--months 2023-01 ...] [--docs D]
    spark-submit triplake/cli.py publish --lake L [--docs D]
    spark-submit triplake/cli.py run     --feeds F --lake L --start 2023-01 --end 2023-05 [--docs D]

``--feeds`` is a folder holding ``<service>_trips.parquet`` feed tables; ``--lake``
is the lake root on shared storage; ``--docs`` is a Parquet table of
documentation rows. Each sub-command is idempotent, so a scheduler may simply
rerun a failed task. Database names default to ``refined`` and ``trusted``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.dates import parse_month_bound_value
from triplake.layout import LakeLayout
from triplake.plans import jobs
from triplake.sources.feeds import read_feed_tables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="triplake", description="Land, refine and publish taxi-trip files.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("land", "refine", "publish", "run"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True, help="lake root on shared storage")
        p.add_argument("--refined-db", default="refined")
        p.add_argument("--trusted-db", default="trusted")
        p.add_argument("--docs", help="Parquet table of documentation rows")
        if name in ("land", "run"):
            source = p.add_mutually_exclusive_group(required=True)
            source.add_argument("--feeds", help="folder with <service>_trips.parquet feed tables")
            if name == "land":
                source.add_argument("--template", help="monthly file path with {service} and {month} (yyyy-MM) slots")
                p.add_argument("--requests", help="Parquet table of landing requests (instead of --start/--end)")
            p.add_argument("--start", required=name == "run", help="DD/MM/YYYY or YYYY-MM")
            p.add_argument("--end", required=name == "run", help="DD/MM/YYYY or YYYY-MM")
        if name in ("land", "refine", "run"):
            p.add_argument("--services", nargs="*", help="services (default: all)")
        if name == "refine":
            p.add_argument("--months", nargs="*", help="file months to reprocess, YYYY-MM (default: all landed)")
    return parser


def _print_status(status: DataFrame, layout: LakeLayout) -> None:
    """Months landed and missing per service; the report holds every month."""
    status.groupBy("service", "status").count().orderBy("service", "status").show(100, truncate=False)
    print(f"All months: {layout.report_path('landing_status')}")


def main(argv: list[str] | None = None) -> int:
    """Run one layer job from command-line arguments; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"triplake-{args.command}").getOrCreate()
    layout = LakeLayout(root=args.lake.rstrip("/"), refined_db=args.refined_db, trusted_db=args.trusted_db)
    docs = spark.read.parquet(args.docs) if args.docs else None
    if args.command == "land" and (args.requests is None) == (args.start is None or args.end is None):
        raise SystemExit("land needs either --requests or both --start and --end")
    if args.command == "land" and args.requests:
        if not args.feeds:
            raise SystemExit("landing requests reads feed tables: pass --feeds")
        requests = spark.read.parquet(args.requests)
        status = jobs.land_requests(spark, requests, read_feed_tables(spark, args.feeds), layout)
        _print_status(status, layout)
    elif args.command == "land" and args.template:
        manifest = jobs.request_months(spark, args.start, args.end, args.services or None)
        status = jobs.land_files(spark, args.template, manifest, layout)
        _print_status(status, layout)
    elif args.command == "land":
        status = jobs.land_range(spark, read_feed_tables(spark, args.feeds), layout, args.start, args.end,
                                 args.services or None)
        _print_status(status, layout)
    elif args.command == "refine":
        months = None
        if args.months:
            months = [parse_month_bound_value(m) for m in args.months]
            if any(m is None for m in months):
                raise SystemExit(f"bad month in {args.months}; use YYYY-MM")
        jobs.refine_job(spark, layout, args.services or None, months, docs=docs)
    elif args.command == "publish":
        jobs.publish_job(spark, layout, docs)
    else:
        status = jobs.run_end_to_end(spark, read_feed_tables(spark, args.feeds), layout, args.start, args.end,
                                     args.services or None, docs)
        _print_status(status, layout)
    return 0


if __name__ == "__main__":
    sys.exit(main())
