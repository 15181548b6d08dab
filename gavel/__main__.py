"""Command-line runner.

  python -m gavel list
  python -m gavel run JOB --source DIR [--out PATH] [--show N]
  python -m gavel explain JOB --source DIR
  python -m gavel daily --source DIR --state DIR --out DIR --as-of YYYY-MM-DD [--run-id ID]
"""

from __future__ import annotations

import argparse
import sys

from gavel.functions.dates import as_datetime
from gavel.plans.catalog import JOBS
from gavel.plans.incremental import run_report
from gavel.session import build_session
from gavel.sources.tables import load_sources, read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gavel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show or save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder of the source Parquet tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    explain = sub.add_parser("explain", help="print a job's formatted physical plan")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("--source", required=True, help="folder of the source Parquet tables")
    daily = sub.add_parser("daily", help="run the daily report and advance the baseline")
    daily.add_argument("--source", required=True)
    daily.add_argument("--state", required=True, help="folder of the versioned baselines")
    daily.add_argument("--out", required=True, help="folder of the run outputs")
    daily.add_argument("--as-of", required=True, help="report moment, e.g. 2026-07-01")
    daily.add_argument("--run-id")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session("gavel")
    if args.command == "explain":
        JOBS[args.job](spark, args.source).explain("formatted")
        return 0
    if args.command == "run":
        result = JOBS[args.job](spark, args.source)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0
    manifest = run_report(spark, load_sources(spark, args.source),
                          read_table(spark, args.source, "report_routes"), args.state, args.out,
                          as_datetime(args.as_of), run_id=args.run_id)
    manifest.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
