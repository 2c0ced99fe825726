"""Command line: ``python -m starloom refresh SOURCES TARGET`` or ``run JOB SOURCES``."""

from __future__ import annotations

import argparse
from datetime import datetime

from starloom.plans import jobs
from starloom.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the warehouse from a source folder")
    refresh.add_argument("sources")
    refresh.add_argument("target")
    refresh.add_argument("--load-ts", default=None, help="by default the current time")
    run = sub.add_parser("run", help="run one job and print its rows")
    run.add_argument("job")
    run.add_argument("sources")
    run.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "refresh":
        jobs.run_full_refresh(spark, args.sources, load_ts=args.load_ts or f"{datetime.now():%Y-%m-%d %H:%M:%S}", target=args.target).show()
    else:
        getattr(jobs, args.job)(spark, args.sources).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
