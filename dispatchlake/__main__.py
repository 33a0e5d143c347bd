"""Command line: list the jobs, or run one over a folder of input tables.

    python -m dispatchlake list
    python -m dispatchlake run call_type_frequency_job /data/dispatch --show 20
    python -m dispatchlake run daily_call_counts /data/dispatch --out /data/out/daily --format parquet
    python -m dispatchlake flows "/landing/feeds/*/*/*/*.csv.gz" /data/dispatch-run
"""

from __future__ import annotations

import argparse
import sys

from dispatchlake.plans.catalog import jobs
from dispatchlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dispatchlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the input tables as <table>.parquet")
    run.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", default=None, help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet")
    flows_cmd = sub.add_parser("flows", help="ingest raw feed files, rank call types and export daily fire documents")
    flows_cmd.add_argument("feed", help="feed file path or glob (plain or gzip text)")
    flows_cmd.add_argument("out", help="folder for calls, rejects, call_types and export")
    flows_cmd.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    flows_cmd.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    if args.command == "flows":
        from dispatchlake.plans.flows import Locations, run_flows
        from dispatchlake.sources.feed import read_feed_text

        spark = build_session(args.master, args.shuffle_partitions)
        totals = run_flows(spark, read_feed_text(spark, args.feed), Locations.under(args.out))
        for key, value in totals.items():
            print(f"{key:15s} {value}")
        return 0

    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see `python -m dispatchlake list`")
    spark = build_session(args.master, args.shuffle_partitions)
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
