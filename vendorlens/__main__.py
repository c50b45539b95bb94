"""Command line: run one job, or the full run, from a shell.

    python -m vendorlens list
    python -m vendorlens run top_vendors_by_sales /data/raw --show 10
    python -m vendorlens run vendor_totals /data/raw --output /data/out/vendor_totals --format parquet
    python -m vendorlens full-run /data/csv_in /data/tables /data/export

Spark settings come from the usual places (spark-submit, spark-defaults,
``--conf``); ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from vendorlens.plans import jobs

    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        public = not name.startswith("_") and not name.endswith("_of")
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"] and public:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vendorlens", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw Parquet tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    full = sub.add_parser("full-run", help="ingest a CSV folder and store every analysis")
    full.add_argument("csv_folder")
    full.add_argument("store_root")
    full.add_argument("export_dir")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from vendorlens.session import build_session

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, extra=extra)
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job!r}; see 'list'")
        from vendorlens.plans import jobs

        result = getattr(jobs, args.job)(spark, args.data_dir)
        if args.output and args.format == "csv":
            from vendorlens.sources.csv_files import write_csv

            write_csv(result, args.output)
        elif args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    else:
        from vendorlens.plans.full_run import run_full_analysis

        run_full_analysis(spark, args.csv_folder, args.store_root, args.export_dir).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
